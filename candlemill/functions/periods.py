"""Parsing and formatting for the dates, months and quarters used in feeds and tables.

Reports use the ROC calendar, in which year 1 is 1912: month ``11502`` is February 2026.
"""

from __future__ import annotations

from candlemill.functions.text import matches

ROC_YEAR_OFFSET = 1911

_MONTH_PATTERN = "(?:0[1-9]|1[0-2])"


def _substring_to_int(text: str, start: int, length: int) -> str:
    return f"try_cast(substring({text}, {start}, {length}) AS int)"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict ``yyyy-mm-dd`` format; null if invalid."""
    return f"if({matches(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')}, try_cast({text} AS date), NULL)"


def roc_year(text: str) -> str:
    """Convert a ROC year of one to three digits to a Gregorian year; null if invalid."""
    return f"if({matches(text, '[0-9]{1,3}')}, try_cast({text} AS int) + {ROC_YEAR_OFFSET}, NULL)"


def roc_date(text: str) -> str:
    """Parse a date in strict ROC ``yyymmdd`` format; null if invalid."""
    year = f"CAST({_substring_to_int(text, 1, 3)} + {ROC_YEAR_OFFSET} AS string)"
    iso_date = (
        f"concat_ws('-', {year}, substring({text}, 4, 2), substring({text}, 6, 2))"
    )
    return f"if({matches(text, '[0-9]{7}')}, try_cast({iso_date} AS date), NULL)"


def format_roc_date(date_expr: str) -> str:
    """Format a date for requests to the over-the-counter exchange, e.g. ``115/04/01``."""
    return f"format_string('%d/%02d/%02d', year({date_expr}) - {ROC_YEAR_OFFSET}, month({date_expr}), day({date_expr}))"


def is_roc_month(text: str) -> str:
    """Check whether the text is in strict ROC ``yyymm`` format. These labels sort chronologically."""
    return matches(text, f"[0-9]{{3}}{_MONTH_PATTERN}")


def iso_month(text: str) -> str:
    """Convert a month in strict ROC ``yyymm`` format to ``yyyy-mm``; null if invalid."""
    year = f"CAST({_substring_to_int(text, 1, 3)} + {ROC_YEAR_OFFSET} AS string)"
    return f"if({is_roc_month(text)}, {year} || '-' || substring({text}, 4, 2), NULL)"


def month_number(text: str) -> str:
    """Convert ROC ``yyymm`` or ``yyyy-mm`` to months since year 0; null if invalid. Adjacent months differ by one."""
    return f"""CASE WHEN {is_roc_month(text)}
                    THEN ({_substring_to_int(text, 1, 3)} + {ROC_YEAR_OFFSET}) * 12 + {_substring_to_int(text, 4, 2)} - 1
                    WHEN {matches(text, f"[0-9]{{4}}-{_MONTH_PATTERN}")}
                    THEN {_substring_to_int(text, 1, 4)} * 12 + {_substring_to_int(text, 6, 2)} - 1 END"""


def month_number_of(date_expr: str) -> str:
    """Return the :func:`month_number` for a date."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def day_in_month(month: str, day: int = 1) -> str:
    """Build a date from a :func:`month_number` and a day of the month."""
    return (
        f"make_date(CAST(floor(({month}) / 12) AS int), pmod({month}, 12) + 1, {day})"
    )


def is_quarter_label(label: str) -> str:
    """Check whether the label is exactly one of ``Q1`` to ``Q4``."""
    return f"{label} IN ('Q1', 'Q2', 'Q3', 'Q4')"


def quarter_number(label: str) -> str:
    """Parse a stored quarter label, with or without the ``Q`` prefix, as an integer from 1 to 4; null if invalid."""
    return f"if({matches(label, 'Q?[1-4]')}, try_cast(right({label}, 1) AS int), NULL)"
