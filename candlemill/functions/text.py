"""Expressions for cleaning feed cells and parsing CSV text."""

from __future__ import annotations

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))
_BYTE_ORDER_MARK = chr(0xFEFF)

# Possessive quantifiers prevent backtracking, so long records cannot cause a stack overflow.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_CELL_CONTENT_PATTERN = rf'"?((?<="){_QUOTED_CONTENT_PATTERN}(?="\s*+,)|[^,]*+)[^,]*+,'


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A{pattern}\z')"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, '{_WHITESPACE_CHARS}')"


def split_csv_records(body: str) -> str:
    """Split CSV text into records, preserving quoted line breaks and skipping blank lines."""
    return f"regexp_extract_all(TRIM(LEADING '{_BYTE_ORDER_MARK}' FROM {body}), r'{_RECORD_PATTERN}', 0)"


def split_csv_cells(record: str) -> str:
    """Split a CSV record into a variable-length array of cells. Clean each with :func:`clean_csv_cell`."""
    return f"regexp_extract_all({record} || ',', r'{_CELL_CONTENT_PATTERN}', 1)"


def clean_csv_cell(cell: str) -> str:
    """Unescape doubled quotes in a CSV cell, then trim whitespace and any remaining leading or trailing quotes."""
    unescaped = f"""replace({cell}, '""', '"')"""
    return f"""btrim({trim_whitespace(unescaped)}, '"')"""
