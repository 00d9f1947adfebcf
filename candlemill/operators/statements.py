"""Pivot long-format financial statements (one record per date and line item) to wide format and compute margins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from candlemill.functions.numbers import to_two_places
from candlemill.functions.periods import parse_iso_date
from candlemill.functions.sql import exprs, let, literal
from candlemill.operators.merge import last_per_key
from candlemill.sources.layouts import EARNINGS, STATEMENTS
from candlemill.sources.payloads import FEED_ORDER, parse_statements
from candlemill.sources.tables import AMOUNT, PERCENT, PRICE, STOCK_QUARTER

# Maps each output column to its record type in the statement feed.
LINE_ITEMS = {
    "revenue": "Revenue",
    "gross_profit": "GrossProfit",
    "operating_income": "OperatingIncome",
    "pretax_income": "PreTaxIncome",
    "aftertax_income": "IncomeAfterTaxes",
    "eps": "EPS",
}

_MARGIN_ITEMS = {
    "gross_margin": "gross_profit",
    "operating_margin": "operating_income",
    "pretax_margin": "pretax_income",
    "aftertax_margin": "aftertax_income",
}
_PAYLOAD_ORDER = ("fetched_at", "payload_id")


def parse_statement_records(
    payloads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Parse usable statement payloads into records with valid dates, optionally bounded by ``start`` and ``end``."""
    return extract_dated_records(parse_statements(payloads), start, end)


def extract_dated_records(
    statements: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Extract records with valid dates within the optional inclusive bounds ``start`` and ``end``.

    Takes already parsed payloads, for jobs that also need the rejects.
    """
    date_filters = [
        f"day {op} {literal(bound)}"
        for op, bound in ((">=", start), ("<=", end))
        if bound
    ]
    is_in_range = " AND ".join(["day IS NOT NULL", *date_filters])
    # A plain filter would re-parse the date for each bound.
    date_array = let(
        "day", parse_iso_date("record.date"), f"if({is_in_range}, array(day), NULL)"
    )
    exploded = statements.selectExpr(
        *_PAYLOAD_ORDER, "request_code", "posexplode(records) AS (position, record)"
    )
    return exploded.selectExpr(
        *_PAYLOAD_ORDER,
        "position + 1 AS row_no",
        "request_code AS stock_code",
        f"explode({date_array}) AS statement_date",
        "record.type AS item",
        "record.value AS value",
    )


def build_wide_statements(records: DataFrame) -> DataFrame:
    """Pivot line items to one row per stock and statement date, using the latest payload containing that date."""
    latest = last_per_key(
        _pivot_line_items(records), ["stock_code", "statement_date"], _PAYLOAD_ORDER
    )
    return latest.selectExpr(
        "stock_code", "statement_date", "fiscal_year", "fiscal_quarter", *LINE_ITEMS
    )


def statement_margins(records: DataFrame, revenue_unit: int = 1) -> DataFrame:
    """Return revenue, four margins as percentages of revenue, and EPS per stock and quarter.

    Uses the latest payload for the quarter and, within it, the date whose first record comes last. A margin is null if
    its numerator or denominator is missing or zero. Revenue is divided by ``revenue_unit``: pass 1,000,000 to match
    the quarterly reports.
    """
    margin_exprs = (
        f"{to_two_places(f'try_divide(if({item} = 0, NULL, {item}) * 100, revenue)', PERCENT)} AS {margin}"
        for margin, item in _MARGIN_ITEMS.items()
    )
    revenue = to_two_places(f"revenue / {revenue_unit}", AMOUNT)
    return _get_latest_statement_per_quarter(records).selectExpr(
        *STOCK_QUARTER, f"{revenue} AS revenue", *margin_exprs, "eps"
    )


def earnings_per_share(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``eps``, ``source`` and payload ID per stock and quarter, preferring earnings reports over statements.

    Only each source's latest record is used. If its value is null or overflows, that source is skipped for the quarter.
    """
    sources = {
        EARNINGS: last_per_key(reports, STOCK_QUARTER, FEED_ORDER),
        STATEMENTS: _get_latest_statement_per_quarter(records),
    }
    report_eps, statement_eps = (
        df.selectExpr(
            *STOCK_QUARTER,
            f"try_cast(eps AS {PRICE}) AS eps",
            f"'{feed.name}' AS source",
            "payload_id",
        )
        for feed, df in sources.items()
    )
    valid_eps = report_eps.unionByName(statement_eps).filter("eps IS NOT NULL")
    return last_per_key(valid_eps, STOCK_QUARTER, [f"source = '{EARNINGS.name}'"])


def _get_latest_statement_per_quarter(records: DataFrame) -> DataFrame:
    """Deduplicate statements per stock and quarter by latest payload, breaking ties by highest ``first_row_no``."""
    return last_per_key(
        _pivot_line_items(records), STOCK_QUARTER, [*_PAYLOAD_ORDER, "first_row_no"]
    )


def _pivot_line_items(records: DataFrame) -> DataFrame:
    """Pivot to one row per payload and date, keeping the last value of each line item even if it is null."""
    item_exprs = (
        f"max_by(value, if(item = {literal(item)}, row_no, NULL)) AS {name}"
        for name, item in LINE_ITEMS.items()
    )
    return (
        records.groupBy(*_PAYLOAD_ORDER, "stock_code", "statement_date")
        .agg(*exprs(*item_exprs, "min(row_no) AS first_row_no"))
        .selectExpr(
            "*",
            "year(statement_date) AS fiscal_year",
            "'Q' || CAST(quarter(statement_date) AS string) AS fiscal_quarter",
        )
    )
