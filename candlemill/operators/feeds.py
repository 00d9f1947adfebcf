"""Transform parsed feed rows to match their target tables.

The ``*_rows`` functions return all valid rows, including duplicates, along with their lineage columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs, literals, struct
from candlemill.operators.merge import last_per_key
from candlemill.sources import layouts
from candlemill.sources.payloads import FEED_ORDER, feed_filter, sound_rows
from candlemill.sources.tables import (
    BAR_VALUES,
    FLOW_VALUES,
    MARGINS,
    PRICES,
    REVENUE_VALUES,
    STOCK_DAY,
    STOCK_QUARTER,
)

QUARTER_PERIOD = "CAST(fiscal_year AS string) || fiscal_quarter"


def quote_rows(rows: DataFrame) -> DataFrame:
    """Select listed and OTC quotes, using the request date because dates in response bodies are unreliable."""
    market_expr = f"if({feed_filter([layouts.LISTED_QUOTES])}, 'TSE', 'TPEx') AS market"
    return sound_rows(rows, layouts.QUOTE_FEEDS).selectExpr(
        *FEED_ORDER,
        market_expr,
        "stock_code",
        "stock_name",
        "request_date AS trade_date",
        *BAR_VALUES,
    )


def select_flow_rows(rows: DataFrame) -> DataFrame:
    """Select institutional net buying, filling nulls with zero. The total is as reported, not recomputed."""
    flows = (f"coalesce({name}, 0) AS {name}" for name in FLOW_VALUES)
    return sound_rows(rows, [layouts.FLOWS]).selectExpr(
        *FEED_ORDER, "stock_code", "request_date AS trade_date", *flows
    )


def revenue_rows(rows: DataFrame) -> DataFrame:
    """Select monthly revenue reports, preserving the reported growth rates and the source month format."""
    return sound_rows(rows, [layouts.REVENUE]).selectExpr(
        *FEED_ORDER,
        "stock_code",
        "year_month",
        "report_date",
        "stock_name",
        "industry",
        *REVENUE_VALUES,
    )


def select_otc_revenue_rows(rows: DataFrame) -> DataFrame:
    """Select OTC monthly revenue, with the month formatted as ``yyyy-mm``."""
    reports = sound_rows(rows, [layouts.OTC_REVENUE])
    return reports.selectExpr(
        *FEED_ORDER, "stock_code", "iso_month AS year_month", "revenue"
    )


def select_margin_rows(rows: DataFrame) -> DataFrame:
    """Select quarterly revenue (in millions) and margins."""
    return sound_rows(rows, [layouts.MARGINS]).selectExpr(
        *FEED_ORDER,
        *STOCK_QUARTER,
        "report_date",
        "stock_name",
        "revenue_millions AS revenue",
        *MARGINS,
    )


def select_earnings_rows(rows: DataFrame) -> DataFrame:
    """Select quarterly earnings per share and unscaled revenue."""
    return sound_rows(rows, [layouts.EARNINGS]).selectExpr(
        *FEED_ORDER, *STOCK_QUARTER, "eps", "revenue_abs"
    )


def join_margins_with_earnings(margins: DataFrame, earnings: DataFrame) -> DataFrame:
    """Left join the latest margins record to the latest earnings record for each company and quarter."""
    latest_margins, latest_earnings = (
        last_per_key(df, STOCK_QUARTER, FEED_ORDER).drop(*FEED_ORDER)
        for df in (margins, earnings)
    )
    return latest_margins.drop("report_date").join(
        latest_earnings, list(STOCK_QUARTER), "left"
    )


def quote_corrections(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bars that loading the quotes would change, with a change type of ``new``, ``prices`` or ``volume``."""
    stored_bars = bars.selectExpr(*STOCK_DAY, f"{struct(*BAR_VALUES)} AS stored")
    prices_match = " AND ".join(f"{price} <=> stored.{price}" for price in PRICES)
    change_type = f"""CASE WHEN stored IS NULL THEN 'new' WHEN NOT ({prices_match}) THEN 'prices'
                      WHEN NOT volume <=> stored.volume THEN 'volume' END"""
    return (
        last_per_key(quotes, STOCK_DAY, FEED_ORDER)
        .join(stored_bars, list(STOCK_DAY), "left")
        .selectExpr(
            *STOCK_DAY,
            f"{change_type} AS change",
            "stored.close_price AS stored_close",
            "close_price",
            "stored.volume AS stored_volume",
            "volume",
            "payload_id",
        )
        .filter("change IS NOT NULL")
    )


def summarize_report_periods(rows: DataFrame) -> DataFrame:
    """Count valid rows, and their distinct stocks and payloads, per report feed and month or quarter."""
    counts = (
        "count(*) AS sound_rows",
        "count(DISTINCT stock_code) AS stocks",
        "count(DISTINCT payload_id) AS payloads",
    )
    period = F.expr(f"coalesce(year_month, {QUARTER_PERIOD}) AS period")
    return (
        sound_rows(rows, layouts.REPORT_FEEDS)
        .groupBy("feed", period)
        .agg(*exprs(*counts))
    )


def find_conflicting_quotes(quotes: DataFrame) -> DataFrame:
    """Find (stock, date) keys quoted by both markets' feeds, where the stored bar depends on fetch order."""
    conflict_flags = quotes.groupBy(*STOCK_DAY).agg(
        F.expr("min(market) <> max(market) AS is_contested")
    )
    return conflict_flags.filter("is_contested")


def get_requested_dates(
    payloads: DataFrame, feeds: Sequence[layouts.Feed] = layouts.DAILY_FEEDS
) -> DataFrame:
    """Return the distinct ``request_date`` values across the given daily feeds."""
    return (
        payloads.filter(f"{feed_filter(feeds)} AND request_date IS NOT NULL")
        .select("request_date")
        .distinct()
    )


def summarize_daily_outcomes(
    dates: DataFrame,
    payloads: DataFrame,
    rows: DataFrame,
    feeds: Sequence[layouts.Feed] = layouts.DAILY_FEEDS,
) -> DataFrame:
    """Return the payload count, valid row count and status of each daily feed for each ``request_date`` in ``dates``.

    The status is ``ok`` if the feed returned any valid row and ``fail`` otherwise, so holidays count as failures.
    """
    key_cols = ["request_date", "feed"]
    feed_names = literals(feed.name for feed in feeds)
    expected = dates.selectExpr(
        "request_date", f"explode(array({feed_names})) AS feed", "true AS is_expected"
    )
    landed = payloads.filter(feed_filter(feeds)).select(*key_cols, "payload_id")
    parsed = sound_rows(rows, feeds).select(*key_cols, "row_no")
    agg_exprs = (
        "any(is_expected) AS is_expected",
        "count(DISTINCT payload_id) AS payloads",
        "count(row_no) AS parsed",
    )
    return (
        expected.unionByName(landed, allowMissingColumns=True)
        .unionByName(parsed, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*exprs(*agg_exprs))
        .filter("is_expected")
        .selectExpr(
            *key_cols,
            "payloads",
            "parsed AS records_fetched",
            "if(parsed > 0, 'ok', 'fail') AS status",
        )
    )
