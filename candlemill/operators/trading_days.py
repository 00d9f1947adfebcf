"""Trading calendar utilities: trading days, gap detection and trade date resolution.

Calendars have one row per day regardless of the number of stocks, so they are safe to sort in a single partition
and to broadcast.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.sql import is_in, literal, literals

GAP_LOOKBACK = 5

_SATURDAY = 5


def list_weekdays(start: date, end: date) -> list[date]:
    """List the weekdays (Monday to Friday) from ``start`` to ``end``, inclusive."""
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < _SATURDAY]


def list_recent_weekdays(as_of: date, num_days: int) -> list[date]:
    """List the last ``num_days`` weekdays on or before ``as_of``, in descending order."""
    days = (as_of - timedelta(offset) for offset in count())
    return list(
        islice((day for day in days if day.weekday() < _SATURDAY), max(num_days, 0))
    )


def create_dates_df(
    spark: SparkSession, dates: Collection[date], date_col: str
) -> DataFrame:
    """Create a single-column DataFrame from ``dates``."""
    return spark.sql(
        f"SELECT explode(CAST(array({literals(dates)}) AS array<date>)) AS {date_col}"
    )


def build_calendar(
    spark: SparkSession, start: date, end: date, date_col: str
) -> DataFrame:
    """Build a date spine from ``start`` to ``end``, inclusive. It is empty if ``start`` is after ``end``."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    return offsets.selectExpr(
        f"date_add({literal(start)}, CAST(id AS int)) AS {date_col}"
    )


def collect_trade_dates(df: DataFrame, newest: int | None = None) -> list[date]:
    """Collect distinct trade dates in ascending order. If ``newest`` is set, keep only that many of the latest."""
    dates_df = df.select("trade_date").distinct()
    selected = (
        dates_df
        if newest is None
        else dates_df.orderBy(F.desc("trade_date")).limit(newest)
    )
    return sorted(row.trade_date for row in selected.collect())


def filter_to_date_range_of(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the trade date range of ``reference_df``, so that a join scans and shuffles less data."""
    min_date, max_date = (
        reference_df.agg(agg_func("trade_date")).scalar() for agg_func in (F.min, F.max)
    )
    return df.filter(F.col("trade_date").between(min_date, max_date))


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct trade dates with a 1-based ``day_no``, ``previous_day`` and ``next_day``."""
    dates_df = df.select("trade_date").distinct()
    return dates_df.selectExpr(
        "trade_date",
        "row_number() OVER (ORDER BY trade_date) AS day_no",
        "lag(trade_date) OVER (ORDER BY trade_date) AS previous_day",
        "lead(trade_date) OVER (ORDER BY trade_date) AS next_day",
    )


def with_trading_day(df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Join ``df`` to the calendar that :func:`build_trading_calendar` derives from ``market_df``."""
    return df.join(F.broadcast(build_trading_calendar(market_df)), "trade_date")


def with_date_bucket(df: DataFrame, boundaries: Collection[date]) -> DataFrame:
    """Bucket rows by trade date between consecutive ``boundaries``, adding the upper bound as ``stretch_end``.

    Buckets are right-inclusive. The column is null on or before the first boundary and after the last.
    """
    buckets = (
        create_dates_df(df.sparkSession, set(boundaries), "stretch_end")
        .selectExpr(
            "stretch_end",
            "date_add(lag(stretch_end) OVER (ORDER BY stretch_end), 1) AS start",
        )
        .selectExpr(
            "stretch_end", "explode(sequence(start, stretch_end)) AS trade_date"
        )
    )
    return df.join(F.broadcast(buckets), "trade_date", "left")


def resolve_trade_dates(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return the bar count, previous trading day and resolved trade date for each day from ``start`` to ``end``.

    A day with bars resolves to itself; any other falls back to the previous trading day. If there is no earlier
    trading day, the previous calendar day is used instead.
    """
    bar_counts = (
        bars.filter(f"trade_date <= {literal(end)}")
        .groupBy(F.expr("trade_date AS request_date"))
        .count()
    )
    preceding_window = (
        "ORDER BY request_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    previous_trading_day = (
        f"max(if(count > 0, request_date, NULL)) OVER ({preceding_window})"
    )
    return (
        build_calendar(bars.sparkSession, start, end, "request_date")
        .join(bar_counts, "request_date", "full")
        .selectExpr(
            "request_date",
            "coalesce(count, 0) AS bars",
            f"coalesce({previous_trading_day}, date_sub(request_date, 1)) AS previous_trading_day",
        )
        .filter(f"request_date >= {literal(start)}")
        .selectExpr(
            "*", "if(bars > 0, request_date, previous_trading_day) AS resolved_date"
        )
    )


def list_gap_candidates(
    as_of: date, lookback: int = GAP_LOOKBACK, *, exclude_as_of: bool = False
) -> list[date]:
    """List the dates to check for missing data.

    Takes the last ``lookback`` weekdays and drops the oldest. With ``exclude_as_of``, intended for runs before market
    close, drops the most recent instead.
    """
    weekdays = list_recent_weekdays(as_of, lookback)
    return weekdays[1:] if exclude_as_of else weekdays[:-1]


def find_gap_dates(
    bars: DataFrame,
    as_of: date,
    lookback: int = GAP_LOOKBACK,
    *,
    exclude_as_of: bool = False,
) -> DataFrame:
    """Return dates from :func:`list_gap_candidates` that have no bars. Holidays are not distinguished from outages."""
    candidate_dates = list_gap_candidates(as_of, lookback, exclude_as_of=exclude_as_of)
    traded_dates = (
        bars.filter(is_in("trade_date", candidate_dates))
        .select("trade_date")
        .distinct()
    )
    return create_dates_df(bars.sparkSession, candidate_dates, "trade_date").join(
        traded_dates, "trade_date", "left_anti"
    )


def stock_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each stock's bars, which indicate a halt or data to backfill."""
    by_stock = "OVER (PARTITION BY stock_code ORDER BY day_no)"
    return (
        with_trading_day(bars, bars)
        .selectExpr(
            "stock_code",
            f"lag(next_day) {by_stock} AS gap_start",
            "previous_day AS gap_end",
            f"day_no - lag(day_no) {by_stock} - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )
