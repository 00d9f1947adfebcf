"""Price lookups and per-stock statistics, computed for all stocks at once.

To query specific stocks, filter the result on ``stock_code``: Spark pushes the predicate down to the scan.
A stock has at most one bar per day, so per-stock window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import to_cents, percent_change, to_two_places
from candlemill.functions.sql import exprs, is_in, literal, literals
from candlemill.functions.statistics import clip
from candlemill.operators.ranking import top_overall, top_per_group
from candlemill.operators.trading_days import with_date_bucket, filter_to_date_range_of
from candlemill.sources.tables import BAR_VALUES, CHANGE, STOCK_DAY

BY_STOCK = "PARTITION BY stock_code ORDER BY trade_date"

# An n-day lookback spans twice as many calendar days, to allow for weekends and holidays.
LOOKBACK_FACTOR = 2
# The exchange's daily price limit. Larger moves are splits or feed errors, which would dominate any correlation.
DAILY_LIMIT = 0.1


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close. Only these are used to compute changes and returns."""
    return bars.filter("close_price > 0")


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` to priced bars, regardless of its age, and drop bars that have none."""
    lagged = filter_priced_bars(bars).selectExpr(
        "*", f"lag(close_price) OVER ({BY_STOCK}) AS previous_close"
    )
    return lagged.filter("previous_close IS NOT NULL")


def get_current_and_previous_closes(
    bars: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Return the close and volume of priced bars on ``dates`` and of each stock's last priced bar before each date.

    A previous close can be arbitrarily old, so the lookback cannot be limited. Only each stock's last bar between two
    requested dates is needed, and map-side aggregation selects it, so the history is scanned but not shuffled.
    """
    closes = filter_priced_bars(bars).selectExpr(*STOCK_DAY, "close_price", "volume")
    date_filter = is_in("trade_date", dates)
    earlier_closes = closes.filter(
        f"trade_date < {literal(max(dates, default=None))} AND NOT {date_filter}"
    )
    closes_by_bucket = with_date_bucket(earlier_closes, dates).groupBy(
        "stock_code", "stretch_end"
    )
    return closes.filter(date_filter).unionByName(
        closes_by_bucket.agg(*_latest_bar_aggs("close_price", "volume")).drop(
            "stretch_end"
        )
    )


def compute_daily_returns(bars: DataFrame, limit: float | None = None) -> DataFrame:
    """Compute ``day_return`` as the fractional change from the previous close, optionally clipped to +/- ``limit``."""
    return_expr = f"({to_cents('close_price')} / {to_cents('previous_close')} - 1)"
    return with_previous_close(bars).selectExpr(
        *STOCK_DAY,
        f"{clip(return_expr, limit) if limit else return_expr} AS day_return",
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each stock, even if it has no valid close."""
    return bars.groupBy("stock_code").agg(*_latest_bar_aggs(*BAR_VALUES))


def get_bars_on_dates(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Return bars for the requested (stock_code, trade_date) pairs, deduplicating requests before the shuffle."""
    requested_keys = requests.selectExpr(*STOCK_DAY).distinct()
    return (
        filter_to_date_range_of(bars, requests)
        .join(requested_keys, list(STOCK_DAY), "left_semi")
        .selectExpr(*STOCK_DAY, *BAR_VALUES)
    )


def resolve_bar_requests(
    requests: DataFrame, stocks: DataFrame, bars: DataFrame
) -> DataFrame:
    """Join each request to its stock name and its bar on ``request_date``, or the latest bar if the date is null.

    ``outcome`` is ``found``, ``no_bar`` or ``unknown_stock``. Each distinct stock and date is looked up once, and
    Spark can split skewed partitions when joining the results back to the requests.
    """
    dated_requests = requests.filter("request_date IS NOT NULL").selectExpr(
        "stock_code", "request_date AS trade_date"
    )
    undated_requests = (
        requests.filter("request_date IS NULL").select("stock_code").distinct()
    )
    dated_bars = get_bars_on_dates(bars, dated_requests).selectExpr(
        "*", "trade_date AS asked_date"
    )
    latest_bars = get_latest_bars(bars).join(
        undated_requests, "stock_code", "left_semi"
    )
    matched_bars = dated_bars.unionByName(
        latest_bars, allowMissingColumns=True
    ).withColumnRenamed("stock_code", "asked_code")
    outcome = "CASE WHEN trade_date IS NOT NULL THEN 'found' WHEN is_known THEN 'no_bar' ELSE 'unknown_stock' END"
    return (
        requests.select("request_id", "stock_code", "request_date")
        .join(
            stocks.selectExpr("stock_code", "stock_name", "true AS is_known"),
            "stock_code",
            "left",
        )
        .join(
            matched_bars.hint("rebalance"),
            F.expr("stock_code = asked_code AND request_date <=> asked_date"),
            "left",
        )
        .selectExpr(
            "request_id",
            "stock_code",
            "request_date",
            f"{outcome} AS outcome",
            "stock_name",
            "trade_date",
            *BAR_VALUES,
        )
    )


def get_bars_between(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return bars from ``start`` to ``end`` inclusive, numbered chronologically per stock in ``bar_no``."""
    bars_in_range = bars.filter(
        f"trade_date BETWEEN {literal(start)} AND {literal(end)}"
    )
    return bars_in_range.selectExpr(
        *STOCK_DAY, f"row_number() OVER ({BY_STOCK}) AS bar_no", *BAR_VALUES
    )


def get_lookback_bars(
    bars: DataFrame,
    as_of: date,
    days: Sequence[int],
    lookback_factor: int = LOOKBACK_FACTOR,
) -> DataFrame:
    """For each n in ``days``, return each stock's latest bar at least ``lookback_factor * n`` days before ``as_of``."""
    cutoff = f"date_sub({literal(as_of)}, {lookback_factor} * days_back)"
    return (
        bars.filter(
            f"trade_date <= {literal(as_of - timedelta(lookback_factor * min(days)))}"
        )
        .selectExpr("*", f"explode(array({literals(sorted(set(days)))})) AS days_back")
        .filter(f"trade_date <= {cutoff}")
        .groupBy("stock_code", "days_back")
        .agg(*_latest_bar_aggs(*BAR_VALUES))
    )


def period_return(
    bars: DataFrame, as_of: date, days: int = 30, lookback_factor: int = LOOKBACK_FACTOR
) -> DataFrame:
    """Compute each stock's percent return from its close ``days`` ago (see :func:`get_lookback_bars`) to its latest."""
    prices = _get_latest_and_base_closes(
        bars, f"trade_date <= {literal(as_of - timedelta(lookback_factor * days))}"
    )
    return_expr = percent_change("current_price", "previous_price", half_even=True)
    return prices.selectExpr(
        "stock_code", "current_price", "previous_price", f"{return_expr} AS return_pct"
    )


def get_top_movers(
    bars: DataFrame, stocks: DataFrame, *, rising: bool, size: int = 10
) -> DataFrame:
    """Return the known stocks that rose (or fell) most on the latest market date, relative to their previous bar.

    Null returns caused by a missing close sort higher than all other values.
    """
    bars_with_market_date = bars.withColumn(
        "market_date", bars.agg(F.max("trade_date")).scalar()
    )
    returns = (
        _get_latest_and_base_closes(
            bars_with_market_date,
            "trade_date < market_date",
            "bool_or(trade_date = market_date) AS is_current",
        )
        .filter("is_current")
        .join(stocks, "stock_code")
        .selectExpr(
            "*", f"{percent_change('current_price', 'previous_price')} AS return_pct"
        )
    )
    return_order = (
        F.desc_nulls_first("return_pct") if rising else F.asc_nulls_last("return_pct")
    )
    ranked = top_overall(
        returns, [return_order, F.asc("stock_code")], size, "list_rank"
    )
    return ranked.selectExpr(
        "list_rank",
        "stock_code",
        "stock_name",
        "current_price",
        "previous_price",
        "return_pct",
    )


def compute_volatility(bars: DataFrame, window: int = 30) -> DataFrame:
    """Compute the mean and population standard deviation of percent returns over each stock's last ``window`` bars.

    A null close or a zero base price gives a null return; gaps are not filled. Stocks with a single bar are omitted.
    """
    recent_bars = top_per_group(bars, ["stock_code"], "trade_date DESC", window, "age")
    close_cents = to_cents("close_price")
    return (
        recent_bars.selectExpr(
            "*",
            f"lead({close_cents}) OVER (PARTITION BY stock_code ORDER BY trade_date DESC) AS base",
        )
        .selectExpr(
            "stock_code", f"try_divide(({close_cents} - base) * 100, base) AS change"
        )
        .groupBy("stock_code")
        .agg(
            *exprs(
                "count(*) AS bars",
                "CAST(count(change) AS int) AS return_count",
                f"{to_two_places('avg(change)', CHANGE)} AS mean_return",
                f"{to_two_places('stddev_pop(change)', CHANGE)} AS volatility",
            )
        )
        .filter("bars > 1")
        .drop("bars")
    )


def compute_volume_stats(
    bars: DataFrame, stocks: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Compute each known stock's mean, min and max volume over the last ``days`` days (null if missing or zero)."""
    total_volume = "sum(CAST(volume AS decimal(19,0)))"
    volume_stats = (
        bars.filter(
            f"trade_date >= {literal(as_of - timedelta(days))} AND volume IS NOT NULL"
        )
        .groupBy("stock_code")
        .agg(
            *exprs(
                f"if({total_volume} = 0, NULL, {total_volume} DIV count(*)) AS avg_volume",
                "nullif(min(volume), 0) AS min_volume",
                "nullif(max(volume), 0) AS max_volume",
            )
        )
    )
    return stocks.select("stock_code").join(volume_stats, "stock_code", "left")


def _latest_bar_aggs(*columns: str) -> list[Column]:
    """Build aggregate expressions for a group's latest trade date and the values of ``columns`` on that date."""
    return exprs(
        "max(trade_date) AS trade_date",
        *(f"max_by({name}, trade_date) AS {name}" for name in columns),
    )


def _get_latest_and_base_closes(
    bars: DataFrame, base_condition: str, *extra_aggs: str
) -> DataFrame:
    """Return each stock's latest close and its base close, taken from the latest bar matching ``base_condition``.

    Stocks with no matching bar or a base close of zero are omitted.
    """
    return (
        bars.groupBy("stock_code")
        .agg(
            *exprs(
                "max_by(close_price, trade_date) AS current_price",
                f"max_by(close_price, if({base_condition}, trade_date, NULL)) AS previous_price",
                f"bool_or({base_condition}) AS has_earlier",
                *extra_aggs,
            )
        )
        .filter("has_earlier AND (previous_price = 0) IS NOT TRUE")
    )
