"""Trade-level reports.

Trades can be heavily skewed by stock, so nothing here sorts or collects a stock's trades in a single task. Every
metric is an aggregate, a sketch or a top-k that is reduced map-side before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import to_cents, percent_change, rounded_ratio
from candlemill.functions.sql import exprs
from candlemill.functions.text import matches
from candlemill.operators.prices import get_current_and_previous_closes
from candlemill.operators.ranking import top_overall, top_per_group
from candlemill.operators.trading_days import (
    collect_trade_dates,
    filter_to_date_range_of,
)
from candlemill.sources.tables import STOCK_DAY

IS_EXECUTED = "price > 0 AND quantity > 0"
ALERT_LIMIT_PCT = 10

_TRADE_COLUMNS = ("trade_id", "stock_code", "traded_at", "price", "quantity", "side")
# 2**14 registers give a standard error of about 0.8 percent.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Keeps the error of each estimated count below 0.03 percent of the total row count.
_FREQUENT_ITEM_COUNTERS = 10_000


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add ``trade_date``, the calendar date of ``traded_at``."""
    return trades.selectExpr("*", "CAST(traded_at AS date) AS trade_date")


def filter_buys_and_sells(trades: DataFrame) -> DataFrame:
    """Keep trades whose side is buy or sell, ignoring ASCII case and surrounding spaces, and add an ``is_buy`` flag."""
    return trades.filter(matches("side", " *(?i:buy|sell) *")).selectExpr(
        "*", "lower(trim(side)) = 'buy' AS is_buy"
    )


def get_latest_trades(trades: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` trades market-wide (``list_scope`` all) and per stock (``list_scope`` stock).

    The market-wide list is a subset of the per-stock lists, so both come from one scan and one shuffle.
    """
    trades = trades.selectExpr(*_TRADE_COLUMNS)
    per_stock = top_per_group(
        trades, ["stock_code"], "traded_at DESC, trade_id DESC", limit, "list_rank"
    )
    overall = top_overall(
        per_stock, [F.desc("traded_at"), F.desc("trade_id")], limit, "list_rank"
    )
    combined = overall.withColumn("list_scope", F.lit("all")).unionByName(
        per_stock.withColumn("list_scope", F.lit("stock"))
    )
    return combined.selectExpr("list_scope", "list_rank", *_TRADE_COLUMNS)


def trades_against_bars(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute trade count, quantity, VWAP and the number of trades outside the bar's price range per stock and day.

    Trades are pre-aggregated by price before the join; the tick size keeps the number of daily price levels low.
    """
    dated_trades = with_trade_date(trades)
    price_levels = dated_trades.groupBy(*STOCK_DAY, "price").agg(
        *exprs("count(*) AS trades", "sum(quantity) AS quantity")
    )
    bar_ranges = filter_to_date_range_of(bars, dated_trades).selectExpr(
        *STOCK_DAY, "low_price", "high_price", "true AS has_bar"
    )
    out_of_range_count = "if(low_price IS NULL OR high_price IS NULL, NULL, if(price BETWEEN low_price AND high_price, 0, trades))"
    return (
        price_levels.join(bar_ranges, list(STOCK_DAY), "left")
        .groupBy(*STOCK_DAY)
        .agg(
            *exprs(
                "sum(trades) AS trades",
                "sum(quantity) AS quantity",
                f"{rounded_ratio('sum(price * quantity)', 'sum(quantity)', 18)} AS vwap",
                "bool_or(has_bar IS TRUE) AS has_bar",
                f"sum({out_of_range_count}) AS outside_range",
            )
        )
    )


def build_arrival_report(trades: DataFrame) -> DataFrame:
    """Report total, duplicate and late-arriving trade counts and the maximum delay per trading day.

    A duplicate is the same trade under a new ID. A trade is late if it arrived after its trade date.
    """
    days_late = "datediff(CAST(created_at AS date), CAST(traded_at AS date))"
    trade_counts = trades.groupBy(
        "stock_code", "traded_at", "price", "quantity", "side"
    ).agg(
        *exprs(
            "count(*) AS copies",
            f"count_if({days_late} > 0) AS late",
            f"max({days_late}) AS days_late",
        )
    )
    return (
        with_trade_date(trade_counts)
        .groupBy("trade_date")
        .agg(
            *exprs(
                "sum(copies) AS trades",
                "sum(copies - 1) AS repeated_trades",
                "sum(late) AS late_trades",
                "greatest(max(days_late), 0) AS max_days_late",
            )
        )
    )


def find_limit_breach_days(
    trades: DataFrame, bars: DataFrame, limit_pct: int = ALERT_LIMIT_PCT
) -> DataFrame:
    """Find stock-days with a trade more than ``limit_pct`` percent from ``previous_close``, regardless of its age.

    The close is looked up once per stock and day, and compared only with the day's minimum and maximum trade prices.
    """
    dated_trades = with_trade_date(trades)
    daily_ranges = dated_trades.groupBy(*STOCK_DAY).agg(
        *exprs("min(price) AS cheapest", "max(price) AS dearest")
    )
    # Trade rows sort before the same day's bar, so their window frame contains only earlier closes.
    running_window = "PARTITION BY stock_code ORDER BY trade_date, close_price NULLS FIRST ROWS UNBOUNDED PRECEDING"
    return (
        daily_ranges.unionByName(
            get_current_and_previous_closes(bars, collect_trade_dates(dated_trades)),
            allowMissingColumns=True,
        )
        .selectExpr(
            "*",
            f"last(close_price) IGNORE NULLS OVER ({running_window}) AS previous_close",
        )
        .filter(
            f"{_exceeds_limit('cheapest', limit_pct)} OR {_exceeds_limit('dearest', limit_pct)}"
        )
        .selectExpr(*STOCK_DAY, "previous_close")
    )


def price_alerts(
    trades: DataFrame, breach_days: DataFrame, limit_pct: int = ALERT_LIMIT_PCT
) -> DataFrame:
    """Return trades that breach the limit on days from :func:`find_limit_breach_days`, with their percent change."""
    move_pct = f"{percent_change('price', 'previous_close')} AS move_pct"
    alerts = (
        with_trade_date(trades)
        .join(breach_days, list(STOCK_DAY))
        .filter(_exceeds_limit("price", limit_pct))
    )
    return alerts.selectExpr(
        "trade_id", "stock_code", "traded_at", "price", "previous_close", move_pct
    )


def _exceeds_limit(price_col: str, limit_pct: int) -> str:
    return f"abs({to_cents(price_col)} - {to_cents('previous_close')}) * 100 > {limit_pct} * {to_cents('previous_close')}"


def estimate_trade_value_quantiles(trades: DataFrame) -> DataFrame:
    """Return each stock's trade count and approximate p50, p90 and p99 of trade value (price times quantity)."""
    trade_value = f"{to_cents('price')} * quantity / 100"
    return (
        trades.filter(IS_EXECUTED)
        .groupBy("stock_code")
        .agg(
            *exprs(
                "count(*) AS trades",
                f"percentile_approx({trade_value}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q",
            ),
        )
        .selectExpr("stock_code", "trades", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def estimate_active_stocks(trades: DataFrame, window_days: int = 30) -> DataFrame:
    """Return daily trade counts and approximate distinct stock counts for the day and the trailing ``window_days``.

    Each day is aggregated into one HyperLogLog sketch. The rolling count merges sketches without rescanning trades.
    """
    sketch = f"hll_sketch_agg(xxhash64(stock_code), {_DISTINCT_SKETCH_BITS}) AS stocks"
    return (
        trades.groupBy(F.expr("CAST(traded_at AS date) AS day"))
        .agg(*exprs("count(*) AS trades", sketch))
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(F.expr("date_add(day, age) AS trade_date"))
        .agg(
            *exprs(
                "max(if(age = 0, trades, NULL)) AS trades",
                "max(if(age = 0, hll_sketch_estimate(stocks), NULL)) AS day_stocks",
                "hll_sketch_estimate(hll_union_agg(stocks)) AS month_stocks",
            )
        )
        .filter("trades IS NOT NULL")
    )


def find_most_traded_stocks(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find stocks with at least ``min_share`` of each week's trades, using frequent-items sketches.

    Partial sketches are merged by hour first, because grouping by week alone would limit parallelism.
    The threshold is 10 percent below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1.1 / threshold)
    num_counters = max(_FREQUENT_ITEM_COUNTERS, 80 * top_k)
    return (
        trades.selectExpr(
            "stock_code",
            "trunc(CAST(traded_at AS date), 'week') AS week_start",
            "weekday(traded_at) * 24 + hour(traded_at) AS hour",
        )
        .groupBy("week_start", "hour")
        .agg(
            *exprs(
                "count(*) AS trades",
                f"approx_top_k_accumulate(stock_code, {num_counters}) AS sketch",
            )
        )
        .groupBy("week_start")
        .agg(
            *exprs(
                "sum(trades) AS week_trades",
                f"approx_top_k_combine(sketch, {num_counters}) AS sketch",
            )
        )
        .selectExpr("*", f"approx_top_k_estimate(sketch, {top_k}) AS leaders")
        .selectExpr("week_start", "week_trades", "inline(leaders)")
        .filter(f"count >= {threshold}D * week_trades")
        .selectExpr(
            "week_start",
            "item AS stock_code",
            "week_trades",
            "count AS estimated_trades",
        )
    )
