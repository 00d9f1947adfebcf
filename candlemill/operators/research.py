"""Return analytics: index beta and correlation, industry returns, momentum and revenue event studies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import basis_point_change, to_cents
from candlemill.functions.periods import (
    day_in_month,
    is_roc_month,
    month_number,
    month_number_of,
)
from candlemill.functions.sql import exprs, literal
from candlemill.functions.statistics import correlation, slope
from candlemill.operators.indices import HOME_INDEX
from candlemill.operators.prices import (
    BY_STOCK,
    compute_daily_returns,
    filter_priced_bars,
)
from candlemill.operators.ranking import number_rows
from candlemill.operators.stocks import get_classified_stocks, with_industry
from candlemill.sources.tables import STOCK_DAY

MIN_PAIRS = 30
# Monthly revenue is treated as released on this day of the following month.
RELEASE_DAY = 15

# The baseline bar can be at most one week before the release.
_FIRST_BASE_DAY = RELEASE_DAY - 7
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def compute_industry_returns(
    bars: DataFrame, stocks: DataFrame, limit: float | None = None
) -> DataFrame:
    """Compute each industry's equal-weighted ``day_return``, optionally clipping stock returns to ``limit`` first."""
    stock_returns = compute_daily_returns(bars, limit).join(
        get_classified_stocks(stocks), "stock_code"
    )
    return stock_returns.groupBy("industry", "trade_date").agg(
        F.expr("avg(day_return) AS day_return")
    )


def estimate_return_quantiles(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily stock returns, in percent, per industry and month."""
    quantiles = f"percentile_approx(day_return * 100, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY}) AS q"
    return (
        with_industry(compute_daily_returns(bars), stocks)
        .groupBy("industry", F.expr("trunc(trade_date, 'month') AS month_start"))
        .agg(*exprs("count(*) AS return_count", quantiles))
        .selectExpr(
            "industry",
            "month_start",
            "return_count",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
        )
    )


def index_beta(
    bars: DataFrame,
    index_bars: DataFrame,
    symbol: str = HOME_INDEX,
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Compute each stock's beta, alpha and correlation against one index.

    Returns are computed between dates on which both the stock and the index have a close, so they cover the same
    interval. A single index has one row per day, so it is small enough to broadcast.
    """
    index_levels = filter_priced_bars(index_bars).filter(f"symbol = {literal(symbol)}")
    beta = slope("index_return", "stock_return")
    return (
        filter_priced_bars(bars)
        .selectExpr(*STOCK_DAY, f"{to_cents('close_price')} AS close")
        .join(
            F.broadcast(
                index_levels.selectExpr(
                    "trade_date", f"{to_cents('close_price')} AS level"
                )
            ),
            "trade_date",
        )
        .selectExpr(
            "stock_code",
            f"close / lag(close) OVER ({BY_STOCK}) - 1 AS stock_return",
            f"level / lag(level) OVER ({BY_STOCK}) - 1 AS index_return",
        )
        .groupBy("stock_code")
        .agg(
            *exprs(
                "count(stock_return) AS pairs",
                f"{beta} AS beta",
                f"avg(stock_return) - {beta} * avg(index_return) AS alpha",
                f"{correlation('index_return', 'stock_return')} AS correlation",
            )
        )
        .filter(f"pairs >= {min_pairs}")
    )


def compute_overnight_correlations(
    bars: DataFrame,
    stocks: DataFrame,
    index_bars: DataFrame,
    max_age_days: int = 5,
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Correlate each industry's daily return with each foreign index's previous-session return.

    Index returns are forward-filled for up to ``max_age_days`` days, which turns the as-of lookup into an equi-join.
    """
    by_symbol = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    index_returns = (
        filter_priced_bars(index_bars)
        .filter(f"symbol <> {literal(HOME_INDEX)}")
        .selectExpr(
            "symbol",
            f"{to_cents('close_price')} / lag({to_cents('close_price')}) {by_symbol} - 1 AS index_return",
            "date_add(trade_date, 1) AS first_use",
            f"least(lead(trade_date) {by_symbol}, date_add(trade_date, {max_age_days})) AS last_use",
        )
        .filter("index_return IS NOT NULL")
        .selectExpr(
            "symbol",
            "index_return",
            "explode(sequence(first_use, last_use)) AS trade_date",
        )
    )
    return (
        compute_industry_returns(bars, stocks)
        .join(index_returns, "trade_date")
        .groupBy("industry", "symbol")
        .agg(
            *exprs(
                "count(*) AS pairs",
                f"{correlation('day_return', 'index_return')} AS correlation",
            )
        )
        .filter(f"pairs >= {min_pairs}")
    )


def momentum_backtest(bars: DataFrame, signal_months: int = 3) -> DataFrame:
    """Rank stocks into monthly quintiles by trailing return and compute each quintile's next-month return.

    Quintiles use no data after their month, which avoids look-ahead bias. They are computed exactly with a
    distributed sort.
    """

    def close_at(frame_bound: str) -> str:
        return f"max(close) OVER (PARTITION BY stock_code ORDER BY month RANGE BETWEEN {frame_bound} AND {frame_bound})"

    signals = (
        filter_priced_bars(bars)
        .groupBy("stock_code", F.expr(f"{month_number_of('trade_date')} AS month"))
        .agg(F.expr(f"{to_cents('max_by(close_price, trade_date)')} AS close"))
        .selectExpr(
            "*",
            f"{close_at(f'{signal_months} PRECEDING')} AS base",
            f"{close_at('1 FOLLOWING')} AS next",
        )
        .filter("base IS NOT NULL")
        .selectExpr(
            "stock_code",
            "month",
            f"{basis_point_change('close', 'base')} AS signal",
            "(next - close) / close * 100 AS outcome",
        )
    )
    return (
        number_rows(signals, ["signal", "stock_code"], "place", period="month")
        .groupBy(
            *exprs(
                f"{day_in_month('month')} AS month_start",
                "CAST(5 * (place - 1) DIV row_total + 1 AS int) AS quintile",
            )
        )
        .agg(
            *exprs(
                "count(*) AS stocks",
                "count(outcome) AS held",
                "avg(outcome) AS next_return_pct",
            )
        )
    )


def revenue_release_returns(
    revenue: DataFrame, bars: DataFrame, horizon_bars: int = 5
) -> DataFrame:
    """Summarize post-release returns by report month and YoY revenue trend (``up`` if positive, else ``down``).

    The return runs from the baseline, the last bar in the week up to the release, to ``horizon_bars`` bars later.
    Baseline bars are identified from price data alone, so reports can be matched to returns with an equi-join.
    """
    release_date = f"date_add(trade_date, {RELEASE_DAY} - day(trade_date))"
    event_returns = (
        filter_priced_bars(bars)
        .selectExpr(*STOCK_DAY, f"{to_cents('close_price')} AS close")
        .selectExpr(
            "*",
            f"lead(trade_date) OVER ({BY_STOCK}) AS next_date",
            f"lead(close, {horizon_bars}) OVER ({BY_STOCK}) AS outcome",
        )
        .filter(f"day(trade_date) BETWEEN {_FIRST_BASE_DAY} AND {RELEASE_DAY}")
        .filter(f"next_date > {release_date} AND outcome IS NOT NULL")
        .selectExpr(
            "stock_code",
            f"{month_number_of('trade_date')} - 1 AS month",
            "(outcome - close) / close * 100 AS move",
        )
    )
    reports = revenue.filter(
        f"revenue_yoy IS NOT NULL AND {is_roc_month('year_month')}"
    ).selectExpr(
        "stock_code",
        "year_month",
        f"{month_number('year_month')} AS month",
        "if(revenue_yoy > 0, 'up', 'down') AS trend",
    )
    return (
        reports.join(event_returns, ["stock_code", "month"])
        .groupBy("year_month", "trend")
        .agg(
            *exprs(
                "count(*) AS event_count",
                "count_if(move > 0) AS risers",
                "avg(move) AS mean_return_pct",
            )
        )
    )
