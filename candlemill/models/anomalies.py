"""Anomaly detection that scores bars against a per-stock baseline to flag feed errors and unusual trading.

Four signals are computed for each bar: excess return over its industry, volume, intraday range, and the
institutional share of volume. Each is converted to a robust z-score using the stock's median and interquartile range,
so outliers do not distort the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.flows import with_flows
from candlemill.operators.prices import BY_STOCK, DAILY_LIMIT, compute_daily_returns
from candlemill.operators.quality import BAR_RULES
from candlemill.operators.stocks import with_industry
from candlemill.session import materialize
from candlemill.sources.tables import STOCK_DAY

# Lower bound on each signal's z-score denominator, so a low-volatility stock is not flagged for a single tick.
MIN_SPREADS = {"move": 0.005, "volume": 0.15, "range": 0.005, "flow": 0.02}
# A close above or below both adjacent closes by more than this factor is treated as a misplaced decimal point.
SPIKE_FACTOR = 2

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
# Pseudo-count of zero-return stocks that shrinks an industry's mean return towards zero.
_SHRINKAGE = 2
_IS_INVALID_BAR = " OR ".join(
    [
        "close_price IS NULL",
        "volume < 0",
        *map(BAR_RULES.get, ("non_positive_price", "high_below_low", "outside_range")),
    ]
)


def score_bars(
    bars: DataFrame,
    flows: DataFrame,
    stocks: DataFrame,
    threshold: float = 5.0,
    min_history: int = 20,
) -> DataFrame:
    """Return each bar's z-score per signal, their maximum absolute value as ``anomaly_score``, and a ``verdict``.

    The verdict is ``feed_error`` for invalid prices and one-day spikes, else ``unusual_trading`` for a score of at
    least ``threshold``, else ``normal``. A signal with fewer than ``min_history`` values for the stock has no score.
    A bar with no scores has a null ``anomaly_score`` and, unless it is an error, the verdict ``unscored``.
    """
    valid_returns = compute_daily_returns(bars).filter(
        f"abs(day_return) <= {DAILY_LIMIT}"
    )
    by_industry_day = with_industry(valid_returns, stocks).groupBy(
        "industry", "trade_date"
    )
    industry_returns = by_industry_day.agg(
        F.expr(f"sum(day_return) / (count(*) + {_SHRINKAGE}) AS industry_move")
    )

    def baseline_expr(name: str) -> str:
        valid = f"if(is_error, NULL, {name})"
        quartiles = f"percentile_approx({valid}, array(0.25, 0.5, 0.75), 100) OVER (PARTITION BY stock_code)"
        return f"if(count({valid}) OVER (PARTITION BY stock_code) >= {min_history}, {quartiles}, NULL) AS usual_{name}"

    def z_score_expr(name: str) -> str:
        scale = f"greatest((usual_{name}[2] - usual_{name}[0]) / {_NORMAL_IQR}, {MIN_SPREADS[name]})"
        return f"({name} - usual_{name}[1]) / {scale} AS {name}_score"

    score_columns = [f"{name}_score" for name in MIN_SPREADS]
    main_signal_cases = " ".join(
        f"WHEN abs({name}_score) THEN '{name}'" for name in MIN_SPREADS
    )
    return (
        with_industry(_compute_signals(bars, flows), stocks)
        .join(materialize(industry_returns), ["industry", "trade_date"], "left")
        .withColumn("move", F.expr("move - coalesce(industry_move, 0)"))
        .selectExpr("*", *map(baseline_expr, MIN_SPREADS))
        .selectExpr("*", *map(z_score_expr, MIN_SPREADS))
        .selectExpr(
            "*",
            f"greatest({', '.join(f'abs({score})' for score in score_columns)}) AS anomaly_score",
        )
        .selectExpr(
            *STOCK_DAY,
            *score_columns,
            "anomaly_score",
            f"CASE anomaly_score {main_signal_cases} END AS main_signal",
            f"CASE WHEN is_error THEN 'feed_error' WHEN anomaly_score >= {threshold} THEN 'unusual_trading' "
            "WHEN anomaly_score IS NULL THEN 'unscored' ELSE 'normal' END AS verdict",
        )
    )


def _compute_signals(bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute each bar's raw signals. Returns use the last valid close, so an error does not affect the next day."""

    def adjacent_expr(window_func: str, skip_condition: str) -> str:
        return f"{window_func}(if({skip_condition}, NULL, level)) IGNORE NULLS OVER ({BY_STOCK})"

    threshold = f"ln({SPIKE_FACTOR})"
    is_spike = f"least(abs(level - before), abs(level - after)) > {threshold} AND (level > before) = (level > after)"
    return (
        with_flows(bars, flows)
        .selectExpr(
            *STOCK_DAY,
            f"({_IS_INVALID_BAR}) IS TRUE AS is_impossible",
            "ln(close_price) AS level",
            "ln(volume) AS volume",
            "ln(high_price) - ln(low_price) AS range",
            "if(volume > 0, total / volume, NULL) AS flow",
        )
        .selectExpr(
            "*",
            f"{adjacent_expr('lag', 'is_impossible')} AS before",
            f"{adjacent_expr('lead', 'is_impossible')} AS after",
        )
        .selectExpr("*", f"is_impossible OR ({is_spike}) IS TRUE AS is_error")
        .selectExpr("*", f"level - {adjacent_expr('lag', 'is_error')} AS move")
        .selectExpr(*STOCK_DAY, "is_error", *MIN_SPREADS)
    )
