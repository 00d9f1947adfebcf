"""Per-stock linear regression of log volume on lagged log volume and the absolute log return."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from candlemill.functions.numbers import to_cents
from candlemill.functions.sql import exprs
from candlemill.functions.statistics import has_variance
from candlemill.operators.prices import BY_STOCK, filter_priced_bars

# Two regressors are treated as collinear when less than this fraction of one's variance is unexplained by the other.
_MIN_INDEPENDENT_SHARE = 1e-12


def fit_volume_models(bars: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit a per-stock OLS regression of ln(volume) on ln(previous volume) and the absolute log return.

    Coefficients are null if the solution is not unique. With two regressors the normal equations have a closed-form
    solution, so a single aggregation fits every stock.
    """
    close = to_cents("close_price")
    covariance_exprs = (
        f"covar_pop({a}, {b}) AS {a}{b}"
        for a, b in combinations_with_replacement("vmy", 2)
    )
    return (
        filter_priced_bars(bars)
        .filter("volume > 0")
        .selectExpr(
            "*",
            f"lag({close}) OVER ({BY_STOCK}) AS before",
            f"lag(ln(volume)) OVER ({BY_STOCK}) AS v",
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "stock_code",
            "v",
            f"ln(greatest({close}, before) / least({close}, before)) AS m",
            "ln(volume) AS y",
        )
        .groupBy("stock_code")
        .agg(
            *exprs(
                "count(*) AS observations",
                *(f"avg({name}) AS mean_{name}" for name in "vmy"),
                *covariance_exprs,
                f"{has_variance('v')} AND {has_variance('m')} AS regressors_vary",
                f"{has_variance('y')} AS volume_varies",
            )
        )
        .filter(f"observations >= {min_observations}")
        .selectExpr("*", "vv * mm - vm * vm AS spread")
        .selectExpr(
            "*",
            f"if(regressors_vary AND spread > {_MIN_INDEPENDENT_SHARE} * vv * mm, spread, NULL) AS det",
        )
        .selectExpr(
            "*",
            "(vy * mm - my * vm) / det AS volume_weight",
            "(my * vv - vy * vm) / det AS move_weight",
        )
        .selectExpr(
            "stock_code",
            "observations",
            "mean_y - volume_weight * mean_v - move_weight * mean_m AS intercept",
            "volume_weight",
            "move_weight",
            "if(volume_varies, (volume_weight * vy + move_weight * my) / yy, NULL) AS r_squared",
        )
    )
