"""One-month-ahead revenue forecasts from a pooled regression over all companies.

The model predicts month-over-month log growth. Its features are ratios of a company's own lagged revenue, so
companies of any size share one set of coefficients, and no data leaks from the forecast month.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.periods import is_roc_month, month_number
from candlemill.functions.sql import exprs, literal
from candlemill.functions.statistics import clip, weighted_sum
from candlemill.session import checkpoint_dataframe

log = logging.getLogger(__name__)

# Each feature is the difference in mean log revenue between two lookback windows, given as (start, end) lags in months.
HISTORY_FEATURES = {
    "last_quarter": ((3, 1), (1, 1)),
    "last_year": ((12, 1), (1, 1)),
    "step_a_year_ago": ((12, 12), (13, 13)),
    "step_two_years_ago": ((24, 24), (25, 25)),
}

_FEATURES = (
    *HISTORY_FEATURES,
    *(f"CAST(month % 12 = {month} AS double)" for month in range(1, 12)),
)
# Larger changes in log revenue indicate a unit change or a merger, and are clipped so they do not distort the fit.
_MAX_LOG_STEP = 3.0


@dataclass(frozen=True)
class RevenueForecast:
    """Test set predictions, and the mean absolute log error of the model and of a naive previous-month baseline."""

    predictions: DataFrame
    model_error: float | None
    naive_error: float | None


def build_revenue_examples(revenue: DataFrame) -> DataFrame:
    """Build the features and log ``growth`` label where both a month and the previous month have positive revenue."""

    def lookback(aggregate: str, start_lag: int, end_lag: int) -> str:
        frame = f"RANGE BETWEEN {start_lag} PRECEDING AND {end_lag} PRECEDING"
        return f"{aggregate} OVER (PARTITION BY stock_code ORDER BY month {frame})"

    diffs = {
        name: f"{lookback('avg(level)', *window)} - {lookback('avg(level)', *base_window)}"
        for name, (window, base_window) in HISTORY_FEATURES.items()
    }
    diffs["growth"] = f"level - {lookback('avg(level)', 1, 1)}"
    cols = ("stock_code", "year_month", "month", "actual")
    return (
        revenue.filter(f"revenue > 0 AND {is_roc_month('year_month')}")
        .selectExpr(
            "*",
            f"{month_number('year_month')} AS month",
            "revenue AS actual",
            "ln(revenue) AS level",
        )
        .selectExpr(
            *cols,
            f"{lookback('max(actual)', 1, 1)} AS previous",
            *(f"{v} AS {k}" for k, v in diffs.items()),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *cols,
            "previous",
            *(f"coalesce({clip(name, _MAX_LOG_STEP)}, 0) AS {name}" for name in diffs),
        )
    )


def forecast_revenue(revenue: DataFrame, first_test_month: str) -> RevenueForecast:
    """Train on the months before ``first_test_month`` (ROC ``yyymm``) and forecast each month from then on."""
    examples = checkpoint_dataframe(build_revenue_examples(revenue))
    growth_expr = _fit(examples.filter(f"year_month < {literal(first_test_month)}"))
    predictions = (
        examples.filter(f"year_month >= {literal(first_test_month)}")
        .selectExpr("*", f"{growth_expr} AS expected")
        .selectExpr(
            "stock_code",
            "year_month",
            "actual",
            "previous",
            f"previous * exp({clip('expected', _MAX_LOG_STEP)}) AS forecast",
        )
    )
    errors = predictions.agg(
        *exprs(
            *(f"avg(abs(ln({name}) - ln(actual)))" for name in ("forecast", "previous"))
        )
    ).first()
    log.info(
        "revenue forecast: mean absolute log error %s, against %s for repeating the previous month",
        *errors,
    )
    return RevenueForecast(predictions, *errors)


def _fit(train_df: DataFrame) -> str:
    """Fit the model and return predicted log growth as a SQL expression. The normal equation solver needs one pass."""
    min_growth, max_growth = train_df.agg(
        *exprs("coalesce(min(growth), 0)", "coalesce(max(growth), 0)")
    ).first()
    if max_growth - min_growth < 1e-6:
        return f"{min_growth}D"
    model = LinearRegression(labelCol="growth", regParam=1e-4, solver="normal").fit(
        train_df.select(
            "growth",
            array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        )
    )
    return weighted_sum(_FEATURES, model.coefficients.toArray(), model.intercept)
