"""Predict the probability that a stock closes higher on its next bar, from prices and institutional flows."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import to_cents
from candlemill.functions.sql import exprs, literal
from candlemill.functions.statistics import clip, weighted_sum
from candlemill.operators.flows import with_flows
from candlemill.operators.prices import BY_STOCK, DAILY_LIMIT, filter_priced_bars
from candlemill.session import checkpoint_dataframe
from candlemill.sources.tables import STOCK_DAY

log = logging.getLogger(__name__)

# (expression, clip bound) per feature. Clipping keeps feed errors from dominating the fit. All are known at the close.
FEATURES = {
    "foreign_share": ("foreign_buy / volume", 1.0),
    "trust_share": ("trust_buy / volume", 1.0),
    "dealer_share": ("dealer_buy / volume", 1.0),
    "day_return": ("close / close_before - 1", DAILY_LIMIT),
    "week_return": ("close / close_week_before - 1", 3 * DAILY_LIMIT),
}

_ROC_STEPS = 10_000


@dataclass(frozen=True)
class DirectionForecast:
    """Test set predictions with ``went_up`` and ``up_probability``, and their ROC AUC."""

    predictions: DataFrame
    area_under_roc: float | None


def build_direction_examples(bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Build the features and ``went_up`` label for each traded bar that has a foreign flow and a next bar."""
    close = to_cents("close_price")
    windowed_bars = with_flows(filter_priced_bars(bars), flows).selectExpr(
        "*",
        f"{close} AS close",
        f"lag({close}) OVER ({BY_STOCK}) AS close_before",
        f"lag({close}, 5) OVER ({BY_STOCK}) AS close_week_before",
        f"lead({close}) OVER ({BY_STOCK}) AS next_close",
        f"lead(trade_date) OVER ({BY_STOCK}) AS next_date",
    )
    feature_exprs = (
        f"coalesce({clip(expr, bound)}, 0) AS {name}"
        for name, (expr, bound) in FEATURES.items()
    )
    examples = windowed_bars.filter(
        "volume > 0 AND next_date IS NOT NULL AND foreign_buy IS NOT NULL"
    )
    return examples.selectExpr(
        *STOCK_DAY, "next_date", "next_close > close AS went_up", *feature_exprs
    )


def forecast_direction(
    bars: DataFrame, flows: DataFrame, test_start: date
) -> DirectionForecast:
    """Fit a logistic regression on the labels known before ``test_start``, and score examples from that date on."""
    examples = checkpoint_dataframe(build_direction_examples(bars, flows))
    probability_expr = _fit(examples.filter(f"next_date < {literal(test_start)}"))
    predictions = examples.filter(f"trade_date >= {literal(test_start)}").selectExpr(
        *STOCK_DAY, "went_up", f"{probability_expr} AS up_probability"
    )
    auc = area_under_roc(predictions)
    log.info(
        "next-day direction: area under the ROC curve from %s on is %s", test_start, auc
    )
    return DirectionForecast(predictions, auc)


def area_under_roc(predictions: DataFrame) -> float | None:
    """Approximate ROC AUC from a fine-grained score histogram. Return None unless both classes are present."""
    histogram = predictions.groupBy(
        F.expr(f"floor(up_probability * {_ROC_STEPS}) AS step")
    ).agg(
        *exprs(
            "CAST(count_if(went_up) AS double) AS ups",
            "CAST(count_if(NOT went_up) AS double) AS downs",
        )
    )
    cumulative_counts = histogram.selectExpr(
        "*", "sum(downs) OVER (ORDER BY step) - downs / 2 AS beaten"
    )
    return cumulative_counts.agg(
        F.expr("try_divide(sum(ups * beaten), sum(ups) * sum(downs))")
    ).first()[0]


def _fit(train_df: DataFrame) -> str:
    """Fit the model and return its probability as a SQL expression, so scoring stays in whole-stage codegen."""
    positive_rate = train_df.agg(F.expr("avg(CAST(went_up AS double))")).first()[0]
    if positive_rate in (None, 0, 1):
        return f"{0.5 if positive_rate is None else positive_rate}D"
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(
        train_df.select(
            F.expr("CAST(went_up AS double) AS label"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
    )
    return f"1 / (1 + exp(-{weighted_sum(FEATURES, model.coefficients.toArray(), model.intercept)}))"
