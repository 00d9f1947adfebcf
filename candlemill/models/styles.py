"""Cluster stocks into styles using k-means on price level, liquidity and mean absolute daily return."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from candlemill.functions.numbers import to_cents
from candlemill.functions.sql import exprs
from candlemill.functions.statistics import clip, has_variance
from candlemill.operators.prices import BY_STOCK, DAILY_LIMIT, filter_priced_bars
from candlemill.session import checkpoint_dataframe, run_concurrently

log = logging.getLogger(__name__)

FEATURES = ("price_level", "liquidity", "move_size")


@dataclass(frozen=True)
class StyleClusters:
    """Features and ``style_id`` for each stock, and the centroid and stock count of each style."""

    stocks: DataFrame
    centres: list[Row]


def build_style_features(bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """Compute mean log close, mean log volume and mean absolute clipped return for stocks with enough traded bars."""
    close = to_cents("close_price")
    return (
        filter_priced_bars(bars)
        .filter("volume > 0")
        .selectExpr("*", f"{close} / lag({close}) OVER ({BY_STOCK}) - 1 AS change")
        .groupBy("stock_code")
        .agg(
            *exprs(
                "count(*) AS bars",
                "avg(ln(close_price)) AS price_level",
                "avg(ln(volume)) AS liquidity",
                f"avg(abs({clip('change', DAILY_LIMIT)})) AS move_size",
            )
        )
        .filter(f"bars >= {min_bars}")
        .drop("bars")
    )


def cluster_styles(
    bars: DataFrame, num_styles: int = 5, num_inits: int = 3
) -> StyleClusters:
    """Cluster the standardised features, keeping the best of ``num_inits`` k-means runs to avoid poor local optima."""
    features = checkpoint_dataframe(build_style_features(bars))
    stocks = _assign_style_clusters(features, num_styles, num_inits)
    mean_exprs = (f"avg({name}) AS {name}" for name in FEATURES)
    centroids = sorted(
        stocks.groupBy("style_id")
        .agg(*exprs(*mean_exprs, "count(*) AS stocks"))
        .collect()
    )
    log.info("styles: %s", centroids)
    return StyleClusters(stocks, centroids)


def _assign_style_clusters(
    features: DataFrame, num_styles: int, num_inits: int
) -> DataFrame:
    stats = features.agg(*exprs(*map(_mean_and_scale_expr, FEATURES))).first()
    if not any(feature.scale for feature in stats):
        # K-means requires at least two distinct points.
        return features.selectExpr("*", "0 AS style_id")
    standardised = ", ".join(
        f"({name} - {stats[name].mean}D) * {stats[name].scale}D" for name in FEATURES
    )
    points = features.withColumn(
        "features", array_to_vector(F.expr(f"array({standardised})"))
    )
    estimators = (
        KMeans(k=num_styles, seed=seed, tol=0.02, predictionCol="style_id")
        for seed in range(num_inits)
    )
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def _mean_and_scale_expr(name: str) -> str:
    """Build an aggregate expression for the mean and scale that standardise a feature. The scale is 0 if constant."""
    return f"struct(avg({name}) AS mean, if({has_variance(name)}, 1 / stddev_pop({name}), 0) AS scale) AS {name}"
