"""Predict a stock's industry from its daily returns.

After subtracting the market return, a stock's returns are compared with each industry's mean returns, and the
best-matching industry is predicted. The model is one value per industry and day, so its size depends on the number
of sectors and trading days, not on the number of stocks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.operators.prices import DAILY_LIMIT, compute_daily_returns
from candlemill.operators.sectors import build_sector_lookup
from candlemill.session import (
    checkpoint_dataframe,
    run_concurrently,
    register_pickle_by_value,
)

log = logging.getLogger(__name__)

_SCHEMA = "stock_code string, known_industry string, guessed_industry string, confidence double"
# Pseudo-count of stocks with zero excess return that shrinks an industry's mean towards zero.
_SHRINKAGE = 2

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class IndustryPredictions:
    """Known and predicted industry for each stock, and the accuracy on labelled stocks."""

    guesses: DataFrame
    accuracy: float | None


def predict_industries(
    bars: DataFrame, stocks: DataFrame, sectors: DataFrame, min_bars: int = 60
) -> IndustryPredictions:
    """Make a leave-one-out industry prediction for each known stock with at least ``min_bars`` priced bars.

    Only industries that match a sector are used as labels. Returns are rounded to integer basis points, so a stock's
    contribution can be subtracted exactly from its industry's totals, which prevents label leakage.
    """
    labels = stocks.join(build_sector_lookup(sectors), "industry", "left").selectExpr(
        "stock_code", "if(sector_code IS NULL, NULL, industry) AS known_industry"
    )
    return_struct = "struct(unix_date(trade_date) AS day, CAST(rint(day_return * 10000) AS int) AS points)"
    histories = checkpoint_dataframe(
        compute_daily_returns(bars, DAILY_LIMIT)
        .groupBy("stock_code")
        .agg(F.expr(f"collect_list({return_struct}) AS moves"))
        .filter(f"size(moves) >= {min_bars - 1}")
        .join(labels, "stock_code")
        .selectExpr(
            "stock_code",
            "known_industry",
            "moves.day AS days",
            "moves.points AS points",
        )
    )
    totals = (
        histories.selectExpr(
            "known_industry", "inline(arrays_zip(days, points)) AS (day, points)"
        )
        .groupBy("known_industry", "day")
        .agg(*exprs("sum(points) AS points", "count(*) AS stocks"))
    )
    sizes = (
        histories.filter("known_industry IS NOT NULL").groupBy("known_industry").count()
    )
    spark = bars.sparkSession
    model = spark.sparkContext.broadcast(
        _build_industry_profiles(
            *run_concurrently(spark, totals.toArrow, sizes.toArrow)
        )
    )

    predictions = checkpoint_dataframe(
        histories.mapInArrow(
            lambda batches: (_predict_batch(batch, **model.value) for batch in batches),
            _SCHEMA,
        )
    )
    labelled = predictions.filter("known_industry IS NOT NULL")
    accuracy = labelled.agg(
        F.expr("avg(CAST(guessed_industry <=> known_industry AS double))")
    ).first()[0]
    log.info("industry guesses: share of labelled stocks guessed right is %s", accuracy)
    return IndustryPredictions(predictions, accuracy)


def _build_industry_profiles(totals: pa.Table, sizes: pa.Table) -> dict:
    """Compute the daily market return, and the excess return sum and stock count per industry and day."""
    sizes = sizes.sort_by("known_industry")
    days, col_idx = np.unique(totals["day"].to_numpy(), return_inverse=True)
    # The extra last row holds the unlabelled stocks, which contribute only to the market return.
    row_idx = (
        pc.index_in(totals["known_industry"], sizes["known_industry"])
        .fill_null(sizes.num_rows)
        .to_numpy()
    )
    return_sums, counts = np.zeros((2, sizes.num_rows + 1, len(days)))
    return_sums[row_idx, col_idx], counts[row_idx, col_idx] = (
        totals["points"].to_numpy(),
        totals["stocks"].to_numpy(),
    )
    market = np.rint(return_sums.sum(axis=0) / counts.sum(axis=0))
    return {
        "industries": sizes["known_industry"].to_pylist(),
        "sizes": sizes["count"].to_numpy(),
        "days": days,
        "market": market,
        "sums": (return_sums - counts * market)[:-1],
        "counts": counts[:-1],
    }


def _predict_batch(
    stocks: pa.RecordBatch,
    industries: list[str],
    sizes: np.ndarray,
    days: np.ndarray,
    market: np.ndarray,
    sums: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Score a batch of stocks against every industry, excluding each stock from its own industry's profile."""
    industry_names = pa.array(industries, pa.string())
    labels = (
        pc.index_in(stocks["known_industry"], industry_names).fill_null(-1).to_numpy()
    )
    # Flatten to one entry per return: stock index, day index and excess return over the market.
    stock_idx = pc.list_parent_indices(stocks["days"]).to_numpy()
    day_idx = np.searchsorted(days, stocks["days"].flatten().to_numpy())
    excess = stocks["points"].flatten().to_numpy() - market[day_idx]

    def sum_by_stock(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(stock_idx, values, stocks.num_rows)

    return_counts = sum_by_stock()
    sum_squares = sum_by_stock(excess**2)
    return_labels = labels[stock_idx]
    log_likelihoods = np.zeros((stocks.num_rows, len(industries)))
    for i in range(len(industries)):
        members = np.flatnonzero(return_labels == i)
        profile = (sums[i] / (counts[i] + _SHRINKAGE))[day_idx]
        profile[members] = (sums[i, day_idx[members]] - excess[members]) / (
            counts[i, day_idx[members]] - 1 + _SHRINKAGE
        )
        correlation = sum_by_stock(excess * profile) / np.sqrt(
            np.maximum(sum_squares * sum_by_stock(profile**2), 1)
        )
        log_likelihoods[:, i] = return_counts * correlation * np.abs(correlation) / 2

    prior_counts = sizes - (labels[:, None] == np.arange(len(industries)))
    best_idx, confidence = _select_most_probable_class(log_likelihoods, prior_counts)
    predicted = industry_names.take(pa.array(best_idx, mask=confidence == 0))
    stock_labels = stocks.select(["stock_code", "known_industry"])
    return stock_labels.append_column("guessed_industry", predicted).append_column(
        "confidence", pa.array(confidence)
    )


def _select_most_probable_class(
    log_likelihoods: np.ndarray, prior_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most probable class index and its posterior probability, or zeros if there is no candidate."""
    if not log_likelihoods.size:
        return np.zeros(len(log_likelihoods), dtype=int), np.zeros(len(log_likelihoods))
    row_max = np.where(prior_counts > 0, log_likelihoods, log_likelihoods.min()).max(
        axis=1, keepdims=True
    )
    weights = prior_counts * np.exp(np.minimum(log_likelihoods - row_max, 0))
    # Sum in sorted order so the floating-point total does not depend on which classes are empty.
    return weights.argmax(axis=1), weights.max(axis=1) / np.maximum(
        np.sort(weights).cumsum(axis=1)[:, -1], 1
    )
