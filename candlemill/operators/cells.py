"""Cluster similar return series into cells using spherical k-means over the full dataset.

Each iteration is a Spark job in which tasks compute partial vector sums per cell. Only those sums are shuffled, and
only the centroids are collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.series import iter_dot_product_chunks, unpack_vectors
from candlemill.session import register_pickle_by_value

_KMEANS_ITERATIONS = 3

register_pickle_by_value(__name__)


def sample_series(series: DataFrame, size: int, salt: str) -> pa.Table:
    """Return a hash-based sample of at most ``size`` series, deterministic for a given ``salt``."""
    return (
        series.orderBy(F.xxhash64(F.lit(salt), "stock_code"))
        .limit(size)
        .select("stock_code", "vector")
        .toArrow()
    )


def fit_centroids(
    series: DataFrame, max_cells: int, min_members: int = 1
) -> np.ndarray:
    """Fit at most ``max_cells`` unit-norm centroids. Requires at least one series.

    Cells with fewer than ``min_members`` members are dropped, but the largest cell is always kept.
    """
    centroids = unpack_vectors(sample_series(series, max_cells, "centres"))
    for _ in range(min(_KMEANS_ITERATIONS, max_cells - 1)):
        sums = _sum_vectors_by_cell(series, centroids)[:, :-1]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    if min_members > 1:
        # Members of dropped cells are reassigned, so the remaining cells can only grow.
        cell_sizes = _sum_vectors_by_cell(series, centroids)[:, -1]
        centroids = centroids[
            (cell_sizes >= min_members)
            | (np.arange(len(cell_sizes)) == cell_sizes.argmax())
        ]
    return centroids


def find_nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest cells, with its assigned (nearest) cell first."""
    nearest = np.empty((len(vectors), k), dtype=np.int32)
    for rows, scores in iter_dot_product_chunks(vectors, centroids):
        # Round so that identical centroids tie exactly and the first is assigned, regardless of k.
        scores[np.arange(len(scores)), scores.round(12).argmax(axis=1)] = np.inf
        nearest[rows] = np.argpartition(-scores, (0, k - 1), axis=1)[:, :k]
    return nearest


def with_nearest_cells(series: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    """Add each series' ``k`` nearest ``cells``, and its correlation with the nearest centroid as ``nearness``."""
    centroids_bc = series.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = unpack_vectors(batch)
            cell_ids = find_nearest_cells(vectors, centroids_bc.value, k)
            cell_lists = pa.ListArray.from_arrays(
                np.arange(0, cell_ids.size + 1, k), cell_ids.ravel()
            )
            similarity = (vectors * centroids_bc.value[cell_ids[:, 0]]).sum(axis=1)
            yield batch.append_column("cells", cell_lists).append_column(
                "nearness", similarity
            )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in series.dtypes)
    return series.mapInArrow(
        assign_cells, f"{input_schema}, cells array<int>, nearness double"
    )


def _sum_vectors_by_cell(series: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return one row per cell with the sum of its member vectors, and the member count in the last column."""
    centroids_bc = series.sparkSession.sparkContext.broadcast(centroids)
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in filter(len, batches):
            vectors = unpack_vectors(batch)
            cell_ids = find_nearest_cells(vectors, centroids_bc.value, 1)[:, 0]
            np.add.at(
                totals, cell_ids, np.column_stack([vectors, np.ones(len(vectors))])
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    sums = (
        series.select("vector")
        .mapInArrow(sum_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
    )
    flat_indices, totals = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(flat_indices, totals, shape[0] * shape[1]).reshape(shape)
