"""Cluster stocks within an industry by the correlation of their daily returns.

The similarity join must be exact. Identical series are deduplicated, then each is assigned to the cell of its nearest
centroid. Cell pairs within an industry are pruned if their centroids and radii rule out a link. The rest are compared
in bounded-size blocks, with one matrix product per block pair (a tile). Pairs are never materialized as rows: each
tile emits one row per linked series, with its link count and the minimum stock code in its local component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.operators.cells import fit_centroids, with_nearest_cells
from candlemill.operators.graph import connected_components
from candlemill.operators.series import (
    BLOCK_SIZE,
    iter_dot_product_chunks,
    unpack_vectors,
    with_vectors,
)
from candlemill.operators.stocks import get_classified_stocks
from candlemill.session import checkpoint_dataframe, register_pickle_by_value

# Exceeds the floating-point error of acos near 1, so rounding cannot prune a true link.
_ANGLE_MARGIN = 1e-6

register_pickle_by_value(__name__)


def find_comovement_clusters(
    series: DataFrame,
    stocks: DataFrame,
    threshold: float = 0.9,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the cluster code (its minimum stock code), cluster size and link count for each classified stock.

    Two stocks are linked if they share an industry and their series correlate at ``threshold`` or more.
    """
    members = checkpoint_dataframe(
        with_vectors(series.join(get_classified_stocks(stocks), "stock_code"))
    )
    deduped = members.groupBy("industry", "vector").agg(
        *exprs("min(stock_code) AS stock_code", "count(*) AS copies")
    )
    deduped = checkpoint_dataframe(deduped)
    tile_links = checkpoint_dataframe(
        build_tiles(deduped, threshold, block_size)
        .groupBy("industry", "low_block", "high_block")
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold),
            "stock_code string, lowest string, links bigint",
        )
    )
    components = connected_components(
        tile_links.selectExpr("stock_code AS node", "lowest AS other")
    )
    labelled = (
        deduped.join(
            tile_links.groupBy("stock_code").agg(F.expr("sum(links) AS links")),
            "stock_code",
            "left",
        )
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .withColumn("cluster_code", F.expr("coalesce(component, stock_code)"))
        .drop("stock_code")
    )
    cluster_sizes = labelled.groupBy("cluster_code").agg(
        F.expr("sum(copies) AS cluster_size")
    )
    # Rebalancing gives the join a separate shuffle from the aggregation, so AQE can split a skewed cluster.
    clustered = labelled.join(cluster_sizes.hint("rebalance"), "cluster_code")
    return members.join(clustered, ["industry", "vector"]).selectExpr(
        "stock_code",
        "cluster_code",
        "cluster_size",
        "coalesce(links, 0) + copies - 1 AS links",
    )


def build_tiles(series: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Replicate each series to every (``low_block``, ``high_block``) pair in which it could have a link."""
    max_industry_size = (
        series.groupBy("industry").count().agg(F.max("count")).first()[0]
    )
    if not max_industry_size:
        return series.selectExpr(
            "*", "0L AS block", "0L AS low_block", "0L AS high_block"
        )
    centroids = fit_centroids(series, math.ceil(max_industry_size / block_size))
    assigned = checkpoint_dataframe(
        with_nearest_cells(series, centroids, 1).selectExpr("*", "cells[0] AS cell")
    )
    cells = assigned.groupBy("industry", "cell").agg(
        *exprs(
            "acos(greatest(least(min(nearness), 1), -1)) AS radius",
            f"ceil(count(*) / {2 * block_size}) AS blocks",
        )
    )
    centroid_table = pa.table(
        {
            "cell": np.arange(len(centroids), dtype=np.int32),
            "centre": centroids.tolist(),
        }
    )
    cells = cells.join(series.sparkSession.createDataFrame(centroid_table), "cell")

    # Triangle inequality: the centroids of linked series are within the sum of both radii and the threshold angle.
    cosine = "aggregate(zip_with(centre, other.centre, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    max_angle = f"radius + other.radius + {math.acos(threshold) + _ANGLE_MARGIN}D"
    neighbours = (
        cells.join(
            cells.selectExpr(
                "industry", "struct(cell, radius, blocks, centre) AS other"
            ),
            "industry",
        )
        .filter(f"acos(greatest(least({cosine}, 1), -1)) <= {max_angle}")
        .selectExpr(
            "*",
            "transform(sequence(0, other.blocks - 1), part -> shiftleft(part, 32) + other.cell) AS parts",
        )
        .groupBy("industry", "cell", "blocks")
        .agg(F.expr("flatten(collect_list(parts)) AS partners"))
    )
    return (
        assigned.join(neighbours.hint("rebalance"), ["industry", "cell"])
        .selectExpr(
            "*", "shiftleft(pmod(xxhash64(stock_code), blocks), 32) + cell AS block"
        )
        .selectExpr(*series.columns, "block", "explode(partners) AS partner")
        .selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
        .drop("partner")
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find links between a tile's two blocks, or within its single block. Link counts are weighted by ``copies``."""
    tile = tile.sort_by("stock_code")
    vectors = unpack_vectors(tile)
    block_ids = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low = np.flatnonzero(block_ids == low_block)
    high = np.flatnonzero(block_ids == high_block)
    is_link = np.empty((len(low), len(high)), dtype=bool)
    for chunk, scores in iter_dot_product_chunks(vectors[low], vectors[high]):
        is_link[chunk] = scores >= threshold
    if low_block == high_block:
        np.fill_diagonal(is_link, False)
    row_mask = is_link.any(axis=1)
    col_mask = is_link.any(axis=0)
    is_link = is_link[row_mask].compress(col_mask, axis=1)
    low = low[row_mask]
    high = high[col_mask]
    links = np.zeros(tile.num_rows, dtype=np.int64)
    links[low], links[high] = np.einsum("ij,j->i", is_link, copies[high]), np.einsum(
        "ij,i->j", is_link, copies[low]
    )
    labels = _label_tile_components(tile.num_rows, is_link, low, high)
    linked = np.flatnonzero(links)
    codes = tile["stock_code"]
    return pa.table(
        {
            "stock_code": codes.take(linked),
            "lowest": codes.take(labels[linked]),
            "links": links[linked],
        }
    )


def _label_tile_components(
    num_nodes: int, is_link: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    """Label each node in a tile with the minimum node ID in its connected component.

    ``row_ids`` and ``col_ids`` map the adjacency matrix's axes to node IDs. Each iteration follows at most one
    cross-component link per node, which avoids materializing the edge list of a dense graph.
    """
    labels = np.arange(num_nodes, dtype=np.int32)
    while is_link.any():
        has_link = np.concatenate([is_link.any(axis=1), is_link.any(axis=0)])
        src = labels[np.concatenate([row_ids, col_ids])[has_link]]
        dst = labels[
            np.concatenate(
                [col_ids[is_link.argmax(axis=1)], row_ids[is_link.argmax(axis=0)]]
            )[has_link]
        ]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_link = is_link & (labels[row_ids, None] != labels[col_ids])
    return labels
