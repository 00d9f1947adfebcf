"""Approximate nearest-neighbor search for each stock's most correlated peers, using an inverted file (IVF) index.

The series of n stocks are clustered into about sqrt(n) cells, and each stock is compared only with the members of its
nearest cells. The number of cells to probe depends on the data, so it is estimated: one scan finds the exact peers of
a few hundred sampled stocks, and the probe count is chosen to reach the target recall on that sample. Large cells are
split into blocks to keep task size bounded. The same algorithm runs regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.operators.cells import sample_series, fit_centroids, with_nearest_cells
from candlemill.operators.ranking import top_per_group
from candlemill.operators.series import (
    BLOCK_SIZE,
    iter_dot_product_chunks,
    unpack_vectors,
    with_vectors,
)
from candlemill.session import checkpoint_dataframe, register_pickle_by_value

_PEERS_SCHEMA = "stock_code string, peer_code string, correlation double"
_PEER_ORDER = "correlation DESC, peer_code"
# Limit on the stocks sampled for exact search. Sample recall is within about two percentage points of overall recall.
_RECALL_SAMPLE_SIZE = 500

register_pickle_by_value(__name__)


def find_nearest_peers(
    series: DataFrame,
    peers: int = 5,
    target_recall: float = 0.86,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``peers`` ranked peers per stock with exact correlations and a recall of about ``target_recall``."""
    series = checkpoint_dataframe(with_vectors(series))
    # Ties are broken by ascending stock code, so only the first peers + 1 identical series need to be indexed.
    fingerprinted = series.selectExpr("*", "xxhash64(vector) AS fingerprint")
    members = top_per_group(
        fingerprinted, ["fingerprint", "vector"], "stock_code", peers + 1, "copy_no"
    )
    members = checkpoint_dataframe(members.select(*series.columns))
    matches = series.sparkSession.createDataFrame([], _PEERS_SCHEMA)
    if member_count := members.count():
        centroids = fit_centroids(
            members, math.isqrt(member_count), min_members=peers + 1
        )
        members = with_nearest_cells(members, centroids, 1).selectExpr(
            *series.columns, "cells[0] AS cell"
        )
        probe_count = _estimate_probe_count(
            members,
            sample_series(series, _RECALL_SAMPLE_SIZE, "trial"),
            centroids,
            peers,
            target_recall,
        )
        queries = checkpoint_dataframe(
            with_nearest_cells(series, centroids, probe_count)
        ).selectExpr(*series.columns, "explode(cells) AS cell")
        tiles = _build_tiles(members, queries, block_size).groupBy(
            "cell", "member_block", "visitor_block"
        )
        matches = tiles.applyInArrow(
            lambda tile: _search_tile(tile, peers), _PEERS_SCHEMA
        )
    ranked = top_per_group(matches, ["stock_code"], _PEER_ORDER, peers, "peer_rank")
    return ranked.selectExpr("stock_code", "peer_rank", "peer_code", "correlation")


def _find_top_matches(queries: pa.Table, members: pa.Table, peers: int) -> pa.Table:
    """Return each query's ``peers`` most correlated members and their extra columns, excluding self-matches."""
    members = members.sort_by("stock_code")
    self_indices = (
        pc.index_in(queries["stock_code"], members["stock_code"])
        .fill_null(-1)
        .to_numpy()
    )
    top_indices = np.empty((queries.num_rows, peers), dtype=int)
    correlations = np.empty((queries.num_rows, peers))
    for chunk_rows, scores in iter_dot_product_chunks(
        unpack_vectors(queries), unpack_vectors(members)
    ):
        row_indices = np.arange(len(scores))
        is_member = self_indices[chunk_rows] >= 0
        scores[row_indices[is_member], self_indices[chunk_rows][is_member]] = -np.inf
        for rank in range(peers):
            top_indices[chunk_rows, rank] = col_indices = scores.argmax(axis=1)
            correlations[chunk_rows, rank] = scores[row_indices, col_indices]
            scores[row_indices, col_indices] = -np.inf
    is_match = np.isfinite(correlations)
    matches = (
        members.drop_columns("vector")
        .rename_columns({"stock_code": "peer_code"})
        .take(top_indices[is_match])
    )
    matches = matches.add_column(
        0, "stock_code", queries["stock_code"].take(np.nonzero(is_match)[0])
    )
    # Round so that identical series tie exactly, regardless of which tile scored them.
    return matches.append_column("correlation", [correlations[is_match].round(12)])


def _estimate_probe_count(
    members: DataFrame,
    sample: pa.Table,
    centroids: np.ndarray,
    peers: int,
    target_recall: float,
) -> int:
    """Estimate how many of its nearest cells each query must probe to reach ``target_recall``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _find_top_matches(sample, pa.table(batch), peers).to_batches()

    matches = members.mapInArrow(
        search_batches,
        "stock_code string, peer_code string, cell int, correlation double",
    )
    true_peers = top_per_group(
        matches, ["stock_code"], _PEER_ORDER, peers, "peer_rank"
    ).toArrow()
    if not true_peers.num_rows:
        return 1
    query_indices = pc.index_in(
        true_peers["stock_code"], sample["stock_code"]
    ).to_numpy()
    centroid_scores = (
        centroids @ vector for vector in unpack_vectors(sample)[query_indices]
    )
    cell_ranks = [
        np.count_nonzero(scores > scores[cell])
        for scores, cell in zip(centroid_scores, true_peers["cell"].to_numpy())
    ]
    return int(np.quantile(cell_ranks, target_recall, method="higher")) + 1


def _build_tiles(members: DataFrame, queries: DataFrame, block_size: int) -> DataFrame:
    """Hash each cell's members and queries into blocks, and replicate them to form every member-query block pair."""
    columns = ("cell", "stock_code", "vector")
    stocks = members.selectExpr(*columns, "true AS is_member").unionByName(
        queries.selectExpr(*columns, "false AS is_member")
    )
    role_conditions = {"member": "is_member", "visitor": "NOT is_member"}
    block_counts = stocks.groupBy("cell").agg(
        *exprs(
            *(
                f"greatest(ceil(count_if({condition}) / {block_size}), 1) AS {role}_blocks"
                for role, condition in role_conditions.items()
            )
        )
    )
    tiles = stocks.join(F.broadcast(block_counts), "cell")
    for role, condition in role_conditions.items():
        assigned_block = f"array(pmod(xxhash64(stock_code), {role}_blocks))"
        all_blocks = f"sequence(0L, {role}_blocks - 1)"
        tiles = tiles.selectExpr(
            "*",
            f"explode(if({condition}, {assigned_block}, {all_blocks})) AS {role}_block",
        )
    return tiles.drop("member_blocks", "visitor_blocks")


def _search_tile(tile: pa.Table, peers: int) -> pa.Table:
    stocks = tile.select(["stock_code", "vector"])
    members = stocks.filter(tile["is_member"])
    queries = stocks.filter(pc.invert(tile["is_member"]))
    if members.num_rows and queries.num_rows:
        return _find_top_matches(queries, members, peers)
    empty_codes = tile["stock_code"].slice(0, 0)
    return pa.table(
        {
            "stock_code": empty_codes,
            "peer_code": empty_codes,
            "correlation": pa.array([], pa.float64()),
        }
    )
