"""Test transitive closure, clustering and peer search against brute force, using small blocks to force many tasks."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from candlemill.operators.comovement import find_comovement_clusters, build_tiles
from candlemill.operators.graph import ancestors, connected_components
from candlemill.operators.peers import find_nearest_peers
from candlemill.operators.series import with_vectors
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.models import similar_stocks
from tests.comparison import run_duckdb
from tests.support import stock, make_stocks_df, values


def make_series_df(spark, series: np.ndarray):
    codes = [f"{i:05d}" for i in range(len(series))]
    return codes, spark.createDataFrame(
        pa.table({"stock_code": codes, "series": series.tolist()})
    )


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(reachable).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    return reachable.argmax(axis=1)


def peer_precision(rows: list[tuple], codes: list[str], series: np.ndarray) -> float:
    """Assert the result invariants and return precision@5 against the exact correlation matrix."""
    exact = np.corrcoef(series)
    np.fill_diagonal(exact, -2)
    top5_cutoff = np.sort(exact, axis=1)[:, -5]
    index_of = {code: i for i, code in enumerate(codes)}
    assert [(code, rank) for code, rank, _, _ in rows] == [
        (code, rank) for code in codes for rank in range(1, 6)
    ]
    assert len({(code, peer) for code, _, peer, _ in rows}) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [exact[index_of[code], index_of[peer]] for code, _, peer, _ in rows]
    )
    return np.mean(
        [
            correlation >= top5_cutoff[index_of[code]] - 1e-9
            for code, _, _, correlation in rows
        ]
    )


def test_ancestors_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {str(node): str(node + 1) for node in range(40)}
    parents |= {"x": "y", "y": "z", "z": "y", "self": "self", "top": None}
    edges = spark.createDataFrame(
        pa.table({"node": list(parents), "parent": list(parents.values())})
    )
    chain = [
        (str(node), str(ancestor)) for node in range(40) for ancestor in range(node, 40)
    ]
    cycle = [(node, ancestor) for node in "xyz" for ancestor in "yz"]
    assert values(ancestors(edges)) == sorted(
        [*chain, *cycle, ("x", "x"), ("self", "self"), ("top", "top")]
    )


def test_connected_components_handles_long_shuffled_chain_and_star_graph(spark):
    chain = np.random.default_rng(6).permutation(200).tolist()
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 999)), (300, 300)]
    components = connected_components(
        spark.createDataFrame(
            pa.table(list(zip(*edges, strict=True)), names=["node", "other"])
        )
    )
    assert values(components) == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 1000)
    ]


def test_clusters_match_brute_force_across_blocks_with_duplicate_series(spark):
    rng = np.random.default_rng(7)
    random_walk = 5 * rng.normal(size=50) + np.cumsum(
        rng.normal(size=(100, 50)) * 2, axis=0
    )
    duplicates = np.tile(rng.normal(size=50), (100, 1))
    series = rng.permutation(
        np.vstack([random_walk, duplicates, rng.normal(size=(100, 50))])
    )
    industries = rng.choice(["Steel", "Steel", "Steel", "Glass"], len(series))
    codes, df = make_series_df(spark, series)
    adjacency = (
        (np.corrcoef(series) >= 0.9)
        & (industries[:, None] == industries)
        & ~np.eye(len(series), dtype=bool)
    )
    labels = component_labels(adjacency)
    sizes = Counter(labels)
    clusters = find_comovement_clusters(
        df,
        make_stocks_df(spark, *map(stock, codes, industries.tolist())),
        block_size=32,
    )
    assert values(clusters) == [
        (code, codes[labels[i]], sizes[labels[i]], adjacency[i].sum())
        for i, code in enumerate(codes)
    ]


def test_clustering_handles_empty_blocks(spark):
    codes, df = make_series_df(spark, np.tile(np.arange(50.0), (6, 1)))
    clusters = find_comovement_clusters(
        df,
        make_stocks_df(spark, *(stock(code, "Steel") for code in codes)),
        block_size=1,
    )
    assert values(clusters) == [(code, codes[0], 6, 5) for code in codes]


def test_build_tiles_prunes_distant_cell_pairs(spark):
    rng = np.random.default_rng(10)
    series = rng.normal(size=(8, 50))[np.arange(800) % 8] + 0.1 * rng.normal(
        size=(800, 50)
    )
    vectors_df = with_vectors(make_series_df(spark, series)[1]).selectExpr(
        "*", "'Steel' AS industry"
    )
    assert build_tiles(vectors_df, 0.9, block_size=25).count() < 0.3 * 32 * len(series)


@pytest.mark.parametrize("block_size", [4096, 64])
def test_peer_search_precision_with_clustered_random_and_duplicate_series(
    spark, block_size
):
    rng = np.random.default_rng(8)
    clustered = rng.normal(size=(30, 50))[rng.integers(30, size=1500)] + rng.normal(
        size=(1500, 50)
    )
    series = rng.permutation(
        np.vstack(
            [clustered, rng.normal(size=(500, 50)), np.tile(clustered[0], (1000, 1))]
        )
    )
    codes, df = make_series_df(spark, series)
    assert (
        peer_precision(
            values(find_nearest_peers(df, block_size=block_size)), codes, series
        )
        >= 0.85
    )


@pytest.mark.parametrize("stocks", [1, 3])
def test_peer_search_returns_all_other_stocks_for_small_inputs(spark, stocks):
    _, df = make_series_df(spark, np.random.default_rng(9).normal(size=(stocks, 50)))
    assert find_nearest_peers(df).count() == stocks * (stocks - 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_similar_stocks_precision_on_sample_data(spark, data_root, scale):
    sample_dir = str(data_root / scale)
    dates_sql = "SELECT DISTINCT trade_date FROM daily_kline ORDER BY 1 DESC LIMIT 50"
    returns = run_duckdb(
        f"SELECT * FROM {parts.daily_returns_sql()} WHERE trade_date IN ({dates_sql})",
        sample_dir,
    ).to_pandas()
    pivoted = (
        returns.pivot(index="stock_code", columns="trade_date", values="capped")
        .dropna(thresh=30)
        .fillna(0)
    )
    pivoted = pivoted[pivoted.nunique(axis=1) > 1]
    assert (
        peer_precision(
            values(similar_stocks(spark, sample_dir)),
            list(pivoted.index),
            pivoted.to_numpy(),
        )
        >= 0.8
    )
