"""Tests that LSH near-duplicate search agrees with brute-force comparison and counts each pair once."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import embeddings, queries
from candlemill.llm.embeddings import find_near_duplicate_vectors
from candlemill.llm.polytope import (
    MAX_TABLES,
    RecallError,
    calibrated_hasher,
    fit_hasher,
    hadamard_transform,
)
from tests.event_log import recorded_tasks
from tests.llm.corpora import component_labels


def table(spark, rows, element_type="double"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each input unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    labels = component_labels(len(vectors), list(zip(*np.nonzero(adjacency))))
    return [
        (vec_id, adjacency[vec_id].sum() - 1, label, label == vec_id)
        for vec_id, label in enumerate(labels)
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == matrix


def test_multi_probe_requires_fewer_hash_tables():
    single_probe_tables, multi_probe_tables = (
        calibrated_hasher(64, 16, probes, 0.9, 0.999, 0).tables for probes in (1, 4)
    )
    assert 2 * multi_probe_tables <= single_probe_tables


@pytest.mark.parametrize("dimension, block_vectors", [(64, 512), (48, 40), (3, 100)])
def test_exact_and_near_duplicate_clusters_match_brute_force(
    spark, dimension, block_vectors
):
    rng = np.random.default_rng(dimension)
    originals = l2_normalize(rng.standard_normal((150, dimension)))
    chain = [originals[3:4]]
    for _ in range(12):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.93))
    groups = [
        originals,
        originals[[0] * 60],
        vectors_at_cosine(rng, originals[[0] * 130], 0.96),
        4 * originals[1:3],
        *chain[1:],
    ]
    vectors = rng.permutation(np.vstack(groups))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    result_df = find_near_duplicate_vectors(
        vectors_df, recall=1 - 1e-7, block_vectors=block_vectors
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_duplicates(vectors)


def test_dense_clusters_and_boundary_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((2, 4)))
    centres = np.vstack([centres, vectors_at_cosine(rng, centres[:1], 0.9)])
    # In 4D, vectors just beyond half the threshold angle often lie on opposite sides of the centre and do not match.
    half_angle_cosine = math.sqrt(0.95)
    rings = [
        (0.999, 100),
        (half_angle_cosine + 1e-3, 40),
        (half_angle_cosine - 3e-3, 40),
        (0.91, 10),
    ]
    vectors = np.vstack(
        [
            vectors_at_cosine(rng, np.repeat(centres, count, axis=0), cosine)
            for cosine, count in rings
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::7]]))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    result_df = find_near_duplicate_vectors(
        vectors_df, recall=1 - 1e-7, block_vectors=64
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_duplicates(vectors)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_cut_into_tiles = embeddings._cut_into_tiles
    tiles_per_entry = []

    def spy_cut_into_tiles(entries_df, *args):
        tiles_df = original_cut_into_tiles(entries_df, *args)
        tiles_per_entry.append(tiles_df.count() / entries_df.count())
        return tiles_df

    monkeypatch.setattr(embeddings, "_cut_into_tiles", spy_cut_into_tiles)
    originals = l2_normalize(rng.standard_normal((10_000, 64)))
    vectors = np.vstack(
        [vectors_at_cosine(rng, originals[[0] * 5000], 0.99), originals[1:]]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist())))
    )
    assert result_df.filter("n_links > 0").groupBy(
        "component_id", "n_links"
    ).count().collect() == [(0, 4999, 5000)]
    assert tiles_per_entry[0] < 2


def test_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((3000, 100)))
    vectors = np.vstack(
        [
            originals,
            vectors_at_cosine(rng, originals[:2000], 0.9 + 1e-12),
            vectors_at_cosine(rng, originals[2000:], 0.9 - 1e-12),
        ]
    )
    rows = (
        find_near_duplicate_vectors(table(spark, list(enumerate(vectors.tolist()))))
        .orderBy("vec_id")
        .collect()
    )
    link_counts = np.array([row.n_links for row in rows]).reshape(2, -1)
    assert (link_counts[0] == link_counts[1]).all() and link_counts.max() == 1
    assert link_counts[0, :2000].mean() >= 0.995 and not link_counts[0, 2000:].any()


def generate_clustered_vectors(
    rng: np.random.Generator, count: int, mean_cosine: float, num_clusters: int = 1
) -> np.ndarray:
    """Generate clusters of unit vectors with a within-cluster pairwise cosine similarity of about ``mean_cosine``."""
    centres = l2_normalize(rng.standard_normal((num_clusters, 64)))[
        np.arange(count) % num_clusters
    ]
    return l2_normalize(
        math.sqrt(mean_cosine) * centres
        + math.sqrt((1 - mean_cosine) / 64) * rng.standard_normal((count, 64))
    )


@pytest.mark.parametrize(("mean_cosine", "topics"), [(0.7, 1), (0.5, 1), (0.7, 5)])
def test_clustered_vectors_meet_target_recall_without_bucket_skew(mean_cosine, topics):
    rng = np.random.default_rng(4)
    vectors = generate_clustered_vectors(rng, 40_000, mean_cosine, topics)
    hasher = fit_hasher(vectors[:1000], len(vectors), 4, 0.9, 0.99, 0, MAX_TABLES)
    bucket_sizes = np.unique(
        replace(hasher, tables=3).buckets(vectors)[..., 0], return_counts=True
    )[1]
    assert np.average(bucket_sizes, weights=bucket_sizes) < 100
    left, right = (
        hasher.buckets(side)
        for side in (vectors[-2000:], vectors_at_cosine(rng, vectors[-2000:], 0.9))
    )
    assert ((left[..., :1] == right) | (right[..., :1] == left)).any(
        axis=(1, 2)
    ).mean() >= 0.985


def test_shuffle_rows_scale_near_linearly_for_clustered_vectors(spark, tmp_path):
    rng, rows_shuffled = np.random.default_rng(5), []
    for count in (2500, 10_000):
        originals = generate_clustered_vectors(rng, count, 0.7)
        vectors = np.vstack(
            [
                originals,
                vectors_at_cosine(rng, originals[: count // 10], 0.9 + 1e-9),
                vectors_at_cosine(rng, originals[-99:], 0.9 - 1e-9),
            ]
        )
        with recorded_tasks(spark, tmp_path) as tasks:
            result = find_near_duplicate_vectors(
                table(spark, list(enumerate(vectors.tolist())))
            ).toArrow()
        rows_shuffled.append(sum(task.rows_shuffled for task in tasks))
        actual = result.sort_by("vec_id")["n_links"].to_numpy()
        expected = np.concatenate(
            [
                (chunk @ vectors.T >= 0.9).sum(axis=1) - 1
                for chunk in np.array_split(vectors, 20)
            ]
        )
        assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()
    assert rows_shuffled[1] < 5.5 * rows_shuffled[0]


def test_raises_on_unattainable_recall_or_too_many_vector_lengths(spark):
    assert calibrated_hasher(64, 22, 4, 0.55, 0.999, 0).tables > math.log(
        0.001
    ) / math.log(0.99)
    with pytest.raises(RecallError, match="more than 2000 tables"):
        calibrated_hasher(64, 30, 4, 0.3, 0.999, 0)
    with pytest.raises(ValueError, match="more than 2 different lengths"):
        find_near_duplicate_vectors(
            table(spark, [(length, [1.0] * length) for length in (1, 2, 3)]),
            max_lengths=2,
        )


def test_handles_edge_case_vectors_ids_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
        (23, [-1.0, -1.0]),
        (24, [2.0]),
        (25, [3.0]),
    ]
    vectors_df = table(spark, rows).withColumns(
        {"kept": F.lit("old"), "node": F.lit(1), "vector": F.lit(2)}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 22, 23]] + [
        (None, 0, None, None)
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df).collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [], "float")).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    sample_rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_duplicates(np.array([row.embedding for row in sample_rows]))
    assert (
        sorted(
            map(tuple, queries.find_embedding_duplicates(spark, sample_dir).collect())
        )
        == expected
    )
