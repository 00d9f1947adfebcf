"""Tests that the Jaccard join finds the same connected components as a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import jaccard, jaccard_cells
from candlemill.llm.count_tree import CountVectorTree
from candlemill.llm.words import splitmix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    component_labels,
    make_documents_df,
    apply_random_edits,
    generate_text,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(sets: list[set], percent: int) -> list[int]:
    pairs = itertools.combinations(enumerate(sets), 2)
    return component_labels(
        len(sets),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= percent * len(a | b)
        ],
    )


def hash_tokens(tokens) -> np.ndarray:
    return np.sort(splitmix64(np.array(list(tokens), np.int64)))


def generate_adversarial_corpus(seed: int) -> list[str | None]:
    """Generate near-threshold edit chains, a large duplicate cluster and documents dominated by a shared passage."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b  C",
        "a\tB\nc",
        "a b",
        "b a",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    for word_count in (6, 12, 25, 40, 70, 150, 600):
        for _ in range(3):
            texts.append(generate_text(rng, word_count))
            texts += [
                apply_random_edits(rng, texts[-1], rng.randint(1, word_count // 20 + 1))
                for _ in range(4)
            ]
            texts.append(apply_random_edits(rng, texts[-1], word_count // 40))
    original = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    texts += [original] * 40 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(100)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "percent, width, task_sizes",
    [
        (75, 5, {}),
        (75, 5, {"block_shingles": 5000, "common_shingle_count": 30}),
        (50, 2, {}),
        (100, 5, {}),
    ],
)
def test_components_match_brute_force(spark, percent, width, task_sizes):
    texts = generate_adversarial_corpus(percent + len(task_sizes))
    shingle_sets = [shingles(text, width) for text in texts]
    result_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, texts), percent, width, **task_sizes
    )
    expected = zip(
        itertools.count(),
        map(len, shingle_sets),
        brute_force_components(shingle_sets, percent),
    )
    assert sorted(map(tuple, result_df.collect())) == list(expected)


def test_link_counts_match_brute_force(spark):
    texts = generate_adversarial_corpus(1)
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = [
        (
            sum(
                4 * len(left & right) >= 3 * len(left | right) for right in shingle_sets
            )
            - 1
            if left
            else 0
        )
        for left in shingle_sets
    ]
    result_df = jaccard.count_links(
        make_documents_df(spark, texts), block_shingles=20_000, common_shingle_count=30
    )
    assert sorted(map(tuple, result_df.collect())) == list(enumerate(expected))


def test_similarity_threshold_is_inclusive_at_every_length(spark):
    texts, expected = [], []
    for scale in (1, 8, 11, 32, 100, 25_000):
        for missing in (0, 1):
            words = [f"{len(texts)}-{i}" for i in range(4 * scale + 4)]
            expected += [len(texts), len(texts) + missing]
            texts += [" ".join(words), " ".join(words[: 3 * scale + 4 - missing])]
    rows = (
        jaccard.cluster_near_duplicates(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == expected


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14)), min_size=1, max_size=70),
    st.sampled_from([50, 75, 90]),
)
def test_count_vector_tree_matches_brute_force(token_sets, percent):
    labels = np.arange(len(token_sets))
    CountVectorTree(
        [hash_tokens(tokens) for tokens in token_sets], percent
    ).merge_labels(labels)
    assert labels.tolist() == brute_force_components(token_sets, percent)


def test_count_vector_tree_prunes_most_candidate_pairs():
    near_duplicates = [hash_tokens([*range(100), 1000 + i]) for i in range(300)]
    partial_overlaps = [
        hash_tokens([*range(60), *range(2000 + 40 * i, 2040 + 40 * i)])
        for i in range(300)
    ]
    tree = CountVectorTree(near_duplicates + partial_overlaps, 75)
    tree.merge_labels(np.arange(600))
    assert 299 <= tree.verified < 400


def test_assign_cells_skips_documents_sharing_only_a_passage(spark):
    rng = random.Random(11)
    passage = generate_text(rng, 60)
    texts = [f"{generate_text(rng, 60)} {passage}" for _ in range(300)]
    docs_df = make_documents_df(spark, [*texts, texts[5]]).toDF("id", "text")
    similarity = jaccard_cells.Similarity(5, 75)
    _, sketch = jaccard_cells.count_shingles(docs_df, similarity)
    assignments = jaccard_cells.assign_cells(
        docs_df, sketch, similarity, 1000
    ).collect()
    assert sorted((row.id, row.cell) for row in assignments) == [(5, 5), (300, 5)]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    ids = [5, 5, 9, 9, None, -3, 2, 4]
    texts = ["a b", "a b", "A B", "c", "a b", "d", None, None]
    docs_df = make_documents_df(spark, texts, ids).withColumns(
        {"id": F.lit("mine"), "size": F.lit(0), "component_id": F.lit(1)}
    )
    assert sorted(
        map(tuple, jaccard.cluster_near_duplicates(docs_df).collect()), key=str
    ) == sorted(
        [
            (5, 1, 5),
            (5, 1, 5),
            (9, 1, 5),
            (9, 1, 5),
            (None, 1, None),
            (-3, 1, -3),
            (2, 0, 2),
            (4, 0, 4),
        ],
        key=str,
    )
    rows = docs_df.collect()
    assert sorted(jaccard.drop_near_duplicates(docs_df).collect(), key=str) == sorted(
        [rows[0], *rows[4:]], key=str
    )


def test_id_with_many_texts_merges_all_linked_components(spark):
    rng = random.Random(12)
    same_id_texts = [generate_text(rng, 100) for _ in range(300)]
    texts = [
        *same_id_texts,
        f"{same_id_texts[17]} end",
        same_id_texts[250],
        generate_text(rng, 100),
    ]
    docs_df = make_documents_df(spark, texts, [7] * len(same_id_texts) + [3, 9, 1])
    counts_df = (
        jaccard.cluster_near_duplicates(docs_df)
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, 1, 1),
        (3, 3, 1),
        (7, 3, 300),
        (9, 3, 1),
    ]


def test_row_with_null_id_does_not_connect_components(spark):
    words = [f"w{i}" for i in range(124)]
    left, middle, right = (
        " ".join(words[start : start + 104]) for start in (0, 10, 20)
    )
    rows = jaccard.cluster_near_duplicates(
        make_documents_df(spark, [left, middle, right], [1, None, 2])
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == {1: 1, None: None, 2: 2}


def test_assign_cells_skips_text_with_only_exact_duplicates(spark):
    rng = random.Random(13)
    texts = [generate_text(rng, 80)] * 200 + [
        generate_text(rng, 80) for _ in range(100)
    ]
    docs_df = (
        make_documents_df(spark, texts)
        .repartition(3)
        .select(F.xxhash64("text").alias("id"), "text")
    )
    similarity = jaccard_cells.Similarity(5, 75)
    _, sketch = jaccard_cells.count_shingles(docs_df, similarity)
    assert jaccard_cells.assign_cells(docs_df, sketch, similarity, 1000).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert jaccard.count_links(make_documents_df(spark, [])).collect() == []
