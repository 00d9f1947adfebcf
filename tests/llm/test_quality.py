"""Test blockwise k-NN voting against a brute-force vote, and quality classification of held-out documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm import quality, queries
from candlemill.llm.words import hash_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    generate_text,
)


def generate_low_quality_text(rng: random.Random, kind: int) -> str:
    """Generate synthetic low-quality text: all caps, repeated words or pipe-delimited."""
    words = generate_text(rng, rng.randint(30, 90)).split()
    repeated = " ".join(word for word in words[:6] for _ in range(12))
    return ["!! ".join(words).upper(), repeated, " | ".join(words)][kind % 3]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.randint(30, 400)) for _ in range(150)] + [
        generate_low_quality_text(rng, kind) for kind in range(45)
    ]
    label_rows = [(doc_id, int(doc_id < 150)) for doc_id in range(400)] + [
        (0, None),
        (None, 0),
        (1, 1),
    ]
    return quality.fit_quality_model(
        make_documents_df(spark, texts), labels(spark, label_rows), max_examples=120
    )


def test_training_sample_is_capped_and_excludes_unmatched_labels(model):
    assert model.examples.shape == (120, 32)


def plain_counts(text: str) -> np.ndarray:
    """Compute reference term counts for a text, one word at a time."""
    char_classes = [
        re.compile(pattern)
        for pattern in (b"[A-Z]", b"[0-9]", b"[.,;:'\"()?-]", rb"[!-`{-~]", b"(?s).")
    ]
    words = text.encode().split()
    counts = np.zeros(1024)
    last_seen = {}
    for position, word in enumerate(words):
        class_ids = [
            next(
                class_id
                for class_id, regex in enumerate(char_classes)
                if regex.match(bytes([byte]))
            )
            for byte in word
        ]
        bigram = tuple(words[position : position + 2])
        counts[int(hash_words(pa.array([word]))[0]) % 848] += 1
        counts[
            848 + sum(1 << class_id for class_id in set(class_ids)) + 32 * class_ids[-1]
        ] += 1
        counts[
            1008 + min((position - last_seen.get(bigram, position)).bit_length(), 15)
        ] += 1
        last_seen[bigram] = position
    return counts


def test_term_counts_and_cosine_similarities_match_reference_svd(spark):
    rng = random.Random(11)
    texts = [
        *(generate_text(rng, 60) for _ in range(20)),
        *(generate_low_quality_text(rng, kind) for kind in range(9)),
        "É1? (a) b_c B_C (a) b_c",
    ]
    counts = np.array(list(map(plain_counts, texts)))
    assert (quality.term_counts(pa.array(texts)) == counts).all()

    tfidf = np.sqrt(counts) * (
        1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    )
    matrix = np.hstack(
        [
            part / np.linalg.norm(part, axis=1)[:, None]
            for part in np.hsplit(tfidf, [848, 1008])
        ]
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    latent = left_vectors[:, :6] * singular_values[:6]
    latent /= np.linalg.norm(latent, axis=1)[:, None]
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(len(texts))])
    vectors = quality.fit_quality_model(
        make_documents_df(spark, texts), labels_df, dimensions=6
    ).embed(counts)
    assert vectors @ vectors.T == pytest.approx(latent @ latent.T, abs=1e-5)


def test_scores_match_brute_force_knn_regardless_of_block_size(model, monkeypatch):
    rng = random.Random(9)
    texts = pa.array(
        [
            generate_text(rng, 8 * kind + 1)
            + " "
            + generate_low_quality_text(rng, kind)
            for kind in range(25)
        ]
    )
    expected = []
    for vector in model.embed(quality.term_counts(texts)):
        nearest = sorted(
            (vector @ example, label)
            for example, label in zip(model.examples, model.labels)
        )[-10:]
        expected.append(
            sum(cosine**32 * label for cosine, label in nearest)
            / sum(cosine**32 for cosine, _ in nearest)
        )
    assert any(0.05 < score < 0.95 for score in expected)
    assert model.score(texts) == pytest.approx(expected, abs=1e-8)
    monkeypatch.setattr(quality, "_BLOCK_PRODUCTS", 500)
    assert model.score(texts) == pytest.approx(expected, abs=1e-8)


def test_filter_scores_full_text_and_returns_rows_unchanged(spark, model):
    rng = random.Random(10)
    clean_text = generate_text(rng, 200)
    texts = [
        clean_text,
        clean_text,
        *(generate_low_quality_text(rng, kind) for kind in range(3)),
        clean_text + (" " + generate_low_quality_text(rng, 0)) * 4000,
        None,
    ]
    docs = make_documents_df(spark, texts, [None] * 7).withColumn(
        "score", F.lit("mine")
    )
    assert quality.keep_good(docs, model).collect() == docs.take(2)
    assert quality.keep_good(docs.limit(0), model).collect() == []


def test_edge_cases_score_between_0_and_1_without_shuffle(spark, model):
    result = quality.score_quality(
        make_documents_df(spark, EDGE_CASE_TEXTS).withColumn("score", F.lit("old")),
        model,
    )
    scores = [row.score for row in result.collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert "Exchange" not in physical_plan(result)


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 1), (2, 1)]])
def test_missing_or_tied_labels_score_one_half(spark, marks):
    docs = make_documents_df(spark, ["same text", "same text", None])
    fitted_model = quality.fit_quality_model(docs, labels(spark, marks))
    assert [
        row.score for row in quality.score_quality(docs, fitted_model).collect()
    ] == [0.5, 0.5, 0]


def test_held_out_accuracy_does_not_depend_on_held_out_labels(
    spark, sample_dir, tmp_path
):
    true_labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped = F.expr("if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)")
    true_labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows = (
        queries.score_document_quality(spark, str(tmp_path))
        .filter("held_out")
        .join(true_labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )
