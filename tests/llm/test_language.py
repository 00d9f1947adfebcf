"""Tests that the forward algorithm matches a sum over all segmentations and held-out texts are classified correctly."""

from __future__ import annotations

import base64
import math
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm import language, queries, segmentations
from tests.llm.corpora import (
    MULTILINGUAL_PIECES,
    SYLLABLES,
    make_documents_df,
    physical_plan,
    generate_text,
)

SMALL_VOCABULARY = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abb", b"bbbb"]
WORDS = ["a", "ab", "ababab", "abbbbba", "bbbb"]


def all_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in all_segmentations(word[len(piece) :])
    ]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (lang, generate_text(rng, 40, lang)) for lang in SYLLABLES for _ in range(60)
    ]
    rows += [rows[0]] * 300 + [(None, "no label"), ("cc", None), ("cc", "123")]
    return language.fit_language_model(
        make_labelled_df(spark, rows), MULTILINGUAL_PIECES, texts_per_language=20
    )


@pytest.mark.parametrize("short_bytes", [64, 3, 0])
def test_likelihoods_and_expected_counts_match_brute_force(monkeypatch, short_bytes):
    monkeypatch.setattr(segmentations, "_SHORT_BYTES", short_bytes)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(SMALL_VOCABULARY)))
    lattice = segmentations.SegmentationLattice(
        pa.array(WORDS), segmentations.PieceTrie(SMALL_VOCABULARY)
    )
    word_counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    piece_counts = np.zeros(len(probabilities))
    for word, count in zip(WORDS, word_counts):
        paths = all_segmentations(b" " + word.encode())
        likelihoods.append(sum(probabilities[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                piece_counts, path, count * probabilities[path].prod() / likelihoods[-1]
            )
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(probabilities, word_counts) == pytest.approx(
        piece_counts
    )


@pytest.mark.parametrize(
    "word", ["b" * 64, "b" * 65, "ab" * 4000, "abbaabbbbba" * 700], ids=len
)
def test_lattice_covers_all_segmentations_of_long_words(word):
    word_bytes = b" " + word.encode()
    path_counts = [1]
    for end in range(1, len(word_bytes) + 1):
        path_counts.append(
            sum(
                path_counts[end - len(piece)]
                for piece in SMALL_VOCABULARY
                if word_bytes.endswith(piece, 0, end)
            )
        )
    # These weights make all segmentations equally likely, so the total likelihood is proportional to their count.
    weights = np.array([0.01 ** len(piece) for piece in SMALL_VOCABULARY])
    lattice = segmentations.SegmentationLattice(
        pa.array([word]), segmentations.PieceTrie(SMALL_VOCABULARY)
    )
    expected = math.log(path_counts[-1]) + len(word_bytes) * math.log(0.01)
    assert lattice.log_likelihoods(weights) == pytest.approx([expected], abs=1e-6)
    piece_counts = lattice.expected_uses(weights, np.array([2]))
    assert piece_counts @ list(map(len, SMALL_VOCABULARY)) == pytest.approx(
        2 * len(word_bytes)
    )


@pytest.mark.parametrize(
    "word",
    ["b", "b" * 127, "b" * 128, "AB" * 4000, "a" * 126 + "bbbb" * 40 + "a" * 300],
    ids=len,
)
def test_streaming_likelihoods_match_lattice_across_chunk_boundaries(monkeypatch, word):
    monkeypatch.setattr(segmentations, "_STEPS_AT_ONCE", 4)
    trie = segmentations.PieceTrie(SMALL_VOCABULARY)
    probabilities = (
        np.random.default_rng(1).dirichlet(np.full(trie.size, 0.3), 3) + 1e-7
    )
    expected = [
        segmentations.SegmentationLattice(pa.array([word]), trie).log_likelihoods(row)[
            0
        ]
        for row in probabilities
    ]
    assert segmentations.compute_streaming_log_likelihoods(
        pa.py_buffer(word.encode()), trie, probabilities
    ) == pytest.approx(expected)


def reference_prediction(model, text: str) -> tuple[str, float, float]:
    """Return the language, posterior and fit score using a naive byte-by-byte forward pass with dict lookups."""
    vocabulary = {
        base64.b64decode(line.split()[0])
        for line in Path(MULTILINGUAL_PIECES).read_bytes().splitlines()
    } - {b""}
    piece_ids = {
        piece: piece_id
        for piece_id, piece in enumerate(
            sorted(vocabulary | {bytes([byte]) for byte in range(256)})
        )
    }
    background = np.full(len(piece_ids), 0.5 / len(piece_ids))
    background[
        [piece_ids[bytes([byte])] for byte in b" abcdefghijklmnopqrstuvwxyz"]
    ] += (0.5 / 27)
    log_probs = np.log([*model.probabilities, background])
    log_likelihoods = 0
    byte_count = 0
    for word in filter(
        re.compile(r"[^\W\d]").search, re.findall("[A-Za-z\x80-\U0010ffff]+", text)
    ):
        word_bytes, forward = f" {word.lower()}".encode(), [np.zeros(len(log_probs))]
        for end in range(1, len(word_bytes) + 1):
            starts = (
                start
                for start in range(max(end - 40, 0), end)
                if word_bytes[start:end] in piece_ids
            )
            forward.append(
                np.logaddexp.reduce(
                    [
                        forward[start] + log_probs[:, piece_ids[word_bytes[start:end]]]
                        for start in starts
                    ]
                )
            )
        log_likelihoods = log_likelihoods + forward[-1]
        byte_count = byte_count + len(word_bytes)
    log_joint = log_likelihoods[:-1] + model.log_priors
    best = log_joint.argmax()
    return (
        model.names[best],
        np.exp(log_joint[best] - np.logaddexp.reduce(log_joint)),
        (log_likelihoods[best] - log_likelihoods[-1]) / byte_count,
    )


@pytest.mark.parametrize("small_chunks", [False, True])
def test_predictions_match_reference_forward_pass(model, monkeypatch, small_chunks):
    if small_chunks:
        monkeypatch.setattr(language, "SLICE_BYTES", 300)
        monkeypatch.setattr(segmentations, "CHUNK_BYTES", 100)
        monkeypatch.setattr(segmentations, "_STEPS_AT_ONCE", 2)
    rng = random.Random(8)
    mixed_text = f"{generate_text(rng, 90)} {'ÖLkeit' * 90}-{'日本語' * 20} {generate_text(rng, 50, 'bb')} {'€' * 200}"
    for text in ("Ka, ÖL 12 € ne!", "x", mixed_text):
        assert [
            column[0] for column in model.predict(pa.array([text]))
        ] == pytest.approx(reference_prediction(model, text))


@pytest.mark.parametrize(
    ("unit", "megabytes"),
    [("a", 4), ("磨坊坐落在河湾处", 8), ("kari tomu ", 24)],
    ids=["one letter", "unspaced", "words"],
)
def test_peak_memory_is_bounded_for_long_texts(model, unit, megabytes):
    texts = pa.array([unit * ((megabytes << 20) // len(unit.encode()))])
    tracemalloc.start()
    try:
        (lang,), _, (fit_score,) = model.predict(texts)
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
    assert lang in model.names and math.isfinite(fit_score)


def test_filter_drops_unseen_scripts_and_noise_but_keeps_short_or_mixed_text(
    spark, model
):
    rng = random.Random(9)
    valid_texts = [
        "ka",
        generate_text(rng, 2, "bb"),
        generate_text(rng, 300),
        f"{generate_text(rng, 40)} https://example.org/x7Qz Москва",
    ]
    rejected_texts = [
        "Мельница стоит у излучины реки",
        "磨坊坐落在河湾处",
        "qqq zzz xxx kkk",
    ]
    docs_df = make_documents_df(
        spark,
        [*valid_texts, *rejected_texts, base64.b64encode(rng.randbytes(300)).decode()],
    )
    assert [
        row.text for row in language.keep_languages(docs_df, model).collect()
    ] == valid_texts


def test_stratified_sample_has_exact_counts_and_balanced_partitions(spark):
    labelled_df = spark.range(3000).selectExpr(
        "if(id < 30, 'rare', 'common') AS name", "string(id % 1000) AS text"
    )
    sample_df = language._sample_per_language(
        labelled_df, ["common", "rare"], [1000, 30], 400
    )
    assert dict(sample_df.groupBy("language").count().collect()) == {0: 400, 1: 30}
    partition_sizes = sample_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        max(row["count"] for row in partition_sizes)
        < 2 * 430 / spark.sparkContext.defaultParallelism + 20
    )


def test_identifies_language_of_unseen_texts_using_all_words(spark, model):
    rng = random.Random(7)
    texts = [
        generate_text(rng, 3, "aa"),
        generate_text(rng, 3, "bb").upper(),
        generate_text(rng, 5000, "aa") + " " + generate_text(rng, 200_000, "bb"),
    ]
    rows = (
        language.identify_language(make_documents_df(spark, texts), model)
        .select("lang_pred", "score")
        .collect()
    )
    assert model.names == ["aa", "bb"]
    assert [row.lang_pred for row in rows] == ["aa", "bb", "bb"] and all(
        0.9 < row.score <= 1 for row in rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    non_alpha_texts = [None, "", " \n", "12 + 3", "€ … 😀 ٣"]
    unusual_texts = ["x", "日本語", "\U00020000" * 5000, "karito" * 50_000]
    docs_df = make_documents_df(spark, non_alpha_texts + unusual_texts).withColumns(
        {"score": F.lit("old"), "lang": F.lit("bb")}
    )
    result_df = language.identify_language(docs_df, model)
    rows = result_df.drop("text").collect()
    assert [(row.lang_pred, row.score) for row in rows[:5]] == [("und", 0)] * 5
    assert all(
        row.lang_pred in model.names
        and 0.5 <= row.score <= 1
        and math.isfinite(row.score)
        for row in rows[5:]
    )
    assert rows[-1].lang_pred == "aa" and "Exchange" not in physical_plan(result_df)


def test_batch_without_words_is_undetermined(model):
    assert [column.tolist() for column in model.predict(pa.array(["", "12"]))] == [
        ["und", "und"],
        [0, 0],
        [0, 0],
    ]


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs_df = make_documents_df(
        spark, ["kari tomu", "kari tomu", "schung keitber", "42", None]
    ).withColumn("score", F.lit("mine"))
    assert language.keep_languages(docs_df, model).collect() == docs_df.collect()[:3]
    assert (
        language.keep_languages(docs_df, model, ["bb"]).collect()
        == docs_df.collect()[2:3]
    )
    assert language.keep_languages(docs_df.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = make_labelled_df(spark, [("zz", "same words"), ("yy", "same words")])
    for training_df, expected in (
        (tied_df, ("yy", 0.5)),
        (tied_df.limit(0), ("und", 0)),
    ):
        fitted_model = language.fit_language_model(
            training_df, MULTILINGUAL_PIECES, iterations=1
        )
        assert (
            language.identify_language(
                make_documents_df(spark, ["words"]), fitted_model
            ).first()[-3:-1]
            == expected
        )


def test_fit_rejects_too_many_labels(spark):
    labelled_df = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "id AS lang", "'text' AS text"
    )
    with pytest.raises(ValueError, match="different values"):
        language.fit_language_model(labelled_df, MULTILINGUAL_PIECES)
    assert (
        len(
            language.fit_language_model(
                labelled_df, MULTILINGUAL_PIECES, iterations=0, max_languages=600
            ).names
        )
        == labelled_df.count()
    )


def test_held_out_accuracy_does_not_depend_on_held_out_labels(
    spark, sample_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_label = F.expr("if(crc32(binary(string(doc_id))) % 4 = 2, 'hidden', lang)")
    docs_df.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_df = queries.predict_document_languages(spark, str(tmp_path)).filter(
        "held_out"
    )
    rows = held_out_df.join(docs_df.drop("text"), "doc_id").collect()
    assert (
        len(rows) > 200 and np.mean([row.lang == row.lang_pred for row in rows]) >= 0.99
    )
