"""Classify document quality with k-nearest neighbours in a latent semantic space.

The features are words, word shapes and bigram recurrence distances; the last two distinguish prose from all-caps text,
tables and repetition in any language. Latent semantic analysis (Deerwester et al., 1990) reduces the TF-IDF features
to a low-dimensional vector. The labelled vectors are broadcast, and documents are compared with all of them in blocks.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    broadcast,
    byte_view,
    offsets_to_segment_ids,
    iter_slices,
    text_or_empty,
)
from candlemill.llm.words import ASCII_SPACE, Words, WordSplitter, hash_words
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SCORE = 0.3

_split_words = WordSplitter(ASCII_SPACE, lower_ascii=False)

# A word's shape is its set of character classes plus the class of its last byte. All other bytes form a fifth class.
_SHAPE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-?",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next((index for index, chars in enumerate(_SHAPE_CLASSES) if chr(byte) in chars), 4)
    for byte in range(256)
)
# Sizes of the three feature families, which are concatenated into one vector.
_WORD_TERMS = 848
_SHAPE_TERMS = 32 * 5
_RECURRENCE_TERMS = 16
_FAMILY_BOUNDS = lengths_to_offsets(
    np.array([_WORD_TERMS, _SHAPE_TERMS, _RECURRENCE_TERMS])
)
_TERMS = int(_FAMILY_BOUNDS[-1])

# Number of cosine similarities computed per block of documents (16 MB).
_BLOCK_PRODUCTS = 1 << 21
# Training examples are collected in compressed form and decompressed this many at a time.
_FIT_BLOCK_ROWS = 512


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
    neighbours: int = 10,
    sharpness: float = 32.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the latent space on at most ``max_examples`` labelled documents, sampled by a hash of their ID.

    ``labels`` contains the ID and a label of 1 for good or 0 for bad. Null labels and labels with no matching document
    are ignored, and multiple labels for the same ID or text are averaged. Each neighbour is weighted by its cosine
    similarity raised to ``sharpness``. ``max_examples`` limits both the data collected to the driver (about 1 KB per
    example) and the broadcast size.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter(F.col("label").between(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        doc_labels.join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )
    examples = examples.withColumn("order", F.xxhash64("text"))
    features = examples.mapInArrow(
        _count_batch_terms, "order long, label double, terms binary"
    )
    # Reapply the limit, since duplicate IDs with different texts could exceed it.
    sample = features.orderBy("order").limit(max_examples).toArrow()

    def iter_blocks() -> Iterator[np.ndarray]:
        for start in range(0, len(sample) or 1, _FIT_BLOCK_ROWS):
            rows = map(
                zlib.decompress,
                sample["terms"][start : start + _FIT_BLOCK_ROWS].to_pylist(),
            )
            yield np.frombuffer(b"".join(rows), np.float32).reshape(-1, _TERMS)

    idf = 1 + np.log(
        (1 + len(sample))
        / (1 + sum(np.count_nonzero(counts, axis=0) for counts in iter_blocks()))
    )
    tf_idf_blocks = (_apply_tf_idf(counts, idf) for counts in iter_blocks())
    _, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in tf_idf_blocks))
    topics = np.ascontiguousarray(
        eigenvectors[:, ::-1][:, : min(dimensions, len(sample))]
    )
    vectors = np.vstack(
        [_l2_normalize(_apply_tf_idf(counts, idf) @ topics) for counts in iter_blocks()]
    )
    return QualityModel(
        idf, topics, vectors, sample["label"].to_numpy(), neighbours, sharpness
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1: the weighted mean label of the full text's nearest neighbours.

    A null or blank text scores 0. Any other text scores 0.5 if it resembles no example or the model has no examples.
    All neighbours tied for the last rank are included. Each score depends only on the row's text, and an existing
    ``score`` column is overwritten. Empty input returns no rows. No shuffle is needed. Very long texts are not
    truncated, and need about twenty times their size in memory.
    """
    model_bc = broadcast(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        [text_or_empty(text_column)],
        lambda texts: [model_bc.value.score(texts)],
        "score double",
    )


def keep_good(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Filter to documents that score at least ``min_score``, leaving their columns unchanged."""
    scored = score_quality(
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), model
    )
    return scored.filter(F.col("score") >= min_score).select("row.*")


@dataclass(frozen=True)
class QualityModel:
    """IDF weights (``rarity``), the projection onto latent ``topics``, and labelled ``examples`` as unit vectors."""

    rarity: np.ndarray
    topics: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def score(self, texts: pa.Array) -> np.ndarray:
        counts = term_counts(texts)
        scores = np.full(len(texts), 0.5)
        if len(self.labels):
            vectors = self.embed(counts)
            step = max(1, _BLOCK_PRODUCTS // len(self.labels))
            for start in range(0, len(vectors), step):
                scores[start : start + step] = self._vote(
                    vectors[start : start + step] @ self.examples.T
                )
        # Round off floating-point noise, which depends on how the matrix product was split into blocks.
        return np.where(counts.any(axis=1), scores.round(9), 0.0)

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _l2_normalize(_apply_tf_idf(counts, self.rarity) @ self.topics)

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        kth = max(0, len(self.labels) - self.neighbours)
        threshold = np.partition(cosines, kth, axis=1)[:, kth, None]
        doc_idx, example_idx = np.divmod(
            np.flatnonzero(cosines >= threshold - 1e-12), len(self.labels)
        )
        weights = np.maximum(cosines[doc_idx, example_idx], 0) ** self.sharpness
        positive, total = (
            np.bincount(doc_idx, votes, len(cosines))
            for votes in (weights * self.labels[example_idx], weights)
        )
        return np.divide(
            positive, total, out=np.full(len(cosines), 0.5), where=total > 0
        )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the counts of its hashed words, word shapes and bigram recurrence distances."""
    words = _split_words(texts)
    text_ids = offsets_to_segment_ids(words.bounds)
    families = (
        (
            _WORD_TERMS,
            (hash_words(words.distinct) % np.uint64(_WORD_TERMS)).astype(np.int64)[
                words.codes
            ],
        ),
        (_SHAPE_TERMS, _word_shapes(words.distinct)[words.codes]),
        (_RECURRENCE_TERMS, _recurrence_distances(words, text_ids)),
    )
    counts = [
        np.bincount(text_ids * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for size, terms in families
    ]
    return np.hstack(counts, dtype=np.float32)


def _word_shapes(words: pa.Array) -> np.ndarray:
    raw_bytes, offsets = byte_view(words)
    classes = np.frombuffer(raw_bytes.translate(_CLASS_OF_BYTE), np.uint8)
    return (
        np.bitwise_or.reduceat(1 << classes, offsets[:-1])
        + 32 * classes[offsets[1:] - 1]
    )


def _recurrence_distances(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Return, per word, the bit length of the distance to its bigram's previous occurrence in the text (0 if none)."""
    bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    bigrams = (
        words.codes[bigram_starts].astype(np.int64) << 32
        | words.codes[bigram_starts + 1]
    )
    order = np.argsort(bigrams, kind="stable")
    duplicate_idx = np.flatnonzero(np.diff(bigrams[order]) == 0)
    previous = bigram_starts[order[duplicate_idx]]
    current = bigram_starts[order[duplicate_idx + 1]]
    distances = np.zeros(len(text_ids))
    distances[current] = np.where(
        text_ids[previous] == text_ids[current], current - previous, 0
    )
    return np.minimum(np.frexp(distances)[1], _RECURRENCE_TERMS - 1)


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Multiply square-root term counts by inverse document frequency, and L2-normalize each feature family."""
    return np.hstack(
        [
            _l2_normalize(family)
            for family in np.hsplit(np.sqrt(counts) * idf, _FAMILY_BOUNDS[1:-1])
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]
    )


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_slices(full_batch["text"])
    ):
        counts = term_counts(batch["text"])
        terms = pa.array([zlib.compress(row, 1) for row in counts], pa.binary())
        yield batch.select(["order", "label"]).append_column("terms", terms).filter(
            counts.any(axis=1)
        )
