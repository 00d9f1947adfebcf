"""Language identification with unigram models that marginalize over all segmentations.

Each language is a distribution over the subword pieces of one fixed public vocabulary. A word's likelihood is the sum,
over all its segmentations, of the product of the piece probabilities, computed with the forward algorithm. Pieces never
cross word boundaries, so a text's likelihood is the product over its words, and each distinct word is scored once per
slice. The probabilities are learned by expectation maximization (EM), as in Kudo, "Subword Regularization" (2018).

The posterior only compares the trained languages, even if they all fit poorly. Each text is therefore also scored by a
language-independent background model, an equal mixture of uniform distributions over all pieces and the letters a to z.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    SLICE_BYTES,
    with_arrow_columns,
    to_binary_array,
    broadcast,
    offsets_to_segment_ids,
    iter_slices,
    text_or_empty,
)
from candlemill.llm.segmentations import (
    CHUNK_BYTES,
    SegmentationLattice,
    PieceTrie,
    load_pieces,
    iter_text_chunks,
    compute_word_log_likelihoods,
)
from candlemill.llm.words import WordSplitter
from candlemill.session import WorkArea, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# ASCII digits, punctuation and whitespace say little about a language, so they are treated as word delimiters.
_WORD_BYTES = rb"A-Za-z\x80-\xFF"
_split_words = WordSplitter(b"[^%s]" % _WORD_BYTES, lower_ascii=True)

# Fraction of each language's probability mass that is spread uniformly, so that no text has zero likelihood.
_SMOOTHING = 0.01


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    texts_per_language: int = 1000,
    iterations: int = 3,
    label_column: str = "lang",
    text_column: str = "text",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit piece probabilities on at most ``texts_per_language`` distinct, untruncated texts per language.

    ``vocabulary_path`` is a ``.tiktoken`` file of byte pieces. Texts are sampled by hash, while language priors are
    computed over all rows. Rows with no label or no letters are ignored, and words over 128 KB are split into several
    words. The model holds one probability per language and piece and is broadcast, so more than ``max_languages``
    distinct labels raise a ``ValueError``.
    """
    spark = labelled_docs.sparkSession
    pieces = load_pieces(vocabulary_path)
    df = labelled_docs.select(
        F.col(label_column).cast("string").alias("name"),
        text_or_empty(text_column).alias("text"),
    )
    df = df.filter(F.col("name").isNotNull() & F.col("text").rlike(r"\p{L}"))
    label_counts = df.groupBy("name").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    languages = label_counts.orderBy("name").limit(max_languages + 1).collect()
    if len(languages) > max_languages:
        raise ValueError(
            f"{label_column} has more than {max_languages} different values"
        )

    model = LanguageModel(
        names=[language["name"] for language in languages],
        log_priors=np.log([language["rows"] for language in languages]),
        pieces=pieces,
        probabilities=np.full(
            (len(languages), pieces.size), 1 / pieces.size, np.float32
        ),
    )
    if not languages:
        return model
    with WorkArea(spark):
        sample = _sample_per_language(
            df,
            model.names,
            [language["texts"] for language in languages],
            texts_per_language,
        )
        partial_counts = sample.mapInArrow(
            _count_words, "language int, word binary, count long"
        )
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
        for _ in range(iterations):
            e_step = functools.partial(
                _compute_expected_counts, broadcast(spark, model)
            )
            piece_counts = word_counts.mapInArrow(
                e_step, "language int, piece long, uses double"
            )
            model = model.refitted(
                piece_counts.groupBy("language", "piece")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each full text's most likely language ``lang_pred``, its posterior probability ``score``, and its ``fit``.

    ``fit`` is the log-likelihood ratio of that language to the background model, in nats per byte. It is negative for
    noise and for scripts not seen in training.

    A text that is null or has no letters gets ``und`` with score and fit 0, as does every text if the model has no
    languages. Ties go to the first name in sort order. Rows are scored independently, empty input gives empty output,
    and existing columns with the output names are replaced. No shuffle is needed. Beyond the text itself, a task uses
    about 100 MB, regardless of text or word length.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    schema = "lang_pred string, score double, fit double"
    return with_arrow_columns(
        docs,
        [text_or_empty(text_column)],
        lambda texts: broadcast_model.value.predict(texts),
        schema,
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    min_fit: float = 0.0,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the documents in ``languages`` (default: all trained) that meet the minimum score and fit."""
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), model
    )
    is_allowed = F.col("lang_pred").isin(
        list(model.names if languages is None else languages)
    )
    return predictions.filter(
        is_allowed & (F.col("score") >= min_score) & (F.col("fit") >= min_fit)
    ).select("row.*")


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model with one row of piece ``probabilities`` per language in ``names``."""

    names: list[str]
    log_priors: np.ndarray
    pieces: PieceTrie
    probabilities: np.ndarray

    @property
    def background(self) -> np.ndarray:
        letters = np.frombuffer(f" {string.ascii_lowercase}".encode(), np.uint8)
        ((_, _, letter_piece_ids),) = self.pieces.occurrences(
            letters, np.arange(len(letters) + 1)
        )
        return (
            np.bincount(letter_piece_ids, minlength=self.pieces.size) / len(letters)
            + 1 / self.pieces.size
        ) / 2

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, posterior probability and fit."""
        if not self.names:
            return (
                np.full(len(texts), UNDETERMINED, object),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        sums = np.zeros((len(self.names) + 2, len(texts)))
        for rows, words, codes, offsets in _tokenize_in_chunks(texts):
            word_stats, text_indices = self._measure(words), offsets_to_segment_ids(
                offsets
            )
            sums[:, rows] += [
                np.bincount(text_indices, values[codes], len(offsets) - 1)
                for values in word_stats
            ]
        log_likelihoods, (background, sizes) = sums[:-2], sums[-2:]
        log_joint = log_likelihoods + self.log_priors[:, None]
        best = log_joint.argmax(axis=0)
        has_words = sizes > 0
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        fit = (log_likelihoods[best, np.arange(len(texts))] - background) / np.maximum(
            sizes, 1
        )
        return (
            np.where(has_words, np.array(self.names, object)[best], UNDETERMINED),
            posterior * has_words,
            fit,
        )

    def refitted(self, uses: pa.Table) -> LanguageModel:
        """Return a new model by normalizing and smoothing the expected piece counts in ``uses`` (the M-step)."""
        counts = np.zeros(self.probabilities.shape)
        counts[uses["language"].to_numpy(), uses["piece"].to_numpy()] = uses[
            "uses"
        ].to_numpy()
        normalized = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (1 - _SMOOTHING) * normalized + _SMOOTHING / self.pieces.size
        return LanguageModel(
            self.names, self.log_priors, self.pieces, smoothed.astype(np.float32)
        )

    def _measure(self, words: pa.Array) -> np.ndarray:
        """Return rows of word log-likelihoods for each language and the background, then byte lengths with a space."""
        scores = compute_word_log_likelihoods(
            words, self.pieces, np.vstack([self.probabilities, self.background])
        )
        return np.vstack(
            [scores, pc.binary_length(words).to_numpy() + 1]
        ) * _has_letter(words)


def _sample_per_language(
    df: DataFrame, names: list[str], distinct_counts: list[int], sample_size: int
) -> DataFrame:
    """Sample the ``sample_size`` texts with the lowest hashes per language, repartitioned across all tasks.

    About twice as many pass the scan filter and are materialized. Only their hashes are sorted to find each cutoff.
    """
    language = (
        (F.array_position(F.lit(names), F.col("name")) - 1)
        .cast("int")
        .alias("language")
    )
    hashed = df.select(
        language,
        "text",
        (F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)).alias("draw"),
    )
    fraction = F.get(
        F.lit([2 * sample_size / max(count, 1) for count in distinct_counts]),
        F.col("language"),
    )
    candidates = materialize(hashed.filter(F.col("draw") < fraction))
    cutoff_agg = F.coalesce(
        F.get(F.sort_array(F.collect_set("draw")), sample_size - 1), F.lit(1.0)
    )
    cutoffs = dict(candidates.groupBy("language").agg(cutoff_agg).collect())
    cutoff = F.get(
        F.lit([cutoffs.get(index, 1.0) for index in range(len(names))]),
        F.col("language"),
    )
    sample = candidates.filter(F.col("draw") <= cutoff)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        sample.repartition(num_partitions, "draw")
        .dropDuplicates(["language", "draw"])
        .drop("draw")
    )


def _tokenize_in_chunks(
    texts: pa.Array,
) -> Iterator[tuple[slice, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk's row slice, distinct words, dictionary code for each word, and row offsets.

    A text longer than ``SLICE_BYTES`` is split at word boundaries. A word over that limit becomes its own chunk.
    """
    for rows in iter_slices(texts):
        data = texts[rows.start].as_buffer()
        for chunk in (
            _split_into_chunks(data) if len(data) > SLICE_BYTES else [texts[rows]]
        ):
            if len(chunk[0].as_buffer()) > SLICE_BYTES:
                yield rows, chunk, np.array([0]), np.array([0, 1])
            else:
                words = _split_words(chunk)
                yield rows, words.distinct, words.codes.astype(np.intp), words.bounds


def _split_into_chunks(data: pa.Buffer) -> Iterator[pa.Array]:
    """Yield zero-copy chunks, each either up to ``SLICE_BYTES`` ending in a delimiter, or a single whole word."""
    pattern = b"(?s).{0,%d}[^%s]|[%s]++" % (SLICE_BYTES - 1, _WORD_BYTES, _WORD_BYTES)
    for start, end in (match.span() for match in re.finditer(pattern, data)):
        yield to_binary_array(data, np.array([start, end]))


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words.cast(pa.large_string()), r"\pL").to_numpy(
        zero_copy_only=False
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for _, words, codes, _ in _tokenize_in_chunks(batch["text"]):
            counts = np.bincount(codes)
            is_long = pc.binary_length(words).to_numpy() > CHUNK_BYTES
            yield _build_word_count_batch(
                language, words.filter(~is_long), counts[~is_long]
            )
            for index in np.flatnonzero(is_long):
                for chunk in iter_text_chunks(words[index].as_buffer(), CHUNK_BYTES):
                    yield _build_word_count_batch(
                        language, pa.array([chunk]), counts[[index]]
                    )


def _build_word_count_batch(
    language: int, words: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "language": np.full(len(words), language, np.int32),
        "word": words.cast(pa.binary()),
        "count": counts,
    }
    return pa.record_batch(columns).filter(_has_letter(words))


def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = shared.value
    counts = np.zeros(model.probabilities.shape)
    for language, batch in _split_by_language(batches):
        for rows in iter_slices(batch["word"], batch.num_rows, CHUNK_BYTES):
            lattice = SegmentationLattice(batch["word"][rows], model.pieces)
            counts[language] += lattice.expected_uses(
                model.probabilities[language], batch["count"][rows].to_numpy()
            )
    languages, pieces = np.nonzero(counts)
    yield pa.record_batch(
        {
            "language": languages.astype(np.int32),
            "piece": pieces,
            "uses": counts[languages, pieces],
        }
    )
