"""Detect and remove benchmark contamination in training documents with a generalised suffix automaton.

The automaton accepts every contiguous word sequence of every benchmark item. Each document is streamed through it
once, giving the longest match that ends at each word. Documents are never shuffled.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.key_filter import maybe_among
from candlemill.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    broadcast,
    byte_view,
    text_or_empty,
)
from candlemill.llm.suffix_automaton import build_automata, split_words
from candlemill.llm.words import Words
from candlemill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 13
COVERAGE_PERCENT = 5
LONG_SPAN_WORDS = 50
# Bytes of benchmark text per automaton, and the number of automata a task holds in memory (about 200 MB in total).
AUTOMATON_TEXT_BYTES = 2 << 20
AUTOMATA_PER_PASS = 8

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, longest_match long, item_ids array<string>, spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_percent: float = COVERAGE_PERCENT,
    text_column: str = "text",
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
    automata_per_pass: int = AUTOMATA_PER_PASS,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Matching uses n-grams of ``window`` words from each item, or the whole item if it is shorter. A document word is a
    hit if it lies inside a matching n-gram. The following columns are added, replacing any of the same name:

    - ``n_words``, ``n_hit`` and ``longest_match``, the length in words of the longest match with a single item;
    - ``item_ids``, the distinct ids of the items with a matching n-gram, sorted as strings;
    - ``spans``, the runs of consecutive hits, as zero-based, end-exclusive word and character ranges;
    - ``contaminated``, true if there are hits and they cover at least ``coverage_percent`` of the words.

    Null and empty texts have no words, in either input. An item with a null id produces hits but is not listed, and
    duplicate item ids are listed once. Every row gets its own result, including duplicates, and empty input returns no
    rows. Very long texts are not chunked and need about twenty times their size in memory.

    The benchmark is hash-partitioned into automata of about ``automaton_text_bytes`` of text, built in parallel. The
    documents are scanned once per ``automata_per_pass`` automata. Both settings affect only task size, not results.
    """
    if min(window, automaton_text_bytes, automata_per_pass) < 1:
        raise ValueError(
            "window, automaton_text_bytes and automata_per_pass must be at least 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_parts = max(
        1,
        math.ceil(
            (items.agg(F.sum(item_bytes)).first()[0] or 0) / automaton_text_bytes
        ),
    )
    items = items.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts))
    )

    pass_starts = range(0, num_parts, automata_per_pass)
    passes = (
        items.filter(F.col("part").between(start, start + automata_per_pass - 1))
        for start in pass_starts
    )
    automata = [
        broadcast(docs.sparkSession, build_automata(pass_items, window))
        for pass_items in passes
    ]
    text = text_or_empty(text_column)
    scanned = (
        _scan_documents(docs, text, automata)
        if len(automata) == 1
        else _scan_with_prefilter(docs, text, automata)
    )
    meets_coverage = 100 * F.col("n_hit") >= coverage_percent * F.col("n_words")
    return scanned.withColumn("contaminated", (F.col("n_hit") > 0) & meets_coverage)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_percent: float = COVERAGE_PERCENT,
    long_span_words: int = LONG_SPAN_WORDS,
    text_column: str = "text",
    length_column: str | None = None,
    automata_per_pass: int = AUTOMATA_PER_PASS,
) -> DataFrame:
    """Remove benchmark text from the documents, preserving the input columns.

    Contaminated documents are dropped. In the rest, each matched span longer than ``long_span_words`` words is replaced
    with a newline, and ``length_column``, if given, is set to the new character count. All other rows, including those
    with null text, are unchanged.
    """
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    scanned = find_contamination(
        wrapped,
        benchmark,
        window,
        coverage_percent,
        automata_per_pass=automata_per_pass,
    )
    uncontaminated = scanned.filter(~F.col("contaminated"))
    long_spans = F.filter(
        "spans", lambda span: span["end_word"] - span["first_word"] > long_span_words
    )
    text = _remove_spans(F.col("text"), F.col("cuts"))
    cleaned_row = F.col("row").withField(text_column, text)
    if length_column:
        cleaned_row = cleaned_row.withField(
            length_column, F.length(text).cast(docs.schema[length_column].dataType)
        )
    row = F.when(F.size("cuts") > 0, cleaned_row).otherwise(F.col("row"))
    return (
        uncontaminated.withColumn("cuts", long_spans)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame, text: Column, automata: Sequence[Broadcast]
) -> DataFrame:
    """Accumulate matches over passes, materialising in between so a task holds only one pass's automata."""
    previous_results = [
        F.lit(0).cast("long"),
        F.array().cast("array<string>"),
        F.array().cast(_SPANS_TYPE),
    ]
    for pass_index, pass_automata in enumerate(automata):
        rows = materialize(docs) if pass_index else docs
        docs = with_arrow_columns(
            rows,
            [text, *previous_results],
            functools.partial(_scan, pass_automata),
            _CONTAMINATION_SCHEMA,
        )
        previous_results = [F.col("longest_match"), F.col("item_ids"), F.col("spans")]
    return docs


def _scan_with_prefilter(
    docs: DataFrame, text: Column, automata: Sequence[Broadcast]
) -> DataFrame:
    """Return the same result as ``_scan_documents`` without materialising the whole corpus.

    Passes after the first record the hashes of the texts they match, and only those candidates go through all passes.
    """
    hash_column = f"hash_{uuid.uuid4().hex}"
    hashed = docs.withColumn(hash_column, F.xxhash64(text))
    hit_hashes = (
        materialize(
            _scan_documents(hashed, text, [pass_automata])
            .filter("n_hit > 0")
            .select(hash_column)
        )
        for pass_automata in automata[1:]
    )
    is_candidate = maybe_among(
        hash_column, functools.reduce(DataFrame.union, hit_hashes)
    )
    first_pass_only = _scan_documents(hashed.filter(~is_candidate), text, automata[:1])
    return first_pass_only.union(
        _scan_documents(hashed.filter(is_candidate), text, automata)
    ).drop(hash_column)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        "\n",
    )


def _scan(
    automata: Broadcast,
    texts: pa.Array,
    longest: pa.Array,
    item_ids: pa.Array,
    spans: pa.Array,
) -> tuple:
    """Scan a batch of texts and merge the matches with those from previous passes."""
    words = split_words(texts)
    longest, item_ids = longest.to_pylist(), [set(ids) for ids in item_ids.to_pylist()]
    hit_mask = np.zeros(len(words.codes), bool)
    for offset, previous_spans in zip(words.bounds, spans.to_pylist()):
        for span in previous_spans:
            hit_mask[offset + span["first_word"] : offset + span["end_word"]] = True
    for automaton in automata.value:
        row = 0
        for start, end, match_length, matched_ids in automaton.matches(words):
            while words.bounds[row + 1] < end:
                row += 1
            hit_mask[start:end] = True
            longest[row] = max(longest[row], match_length)
            item_ids[row].update(matched_ids)
    n_hit = np.diff(lengths_to_offsets(hit_mask)[words.bounds])
    sorted_ids = [sorted(ids - {None}) for ids in item_ids]
    return (
        np.diff(words.bounds),
        n_hit,
        longest,
        sorted_ids,
        _find_hit_spans(texts, words, hit_mask, np.flatnonzero(n_hit)),
    )


def _find_hit_spans(
    texts: pa.Array, words: Words, hit_mask: np.ndarray, hit_rows: np.ndarray
) -> list[list[tuple]]:
    """Return each text's runs of consecutive hits as word and character ranges."""
    text_bytes, text_offsets = byte_view(texts)
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in hit_rows:
        word_slice = slice(*words.bounds[row : row + 2])
        base_offset = text_offsets[row]
        word_starts, word_ends = (
            np.flatnonzero(np.diff(hit_mask[word_slice], prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        byte_to_char = lengths_to_offsets(
            np.frombuffer(text_bytes[base_offset : text_offsets[row + 1]], np.uint8)
            & 0xC0
            != 0x80
        )
        char_starts = byte_to_char[words.starts[word_slice][word_starts] - base_offset]
        char_ends = byte_to_char[words.ends[word_slice][word_ends - 1] - base_offset]
        spans[row] = list(
            zip(
                word_starts.tolist(),
                word_ends.tolist(),
                char_starts.tolist(),
                char_ends.tolist(),
            )
        )
    return spans
