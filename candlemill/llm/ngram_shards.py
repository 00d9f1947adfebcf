"""Partition a corpus's n-grams into shards of bounded size, so that most contexts have all their n-grams in one shard.

A context too frequent for one shard is *shared*, and the empty context always is. There are at most as many shared
contexts of each length as there are shards. Any other context is colocated with all longer contexts that end in it.
An n-gram's *anchor* is its longest shared context. If its full context is shared, it is partitioned by its own hash.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from candlemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    iter_slices,
)
from candlemill.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    GatheredRows,
    Inbox,
    ScatterBlock,
    deliver,
    blocks_to_rows,
)
from candlemill.llm.grouping import sum_by_index, dense_ranks, factorize_rows
from candlemill.llm.words import ASCII_SPACE, WordSplitter, splitmix64
from candlemill.session import WorkArea, register_pickle_by_value

register_pickle_by_value(__name__)

# The end-of-text token also pads the context before the start of a text.
_END_TOKEN = 1
# Words with a frequency of at least one in this many tokens are encoded by rank, so at most this many are ranked.
_RANKED_WORDS = 1 << 22
# A task pre-aggregates the n-grams of about this many tokens, a *part*, before the shuffle.
_PART_TOKENS = 1 << 19
_MIN_SHARDS = 32

_split_words = WordSplitter(ASCII_SPACE, lower_ascii=True)


@dataclass(frozen=True)
class ShardMap:
    """Corpus metadata needed by every task. ``ancestors[k]`` maps each shared context to its suffix of k words."""

    order: int
    shards: int
    train_tokens: int
    train_words: int
    ranked_words: pd.Index
    shared_keys: pd.Index
    shared_lengths: np.ndarray
    ancestors: list[np.ndarray]

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Encode frequent words by rank, which packs into fewer bytes, and all other words by hash."""
        ranks = self.ranked_words.get_indexer(tokens)
        return np.where(ranks >= 0, ranks, tokens | np.int64(-(1 << 63)))


def build_shard_map(texts: DataFrame, order: int, shard_tokens: int) -> ShardMap:
    """Count all contexts in rows of ``text`` and ``learned``, and collect bounded lists of the frequent ones."""
    buckets = max(
        texts.rdd.getNumPartitions(), texts.sparkSession.sparkContext.defaultParallelism
    )
    partial_counts = texts.mapInArrow(
        functools.partial(_count_contexts, order, buckets), BLOCK_SCHEMA
    )
    with WorkArea(texts.sparkSession) as work_area:
        total_counts = work_area.store(
            deliver([partial_counts], functools.partial(_sum_contexts, order), buckets)
        )
        sizes = blocks_to_rows(
            total_counts, "sizes", ["tokens", "train_tokens", "train_words"]
        )
        num_tokens, train_tokens, train_words = (
            total or 0 for total in sizes.groupBy().sum().first()
        )
        is_ranked = f"length = 1 AND seen > {max(num_tokens // _RANKED_WORDS, 1)}"
        contexts = blocks_to_rows(
            total_counts, "contexts", ["length", "key", "suffix", "seen"]
        )
        frequent = contexts.where(f"{is_ranked} OR seen > {shard_tokens}").toArrow()
    frequent = frequent.sort_by([("seen", "descending"), ("key", "ascending")])
    shared = frequent.filter(pc.field("seen") > shard_tokens)
    words = frequent.filter(pc.field("length") == 1)
    keys, lengths, suffixes = (
        np.append(0, shared[name].to_numpy()) for name in ("key", "length", "suffix")
    )
    parents = pd.Index(keys).get_indexer(suffixes)
    ancestors = [np.arange(len(keys))]
    for length in reversed(range(order - 1)):
        ancestors.insert(
            0,
            np.where(
                lengths[ancestors[0]] > length, parents[ancestors[0]], ancestors[0]
            ),
        )
    ranked_words = pd.Index(words["key"].to_numpy())
    num_shards = max(-(-num_tokens // shard_tokens), _MIN_SHARDS)
    return ShardMap(
        order,
        num_shards,
        train_tokens,
        train_words,
        ranked_words,
        pd.Index(keys),
        lengths,
        ancestors,
    )


def deal_ngrams(
    shard_map: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each part, emit an ``ngrams`` block per shard and a ``texts`` block recording where each n-gram occurs.

    ``ngrams`` holds the distinct n-grams' training counts, anchors, last words and context words, nearest first.
    ``texts`` holds the per-row columns, each n-gram's occurrence count in shard order, and each occurrence's row index.
    """
    for index, part in enumerate(_parts(batches)):
        yield from (
            block.to_batch()
            for block in _scatter_to_shards(
                shard_map.value, part, _compute_part_id(part, index)
            )
        )


def read_ngrams(inbox: Inbox, order: int) -> GatheredRows:
    """Read a shard's ``ngrams`` and decode their nearest context words, which are sorted and delta-encoded."""
    parts, sizes, (counts, anchors, words, deltas, *rest) = inbox.rows(
        "ngrams", order + 2
    )
    prefix_sums = lengths_to_offsets(deltas)
    nearest = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    return GatheredRows(parts, sizes, [counts, anchors, words, nearest, *rest])


class _TokenizedPart(NamedTuple):
    """Per-row columns for a chunk of rows, with the concatenated tokens of their texts."""

    ids: np.ndarray
    has_id: np.ndarray
    learned: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Lag the per-token ``values`` by ``lag`` positions within each text, padding with the end token's value."""
        shifted = np.roll(values, lag)
        starts = lengths_to_offsets(self.lengths)[:-1]
        for offset in range(lag):
            shifted[starts[self.lengths > offset] + offset] = values[-1]
        return shifted

    def context_keys(self, order: int) -> list[np.ndarray]:
        """Return every token's context key for each context length, starting at 0."""
        keys = [np.zeros(len(self.tokens), np.int64), self.earlier(self.tokens, 1)]
        for length in range(2, order):
            keys.append(
                _extend_context_keys(keys[-1], self.earlier(self.tokens, length))
            )
        return keys


def _parts(
    batches: Iterator[pa.RecordBatch], part_tokens: int = _PART_TOKENS
) -> Iterator[_TokenizedPart]:
    buffer: list[_TokenizedPart] = []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words, offsets = _split_words.hashes(rows["text"])
        columns = rows["id"].fill_null(0), rows["id"].is_valid(), rows["learned"]
        buffer.append(
            _TokenizedPart(
                *map(np.array, columns),
                np.diff(offsets) + 1,
                np.insert(words, offsets[1:], _END_TOKEN),
            )
        )
        if sum(len(part.tokens) for part in buffer) >= part_tokens:
            yield _TokenizedPart(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield _TokenizedPart(*map(np.concatenate, zip(*buffer)))


def _compute_part_id(part: _TokenizedPart, index: int) -> int:
    """Return a negative id, distinct from any shard id. It hashes the content, so a task retry cannot mix up parts."""
    digest = hashlib.sha1(
        f"{TaskContext.get().partitionId()} {index}".encode() + part.ids.tobytes()
    )
    digest.update(np.add.reduceat(part.tokens, lengths_to_offsets(part.lengths)[:-1]))
    return -1 - (int.from_bytes(digest.digest()[:8]) >> 1)


def _extend_context_keys(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return splitmix64(keys).view(np.int64) ^ tokens


def _count_contexts(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Counting needs little memory, so it can pre-aggregate larger parts than sharding does.
    for index, part in enumerate(_parts(batches, 4 * _PART_TOKENS)):
        keys = part.context_keys(order)
        is_train = np.repeat(part.learned, part.lengths)
        part_id = _compute_part_id(part, index)
        for length in range(1, order):
            columns = _sum_counts_by_key(
                keys[length], keys[length - 1], np.ones_like(is_train), is_train
            )
            yield ScatterBlock.by_row(
                f"length {length}", columns[0] % buckets, part_id, columns
            ).to_batch()


def _sum_contexts(order: int, bucket: int, inbox: Inbox) -> Iterator[Block]:
    """Yield the contexts that occur more than once. One-word contexts are the tokens, so they give the corpus totals."""
    for length in range(1, order):
        keys, suffixes, counts, train_counts = _sum_counts_by_key(
            *inbox.rows(f"length {length}", 4).columns
        )
        columns = np.full_like(keys, length), keys, suffixes, counts
        yield Block(
            "contexts", bucket, bucket, [column[counts > 1] for column in columns]
        )
        if length == 1:
            yield Block(
                "sizes",
                bucket,
                bucket,
                np.array(
                    [
                        [counts.sum()],
                        [train_counts.sum()],
                        [np.count_nonzero(train_counts)],
                    ]
                ),
            )


def _sum_counts_by_key(
    keys: np.ndarray, suffixes: np.ndarray, *counts: np.ndarray
) -> list[np.ndarray]:
    """Return each distinct key with its suffix and summed counts."""
    group_ids, distinct_keys = pd.factorize(keys, size_hint=len(keys) // 8)
    distinct_suffixes = np.empty_like(distinct_keys)
    distinct_suffixes[group_ids] = suffixes
    return [
        distinct_keys,
        distinct_suffixes,
        *(sum_by_index(group_ids, column) for column in counts),
    ]


def _scatter_to_shards(
    shard_map: ShardMap, part: _TokenizedPart, part_id: int
) -> Iterator[Block | ScatterBlock]:
    keys = part.context_keys(shard_map.order)
    anchors, shard_keys = keys[0], _extend_context_keys(keys[-1], part.tokens)
    for key in reversed(keys[1:]):
        indices = shard_map.shared_keys.get_indexer(key)
        anchors, shard_keys = np.where(
            (anchors == 0) & (indices > 0), indices, anchors
        ), np.where(indices > 0, shard_keys, key)
    shards, codes = (splitmix64(shard_keys) % shard_map.shards).view(
        np.int64
    ), shard_map.codes(part.tokens)
    contexts = [part.earlier(codes, lag) for lag in range(1, shard_map.order)]

    ranks = dense_ranks(codes)
    context_ranks = (part.earlier(ranks, lag) for lag in range(1, shard_map.order))
    ngram_ids, unique_indices = factorize_rows(shards, *context_ranks, ranks)
    row_indices = (
        np.sort(
            ngram_ids << 32 | offsets_to_segment_ids(lengths_to_offsets(part.lengths))
        )
        & 0xFFFFFFFF
    )
    yield Block(
        "texts",
        part_id,
        part_id,
        [part.ids, part.has_id, part.learned, np.bincount(ngram_ids), row_indices],
    )

    counts = sum_by_index(ngram_ids, np.repeat(part.learned, part.lengths))
    shards, anchors, codes, nearest, *rest = (
        column.take(unique_indices) for column in (shards, anchors, codes, *contexts)
    )
    is_first = run_start_mask(shards)
    columns = [
        counts,
        anchors,
        codes,
        np.where(is_first, nearest, np.diff(nearest, prepend=0)),
        *rest,
    ]
    sizes = np.diff(np.flatnonzero(is_first), append=len(shards))
    yield ScatterBlock("ngrams", shards[is_first], part_id, sizes, columns)
