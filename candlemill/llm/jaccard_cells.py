"""Blocking for the Jaccard similarity join: every similar pair shares a cell, and most documents are in no cell.

A corpus is too large for one tree, so the join builds one per cell. Cell assignment has no false negatives:

1. Prefix filtering: shingles are ordered by ascending frequency using a count sketch of the whole corpus. Two sets
   with enough overlap must share several shingles in their prefixes (Chaudhuri et al., 2006; Wang et al., 2012).
2. Documents of comparable size that share a prefix shingle are assigned to one cell, identified by their minimum id.
   The many shingles shared by a group of near-duplicates therefore map to only a few cells.
3. Prefixes are extended by a slack for each side of a pair. A document can then be pruned from cells whose combined
   shingle count is within its slack, which removes nearly all chance matches between unrelated texts.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    to_binary_array,
    byte_view,
    offsets_to_segment_ids,
    run_start_mask,
    iter_slices,
    rebatch_by_group,
)
from candlemill.llm.joins import with_group_aggregates
from candlemill.llm.shingles import compute_shingle_hashes
from candlemill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# The sketch has 2**20 counters regardless of corpus size, and tasks emit it in parts.
_SKETCH_BITS = 20
_SKETCH_PARTS = 64
# Postings are packed by bucket for the shuffle. A task sorts one bucket of about this many postings at a time.
_BUCKET_POSTINGS = 1 << 18
_MIN_BUCKETS = 64
# Approximate number of text ids that each task caches for deduplication.
_DEDUP_CACHE_SIZE = 1 << 18
# A 32-bit hash identifies a shingle within a bucket. A collision only adds an extra document to a cell.
_POSTING_DTYPE = np.dtype([("shingle", "<u4"), ("id", "<i8"), ("size", "<i4")])


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``width`` words."""

    width: int
    percent: int

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100 or self.width < 1:
            raise ValueError(
                "the similarity must be from 1 to 100 percent, of shingles of at least one word"
            )

    def slack(self, sizes: np.ndarray | Column) -> np.ndarray | Column:
        """Return how many shingles of each set may be pruned: one in 32 at a 75 percent threshold."""
        return sizes * self.percent**2 / 180_000

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths such that a similar pair shares more prefix shingles than its combined slack."""
        min_overlap = -(-sizes * self.percent // 100)
        max_partner_size = sizes * 100 // self.percent
        slack = self.slack(sizes).astype(np.int64) + self.slack(
            max_partner_size
        ).astype(np.int64)
        return np.minimum(sizes - min_overlap + 1 + slack, sizes)


def count_shingles(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with ``text`` replaced by its shingle set ``size``, and the shingle count sketch, in one pass."""
    passthrough = texts.drop("text")
    schema = passthrough.schema.toNullable().add("size", "long")
    schema = (
        schema.add("task", "integer").add("part", "integer").add("counters", "binary")
    )
    counted = materialize(
        texts.mapInArrow(functools.partial(_count_partition, similarity.width), schema)
    )
    # Every task emits a full sketch, so use a two-level tree aggregation, summing within groups of tasks first.
    num_groups = math.isqrt(texts.rdd.getNumPartitions()) + 1
    parts = counted.filter("part IS NOT NULL")
    for keys in (["part", F.col("task") % num_groups], ["part"]):
        parts = (
            parts.repartition(*keys)
            .select("part", "counters")
            .mapInArrow(_merge_sketch_parts, "part int, counters binary")
        )
    sketch = np.zeros((_SKETCH_PARTS, (1 << _SKETCH_BITS) // _SKETCH_PARTS), np.int64)
    for part, counters in parts.collect():
        sketch[part] = _unpack_counters(counters)
    return (
        counted.filter("part IS NULL").select(*passthrough.columns, "size"),
        sketch.ravel(),
    )


def assign_cells(
    texts: DataFrame, sketch: np.ndarray, similarity: Similarity, skew_threshold: int
) -> DataFrame:
    """Return cell assignments as ``id``, ``size`` and ``cell``. Each input ``id`` must be a hash of its ``text``.

    A shingle whose sketch count is at least ``skew_threshold`` above the median is a hot key that could overflow its
    bucket. Its documents are not gathered in one task; Spark finds their minimum id by partial aggregation.
    """
    buckets = max(
        _MIN_BUCKETS,
        int(sketch.sum()) * (107 - similarity.percent) // 100 // _BUCKET_POSTINGS,
    )
    # Shingles are ordered by their counter's rank, stored in the top bits of the key. Equal counts have equal ranks.
    counts, ranks = np.unique(sketch, return_inverse=True)
    first_common = int(np.searchsorted(counts, np.median(sketch) + skew_threshold))
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks.astype(np.uint32))

    emit_fn = functools.partial(
        _emit_prefix_postings, broadcast_ranks, first_common, similarity, buckets
    )
    postings = texts.select("id", "text").mapInArrow(
        emit_fn, "bucket long, postings binary"
    )
    match_fn = functools.partial(_match_postings, similarity.percent)
    by_bucket = postings.repartition("bucket").sortWithinPartitions("bucket")
    matches = by_bucket.mapInArrow(
        match_fn, "id long, size long, cell long, shingle long"
    )
    votes = materialize(
        matches.groupBy("id", "size", "cell", "shingle").agg(
            F.count("*").alias("votes")
        )
    )

    hot_key_votes = votes.filter("cell IS NULL").drop("cell")
    hot_key_cells = with_group_aggregates(
        hot_key_votes, ["shingle"], "id", F.min("id").alias("cell")
    )
    cells = (
        votes.filter("cell IS NOT NULL").unionByName(hot_key_cells).repartition("id")
    )
    cells = cells.groupBy("id", "size", "cell").agg(F.sum("votes").alias("votes"))
    votes_window = Window.partitionBy("id", "size").orderBy("votes", F.desc("cell"))
    is_pruned = F.sum("votes").over(votes_window) <= similarity.slack(F.col("size"))
    return (
        cells.withColumn("given_up", is_pruned)
        .filter("NOT given_up")
        .select("id", "size", "cell")
    )


def _count_partition(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch = np.zeros(1 << _SKETCH_BITS, np.int64)
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in iter_slices(full_batch["text"])
    ):
        hashes, offsets = compute_shingle_hashes(batch["text"], width)
        sketch += np.bincount(_counter_index(hashes), minlength=len(sketch))
        null_ints = pa.nulls(len(batch), pa.int32())
        null_columns = {
            "task": null_ints,
            "part": null_ints,
            "counters": pa.nulls(len(batch), pa.binary()),
        }
        size_batch = batch.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets))
        )
        yield pa.record_batch(
            dict(zip(size_batch.column_names, size_batch.columns), **null_columns)
        )
    if sketch.any():
        null_columns = {
            field.name: pa.nulls(_SKETCH_PARTS, field.type)
            for field in size_batch.schema
        }
        part_ids = np.arange(_SKETCH_PARTS, dtype=np.int32)
        parts = list(map(_pack_counters, np.split(sketch, _SKETCH_PARTS)))
        task_ids = np.full_like(part_ids, TaskContext.get().partitionId())
        yield pa.record_batch(
            {**null_columns, "task": task_ids, "part": part_ids, "counters": parts}
        )


def _merge_sketch_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counters in zip(*batch.to_pydict().values()):
            totals[part] = totals.get(part, 0) + _unpack_counters(counters)
    for part, total in totals.items():
        yield pa.record_batch(
            {"part": pa.array([part], pa.int32()), "counters": [_pack_counters(total)]}
        )


def _pack_counters(counters: np.ndarray) -> bytes:
    """Serialize a sketch part using the smallest unsigned type that fits its counters."""
    return counters.astype(np.min_scalar_type(counters.max())).tobytes()


def _unpack_counters(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) * _SKETCH_PARTS >> _SKETCH_BITS}").astype(
        np.int64
    )


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SKETCH_BITS)).view(np.int64)


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts against the task's recently seen ids. A missed duplicate can only add a text to a cell."""
    seen: set[int] = set()
    for batch in batches:
        if len(seen) > _DEDUP_CACHE_SIZE:
            seen.clear()
        index_by_id = {
            key: index
            for index, key in enumerate(batch["id"].to_pylist())
            if key not in seen
        }
        seen.update(index_by_id)
        yield batch.take(np.fromiter(index_by_id.values(), np.int64))


def _emit_prefix_postings(
    ranks: Broadcast,
    first_common: int,
    similarity: Similarity,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack postings for each document's rarest shingles by bucket. Hot keys are salted across negative bucket ids."""
    hash_bits = 63 - _SKETCH_BITS
    for batch in (
        deduped[rows]
        for deduped in _drop_recent_duplicates(batches)
        for rows in iter_slices(deduped["text"])
    ):
        hashes, offsets = compute_shingle_hashes(batch["text"], similarity.width)
        if not len(hashes):
            continue
        keys = ranks.value[_counter_index(hashes)].astype(np.int64) << hash_bits
        keys |= hashes.view(np.int64) & (1 << hash_bits) - 1
        sizes = np.diff(offsets)
        lengths = similarity.prefix_lengths(sizes)
        prefixes = zip(np.split(keys, offsets[1:-1]), lengths.tolist())
        keys = np.concatenate(
            [
                np.partition(doc_keys, length - 1)[:length]
                for doc_keys, length in prefixes
                if length
            ]
        )

        postings = np.empty(len(keys), _POSTING_DTYPE)
        postings["shingle"] = keys >> hash_bits - 32
        postings["id"], postings["size"] = np.repeat(
            batch["id"].to_numpy(), lengths
        ), np.repeat(sizes, lengths)
        bucket = np.where(
            keys >> hash_bits < first_common,
            keys % buckets,
            -1 - (postings["id"] ^ keys) % buckets,
        )
        order = np.argsort(bucket.astype(np.min_scalar_type(-buckets)), kind="stable")
        starts = np.flatnonzero(run_start_mask(bucket[order]))
        packed = to_binary_array(
            postings.take(order).tobytes(),
            np.append(starts, len(order)) * _POSTING_DTYPE.itemsize,
        )
        yield pa.record_batch(
            {"bucket": bucket[order[starts]], "postings": packed.cast(pa.binary())}
        )


def _match_postings(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the postings that share a shingle with another of comparable size, each with its cell id.

    Hot-key postings pass through unfiltered with a null cell.
    """
    for batch, buckets in rebatch_by_group(batches, "bucket"):
        for rows in buckets:
            postings = np.frombuffer(
                byte_view(batch["postings"][rows])[0], _POSTING_DTYPE
            )
            if batch["bucket"][rows.start].as_py() < 0:
                cells = pa.nulls(len(postings), pa.int64())
                shingles = postings["shingle"].astype(np.int64)
            else:
                postings, cells = _split_bucket_into_cells(postings, percent)
                shingles = pa.nulls(len(postings), pa.int64())
            sizes = postings["size"].astype(np.int64)
            yield pa.record_batch(
                {
                    "id": postings["id"].copy(),
                    "size": sizes,
                    "cell": cells,
                    "shingle": shingles,
                }
            )


def _split_bucket_into_cells(
    postings: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each shingle's postings by size and split them into cells at size gaps that no similar pair can span."""
    postings = postings.take(
        np.argsort(postings["shingle"].astype(np.int64) << 31 | postings["size"])
    )
    postings = postings[
        run_start_mask(postings["shingle"], postings["id"], postings["size"])
    ]
    sizes = postings["size"].astype(np.int64)
    starts = run_start_mask(postings["shingle"])
    starts[1:] |= 100 * sizes[:-1] < percent * sizes[1:]
    has_match = ~(starts & np.append(starts[1:], True))
    postings = postings[has_match]
    starts = np.flatnonzero(starts[has_match])
    return (
        postings,
        np.minimum.reduceat(postings["id"], starts)[
            offsets_to_segment_ids(np.append(starts, len(postings)))
        ],
    )
