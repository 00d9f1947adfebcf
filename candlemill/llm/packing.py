"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). A histogram counts the
open windows at each fill level, and each document is placed to minimize the sum of the squared counts. This keeps a
window open at almost every level, so most documents fill one exactly. Documents are streamed in batches of a few
megabytes, placed longest first within each batch, and never moved once placed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import broadcast, concat_ranges, iter_slices, text_or_empty
from candlemill.llm.tokens import load_encoder
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A sequence id is the partition id followed by this many bits for the window index within the partition.
_WINDOW_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers. Only documents longer than a
    window are split, into full windows and one remainder.

    Each partition is streamed and packed independently, so there is no shuffle and sequence ids are unique but not
    consecutive. Partitions are sorted first so that task retries are deterministic. A null or empty text yields only
    ``end_id``. Every row is packed, even with a null or duplicate id, and other columns are ignored. Empty input gives
    no pieces. A very long text is tokenized whole, which takes about twenty times its size in memory.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    encoder = broadcast(docs.sparkSession, load_encoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(window)
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["text"])
        ):
            ids, offsets = encoder.value.encode(batch["text"])
            yield _split_and_pack(
                batch, np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, packer
            )

    df = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    sorted_df = df.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    schema = (
        f"doc_id {df.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )
    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``n_tokens``, ``n_padding``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``window`` unless its length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        (padded_length - F.col("n_tokens")).alias("n_padding"),
        F.col("pieces.offset").alias("offsets"),
        F.call_function(
            "rpad",
            ids,
            (padded_length * 4).cast("int"),
            F.lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )


class SumOfSquaresPacker:
    """An online bin packer for one partition. Memory scales with the open windows, not the documents processed."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.windows_at: defaultdict[int, list[int]] = defaultdict(list)
        self.opened = 0
        # The histogram is stored as the change in the sum of squares when a window leaves or reaches each fill level.
        # Empty and full windows are not counted, and leaving a level with no open windows has infinite cost.
        self.on_leaving = np.full(capacity + 1, np.inf)
        self.on_reaching = np.ones(capacity + 1)
        self.on_leaving[0] = self.on_reaching[capacity] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its window index and offset. Ties go to the highest fill level."""
        max_level = self.capacity - length
        level = max_level - int(
            (
                self.on_leaving[max_level::-1] + self.on_reaching[: length - 1 : -1]
            ).argmin()
        )
        if level:
            window = self.windows_at[level].pop()
            self._recount(level)
        else:
            window = self.opened
            self.opened += 1
        if level < max_level:
            self.windows_at[level + length].append(window)
            self._recount(level + length)
        return window, level

    def _recount(self, level: int) -> None:
        count = len(self.windows_at[level])
        self.on_leaving[level] = 1 - 2 * count if count else np.inf
        self.on_reaching[level] = 1 + 2 * count


def _split_and_pack(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    doc_tokens: np.ndarray,
    packer: SumOfSquaresPacker,
) -> pa.RecordBatch:
    """Split a batch's documents into pieces of at most one window, and pack them longest first."""
    piece_counts = -(-doc_tokens // packer.capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * packer.capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, packer.capacity)
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        windows[piece], offsets[piece] = packer.place(int(lengths[piece]))
    columns = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": batch["partition"][0].as_py() << _WINDOW_BITS | windows,
        "offset": offsets,
        "ids": [
            piece.tobytes()
            for piece in np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])
        ],
    }
    return pa.record_batch(columns)
