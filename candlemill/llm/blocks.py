"""Shuffle and store integer arrays as varint-encoded blocks, using a few bytes per value instead of a full row.

As the task count grows, the data per sender-receiver pair shrinks to as little as one row. Blocks are therefore encoded
in bulk per sender and decoded in bulk per receiver, so a small block costs no more than any other DataFrame row.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    run_start_mask,
)
from candlemill.llm.grouping import stable_argsort
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "kind string, receiver long, sender long, size long, data binary"
_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(("receiver", "sender", "size"), pa.int64()),
        "data": pa.binary(),
    }
)


class Block(NamedTuple):
    """Variable-length integer arrays addressed to a single receiver."""

    kind: str
    receiver: int
    sender: int
    arrays: Sequence[np.ndarray]

    def to_batch(self) -> pa.RecordBatch:
        header = [len(self.arrays), *map(len, self.arrays)]
        values = np.concatenate(
            [header, *self.arrays], dtype=np.int64, casting="unsafe"
        )
        uncompressed = encode_varints([values], np.array([len(values)]))[0].as_buffer()
        data = len(uncompressed).to_bytes(8) + pa.compress(
            uncompressed, "zstd", asbytes=True
        )
        return pa.record_batch(
            [[self.kind], [self.receiver], [self.sender], [len(values)], [data]],
            _ARROW_SCHEMA,
        )


class ScatterBlock(NamedTuple):
    """Rows partitioned across multiple receivers: ``receivers[i]`` gets the next ``sizes[i]`` rows."""

    kind: str
    receivers: np.ndarray
    sender: int
    sizes: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def by_row(
        cls,
        kind: str,
        receivers: np.ndarray,
        sender: int,
        columns: Sequence[np.ndarray],
    ) -> ScatterBlock:
        """Build a block from per-row receiver IDs, preserving row order within each receiver."""
        order = stable_argsort(receivers)
        starts = np.flatnonzero(run_start_mask(receivers[order]))
        sizes = np.diff(starts, append=len(order))
        return cls(
            kind,
            receivers[order[starts]],
            sender,
            sizes,
            [column[order] for column in columns],
        )

    def to_batch(self) -> pa.RecordBatch:
        receivers = self.receivers[self.sizes > 0]
        sizes = self.sizes[self.sizes > 0]
        kinds, senders = (
            pa.repeat(value, len(sizes)) for value in (self.kind, self.sender)
        )
        return pa.record_batch(
            [kinds, receivers, senders, sizes, encode_varints(self.columns, sizes)],
            _ARROW_SCHEMA,
        )


class GatheredRows(NamedTuple):
    """One receiver's rows, concatenated in sender order: ``senders[i]`` sent ``sizes[i]`` rows."""

    senders: np.ndarray
    sizes: np.ndarray
    columns: list[np.ndarray]


class Inbox:
    """All blocks addressed to one receiver."""

    def __init__(self, blocks: pa.Table) -> None:
        self._blocks = blocks

    def arrays(self, kind: str, sender: int | None = None) -> list[np.ndarray]:
        """Decode the arrays of the single ``Block`` matching ``kind`` and, if given, ``sender``."""
        blocks = self._of_kind(kind)
        (block,) = (
            blocks
            if sender is None
            else blocks.filter(pc.equal(blocks["sender"], sender))
        ).to_pylist()
        return decode_block_arrays(block)

    def rows(self, kind: str, num_columns: int) -> GatheredRows:
        """Decode the ``ScatterBlock`` rows of the given kind into ``num_columns`` columns, ordered by sender."""
        blocks = self._of_kind(kind).sort_by("sender")
        senders = blocks["sender"].to_numpy()
        sizes = blocks["size"].to_numpy()
        return GatheredRows(
            senders,
            sizes,
            decode_varints(blocks["data"].combine_chunks(), sizes, num_columns),
        )

    def _of_kind(self, kind: str) -> pa.Table:
        return self._blocks.filter(pc.equal(self._blocks["kind"], kind))


def deliver(
    inputs: Sequence[DataFrame],
    handle: Callable[[int, Inbox], Iterable[Block | ScatterBlock]],
    tasks: int,
    passed_on: str | None = None,
) -> DataFrame:
    """Group blocks by receiver, apply ``handle`` to each group and return the resulting blocks.

    Blocks of kind ``passed_on`` pass through unchanged and must not share a receiver with other kinds.
    """

    def process_group(group: pa.Table) -> pa.Table:
        if group["kind"][0].as_py() == passed_on:
            return group.select(_ARROW_SCHEMA.names)
        output_blocks = handle(group["receiver"][0].as_py(), Inbox(group))
        return pa.Table.from_batches(
            [block.to_batch() for block in output_blocks], _ARROW_SCHEMA
        )

    # Blocks cost far more to process than their size suggests, so Spark must not coalesce their partitions.
    repartitioned = functools.reduce(DataFrame.union, inputs).repartition(
        tasks, "receiver"
    )
    return repartitioned.groupBy("receiver").applyInArrow(process_group, BLOCK_SCHEMA)


def blocks_to_rows(
    blocks: DataFrame, kind: str, column_names: Sequence[str]
) -> DataFrame:
    """Decode every ``Block`` of the given kind into rows, with one column per array."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(decode_block_arrays(block), column_names)
            for batch in batches
            for block in batch.to_pylist()
        )

    return blocks.filter(blocks["kind"] == kind).mapInArrow(
        decode_batches, ", ".join(f"{name} long" for name in column_names)
    )


def decode_block_arrays(block: dict) -> list[np.ndarray]:
    """Decode the arrays of a ``Block`` from its serialized row."""
    uncompressed = pa.decompress(
        block["data"][8:], int.from_bytes(block["data"][:8]), "zstd"
    )
    (values,) = decode_varints(
        to_binary_array(uncompressed, np.array([0, len(uncompressed)])),
        np.array([block["size"]]),
        1,
    )
    lengths = values[1 : 1 + values[0]]
    return np.split(values[1 + len(lengths) :], np.cumsum(lengths))[:-1]


def encode_varints(columns: Sequence[np.ndarray], sizes: np.ndarray) -> pa.Array:
    """Varint-encode integer columns into one byte string per segment of ``sizes[i]`` rows.

    Each column is stored as byte planes: the low seven bits of every value, then the next seven bits of the values
    that need them, and so on. The high bit of each byte is the continuation bit.
    """
    planes = [to_binary_array(b"", lengths_to_offsets(np.zeros_like(sizes)))]
    for column in columns:
        remaining = column.astype(np.int64, copy=False).view(np.uint64)
        offsets = lengths_to_offsets(sizes)
        while len(remaining):
            has_more = remaining > 0x7F
            planes.append(
                to_binary_array(
                    remaining.astype(np.uint8) | has_more.view(np.uint8) << 7, offsets
                )
            )
            continuation_indices = np.flatnonzero(has_more)
            remaining = remaining.take(continuation_indices) >> 7
            offsets = np.searchsorted(continuation_indices, offsets)
    return pc.binary_join_element_wise(*planes, pa.scalar(b"", pa.large_binary())).cast(
        pa.binary()
    )


def decode_varints(
    encoded: pa.Array, sizes: np.ndarray, num_columns: int
) -> list[np.ndarray]:
    """Decode byte strings from :func:`encode_varints` into columns, even if the strings were encoded separately."""
    data, offsets = byte_view(encoded)
    starts, columns = offsets[:-1], []
    for _ in range(num_columns):
        lengths = sizes
        planes = []
        values = np.zeros(0, np.int64)
        while lengths.any():
            segments_with_gaps = to_binary_array(
                data, np.column_stack([starts, starts + lengths]).ravel()
            )
            plane = np.frombuffer(byte_view(segments_with_gaps[::2])[0], np.uint8)
            planes.append((plane, continuation_indices := np.flatnonzero(plane > 0x7F)))
            starts = starts + lengths
            lengths = np.diff(
                np.searchsorted(continuation_indices, lengths_to_offsets(lengths))
            )
        for plane, continuation_indices in reversed(planes):
            high_bits = values
            values = np.zeros(len(plane), np.int64)
            values[continuation_indices] = high_bits << 7
            values |= plane & 0x7F
        columns.append(values)
    return columns
