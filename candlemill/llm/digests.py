"""Compute digests of groups that may be too large to collect."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import SLICE_ROWS
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def digest_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, range_bits: int = 16
) -> DataFrame:
    """Return the ``sha256`` of each group's distinct ids, sorted ascending and comma-separated. ``keys`` must be longs.

    Ids are sorted and serialised in parallel, in ranges of 2 ** ``range_bits``. SHA-256 must be computed sequentially,
    so a single task then streams the group's chunks one at a time.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_set(id_column)).cast("array<string>"), ","
    )
    chunks = df.groupBy(
        *keys, F.shiftright(id_column, range_bits).alias("id_range")
    ).agg(joined_ids.alias("piece"))
    sorted_chunks = (
        chunks.repartition(*keys)
        .sortWithinPartitions(*keys, "id_range")
        .select(*keys, "piece")
    )
    output_columns = [*keys, "sha256"]

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests in itertools.batched(_iter_group_digests(batches), SLICE_ROWS):
            yield pa.record_batch(list(map(pa.array, zip(*digests))), output_columns)

    return sorted_chunks.mapInArrow(
        digest_partition, sorted_chunks.toDF(*output_columns).schema.toNullable()
    )


def _iter_group_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for key, group in itertools.groupby(rows, lambda row: row[:-1]):
        digest = hashlib.sha256(next(group)[-1].encode())
        for *_, chunk in group:
            digest.update(f",{chunk}".encode())
        yield *key, digest.hexdigest()
