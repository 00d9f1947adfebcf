"""Helpers for streaming a landing table and applying each micro-batch to a warehouse exactly once.

Payloads and trades can arrive arbitrarily late and must still be processed, so a watermark could never evict state.
Streams therefore store their state in partitioned tables, and each batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.sql import is_in
from candlemill.operators.merge import unseen_rows
from candlemill.session import WorkArea
from candlemill.sources.files import Folder
from candlemill.sources.tables import Table
from candlemill.sources.warehouse import Warehouse


class StreamStartError(RuntimeError):
    """Raised when running a stream could cause data loss or duplicate processing."""


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. On restart, Spark replays an uncommitted batch with the same rows and batch ID."""

    rows: DataFrame
    number: int

    @property
    def name(self) -> str:
        """The idempotency key for this batch's writes."""
        return f"batch{self.number}"


def read_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a streaming file source."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob. The braces form one that matches a file or a directory.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table.name}.parquet}}")


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
    *,
    builds: Collection[Table] = (),
    updates: Table | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every`` (e.g. ``1 minute``), or ``availableNow`` if unset.

    ``process_batch`` must be idempotent. Tables in ``builds`` derive solely from the stream's input and are truncated
    before the first batch. Two streams in a session cannot run concurrently with the same ``updates`` table.
    Temporary directories are cleaned up after each batch.

    Batch IDs are only meaningful within their checkpoint. The warehouse therefore stores the checkpoint ID and the
    latest batch ID, and the stream fails if the checkpoint has been lost, replaced or rolled back.
    """
    checkpoint = f"{warehouse.root}/_streams/{name}"
    state_key = f"stream_{name}"
    query_name = f"{updates.name if updates else name} in {Folder(warehouse.spark, warehouse.root).uri}"
    if any(query.name == query_name for query in warehouse.spark.streams.active):
        raise StreamStartError(f"another stream is already writing {query_name}")

    def read_checkpoint_id() -> str | None:
        return Folder(warehouse.spark, checkpoint).read_json("metadata").get("id")

    mismatch_error = StreamStartError(
        f"{checkpoint} is not the checkpoint that filled this stream's tables. Restore it, or remove both it and "
        f"{warehouse.root}/_notes/{state_key}.json to read all input again."
    )
    progress = warehouse.note(state_key)
    commits = Folder(warehouse.spark, checkpoint).names("commits/[0-9]*")
    if (progress or commits) and progress.get("id") != read_checkpoint_id():
        raise mismatch_error

    def process_in_order(batch_df: DataFrame, batch_id: int) -> None:
        if not (last_progress := warehouse.note(state_key)):
            for table in builds:
                warehouse.truncate(table)
        elif batch_id < last_progress["batch"]:
            raise mismatch_error
        warehouse.leave_note(state_key, {"id": read_checkpoint_id(), "batch": batch_id})
        with WorkArea(warehouse.spark):
            process_batch(MicroBatch(batch_df, batch_id))

    writer = stream.writeStream.queryName(query_name).foreachBatch(process_in_order)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def minute_of_day(timestamp_col: str) -> str:
    return f"hour({timestamp_col}) * 60 + minute({timestamp_col}) AS minute_of_day"


def deduplicate_across_batches(
    warehouse: Warehouse, state_table: Table, df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return the distinct rows whose key appeared in no earlier batch, and append them to ``state_table``.

    Duplicates share the same date and ``minute_of_day``, so only stored rows for the batch's minutes are
    compared. File statistics let Spark skip the rest.
    """
    new_rows = df.distinct()
    if batch.number:
        dates, minutes = df.agg(
            F.collect_set(state_table.partitioning.column),
            F.collect_set("minute_of_day"),
        ).first()
        predicate = f"batch_no < {batch.number} AND {is_in('minute_of_day', minutes)}"
        new_rows = unseen_rows(
            warehouse.read_periods(state_table, dates).filter(predicate),
            new_rows,
            state_table.key,
        )
    return warehouse.append(
        state_table, new_rows.withColumn("batch_no", F.lit(batch.number)), batch.name
    )
