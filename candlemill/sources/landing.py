"""Read and write the landing directory, which stores each raw feed response in its own file.

::

    <landing_dir>/feed=TSE_ALL/request_date=2026-04-14/<payload_id>.json
    <landing_dir>/feed=REVENUE/<payload_id>.csv
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.session import register_pickle_by_value
from candlemill.sources.files import Folder
from candlemill.sources.layouts import Feed
from candlemill.sources.payloads import deduplicate_payloads, feed_filter, was_answered
from candlemill.sources.tables import PAYLOADS

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

register_pickle_by_value(__name__)


def has_landing_file(feeds: Sequence[Feed]) -> str:
    """Return a SQL predicate for payloads that get a landing file: successful responses with a non-null body."""
    return f"(({' OR '.join(map(was_answered, feeds))}) AND body IS NOT NULL) IS TRUE"


def land_payloads(payloads: DataFrame, feeds: Sequence[Feed], landing_dir: str) -> int:
    """Write each response body to its own file from the executors, and return the number of files.

    Spark's text writer would append a newline to every body, so tasks write the files directly. Each file is written
    to a temporary path and renamed once complete, which makes task retries idempotent.
    """

    def build_path_expr(feed: Feed) -> str:
        partition = f"/{feed.request}=' || replace(url_encode(CAST({feed.request} AS string)), '+', '%20') || '"
        suffix = "csv" if feed.is_csv else "json"
        return f"'feed={feed.name}{partition if feed.request else ''}/' || CAST(payload_id AS string) || '.{suffix}'"

    when_clauses = " ".join(
        f"WHEN {feed_filter([feed])} THEN {build_path_expr(feed)}" for feed in feeds
    )
    files_df = deduplicate_payloads(
        payloads.filter(has_landing_file(feeds)), feeds
    ).selectExpr(f"CASE {when_clauses} END AS name", "CAST(body AS binary) AS content")
    uri = Folder(payloads.sparkSession, landing_dir).uri
    file_counts_df = files_df.mapInArrow(
        lambda batches: _write_files(uri, batches), "files bigint"
    )
    return file_counts_df.agg(F.expr("coalesce(sum(files), 0)")).first()[0]


def read_landed(
    spark: SparkSession, feeds: Sequence[Feed], landing_dir: str
) -> DataFrame:
    """Read landed files as payloads, taking feed, request and ID from the path. Feeds must share a partition layout."""
    root = Folder(spark, landing_dir)
    paths = [
        f"{landing_dir}/feed={feed.name}"
        for feed in feeds
        if root.has(f"feed={feed.name}")
    ]
    if not paths:
        return PAYLOADS.empty(spark)
    request_cols = sorted({feed.request for feed in feeds if feed.request})
    partition_fields = (
        f"{name} {PAYLOADS.columns[name]}" for name in ("feed", *request_cols)
    )
    reader = (
        spark.read.format("binaryFile")
        .schema(", ".join([_FILE_SCHEMA, *partition_fields]))
        .option("basePath", landing_dir)
    )
    # Without coalescing, Spark would create a task and an output file for every few dozen small files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    files_df = reader.load(paths).selectExpr(
        "try_cast(substring_index(substring_index(path, '/', -1), '.', 1) AS bigint) AS payload_id",
        "feed",
        *request_cols,
        "modificationTime AS fetched_at",
        "200 AS http_status",
        "content AS body",
    )
    return PAYLOADS.conform(files_df.filter("payload_id IS NOT NULL")).coalesce(
        num_partitions
    )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        for name, content in zip(
            batch["name"].to_pylist(), batch["content"], strict=True
        ):
            parent = posixpath.dirname(f"{root}/{name}")
            temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_py())
            filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"files": [batch.num_rows]})


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.FileSystem.from_uri(Path(uri.removeprefix("file:")).as_uri())
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
