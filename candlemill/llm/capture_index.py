"""A two-level index that maps URLs to the storage locations of their captures.

Captures are sorted by a SURT-style key (host reversed), which keeps a site's pages adjacent, and written as lines in
compressed blocks. A sparse block index holds the first and last key of each block. A lookup binary-searches the block
index and then reads only the byte ranges of the blocks that may contain its key.

Each task writes one index file with its block index as a footer. A manifest with one row per file records each file's
key range, so the broadcast data does not grow with the number of captures.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.storage import GzipMemberWriter, qualify_path, read_members
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_LINES = 3000
# Limits the size of the broadcast manifest. There is at most one index file per shuffle partition.
MAX_INDEX_FILES = 200_000

# Schema shared by manifest rows and block index entries.
_ENTRY_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_ENTRY_FIELDS = [field.split()[0] for field in _ENTRY_SCHEMA.split(", ")]
_LOCATION_FIELDS = ("file", "offset", "length")
_MAX_UNICODE_CHAR = "\U0010ffff"
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"  # scheme, user and www
    r"([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"  # host, port, path and query, then the fragment
)


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Example.org/a/?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``.

    Scheme, user, a leading www, default ports, case, a closing slash, the order of parameters, the fragment and
    control characters make no difference. Null is taken as the empty URL.
    """
    cleaned = F.lower(
        F.regexp_replace(
            F.make_valid_utf8(F.coalesce(url, F.lit(""))), r"[\x00-\x1F]|^ +| +\z", ""
        )
    )
    host, port, path, query = (
        F.regexp_extract(cleaned, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        F.trim(path, F.lit("/")),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )
    return F.replace(key, F.lit(" "), F.lit("%20"))


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of captures by ``url`` key to a new ``folder``. Each line holds the key and the row as JSON.

    Rows are range-partitioned on the whole line, so the captures of a hot URL can span several files.
    """
    lines = captures.select(
        url_key(F.col("url")).alias("key"), F.to_json(F.struct("*")).alias("fields")
    )
    sorted_lines = lines.repartitionByRange("key", "fields").sortWithinPartitions(
        "key", "fields"
    )
    write = functools.partial(
        _write_index_file,
        qualify_path(captures.sparkSession, f"{folder}/blocks"),
        block_lines,
    )
    sorted_lines.mapInArrow(write, _ENTRY_SCHEMA).write.parquet(f"{folder}/files")


def look_up_captures(
    urls: DataFrame,
    folder: str,
    schema: StructType | str,
    prefix: bool = False,
    max_files: int = MAX_INDEX_FILES,
) -> DataFrame:
    """Return the indexed rows whose key matches any requested ``url``, once each, parsed with ``schema``.

    With ``prefix``, keys are matched by prefix, so a site's root URL finds all of its pages. The manifest is
    broadcast, so an index with more than ``max_files`` files raises ``ValueError``.
    """
    spark = urls.sparkSession
    files = (
        spark.read.schema(_ENTRY_SCHEMA)
        .parquet(f"{folder}/files")
        .limit(max_files + 1)
        .collect()
    )
    if len(files) > max_files:
        raise ValueError(
            f"the index has more than {max_files} files; allow more, or write it in fewer partitions"
        )
    blocks_uri = qualify_path(spark, f"{folder}/blocks")
    request_schema = "low string, high string, file string, offset long, length long"

    def partition_by_location(requests: DataFrame) -> DataFrame:
        return requests.repartition("file", "offset").sortWithinPartitions(
            "file", "offset"
        )

    keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
    key_ranges = keys.withColumn(
        "high", F.concat("low", F.lit(_MAX_UNICODE_CHAR if prefix else ""))
    )
    find_files = functools.partial(
        _find_files, spark.sparkContext.broadcast(sorted(map(tuple, files)))
    )
    file_requests = key_ranges.mapInArrow(find_files, request_schema)
    block_requests = partition_by_location(file_requests).mapInArrow(
        functools.partial(_find_blocks, blocks_uri), request_schema
    )
    lines = partition_by_location(block_requests).mapInArrow(
        functools.partial(_find_lines, blocks_uri), "fields string"
    )
    return lines.select(F.from_json("fields", schema).alias("capture")).select(
        "capture.*"
    )


def _write_index_file(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_index = []
    with GzipMemberWriter(folder, ".cdxj.gz", math.inf, level=6) as writer:
        for block in itertools.batched(_iter_rows(batches), block_lines):
            location = writer.append(
                "".join(f"{key} {fields}\n" for key, fields in block).encode()
            )
            block_index.append((block[0][0], block[-1][0], *location))
        if not block_index:
            return
        manifest_entry = (
            block_index[0][0],
            block_index[-1][1],
            *writer.append(json.dumps(block_index).encode()),
        )
    yield _to_record_batch([manifest_entry], _ENTRY_FIELDS)


def _find_files(
    files: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_request_batches(
        hit
        for low, high in _iter_rows(batches)
        for hit in _find_overlapping_entries(files.value, low, high)
    )


def _find_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for content, key_ranges in _read_requested_members(folder, batches):
        block_index = json.loads(content)
        yield from _to_request_batches(
            hit
            for low, high in key_ranges
            for hit in _find_overlapping_entries(block_index, low, high)
        )


def _find_lines(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for content, key_ranges in _read_requested_members(folder, batches):
        keys, fields = zip(
            *(line.split(" ", 1) for line in content.decode().split("\n")[:-1])
        )
        matches = {
            i
            for low, high in key_ranges
            for i in range(bisect_left(keys, low), bisect_right(keys, high))
        }
        yield pa.record_batch(
            {"fields": pa.array([fields[i] for i in sorted(matches)], pa.string())}
        )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Iterator[tuple]:
    """Yield ``(low, high, *location)`` for each entry that overlaps the key range. ``entries`` must be sorted."""
    start = bisect_left(entries, low, key=lambda entry: entry[1])
    end = bisect_right(entries, high, key=lambda entry: entry[0])
    return ((low, high, *entry[2:]) for entry in entries[start:end])


def _read_requested_members(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[bytes, Iterator[tuple]]]:
    """Read each gzip member once and yield it with its requested key ranges. Requests must be sorted by location."""
    for location, requests in itertools.groupby(
        _iter_rows(batches), key=lambda request: request[2:]
    ):
        (content,) = read_members(folder, [location])
        yield content, (request[:2] for request in requests)


def _to_request_batches(hits: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    return (
        _to_record_batch(chunk, ["low", "high", *_LOCATION_FIELDS])
        for chunk in itertools.batched(hits, 10_000)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batch(rows: Sequence[tuple], names: Sequence[str]) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(names, zip(*rows), strict=True)))
