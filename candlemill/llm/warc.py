"""Web archives (WARC 1.1, ISO 28500) with deduplication of large payloads and indexed lookup by URL.

An archive is a folder. ``records`` holds the WARC files, in which each record is a separate gzip member.
``captures`` is a Parquet table of the records and their locations, and ``index`` is a two-level index of that table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.key_filter import maybe_among
from candlemill.llm import capture_index
from candlemill.llm.batches import SLICE_BYTES, iter_slices
from candlemill.llm.joins import with_group_aggregates
from candlemill.llm.storage import GzipMemberWriter, qualify_path, read_members
from candlemill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

REVISIT_MIN_BYTES = 1000
FILE_BYTES = 1 << 30

CAPTURE = "page_id long, url string, record_type string, digest string, file string, offset long, length long"
# Index rows also store the location of the record that contains the capture's payload.
INDEXED_CAPTURE = (
    f"{CAPTURE}, payload_file string, payload_offset long, payload_length long"
)
RECORD = "page_id long, url string, record_type string, refers_to long, captured_at string, payload binary"

_PLACE = ("file", "offset", "length")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters exempt from percent-encoding, in addition to letters and digits.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
# Size of the per-task LRU cache of responses referenced by revisits. Avoids refetching heavily duplicated pages.
_KEPT_ORIGINALS = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = capture_index.BLOCK_LINES,
    compression_level: int = 1,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and index it.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits that reference it and have no payload. Null html becomes an empty payload, and a null
    URL is indexed as the empty string. Duplicate rows produce duplicate records of the same type, a page with a null
    id is always a response, and other columns are ignored. A naive ``captured_at`` is interpreted as UTC.

    Empty input produces an empty archive. Pages are written whole by the tasks that read them, using about six times
    their size in memory; only revisit candidates are shuffled.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.sha1("payload"))
    revisits = materialize(
        _find_revisits(df.filter(F.octet_length("payload") >= revisit_min_bytes))
    )
    is_candidate = maybe_among("page_id", revisits.select("page_id"))
    candidates = df.filter(is_candidate).join(revisits, ["page_id", "digest"], "left")
    records = candidates.unionByName(df.filter(~is_candidate), allowMissingColumns=True)

    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    new_writer = functools.partial(
        GzipMemberWriter,
        qualify_path(spark, f"{folder}/records"),
        ".warc.gz",
        file_bytes,
        compression_level,
    )
    write_partition = functools.partial(
        _write_records, new_writer, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    )
    records.mapInArrow(write_partition, f"{CAPTURE}, payload_page long").write.parquet(
        f"{folder}/captures"
    )
    capture_index.write_index(
        materialize(_resolve_payload_locations(spark, folder)),
        f"{folder}/index",
        block_lines,
    )


def find_captures(
    urls: DataFrame,
    folder: str,
    prefix: bool = False,
    max_index_files: int = capture_index.MAX_INDEX_FILES,
) -> DataFrame:
    """Return the index rows of all captures that match the given ``url`` values, exactly or by prefix."""
    return capture_index.look_up_captures(
        urls, f"{folder}/index", INDEXED_CAPTURE, prefix, max_index_files
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records that index rows point to, by byte range. All columns come from the records themselves.

    ``payload`` is the full payload, which for a revisit is read from the response that it ``refers_to``. Reads are
    partitioned by each record's file and offset range, so the revisits of one page are distributed across tasks.
    """
    offset_bucket = F.floor(F.col("offset") / SLICE_BYTES)
    # Index rows are tiny compared with the data they reference, so Spark must not coalesce these partitions by size.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_captures = captures.repartition(
        num_partitions, "file", offset_bucket
    ).sortWithinPartitions("file", "offset")
    read_partition = functools.partial(
        _read_records, qualify_path(captures.sparkSession, f"{folder}/records")
    )
    return sorted_captures.drop("page_id", "url", "digest").mapInArrow(
        read_partition, RECORD
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return each page with a duplicate payload, with the id and URL of the page whose response will store it."""
    page_digests = pages.filter("page_id IS NOT NULL").select(
        "page_id", "url", "digest"
    )
    max_id_page = F.max(F.struct("page_id", "url")).alias("original")
    with_original = with_group_aggregates(
        materialize(page_digests), ["digest"], "page_id", max_id_page
    )
    return (
        with_original.filter("page_id < original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _resolve_payload_locations(spark: SparkSession, folder: str) -> DataFrame:
    captures = spark.read.schema(f"{CAPTURE}, payload_page long").parquet(
        f"{folder}/captures"
    )
    response_location = F.when(F.col("record_type") == "response", F.struct(*_PLACE))
    # Wrap the id in a struct to make the key null-safe.
    keyed = captures.withColumn("payload_page", F.struct("digest", "payload_page"))
    grouped = with_group_aggregates(
        keyed, ["payload_page"], "offset", F.min(response_location).alias("place")
    )
    payload_location = F.coalesce(response_location, F.col("place"))
    location_columns = {f"payload_{field}": payload_location[field] for field in _PLACE}
    return grouped.withColumns(location_columns).drop("place", "payload_page")


def _write_records(
    new_writer: Callable[[], GzipMemberWriter],
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with new_writer() as writer:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["payload"])
        ):
            pages = batch.to_pylist()
            files, offsets, lengths = zip(
                *(writer.append(_serialize_record(date, **page)) for page in pages)
            )
            captures = {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "record_type": [
                    "revisit" if page["original"] else "response" for page in pages
                ],
                "digest": batch["digest"],
                "file": files,
                "offset": offsets,
                "length": lengths,
                "payload_page": pa.array(
                    [(page["original"] or page)["page_id"] for page in pages],
                    pa.int64(),
                ),
            }
            yield pa.record_batch(captures)


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(date, digest, original["page_id"])
        headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_text.encode(), block)


def _make_record_id(date: str, digest: str, page_id: int | None) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<urn:capture:{date}:{digest}:{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str | None) -> int | None:
    raw_page_id = record_id and record_id[:-1].rpartition(":")[2]
    return int(raw_page_id) if raw_page_id else None


def _encode_target_uri(url: str | None) -> str:
    return quote(url, _URI_CHARACTERS) if url else "about:blank"


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and payload."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[body.index(b"\r\n\r\n") + 4 : int(headers["Content-Length"])]


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(
        zip((field.split()[0] for field in RECORD.split(", ")), types, strict=True)
    )
    read_original = functools.lru_cache(_KEPT_ORIGINALS)(
        lambda loc: _parse_record(*read_members(folder, [loc]))
    )
    for batch in batches:
        records, buffered_bytes = [], 0
        for row_number, record in enumerate(
            _iter_resolved_records(folder, batch.to_pylist(), read_original), 1
        ):
            records.append(record)
            buffered_bytes += len(record[-1])
            if buffered_bytes >= SLICE_BYTES or row_number == batch.num_rows:
                yield pa.record_batch(list(zip(*records)), schema=schema)
                records, buffered_bytes = [], 0


def _iter_resolved_records(
    folder: str, captures: list[dict], read_original: Callable[[tuple], tuple]
) -> Iterator[tuple]:
    get_location = itemgetter(*_PLACE)
    get_payload_location = itemgetter(*(f"payload_{field}" for field in _PLACE))
    for record, capture in zip(
        read_members(folder, map(get_location, captures)), captures, strict=True
    ):
        headers, payload = _parse_record(record)
        if headers["WARC-Type"] == "revisit":
            original_headers, payload = read_original(get_payload_location(capture))
            if original_headers["WARC-Record-ID"] != headers["WARC-Refers-To"]:
                raise ValueError(
                    f"the index does not lead to the record {headers['WARC-Refers-To']}"
                )
        page_id = _parse_page_id(headers["WARC-Record-ID"])
        refers_to = _parse_page_id(headers.get("WARC-Refers-To"))
        yield page_id, headers["WARC-Target-URI"], headers[
            "WARC-Type"
        ], refers_to, headers["WARC-Date"], payload
