"""Test that archives are valid WARC and round-trip through the index, and that lookups read only the required blocks."""

from __future__ import annotations

import gzip
import json
import random
import re
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.llm import warc
from candlemill.llm.capture_index import url_key

# All URLs are synthetic. The last pages deliberately mimic WARC framing in their payload and URL.
PAGES = [
    *(
        (
            page_id,
            f"http://site{page_id % 5}.example.org/{page_id}",
            f"<p>page {page_id}</p>",
        )
        for page_id in range(100)
    ),
    *((page_id, "http://hot.example.org/", "é" * 500) for page_id in range(100, 140)),
    *(
        (page_id, f"http://small.example.org/{page_id}", "x" * 999)
        for page_id in (140, 141)
    ),
    (100, "http://hot.example.org/", "é" * 500),
    (139, "http://hot.example.org/", "é" * 500),
    (None, "http://nameless.example.org/", "é" * 500),
    (-1, None, None),
    (143, "", ""),
    (144, "http://例え.example/ü ö ", "y" * 6_000_000),
    (
        145,
        "http://example.org/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
    ),
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def find_page_ids(spark, archive_dir, urls, prefix=False):
    requests = spark.createDataFrame([(url,) for url in urls], "url string")
    return sorted(
        row.page_id
        for row in warc.find_captures(requests, str(archive_dir), prefix).collect()
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    pages = make_pages_df(spark, PAGES).withColumns(
        {"digest": F.lit("old"), "payload": F.lit(1)}
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warc.write_archive(
            pages,
            str(archive_dir),
            datetime(2026, 1, 2, 3, 4, 5),
            file_bytes=5000,
            block_lines=4,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return archive_dir


def test_url_keys(spark):
    keys = {
        "https://www.Example.org/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@blog.example.org:80": "org,example,blog)/",
        "example.org:8080/a b/c": "org,example:8080)/a%20b/c",
        "http://example.org?to=http://a@b.c/d\n": "org,example)/?to=http://a@b.c/d",
        None: ")/",
    }
    urls = spark.createDataFrame([(url,) for url in keys], "url string")
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == keys


def test_round_trip_preserves_rows_and_payloads(spark, archive):
    records = warc.read_records(
        warc.find_captures(make_pages_df(spark, PAGES), str(archive)), str(archive)
    ).collect()
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(("revisit", 139) if page_id in range(100, 139) else ("response", None)),
        )
        for page_id, _, html in PAGES
    ]
    actual = [
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in records
    ]
    assert Counter(actual) == Counter(expected)
    assert {row.captured_at for row in records} == {"2026-01-02T03:04:05Z"}


def test_standard_gzip_reader_yields_well_formed_records(archive):
    files = list((archive / "records").iterdir())
    headers = []
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert length < 100 or b"\r\nWARC-Type: response" in header
            headers.append(header)
            remaining = remaining[length + 4 :]
    all_headers = b"\r\n".join(headers)
    assert len(headers) == len(PAGES) and len(files) > 6
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", all_headers)) < set(
        re.findall(rb"WARC-Record-ID: (\S+)", all_headers)
    )


def test_lookups_by_url_and_by_site(spark, archive):
    assert find_page_ids(
        spark,
        archive,
        ["https://WWW.site2.example.org/7/#x", "site2.example.org/7", "a", "zz.zz"],
    ) == [7]
    assert find_page_ids(spark, archive, ["hot.example.org"]) == sorted(
        [*range(100, 140), 100, 139]
    )
    overlapping = ["site3.example.org", "site3.example.org/1"]
    assert find_page_ids(spark, archive, overlapping, prefix=True) == list(
        range(3, 100, 5)
    )


@pytest.mark.parametrize("prefix", [False, True])
def test_lookups_match_linear_scan(spark, archive, prefix):
    rng = random.Random(3)
    urls = [url for _, url, _ in PAGES[:142]]
    lookup_urls = [
        url[: len(url) - rng.randint(0, 2)] + rng.choice(["", "", "0"])
        for url in rng.sample(urls, 25)
    ]
    requests = spark.createDataFrame([(url,) for url in lookup_urls], "url string")
    lookup_keys = [row[0] for row in requests.select(url_key(F.col("url"))).collect()]
    page_keys = (
        make_pages_df(spark, PAGES).select("page_id", url_key(F.col("url"))).collect()
    )
    expected = [
        page_id
        for page_id, key in page_keys
        if (key.startswith(tuple(lookup_keys)) if prefix else key in lookup_keys)
    ]
    captures = warc.find_captures(requests, str(archive), prefix).collect()
    assert 10 < len(expected) < len(PAGES) and Counter(
        row.page_id for row in captures
    ) == Counter(expected)


def test_lookup_enforces_max_index_files(spark, archive):
    with pytest.raises(ValueError, match="more than 1 files"):
        warc.find_captures(make_pages_df(spark, []), str(archive), max_index_files=1)


def test_lookup_reads_only_matching_blocks(spark, archive, tmp_path):
    copy = shutil.copytree(archive, tmp_path / "copy")
    key = "org,example,site2)/7"
    for entry in spark.read.parquet(str(copy / "index/files")).collect():
        file = copy / "index/blocks" / entry.file
        content = bytearray(file.read_bytes())
        for first_key, last_key, _, offset, length in json.loads(
            gzip.decompress(content[entry.offset :])
        ):
            if not first_key <= key <= last_key:
                content[offset : offset + length] = bytes(length)
        file.write_bytes(content)
    assert find_page_ids(spark, copy, ["site2.example.org/7"]) == [7]


def test_ignores_orphan_files_from_failed_attempts(spark, archive, tmp_path):
    copy = shutil.copytree(archive, tmp_path / "copy")
    for file in [*(copy / "records").iterdir(), *(copy / "index/blocks").iterdir()]:
        file.with_name(f"lost-{file.name}").write_bytes(file.read_bytes()[:-9])
    assert warc.read_records(
        warc.find_captures(make_pages_df(spark, PAGES), str(copy)), str(copy)
    ).count() == len(PAGES)


def test_writes_empty_archive_and_rejects_overwrite(spark, tmp_path):
    archive_dir = str(tmp_path / "empty")
    warc.write_archive(make_pages_df(spark, []), archive_dir, datetime(2026, 1, 1))
    assert (
        warc.read_records(
            warc.find_captures(make_pages_df(spark, PAGES[:3]), archive_dir),
            archive_dir,
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="already exists"):
        warc.write_archive(make_pages_df(spark, []), archive_dir, datetime(2026, 1, 1))


def test_deduplicated_payload_is_fetched_once_per_task(spark, archive, monkeypatch):
    requests = spark.createDataFrame([("hot.example.org",)], "url string")
    captures = (
        warc.find_captures(requests, str(archive))
        .filter("record_type = 'revisit'")
        .toArrow()
    )
    read_members, fetched = warc.read_members, []

    def read_members_spy(records_dir, locations):
        for member in read_members(records_dir, locations):
            fetched.append(member)
            yield member

    monkeypatch.setattr(warc, "read_members", read_members_spy)
    batches = warc._read_records((archive / "records").as_uri(), captures.to_batches(7))
    assert [
        payload for batch in batches for payload in batch["payload"].to_pylist()
    ] == ["é".encode() * 500] * 40
    assert len(fetched) == 40 + 1
