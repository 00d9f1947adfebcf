"""Compare the feed parser with a row-by-row reference parser built on Python's json and csv modules."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from candlemill.queries.common import read_table
from candlemill.sources import layouts
from candlemill.sources.layouts import NUMBER_FIELDS, Feed
from candlemill.sources.payloads import parse_payloads
from candlemill.sources.tables import PAYLOADS

FEEDS = {feed.name: feed for feed in (*layouts.DAILY_FEEDS, *layouts.REPORT_FEEDS)}
LIMITS = {"bigint": 2**63, "decimal(10,2)": 10**8, "decimal(20,2)": 10**18}


def parse_body_rows(feed: Feed, payload: dict) -> list[dict | None]:
    """Parse each row into trimmed values by field, or None if it has too few columns. Raise on an invalid payload."""
    if (
        payload["http_status"] != 200
        or payload["body"] is None
        or (feed.request and not payload[feed.request])
    ):
        raise ValueError("not answered")
    columns, min_columns = dict(feed.cells), feed.min_cells
    if feed.is_csv:
        header, *rows = filter(
            None,
            csv.reader(
                io.StringIO(payload["body"].encode().decode("utf-8-sig"), newline="")
            ),
        )
        columns = {
            name: header.index(col) if isinstance(col, str) else col
            for name, col in columns.items()
        }
        min_columns = min_columns or max(columns.values()) + 1
        if len(header) < min_columns:
            raise ValueError("no header")
    else:
        response = json.loads(payload["body"])
        if feed is not layouts.OTC_QUOTES and response["stat"] != "OK":
            raise ValueError("refused")
        table = response["tables"][8] if feed is layouts.LISTED_QUOTES else response
        rows = table["aaData" if feed is layouts.OTC_QUOTES else "data"]

    def extract_fields(row: list) -> dict:
        return {
            name: (row[col] or "").strip().strip('"' if feed.is_csv else "")
            for name, col in columns.items()
        }

    return [extract_fields(row) if len(row) >= min_columns else None for row in rows]


def number(name: str, text: str) -> Decimal | None:
    number_format = NUMBER_FIELDS[name]
    if text in ("", "-"):
        return None
    digits = text.replace(",", "") if number_format.allows_commas else text
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", digits) or (
        "." in digits and not number_format.allows_point
    ):
        raise ValueError(text)
    value = Decimal(digits).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if abs(value) >= LIMITS[number_format.sql_type]:
        raise ValueError(text)
    return value


def outcome(row: dict | None) -> str | dict:
    """Return the row's first rejection reason, or its parsed numeric fields if it is valid."""
    if row is None:
        return "short_row"
    if not re.fullmatch("[0-9]{4}", row["stock_code"]):
        return "bad_code"
    if "fiscal_year" in row and not re.fullmatch(
        "[0-9]{1,3} [1-4]", f"{row['fiscal_year']} {row['fiscal_quarter']}"
    ):
        return "bad_period"
    try:
        numeric_fields = {
            name: number(name, text)
            for name, text in row.items()
            if name in NUMBER_FIELDS
        }
    except ValueError:
        return "bad_number"
    if "volume" in numeric_fields and not (
        numeric_fields["close_price"] and (numeric_fields["volume"] or 0) > 0
    ):
        return "no_trade"
    return numeric_fields


def expected_outcomes(payload: dict) -> Iterator[tuple[int, str | dict]]:
    try:
        return enumerate(
            map(outcome, parse_body_rows(FEEDS[payload["feed"]], payload)), 1
        )
    except (ValueError, LookupError):
        return iter([(0, "bad_payload")])


@pytest.mark.parametrize(
    "small_up_to", ["10m", "-1"], ids=["shuffled whole", "filtered for repeats"]
)
def test_rejection_reasons_and_numeric_fields_match_reference_parser(
    spark, data_root, setting, small_up_to
):
    setting("spark.sql.autoBroadcastJoinThreshold", small_up_to)
    sample_dir = str(data_root / "sf0.1")
    expected = {
        (payload["payload_id"], row_no): result
        for payload in pq.read_table(PAYLOADS.path_in(sample_dir)).to_pylist()
        if payload["feed"] in FEEDS
        for row_no, result in expected_outcomes(payload)
    }
    parsed = (
        parse_payloads(read_table(spark, sample_dir, PAYLOADS), list(FEEDS.values()))
        .toArrow()
        .to_pylist()
    )
    assert len(parsed) == len(expected)
    for row in parsed:
        numeric_fields = {
            name: row[name]
            for name in FEEDS[row["feed"]].cells
            if name in NUMBER_FIELDS
        }
        assert (row["reason"] or numeric_fields) == expected[
            row["payload_id"], row["row_no"]
        ]
