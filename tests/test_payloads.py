"""Tests for feed payload parsing. All bodies are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import json
from datetime import date

from candlemill.operators import feeds, statements
from candlemill.sources import layouts
from candlemill.sources.payloads import parse_payloads, rejected_rows
from candlemill.sources.tables import BAR_VALUES, MARGINS, PAYLOADS
from tests import support
from tests.support import (
    MON,
    feed_row,
    make_df,
    payload,
    quote_row,
    quote_body,
    quote_payload,
    values,
)


def parse_all_feeds(spark, *payloads):
    return parse_payloads(make_df(spark, PAYLOADS, payloads), layouts.ALL_FEEDS)


def test_quotes_are_trimmed_cast_and_assigned_request_date(spark):
    listed_row = [
        "\u30000050\t",
        "Alpha ",
        "1,200",
        "",
        "",
        "1,000.00",
        "1,020.005",
        "-",
        "-1.00",
    ]
    otc_body = json.dumps(
        {
            "reportDate": "1000101",
            "aaData": [["3152", None, "5", "", "4", "6", "3", "7"]],
        }
    )
    parsed_df = parse_all_feeds(
        spark,
        quote_payload(1, MON, listed_row),
        payload(2, layouts.OTC_QUOTES, otc_body, request_date=MON),
    )
    assert values(
        feeds.quote_rows(parsed_df),
        "stock_code",
        "stock_name",
        "market",
        "trade_date",
        *BAR_VALUES,
    ) == [
        ("0050", "Alpha", "TSE", MON, 1000, 1020.01, None, -1, 1200),
        ("3152", None, "TPEx", MON, 4, 6, 3, 5, 7),
    ]


def test_invalid_quote_reports_first_failed_check(spark):
    cases = [
        (quote_row("bad", "--")[:8], "short_row"),
        (None, "short_row"),
        (quote_row("00878", "--"), "bad_code"),
        (quote_row("110A", "1"), "bad_code"),
        (quote_row("１１０１", "1"), "bad_code"),
        (quote_row(None, "1"), "bad_code"),
        (quote_row("1101", "0", open_price="--"), "bad_number"),
        (quote_row("1101", "nan"), "bad_number"),
        (quote_row("1101", "99999999.995"), "bad_number"),
        (quote_row("1101", "1", volume="1.5"), "bad_number"),
        (quote_row("1101", "1", volume=str(2**63)), "bad_number"),
        (quote_row("1101", "-"), "no_trade"),
        (quote_row("1101", "0.00"), "no_trade"),
        (quote_row("1101", "1", volume="0"), "no_trade"),
        (quote_row("1101", "1", volume=None), "no_trade"),
        (quote_row("1101", "1", volume=str(2**63 - 1)), None),
    ]
    parsed_df = parse_all_feeds(
        spark, quote_payload(1, MON, *(row for row, _ in cases))
    )
    assert values(parsed_df, "row_no", "reason") == [
        (row_no, reason) for row_no, (_, reason) in enumerate(cases, 1)
    ]


def test_invalid_payload_yields_one_reject_and_no_rows(spark):
    valid = quote_body([quote_row("1101", "1")])
    bodies = [
        None,
        "",
        "<html>",
        "null",
        valid[:-1],
        f"{valid} x",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    bodies += [
        valid.replace("OK", "ok"),
        valid.replace("{}, ", "", 1),
        quote_body(["1101"]),
    ]
    payloads = [
        payload(i, layouts.LISTED_QUOTES, body, request_date=MON)
        for i, body in enumerate(bodies)
    ]
    payloads += [
        quote_payload(90, None, quote_row("1101", "1")),
        quote_payload(91, MON, quote_row("1101", "1"), http_status=503),
    ]
    expected = [(item["payload_id"], 0, "bad_payload") for item in payloads]
    assert (
        values(parse_all_feeds(spark, *payloads), "payload_id", "row_no", "reason")
        == expected
    )


def test_all_json_feeds_reject_trailing_content_and_type_mismatches(spark):
    def make_daily_body(cell: object) -> str:
        rows = [["1101", cell, *["1"] * 17]]
        return json.dumps(
            {
                "stat": "OK",
                "tables": [*range(8), {"data": rows}],
                "aaData": rows,
                "data": rows,
            }
        )

    def make_statement_body(*record: object, status: object = 200) -> str:
        return support.statement_payload(0, "1101", record, status=status)["body"]

    valid = [(feed, make_daily_body("name")) for feed in layouts.DAILY_FEEDS]
    extra_field_body = json.dumps(
        {
            "status": 200,
            "data": [{"date": "2024-03-31", "note": {"type": 1}}, {"value": 1.5}],
        }
    )
    valid += [
        (layouts.STATEMENTS, make_statement_body("2024-03-31", "EPS", 1)),
        (layouts.STATEMENTS, extra_field_body),
    ]
    malformed = [
        (feed, body + suffix)
        for feed, body in valid
        for suffix in (',"x":1', ",0]", "]", ",", "}", f",{body}")
    ]
    malformed += [
        (feed, make_daily_body(cell))
        for feed in layouts.DAILY_FEEDS
        for cell in (10, {"a": 1}, ["a"], True)
    ]
    records = [
        (20240331, "EPS", 1),
        ("2024-03-31", {"a": 1}, 1),
        ("2024-03-31", "EPS", "1"),
    ]
    malformed += [
        (layouts.STATEMENTS, make_statement_body(*record)) for record in records
    ]
    malformed += [
        (layouts.STATEMENTS, make_statement_body(None, None, None, status="200")),
        (layouts.STATEMENTS, '{"status":200,"data":[1]}'),
    ]
    payloads = [
        payload(i, feed, f" {body}\n", request_date=MON, request_code="1101")
        for i, (feed, body) in enumerate([*malformed, *valid])
    ]
    expected = [(i, 0, "bad_payload") for i in range(len(malformed))]
    expected += [(len(malformed) + i, 1, None) for i in range(3)]
    assert (
        values(parse_all_feeds(spark, *payloads), "payload_id", "row_no", "reason")
        == expected
    )


def test_unused_tables_in_listed_response_can_have_any_schema(spark):
    unused_tables = [
        {},
        None,
        5,
        "text",
        [[1]],
        {"data": 5},
        {"data": [1, {"data": []}]},
        {"data": {"data": [["2330"]]}},
    ]
    quotes = {
        "title": {"data": 1},
        "data": [quote_row("1101", "10", stock_name='a "b" \\ \u00e9')],
    }
    bodies = [
        json.dumps(
            {"stat": "OK", "unread": "x", "tables": [*[table] * 8, quotes, table]}
        )
        for table in unused_tables
    ]
    payloads = [
        payload(i, layouts.LISTED_QUOTES, body, request_date=MON)
        for i, body in enumerate(bodies)
    ]
    quotes_df = feeds.quote_rows(parse_all_feeds(spark, *payloads))
    assert values(quotes_df, "stock_code", "stock_name", "close_price") == [
        ("1101", 'a "b" \\ \u00e9', 10)
    ] * len(unused_tables)


def test_empty_response_yields_no_rows_or_rejects(spark):
    assert parse_all_feeds(
        spark, quote_payload(1, MON), support.revenue_payload(2)
    ).isEmpty()


def test_deduplicates_payloads(spark):
    raw_payload = quote_payload(1, MON, quote_row("1101", "1"), quote_row("x", "1"))
    parsed_df = parse_all_feeds(spark, *[raw_payload] * 50)
    assert values(parsed_df, "row_no") == [(1,), (2,)]
    assert values(rejected_rows(parsed_df), "reason", "detail") == [
        ("bad_code", "x||100||||||1")
    ]


def test_missing_flows_default_to_zero_and_total_comes_from_feed(spark):
    parsed_df = parse_all_feeds(spark, support.flow_payload(1, MON, "1101", "-1,500"))
    assert values(
        feeds.select_flow_rows(parsed_df),
        "foreign_buy",
        "trust_buy",
        "dealer_buy",
        "total",
    ) == [(0, 0, 0, -1500)]


def test_revenue_parses_identically_across_csv_dialects(spark):
    name = 'Alpha, "A"\nLtd'
    valid_row = feed_row(
        layouts.REVENUE,
        "1101",
        report_date="1130229",
        stock_name=name,
        revenue="1,234",
        revenue_yoy="-0.125",
    )
    records = [
        valid_row + ["extra"],
        [],
        feed_row(layouts.REVENUE, "1102", revenue_yoy="1,234.5"),
        valid_row[:13],
    ]
    quoted = support.revenue_payload(
        2, *records, quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    parsed_df = parse_all_feeds(
        spark,
        support.revenue_payload(1, *records),
        quoted | {"body": "\ufeff" + quoted["body"]},
    )
    typed_rows = values(
        feeds.revenue_rows(parsed_df),
        "row_no",
        "report_date",
        "stock_name",
        "industry",
        "revenue",
        "revenue_yoy",
    )
    assert typed_rows == [(1, date(2024, 2, 29), name, "", 1234, -0.13)] * 2
    assert (
        values(rejected_rows(parsed_df), "row_no", "reason")
        == [(2, "bad_number")] * 2 + [(3, "short_row")] * 2
    )


def test_quarterly_reports_are_parsed_by_header_and_joined(spark):
    join_key = {"stock_code": "1101", "fiscal_year": "114", "fiscal_quarter": "4"}
    margins = [
        join_key | {"gross_margin": "1"},
        join_key | {"gross_margin": "2"},
        join_key | {"gross_margin": "x"},
        join_key | {"fiscal_year": "x"},
    ]
    parsed_df = parse_all_feeds(
        spark,
        support.report_payload(
            1, layouts.MARGINS, *margins, join_key | {"stock_code": "1102"}
        ),
        support.report_payload(
            2,
            layouts.EARNINGS,
            join_key | {"eps": "3.5"},
            join_key | {"stock_code": "9999"},
        ),
        support.report_payload(3, layouts.EARNINGS, join_key)
        | {"feed": layouts.MARGINS.name},
    )
    joined_df = feeds.join_margins_with_earnings(
        feeds.select_margin_rows(parsed_df), feeds.select_earnings_rows(parsed_df)
    )
    assert values(joined_df, *join_key, "gross_margin", "eps") == [
        ("1101", 2025, "Q4", 2, 3.5),
        ("1102", 2025, "Q4", None, None),
    ]
    assert values(rejected_rows(parsed_df), "payload_id", "reason") == [
        (1, "bad_number"),
        (1, "bad_period"),
        (3, "bad_payload"),
    ]


def statement_records(spark, *payloads):
    return statements.parse_statement_records(
        make_df(spark, PAYLOADS, payloads), date(2023, 1, 1), date(2025, 12, 31)
    )


def test_statement_margin_is_null_if_either_operand_is_missing_or_zero(spark):
    line_items = {
        "Revenue": 1000,
        "GrossProfit": 250,
        "OperatingIncome": 0,
        "PreTaxIncome": -50,
    }
    records = statement_records(
        spark,
        support.statement_payload(
            1, "0050", *(("2023-06-30", *item) for item in line_items.items())
        ),
    )
    margins = statements.statement_margins(records)
    assert values(margins, "stock_code", "fiscal_quarter", "revenue", *MARGINS) == [
        ("0050", "Q2", 1000, 25, None, -5, None)
    ]
    assert values(
        statements.statement_margins(records, revenue_unit=1000), "revenue"
    ) == [(1,)]


def test_statement_deduplication_keeps_latest_payload_and_last_record(spark):
    march, february = "2024-03-31", "2024-02-29"
    records = statement_records(
        spark,
        support.statement_payload(
            1, "1101", (march, "Revenue", 1), (march, "GrossProfit", 1)
        ),
        support.statement_payload(
            2, "1101", (march, "EPS", 2), (february, "Revenue", 3), (march, "EPS", None)
        ),
        support.statement_payload(3, "1101", (march, "Revenue", 9), status=402),
    )
    wide_rows = values(
        statements.build_wide_statements(records),
        "statement_date",
        "revenue",
        "gross_profit",
        "eps",
    )
    assert wide_rows == [
        (date(2024, 2, 29), 3, None, None),
        (date(2024, 3, 31), None, None, None),
    ]
    assert values(
        statements.statement_margins(records), "fiscal_quarter", "revenue"
    ) == [("Q1", 3)]
