"""Generators for a small synthetic warehouse made up almost entirely of edge cases.

Covers ties, constant and identical price series, extreme and negative values, out-of-range dates, codes whose
lexicographic and numeric sort orders differ, and deliberately malformed payloads.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Iterator
from datetime import date, datetime, time
from itertools import count
from pathlib import Path
from random import Random

from candlemill.operators.statements import LINE_ITEMS
from candlemill.operators.trading_days import list_weekdays
from candlemill.sources import layouts, tables
from tests import support

CODES = (
    "0050",
    "1101",
    "1102",
    "1103",
    "1104",
    "2330",
    "9999",
    "50",
    " 1101",
    "",
    "ａ",
    "😀",
    "x" * 21,
)
INDUSTRIES = (
    "Steel",
    "Steel",
    "Steel",
    "Steel ",
    "Bob's ${toys}",
    "存託憑證",
    "ETF",
    "unknown",
    "",
    None,
)
DAYS = (
    date(1969, 12, 31),
    date(2022, 12, 30),
    *(date(2025, month, day) for month in (1, 3, 4, 9) for day in (7, 8, 15)),
    *list_weekdays(date(2025, 12, 15), date(2026, 4, 9)),
    date(2026, 4, 11),
    date(2026, 4, 13),
    date(2026, 5, 4),
)
MONTHS = (
    *(f"11{year}{month:02d}" for year in (3, 4, 5) for month in (1, 2, 3, 12)),
    "11413",
    "2025/1",
    "",
    "11501\n",
)
EDGE_CASE_PRICES = (None, 0, -5, 0.01, 99_999_999.99, 8, 8.01)
NUMBER_CELLS = ("7", "12", "12.345", "+3", "-4", "1,200", "0", " 9\u3000", "-", "")
BAD_CELLS = ("--", "1e3", "nan", "５", ".5", "5.", ",", "9" * 40, "99999999.995")


def write_edge_case_tables(output_dir: Path) -> None:
    pick = Random(7)
    row_generators = {
        tables.STOCKS: _stocks,
        tables.SECTORS: _generate_sectors,
        tables.BARS: _generate_bars,
        tables.FLOWS: _generate_flows,
        tables.REVENUE: _generate_revenue,
        tables.OTC_REVENUE: _generate_revenue,
        tables.QUARTERS: _generate_quarterly_results,
        tables.INDEX_BARS: _generate_index_bars,
        tables.INDEX_QUOTES: _generate_index_quotes,
        tables.FETCH_LOG: _generate_fetch_log,
        tables.TRADES: _generate_trades,
        tables.PAYLOADS: lambda pick: _generate_payloads(pick, layouts.ALL_FEEDS),
        tables.OTC_PAYLOADS: lambda pick: _generate_payloads(
            pick, (layouts.OTC_REVENUE, layouts.REVENUE)
        ),
    }
    for table, generate_rows in row_generators.items():
        support.write_table(output_dir, table, generate_rows(pick))


def _random_timestamp(pick: Random) -> datetime | None:
    return pick.choice(
        [
            None,
            *(
                datetime.combine(pick.choice(DAYS), time(hour))
                for hour in (0, 8, 8, 23)
            ),
        ]
    )


def _stocks(pick: Random) -> Iterator[dict]:
    for code, industry in zip(CODES[1:], [*INDUSTRIES, "Steel", "ETF"], strict=True):
        yield support.stock(
            code, industry, market=pick.choice(["TSE", "TPEx", "unknown", None])
        )
    yield support.stock("7777", "i" * 101, created_at=datetime(2020, 1, 1))


def _generate_sectors(_: Random) -> Iterator[dict]:
    rows = [
        ("01", "Steel", "G"),
        ("02", "Steel", "01"),
        ("", "Bob's ${toys}", "02"),
        ("10", "ETF", "nowhere"),
    ]
    rows += [
        ("90", "ETF", "A"),
        ("A", "", "B"),
        ("B", "Loop", "A"),
        ("G", "Group", "G"),
        ("98", "存託憑證", None),
    ]
    return (
        dict(zip(("sector_code", "sector_name", "parent_code"), row, strict=True))
        for row in rows
    )


def _generate_bars(pick: Random) -> Iterator[dict]:
    for day in DAYS:
        base_price = pick.choice([8, 8.01, 8.2, 8.4])
        yield support.make_bar(
            "1101", day, base_price, pick.randint(1, 9), low_price=8, high_price=8.2
        )
        yield support.make_bar(
            "1102", day, base_price * 2, 0 if day.day == 13 else 5, open_price=16
        )
        yield support.make_bar(
            "1103", day, 10, 1, open_price=10, high_price=10, low_price=10
        )
        for code in (CODES[0], *CODES[4:]):
            prices = {
                name: (
                    pick.choice(EDGE_CASE_PRICES)
                    if pick.random() < 0.2
                    else pick.uniform(7, 9)
                )
                for name in tables.PRICES
            }
            if pick.random() < 0.9:
                volume = pick.choice([None, 0, -3, 1, 2, 3, 4, 50_001, 49_999, 10**15])
                yield {
                    "stock_code": code,
                    "trade_date": day,
                    "volume": volume,
                    "created_at": _random_timestamp(pick),
                    **prices,
                }
    yield support.make_bar("lone", DAYS[-1], 1)


def _generate_flows(pick: Random) -> Iterator[dict]:
    for code in CODES:
        sign = pick.choice([-1, 1])
        for day in pick.sample(DAYS, len(DAYS) - 5):
            flows = {
                name: pick.choice([None, 0, -sign, *range(sign, 12 * sign, sign)])
                for name in tables.FLOW_VALUES
            }
            yield {"stock_code": code, "trade_date": day, **flows}


def _generate_revenue(pick: Random) -> Iterator[dict]:
    for code in CODES:
        for month in pick.sample([*MONTHS, "2025-01", "2026-01", "2026-02"], 16):
            revenue = pick.choice(
                [
                    None,
                    0,
                    -800,
                    0.01,
                    800,
                    801,
                    1000,
                    1000,
                    1000,
                    "999999999999999999.99",
                ]
            )
            growth = pick.choice([None, 0, -1, 5, 5, 5])
            row = {
                "year_month": month,
                "revenue": revenue,
                "revenue_yoy": growth,
                "created_at": _random_timestamp(pick),
            }
            yield {
                "stock_code": code,
                "revenue_last_month": 1000 if growth else revenue,
                **row,
            }


def _generate_quarterly_results(pick: Random) -> Iterator[dict]:
    periods = [
        (year, quarter)
        for year in (-1, 2024, 2025, 2026)
        for quarter in ("Q1", "1", "Q4", "q2", "Q5", "")
    ]
    for code in CODES:
        for year, quarter in pick.sample(periods, 16):
            margins = {
                name: pick.choice([None, -1, 0, 7, 9]) for name in tables.MARGINS
            }
            row = {
                "revenue": pick.choice([None, 3, 3.03, 2.8]),
                "created_at": _random_timestamp(pick),
                **margins,
            }
            yield {
                "stock_code": code,
                "fiscal_year": year,
                "fiscal_quarter": quarter,
                **row,
            }


def _generate_index_bars(pick: Random) -> Iterator[dict]:
    for symbol, close_prices in {
        "TWII": [None, 0, *range(90, 110)],
        "SOX": range(50, 60),
        "IXIC": [100],
    }.items():
        for day in pick.sample(DAYS[:-9], 80):
            yield {
                "symbol": symbol,
                "trade_date": day,
                "close_price": pick.choice(close_prices),
            }


def _generate_index_quotes(pick: Random) -> Iterator[dict]:
    values = [None, float("nan"), float("inf"), 1e8, 2.0**63, -1.9, 0.125, 0.375, 2.675]
    bar_times = [
        None,
        "2026-02-30T00:00",
        "2026-4-9",
        *(f"{day}T23:00:00-05:00" for day in DAYS[-14:]),
    ]
    for quote_id in pick.sample(range(1000), 200):
        ticker = pick.choice(["^TWII", "^SOX", "^IXIC", "^DJI", "^sox", "SOX"])
        row = {name: pick.choice(values) for name in tables.BAR_VALUES}
        yield {
            "quote_id": quote_id,
            "ticker": ticker,
            "bar_time": pick.choice(bar_times),
            **row,
        }


def _generate_fetch_log(pick: Random) -> Iterator[dict]:
    boundary_dates = [None, date(1, 1, 1), date(9999, 12, 31), *DAYS[::30]]
    for log_id in range(600):
        yield {
            "log_id": log_id,
            "table_name": pick.choice([None, "daily_kline", "daily_kline"]),
            "stock_code": pick.choice([None, "1101", "2330", "7777"]),
            "start_date": pick.choice(boundary_dates if log_id % 2 else DAYS),
            "end_date": pick.choice(boundary_dates if log_id % 2 else DAYS),
            "status": pick.choice([None, "ok", "ok", "OK", "fail"]),
            "records_fetched": pick.choice([None, 0, 20]),
            "error_message": pick.choice([None, "timeout"]),
            "created_at": pick.choice(
                [None, datetime(2026, 1, 1), datetime(2026, 1, 2)]
            ),
        }


def _generate_trades(pick: Random) -> Iterator[dict]:
    days = [*DAYS[:2], date(2026, 3, 8), *DAYS[-4:]]
    times = [time.min, time(2, 30), time(9, 4, 59, 999_999), time(9, 5), time.max]
    for trade_id in pick.sample(range(-1000, 5000), 2000):
        yield {
            "trade_id": trade_id,
            "stock_code": pick.choice([*CODES, *["1103"] * 8]),
            "traded_at": datetime.combine(pick.choice(days), pick.choice(times)),
            "price": pick.choice([0, -1, 8.99, 9, 11, 11.01, 99_999_999.99]),
            "quantity": pick.choice([0, -1, 1, 2**31 - 1, -(2**31)]),
            "side": pick.choice(
                ["buy", " BUY ", "sell", "Sell", "\tbuy", "ſell", "hold"]
            ),
        }


def _generate_payloads(pick: Random, feeds: tuple[layouts.Feed, ...]) -> Iterator[dict]:
    payload_ids = count()
    for feed in feeds * 25:
        body = _random_body(pick, feed)
        row = support.payload(
            next(payload_ids),
            feed,
            pick.choice(
                [None, "", "<html>", body if feed.is_csv else body[:-1], *[body] * 16]
            ),
            request_date=pick.choice(
                [
                    None,
                    *(date(2026, 3, day) for day in (22, 23, 24)),
                    date(2026, 4, 14),
                    DAYS[3],
                ]
            ),
            request_code=pick.choice([None, *CODES[:4]]),
            fetched_at=datetime(2026, 4, pick.randint(10, 14)),
            http_status=pick.choice([None, 500, *[200] * 12]),
        )
        yield from [row] * pick.choice([1, 1, 3])
    yield support.payload(next(payload_ids), layouts.FLOWS, "{}") | {"feed": "OTHER"}


def _random_body(pick: Random, feed: layouts.Feed) -> str:
    if feed is layouts.STATEMENTS:
        dates = [
            "2024-03-31",
            "2024-02-29",
            "2025-12-31",
            "2025-02-29",
            "2026-03-31",
            "2024-3-31",
            None,
        ]
        values = [None, 0, 1, 800, 800, -2.5, 1e30]
        records = [
            (
                pick.choice(dates),
                pick.choice([*LINE_ITEMS.values(), "revenue"]),
                pick.choice(values),
            )
            for _ in range(60)
        ]
        return support.statement_payload(
            0, None, *records, status=pick.choice([200, 200, 402])
        )["body"]
    rows = [
        {name: _random_cell(pick, name) for name in feed.cells}
        for _ in range(pick.choice([0, 30, 30]))
    ]
    if feed in layouts.QUARTERLY_FEEDS:
        return support.report_payload(0, feed, *rows)["body"] + "\n\nshort,row"
    feed_rows = [
        support.feed_row(feed, row.pop("stock_code"), **row)[
            : pick.choice([3, *[99] * 9])
        ]
        for row in rows
    ]
    if feed.is_csv:
        quoting = pick.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        return (
            "\ufeff" + support.revenue_payload(0, *feed_rows, quoting=quoting)["body"]
        )
    return json.dumps(
        {
            "stat": "OK",
            "data": feed_rows,
            "aaData": feed_rows,
            "tables": [*range(8), {"data": feed_rows}],
        }
    )


def _random_cell(pick: Random, field_name: str) -> str:
    if field_name in layouts.NUMBER_FIELDS:
        return pick.choice(BAD_CELLS if pick.random() < 0.05 else NUMBER_CELLS)
    choices = {
        "stock_code": [*CODES, "4242", "4242\t"],
        "fiscal_year": ["114", "114", "113", "7", "1140"],
        "fiscal_quarter": ["1", "1", "4", "Q1"],
        "year_month": MONTHS[-7:],
        "iso_month": (*MONTHS[-8:], " 11502"),
        "report_date": ["1130229", "1140229", "113022"],
    }
    return pick.choice(
        choices.get(
            field_name, ["", " Steel", 'A "quoted", name', "two\r\nlines", '"ends"']
        )
    )
