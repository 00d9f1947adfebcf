"""I/O and shuffle costs of the load jobs, from Spark's event log. Payloads are synthetic and padded with noise."""

from __future__ import annotations

import functools
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest

from candlemill import Warehouse
from candlemill.functions.key_filter import maybe_among
from candlemill.plans import daily, derived, fundamentals, initial
from candlemill.session import (
    SHARED_FOLDER_SETTING,
    WorkArea,
    materialize,
    run_concurrently,
)
from candlemill.sources import layouts, payloads, tables
from candlemill.sources.tables import BARS, FETCH_LOG, LEADERBOARD, PAYLOADS, STOCKS
from tests import support
from tests.event_log import recorded_tasks, total_by
from tests.support import (
    MON,
    RUN_TIME,
    TUE,
    WED,
    make_bar,
    quote_row,
    quote_payload,
    seed,
    stock,
    values,
)

BODY_BYTES = 8000
CODES = [str(code) for code in range(1100, 1120)]


def padded(payload: dict) -> dict:
    """Pad the body with a field that Parquet and shuffles cannot compress, so byte counts track the body count."""
    noise = random.Random(payload["payload_id"]).randbytes(BODY_BYTES // 2).hex()
    return payload | {"body": f'{payload["body"][:-1]}, "noise": "{noise}"}}'}


@pytest.mark.parametrize(
    "max_listed", [1000, 10], ids=["few repeated ids", "too many to list"]
)
@pytest.mark.parametrize(
    "feed", [layouts.LISTED_QUOTES, layouts.STATEMENTS], ids=lambda feed: feed.name
)
def test_only_duplicate_payload_bodies_are_shuffled_when_broadcast_is_disabled(
    spark, warehouse, tmp_path, setting, monkeypatch, feed, max_listed
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        payloads, "maybe_among", functools.partial(maybe_among, max_listed=max_listed)
    )
    if feed is layouts.STATEMENTS:
        raw_payloads = [
            padded(support.statement_payload(n, "1101")) for n in range(2000)
        ]
        parse = payloads.parse_statements
    else:
        raw_payloads = [
            padded(quote_payload(n, MON, quote_row("1101", "1"))) for n in range(2000)
        ]
        parse = functools.partial(payloads.parse_payloads, feeds=[feed])
    seed(warehouse, PAYLOADS, raw_payloads)
    seed(warehouse, PAYLOADS, [*raw_payloads[:50], *[raw_payloads[0]] * 1000])
    with recorded_tasks(spark, tmp_path) as tasks:
        assert values(parse(warehouse.read(PAYLOADS)), "payload_id", "reason") == [
            (n, None) for n in range(2000)
        ]
    # Each of the two files contributes one copy of the 50 duplicated payloads to the shuffle.
    assert 90 < sum(task.bytes_shuffled for task in tasks) / BODY_BYTES < 115


@pytest.mark.parametrize(
    "job",
    [
        functools.partial(fundamentals.backfill_statements, run_time=RUN_TIME),
        fundamentals.load_earnings_per_share,
    ],
    ids=["backfill", "earnings"],
)
def test_single_pass_over_statements_yields_records_and_rejects(
    spark, warehouse, tmp_path, setting, job
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    seed(warehouse, STOCKS, [stock("1101")])
    record = ("2023-03-31", "EPS", 1)
    raw_payloads = [
        support.statement_payload(n, "1101", record, status=200 if n else 402)
        for n in range(500)
    ]
    seed(warehouse, PAYLOADS, [*map(padded, raw_payloads), padded(raw_payloads[0])])
    with recorded_tasks(spark, tmp_path) as tasks:
        job(warehouse)
    scan_tasks = [task for task in tasks if task.rows_read >= len(raw_payloads)]
    assert len(total_by(scan_tasks, "query", "rows_read")) == len(
        ["the repeated ids", "the bodies"]
    )
    assert values(
        warehouse.read(tables.QUARANTINE), "payload_id", "row_no", "reason"
    ) == [(0, 0, "bad_payload")]
    assert (
        warehouse.read(tables.QUARTERS).count()
        + warehouse.read(tables.EARNINGS_PER_SHARE).count()
        == 1
    )


def make_warehouse_with_history(spark, base_dir: Path, num_days: int) -> Warehouse:
    """Build a warehouse with bars through Sunday, sector bars, a fetch log and one stock halted since the first day."""
    (base_dir / "seed").mkdir(parents=True)
    market = Warehouse(spark, str(base_dir / "warehouse"), str(base_dir / "seed"))
    first_day = MON - timedelta(num_days)
    seed(market, STOCKS, [stock(code, "Steel") for code in CODES])
    seed(market, tables.SECTORS, [{"sector_code": "01", "sector_name": "Steel"}])
    historical_bars = [
        row
        for code in CODES
        for row in support.make_bar_history(code, [10] * num_days, first_day)
    ]
    seed(
        market,
        BARS,
        [
            *historical_bars,
            make_bar("9999", first_day, 50),
            make_bar("9999", MON - timedelta(1), 0),
        ],
    )
    seed(market, FETCH_LOG, [{"log_id": i} for i in range(3 * num_days)])
    for i, day in enumerate((MON, TUE, WED)):
        resumed_quotes = [quote_row("9999", "100")] * (day == WED)
        quotes = [quote_row(code, str(11 + i)) for code in CODES]
        seed(market, PAYLOADS, [quote_payload(i, day, *quotes, *resumed_quotes)])
    derived.refresh_sector_bars(market)
    return market


def load_day(market: Warehouse, day: date) -> None:
    daily.load_market_range(market, day, day, datetime.combine(day, time(18)))


def top_gainer(market: Warehouse, day: date) -> list[tuple]:
    top_gainer_df = market.read(LEADERBOARD).filter(
        f"trade_date = '{day}' AND category = 'gainer' AND board_rank = 1"
    )
    return values(top_gainer_df, "stock_code", "change_percent")


def test_second_daily_load_reads_same_row_count_regardless_of_history_length(
    spark, tmp_path
):
    markets = [
        make_warehouse_with_history(spark, tmp_path / str(num_days), num_days)
        for num_days in (30, 900)
    ]
    run_concurrently(
        spark, *(functools.partial(load_day, market, MON) for market in markets)
    )
    rows_read = []
    for market in markets:
        with recorded_tasks(spark, tmp_path) as tasks:
            load_day(market, TUE)
        rows_read.append(sum(task.rows_read for task in tasks))
    assert rows_read[0] == rows_read[1] < 30 * len(CODES)


def test_long_halted_stock_uses_previous_close_and_picks_up_corrections(
    spark, tmp_path
):
    market = make_warehouse_with_history(spark, tmp_path, 400)
    for day in (MON, WED):
        load_day(market, day)
    assert top_gainer(market, WED) == [("9999", 100)]
    seed(
        market,
        PAYLOADS,
        [quote_payload(9, MON - timedelta(400), quote_row("9999", "80"))],
    )
    daily.reload_date(market, MON - timedelta(400), RUN_TIME)
    derived.refresh_leaderboards(market, [WED])
    assert top_gainer(market, WED) == [("9999", 25)]


def work_folders(spark) -> set[Path]:
    return set(Path(spark.conf.get(SHARED_FOLDER_SETTING)).glob("work-*"))


def test_work_area_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    folders_before = work_folders(spark)
    with pytest.raises(InterruptedError), WorkArea(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(outer_df.filter("id > 0"))
        )
        assert inner_df.count() == 2 and len(work_folders(spark) - folders_before) == 1
        raise InterruptedError("stopped by the test")
    assert work_folders(spark) == folders_before and outer_df.count() == 3


def test_initial_load_cleans_up_staging_files(spark, warehouse):
    seed(warehouse, PAYLOADS, [quote_payload(1, MON, quote_row("1101", "1"))])
    folders_before = work_folders(spark)
    initial.initial_load(warehouse, RUN_TIME)
    assert work_folders(spark) == folders_before and warehouse.read(BARS).count() == 1
    assert not list(Path(warehouse.root).glob("_drafts/*"))


def test_initial_load_writes_rows_once_without_rereading(spark, warehouse, tmp_path):
    quotes = [quote_row(str(code), "1") for code in range(1000, 3000)]
    seed(
        warehouse,
        PAYLOADS,
        [quote_payload(i, day, *quotes) for i, day in enumerate((MON, TUE))],
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        counts = initial.initial_load(warehouse, RUN_TIME)
    assert counts[BARS.name] == warehouse.read(BARS).count() == 4000
    assert sum(task.rows_written for task in tasks) == 4000 + len(counts)
    assert sum(task.rows_read for task in tasks) < 200


def test_initial_load_of_edge_case_payloads_counts_and_rejects_each_row_once(warehouse):
    statement = support.statement_payload(
        4, "1101", ("2023-03-31", "Revenue", 10), ("2024-03-31", "Revenue", 20)
    )
    margins = {
        "stock_code": "1101",
        "fiscal_year": "113",
        "fiscal_quarter": "2",
        "gross_margin": "40",
    }
    malformed = [
        quote_payload(1, None, quote_row("1101", "1")),
        support.payload(2, layouts.FLOWS, None, request_date=MON),
        support.revenue_payload(
            3,
            support.feed_row(layouts.REVENUE, "1101"),
            support.feed_row(layouts.REVENUE, None),
        ),
    ]
    seed(warehouse, STOCKS, [stock("1101")])
    seed(warehouse, BARS, [make_bar("1101", MON, 1)])
    seed(
        warehouse,
        PAYLOADS,
        [*malformed, statement, support.report_payload(5, layouts.MARGINS, margins)]
        * 2,
    )
    for _ in range(2):
        counts = initial.initial_load(warehouse, RUN_TIME)
        assert counts == {
            BARS.name: 0,
            tables.FLOWS.name: 0,
            tables.REVENUE.name: 1,
            tables.QUARTERS.name: 3,
        }
        assert values(
            initial.control_totals(warehouse), "period", "row_count", "control_sum"
        ) == [
            ("", 1, None),
            ("2023Q1", 1, None),
            ("2024Q1", 1, None),
            ("2024Q2", 1, 40),
        ]
        assert values(warehouse.read(tables.QUARANTINE), "payload_id", "row_no") == [
            (1, 0),
            (2, 0),
            (3, 2),
        ]
