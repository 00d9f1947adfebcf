"""Test that table locks serialize concurrent writers and that a killed job's lease expires."""

from __future__ import annotations

import json
import os
import threading
import time
from functools import partial
from pathlib import Path

import pytest

from candlemill import Warehouse
from candlemill.plans import daily, steps
from candlemill.session import run_concurrently
from candlemill.sources import layouts
from candlemill.sources.files import Folder
from candlemill.sources.locks import FolderLock, LockLostError
from candlemill.sources.tables import (
    BARS,
    FETCH_LOG,
    FLOWS,
    PAYLOADS,
    QUARANTINE,
    STOCKS,
)
from tests import support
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
    make_stocks_df,
    values,
)


def reopen_warehouse(warehouse: Warehouse, **settings: float) -> Warehouse:
    """Open a new instance of the same warehouse to simulate an independent run."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.seed_dir, **settings)


def otc_payload(payload_id: int, day, volumes: dict[str, int]) -> dict:
    rows = [
        support.feed_row(layouts.OTC_QUOTES, code, close_price="5", volume=str(n))
        for code, n in volumes.items()
    ]
    return support.payload(
        payload_id, layouts.OTC_QUOTES, json.dumps({"aaData": rows}), request_date=day
    )


@pytest.fixture
def market(warehouse):
    """Seed Monday quotes for both markets (overlapping on 1111), a failed Wednesday fetch and an undated payload."""
    seed(warehouse, BARS, [make_bar("0050", MON, 1, 1), make_bar("0051", MON, 1, None)])
    seed(warehouse, FETCH_LOG, [{"log_id": 7, "status": "ok"}])
    listed = quote_payload(
        1,
        MON,
        quote_row("1101", "10", "20"),
        quote_row("1111", "10", "9000"),
        quote_row("bad", "1"),
    )
    invalid_payloads = [
        quote_payload(4, WED, http_status=504),
        quote_payload(5, None, quote_row("1101", "1")),
    ]
    other_payloads = [
        otc_payload(2, MON, {"6488": 300, "1111": 8000}),
        support.flow_payload(3, TUE, "1101", "-30"),
    ]
    seed(warehouse, PAYLOADS, [listed, listed, *other_payloads, *invalid_payloads])
    return warehouse


def test_lock_enforces_mutual_exclusion(spark, tmp_path):
    active_holders, holder_counts = [], []

    def contend_for_lock():
        for _ in range(3):
            with FolderLock(Folder(spark, str(tmp_path))):
                active_holders.append(None)
                time.sleep(0.01)
                holder_counts.append(len(active_holders))
                active_holders.pop()

    run_concurrently(spark, *[contend_for_lock] * 6)
    assert holder_counts == [1] * 18 and not list(tmp_path.iterdir())


def test_active_lock_holder_renews_lease(spark, tmp_path):
    order, lock_acquired = [], threading.Event()

    def hold_lock():
        with FolderLock(Folder(spark, str(tmp_path)), lease_seconds=2):
            lock_acquired.set()
            time.sleep(4)
            order.append("holder")

    def wait_for_lock():
        lock_acquired.wait()
        with FolderLock(Folder(spark, str(tmp_path)), lease_seconds=2):
            order.append("waiter")

    run_concurrently(spark, hold_lock, wait_for_lock)
    assert order == ["holder", "waiter"]


def test_orphaned_lock_file_blocks_until_lease_expires_and_is_not_deleted(
    spark, warehouse
):
    lock_file = Path(warehouse.root, "_locks", STOCKS.name, "claim-of-a-killed-process")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    killed_at = time.time() - warehouse.lease_seconds + 2
    os.utime(lock_file, (killed_at, killed_at))
    warehouse.truncate(STOCKS)
    assert time.time() - killed_at >= warehouse.lease_seconds - 0.1 and list(
        lock_file.parent.iterdir()
    ) == [lock_file]


@pytest.mark.parametrize("write", [Warehouse.overwrite, Warehouse.append])
def test_writer_with_expired_lease_cannot_commit(spark, warehouse, write):
    with warehouse.locked(STOCKS), pytest.raises(LockLostError):
        (lock_file,) = Path(warehouse.root, "_locks", STOCKS.name).iterdir()
        os.utime(lock_file, (time.time() - 2 * warehouse.lease_seconds,) * 2)
        write(warehouse, STOCKS, make_stocks_df(spark, stock("late")))
    assert not warehouse.has(STOCKS)


def test_concurrent_log_appends_get_unique_ids(spark, market):
    entries_df = spark.sql(
        f"VALUES (DATE '{MON}'), (DATE '{TUE}') AS entries(start_date)"
    )
    run_concurrently(
        spark,
        *(
            partial(
                steps.append_log, reopen_warehouse(market), entries_df, RUN_TIME, job
            )
            for job in range(4)
        ),
    )
    assert values(market.read(FETCH_LOG), "log_id") == [
        (log_id,) for log_id in range(7, 16)
    ]


def test_concurrent_feed_loads_lose_no_rows(spark, market, monkeypatch):
    merge_barrier = threading.Barrier(len(layouts.DAILY_FEEDS))
    merge_periods = steps.merge_periods

    def merge_after_barrier(*args):
        merge_barrier.wait(timeout=120)
        merge_periods(*args)

    monkeypatch.setattr(steps, "merge_periods", merge_after_barrier)
    run_concurrently(
        spark,
        *(
            partial(daily.load_feed, reopen_warehouse(market), RUN_TIME, feed)
            for feed in layouts.DAILY_FEEDS
        ),
    )
    assert values(market.read(BARS), "stock_code", "volume") == [
        ("0050", 1),
        ("0051", None),
        ("1101", 20),
        ("1111", 8000),
        ("6488", 300),
    ]
    assert values(market.read(QUARANTINE), "payload_id", "row_no") == [
        (1, 3),
        (4, 0),
        (5, 0),
    ]
    log_df = market.read(FETCH_LOG)
    assert values(log_df, "log_id") == [(log_id,) for log_id in range(7, 12)]
    assert values(
        daily.reconcile_feed_loads(market, log_df.filter("log_id > 7")).drop("log_id")
    ) == [
        ("INST_ALL", TUE, 1, "ok", 1, -30),
        ("TPEX_ALL", MON, 2, "ok", 5, 321),
        ("TSE_ALL", MON, 2, "ok", 5, 321),
        ("TSE_ALL", WED, 0, "fail", 0, 0),
    ]


def test_interrupted_feed_load_is_idempotent_on_retry(market):
    interrupted_tables = support.run_with_interruptions(
        lambda: daily.load_feed(reopen_warehouse(market), RUN_TIME, layouts.FLOWS)
    )
    assert interrupted_tables == {FLOWS.name, QUARANTINE.name, FETCH_LOG.name}
    assert values(market.read(FLOWS), "total") == [(-30,)]
    assert values(
        market.read(FETCH_LOG), "log_id", "stock_code", "start_date", "end_date"
    ) == [(7, None, None, None), (8, "INST_ALL", TUE, TUE)]


def test_load_feed_rejects_non_daily_feed(market):
    with pytest.raises(ValueError, match="not a daily feed"):
        daily.load_feed(market, RUN_TIME, layouts.REVENUE)
