"""Test that streams converge to the same result regardless of arrival order or interruptions."""

from __future__ import annotations

import os
import shutil
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill import Warehouse
from candlemill.operators.minute_bars import combine_bars
from candlemill.plans import daily
from candlemill.queries.catalog import duckdb_sql
from candlemill.session import get_shared_folder
from candlemill.sources import tables
from candlemill.streaming.catalog import STREAMS, start_stream
from candlemill.streaming.payloads import filter_complete_pairs
from candlemill.streaming.runner import StreamStartError
from tests import support
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_same_rows, run_duckdb
from tests.event_log import recorded_tasks, total_by

RESULT_READERS = {
    "daily-bars": lambda warehouse: warehouse.read(tables.BARS),
    "leaderboard": lambda warehouse: warehouse.read(tables.LEADERBOARD),
    "quotes-with-flows": lambda warehouse: filter_complete_pairs(
        warehouse.read(tables.QUOTES_WITH_FLOWS)
    ),
    "feed-health": lambda warehouse: warehouse.read(tables.FEED_HEALTH),
    "minute-bars": lambda warehouse: combine_bars(
        warehouse.read(tables.MINUTE_BAR_PARTS)
    ),
    "net-positions": lambda warehouse: warehouse.read(tables.POSITIONS),
    "price-alerts": lambda warehouse: warehouse.read(tables.PRICE_ALERTS),
}
WRITTEN_TABLES = {
    "daily-bars": {"daily_kline", "feed_quarantine"},
    "leaderboard": {
        "daily_kline",
        "feed_quarantine",
        "prior_closes",
        "daily_leaderboard",
    },
    "quotes-with-flows": {"quotes_with_flows"},
    "feed-health": {"payload_outcomes", "feed_health"},
    "minute-bars": {"minute_bar_parts"},
    "net-positions": {"distinct_trades", "net_positions"},
    "price-alerts": {"prior_closes", "price_alerts"},
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return folder


def assert_matches_final_result(
    name: str, warehouse: Warehouse, data_dir: Path
) -> None:
    expected = run_duckdb(duckdb_sql(f"stream_{name.replace('-', '_')}"), data_dir)
    assert_same_rows(
        RESULT_READERS[name](warehouse).select(expected.column_names).toArrow(),
        expected,
    )


def write_input_file(
    table: tables.Table, folder: Path, file_index: int, rows: pa.Table
) -> None:
    """Write a Parquet input file, offsetting its mtime by its index because streams read files in mtime order."""
    path = Path(table.path_in(str(folder))) / f"{file_index}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(rows, path)
    os.utime(path, (time.time() + file_index,) * 2)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_input_and_restart_after_each_table_commit(
    spark, data_dir, tmp_path, name
):
    source, _ = STREAMS[name]
    rows = pq.read_table(source.path_in(str(data_dir)))
    batches = [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(5).permutation(rows.num_rows), 3
        )
    ]

    def run_stream():
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(data_dir))
        start_stream(name, warehouse, str(tmp_path)).awaitTermination()
        return warehouse

    write_input_file(source, tmp_path, 0, batches[0])
    run_stream()
    write_input_file(source, tmp_path, 1, batches[1])
    assert support.run_with_interruptions(run_stream) == WRITTEN_TABLES[name]
    write_input_file(source, tmp_path, 2, batches[2])
    assert_matches_final_result(name, run_stream(), data_dir)


@pytest.fixture(scope="module")
def one_day(tmp_path_factory) -> Path:
    """Write 200 days of bars for 20 stocks, plus the next day's trades and payloads in 12 files each."""
    folder = tmp_path_factory.mktemp("day")
    codes = range(1100, 1120)
    market_open = datetime(2024, 7, 19, 9)
    support.write_table(
        folder, tables.STOCKS, [support.stock(str(code)) for code in codes]
    )
    closes = {str(code): [10 + code * day % 7 for day in range(200)] for code in codes}
    support.write_table(
        folder,
        tables.BARS,
        [
            bar
            for code in closes
            for bar in support.make_bar_history(code, closes[code])
        ],
    )
    for batch_id in range(12):
        trades = [
            {
                "trade_id": n,
                "stock_code": str(codes[n % 20]),
                "traded_at": market_open + timedelta(seconds=2 * n),
            }
            | {"price": 30 if n % 3 else 12, "quantity": 1, "side": "buy"}
            for n in range(300 * batch_id, 300 * batch_id + 300)
        ]
        fetched_at = market_open + timedelta(minutes=10 * batch_id)
        payloads = [
            support.quote_payload(
                20 * batch_id + n,
                market_open.date(),
                support.quote_row(code, f"{20 + batch_id}"),
                fetched_at=fetched_at,
            )
            for n, code in enumerate(closes)
        ]
        for table, rows in ((tables.TRADES, trades), (tables.PAYLOADS, payloads)):
            write_input_file(
                table, folder, batch_id, support.make_arrow_table(table, rows)
            )
    return folder


@pytest.mark.parametrize(
    "name",
    ["minute-bars", "net-positions", "price-alerts", "leaderboard", "feed-health"],
)
def test_micro_batch_io_is_bounded_and_work_folders_are_cleaned_up(
    spark, one_day, tmp_path, name
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(one_day))
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("*/*"))
    with recorded_tasks(spark, tmp_path) as tasks:
        start_stream(name, warehouse, files_per_batch=1).awaitTermination()
    rows_read, rows_written = (
        total_by(tasks, "batch", metric) for metric in ("rows_read", "rows_written")
    )
    assert_matches_final_result(name, warehouse, one_day)
    assert (
        0 < rows_read[11] <= rows_read[2] < 2000
        and 0 < rows_written[11] <= 1.1 * rows_written[2] < 1000
    )
    assert set(shared_dir.glob("*/*")) <= existing_paths
    assert not [
        *Path(warehouse.root).glob("*/_staged/*"),
        *Path(warehouse.root).glob("_locks/*/*"),
    ]


def test_leaderboard_stream_ranks_all_dates_after_daily_load(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(data_dir))
    daily.load_market_dates(warehouse, [date(2026, 4, 14)], datetime(2026, 4, 14, 18))
    streaming_query = start_stream("leaderboard", warehouse)
    with pytest.raises(StreamStartError, match="already writing daily_kline"):
        start_stream("daily-bars", warehouse)
    streaming_query.awaitTermination()
    assert_matches_final_result("leaderboard", warehouse, data_dir)


def test_rejects_missing_or_rolled_back_checkpoint(spark, one_day, tmp_path):
    def copy_warehouse_excluding(pattern: str, name: str) -> Warehouse:
        ignore = shutil.ignore_patterns(pattern, f".{pattern}.crc")
        return Warehouse(
            spark, str(shutil.copytree(root, tmp_path / name, ignore=ignore))
        )

    root = tmp_path / "warehouse"
    start_stream(
        "minute-bars", Warehouse(spark, str(root), str(one_day)), files_per_batch=4
    ).awaitTermination()
    for excluded in ("_streams", "stream_*.json"):
        with pytest.raises(StreamStartError, match="not the checkpoint"):
            start_stream(
                "minute-bars",
                copy_warehouse_excluding(excluded, f"without {excluded[:3]}"),
            )
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        start_stream(
            "minute-bars", copy_warehouse_excluding("[12]", "set back")
        ).awaitTermination()
    reset_warehouse = copy_warehouse_excluding("*stream*", "afresh")
    start_stream("minute-bars", reset_warehouse).awaitTermination()
    assert_matches_final_result("minute-bars", reset_warehouse, one_day)


def test_concurrent_streams_share_warehouse_and_handle_redelivered_payloads(
    spark, data_dir, tmp_path
):
    landing_dir = Path(
        shutil.copytree(
            tables.PAYLOADS.path_in(str(data_dir)),
            tables.PAYLOADS.path_in(str(tmp_path)),
        )
    )
    shutil.copy(next(landing_dir.iterdir()), landing_dir / "again.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(data_dir))
    names = ["daily-bars", "quotes-with-flows", "feed-health"]
    for streaming_query in [
        start_stream(name, warehouse, str(tmp_path), files_per_batch=1)
        for name in names
    ]:
        streaming_query.awaitTermination()
    for name in names:
        assert_matches_final_result(name, warehouse, data_dir)


def test_stream_resolves_source_through_seed_chain_or_fails_to_start(
    spark, data_dir, warehouse, tmp_path
):
    live_warehouse = Warehouse(spark, str(tmp_path / "live"), str(data_dir))
    live_warehouse.create()
    scratch_warehouse = Warehouse(spark, str(tmp_path / "trial"), live_warehouse.root)
    start_stream("price-alerts", scratch_warehouse).awaitTermination()
    assert_matches_final_result("price-alerts", scratch_warehouse, data_dir)
    with pytest.raises(FileNotFoundError, match="stock_trades"):
        start_stream("price-alerts", warehouse)
