"""Test upserts and staged warehouse writes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill import Warehouse
from candlemill.operators.merge import upsert
from candlemill.queries.prices import latest_price
from candlemill.session import run_concurrently
from candlemill.sources.tables import BARS, STOCKS
from candlemill.sources.warehouse import MissingColumnError
from tests.support import (
    FRI,
    MON,
    TUE,
    make_arrow_table,
    make_bar,
    make_bars_df,
    seed,
    stock,
    make_stocks_df,
    values,
)

closes_by_code = st.dictionaries(
    st.sampled_from("abcdef"), st.none() | st.integers(0, 9)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(stored=closes_by_code, incoming=closes_by_code)
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, incoming):
    target_df = make_bars_df(
        spark, *(make_bar(code, MON, close, volume=1) for code, close in stored.items())
    )
    updates_df = make_bars_df(
        spark,
        *(make_bar(code, MON, close, volume=2) for code, close in incoming.items()),
    )
    merged_df = upsert(target_df, updates_df, BARS.key, ["close_price"])
    expected = [
        (code, close, 1 if code in stored else 2)
        for code, close in sorted((stored | incoming).items())
    ]
    assert values(merged_df, "stock_code", "close_price", "volume") == expected
    assert values(upsert(merged_df, updates_df, BARS.key, ["close_price"])) == values(
        merged_df
    )


def test_replace_periods_preserves_other_partitions_and_seed_data(spark, warehouse):
    seed(warehouse, BARS, [make_bar("a", day, 1) for day in (FRI, MON, TUE)])
    original_df = warehouse.read(BARS)
    warehouse.replace_periods(
        BARS, [MON, TUE], make_bars_df(spark, make_bar("b", MON, 2))
    )
    assert values(warehouse.read(BARS), "trade_date", "stock_code") == [
        (FRI, "a"),
        (MON, "b"),
    ]
    assert original_df.count() == 3
    assert [path.name for path in Path(warehouse.root).glob("daily_kline/*/*=*")] == [
        f"trade_date={MON}"
    ]


def test_replace_periods_rejects_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(ValueError, match="outside the periods"):
        warehouse.replace_periods(
            BARS, [MON], make_bars_df(spark, make_bar("a", TUE, 1))
        )
    assert not warehouse.has(BARS)


@pytest.mark.parametrize("write", [Warehouse.overwrite, Warehouse.append])
def test_failed_write_commits_nothing(spark, warehouse, write):
    seed(warehouse, STOCKS, [stock("old")])
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('broken'), 'new') AS stock_code"
    )
    with pytest.raises(Exception, match="broken"):
        write(warehouse, STOCKS, failing_df)
    assert values(warehouse.read(STOCKS), "stock_code") == [("old",)]


def test_supports_concurrent_appends_to_same_table(spark, warehouse):
    def make_append_job(code):
        return lambda: Warehouse(spark, warehouse.root, warehouse.seed_dir).append(
            STOCKS, make_stocks_df(spark, stock(code))
        )

    run_concurrently(spark, *map(make_append_job, "abcdef"))
    assert values(warehouse.read(STOCKS), "stock_code") == [
        (code,) for code in "abcdef"
    ]


def test_writes_with_same_id_are_idempotent(spark, warehouse):
    for days in ([MON], [MON, TUE], [MON, TUE]):
        assert warehouse.append(
            BARS, make_bars_df(spark, *(make_bar("a", day, 1) for day in days)), "first"
        ).count() == len(days)
        warehouse.overwrite(
            STOCKS,
            warehouse.read(STOCKS).union(make_stocks_df(spark, stock("a"))),
            "first",
        )
    assert values(warehouse.read(BARS), "trade_date") == [(MON,), (TUE,)]
    assert warehouse.read(STOCKS).count() == 1


def test_replace_periods_supersedes_earlier_overwrites_and_appends(spark, warehouse):
    warehouse.overwrite(
        BARS, make_bars_df(spark, make_bar("a", FRI, 1), make_bar("a", MON, 1))
    )
    warehouse.append(
        BARS, make_bars_df(spark, make_bar("b", MON, 1), make_bar("b", TUE, 1))
    )
    states = [warehouse.state_before(BARS, day) for day in (MON, TUE)]
    warehouse.replace_periods(BARS, [MON], make_bars_df(spark, make_bar("c", MON, 1)))
    for df in (
        warehouse.read_since(BARS, MON),
        warehouse.read_periods(BARS, [MON, TUE]),
    ):
        assert values(df, "trade_date", "stock_code") == [(MON, "c"), (TUE, "b")]
    assert [
        warehouse.state_before(BARS, day) == state
        for day, state in zip((MON, TUE), states)
    ] == [True, False]
    with pytest.raises(ValueError, match="were replaced"):
        warehouse.append(BARS, make_bars_df(spark, make_bar("d", MON, 1)))
    warehouse.truncate(BARS)
    assert warehouse.read(BARS).isEmpty()


def test_state_before_tracks_backdated_appends_and_seed_changes(spark, warehouse):
    states = [warehouse.state_before(BARS, MON)]
    for day in (MON, FRI):
        warehouse.append(BARS, make_bars_df(spark, make_bar("a", day, 1)))
        states.append(warehouse.state_before(BARS, MON))
    seed(warehouse, BARS, [make_bar("b", FRI, 1)])
    assert states[0] == states[1] != states[2] != warehouse.state_before(BARS, MON)


def test_warehouse_persists_seed_path_and_is_queryable_by_root(
    spark, warehouse, tmp_path
):
    seed(warehouse, BARS, [make_bar("a", FRI, 1), make_bar("b", FRI, 1)])
    warehouse.append(BARS, make_bars_df(spark, make_bar("a", MON, 2)))
    assert values(latest_price(spark, warehouse.root), "stock_code", "close_price") == [
        ("a", 2),
        ("b", 1),
    ]
    with pytest.raises(ValueError, match="was started from"):
        Warehouse(spark, warehouse.root, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "new"), str(tmp_path / "mistyped"))


def test_rejects_seed_data_with_missing_column(spark, warehouse):
    arrow_table = make_arrow_table(BARS, [make_bar("a", MON, 1)]).rename_columns(
        {"close_price": "close"}
    )
    pq.write_table(arrow_table, BARS.path_in(warehouse.seed_dir.removeprefix("file:")))
    with pytest.raises(MissingColumnError, match="has no column close_price"):
        latest_price(spark, warehouse.seed_dir)


def test_empty_landing_directory_reads_as_empty_table(warehouse):
    Path(BARS.path_in(warehouse.seed_dir.removeprefix("file:"))).mkdir()
    assert warehouse.read(BARS).isEmpty()


def test_replaces_commit_marker_on_non_local_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./data", tmp_path.as_uri()
    )
    remote_warehouse = Warehouse(spark, "viewfs://tests/data/warehouse")
    for code in "ab":
        remote_warehouse.overwrite(STOCKS, make_stocks_df(spark, stock(code)))
    remote_warehouse.append(STOCKS, make_stocks_df(spark, stock("c")))
    assert values(remote_warehouse.read(STOCKS), "stock_code") == [("b",), ("c",)]
