"""Test the physical plan properties that determine whether a job scales to a large cluster."""

from __future__ import annotations

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from candlemill.models import industry
from candlemill.operators import comovement, fetch_log, indicators, peers, prices
from candlemill.operators.leaderboard import leaderboard
from candlemill.plans.catalog import bucket_by_stock
from candlemill.queries.catalog import QUERIES
from candlemill.queries.common import read, read_table
from candlemill.session import SHARED_FOLDER_SETTING, new_work_folder, get_shared_folder
from candlemill.sources import landing
from candlemill.sources.layouts import ALL_FEEDS
from candlemill.sources.payloads import parse_payloads, sound_rows
from candlemill.sources.tables import BARS, FETCH_LOG, PAYLOADS, STOCKS
from tests.support import (
    MON,
    TUE,
    make_bar,
    make_bars_df,
    make_bar_history,
    seed,
    values,
)


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan, with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")
    setting("spark.sql.debug.maxToStringFields", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "bar_sanity_audit": 0,
        "institutional_recent": 0,
        "latest_price": 1,
        "period_return": 1,
        "volatility": 1,
        "max_drawdown": 1,
        "rolling_price_indicators": 1,
        "bars_with_known_fundamentals": 1,
        "otc_revenue_growth": 1,
        "volume_model": 1,
        "daily_change": 2,
        "stock_snapshot": 6,
    }.items(),
)
def test_query_has_expected_shuffle_count_and_no_unscalable_operators(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)


def test_leaderboard_applies_group_limit_before_date_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(leaderboard(*read(spark, sample_dir, BARS, STOCKS)))
    assert re.search(
        r"Exchange hashpartitioning\(trade_date.*\n.*WindowGroupLimit.*50, Partial",
        plan,
    )
    assert (
        "struct<stock_code:string,trade_date:date,close_price:decimal(10,2),volume:bigint>"
        in plan
    )
    assert plan.count("daily_kline") == 1


def test_filtering_valid_rows_does_not_reparse_payloads(spark, sample_dir, plan_of):
    parsed_df = parse_payloads(read_table(spark, sample_dir, PAYLOADS), ALL_FEEDS)
    base_plan = plan_of(parsed_df)
    filtered_plan = plan_of(sound_rows(parsed_df, ALL_FEEDS))
    assert all(
        filtered_plan.count(token) == base_plan.count(token) > 0
        for token in ("FileScan", "aaData", "RLIKE")
    )


def final_plan(df) -> str:
    """Execute the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_payload_deduplication_uses_one_shuffle_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(parse_payloads(read_table(spark, sample_dir, PAYLOADS), ALL_FEEDS))
    assert plan.count("Exchange ") == 1 and "Join" not in plan
    assert re.search(
        r"(?s)Exchange hashpartitioning.*PushedFilters: [^\n]*[ ,]In\(payload_id", plan
    )


@pytest.mark.parametrize(
    "feed", [feed for feed in ALL_FEEDS if not feed.is_csv], ids=lambda feed: feed.name
)
def test_json_body_is_parsed_once_for_validation_and_once_for_extraction(feed):
    assert re.findall(r"\w*json\w*(?=\()", feed.grid) == ["try_parse_json", "from_json"]


@pytest.mark.parametrize(
    ("small_up_to", "for_repeats"),
    [("-1", 1), ("10m", 0)],
    ids=["large landing", "small one"],
)
def test_statement_pivot_and_deduplication_each_shuffle_once(
    spark, sample_dir, setting, small_up_to, for_repeats
):
    setting("spark.sql.autoBroadcastJoinThreshold", small_up_to)
    plan = final_plan(QUERIES["statement_pivot"](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == for_repeats + 2


def test_recent_transactions_scans_trades_once(spark, sample_dir):
    assert (
        final_plan(QUERIES["recent_transactions"](spark, sample_dir)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("job", ["reconcile", "answer"])
def test_aqe_splits_skewed_join_when_one_stock_has_half_the_requests(
    spark, setting, job
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key_expr = "string(if(id % 2 = 0, 0, id % 500)) AS stock_code"
    requests = spark.range(40_000, numPartitions=8).selectExpr(
        "id", skewed_key_expr, f"DATE '{MON}' AS day"
    )
    bars = BARS.conform(
        spark.range(500).selectExpr("id AS stock_code", f"DATE '{MON}' AS trade_date")
    )
    if job == "reconcile":
        log_exprs = (
            "id AS log_id",
            "'daily_kline' AS table_name",
            "'ok' AS status",
            "day AS start_date",
            "day AS end_date",
        )
        df = fetch_log.reconcile_bar_fetches(
            FETCH_LOG.conform(requests.selectExpr("stock_code", *log_exprs)), bars
        )
    else:
        df = prices.resolve_bar_requests(
            requests.toDF("request_id", "stock_code", "request_date"),
            STOCKS.conform(bars),
            bars,
        )
    assert final_plan(df).count("SortMergeJoin(skew=true)") == (
        1 if job == "reconcile" else 2
    )


@pytest.mark.parametrize(
    "name",
    ["latest_price", "price_range", "period_return", "volatility", "daily_change"],
)
def test_stock_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir).filter("stock_code = '2330'"))
    assert re.search(r"daily_kline.*PushedFilters.*EqualTo\(stock_code,2330\)", plan)


def test_date_filter_prunes_warehouse_partitions(spark, warehouse, plan_of):
    warehouse.append(
        BARS, make_bars_df(spark, make_bar("a", MON, 1), make_bar("a", TUE, 1))
    )
    assert re.search(
        rf"PartitionFilters: \[[^]]*{MON}",
        plan_of(warehouse.read(BARS).filter(f"trade_date = '{MON}'")),
    )


def test_bucketed_table_avoids_shuffle(spark, warehouse, plan_of):
    seed(
        warehouse,
        BARS,
        [*make_bar_history("a", [4, 3, 5]), *make_bar_history("b", [1, 2])],
    )
    drawdowns = indicators.max_drawdown(
        bucket_by_stock(warehouse, BARS, "bars_by_stock", buckets=4)
    )
    assert "Exchange" not in plan_of(drawdowns)
    assert values(drawdowns) == values(indicators.max_drawdown(warehouse.read(BARS)))


def test_shared_folder_is_used_for_work_folders_and_required_on_clusters(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(yarn_session)


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [
            comovement._link_tile,
            peers._search_tile,
            indicators._smooth_batches,
            industry._predict_batch,
            landing._write_files,
        ]
    )
    script = "import pickle, sys; sys.modules['candlemill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
