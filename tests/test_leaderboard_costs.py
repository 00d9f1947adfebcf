"""Per-task row counts for leaderboard ranking and bar merges, from Spark's event log. All test data is synthetic."""

from __future__ import annotations

import pytest

from candlemill import Warehouse
from candlemill.operators import leaderboard
from candlemill.plans import daily, derived, steps
from candlemill.sources.tables import BARS, LEADERBOARD, PAYLOADS, STOCKS
from candlemill.streaming.catalog import start_stream
from tests.event_log import Task, recorded_tasks
from tests.support import (
    MON,
    RUN_TIME,
    TUE,
    make_bar,
    quote_row,
    quote_payload,
    seed,
    stock,
    values,
)

BARS_PER_TASK = 2000
CODES = [f"{i:05d}" for i in range(20_000)]
RANKS = range(1, leaderboard.BOARD_SIZE + 1)


@pytest.fixture
def market(warehouse, setting, monkeypatch) -> Warehouse:
    """Seed a warehouse and default to one shuffle partition. Tuesday's gain increases with the stock code."""
    setting("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(leaderboard, "BARS_PER_TASK", BARS_PER_TASK, raising=False)
    seed(warehouse, STOCKS, [stock("1101")])
    seed(warehouse, BARS, [make_bar(code, MON, 100) for code in ("1101", *CODES)])
    seed(
        warehouse, BARS, [make_bar(code, TUE, 101 + i) for i, code in enumerate(CODES)]
    )
    return warehouse


def assert_leaderboard(market: Warehouse, codes_by_gain: list[str]) -> None:
    assert values(
        market.read(LEADERBOARD), "trade_date", "category", "board_rank", "stock_code"
    ) == [
        *((TUE, "gainer", rank, codes_by_gain[-rank]) for rank in RANKS),
        *((TUE, "loser", rank, codes_by_gain[rank - 1]) for rank in RANKS),
    ]


def max_rows_per_task(tasks: list[Task]) -> int:
    return max(task.rows_received for task in tasks)


def single_date_ranking_tasks(tasks: list[Task]) -> list[Task]:
    """Return tasks that shuffle only the gainer and loser lists, excluding those that merge and write the bars."""
    return [task for task in tasks if task.rows_shuffled == 2 * len(RANKS)]


def test_full_refresh_bounds_rows_per_task(spark, market, tmp_path):
    with recorded_tasks(spark, tmp_path) as tasks:
        derived.refresh_leaderboards(market)
    assert_leaderboard(market, CODES)
    assert max_rows_per_task(tasks) < 2 * BARS_PER_TASK


def test_repartitioning_by_stock_adds_no_extra_shuffle(market, capsys):
    leaderboard.leaderboard(market.read(BARS), market.read(STOCKS)).explain()
    ranking_plan = (
        capsys.readouterr().out.partition("50, Partial")[2].partition("FileScan")[0]
    )
    assert ranking_plan.count("Exchange ") == 1


def test_date_reload_bounds_rows_per_ranking_task(spark, market, tmp_path):
    seed(market, PAYLOADS, [quote_payload(1, TUE, quote_row("1101", "100.50"))])
    with recorded_tasks(spark, tmp_path) as tasks:
        daily.reload_date(market, TUE, RUN_TIME)
    assert_leaderboard(market, ["1101", *CODES])
    # Each bar on the reloaded date also needs the bar with its previous close.
    assert max_rows_per_task(single_date_ranking_tasks(tasks)) < 3 * BARS_PER_TASK


def test_stream_bounds_rows_per_ranking_task_in_first_and_later_batches(
    spark, market, tmp_path
):
    for batch, (close, codes_by_gain) in enumerate(
        [("100.50", ["1101", *CODES]), ("30000", [*CODES, "1101"])]
    ):
        seed(market, PAYLOADS, [quote_payload(batch, TUE, quote_row("1101", close))])
        with recorded_tasks(spark, tmp_path) as tasks:
            start_stream("leaderboard", market).awaitTermination()
        assert_leaderboard(market, codes_by_gain)
        assert max_rows_per_task(single_date_ranking_tasks(tasks)) < 3 * BARS_PER_TASK


def test_late_quote_merge_bounds_rows_per_task(
    spark, market, setting, monkeypatch, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(steps, "STORED_ROWS_PER_TASK", BARS_PER_TASK, raising=False)
    seed(market, PAYLOADS, [quote_payload(1, TUE, quote_row("1101", "100.50"))])
    with recorded_tasks(spark, tmp_path) as tasks:
        start_stream("leaderboard", market).awaitTermination()
    assert_leaderboard(market, ["1101", *CODES])
    assert market.read(BARS).count() == 2 * (len(CODES) + 1)
    bar_shuffle_tasks = [task for task in tasks if task.rows_shuffled > 2 * len(RANKS)]
    assert 0 < max_rows_per_task(bar_shuffle_tasks) < 2 * BARS_PER_TASK
