"""Edge cases and shuffle costs of FIFO lot matching. All trades are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

import pytest

from candlemill.operators import lots
from candlemill.sources.tables import TRADES
from tests.event_log import recorded_tasks
from tests.support import FRI, MON, THU, seed


def make_trade(
    trade_id: int | None,
    code: str | None,
    day: date,
    hour: float,
    side: str,
    quantity: int,
    price: float | None,
):
    traded_at = datetime.combine(day, time()) + timedelta(hours=hour)
    return {
        "trade_id": trade_id,
        "stock_code": code,
        "traded_at": traded_at,
        "side": side,
        "quantity": quantity,
        "price": price,
    }


@pytest.mark.parametrize("per_task", [1000, 10**6], ids=["many tasks", "few trades"])
def test_trades_are_shuffled_once_without_skew(
    spark, warehouse, tmp_path, setting, monkeypatch, per_task
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(lots, "TRADES_PER_TASK", per_task)
    rng = random.Random(1)
    days = [MON + timedelta(offset) for offset in range(10)]
    sides = ("buy", "sell")
    rows = [
        make_trade(
            trade_id,
            rng.choice("aaab"),
            rng.choice(days),
            rng.uniform(9, 14),
            rng.choice(sides),
            5,
            10,
        )
        for trade_id in range(20_000)
    ]
    seed(warehouse, TRADES, rows)
    with recorded_tasks(spark, tmp_path) as tasks:
        assert len(lots.realized_profit(warehouse.read(TRADES)).collect()) == 2 * len(
            days
        )
    assert sum(task.rows_shuffled for task in tasks) < 1.1 * len(rows)
    assert max(task.rows_received for task in tasks) < min(
        3 * per_task, 0.3 * len(rows)
    )


def test_daily_matching_can_end_at_or_within_an_hourly_bucket(query):
    rows = [
        *(
            make_trade(i, "a", THU, hour, "buy", 10, i)
            for i, hour in ((1, 0), (2, 0.99), (3, 1), (4, 23.99))
        ),
        make_trade(5, "a", FRI, 0, "sell", 20, 5),
        make_trade(6, "a", MON, 9, "sell", 4, 5),
    ]
    assert query("realized_profit", {TRADES: rows}) == [
        ("a", THU, 0, 0, 40, 100),
        ("a", FRI, 20, 70, 20, 70),
        ("a", MON, 4, 8, 16, 58),
    ]


def test_trades_with_nulls_or_duplicate_ids(query):
    def make_round_trip(code: str | None, *buys: tuple) -> list[dict]:
        buy_trades = [
            make_trade(trade_id, code, THU, 9, "buy", 10, price)
            for trade_id, price in buys
        ]
        return [*buy_trades, make_trade(9, code, FRI, 9, "sell", 10, 5)]

    rows = [
        *make_round_trip(None, (1, 2), (2, 2)),
        *make_round_trip("no id", (None, 2), (3, 2), (2, 1)),
        *make_round_trip("no price", (1, 2), (2, None)),
        *make_round_trip("same id", (1, 2), (1, 2)),
        make_trade(1, "no time", THU, 9, "buy", 10, 1) | {"traded_at": None},
    ]
    assert query("realized_profit", {TRADES: rows}) == [
        (None, THU, 0, 0, 10, 20),
        (None, FRI, 10, 50, 0, 20),
        ("no id", THU, 0, 0, 20, 30),
        ("no id", FRI, 10, 40, 10, 20),
        ("no price", THU, 0, 0, 20, 20),
        ("no price", FRI, 10, 30, 10, 0),
        ("same id", THU, 0, 0, 10, 20),
        ("same id", FRI, 10, 30, 0, 0),
    ]


def test_empty_input_returns_no_rows(query):
    assert query("realized_profit", {TRADES: []}) == []
