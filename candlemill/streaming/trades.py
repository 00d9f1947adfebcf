"""Streaming jobs over trades. Results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.sql import exprs
from candlemill.operators.minute_bars import combine_bars, trades_to_bars
from candlemill.operators.trades import (
    filter_buys_and_sells,
    find_limit_breach_days,
    price_alerts,
    with_trade_date,
)
from candlemill.operators.trading_days import collect_trade_dates
from candlemill.plans.derived import read_bars_since
from candlemill.session import cached
from candlemill.sources.tables import (
    DISTINCT_TRADES,
    MINUTE_BAR_PARTS,
    POSITIONS,
    PRICE_ALERTS,
)
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import (
    MicroBatch,
    deduplicate_across_batches,
    minute_of_day,
    start_foreach_batch,
)


def start_minute_bars(
    trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that builds five-minute bars. Read them through the ``minute_bars`` view or with ``combine_bars``.

    Each batch only appends partial aggregates, so existing data is never read or rewritten, even for late trades
    or high-volume days.
    """

    def process_batch(batch: MicroBatch) -> None:
        warehouse.append(
            MINUTE_BAR_PARTS, combine_bars(trades_to_bars(batch.rows)), batch.name
        )

    stream = trades.drop("side", "created_at")
    return start_foreach_batch(
        stream,
        warehouse,
        "minute_bars",
        process_batch,
        every,
        builds=[MINUTE_BAR_PARTS],
    )


def update_positions(positions: DataFrame, trades: DataFrame) -> DataFrame:
    """Apply deduplicated buys and sells to each stock's position. A buy adds shares and subtracts cash."""
    signed_quantity = "if(is_buy, 1L, -1L) * quantity"
    deltas = trades.selectExpr(
        "stock_code",
        "1L AS trades",
        f"{signed_quantity} AS net_quantity",
        f"-price * ({signed_quantity}) AS net_cash",
        "traded_at AS last_traded_at",
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("trades", "net_quantity", "net_cash")
    )
    by_stock = positions.unionByName(deltas).groupBy("stock_code")
    return by_stock.agg(*exprs(*sum_exprs, "max(last_traded_at) AS last_traded_at"))


def start_net_positions(
    trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each stock's net quantity and cash, deduplicating trades across batches."""

    def process_batch(batch: MicroBatch) -> None:
        incoming = (
            with_trade_date(filter_buys_and_sells(batch.rows))
            .selectExpr("*", minute_of_day("traded_at"))
            .drop("side")
        )
        new_trades = deduplicate_across_batches(
            warehouse, DISTINCT_TRADES, incoming, batch
        )
        warehouse.overwrite(
            POSITIONS,
            update_positions(warehouse.read(POSITIONS), new_trades),
            batch.name,
        )

    stream = trades.drop("trade_id", "created_at")
    return start_foreach_batch(
        stream,
        warehouse,
        POSITIONS.name,
        process_batch,
        every,
        builds=[DISTINCT_TRADES, POSITIONS],
    )


def start_price_alerts(
    trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends an alert for each trade priced more than 10% away from the previous close."""

    def process_batch(batch: MicroBatch) -> None:
        if dates := collect_trade_dates(with_trade_date(batch.rows)):
            # Caching gives Spark size statistics, so it can broadcast a small result and avoid shuffling the trades.
            with cached(
                find_limit_breach_days(batch.rows, read_bars_since(warehouse, dates[0]))
            ) as breach_days:
                if breach_days.count():
                    warehouse.append(
                        PRICE_ALERTS, price_alerts(batch.rows, breach_days), batch.name
                    )

    stream = trades.drop("quantity", "side", "created_at")
    return start_foreach_batch(
        stream,
        warehouse,
        PRICE_ALERTS.name,
        process_batch,
        every,
        builds=[PRICE_ALERTS],
    )
