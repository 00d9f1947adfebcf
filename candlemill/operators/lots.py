"""FIFO lot matching of each stock's buys and sells.

The n-th share sold matches the n-th share bought. At the end of a day, the first ``min(bought, sold)`` shares on both
sides are therefore closed, and all results derive from their cumulative value on each side. This avoids materializing
matched pairs or sorting a stock's full history: trades are shuffled once, by stock, side and hour. Hourly aggregates
identify the hour containing each day's last closed share, and the daily row is then joined to that hour's trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.operators.merge import first_per_key
from candlemill.operators.trades import filter_buys_and_sells
from candlemill.session import materialize, repartition_by_key
from candlemill.sources.tables import STOCK_DAY

# Each task sorts its trades twice, to deduplicate and to order them, and needs about 250 bytes per trade.
TRADES_PER_TASK = 150_000

_SIDE_HOUR = ["stock_code", "is_buy", "hour"]
_BY_DAY = "OVER (PARTITION BY stock_code ORDER BY trade_date)"
_MONEY = "decimal(38,2)"


def realized_profit(trades: DataFrame) -> DataFrame:
    """Compute the closed quantity, realized profit and open position for each stock and day with a trade.

    Trades are deduplicated, keeping the lowest ID, and matched in order of time, then ID. Short sales are supported
    and give a negative open position. Trades with another side or without a positive quantity are ignored.
    """
    total = trades.count()
    valid_trades = filter_buys_and_sells(trades.filter("quantity > 0")).selectExpr(
        "*", "window(traded_at, '1 hour').start AS hour"
    )
    # The aggregation and the join can reuse one shuffle only if their inputs match, and the join drops null keys.
    keyed_trades = valid_trades.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _SIDE_HOUR)
    )
    deduped_trades = _deduplicate_trades(
        repartition_by_key(
            keyed_trades.repartition(*_SIDE_HOUR), _SIDE_HOUR, total, TRADES_PER_TASK
        )
    )
    matched = _with_closed_value(
        _aggregate_daily(deduped_trades, total), deduped_trades
    )
    unmatched = _aggregate_daily(
        _deduplicate_trades(valid_trades.filter("stock_code IS NULL")), total
    ).selectExpr("*", "0 AS closed_value")

    # Materialize so that reusing the result does not rescan the trades.
    daily_totals = materialize(matched.unionByName(unmatched))
    open_cost = "if(is_buy, paid - closed_value, closed_value - received)"
    # Cumulative realized profit is net cash flow plus the cost basis of the open position.
    return daily_totals.selectExpr(
        "*", f"{open_cost} AS open_cost", f"received - paid + {open_cost} AS earned"
    ).selectExpr(
        *STOCK_DAY,
        f"closed - lag(closed, 1, 0) {_BY_DAY} AS closed_quantity",
        f"CAST(earned - lag(earned, 1, 0) {_BY_DAY} AS {_MONEY}) AS realized_profit",
        "bought - sold AS open_quantity",
        f"CAST(open_cost AS {_MONEY}) AS open_cost",
    )


def _deduplicate_trades(trades: DataFrame) -> DataFrame:
    return first_per_key(
        trades, [*_SIDE_HOUR, "traded_at", "price", "quantity"], ["trade_id NULLS LAST"]
    )


def _aggregate_daily(trades: DataFrame, total: int) -> DataFrame:
    """Aggregate trades by hour, then to one row per stock and day. ``total`` is an upper bound on the trade count."""
    hours = trades.groupBy(*_SIDE_HOUR).agg(
        *exprs("sum(quantity) AS shares", "sum(price * quantity) AS value")
    )
    return _with_last_closing_hour(
        _with_running_totals(
            repartition_by_key(hours, ["stock_code"], total, TRADES_PER_TASK)
        )
    )


def _with_running_totals(hours: DataFrame) -> DataFrame:
    """Add running totals per stock. ``ends_day`` flags each day's last row, which holds the end-of-day totals."""
    amount_exprs = {
        "bought": "if(is_buy, shares, 0)",
        "sold": "if(is_buy, 0, shares)",
        "paid": "if(is_buy, value, 0)",
        "received": "if(is_buy, 0, value)",
    }
    window_spec = "PARTITION BY stock_code ORDER BY hour, is_buy"
    return hours.selectExpr(
        "*",
        *(
            f"sum({amount}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, amount in amount_exprs.items()
        ),
        f"CAST(lead(hour) OVER ({window_spec}) AS date) IS DISTINCT FROM CAST(hour AS date) AS ends_day",
    )


def _with_last_closing_hour(hours: DataFrame) -> DataFrame:
    """Return end-of-day totals with the ``hour`` of the open side's last closed share and that side's prior totals.

    In the result, ``is_buy`` identifies the side that still has open shares.
    """
    total_cols = (*STOCK_DAY, "bought", "sold", "paid", "received")
    # Emit a start-of-hour boundary for every row, plus an end-of-day boundary for each day's last row.
    boundaries = hours.selectExpr(
        "*",
        "CAST(hour AS date) AS trade_date",
        "if(is_buy, bought, sold) - shares AS shares_before",
        "if(is_buy, paid, received) - value AS value_before",
        "explode(if(ends_day, array(false, true), array(false))) AS is_day",
    ).selectExpr(
        *total_cols,
        "is_day",
        "if(is_day, bought >= sold, is_buy) AS is_buy",
        "if(is_day, least(bought, sold), shares_before) AS closed",
        "if(is_day, NULL, struct(hour, shares_before, value_before)) AS start",
    )
    # When share counts tie, the end-of-day row sorts before the start-of-hour row, so it matches the preceding hour.
    window_spec = "PARTITION BY stock_code, is_buy ORDER BY closed, is_day DESC ROWS UNBOUNDED PRECEDING"
    return (
        boundaries.selectExpr(
            "*", f"last(start) IGNORE NULLS OVER ({window_spec}) AS last_start"
        )
        .filter("is_day")
        .selectExpr(*total_cols, "closed", "is_buy", "last_start.*")
    )


def _with_closed_value(days: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``closed_value``, the traded value of the closed shares on the side that still has open shares."""
    over_clause = (
        f"OVER (PARTITION BY {', '.join(_SIDE_HOUR)} ORDER BY traded_at, trade_id)"
    )
    lots = trades.selectExpr(
        *_SIDE_HOUR,
        "price",
        "quantity",
        f"sum(quantity) {over_clause} AS shares_through",
        f"sum(price * quantity) {over_clause} AS value_through",
    ).withColumnsRenamed({name: f"lot_{name}" for name in _SIDE_HOUR})
    open_shares = "shares_before + shares_through - closed"
    same_hour = " AND ".join(f"{name} = lot_{name}" for name in _SIDE_HOUR)
    join_condition = exprs(
        f"{same_hour} AND {open_shares} >= 0 AND {open_shares} < quantity"
    )
    closed_value = (
        f"coalesce(value_before + value_through - ({open_shares}) * price, 0)"
    )
    return days.join(lots, join_condition, "left").selectExpr(
        *days.columns, f"{closed_value} AS closed_value"
    )
