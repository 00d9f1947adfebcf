"""End-of-day mark-to-market valuation of each stock's position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs, literal
from candlemill.operators.prices import BY_STOCK, get_current_and_previous_closes
from candlemill.operators.trades import filter_buys_and_sells, with_trade_date
from candlemill.operators.trading_days import (
    create_dates_df,
    collect_trade_dates,
    build_trading_calendar,
)
from candlemill.sources.tables import STOCK_DAY

_MONEY_TYPE = "decimal(38,2)"


def compute_daily_valuation(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each stock's net quantity, net cash, market value and profit per trading day since its first trade.

    A trading day is any date with a bar, buy or sell. Positions are marked at the stock's latest positive close,
    regardless of age. If there is none, value and profit are null unless the position is flat. Duplicate trades are
    counted once. No rounding is applied.

    Trades are aggregated by day before repartitioning by stock, and only each stock's last close before the first
    trade is shuffled. Window partition size is therefore bounded by the number of days, not the number of trades.
    """
    valid_trades = with_trade_date(filter_buys_and_sells(trades).filter("quantity > 0"))
    trade_dates = collect_trade_dates(valid_trades)
    bars_since_first_trade = bars.filter(
        f"trade_date >= {literal(min(trade_dates, default=None))}"
    )
    valuation_dates = sorted(
        {*trade_dates, *collect_trade_dates(bars_since_first_trade)}
    )
    calendar = F.broadcast(
        build_trading_calendar(
            create_dates_df(trades.sparkSession, valuation_dates, "trade_date")
        )
    )

    events = _aggregate_position_changes(valid_trades).unionByName(
        get_current_and_previous_closes(bars, valuation_dates).drop("volume"),
        allowMissingColumns=True,
    )
    valuations = _mark_to_market(
        events.join(calendar.select("trade_date", "day_no"), "trade_date", "left"),
        len(valuation_dates),
    )
    # A valuation only changes on a trade or a close, so forward-fill each row until the next one.
    forward_filled = valuations.selectExpr(
        "*", "explode(sequence(day_no, next_day_no - 1)) AS value_day_no"
    )
    date_lookup = calendar.selectExpr(
        "day_no AS value_day_no", "trade_date AS value_date"
    )
    day_profit = (
        "total_profit - if(value_day_no = day_no, earlier_profit, total_profit)"
    )
    return forward_filled.join(date_lookup, "value_day_no").selectExpr(
        *(
            "stock_code",
            "value_date",
            "net_quantity",
            "net_cash",
            "mark_price",
            "mark_date",
        ),
        *(
            "market_value",
            "total_profit",
            f"CAST({day_profit} AS {_MONEY_TYPE}) AS day_profit",
        ),
    )


def _aggregate_position_changes(trades: DataFrame) -> DataFrame:
    """Deduplicate trades and sum the net change in ``shares`` and ``cash`` per stock and day."""
    signed_quantity = "if(is_buy, 1L, -1L) * quantity"
    deduped_trades = trades.select(
        *STOCK_DAY, "traded_at", "price", "quantity", "is_buy"
    ).distinct()
    return deduped_trades.groupBy(*STOCK_DAY).agg(
        *exprs(
            f"sum({signed_quantity}) AS shares",
            f"sum(-price * ({signed_quantity})) AS cash",
        )
    )


def _mark_to_market(events: DataFrame, last_day_no: int) -> DataFrame:
    """Value each stock's position on every day with a trade or a close, starting from its first trade."""
    running_window = f"OVER ({BY_STOCK} ROWS UNBOUNDED PRECEDING)"
    return (
        events.repartition("stock_code")
        .groupBy(*STOCK_DAY, "day_no")
        .agg(
            *exprs(
                *(
                    f"max({name}) AS {name}"
                    for name in ("shares", "cash", "close_price")
                )
            )
        )
        .selectExpr(
            *STOCK_DAY,
            "day_no",
            f"lead(day_no, 1, {last_day_no + 1}) OVER ({BY_STOCK}) AS next_day_no",
            f"sum(shares) {running_window} AS net_quantity",
            f"CAST(sum(cash) {running_window} AS {_MONEY_TYPE}) AS net_cash",
            f"last(close_price, true) {running_window} AS mark_price",
            f"max(if(close_price IS NULL, NULL, trade_date)) {running_window} AS mark_date",
        )
        .filter("net_quantity IS NOT NULL")
        .selectExpr(
            "*",
            f"CAST(if(net_quantity = 0, 0, net_quantity * mark_price) AS {_MONEY_TYPE}) AS market_value",
        )
        .selectExpr(
            "*", f"CAST(net_cash + market_value AS {_MONEY_TYPE}) AS total_profit"
        )
        .selectExpr("*", f"lag(total_profit, 1, 0) OVER ({BY_STOCK}) AS earlier_profit")
    )
