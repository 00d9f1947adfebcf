"""Five-minute OHLCV bars, built from trades as partial aggregates that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.operators.trades import IS_EXECUTED, with_trade_date
from candlemill.sources.tables import MINUTE_BAR_PARTS, PRICES, STOCK_DAY

BAR_LENGTH = "5 minutes"


def trades_to_bars(trades: DataFrame) -> DataFrame:
    """Convert each executed trade to a partial bar for its five-minute window, as input to :func:`combine_bars`."""
    return (
        with_trade_date(trades.filter(IS_EXECUTED))
        .selectExpr("*", f"window(traded_at, '{BAR_LENGTH}').start AS window_start")
        .selectExpr(
            *STOCK_DAY,
            "window_start",
            *(f"price AS {name}" for name in PRICES),
            "CAST(quantity AS bigint) AS volume",
            "1L AS trades",
            "traded_at AS opened_at",
            "trade_id AS open_trade_id",
            "traded_at AS closed_at",
            "trade_id AS close_trade_id",
        )
    )


def combine_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars per stock and window. Bars track their first and last trade, so merge order is irrelevant."""
    return (
        bars.groupBy(*STOCK_DAY, "window_start")
        .agg(
            *exprs(
                "min(struct(opened_at, open_trade_id, open_price)) AS opening",
                "max(struct(closed_at, close_trade_id, close_price)) AS closing",
                "max(high_price) AS high_price",
                "min(low_price) AS low_price",
                "sum(volume) AS volume",
                "sum(trades) AS trades",
            )
        )
        .selectExpr("*", "opening.*", "closing.*")
        .selectExpr(*MINUTE_BAR_PARTS.columns)
    )
