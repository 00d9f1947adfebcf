"""Institutional buying and selling by industry and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.operators.prices import BY_STOCK, filter_priced_bars
from candlemill.operators.stocks import with_industry
from candlemill.operators.trading_days import with_trading_day
from candlemill.sources.tables import FLOW_VALUES, STOCK_DAY


def with_flows(bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Add the flow columns for each bar's stock and date, or nulls if there is no match.

    Intended for callers that then apply windows partitioned by stock. Each flow sorts immediately before its bar,
    so ``lag`` replaces a join and shares the shuffle that those windows need.
    """
    window = f"OVER ({BY_STOCK}, is_bar NULLS FIRST)"
    is_same_day = f"lag(trade_date) {window} = trade_date"
    flow_exprs = (
        f"if({is_same_day}, lag({name}) {window}, NULL) AS {name}"
        for name in FLOW_VALUES
    )
    return (
        bars.selectExpr("*", "true AS is_bar")
        .unionByName(
            flows.selectExpr(*STOCK_DAY, *FLOW_VALUES), allowMissingColumns=True
        )
        .selectExpr(*bars.columns, "is_bar", *flow_exprs)
        .filter("is_bar")
        .drop("is_bar")
    )


def aggregate_industry_flows(
    flows: DataFrame, bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Compute net shares by investor group, net value at the close and its running total, per industry and day."""
    priced_flows = flows.join(
        filter_priced_bars(bars).selectExpr(*STOCK_DAY, "close_price"),
        list(STOCK_DAY),
        "left",
    )
    return (
        with_industry(priced_flows, stocks)
        .groupBy("industry", "trade_date")
        .agg(
            *exprs(
                "count(*) AS stocks",
                *(
                    f"coalesce(sum({group}_buy), 0) AS {group}_net"
                    for group in ("foreign", "trust", "dealer")
                ),
                "coalesce(sum(total * close_price), 0) AS net_value",
            )
        )
        .selectExpr(
            "*",
            "sum(net_value) OVER (PARTITION BY industry ORDER BY trade_date) AS running_value",
        )
    )


def find_foreign_streaks(flows: DataFrame, min_days: int = 5) -> DataFrame:
    """Find each stock's streaks of foreign net buying or net selling over at least ``min_days`` consecutive flow days.

    A flow day is a date on which any stock has a flow record. A streak ``is_open`` if it includes the latest flow day.
    """
    nonzero_flows = flows.filter("foreign_buy <> 0").selectExpr(
        *STOCK_DAY, "foreign_buy", "foreign_buy > 0 AS is_buy"
    )
    return (
        with_trading_day(nonzero_flows, flows)
        .selectExpr(
            "*",
            "day_no - row_number() OVER (PARTITION BY stock_code, is_buy ORDER BY day_no) AS run",
        )
        .groupBy("stock_code", "is_buy", "run")
        .agg(
            *exprs(
                "min(trade_date) AS start_date",
                "max(trade_date) AS end_date",
                "if(is_buy, 'buy', 'sell') AS direction",
                "CAST(count(*) AS int) AS streak_days",
                "sum(foreign_buy) AS net_shares",
                "bool_or(next_day IS NULL) AS is_open",
            )
        )
        .filter(f"streak_days >= {min_days}")
        .drop("is_buy", "run")
    )
