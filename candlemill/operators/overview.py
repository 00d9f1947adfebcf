"""Summaries that combine several tables. Each table is reduced to one row per stock before joining."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.operators.fundamentals import get_latest_quarter, get_latest_revenue
from candlemill.operators.prices import get_latest_bars
from candlemill.operators.ranking import top_per_group
from candlemill.operators.stocks import get_classified_stocks
from candlemill.operators.views import institutional_recent


def build_market_summary(
    stocks: DataFrame, trades: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return a single row with the stock count, transaction count and latest bar date."""
    return (
        stocks.selectExpr("1 AS stock")
        .unionByName(trades.selectExpr("1 AS trade"), allowMissingColumns=True)
        .unionByName(bars.selectExpr("trade_date"), allowMissingColumns=True)
        .agg(
            *exprs(
                "count(stock) AS total_stocks",
                "count(trade) AS total_transactions",
                "max(trade_date) AS latest_price_date",
            )
        )
    )


def stock_snapshot(
    stocks: DataFrame,
    *,
    bars: DataFrame,
    flows: DataFrame,
    revenue: DataFrame,
    quarters: DataFrame,
    trades: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each known stock's latest close, revenue growth and margin, recent foreign net buying and trade count."""
    snapshot = stocks.selectExpr("stock_code", "stock_name")
    for metrics in (
        get_latest_bars(bars),
        _sum_recent_net_flows(flows, as_of),
        get_latest_revenue(revenue),
        get_latest_quarter(quarters),
        trades.groupBy("stock_code").count(),
    ):
        snapshot = snapshot.join(metrics, "stock_code", "left")
    return snapshot.selectExpr(
        "stock_code",
        "stock_name",
        "trade_date AS price_date",
        "close_price",
        "foreign_net",
        "year_month",
        "revenue_yoy",
        "fiscal_year",
        "fiscal_quarter",
        "gross_margin",
        "coalesce(count, 0) AS trade_count",
    )


def growth_screen(
    stocks: DataFrame,
    *,
    flows: DataFrame,
    revenue: DataFrame,
    quarters: DataFrame,
    as_of: date,
    size: int = 5,
) -> DataFrame:
    """Return each industry's fastest-growing stocks with positive growth, margin and net institutional buying."""
    candidates = (
        get_classified_stocks(stocks)
        .join(get_latest_revenue(revenue), "stock_code")
        .join(get_latest_quarter(quarters), "stock_code")
        .join(_sum_recent_net_flows(flows, as_of), "stock_code")
        .filter("revenue_yoy > 0 AND operating_margin > 0 AND net_total > 0")
    )
    ranked = top_per_group(
        candidates, ["industry"], "revenue_yoy DESC, stock_code", size, "industry_rank"
    )
    return ranked.selectExpr(
        "industry",
        "industry_rank",
        "stock_code",
        "revenue_yoy",
        "operating_margin",
        "net_total",
    )


def _sum_recent_net_flows(flows: DataFrame, as_of: date) -> DataFrame:
    flows_by_stock = institutional_recent(flows, as_of).groupBy("stock_code")
    return flows_by_stock.agg(
        *exprs("sum(foreign_buy) AS foreign_net", "sum(total) AS net_total")
    )
