"""Standard warehouse view definitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from candlemill.functions.sql import literal
from candlemill.operators.prices import get_latest_bars
from candlemill.sources.tables import BAR_VALUES, FLOW_VALUES, REVENUE_VALUES, STOCK_DAY

RECENT_DAYS = 30


def daily_with_basic(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Enrich daily bars with stock name, market and industry. These columns are null for unknown stocks."""
    return bars.join(stocks.drop("created_at"), "stock_code", "left").selectExpr(
        "stock_code",
        "stock_name",
        "market",
        "industry",
        "trade_date",
        *BAR_VALUES,
        "sector_code",
    )


def institutional_recent(
    flows: DataFrame, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return institutional flows from ``days`` calendar days before ``as_of`` onward, with no upper bound."""
    return flows.filter(f"trade_date >= {literal(as_of - timedelta(days))}").selectExpr(
        *STOCK_DAY, *FLOW_VALUES
    )


def monthly_revenue_combined(listed: DataFrame, otc: DataFrame) -> DataFrame:
    """Union listed and over-the-counter (OTC) revenue, tagged by ``source``. Comparison columns are null for OTC."""
    return listed.selectExpr(
        "stock_code", "year_month", *REVENUE_VALUES, "'TWSE' AS source"
    ).unionByName(
        otc.selectExpr("stock_code", "year_month", "revenue", "'TPEX' AS source"),
        allowMissingColumns=True,
    )


def quarterly_with_latest_price(quarters: DataFrame, bars: DataFrame) -> DataFrame:
    """Join quarterly results with each stock's latest available close, not its quarter-end close."""
    prices = get_latest_bars(bars).selectExpr(
        "stock_code", "close_price AS latest_price", "trade_date AS price_date"
    )
    return quarters.join(prices, "stock_code", "left").selectExpr(
        "stock_code",
        "stock_name",
        "fiscal_year",
        "fiscal_quarter",
        "revenue AS quarter_revenue",
        "aftertax_margin",
        "gross_margin",
        "latest_price",
        "price_date",
    )


def fetch_status(fetch_log: DataFrame) -> DataFrame:
    """Select the fetch log columns used to monitor loads."""
    return fetch_log.selectExpr(
        "stock_code",
        "start_date",
        "end_date",
        "status",
        "records_fetched",
        "created_at",
        "updated_at",
    )


def sector_daily(sector_bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Enrich sector bars with the sector name."""
    return sector_bars.join(sectors, "sector_code", "left").selectExpr(
        "sector_code", "sector_name", "trade_date", *BAR_VALUES, "amount", "change_pct"
    )


def client_stocks(stocks: DataFrame) -> DataFrame:
    """Return the stock list with the short column names used by client applications."""
    return stocks.selectExpr("stock_code AS symbol", "stock_name AS name", "created_at")


def client_prices(bars: DataFrame) -> DataFrame:
    """Return daily bars with the short column names used by client applications."""
    value_exprs = (f"{name} AS {name.removesuffix('_price')}" for name in BAR_VALUES)
    return bars.selectExpr("stock_code AS symbol", "trade_date AS date", *value_exprs)


def client_transactions(trades: DataFrame) -> DataFrame:
    """Return trades with the short column names used by client applications."""
    return trades.selectExpr(
        "trade_id AS id",
        "stock_code AS symbol",
        "traded_at AS date",
        "price",
        "quantity",
        "side AS type",
    )
