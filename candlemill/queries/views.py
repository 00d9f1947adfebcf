"""The standard views. Each query also registers its view in the session for use from Spark SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.sectors import build_sector_bars
from candlemill.plans.catalog import create_view
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import AS_OF, read, read_table, read_or_compute
from candlemill.sources.tables import BARS, SECTOR_BARS, SECTORS, STOCKS, Table


def _build_view(
    spark: SparkSession, data_dir: str, name: str, as_of: date = AS_OF
) -> DataFrame:
    def load_table(table: Table) -> DataFrame:
        if table is SECTOR_BARS:
            return read_or_compute(
                spark,
                data_dir,
                table,
                lambda: build_sector_bars(
                    *read(spark, data_dir, BARS, STOCKS, SECTORS)
                ),
            )
        return read_table(spark, data_dir, table)

    return create_view(name, load_table, as_of)


def daily_with_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``v_stock_daily_with_basic``: daily bars with each stock's name, market and industry."""
    return _build_view(spark, data_dir, "v_stock_daily_with_basic")


DAILY_WITH_BASIC_SQL = f"""
    SELECT stock_code, stock_name, market, industry, trade_date, {parts.BAR_VALUES}, sector_code
    FROM daily_kline LEFT JOIN stock_basic USING (stock_code)"""


def institutional_recent(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build ``v_institutional_summary``: institutional flows over the last 30 days."""
    return _build_view(spark, data_dir, "v_institutional_summary", as_of)


INSTITUTIONAL_RECENT_SQL = "SELECT * EXCLUDE (created_at) FROM institutional_investors WHERE trade_date >= '2026-03-15'"


def monthly_revenue_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``v_monthly_revenue_combined``: listed and over-the-counter monthly revenue, tagged by source."""
    return _build_view(spark, data_dir, "v_monthly_revenue_combined")


MONTHLY_REVENUE_COMBINED_SQL = f"""
    SELECT stock_code, year_month, {parts.REVENUE_VALUES}, 'TWSE' AS source FROM monthly_revenue
    UNION ALL BY NAME
    SELECT stock_code, year_month, revenue, 'TPEX' AS source FROM monthly_revenue_tpex"""


def quarterly_with_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``v_quarterly_profit_with_price``: quarterly results joined to each stock's latest close."""
    return _build_view(spark, data_dir, "v_quarterly_profit_with_price")


QUARTERLY_WITH_LATEST_PRICE_SQL = """
    SELECT stock_code, stock_name, fiscal_year, fiscal_quarter, revenue AS quarter_revenue, aftertax_margin,
           gross_margin, close_price AS latest_price, trade_date AS price_date
    FROM quarterly_profit
    LEFT JOIN (SELECT * FROM daily_kline QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_code))
    USING (stock_code)"""


def fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``v_fetch_status``: the fetch log, for monitoring loads."""
    return _build_view(spark, data_dir, "v_fetch_status")


FETCH_STATUS_SQL = """
    SELECT stock_code, start_date, end_date, status, records_fetched, created_at, updated_at FROM fetch_history"""


def sector_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``v_sector_daily``: sector bars with sector names, computed from daily bars if not already stored."""
    return _build_view(spark, data_dir, "v_sector_daily")


SECTOR_DAILY_SQL = f"""
    WITH {parts.SECTOR_BARS}
    SELECT sector_code, sector_name, trade_date, {parts.BAR_VALUES}, amount, change_pct
    FROM sector_bars LEFT JOIN sectors USING (sector_code)"""
