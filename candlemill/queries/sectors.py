"""Sector bars and the mapping of industries to sectors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import sectors
from candlemill.plans import daily, derived
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import RUN_TIME, read, create_scratch_warehouse
from candlemill.queries.duckdb_feeds import FEEDS, upsert_bars_sql
from candlemill.sources.tables import BARS, SECTOR_BARS, SECTORS, STOCKS


def sector_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each sector's volume-weighted daily bars, with the change from the previous calendar day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    derived.refresh_sector_bars(warehouse)
    return warehouse.read(SECTOR_BARS)


SECTOR_BARS_DAILY_SQL = f"WITH {parts.SECTOR_BARS} SELECT * FROM sector_bars"


def sector_bars_rerun(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the sector bars after loading late-arriving and corrected quotes and recomputing the affected dates."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    derived.refresh_sector_bars(warehouse)
    daily.rerun_sector_bars(warehouse, run_time)
    return warehouse.read(SECTOR_BARS)


SECTOR_BARS_RERUN_SQL = f"""
    WITH {FEEDS}, {parts.SECTOR_BARS},
    bars AS ({upsert_bars_sql()}),
    new_sums AS ({parts.weighted_bars_sql("bars", parts.SECTOR_MEMBERS)}),
    redone AS (SELECT * FROM ({parts.calendar_change_sql("new_sums")}) SEMI JOIN last_quotes USING (trade_date))
    SELECT * FROM sector_bars ANTI JOIN redone USING (sector_code, trade_date)
    UNION ALL
    SELECT new.* REPLACE (coalesce(old.amount, new.amount) AS amount, coalesce(old.trades, new.trades) AS trades)
    FROM redone new LEFT JOIN sector_bars old USING (sector_code, trade_date)"""


def sector_cleanup_rebuild(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild all sector bars after cleaning up deprecated industry labels and invalid sectors."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    derived.clean_and_rebuild_sectors(warehouse, run_time)
    return warehouse.read(SECTOR_BARS)


SECTOR_CLEANUP_REBUILD_SQL = f"""
    WITH members AS (
        SELECT stock_code, sector_code
        FROM stock_basic JOIN sectors ON sector_name = if(industry = '存託憑證', 'ETF', industry)
        WHERE industry <> '' AND sector_code NOT IN ('10', '17', '98')),
    sums AS ({parts.weighted_bars_sql("(FROM daily_kline WHERE close_price > 0)", "members")})
    SELECT sector_code, trade_date, {parts.BAR_VALUES}, {parts.percent("close_price", "base")} AS change_pct,
           amount, trades
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY sector_code ORDER BY trade_date) AS base FROM sums)"""


def industry_mapping_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each industry in use with its sector codes, flagging unmapped industries."""
    return sectors.build_industry_mapping(*read(spark, data_dir, STOCKS, SECTORS))


INDUSTRY_MAPPING_STATUS_SQL = """
    SELECT industry, stocks, count(sector_code) AS matching_sectors,
           string_agg(sector_code, ',' ORDER BY sector_code) AS sector_codes,
           count(nullif(sector_code, '')) > 0 AS is_mapped
    FROM (SELECT industry, count(*) AS stocks FROM stock_basic WHERE industry <> '' GROUP BY industry)
    LEFT JOIN sectors ON industry = sector_name
    GROUP BY industry, stocks"""


def industry_sector_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each industry in use to every sector code with a matching sector name."""
    return sectors.get_industry_sector_pairs(*read(spark, data_dir, STOCKS, SECTORS))


INDUSTRY_SECTOR_MAP_SQL = """
    SELECT industry, sector_code, count(*) AS stocks FROM stock_basic JOIN sectors ON industry = sector_name
    WHERE industry <> '' GROUP BY ALL"""


def sector_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by daily volume, including unmapped ones, as a read-only preview of the sector job."""
    return sectors.build_industry_volume_report(
        *read(spark, data_dir, BARS, STOCKS, SECTORS)
    )


SECTOR_VOLUME_REPORT_SQL = f"""
    SELECT trade_date, industry,
           coalesce((SELECT min(sector_code) FROM sectors WHERE sector_name = industry AND industry <> ''), '???')
               AS sector_code,
           {parts.ratio_sql("close_value", "shares * 100", 14, 4, half_even=True)} AS close_vwap, shares::BIGINT AS volume,
           stocks, row_number() OVER (PARTITION BY trade_date ORDER BY shares DESC, industry)::INT AS volume_rank
    FROM (SELECT trade_date, industry, sum({parts.cents_sql("close_price")} * volume) AS close_value,
                 sum(volume) AS shares, count(*) AS stocks
          FROM daily_kline JOIN stock_basic USING (stock_code)
          WHERE volume > 0 AND industry IS NOT NULL GROUP BY ALL)"""


def sector_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily stock counts and volume through all levels of the sector hierarchy."""
    return sectors.roll_up_sector_hierarchy(
        *read(spark, data_dir, BARS, STOCKS, SECTORS)
    )


SECTOR_TREE_ROLLUP_SQL = """
    WITH RECURSIVE family(head, member, member_name) AS (
        SELECT sector_code, sector_code, sector_name FROM sectors
        UNION
        SELECT head, sector_code, sector_name FROM family JOIN sectors ON parent_code = member),
    family_names AS (
        SELECT DISTINCT head, member_name, count(*) OVER (PARTITION BY head)::INT AS family_size FROM family)
    SELECT head AS sector_code, trade_date, family_size, count(*) AS stocks, sum(volume)::BIGINT AS volume
    FROM daily_kline JOIN stock_basic USING (stock_code) JOIN family_names ON member_name = industry
    WHERE volume > 0 AND industry <> ''
    GROUP BY head, trade_date, family_size"""
