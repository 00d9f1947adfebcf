"""Batch jobs for the tables derived from daily bars: leaderboards and sector bars."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from candlemill.functions.sql import is_in, literal
from candlemill.operators import sectors
from candlemill.operators.leaderboard import leaderboard
from candlemill.operators.merge import replace_slice, upsert
from candlemill.operators.prices import get_latest_bars, filter_priced_bars
from candlemill.operators.stocks import relabel_industries
from candlemill.operators.trading_days import resolve_trade_dates
from candlemill.session import run_concurrently
from candlemill.sources.tables import (
    BAR_VALUES,
    BARS,
    INDUSTRIES,
    LEADERBOARD,
    PRIOR_CLOSES,
    SECTOR_BARS,
    SECTORS,
    STOCKS,
    UNMAPPED_INDUSTRIES,
)
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Depositary receipts are now classified as exchange-traded funds.
RETIRED_INDUSTRY_LABELS = {"存託憑證": "ETF"}
# Sector codes that contain no real stocks.
JUNK_SECTOR_CODES = ("10", "17", "98")
# Sector bar columns updated on a rerun. Amount and trades keep their originally inserted values.
SECTOR_BAR_UPDATES = (*BAR_VALUES, "change_pct")


def snapshot_closes_before(warehouse: Warehouse, day: date) -> None:
    """Snapshot each stock's latest priced bar before ``day``, regardless of age, unless a valid snapshot exists.

    Each snapshot is named with a fingerprint of its source bars and stays valid until those bars are replaced. New
    snapshots are built incrementally from the latest valid one, so only the first scans the full history.
    """
    with warehouse.locked(PRIOR_CLOSES):
        # Take the fingerprint before reading, so any later change to the bars invalidates the snapshot.
        fingerprint = warehouse.state_before(BARS, day)
        snapshot_fingerprints = warehouse.period_names(PRIOR_CLOSES)
        snapshot_dates = sorted(
            (d for d in snapshot_fingerprints if d <= day), reverse=True
        )
        base_date = next(
            (
                d
                for d in snapshot_dates
                if snapshot_fingerprints[d] == warehouse.state_before(BARS, d)
            ),
            None,
        )
        if base_date != day:
            bars = (
                _read_closes_and_bars(warehouse, base_date)
                if base_date
                else warehouse.read(BARS)
            )
            closes = get_latest_bars(
                filter_priced_bars(bars).filter(f"trade_date < {literal(day)}")
            )
            snapshot = closes.selectExpr("*", f"{literal(day)} AS before_date")
            warehouse.replace_periods(PRIOR_CLOSES, [day], snapshot, fingerprint)


def read_bars_since(warehouse: Warehouse, day: date) -> DataFrame:
    """Read bars from ``day`` onward, plus each stock's previous priced bar for computing price changes."""
    snapshot_closes_before(warehouse, day)
    return _read_closes_and_bars(warehouse, day)


def refresh_leaderboards(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> None:
    """Recompute and overwrite leaderboards for the given dates (default: all), clearing any that are now empty."""
    with warehouse.locked(LEADERBOARD):
        stocks = warehouse.read(STOCKS)
        if dates is None:
            warehouse.overwrite(LEADERBOARD, leaderboard(warehouse.read(BARS), stocks))
        elif dates:
            rankings = leaderboard(
                read_bars_since(warehouse, min(dates)), stocks, dates
            )
            months = {day.replace(day=1) for day in dates}
            existing = warehouse.read_periods(LEADERBOARD, months)
            warehouse.replace_periods(
                LEADERBOARD,
                months,
                replace_slice(existing, rankings, is_in("trade_date", dates)),
            )


def refresh_leaderboard_for(warehouse: Warehouse, day: date) -> date:
    """Refresh leaderboards for ``day``, or the previous trading day if it has no bars. Return the date used."""
    resolved_date = (
        resolve_trade_dates(warehouse.read(BARS), day, day).first().resolved_date
    )
    refresh_leaderboards(warehouse, [resolved_date])
    return resolved_date


def refresh_sector_bars(
    warehouse: Warehouse,
    dates: Collection[date] | None = None,
    update_columns: Collection[str] = SECTOR_BAR_UPDATES,
) -> DataFrame:
    """Upsert sector bars for the given dates (default: all). Dates without bars add no rows.

    Industries that match no sector are excluded. They are stored separately with their stock counts and returned.
    """
    stocks = warehouse.read(STOCKS)
    sectors_df = warehouse.read(SECTORS)

    def write_sector_bars() -> None:
        with warehouse.locked(SECTOR_BARS):
            if dates is None:
                existing = (
                    warehouse.read(SECTOR_BARS) if warehouse.has(SECTOR_BARS) else None
                )
                warehouse.overwrite(
                    SECTOR_BARS,
                    merge_sector_bars(warehouse.read(BARS), existing, "true"),
                )
                return
            # The daily change depends on the previous day, whose sector bars may not be stored yet.
            input_dates = {*dates, *(day - timedelta(1) for day in dates)}
            years = {day.year for day in input_dates}
            existing = (
                warehouse.read_periods(SECTOR_BARS, years)
                if warehouse.has(SECTOR_BARS)
                else None
            )
            merged = merge_sector_bars(
                warehouse.read_periods(BARS, input_dates),
                existing,
                is_in("trade_date", dates),
            )
            warehouse.replace_periods(SECTOR_BARS, years, merged)

    def merge_sector_bars(
        bars: DataFrame, existing: DataFrame | None, predicate: str
    ) -> DataFrame:
        updates = sectors.build_sector_bars(bars, stocks, sectors_df, existing).filter(
            predicate
        )
        return (
            updates
            if existing is None
            else upsert(existing, updates, SECTOR_BARS.key, update_columns)
        )

    def write_unmapped_industries() -> int:
        mapping = sectors.build_industry_mapping(stocks, sectors_df)
        warehouse.overwrite(UNMAPPED_INDUSTRIES, mapping.filter("matching_sectors = 0"))
        return warehouse.read(UNMAPPED_INDUSTRIES).count()

    _, unmapped_count = run_concurrently(
        warehouse.spark, write_sector_bars, write_unmapped_industries
    )
    log.info(
        "sector bars refreshed; %d industries match no sector, see %s",
        unmapped_count,
        UNMAPPED_INDUSTRIES.name,
    )
    return warehouse.read(UNMAPPED_INDUSTRIES)


def clean_and_rebuild_sectors(
    warehouse: Warehouse,
    run_time: datetime,
    labels: Mapping[str, str] = RETIRED_INDUSTRY_LABELS,
    junk_codes: Collection[str] = JUNK_SECTOR_CODES,
) -> None:
    """Relabel industries, drop invalid sectors, refresh the industry table and rebuild all sector bars.

    Each table is fully overwritten. The result is the same no matter which tables an interrupted run already wrote.
    """
    with warehouse.locked(STOCKS, SECTORS, INDUSTRIES, SECTOR_BARS):
        stocks = relabel_industries(warehouse.read(STOCKS), labels)
        valid_sectors = sectors.exclude_sectors(warehouse.read(SECTORS), junk_codes)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.overwrite(STOCKS, stocks),
            lambda: warehouse.overwrite(SECTORS, valid_sectors),
            lambda: warehouse.overwrite(
                INDUSTRIES, sectors.build_industry_dimension(valid_sectors, run_time)
            ),
            lambda: warehouse.overwrite(
                SECTOR_BARS,
                sectors.build_sector_history(
                    warehouse.read(BARS), stocks, valid_sectors
                ),
            ),
        )


def _read_closes_and_bars(warehouse: Warehouse, day: date) -> DataFrame:
    closes = BARS.conform(warehouse.read_periods(PRIOR_CLOSES, [day]))
    return closes.unionByName(warehouse.read_since(BARS, day))
