"""Volume-weighted sector bars and the underlying industry-to-sector mapping.

A stock belongs to the sector whose name equals its industry. All metrics are built from sums, so map-side partial
aggregation reduces bars to one row per industry and day before the shuffle by industry, which avoids skew.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import rounded_ratio
from candlemill.functions.sql import exprs, is_in, literal
from candlemill.operators.graph import ancestors
from candlemill.operators.prices import filter_priced_bars
from candlemill.operators.stocks import get_classified_stocks, count_stocks_by_industry
from candlemill.sources.tables import AMOUNT, PRICES, SECTOR_BARS

UNMAPPED_CODE = "???"

_BY_SECTOR = "OVER (PARTITION BY sector_code ORDER BY trade_date)"


def build_sector_lookup(sectors: DataFrame) -> DataFrame:
    """Map each non-empty sector name, aliased as ``industry``, to its lowest sector code."""
    grouped = sectors.filter("sector_name <> ''").groupBy(
        F.expr("sector_name AS industry")
    )
    return grouped.agg(F.expr("min(sector_code) AS sector_code"))


def get_industry_sector_pairs(stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Pair each industry in use, and its stock count, with every sector of the same name."""
    sector_codes = sectors.selectExpr("sector_name AS industry", "sector_code")
    return (
        count_stocks_by_industry(stocks)
        .join(sector_codes, "industry")
        .selectExpr("industry", "sector_code", "stocks")
    )


def build_industry_mapping(stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each industry in use with its stock count, sector codes and an ``is_mapped`` flag."""
    sector_matches = sectors.groupBy(F.expr("sector_name AS industry")).agg(
        *exprs(
            "count(*) AS matches",
            "array_join(sort_array(collect_list(sector_code)), ',') AS sector_codes",
            "bool_or(sector_code <> '') AS has_code",
        )
    )
    return (
        count_stocks_by_industry(stocks)
        .join(sector_matches, "industry", "left")
        .selectExpr(
            "industry",
            "stocks",
            "coalesce(matches, 0) AS matching_sectors",
            "sector_codes",
            "has_code IS TRUE AS is_mapped",
        )
    )


def build_sector_bars(
    bars: DataFrame,
    stocks: DataFrame,
    sectors: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build the daily job's sector bars for every date in ``bars``.

    Each price is the volume-weighted mean over bars with positive volume, so high and low are means, not extremes.
    ``change_pct`` compares the unrounded close with the rounded close of the previous *calendar* day, and is
    therefore null after a weekend. The previous close comes from this batch if it covers that day, otherwise from
    ``stored``.
    """
    closes = _build_volume_weighted_bars(
        bars, stocks, build_sector_lookup(sectors)
    ).selectExpr("*", "close_price AS known_close")
    if stored is not None:
        stored_closes = stored.selectExpr(
            *SECTOR_BARS.key, "close_price AS stored_close"
        )
        closes = closes.join(stored_closes, list(SECTOR_BARS.key), "full").withColumn(
            "known_close", F.expr("if(volume IS NULL, stored_close, close_price)")
        )
    previous_close = f"if(lag(trade_date) {_BY_SECTOR} = date_sub(trade_date, 1), lag(known_close) {_BY_SECTOR}, NULL)"
    change_pct = rounded_ratio(
        "(close_price_value - base * volume) * 100", "base * volume", 18
    )
    return (
        closes.selectExpr("*", f"{previous_close} AS base")
        .filter("volume IS NOT NULL")
        .selectExpr("*", f"{change_pct} AS change_pct")
        .selectExpr(*SECTOR_BARS.columns)
    )


def build_sector_history(
    bars: DataFrame, stocks: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Build sector bars for a full refresh of the table.

    Unlike :func:`build_sector_bars`, this uses only bars with a positive close, includes a stock in every sector
    matching its industry, and computes ``change_pct`` from rounded closes against the sector's previous row,
    regardless of its age.
    """
    return (
        _build_volume_weighted_bars(
            filter_priced_bars(bars),
            stocks,
            sectors.selectExpr("sector_name AS industry", "sector_code"),
        )
        .selectExpr("*", f"lag(close_price) {_BY_SECTOR} AS base")
        .selectExpr(
            "*",
            f"{rounded_ratio('(close_price - base) * 100', 'base', 18)} AS change_pct",
        )
        .selectExpr(*SECTOR_BARS.columns)
    )


def build_industry_volume_report(
    bars: DataFrame, stocks: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Rank industries by daily volume, with their volume-weighted close. Includes unmapped and empty industry names."""
    return (
        _aggregate_traded_values(bars, stocks.filter("industry IS NOT NULL"))
        .join(build_sector_lookup(sectors), "industry", "left")
        .selectExpr(
            "trade_date",
            "industry",
            f"coalesce(sector_code, {literal(UNMAPPED_CODE)}) AS sector_code",
            f"{rounded_ratio('close_price_value', 'volume', 14, 4, half_even=True)} AS close_vwap",
            "volume",
            "stocks",
            "row_number() OVER (PARTITION BY trade_date ORDER BY volume DESC, industry) AS volume_rank",
        )
    )


def roll_up_sector_hierarchy(
    bars: DataFrame, stocks: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Sum the daily traded stock count and volume over each sector and all its descendants.

    Bars are pre-aggregated by industry, so only the aggregates fan out to ancestor sectors.
    """
    ancestor_pairs = ancestors(
        sectors.selectExpr("sector_code AS node", "parent_code AS parent")
    )
    subtree_industries = (
        ancestor_pairs.join(
            sectors.selectExpr("sector_code AS node", "sector_name AS industry"), "node"
        )
        .selectExpr(
            "ancestor AS sector_code",
            "industry",
            "CAST(count(*) OVER (PARTITION BY ancestor) AS int) AS family_size",
        )
        .distinct()
    )
    return (
        _aggregate_traded_values(bars, get_classified_stocks(stocks))
        .join(subtree_industries, "industry")
        .groupBy("sector_code", "trade_date", "family_size")
        .agg(*exprs("sum(stocks) AS stocks", "sum(volume) AS volume"))
    )


def exclude_sectors(df: DataFrame, codes: Collection[str]) -> DataFrame:
    """Filter out sectors or sector bars whose sector code is in ``codes``."""
    return df.filter(f"NOT {is_in('sector_code', codes)}")


def build_industry_dimension(sectors: DataFrame, run_time: datetime) -> DataFrame:
    """Build the industry dimension from sector codes and names, with ``run_time`` as ``updated_at``."""
    return sectors.selectExpr(
        "sector_code AS code",
        "sector_name AS name",
        f"{literal(run_time)} AS updated_at",
    )


def _aggregate_traded_values(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Aggregate price times volume (as ``<price>_value``), volume and stock count per industry and day."""
    value_exprs = (f"sum({price} * volume) AS {price}_value" for price in PRICES)
    return (
        bars.filter("volume > 0")
        .join(stocks, "stock_code")
        .groupBy("industry", "trade_date")
        .agg(*exprs(*value_exprs, "sum(volume) AS volume", "count(*) AS stocks"))
    )


def _build_volume_weighted_bars(
    bars: DataFrame, stocks: DataFrame, sector_codes: DataFrame
) -> DataFrame:
    """Compute volume-weighted prices per sector and day. Bars with a null price still add to the denominator.

    By the table's convention, ``amount`` duplicates the volume and ``trades`` is the stock count.
    """
    price_exprs = (
        f"{rounded_ratio(f'{price}_value', 'volume', 10)} AS {price}"
        for price in PRICES
    )
    totals = _aggregate_traded_values(bars, get_classified_stocks(stocks)).join(
        sector_codes, "industry"
    )
    return totals.selectExpr(
        "*", *price_exprs, f"try_cast(volume AS {AMOUNT}) AS amount", "stocks AS trades"
    )
