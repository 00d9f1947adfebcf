"""Stock and price lookups, top movers and per-stock statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import leaderboard, overview, prices, stocks, trading_days
from candlemill.operators.trades import with_trade_date
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import AS_OF, read, read_table
from candlemill.sources.tables import BARS, STOCKS, TRADES


def list_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stocks in the stock master, with row numbers ordered by stock code."""
    return stocks.with_list_position(read_table(spark, data_dir, STOCKS))


LIST_STOCKS_SQL = """
    SELECT row_number() OVER (ORDER BY stock_code) AS list_position, stock_code, stock_name FROM stock_basic"""


def stock_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name and creation time of each traded stock in the stock master."""
    return stocks.look_up_stocks(*read(spark, data_dir, STOCKS, TRADES))


STOCK_LOOKUP_SQL = """
    SELECT stock_code, stock_name, created_at FROM stock_basic SEMI JOIN stock_trades USING (stock_code)"""


def price_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bar for each stock and date with at least one trade."""
    return prices.get_bars_on_dates(
        read_table(spark, data_dir, BARS),
        with_trade_date(read_table(spark, data_dir, TRADES)),
    )


PRICE_ON_DATE_SQL = f"""
    SELECT stock_code, trade_date, {parts.BAR_VALUES} FROM daily_kline
    SEMI JOIN (SELECT stock_code, traded_at::DATE AS trade_date FROM stock_trades) USING (stock_code, trade_date)"""


def price_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2026, 1, 2),
    end: date = date(2026, 3, 31),
) -> DataFrame:
    """Return each stock's bars in a date range, numbered in ascending date order."""
    return prices.get_bars_between(read_table(spark, data_dir, BARS), start, end)


PRICE_RANGE_SQL = f"""
    SELECT stock_code, trade_date, row_number() OVER {parts.BY_STOCK}::INT AS bar_no, {parts.BAR_VALUES}
    FROM daily_kline WHERE trade_date BETWEEN '2026-01-02' AND '2026-03-31'"""


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each stock."""
    return prices.get_latest_bars(read_table(spark, data_dir, BARS))


LATEST_PRICE_SQL = f"""
    SELECT stock_code, trade_date, {parts.BAR_VALUES} FROM daily_kline
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_code)"""


def price_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: Sequence[int] = (5, 30, 120),
) -> DataFrame:
    """Return each stock's historical bar for each lookback period in ``days``."""
    return prices.get_lookback_bars(read_table(spark, data_dir, BARS), as_of, days)


PRICE_AS_OF_SQL = f"""
    SELECT stock_code, days_back, trade_date, {parts.BAR_VALUES}
    FROM (SELECT *, unnest([5, 30, 120]) AS days_back FROM daily_kline)
    WHERE trade_date <= DATE '2026-04-14' - 2 * days_back
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_code, days_back)"""


def period_return(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute each stock's return from the start of the lookback period to its latest close."""
    return prices.period_return(read_table(spark, data_dir, BARS), as_of, days)


PERIOD_RETURN_SQL = f"""
    SELECT stock_code, latest.close_price AS current_price, earlier.close_price AS previous_price,
           {parts.percent("latest.close_price", "earlier.close_price", half_even=True)} AS return_pct
    FROM ({LATEST_PRICE_SQL}) latest JOIN ({PRICE_AS_OF_SQL}) earlier USING (stock_code)
    WHERE days_back = 30 AND earlier.close_price IS DISTINCT FROM 0"""


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change from the stock's previous close."""
    return leaderboard.compute_daily_changes(*read(spark, data_dir, BARS, STOCKS))


DAILY_CHANGE_SQL = f"""
    SELECT stock_code, trade_date, coalesce(stock_name, stock_code) AS stock_name, close_price, previous_close,
           (close_price - previous_close)::DECIMAL(10,2) AS change_amount,
           {parts.percent("close_price", "previous_close")} AS change_percent, volume
    FROM {parts.daily_returns_sql()} LEFT JOIN stock_basic USING (stock_code)"""


def top_gainers(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the latest trading day's top gainers among stocks in the stock master."""
    return prices.get_top_movers(
        *read(spark, data_dir, BARS, STOCKS), rising=True, size=size
    )


def top_losers(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the latest trading day's top losers among stocks in the stock master."""
    return prices.get_top_movers(
        *read(spark, data_dir, BARS, STOCKS), rising=False, size=size
    )


_LATEST_MOVES = f"""
    SELECT stock_code, stock_name, close_price AS current_price, previous_price,
           {parts.percent("close_price", "previous_price")} AS return_pct
    FROM (SELECT *, lag(close_price) OVER {parts.BY_STOCK} AS previous_price FROM daily_kline
          QUALIFY row_number() OVER {parts.BY_STOCK} > 1 AND trade_date = max(trade_date) OVER ())
    JOIN stock_basic USING (stock_code)
    WHERE previous_price IS DISTINCT FROM 0"""

TOP_GAINERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY return_pct DESC NULLS FIRST, stock_code)::INT AS list_rank, *
    FROM ({_LATEST_MOVES}) QUALIFY list_rank <= 10"""

TOP_LOSERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY return_pct NULLS LAST, stock_code)::INT AS list_rank, *
    FROM ({_LATEST_MOVES}) QUALIFY list_rank <= 10"""


def volatility(spark: SparkSession, data_dir: str, *, window: int = 30) -> DataFrame:
    """Compute each stock's mean daily return and volatility over its latest ``window`` bars."""
    return prices.compute_volatility(read_table(spark, data_dir, BARS), window)


VOLATILITY_SQL = f"""
    WITH recent AS (
        SELECT *, {parts.cents_sql("close_price")} AS close FROM daily_kline
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) <= 30),
    pairs AS (SELECT *, nullif(lag(close) OVER {parts.BY_STOCK}, 0) AS base FROM recent)
    SELECT stock_code, count(change)::INT AS return_count, {parts.round_half_even_sql("avg(change)", 18)} AS mean_return,
           {parts.round_half_even_sql("stddev_pop(change)", 18)} AS volatility
    FROM (SELECT *, (close - base) * 100 / base AS change FROM pairs)
    GROUP BY stock_code HAVING count(*) > 1"""


def volume_stats(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute the mean, min and max daily volume over the lookback period for each stock in the stock master."""
    return prices.compute_volume_stats(
        *read(spark, data_dir, BARS, STOCKS), as_of, days
    )


VOLUME_STATS_SQL = """
    SELECT stock_code, (nullif(sum(volume), 0) // count(volume))::BIGINT AS avg_volume,
           nullif(min(volume), 0) AS min_volume, nullif(max(volume), 0) AS max_volume
    FROM stock_basic LEFT JOIN (SELECT * FROM daily_kline WHERE trade_date >= '2026-03-15') USING (stock_code)
    GROUP BY stock_code"""


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's stock count, trade count and latest price date."""
    return overview.build_market_summary(*read(spark, data_dir, STOCKS, TRADES, BARS))


MARKET_SUMMARY_SQL = """
    SELECT (SELECT count(*) FROM stock_basic) AS total_stocks,
           (SELECT count(*) FROM stock_trades) AS total_transactions,
           (SELECT max(trade_date) FROM daily_kline) AS latest_price_date"""


def resolve_trade_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2023, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Map each calendar date to its previous trading day and the effective trade date that jobs should use."""
    return trading_days.resolve_trade_dates(
        read_table(spark, data_dir, BARS), start, as_of
    )


RESOLVE_TRADE_DATES_SQL = """
    WITH days AS (SELECT trade_date, count(*) AS bar_count FROM daily_kline GROUP BY trade_date),
    requests AS (
        SELECT request_date, coalesce((SELECT bar_count FROM days WHERE trade_date = request_date), 0) AS bars,
               coalesce((SELECT max(trade_date) FROM days WHERE trade_date < request_date), request_date - 1)
                   AS previous_trading_day
        FROM (SELECT range::DATE AS request_date FROM range(DATE '2023-01-01', DATE '2026-04-15', INTERVAL 1 DAY)))
    SELECT *, if(bars > 0, request_date, previous_trading_day) AS resolved_date FROM requests"""
