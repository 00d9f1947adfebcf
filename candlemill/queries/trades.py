"""Trade-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import lots, positions, trades
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import read, read_table
from candlemill.sources.tables import BARS, TRADES


def recent_transactions(
    spark: SparkSession, data_dir: str, *, size: int = 100
) -> DataFrame:
    """Return the latest trades, both market-wide and per stock."""
    return trades.get_latest_trades(read_table(spark, data_dir, TRADES), size)


RECENT_TRANSACTIONS_SQL = """
    SELECT list_scope,
           row_number() OVER (PARTITION BY list_scope, if(list_scope = 'stock', stock_code, '')
                              ORDER BY traded_at DESC, trade_id DESC)::INT AS list_rank,
           trade_id, stock_code, traded_at, price, quantity, side
    FROM (SELECT *, unnest(['all', 'stock']) AS list_scope FROM stock_trades)
    QUALIFY list_rank <= 100"""


def trades_against_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by stock and date, and check their prices against the daily bar's range."""
    return trades.trades_against_bars(*read(spark, data_dir, TRADES, BARS))


TRADES_AGAINST_BARS_SQL = f"""
    SELECT t.stock_code, traded_at::DATE AS trade_date, count(*) AS trades, sum(t.quantity)::BIGINT AS quantity,
           {parts.ratio_sql(f"sum({parts.cents_sql('price')} * t.quantity)", "sum(t.quantity) * 100", 18)} AS vwap,
           count(b.stock_code) > 0 AS has_bar,
           if(count(low_price + high_price) > 0, count(*) FILTER (price < low_price OR price > high_price), NULL)
               AS outside_range
    FROM stock_trades t LEFT JOIN daily_kline b ON b.stock_code = t.stock_code AND b.trade_date = traded_at::DATE
    GROUP BY t.stock_code, traded_at::DATE"""


def realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily realized profit and open position cost basis using FIFO lot matching."""
    return lots.realized_profit(read_table(spark, data_dir, TRADES))


REALIZED_PROFIT_SQL = """
    WITH book AS (
        SELECT *, traded_at::DATE AS day, if(is_buy, 1, -1) AS sign,
               sum(quantity) OVER (PARTITION BY stock_code, is_buy ORDER BY traded_at, trade_id) AS through
        FROM (SELECT stock_code, traded_at, price::DECIMAL(20,2) AS price, quantity::BIGINT AS quantity,
                     lower(trim(side, ' ')) = 'buy' AS is_buy, min(trade_id) AS trade_id
              FROM stock_trades WHERE lower(trim(side, ' ')) IN ('buy', 'sell') AND quantity > 0 GROUP BY ALL)),
    pairs AS (
        SELECT cut.stock_code, greatest(b.day, s.day) AS day, b.price AS bought_at, s.price AS sold_at,
               (cut.through - greatest(b.through - b.quantity, s.through - s.quantity))::BIGINT AS shares
        FROM (SELECT DISTINCT stock_code, through FROM book) cut
        ASOF JOIN (FROM book WHERE is_buy) b ON b.stock_code = cut.stock_code AND cut.through <= b.through
        ASOF JOIN (FROM book WHERE NOT is_buy) s ON s.stock_code = cut.stock_code AND cut.through <= s.through),
    changes(stock_code, trade_date, closed, profit, shares, cost) AS (
        SELECT stock_code, day, 0, 0, sign * quantity, sign * quantity * price FROM book
        UNION ALL
        SELECT stock_code, day, shares, shares * (sold_at - bought_at), 0, shares * (sold_at - bought_at) FROM pairs)
    SELECT stock_code, trade_date, sum(closed)::BIGINT AS closed_quantity, sum(profit) AS realized_profit,
           sum(sum(shares)) OVER so_far::BIGINT AS open_quantity, sum(sum(cost)) OVER so_far AS open_cost
    FROM changes GROUP BY stock_code, trade_date
    WINDOW so_far AS (PARTITION BY stock_code ORDER BY trade_date)"""


def position_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traded stock's end-of-day position and profit, marked to market at its latest close."""
    return positions.compute_daily_valuation(*read(spark, data_dir, TRADES, BARS))


POSITION_VALUATION_SQL = """
    WITH book AS (
        SELECT DISTINCT stock_code, traded_at, traded_at::DATE AS day, price::DECIMAL(18,2) AS price,
               if(lower(trim(side, ' ')) = 'buy', 1, -1) * quantity::BIGINT AS shares
        FROM stock_trades WHERE lower(trim(side, ' ')) IN ('buy', 'sell') AND quantity > 0),
    held AS (
        SELECT stock_code, value_date, sum(shares)::BIGINT AS net_quantity,
               sum(-price * shares)::DECIMAL(38,2) AS net_cash
        FROM book JOIN (SELECT trade_date AS value_date FROM daily_kline UNION SELECT day FROM book)
                    ON day <= value_date
        GROUP BY ALL),
    valued AS (
        SELECT held.*, close_price AS mark_price, trade_date AS mark_date,
               if(net_quantity = 0, 0, net_quantity * close_price)::DECIMAL(38,2) AS market_value,
               net_cash + market_value AS total_profit
        FROM held ASOF LEFT JOIN (FROM daily_kline WHERE close_price > 0) b
                    ON b.stock_code = held.stock_code AND trade_date <= value_date)
    SELECT *, total_profit - lag(total_profit, 1, 0) OVER (PARTITION BY stock_code ORDER BY value_date) AS day_profit
    FROM valued"""


def trade_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and late-arriving trades per day, to help determine when a day's data is final."""
    return trades.build_arrival_report(read_table(spark, data_dir, TRADES))


TRADE_ARRIVAL_REPORT_SQL = """
    SELECT traded_at::DATE AS trade_date, count(*) AS trades,
           count(*) - count(DISTINCT (stock_code, traded_at, price, quantity, side)) AS repeated_trades,
           count(*) FILTER (created_at::DATE > traded_at::DATE) AS late_trades,
           greatest(max(created_at::DATE - traded_at::DATE), 0)::INT AS max_days_late
    FROM stock_trades GROUP BY trade_date"""


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's typical and block trade values using approximate quantiles."""
    return trades.estimate_trade_value_quantiles(read_table(spark, data_dir, TRADES))


def approx_active_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks traded per day and over a trailing 30-day window."""
    return trades.estimate_active_stocks(read_table(spark, data_dir, TRADES))


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stocks that account for at least 1% of each week's trades."""
    return trades.find_most_traded_stocks(read_table(spark, data_dir, TRADES))
