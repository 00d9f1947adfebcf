"""Streaming queries, each run against a scratch warehouse until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.minute_bars import combine_bars
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import create_scratch_warehouse
from candlemill.queries.duckdb_feeds import FEEDS, upsert_bars_sql
from candlemill.sources import tables
from candlemill.sources.tables import BAR_VALUES
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.catalog import start_stream
from candlemill.streaming.payloads import filter_complete_pairs


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream: str
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_stream(stream, warehouse).awaitTermination()
    return warehouse


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily bars from the quote payload stream and return them with their source payload IDs."""
    warehouse = _run_stream_to_completion(spark, data_dir, "daily-bars")
    return warehouse.read(tables.BARS).selectExpr(
        *tables.STOCK_DAY, *BAR_VALUES, "source_payload_id"
    )


STREAM_DAILY_BARS_SQL = f"""
    WITH {FEEDS}
    SELECT stock_code, trade_date, {parts.BAR_VALUES}, payload_id AS source_payload_id FROM last_quotes
    UNION ALL
    SELECT stock_code, trade_date, {parts.BAR_VALUES}, NULL
    FROM daily_kline ANTI JOIN last_quotes USING (stock_code, trade_date)"""


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the leaderboard of gainers and losers from the quote payload stream and return it."""
    return _run_stream_to_completion(spark, data_dir, "leaderboard").read(
        tables.LEADERBOARD
    )


STREAM_LEADERBOARD_SQL = (
    f"WITH {FEEDS}, bars AS ({upsert_bars_sql()}) {parts.leaderboard_sql('bars')}"
)


def stream_quotes_with_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily quotes to institutional flows by stock and date as the two feeds arrive independently."""
    warehouse = _run_stream_to_completion(spark, data_dir, "quotes-with-flows")
    return filter_complete_pairs(warehouse.read(tables.QUOTES_WITH_FLOWS))


STREAM_QUOTES_WITH_FLOWS_SQL = f"""
    WITH {FEEDS}
    SELECT stock_code, trade_date, close_price, volume, foreign_buy, total, total / volume AS flow_share
    FROM last_quotes JOIN last_flows USING (stock_code, trade_date)"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily counts of successful and failed fetches per feed, flagging days that need an alert."""
    return _run_stream_to_completion(spark, data_dir, "feed-health").read(
        tables.FEED_HEALTH
    )


STREAM_FEED_HEALTH_SQL = f"""
    WITH {FEEDS}
    SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS payloads,
           count(*) FILTER (http_status IS NULL) AS no_answer, count(*) FILTER (http_status <> 200) AS http_errors,
           count(*) FILTER (http_status = 200 AND NOT is_usable) AS bad_bodies, count(*) FILTER (is_usable) AS usable,
           NOT bool_or(is_usable) AS needs_alert
    FROM (SELECT *, payload_id IN (SELECT payload_id FROM sheets UNION SELECT payload_id FROM statement_answers)
                    AS is_usable
          FROM payloads)
    GROUP BY ALL"""


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into five-minute bars for each stock."""
    warehouse = _run_stream_to_completion(spark, data_dir, "minute-bars")
    bars = combine_bars(warehouse.read(tables.MINUTE_BAR_PARTS))
    return bars.selectExpr("stock_code", "window_start", *BAR_VALUES, "trades")


STREAM_MINUTE_BARS_SQL = """
    SELECT stock_code, time_bucket(INTERVAL 5 MINUTE, traded_at) AS window_start,
           first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY traded_at, trade_id) AS close_price, sum(quantity)::BIGINT AS volume, count(*) AS trades
    FROM stock_trades WHERE price > 0 AND quantity > 0
    GROUP BY stock_code, window_start"""


def stream_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's net position and cash flow from the deduplicated trade stream."""
    return _run_stream_to_completion(spark, data_dir, "net-positions").read(
        tables.POSITIONS
    )


STREAM_NET_POSITIONS_SQL = """
    SELECT stock_code, count(*) AS trades, sum(if(side = 'buy', quantity, -quantity::BIGINT))::BIGINT AS net_quantity,
           sum(if(side = 'sell', 1, -1) * price * quantity::BIGINT)::DECIMAL(38,2) AS net_cash,
           max(traded_at) AS last_traded_at
    FROM (SELECT DISTINCT stock_code, traded_at, price, quantity, lower(trim(side, ' ')) AS side FROM stock_trades)
    WHERE side IN ('buy', 'sell')
    GROUP BY stock_code"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each streamed trade whose price deviates more than 10% from the stock's previous close."""
    return _run_stream_to_completion(spark, data_dir, "price-alerts").read(
        tables.PRICE_ALERTS
    )


STREAM_PRICE_ALERTS_SQL = f"""
    SELECT trade_id, t.stock_code, traded_at, price, close_price AS previous_close,
           {parts.percent("price", "close_price")} AS move_pct
    FROM stock_trades t
    ASOF JOIN (FROM daily_kline WHERE close_price > 0) b ON b.stock_code = t.stock_code AND trade_date < traded_at::DATE
    WHERE abs(price - close_price) * 10 > close_price"""
