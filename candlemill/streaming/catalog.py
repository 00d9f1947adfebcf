"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from candlemill.sources.tables import PAYLOADS, TRADES
from candlemill.sources.warehouse import TableFolder, Warehouse
from candlemill.streaming import payloads, trades
from candlemill.streaming.runner import read_stream

# Maps each stream name to its source table and start function.
STREAMS = {
    "daily-bars": (PAYLOADS, payloads.start_daily_bars),
    "leaderboard": (PAYLOADS, payloads.start_leaderboard),
    "quotes-with-flows": (PAYLOADS, payloads.start_quotes_with_flows),
    "feed-health": (PAYLOADS, payloads.start_feed_health),
    "minute-bars": (TRADES, trades.start_minute_bars),
    "net-positions": (TRADES, trades.start_net_positions),
    "price-alerts": (TRADES, trades.start_price_alerts),
}


def start_stream(
    name: str,
    warehouse: Warehouse,
    folder: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume one of the :data:`STREAMS`, reading from ``folder`` (default: the landing directory)."""
    source_table, start_query = STREAMS[name]
    folder = folder or warehouse.landing_dir
    if not folder or not TableFolder(warehouse.spark, folder).has(source_table):
        raise FileNotFoundError(
            f"the {name} stream needs a folder that holds {source_table.name}.parquet"
        )
    # Validate the schema with a batch read, since a streaming read would silently fill missing columns with nulls.
    TableFolder(warehouse.spark, folder).read(source_table)
    return start_query(
        read_stream(warehouse.spark, source_table, folder, files_per_batch),
        warehouse,
        every,
    )
