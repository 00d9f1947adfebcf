"""Register warehouse tables, standard views and bucketed copies in the Spark catalog."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from candlemill.operators import views
from candlemill.operators.minute_bars import combine_bars
from candlemill.session import new_work_folder
from candlemill.sources import tables
from candlemill.sources.tables import BARS, STOCKS, Table
from candlemill.sources.warehouse import Warehouse

Reader = Callable[[Table], DataFrame]

VIEWS: dict[str, Callable[[Reader, date], DataFrame]] = {
    "v_stock_daily_with_basic": lambda read, _: views.daily_with_basic(
        read(BARS), read(STOCKS)
    ),
    "v_institutional_summary": lambda read, as_of: views.institutional_recent(
        read(tables.FLOWS), as_of
    ),
    "v_monthly_revenue_combined": lambda read, _: views.monthly_revenue_combined(
        read(tables.REVENUE), read(tables.OTC_REVENUE)
    ),
    "v_quarterly_profit_with_price": lambda read, _: views.quarterly_with_latest_price(
        read(tables.QUARTERS), read(BARS)
    ),
    "v_fetch_status": lambda read, _: views.fetch_status(read(tables.FETCH_LOG)),
    "v_sector_daily": lambda read, _: views.sector_daily(
        read(tables.SECTOR_BARS), read(tables.SECTORS)
    ),
    "stocks": lambda read, _: views.client_stocks(read(STOCKS)),
    "stock_prices": lambda read, _: views.client_prices(read(BARS)),
    "transactions": lambda read, _: views.client_transactions(read(tables.TRADES)),
    "minute_bars": lambda read, _: combine_bars(read(tables.MINUTE_BAR_PARTS)),
}


def create_view(name: str, read: Reader, as_of: date) -> DataFrame:
    """Register one of :data:`VIEWS` as a temp view and return it, using ``read`` to load its source tables."""
    view = VIEWS[name](read, as_of)
    view.createOrReplaceTempView(name)
    return view


def register_all(warehouse: Warehouse, as_of: date) -> None:
    """Register all tables and standard views as temp views over the current warehouse snapshot."""
    table_dfs = {table: warehouse.read(table) for table in tables.ALL_TABLES}
    for table, df in table_dfs.items():
        df.createOrReplaceTempView(table.name)
    for name in VIEWS:
        create_view(name, table_dfs.__getitem__, as_of)


def bucket_by_stock(
    warehouse: Warehouse, table: Table, name: str, buckets: int
) -> DataFrame:
    """Save a copy of a table, bucketed by stock and sorted by key, as a new catalog table in the shared directory.

    The warehouse is partitioned by date for loading, while analytical queries read by stock. The copy avoids a shuffle
    for per-stock windows and aggregations, and for joins on ``stock_code`` between copies with the same bucket count.
    """
    df = warehouse.read(table).repartition(buckets, "stock_code")
    writer = df.write.bucketBy(buckets, "stock_code").sortBy(*table.key)
    writer.saveAsTable(
        name, format="parquet", path=new_work_folder(warehouse.spark, name)
    )
    return warehouse.spark.table(name)
