"""Default run time and table access helpers shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.session import new_work_folder
from candlemill.sources.tables import Table
from candlemill.sources.warehouse import Warehouse, open_tables

# Queries never read the wall clock, so results are reproducible. Pass ``as_of`` or ``run_time`` to override the date.
RUN_TIME = datetime(2026, 4, 14, 18)
AS_OF = RUN_TIME.date()


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a folder or warehouse."""
    return open_tables(spark, data_dir).read(table)


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a folder or warehouse, in the order given."""
    return list(map(open_tables(spark, data_dir).read, tables))


def read_or_compute(
    spark: SparkSession, data_dir: str, table: Table, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a derived table if it has been materialized, otherwise compute it."""
    tables = open_tables(spark, data_dir)
    return tables.read(table) if tables.has(table) else compute()


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the shared work folder, seeded from the tables in ``data_dir``."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"), seed_dir=data_dir)
