"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from candlemill import Warehouse, build_session
from candlemill.queries.catalog import QUERIES
from candlemill.sources.tables import Table
from tests import support


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample warehouses."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse whose seed directory can be populated with ``support.seed``."""
    (tmp_path / "seed").mkdir()
    return Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "seed"))


@pytest.fixture
def query(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a function that adds the given rows to the test's tables and runs a query by name."""

    def run_query(
        name: str, rows_by_table: Mapping[Table, list[dict]], **kwargs: object
    ) -> list[tuple]:
        for table, rows in rows_by_table.items():
            support.write_table(tmp_path, table, rows)
        return support.values(QUERIES[name](spark, str(tmp_path), **kwargs))

    return run_query


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
