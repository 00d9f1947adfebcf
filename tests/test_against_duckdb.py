"""Compare the built-in queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from candlemill.queries.catalog import QUERIES, duckdb_sql
from candlemill.queries.feeds import REJECT_REASONS_SQL
from candlemill.queries.loads import FEED_LOAD_TOTALS_SQL
from candlemill.sources.tables import ALL_TABLES
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_same_rows, run_duckdb
from tests.support import write_table

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])

PARTIAL_SQL_QUERIES = ("feed_row_rejects", "concurrent_feed_loads")


@pytest.fixture(scope="module")
def folders(
    sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for table in ALL_TABLES:
        if Path(table.path_in(str(edge_case_dir))).exists():
            write_table(empty_dir, table, [])
    return {
        "sample": sample_dir,
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[dict[tuple, Future]]:
    """Yield futures for the selected tests' Spark results. Planning dominates small queries, so run them concurrently."""

    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if duckdb_sql(name)])
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_duckdb(duckdb_sql(name), folders[tables])
    )


@pytest.mark.parametrize("name", ["feed_row_rejects"])
def test_quarantine_reasons_match_reference_sql(results, folders, name, tables):
    quarantined = results[name, tables].result()
    assert quarantined["detail"].null_count == 0
    assert_same_rows(
        quarantined.drop_columns("detail"),
        run_duckdb(REJECT_REASONS_SQL, folders[tables]),
    )


@pytest.mark.parametrize("name", ["concurrent_feed_loads"])
def test_concurrent_feed_loads_match_reference_totals_with_unique_log_ids(
    results, folders, name, tables
):
    log_entries = results[name, tables].result()
    assert len(log_entries["log_id"].drop_null().unique()) == log_entries.num_rows
    assert_same_rows(
        log_entries.drop_columns("log_id"),
        run_duckdb(FEED_LOAD_TOTALS_SQL, folders[tables]),
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if not duckdb_sql(name) and name not in PARTIAL_SQL_QUERIES
    ],
)
def test_approximate_and_model_queries_return_finite_values(results, name, tables):
    result = results[name, tables].result()
    assert (result.num_rows == 0) == (tables == "empty")
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert all(
                abs(value) < float("inf") for value in column.drop_null().to_pylist()
            )
