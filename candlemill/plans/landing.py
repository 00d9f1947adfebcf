"""Ingest a landing folder into typed rows with lineage to their source file and row number."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from candlemill.operators.feeds import quote_rows, revenue_rows
from candlemill.plans.steps import filter_new_payload_rows, quarantine
from candlemill.session import cached, run_concurrently
from candlemill.sources import layouts
from candlemill.sources.landing import has_landing_file, land_payloads, read_landed
from candlemill.sources.layouts import Feed
from candlemill.sources.payloads import parse_bodies, unusable_payloads
from candlemill.sources.tables import (
    PAYLOADS,
    QUARANTINE,
    QUOTE_ROWS,
    REVENUE_ROWS,
    Table,
)
from candlemill.sources.warehouse import Warehouse


def land_files(warehouse: Warehouse, feeds: Sequence[Feed], folder: str) -> int:
    """Write the feeds' payloads into a landing folder, and return the number of files.

    Unreadable payloads are quarantined here, because failed responses produce no file and Spark skips empty files.
    """
    payloads = warehouse.read(PAYLOADS)
    unreadable_payloads = payloads.filter(
        f"NOT ({has_landing_file(feeds)}) OR body = ''"
    )
    file_count, _ = run_concurrently(
        warehouse.spark,
        lambda: land_payloads(payloads, feeds, folder),
        lambda: quarantine(warehouse, unusable_payloads(unreadable_payloads, feeds)),
    )
    return file_count


def ingest_quote_files(warehouse: Warehouse, folder: str) -> None:
    """Append valid rows from the folder's quote files to ``quote_rows``, and quarantine the rest."""
    _ingest(warehouse, folder, layouts.QUOTE_FEEDS, quote_rows, QUOTE_ROWS)


def ingest_revenue_files(warehouse: Warehouse, folder: str) -> None:
    """Append valid rows from the folder's revenue files to ``revenue_rows``, and quarantine the rest."""
    _ingest(warehouse, folder, [layouts.REVENUE], revenue_rows, REVENUE_ROWS)


def _ingest(
    warehouse: Warehouse,
    folder: str,
    feeds: Sequence[Feed],
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
) -> None:
    """Ingest new files into ``table``. Files whose rows are already stored are skipped, so reruns are idempotent."""
    with warehouse.locked(QUARANTINE, table):
        new_files = filter_new_payload_rows(
            warehouse.read(table), read_landed(warehouse.spark, feeds, folder)
        )
        with cached(parse_bodies(new_files, feeds)) as rows:
            # Write the rejects first, because a restart skips any file whose rows are already stored.
            quarantine(warehouse, rows)
            warehouse.append(table, transform(rows))
