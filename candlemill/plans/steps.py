"""Steps shared by the load jobs: parsing and caching, merging into a table, quarantining and logging."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.functions.key_filter import maybe_among
from candlemill.functions.sql import exprs, literal
from candlemill.operators.fetch_log import assign_ids_and_timestamps
from candlemill.operators.merge import last_per_key, unseen_rows, upsert
from candlemill.session import cached, is_broadcastable, repartition_by_key
from candlemill.sources.layouts import ALL_FEEDS, Feed
from candlemill.sources.payloads import FEED_ORDER, parse_payloads, rejected_rows
from candlemill.sources.tables import (
    FETCH_LOG,
    PAYLOADS,
    QUARANTINE,
    SOURCE,
    Period,
    Table,
)
from candlemill.sources.warehouse import Warehouse, deterministic_write_name

# A task needs about 200 bytes of memory for each stored row that it merges.
STORED_ROWS_PER_TASK = 500_000

_LOG_NOTE = "fetch_log"


@contextmanager
def loading(
    warehouse: Warehouse, feeds: Sequence[Feed], payloads: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the feeds' parsed rows, lazily cached for the block. ``payloads`` defaults to all landed payloads."""
    source_payloads = warehouse.read(PAYLOADS) if payloads is None else payloads
    with cached(parse_payloads(source_payloads, feeds)) as rows:
        yield rows


def merge_feed_rows(
    warehouse: Warehouse,
    table: Table,
    periods: Collection[Period],
    rows: DataFrame,
    update: Collection[str],
    run_time: datetime,
) -> None:
    """Deduplicate to the latest row per key in feed order, and upsert the result into the affected periods.

    If the table tracks each row's source payload, stored rows from a later payload than the batch's are preserved.
    """
    latest_rows = last_per_key(rows, table.key, FEED_ORDER).selectExpr(
        "*", "fetched_at AS source_fetched_at", "payload_id AS source_payload_id"
    )
    merge_periods(warehouse, table, periods, latest_rows, update, run_time)


def merge_periods(
    warehouse: Warehouse,
    table: Table,
    periods: Collection[Period],
    batch: DataFrame,
    update: Collection[str],
    run_time: datetime,
) -> None:
    """Upsert a batch with unique keys, reading and rewriting only its periods. Stamp new rows with ``run_time``.

    One late-arriving row rewrites its entire period, so even a small batch can touch most of a table. Unless the
    stored rows are broadcastable, they are counted first so that the partition count scales and task size is bounded.
    """
    incoming = table.conform(
        batch.selectExpr("*", f"{literal(run_time)} AS created_at")
    )
    version_columns = [name for name in SOURCE if name in table.columns]
    with warehouse.locked(table):
        stored = warehouse.read_periods(table, periods)
        if not is_broadcastable(stored):
            stored_count = stored.count()
            stored, incoming = (
                repartition_by_key(df, table.key, stored_count, STORED_ROWS_PER_TASK)
                for df in (stored, incoming)
            )
        warehouse.replace_periods(
            table, periods, upsert(stored, incoming, table.key, update, version_columns)
        )


def quarantine(warehouse: Warehouse, rows: DataFrame) -> None:
    """Quarantine the unusable payloads and invalid rows in ``rows``, skipping those quarantined by an earlier run."""
    rejects = rejected_rows(rows)
    with warehouse.locked(QUARANTINE):
        if warehouse.has(QUARANTINE):
            # Payload IDs increase over time, so file statistics let this filter skip nearly all of a large quarantine.
            min_id, max_id = rows.agg(
                *exprs("min(payload_id)", "max(payload_id)")
            ).first()
            stored_rejects = warehouse.read(QUARANTINE).filter(
                f"payload_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
            )
            rejects = filter_new_payload_rows(stored_rejects, rejects)
        warehouse.append(QUARANTINE, rejects)


def quarantine_all_feeds(warehouse: Warehouse) -> None:
    """Validate every landed payload and quarantine the rejects, without loading anything."""
    with warehouse.locked(QUARANTINE):
        stored_rejects, payloads = warehouse.read(QUARANTINE), warehouse.read(PAYLOADS)
        if warehouse.has(QUARANTINE):
            payloads = payloads.filter(
                maybe_among(
                    "payload_id",
                    filter_new_payload_rows(stored_rejects, payloads).select(
                        "payload_id"
                    ),
                )
            )
        warehouse.append(
            QUARANTINE,
            filter_new_payload_rows(
                stored_rejects, rejected_rows(parse_payloads(payloads, ALL_FEEDS))
            ),
        )


def filter_new_payload_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Return rows whose payload is not in ``stored``. This is exact because a payload's rows are written together."""
    # Payload IDs are unique only within a landing table, so multi-feed tables also need the feed in the join key.
    join_keys = [name for name in ("payload_id", "feed") if name in stored.columns]
    return unseen_rows(stored.select(*join_keys).distinct(), rows, join_keys)


def append_log(
    warehouse: Warehouse, entries: DataFrame, run_time: datetime, subject: object
) -> DataFrame:
    """Append entries to the fetch log, unless ``subject`` has already been logged for the same ``run_time``.

    Returns the entries as stored. The log is append-only, and a table lock prevents duplicate IDs across jobs. The
    highest ID seen is saved as a high-water mark, so that file statistics let the next run skip all older entries.
    """
    with warehouse.locked(FETCH_LOG):
        high_water_mark = warehouse.note(_LOG_NOTE).get("last_id", 0)
        newer_ids = (
            warehouse.read(FETCH_LOG)
            .filter(f"log_id > {high_water_mark}")
            .select("log_id")
        )
        last_id = max(
            [
                high_water_mark,
                *(
                    row.log_id
                    for row in newer_ids.orderBy("log_id", ascending=False).take(1)
                ),
            ]
        )
        warehouse.leave_note(_LOG_NOTE, {"last_id": last_id})
        return warehouse.append(
            FETCH_LOG,
            assign_ids_and_timestamps(entries, last_id, run_time),
            deterministic_write_name(run_time, subject),
        )
