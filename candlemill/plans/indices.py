"""Batch job for incrementally loading market index bars."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from candlemill.operators.indices import (
    resolve_symbols,
    build_new_index_bars,
    get_pending_ranges,
)
from candlemill.sources.tables import INDEX_BARS, INDEX_QUOTES
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexProgress:
    """An index's pre-run status (``pending`` with a date range, ``up_to_date`` or ``no_history``) and insert count."""

    symbol: str
    latest_date: date | None
    status: str
    start_date: date | None
    end_date: date | None
    inserted: int

    def __str__(self) -> str:
        date_range = f" {self.start_date} to {self.end_date}" if self.start_date else ""
        return f"{self.symbol} {self.status}{date_range}, {self.inserted} inserted"


def backfill_indices(
    warehouse: Warehouse,
    end: date,
    symbol: str | None = None,
    bootstrap_start: date | None = None,
) -> list[IndexProgress]:
    """Append downloaded bars dated after each index's latest stored date, up to ``end``."""
    with warehouse.locked(INDEX_BARS):
        ranges = get_pending_ranges(
            warehouse.read(INDEX_BARS), end, resolve_symbols(symbol), bootstrap_start
        ).toArrow()
        new_bars = build_new_index_bars(
            warehouse.read(INDEX_QUOTES), warehouse.spark.createDataFrame(ranges)
        )
        inserted_bars = warehouse.append(INDEX_BARS, new_bars)
    insert_counts = dict(inserted_bars.groupBy("symbol").count().collect())
    report = [
        IndexProgress(**row, inserted=insert_counts.get(row["symbol"], 0))
        for row in ranges.to_pylist()
    ]
    log.info("indices: %s", "; ".join(map(str, report)))
    return report
