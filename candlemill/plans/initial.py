"""Initial load: rebuild the fact tables from all landed payloads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs, literal, literals
from candlemill.operators.feeds import QUARTER_PERIOD
from candlemill.operators.quality import union_all
from candlemill.plans.daily import load_flows, load_quotes
from candlemill.plans.fundamentals import (
    backfill_statements,
    load_monthly_revenue,
    load_quarterly_results,
)
from candlemill.plans.steps import append_log, filter_new_payload_rows
from candlemill.session import WorkArea, run_concurrently
from candlemill.sources.tables import BARS, FLOWS, QUARANTINE, QUARTERS, REVENUE, Table
from candlemill.sources.warehouse import StagingWarehouse, Warehouse

# Each fact table's period expression, and the measure summed to reconcile two loads of the same period.
_CONTROLS = {
    BARS: ("trade_date", "close_price"),
    FLOWS: ("trade_date", "CAST(total AS decimal(19,0))"),
    REVENUE: ("year_month", "revenue"),
    QUARTERS: (QUARTER_PERIOD, "gross_margin"),
}


def initial_load(warehouse: Warehouse, run_time: datetime) -> dict[str, int]:
    """Overwrite the bars, flows, revenue and quarters tables from the landed payloads and return their row counts.

    Bars, flows and revenue load concurrently, followed by quarters. Each table is staged, then its files are moved
    into place. Every load is logged. If one fails, all four tables are left unchanged and only the failure is logged.
    """
    warehouse.create()
    with WorkArea(warehouse.spark, f"{warehouse.root}/_drafts") as work_area:
        # The tables use different feeds, so staging them separately avoids deduplicating rejects across loads.
        staging_by_table = {
            table: StagingWarehouse(warehouse, work_area.new_folder("draft"))
            for table in _CONTROLS
        }
        row_counts = _load_staging_tables(staging_by_table, warehouse, run_time)
        with warehouse.locked(*_CONTROLS, QUARANTINE):
            staged_rejects = union_all(
                staging.read(QUARANTINE) for staging in staging_by_table.values()
            )
            new_rejects = filter_new_payload_rows(
                warehouse.read(QUARANTINE), staged_rejects
            )
            publish_tasks = (
                partial(warehouse.overwrite, table, staging)
                for table, staging in staging_by_table.items()
            )
            run_concurrently(
                warehouse.spark,
                *publish_tasks,
                partial(warehouse.append, QUARANTINE, new_rejects),
            )
    _log_loads(
        warehouse,
        {name: ("ok", count, None) for name, count in row_counts.items()},
        run_time,
    )
    return row_counts


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control sum per fact table and period, for reconciliation against the source."""
    return union_all(
        warehouse.read(table)
        .groupBy(*exprs(f"{period} AS period"))
        .agg(
            *exprs(
                "count(*) AS row_count",
                f"CAST(sum({measure}) AS decimal(38,2)) AS control_sum",
            )
        )
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            "CAST(period AS string)",
            "row_count",
            "control_sum",
        )
        for table, (period, measure) in _CONTROLS.items()
    )


def _load_staging_tables(
    staging_by_table: Mapping[Table, StagingWarehouse],
    warehouse: Warehouse,
    run_time: datetime,
) -> dict[str, int]:
    """Load each table into its staging warehouse and return the row counts. Log failures in the target warehouse."""
    row_counts: dict[str, int] = {}
    errors: dict[str, str] = {}

    def load_table(
        table: Table, *jobs: Callable[[Warehouse, datetime], object]
    ) -> None:
        staging = staging_by_table[table]
        try:
            staging.truncate(table)
            if staging.has(QUARANTINE):
                # Rejects are deduplicated against earlier runs only once, when the staged rejects are appended.
                staging.truncate(QUARANTINE)
            for job in jobs:
                job(staging, run_time)
            row_counts[table.name] = staging.count(table)
        except Exception as error:
            errors[table.name] = f"{type(error).__name__}: {error}"
            raise

    try:
        run_concurrently(
            warehouse.spark,
            partial(load_table, BARS, load_quotes),
            partial(load_table, FLOWS, load_flows),
            partial(
                load_table,
                REVENUE,
                partial(load_monthly_revenue, update_industries=False),
            ),
        )
        # Load statements first so that the exchange's own margin reports take precedence.
        load_table(QUARTERS, backfill_statements, load_quarterly_results)
    finally:
        if errors:
            _log_loads(
                warehouse,
                {name: ("fail", 0, error) for name, error in errors.items()},
                run_time,
            )
    return row_counts


def _log_loads(
    warehouse: Warehouse,
    outcomes: Mapping[str, tuple[str, int, str | None]],
    run_time: datetime,
) -> None:
    values = ", ".join(
        f"({literals([name, *outcome])})" for name, outcome in sorted(outcomes.items())
    )
    entries = warehouse.spark.sql(
        f"VALUES {values} AS loads(table_name, status, records_fetched, error_message)"
    )
    append_log(warehouse, entries, run_time, values)
