"""Batch jobs for company reports: monthly revenue, quarterly results and financial statements."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from candlemill.functions.periods import is_roc_month
from candlemill.functions.sql import exprs
from candlemill.operators import feeds
from candlemill.operators.statements import (
    extract_dated_records,
    earnings_per_share,
    statement_margins,
)
from candlemill.operators.stocks import (
    compare_industries,
    compute_industry_history,
    get_stock_universe,
    sync_industries,
)
from candlemill.plans.steps import loading, merge_feed_rows, merge_periods, quarantine
from candlemill.session import cached, run_concurrently
from candlemill.sources import layouts, tables
from candlemill.sources.payloads import parse_payloads, parse_statements, sound_rows
from candlemill.sources.tables import (
    MARGINS,
    PAYLOADS,
    QUARTERS,
    REVENUE,
    REVENUE_VALUES,
    STOCKS,
)
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Date range for financial statement requests.
STATEMENTS_START = date(2023, 1, 1)
STATEMENTS_END = date(2025, 12, 31)

# Month labels are unvalidated text. Group invalid ones under 'other' to keep the run summary small.
_MONTH_OR_OTHER_EXPR = f"if({is_roc_month('year_month')}, year_month, 'other')"


@dataclass(frozen=True)
class ReportLoad:
    """Result of a report load: row counts by report and month or quarter (``periods``), and the rows (``preview``)."""

    periods: dict[tuple[str, str], int]
    preview: DataFrame


@dataclass(frozen=True)
class StatementLoad:
    """Result of a statement load: the quarterly rows, the number written and the number of stocks without data."""

    preview: DataFrame
    rows_written: int
    stocks_without_data: int


def load_monthly_revenue(
    warehouse: Warehouse,
    run_time: datetime,
    *,
    dry_run: bool = False,
    update_industries: bool = True,
) -> ReportLoad:
    """Upsert all landed monthly revenue reports and optionally update each known stock's industry from them."""
    with loading(warehouse, [layouts.REVENUE]) as rows:
        reports = feeds.revenue_rows(rows)
        counts, months = _count_rows(
            rows, [layouts.REVENUE], _MONTH_OR_OTHER_EXPR, REVENUE
        )
        if not dry_run:
            update_columns = ("stock_name", "industry", *REVENUE_VALUES)
            steps = [
                partial(
                    merge_feed_rows,
                    warehouse,
                    REVENUE,
                    months,
                    reports,
                    update_columns,
                    run_time,
                )
            ]
            if update_industries:
                steps.append(partial(_update_industries, warehouse, reports))
            run_concurrently(
                warehouse.spark, *steps, partial(quarantine, warehouse, rows)
            )
    return ReportLoad(counts, reports)


def load_otc_revenue(
    warehouse: Warehouse, run_time: datetime, *, dry_run: bool = False
) -> ReportLoad:
    """Upsert all landed over-the-counter monthly revenue reports, with months formatted as ``yyyy-mm``."""
    with loading(
        warehouse, [layouts.OTC_REVENUE], warehouse.read(tables.OTC_PAYLOADS)
    ) as rows:
        reports = feeds.select_otc_revenue_rows(rows)
        renamed_rows = rows.withColumnRenamed("iso_month", "year_month")
        counts, months = _count_rows(
            renamed_rows, [layouts.OTC_REVENUE], "year_month", tables.OTC_REVENUE
        )
        if not dry_run:
            merge = partial(
                merge_feed_rows,
                warehouse,
                tables.OTC_REVENUE,
                months,
                reports,
                ["revenue"],
                run_time,
            )
            run_concurrently(
                warehouse.spark, merge, partial(quarantine, warehouse, rows)
            )
    return ReportLoad(counts, reports)


def load_quarterly_results(
    warehouse: Warehouse, run_time: datetime, *, dry_run: bool = False
) -> ReportLoad:
    """Upsert all landed quarterly margin reports. Earnings per share are counted and previewed, but not written."""
    with loading(warehouse, layouts.QUARTERLY_FEEDS) as rows:
        margins = feeds.select_margin_rows(rows)
        counts, years = _count_rows(
            rows, layouts.QUARTERLY_FEEDS, feeds.QUARTER_PERIOD, QUARTERS
        )
        if not dry_run:
            update_columns = ("stock_name", "revenue", *MARGINS)
            merge = partial(
                merge_feed_rows,
                warehouse,
                QUARTERS,
                years,
                margins,
                update_columns,
                run_time,
            )
            run_concurrently(
                warehouse.spark, merge, partial(quarantine, warehouse, rows)
            )
    return ReportLoad(
        counts,
        feeds.join_margins_with_earnings(margins, feeds.select_earnings_rows(rows)),
    )


def backfill_statements(
    warehouse: Warehouse,
    run_time: datetime,
    *,
    limit: int | None = None,
    dry_run: bool = False,
    start: date = STATEMENTS_START,
    end: date = STATEMENTS_END,
) -> StatementLoad:
    """Upsert revenue and margins from financial statements for all known stocks, or the first ``limit`` by code.

    Statements have no company name, so existing names are preserved. Each payload body is parsed once and reused for
    both record extraction and quarantine.
    """
    universe = get_stock_universe(warehouse.read(STOCKS), limit)
    with cached(parse_statements(warehouse.read(PAYLOADS))) as statements:
        margins = statement_margins(extract_dated_records(statements, start, end))
        with cached(universe.join(margins, "stock_code", "left")) as stock_margins:
            counts_by_year = dict(
                stock_margins.groupBy("fiscal_year").count().collect()
            )
            stocks_without_data = counts_by_year.pop(None, 0)
            quarters = stock_margins.filter("fiscal_year IS NOT NULL")
            if not dry_run:
                merge = partial(
                    merge_periods,
                    warehouse,
                    QUARTERS,
                    counts_by_year,
                    quarters,
                    ("revenue", *MARGINS),
                    run_time,
                )
                run_concurrently(
                    warehouse.spark, merge, partial(quarantine, warehouse, statements)
                )
    rows_written = 0 if dry_run else sum(counts_by_year.values())
    log.info(
        "%d quarters written; %d known stocks have no statement data",
        rows_written,
        stocks_without_data,
    )
    return StatementLoad(quarters, rows_written, stocks_without_data)


def load_earnings_per_share(
    warehouse: Warehouse, *, dry_run: bool = False
) -> DataFrame:
    """Rebuild and return the quarterly earnings per share table from all landed reports and statements."""
    payloads = warehouse.read(PAYLOADS)
    with loading(warehouse, [layouts.EARNINGS], payloads) as rows, cached(
        parse_statements(payloads)
    ) as statements:
        earnings = earnings_per_share(
            feeds.select_earnings_rows(rows), extract_dated_records(statements)
        )
        if dry_run:
            return earnings
        warehouse.overwrite(tables.EARNINGS_PER_SHARE, earnings)
        quarantine(warehouse, rows.unionByName(statements, allowMissingColumns=True))
    return warehouse.read(tables.EARNINGS_PER_SHARE)


def build_industry_history(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return each stock's effective-dated industry history from stored and landed revenue reports."""
    reports = feeds.revenue_rows(
        parse_payloads(warehouse.read(PAYLOADS), [layouts.REVENUE])
    )
    warehouse.overwrite(
        tables.INDUSTRY_HISTORY,
        compute_industry_history(warehouse.read(REVENUE), reports),
    )
    return warehouse.read(tables.INDUSTRY_HISTORY)


def sync_stock_industries(warehouse: Warehouse) -> DataFrame:
    """Update each known stock to its latest reported industry. Return every stock's old and new industry."""
    reports = feeds.revenue_rows(
        parse_payloads(warehouse.read(PAYLOADS), [layouts.REVENUE])
    )
    with warehouse.locked(STOCKS):
        stocks_before = warehouse.read(STOCKS)
        _update_industries(warehouse, reports)
        changes = compare_industries(stocks_before, warehouse.read(STOCKS))
    log.info("%d stocks changed industry", changes.filter("changed").count())
    return changes


def _update_industries(warehouse: Warehouse, reports: DataFrame) -> None:
    with warehouse.locked(STOCKS):
        warehouse.overwrite(STOCKS, sync_industries(warehouse.read(STOCKS), reports))


def _count_rows(
    rows: DataFrame,
    reports: Sequence[layouts.Feed],
    label_expr: str,
    table: tables.Table,
) -> tuple[dict[tuple[str, str], int], list[tables.Period]]:
    """Return valid row counts by report and period label, and the table partitions covered by the first report."""
    group_keys = exprs(label_expr, f"{table.partitioning.expression} AS period")
    count_rows = sorted(
        sound_rows(rows, reports).groupBy("feed", *group_keys).count().collect()
    )
    counts = {(feed, label): count for feed, label, _, count in count_rows}
    log.info("%d rows parsed; by report and period: %s", sum(counts.values()), counts)
    return counts, sorted(
        {row.period for row in count_rows if row.feed == reports[0].name}
    )
