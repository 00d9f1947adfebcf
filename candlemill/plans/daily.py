"""Batch jobs for the daily feeds: quotes and institutional flows.

Each job processes all of its dates in one pass. Every step is idempotent, so an interrupted run can be restarted.
A gap is no longer detectable once its bars are written, so gaps are recorded first and stay open until the full
daily job has completed for them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs, is_in, literals
from candlemill.operators import feeds
from candlemill.operators.fetch_log import outcomes_to_log_entries
from candlemill.operators.quality import union_all
from candlemill.operators.stocks import find_new_stocks
from candlemill.operators.trading_days import (
    GAP_LOOKBACK,
    create_dates_df,
    collect_trade_dates,
    list_gap_candidates,
    list_weekdays,
)
from candlemill.plans.derived import (
    snapshot_closes_before,
    refresh_leaderboards,
    refresh_sector_bars,
)
from candlemill.plans.indices import backfill_indices
from candlemill.plans.steps import append_log, loading, merge_feed_rows, quarantine
from candlemill.session import run_concurrently
from candlemill.sources import layouts, tables
from candlemill.sources.payloads import parse_payloads
from candlemill.sources.tables import BARS, FLOWS, PAYLOADS, STOCK_DAY, STOCKS
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Warehouse metadata key for the processing state of each open gap.
_OPEN_GAPS = "open_gaps"
_FOUND, _LOADED = "found", "loaded"
# Warehouse metadata key for the cache of recent dates known to have bars.
_TRADED_DAYS = "traded_days"


@dataclass(frozen=True)
class DailyLoad:
    """The dates loaded by a run, and the subset identified as gaps."""

    dates: list[date]
    gaps: list[date]


class _Outcomes:
    """Daily feed outcomes collected to the driver. At most three rows per day, regardless of market size."""

    def __init__(self, outcomes: DataFrame):
        self._table = outcomes.toArrow()
        self.rows = outcomes.sparkSession.createDataFrame(self._table, outcomes.schema)

    def dates_with_rows(self, selected_feeds: Collection[layouts.Feed]) -> list[date]:
        feed_names = {feed.name for feed in selected_feeds}
        fetched = (
            row
            for row in self._table.to_pylist()
            if row["feed"] in feed_names and row["records_fetched"]
        )
        return sorted({row["request_date"] for row in fetched})


def load_quotes(
    warehouse: Warehouse, run_time: datetime, payloads: DataFrame | None = None
) -> list[date]:
    """Load the given quote payloads (default: all landed) and return the dates for which bars were loaded."""
    with loading(warehouse, layouts.QUOTE_FEEDS, payloads) as rows:
        dates = collect_trade_dates(feeds.quote_rows(rows))
        merge = partial(_upsert_quotes, warehouse, rows, dates, run_time)
        run_concurrently(warehouse.spark, merge, partial(quarantine, warehouse, rows))
    log.info("quotes loaded for %d dates", len(dates))
    return dates


def preview_quotes(warehouse: Warehouse) -> DataFrame:
    """Return the bars :func:`load_quotes` would insert or correct, without writing. Reads only requested dates."""
    payloads = warehouse.read(PAYLOADS)
    requested_dates = collect_trade_dates(
        feeds.get_requested_dates(payloads).toDF("trade_date")
    )
    quotes = feeds.quote_rows(parse_payloads(payloads, layouts.QUOTE_FEEDS))
    return feeds.quote_corrections(
        quotes, warehouse.read_periods(BARS, requested_dates)
    )


def load_flows(
    warehouse: Warehouse, run_time: datetime, payloads: DataFrame | None = None
) -> list[date]:
    """Load the given institutional payloads (default: all landed) and return the dates for which flows were loaded."""
    with loading(warehouse, [layouts.FLOWS], payloads) as rows:
        dates = collect_trade_dates(feeds.select_flow_rows(rows))
        merge = partial(_upsert_flows, warehouse, rows, dates, run_time)
        run_concurrently(warehouse.spark, merge, partial(quarantine, warehouse, rows))
    log.info("flows loaded for %d dates", len(dates))
    return dates


def load_feed(
    warehouse: Warehouse, run_time: datetime, feed: layouts.Feed
) -> DataFrame:
    """Load all landed payloads for one daily feed, log each requested date, and return the log entries.

    Safe to run concurrently for any feeds, from any process. Parsing runs in parallel and only the merge and log
    writes are serialized, so the result matches a sequential run.
    """
    if feed not in layouts.DAILY_FEEDS:
        raise ValueError(f"{feed.name} is not a daily feed")
    payloads = warehouse.read(PAYLOADS)
    upsert_fn = _upsert_flows if feed is layouts.FLOWS else _upsert_quotes
    with loading(warehouse, [feed], payloads) as rows:
        outcomes = _Outcomes(
            feeds.summarize_daily_outcomes(
                feeds.get_requested_dates(payloads, [feed]), payloads, rows, [feed]
            )
        )
        merge = partial(
            upsert_fn, warehouse, rows, outcomes.dates_with_rows([feed]), run_time
        )
        run_concurrently(warehouse.spark, merge, partial(quarantine, warehouse, rows))
    return append_log(
        warehouse, outcomes_to_log_entries(outcomes.rows), run_time, feed.name
    )


def reconcile_feed_loads(warehouse: Warehouse, log_entries: DataFrame) -> DataFrame:
    """Join daily feed log entries with the row count and control sum currently stored for each date.

    The control sum totals volume or net flow. It excludes bars quoted by both markets, since the stored value may
    come from either.
    """
    quotes = feeds.quote_rows(
        parse_payloads(warehouse.read(PAYLOADS), layouts.QUOTE_FEEDS)
    )
    bars = warehouse.read(BARS).join(
        feeds.find_conflicting_quotes(quotes), list(STOCK_DAY), "left"
    )
    metric_specs = (
        (layouts.QUOTE_FEEDS, bars, "if(is_contested, NULL, volume)"),
        ([layouts.FLOWS], warehouse.read(FLOWS), "total"),
    )
    stored_totals = union_all(
        df.groupBy(*exprs("trade_date AS start_date"))
        .agg(
            *exprs(
                "count(*) AS stored_rows",
                f"sum(CAST({metric_expr} AS decimal(28,0))) AS control_sum",
            )
        )
        .selectExpr(
            "*",
            f"explode(array({literals(feed.name for feed in source_feeds)})) AS stock_code",
        )
        for source_feeds, df, metric_expr in metric_specs
    )
    return log_entries.join(
        stored_totals, ["stock_code", "start_date"], "left"
    ).selectExpr(
        *(
            "stock_code AS feed",
            "start_date AS request_date",
            "log_id",
            "records_fetched",
            "status",
        ),
        *(f"coalesce({name}, 0) AS {name}" for name in ("stored_rows", "control_sum")),
    )


def find_gaps(
    warehouse: Warehouse, as_of: date, lookback: int = GAP_LOOKBACK
) -> list[date]:
    """Return the recent weekdays with no bars, up to and including ``as_of``.

    Dates with bars are cached with a fingerprint of the bars up to that date, and are reread only if it changes.
    """
    fingerprints = {
        day: warehouse.state_before(BARS, day + timedelta(1))
        for day in list_gap_candidates(as_of, lookback)
    }
    cache = warehouse.note(_TRADED_DAYS)
    dates_to_check = [
        day
        for day, fingerprint in fingerprints.items()
        if cache.get(str(day)) != fingerprint
    ]
    gaps = sorted(
        set(dates_to_check).difference(
            collect_trade_dates(warehouse.read_periods(BARS, dates_to_check))
        )
    )
    warehouse.leave_note(
        _TRADED_DAYS,
        {
            str(day): fingerprint
            for day, fingerprint in fingerprints.items()
            if day not in gaps
        },
    )
    log.info("gaps: %s", ", ".join(map(str, gaps)) or "none")
    return gaps


def backfill_gaps(
    warehouse: Warehouse, run_time: datetime, lookback: int = GAP_LOOKBACK
) -> list[date]:
    """Load and log quotes and flows for recent gaps only, and return the gap dates.

    Derived tables are refreshed by the next daily job. Call :func:`recover_outage` to refresh them immediately.
    """
    gaps = [
        day
        for day, state in _record_and_list_open_gaps(
            warehouse, run_time.date(), lookback
        ).items()
        if state == _FOUND
    ]
    if gaps:
        _load_dates(warehouse, gaps, run_time)
        _set_gap_state(warehouse, gaps, _LOADED)
    return gaps


def recover_outage(
    warehouse: Warehouse, run_time: datetime, lookback: int = GAP_LOOKBACK
) -> DailyLoad:
    """Run the full daily job for all recent gaps and any that an earlier run only partially processed."""
    gaps = list(_record_and_list_open_gaps(warehouse, run_time.date(), lookback))
    load_market_dates(warehouse, gaps, run_time)
    return DailyLoad(gaps, gaps)


def load_market_range(
    warehouse: Warehouse,
    start: date,
    end: date,
    run_time: datetime,
    *,
    check_gaps: bool = True,
) -> DailyLoad:
    """Run the daily job for weekdays from ``start`` to ``end``, plus open gaps if ``check_gaps`` is set."""
    gaps = (
        list(_record_and_list_open_gaps(warehouse, run_time.date(), GAP_LOOKBACK))
        if check_gaps
        else []
    )
    dates = sorted({*list_weekdays(start, end), *gaps})
    load_market_dates(warehouse, dates, run_time)
    return DailyLoad(dates, gaps)


def load_market_dates(
    warehouse: Warehouse, dates: Collection[date], run_time: datetime
) -> DailyLoad:
    """Run the daily job for exactly these dates: quotes, flows, sector bars, leaderboards and indices, then the log.

    A changed close also affects the next day's metrics, so derived tables are refreshed from the earliest date onward.
    Older bars are not scanned: prior closes are carried forward from the previous run's snapshot.
    """

    def refresh_derived_tables() -> None:
        stale_dates = sorted(
            {*dates, *collect_trade_dates(warehouse.read_since(BARS, min(dates)))}
        )
        run_concurrently(
            warehouse.spark,
            lambda: refresh_sector_bars(warehouse, stale_dates),
            lambda: refresh_leaderboards(warehouse, stale_dates),
        )

    if dates:
        concurrent_steps = [
            lambda: snapshot_closes_before(warehouse, min(dates)),
            lambda: backfill_indices(warehouse, max(dates)),
        ]
        _load_dates(
            warehouse, dates, run_time, refresh_derived_tables, concurrent_steps
        )
        _set_gap_state(warehouse, dates, None)
    return DailyLoad(sorted(dates), gaps=[])


def read_derived_rows(warehouse: Warehouse, dates: Collection[date]) -> DataFrame:
    """Return the union of stored sector bars, leaderboard entries and index bars for the given dates."""
    projections = {
        tables.SECTOR_BARS: (
            "'sector' AS kind",
            "sector_code AS code",
            "int(NULL) AS board_rank",
            "change_pct",
        ),
        tables.LEADERBOARD: (
            "category AS kind",
            "stock_code AS code",
            "board_rank",
            "change_percent AS change_pct",
        ),
        tables.INDEX_BARS: (
            "'index' AS kind",
            "symbol AS code",
            "NULL AS board_rank",
            "NULL AS change_pct",
        ),
    }
    return union_all(
        _read_for_dates(warehouse, table, dates).selectExpr(
            "trade_date", *id_exprs, "close_price", change_expr, "volume"
        )
        for table, (*id_exprs, change_expr) in projections.items()
    )


def summarize_load(warehouse: Warehouse, load: DailyLoad) -> DataFrame:
    """Summarize the current contents of the daily job's output tables for each loaded date."""

    def top_stock_expr(category: str) -> str:
        return f"if(board_rank = 1 AND category = '{category}', stock_code, NULL) AS top_{category}"

    projections = {
        BARS: ("1 AS bars", "volume"),
        FLOWS: ("1 AS flow_rows", "total"),
        tables.SECTOR_BARS: ("1 AS sector_rows",),
        tables.LEADERBOARD: (
            "1 AS board_rows",
            top_stock_expr("gainer"),
            top_stock_expr("loser"),
        ),
        tables.INDEX_BARS: ("1 AS index_rows",),
    }
    combined_df = create_dates_df(warehouse.spark, load.dates, "trade_date")
    for table, columns in projections.items():
        table_df = _read_for_dates(warehouse, table, load.dates).selectExpr(
            "trade_date", *columns
        )
        combined_df = combined_df.unionByName(table_df, allowMissingColumns=True)
    return combined_df.groupBy("trade_date").agg(
        *exprs(
            f"{is_in('trade_date', load.gaps)} AS was_gap",
            "count(bars) AS bars",
            "sum(volume) AS volume",
            "count(flow_rows) AS flow_rows",
            "sum(total) AS net_total",
            "count(sector_rows) AS sector_rows",
            "count(board_rows) AS board_rows",
            "max(top_gainer) AS top_gainer",
            "max(top_loser) AS top_loser",
            "count(index_rows) AS index_rows",
        )
    )


def reload_date(warehouse: Warehouse, day: date, run_time: datetime) -> None:
    """Load corrected quotes for one date and replace only that date's leaderboards. The date need not be a gap."""
    load_quotes(warehouse, run_time, _read_payloads(warehouse, [day]))
    refresh_leaderboards(warehouse, [day])


def rerun_sector_bars(warehouse: Warehouse, run_time: datetime) -> list[date]:
    """Load all landed quotes, including late arrivals and corrections, and upsert sector bars for their dates."""
    dates = load_quotes(warehouse, run_time)
    refresh_sector_bars(warehouse, dates)
    return dates


def audit_daily_feeds(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Log and return the outcome of each daily feed for every date ever requested."""
    payloads = warehouse.read(PAYLOADS)
    rows = parse_payloads(payloads, layouts.DAILY_FEEDS)
    outcomes = _Outcomes(
        feeds.summarize_daily_outcomes(
            feeds.get_requested_dates(payloads), payloads, rows
        )
    ).rows
    append_log(warehouse, outcomes_to_log_entries(outcomes), run_time, "audit")
    return outcomes


def register_stocks(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Insert and return quoted stocks that are missing from the stock list. Existing stocks are never updated."""
    quotes = feeds.quote_rows(
        parse_payloads(warehouse.read(PAYLOADS), layouts.QUOTE_FEEDS)
    )
    with warehouse.locked(STOCKS):
        inserted_stocks = warehouse.append(
            STOCKS, find_new_stocks(warehouse.read(STOCKS), quotes, run_time)
        )
    log.info("%d stocks added", inserted_stocks.count())
    return inserted_stocks


def _upsert_quotes(
    warehouse: Warehouse, rows: DataFrame, dates: Collection[date], run_time: datetime
) -> None:
    """Upsert quotes from the parsed rows into the daily bars. ``dates`` must cover their trade dates."""
    quotes = feeds.quote_rows(rows).selectExpr(
        "*", "left(stock_code, 2) AS sector_code"
    )
    merge_feed_rows(warehouse, BARS, dates, quotes, tables.BAR_VALUES, run_time)


def _upsert_flows(
    warehouse: Warehouse, rows: DataFrame, dates: Collection[date], run_time: datetime
) -> None:
    """Upsert institutional flows from the parsed rows. ``dates`` must cover their trade dates."""
    merge_feed_rows(
        warehouse,
        FLOWS,
        dates,
        feeds.select_flow_rows(rows),
        tables.FLOW_VALUES,
        run_time,
    )


def _read_for_dates(
    warehouse: Warehouse, table: tables.Table, dates: Collection[date]
) -> DataFrame:
    """Read a table's rows for the given dates. If it is partitioned by day, only matching partitions are listed."""
    is_daily = table.partitioning is tables.BY_DAY
    return (
        warehouse.read_periods(table, dates)
        if is_daily
        else warehouse.read(table).filter(is_in("trade_date", dates))
    )


def _read_payloads(warehouse: Warehouse, dates: Collection[date]) -> DataFrame:
    return warehouse.read(PAYLOADS).filter(is_in("request_date", dates))


def _record_and_list_open_gaps(
    warehouse: Warehouse, as_of: date, lookback: int
) -> dict[date, str]:
    """Record recent gaps and return all open gaps, including those from earlier runs, oldest first."""
    _set_gap_state(warehouse, find_gaps(warehouse, as_of, lookback), _FOUND)
    return {
        date.fromisoformat(day): state
        for day, state in sorted(warehouse.note(_OPEN_GAPS).items())
    }


def _set_gap_state(
    warehouse: Warehouse, dates: Collection[date], state: str | None
) -> None:
    """Set the processing state of the given gap dates. A state of ``None`` closes them."""
    with warehouse.locked(_OPEN_GAPS):
        current = warehouse.note(_OPEN_GAPS)
        updated = {
            day: gap_state
            for day, gap_state in (
                current | dict.fromkeys(map(str, dates), state)
            ).items()
            if gap_state
        }
        if updated != current:
            warehouse.leave_note(_OPEN_GAPS, updated)


def _load_dates(
    warehouse: Warehouse,
    dates: Collection[date],
    run_time: datetime,
    on_bars_merged: Callable[[], object] = lambda: None,
    concurrent_steps: Sequence[Callable[[], object]] = (),
) -> None:
    """Load the feeds for the given dates. The fetch log is written last, so it never records an incomplete run."""
    payloads = _read_payloads(warehouse, dates)

    def merge_bars(rows: DataFrame, quote_dates: list[date]) -> None:
        _upsert_quotes(warehouse, rows, quote_dates, run_time)
        on_bars_merged()

    def load_feeds() -> DataFrame:
        with loading(warehouse, layouts.DAILY_FEEDS, payloads) as rows:
            requested_dates = create_dates_df(warehouse.spark, dates, "request_date")
            outcomes = _Outcomes(
                feeds.summarize_daily_outcomes(requested_dates, payloads, rows)
            )
            run_concurrently(
                warehouse.spark,
                partial(
                    merge_bars, rows, outcomes.dates_with_rows(layouts.QUOTE_FEEDS)
                ),
                partial(
                    _upsert_flows,
                    warehouse,
                    rows,
                    outcomes.dates_with_rows([layouts.FLOWS]),
                    run_time,
                ),
                partial(quarantine, warehouse, rows),
            )
        return outcomes.rows

    outcomes, *_ = run_concurrently(warehouse.spark, load_feeds, *concurrent_steps)
    append_log(warehouse, outcomes_to_log_entries(outcomes), run_time, sorted(dates))
