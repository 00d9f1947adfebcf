"""Command-line interface: one command per job, plus predefined queries and SQL. A failed job exits with an error."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from candlemill.functions.sql import is_in, literals
from candlemill.operators.prices import resolve_bar_requests
from candlemill.operators.sectors import build_industry_volume_report
from candlemill.plans import (
    catalog,
    daily,
    derived,
    fundamentals,
    importing,
    indices,
    initial,
    landing,
    steps,
)
from candlemill.queries.catalog import QUERIES, run_query
from candlemill.session import build_session
from candlemill.sources import layouts
from candlemill.sources.tables import BARS, QUARANTINE, SECTORS, STOCKS
from candlemill.sources.warehouse import Warehouse, open_tables
from candlemill.streaming.catalog import STREAMS, start_stream

Handler = Callable[[Warehouse, Namespace], DataFrame | None]
Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}
_DAILY_FEEDS = {feed.name: feed for feed in layouts.DAILY_FEEDS}
_IMPORTED_TABLES = {table.name: table for table in importing.LIVE_COLUMN_MAPS}


def _make_option(name: str, description: str, **kwargs: object) -> Option:
    return name, {"help": description, **kwargs}


def _make_date_option(name: str, description: str, **kwargs: object) -> Option:
    return _make_option(
        name, description, type=date.fromisoformat, metavar="YYYY-MM-DD", **kwargs
    )


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


_KEY_VALUE_SETTINGS = {
    "type": lambda text: text.partition("=")[::2],
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_REQUEST_SCHEMA = "request_id: bigint, stock_code: string, request_date: date"
_DRY_RUN_OPTION = _make_option(
    "--dry-run", "show what would be loaded and write nothing", action="store_true"
)
_DATE_OPTION = _make_date_option("--date", "only this date (default: all)")
_LANDING_OPTIONS = (
    _make_option("kind", "which answers", choices=["quotes", "revenue"]),
    _make_option("folder", "the landing folder"),
)


@_register_command(
    "daily-load",
    _make_date_option("--date", "exactly this date, without gap check or weekday test"),
    _make_date_option("--start", "first date (default: today)"),
    _make_date_option("--end", "last date (default: the first)"),
    _make_option(
        "--no-gap-check",
        "do not also load recent weekdays that have no bars",
        action="store_true",
    ),
)
def _run_daily_load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load quotes and flows, then refresh sector bars, leaderboards and indices."""
    if args.date:
        load_result = daily.load_market_dates(warehouse, [args.date], args.now)
    else:
        start = args.start or args.now.date()
        load_result = daily.load_market_range(
            warehouse,
            start,
            args.end or start,
            args.now,
            check_gaps=not args.no_gap_check,
        )
    return daily.summarize_load(warehouse, load_result)


@_register_command("backfill-gaps")
def _backfill_gaps(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill quotes and flows for recent weekdays that have no bars, leaving derived tables to the next load."""
    daily.backfill_gaps(warehouse, args.now)


@_register_command("recover-outage")
def _recover_outage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the full daily job for recent weekdays that have no bars, and for incomplete backfills."""
    return daily.summarize_load(warehouse, daily.recover_outage(warehouse, args.now))


@_register_command("load-quotes", _DRY_RUN_OPTION)
def _load_quotes(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Upsert all landed quotes into the daily bars."""
    if args.dry_run:
        return daily.preview_quotes(warehouse)
    daily.load_quotes(warehouse, args.now)
    return None


@_register_command("rerun-sector-bars")
def _rerun_sector_bars(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert all landed quotes, then the sector bars for those dates."""
    daily.rerun_sector_bars(warehouse, args.now)


@_register_command("load-flows")
def _load_flows(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert all landed institutional flows."""
    daily.load_flows(warehouse, args.now)


@_register_command(
    "load-feed",
    _make_option("feed", "the daily feed to load", choices=list(_DAILY_FEEDS)),
)
def _load_feed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Upsert and log all landed payloads of one daily feed. Concurrent runs are supported."""
    return daily.load_feed(warehouse, args.now, _DAILY_FEEDS[args.feed])


@_register_command("reload-date", _make_date_option("date", "the corrected date"))
def _reload_date(warehouse: Warehouse, args: Namespace) -> None:
    """Reload one day's quotes and replace only that day's leaderboards."""
    daily.reload_date(warehouse, args.date, args.now)


@_register_command("leaderboard", _DATE_OPTION)
def _build_leaderboard(warehouse: Warehouse, args: Namespace) -> None:
    """Rank and store the top gainers and losers. A date without bars falls back to the previous trading day."""
    if args.date:
        derived.refresh_leaderboard_for(warehouse, args.date)
    else:
        derived.refresh_leaderboards(warehouse)


@_register_command("sector-bars", _DATE_OPTION, _DRY_RUN_OPTION)
def _upsert_sector_bars(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Upsert the volume-weighted sector bars, and list the industries that match no sector."""
    dates = [args.date] if args.date else None
    if not args.dry_run:
        return derived.refresh_sector_bars(warehouse, dates)
    report = build_industry_volume_report(*map(warehouse.read, (BARS, STOCKS, SECTORS)))
    return (report.filter(is_in("trade_date", dates)) if dates else report).orderBy(
        "trade_date", "volume_rank"
    )


@_register_command("rebuild-sectors")
def _rebuild_sectors(warehouse: Warehouse, args: Namespace) -> None:
    """Drop invalid sectors and obsolete industry labels, and rebuild all sector bars."""
    derived.clean_and_rebuild_sectors(warehouse, args.now)


@_register_command("monthly-revenue", _DRY_RUN_OPTION)
def _load_monthly_revenue(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Upsert the monthly revenue reports and refresh each stock's industry."""
    load_result = fundamentals.load_monthly_revenue(
        warehouse, args.now, dry_run=args.dry_run
    )
    return load_result.preview if args.dry_run else None


@_register_command("otc-revenue", _DRY_RUN_OPTION)
def _load_otc_revenue(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Upsert the over-the-counter monthly revenue reports."""
    load_result = fundamentals.load_otc_revenue(
        warehouse, args.now, dry_run=args.dry_run
    )
    return load_result.preview if args.dry_run else None


@_register_command("earnings-per-share", _DRY_RUN_OPTION)
def _rebuild_earnings_per_share(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the quarterly earnings per share from the earnings reports and financial statements."""
    return fundamentals.load_earnings_per_share(warehouse, dry_run=args.dry_run)


@_register_command("quarterly-results", _DRY_RUN_OPTION)
def _load_quarterly_results(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Upsert the quarterly margin reports."""
    load_result = fundamentals.load_quarterly_results(
        warehouse, args.now, dry_run=args.dry_run
    )
    return load_result.preview if args.dry_run else None


@_register_command(
    "statements",
    _DRY_RUN_OPTION,
    _make_option("--limit", "only the first stocks in code order", type=int),
)
def _backfill_from_statements(
    warehouse: Warehouse, args: Namespace
) -> DataFrame | None:
    """Backfill quarterly revenue and margins from financial statements."""
    load_result = fundamentals.backfill_statements(
        warehouse, args.now, limit=args.limit, dry_run=args.dry_run
    )
    return load_result.preview if args.dry_run else None


@_register_command(
    "indices",
    _make_date_option("--end", "last date (default: today)"),
    _make_option("--symbol", "only this index"),
    _make_date_option(
        "--bootstrap-start", "first date for an index that has no bars yet"
    ),
)
def _load_indices(warehouse: Warehouse, args: Namespace) -> None:
    """Append the downloaded index bars that are newer than the stored ones."""
    indices.backfill_indices(
        warehouse, args.end or args.now.date(), args.symbol, args.bootstrap_start
    )


@_register_command("initial-load")
def _run_initial_load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build bars, flows, revenue and quarterly results using only the landed payloads."""
    initial.initial_load(warehouse, args.now)
    return initial.control_totals(warehouse)


@_register_command("register-stocks")
def _register_stocks(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Add quoted stocks that are missing from the stock list."""
    return daily.register_stocks(warehouse, args.now)


@_register_command("sync-industries")
def _sync_industries(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Update each stock's industry to the latest reported value."""
    return fundamentals.sync_stock_industries(warehouse).filter("changed")


@_register_command("industry-history")
def _rebuild_industry_history(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Rebuild the effective-dated history of each stock's industry from its revenue reports."""
    return fundamentals.build_industry_history(warehouse)


@_register_command("audit-feeds")
def _audit_feeds(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Log every daily feed's status and quarantine all invalid payloads and rows, without loading anything."""
    daily.audit_daily_feeds(warehouse, args.now)
    steps.quarantine_all_feeds(warehouse)
    return warehouse.read(QUARANTINE).groupBy("feed", "reason").count()


@_register_command("land-files", *_LANDING_OPTIONS)
def _land_files(warehouse: Warehouse, args: Namespace) -> None:
    """Write raw payloads to a landing folder, one file per payload, for archiving or for other tools."""
    landing.land_files(
        warehouse,
        layouts.QUOTE_FEEDS if args.kind == "quotes" else [layouts.REVENUE],
        args.folder,
    )


@_register_command("ingest-files", *_LANDING_OPTIONS)
def _ingest_files(warehouse: Warehouse, args: Namespace) -> None:
    """Read a landing folder of JSON or CSV files into typed rows."""
    (
        landing.ingest_quote_files
        if args.kind == "quotes"
        else landing.ingest_revenue_files
    )(warehouse, args.folder)


@_register_command(
    "stream",
    _make_option("name", "the stream to run", choices=list(STREAMS)),
    _make_option(
        "--folder", "the folder in which its source table lands (default: the seed)"
    ),
    _make_option(
        "--every",
        "keep running at this interval, like '1 minute' (default: stop when caught up)",
    ),
    _make_option("--files-per-batch", "the most files to take at a time", type=int),
)
def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming query that updates a table as payloads or trades arrive."""
    start_stream(
        args.name, warehouse, args.folder, args.every, args.files_per_batch
    ).awaitTermination()


@_register_command(
    "query",
    _make_option(
        "name", f"one of {', '.join(QUERIES)}", choices=list(QUERIES), metavar="name"
    ),
    _make_option(
        "--set",
        "an argument of the query, like days=60; may be repeated",
        **_KEY_VALUE_SETTINGS,
    ),
    _make_option("--stock", "only this stock's rows; may be repeated", action="append"),
)
def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a predefined query. A job invoked this way is a dry run that leaves the tables unchanged."""
    df = run_query(args.name, warehouse.spark, warehouse.root, args.now, dict(args.set))
    return df.filter(is_in("stock_code", args.stock)) if args.stock else df


@_register_command(
    "quote",
    _make_option(
        "requests",
        "a stock code for its newest bar, or CODE@YYYY-MM-DD for that day's",
        nargs="*",
    ),
    _make_option(
        "--file", "Parquet with more requests: request_id, stock_code and request_date"
    ),
)
def _look_up_quotes(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Look up the name and bar for each requested stock, and report the reason for any unmatched request."""
    parsed_requests = (text.partition("@") for text in args.requests)
    rows = (
        literals([request_id, code, day or None])
        for request_id, (code, _, day) in enumerate(parsed_requests, 1)
    )
    requests_sql = f"CAST(array({', '.join(f'struct({row})' for row in rows)}) AS array<struct<{_REQUEST_SCHEMA}>>)"
    requests = warehouse.spark.sql(f"SELECT inline({requests_sql})")
    if args.file:
        requests = requests.unionByName(
            warehouse.spark.read.parquet(args.file).select(*requests.columns)
        )
    return resolve_bar_requests(
        requests, warehouse.read(STOCKS), warehouse.read(BARS)
    ).orderBy("request_id")


@_register_command("sql", _make_option("statement", "a Spark SQL query"))
def _run_sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run SQL over the tables and the standard views."""
    catalog.register_all(warehouse, args.now.date())
    return warehouse.spark.sql(args.statement)


@_register_command(
    "import",
    _make_option("export", "the folder with one <table>.parquet per exported table"),
    _make_option(
        "--table",
        "only this table; may be repeated",
        action="append",
        choices=list(_IMPORTED_TABLES),
    ),
    _make_option(
        "--column",
        "the export's name for a column, like daily_kline.close_price=last; may be repeated",
        **_KEY_VALUE_SETTINGS,
    ),
)
def _import_tables(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Overwrite tables from a live database export, and show control totals for each column."""
    maps_by_name = {
        name: dict(importing.LIVE_COLUMN_MAPS[_IMPORTED_TABLES[name]])
        for name in args.table or _IMPORTED_TABLES
    }
    for target, source in args.column:
        table, _, column = target.partition(".")
        if table not in maps_by_name:
            raise SystemExit(f"{table} is not among the tables to import")
        maps_by_name[table][column] = source
    column_maps = {
        _IMPORTED_TABLES[name]: column_map for name, column_map in maps_by_name.items()
    }
    import_metrics = importing.import_tables(warehouse, args.export, column_maps)
    return importing.column_totals(warehouse, column_maps, import_metrics)


@_register_command(
    "init",
    _make_option(
        "--seed", "the folder with existing tables, in which payloads keep landing"
    ),
)
def _init_warehouse(warehouse: Warehouse, _: Namespace) -> None:
    """Initialize a warehouse, either empty or from a seed folder that is read in place and never modified."""
    warehouse.create()


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument("warehouse", help="the warehouse's folder")
    parent_parser.add_argument(
        "--master", help="the Spark master, if not the configured one"
    )
    parent_parser.add_argument(
        "--conf", help="a Spark setting; may be repeated", **_KEY_VALUE_SETTINGS
    )
    parent_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the time to run as of",
    )
    parent_parser.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    parent_parser.add_argument(
        "--show", type=int, default=50, help="the number of result rows to show"
    )
    parser = ArgumentParser(
        prog="candlemill", description="An equity-market warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    is_new = args.handler is _init_warehouse
    warehouse = (
        Warehouse(spark, args.warehouse, args.seed)
        if is_new
        else open_tables(spark, args.warehouse)
    )
    if not isinstance(warehouse, Warehouse):
        raise SystemExit(
            f"there is no warehouse at {args.warehouse}; start one with the init command"
        )
    result = args.handler(warehouse, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
