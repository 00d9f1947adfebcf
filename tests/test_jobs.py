"""Test the batch jobs on small warehouses: output tables, run reports and recovery from interruptions."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from candlemill import Warehouse
from candlemill.plans import (
    catalog,
    daily,
    derived,
    fundamentals,
    indices,
    initial,
    landing,
    steps,
)
from candlemill.queries.quality import constraint_audit
from candlemill.queries.views import sector_daily
from candlemill.session import run_concurrently
from candlemill.sources import layouts, tables
from candlemill.sources.tables import (
    BARS,
    FETCH_LOG,
    FLOWS,
    LEADERBOARD,
    PAYLOADS,
    QUARANTINE,
    SECTOR_BARS,
    STOCKS,
)
from tests import support
from tests.support import (
    FRI,
    MON,
    RUN_TIME,
    THU,
    TUE,
    WED,
    make_bar,
    quote_row,
    quote_payload,
    seed,
    stock,
    values,
)

STORED_AT = datetime(2024, 1, 1)
QUARTER = {
    "stock_code": "1101",
    "fiscal_year": "112",
    "fiscal_quarter": "1",
    "stock_name": "Alpha",
}


@pytest.fixture
def market(warehouse):
    """Seed bars for two stocks up to Monday. Payloads correct Monday and add Tuesday; Wednesday's fetch failed."""
    seed(
        warehouse,
        STOCKS,
        [
            stock("1101", "Steel"),
            stock("1102", "存託憑證"),
            stock("1103", "Unlisted trade"),
        ],
    )
    sector_names = {"01": "Steel", "90": "ETF", "98": "存託憑證"}
    seed(
        warehouse,
        tables.SECTORS,
        [
            {"sector_code": code, "sector_name": name}
            for code, name in sector_names.items()
        ],
    )
    existing_bars = [
        make_bar("1101", day, close, open_price=9, created_at=STORED_AT)
        for day, close in ((THU, 8), (FRI, 10), (MON, 11))
    ]
    seed(warehouse, BARS, [*existing_bars, make_bar("1102", FRI, 5)])
    seed(warehouse, FETCH_LOG, [{"log_id": 7, "status": "ok"}])
    seed(
        warehouse,
        tables.INDEX_BARS,
        [{"symbol": "TWII", "trade_date": FRI}, {"symbol": "SOX", "trade_date": WED}],
    )
    index_quotes = [
        ("^TWII", THU, 1.0),
        ("^TWII", MON, 2.125),
        ("^TWII", MON, 3.0),
        ("^DJI", MON, 4.0),
    ]
    seed(
        warehouse,
        tables.INDEX_QUOTES,
        [
            {
                "quote_id": quote_id,
                "ticker": ticker,
                "bar_time": f"{day}T23:00:00-05:00",
                "close_price": close,
            }
            for quote_id, (ticker, day, close) in enumerate(index_quotes)
        ],
    )
    revenue_row = support.feed_row(
        layouts.REVENUE, "1101", year_month="11212", industry="Cement", revenue="5"
    )
    seed(
        warehouse,
        PAYLOADS,
        [
            quote_payload(1, MON, quote_row("1101", "10", "500")),
            quote_payload(
                2,
                TUE,
                quote_row("1101", "1"),
                quote_row("1101", "12"),
                quote_row("2330", "7"),
                quote_row("ETF01", "1"),
            ),
            quote_payload(3, WED, http_status=504),
            support.flow_payload(4, TUE, "1101", "-30"),
            support.revenue_payload(
                5,
                revenue_row,
                support.feed_row(layouts.REVENUE, "1101", year_month="n/a"),
            ),
            support.report_payload(
                6, layouts.MARGINS, QUARTER | {"gross_margin": "40"}
            ),
            support.report_payload(7, layouts.EARNINGS, QUARTER | {"eps": "2"}),
            support.statement_payload(
                8,
                "1101",
                ("2023-03-31", "Revenue", 10),
                ("2023-03-31", "GrossProfit", 1),
            ),
            support.statement_payload(9, "1102", ("2023-03-31", "Revenue", 20)),
            support.statement_payload(
                10, "1103", ("2023-03-31", "Revenue", 30), status=402
            ),
        ],
    )
    revenue_keys = [
        {"stock_code": "6488", "year_month": month} for month in ("11211", "2023-11")
    ]
    seed(
        warehouse,
        tables.OTC_REVENUE,
        [key | {"revenue": 1, "created_at": STORED_AT} for key in revenue_keys],
    )
    otc_values = [
        ("11211", "-", ""),
        (" 11212", "-1,200", ""),
        ("11213", "x", ""),
        ("11212", "7", "1,5"),
    ]
    otc_rows = (
        support.feed_row(
            layouts.REVENUE,
            "6488",
            year_month=month,
            revenue=amount,
            revenue_yoy=growth,
        )
        for month, amount, growth in otc_values
    )
    seed(
        warehouse,
        tables.OTC_PAYLOADS,
        [support.revenue_payload(3, *otc_rows) | {"feed": layouts.OTC_REVENUE.name}],
    )
    return warehouse


def snapshot_tables(warehouse, *selected_tables):
    return {table.name: values(warehouse.read(table)) for table in selected_tables}


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_quote_upsert_overwrites_with_nulls_and_preserves_created_at(market):
    assert daily.load_quotes(market, RUN_TIME) == [MON, TUE]
    columns = (
        "trade_date",
        "stock_code",
        "open_price",
        "close_price",
        "sector_code",
        "created_at",
    )
    assert values(market.read_periods(BARS, [MON, TUE]), *columns) == [
        (MON, "1101", None, 10, None, STORED_AT),
        (TUE, "1101", None, 12, "11", RUN_TIME),
        (TUE, "2330", None, 7, "23", RUN_TIME),
    ]
    assert values(market.read(QUARANTINE), "payload_id", "row_no", "reason") == [
        (2, 4, "bad_code"),
        (3, 0, "bad_payload"),
    ]


def test_daily_job_backfills_gaps_logs_every_feed_and_is_idempotent_except_for_log(
    market,
):
    assert daily.load_market_range(market, MON, TUE, RUN_TIME) == daily.DailyLoad(
        [MON, TUE, WED], gaps=[TUE, WED]
    )
    log_df = market.read(FETCH_LOG)
    assert values(
        log_df.filter("status = 'ok' AND log_id > 7"),
        "start_date",
        "stock_code",
        "records_fetched",
    ) == [
        (MON, "TSE_ALL", 1),
        (TUE, "INST_ALL", 1),
        (TUE, "TSE_ALL", 3),
    ]
    assert values(market.read(SECTOR_BARS), "trade_date", "change_pct") == [
        (MON, None),
        (TUE, 20),
    ]
    output_tables = (
        BARS,
        FLOWS,
        SECTOR_BARS,
        LEADERBOARD,
        tables.INDEX_BARS,
        QUARANTINE,
    )
    first_snapshot = snapshot_tables(market, *output_tables)
    daily.load_market_range(market, MON, TUE, datetime(2024, 1, 10, 19))
    assert snapshot_tables(market, *output_tables) == first_snapshot
    assert values(market.read(FETCH_LOG), "log_id") == [
        (log_id,) for log_id in range(7, 26)
    ]


TABLES_BY_JOB = {
    daily.recover_outage: (
        *(BARS, FLOWS, QUARANTINE, FETCH_LOG, tables.INDEX_BARS),
        *(SECTOR_BARS, tables.UNMAPPED_INDUSTRIES, tables.PRIOR_CLOSES, LEADERBOARD),
    ),
    daily.backfill_gaps: (BARS, FLOWS, QUARANTINE, FETCH_LOG),
    derived.clean_and_rebuild_sectors: (
        STOCKS,
        tables.SECTORS,
        tables.INDUSTRIES,
        SECTOR_BARS,
    ),
    fundamentals.load_monthly_revenue: (tables.REVENUE, STOCKS, QUARANTINE),
    fundamentals.load_otc_revenue: (tables.OTC_REVENUE, QUARANTINE),
    fundamentals.backfill_statements: (tables.QUARTERS, QUARANTINE),
}


@pytest.mark.parametrize("job", TABLES_BY_JOB)
def test_job_interrupted_after_each_table_matches_uninterrupted_run(
    spark, market, tmp_path, job
):
    baseline = Warehouse(spark, str(tmp_path / "undisturbed"), market.seed_dir)
    job(baseline, RUN_TIME)
    assert support.run_with_interruptions(lambda: job(market, RUN_TIME)) == {
        table.name for table in TABLES_BY_JOB[job]
    }
    output_tables = [
        table for table in tables.ALL_TABLES if Path(baseline.root, table.name).exists()
    ]
    assert snapshot_tables(market, *output_tables) == snapshot_tables(
        baseline, *output_tables
    )


def test_interrupted_daily_job_logs_nothing_and_leaves_gaps_for_backfill(
    market, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "refresh_leaderboards", stop)
        daily.load_market_range(market, WED, WED, RUN_TIME)
    assert daily.backfill_gaps(market, RUN_TIME) == [TUE, WED]
    assert values(market.read(FLOWS), "trade_date", "total") == [(TUE, -30)]
    assert values(market.read_periods(BARS, [MON]), "close_price") == [(11,)]
    assert market.read(FETCH_LOG).count() == 1 + 2 * 3


def test_next_daily_job_refreshes_derived_tables_for_backfilled_dates(market):
    daily.backfill_gaps(market, RUN_TIME)
    assert daily.backfill_gaps(market, RUN_TIME) == [WED]
    assert daily.load_market_range(market, WED, WED, RUN_TIME).gaps == [TUE, WED]
    assert values(
        daily.read_derived_rows(market, [TUE]),
        "kind",
        "code",
        "close_price",
        "change_pct",
    ) == [
        ("gainer", "1101", 12, 9.09),
        ("loser", "1101", 12, 9.09),
        ("sector", "01", 12, 9.09),
    ]
    assert daily.recover_outage(market, RUN_TIME).gaps == [WED]


def test_concurrent_loads_of_different_tables_share_quarantine(spark, market):
    malformed = [
        support.payload(30, layouts.FLOWS, "<html>", request_date=TUE),
        support.payload(31, layouts.MARGINS, ""),
    ]
    seed(market, PAYLOADS, malformed)
    reopened = Warehouse(spark, market.root, market.seed_dir)
    run_concurrently(
        spark,
        lambda: daily.load_flows(market, RUN_TIME),
        lambda: fundamentals.load_quarterly_results(reopened, RUN_TIME),
    )
    assert market.read(FLOWS).count() == market.read(tables.QUARTERS).count() == 1
    assert values(market.read(QUARANTINE), "payload_id") == [(30,), (31,)]


def test_feed_audit_appends_one_log_row_per_date_and_feed(market):
    daily.audit_daily_feeds(market, RUN_TIME)
    row_counts = {(MON, "TSE_ALL"): 1, (TUE, "INST_ALL"): 1, (TUE, "TSE_ALL"): 3}
    expected_keys = [
        (day, feed)
        for day in (MON, TUE, WED)
        for feed in ("INST_ALL", "TPEX_ALL", "TSE_ALL")
    ]
    new_entries = [
        (
            log_id,
            feed,
            day,
            day,
            "ok" if (day, feed) in row_counts else "fail",
            row_counts.get((day, feed), 0),
            RUN_TIME,
        )
        for log_id, (day, feed) in enumerate(expected_keys, 8)
    ]
    columns = (
        "log_id",
        "stock_code",
        "start_date",
        "end_date",
        "status",
        "records_fetched",
        "created_at",
    )
    assert values(market.read(FETCH_LOG), *columns) == [
        (7, None, None, None, "ok", None, None),
        *new_entries,
    ]


def test_otc_revenue_normalizes_months_and_avoids_quarantine_id_collisions(market):
    fundamentals.load_otc_revenue(market, RUN_TIME)
    daily.load_quotes(market, RUN_TIME)
    assert values(market.read(tables.OTC_REVENUE)) == [
        ("6488", "11211", 1, STORED_AT),
        ("6488", "2023-11", None, STORED_AT),
        ("6488", "2023-12", -1200, RUN_TIME),
    ]
    assert values(
        market.read(QUARANTINE).filter("payload_id = 3"), "feed", "row_no", "reason"
    ) == [
        ("REVENUE_TPEX", 3, "bad_period"),
        ("REVENUE_TPEX", 4, "bad_number"),
        ("TSE_ALL", 0, "bad_payload"),
    ]


def test_queries_read_materialized_sector_bars_and_leaderboards(spark, market):
    derived.refresh_sector_bars(market, [MON])
    derived.refresh_leaderboards(market, [MON])
    assert values(sector_daily(spark, market.root), "trade_date") == [(MON,)]
    audit_df = constraint_audit(spark, market.root).filter(
        "table_name = 'daily_leaderboard'"
    )
    assert set(values(audit_df, "checked_rows")) == {(2,)}


def test_load_reparses_rows_after_cache_eviction(spark, market, monkeypatch):
    merge_periods = steps.merge_periods

    def clear_cache_then_merge(*args):
        spark.catalog.clearCache()
        merge_periods(*args)

    monkeypatch.setattr(steps, "merge_periods", clear_cache_then_merge)
    daily.load_quotes(market, RUN_TIME)
    assert values(market.read_periods(BARS, [TUE]), "stock_code", "close_price") == [
        ("1101", 12),
        ("2330", 7),
    ]


def test_weekend_range_loads_nothing_without_gap_check(market):
    assert (
        daily.load_market_range(
            market, date(2024, 1, 6), date(2024, 1, 7), RUN_TIME, check_gaps=False
        ).dates
        == []
    )
    assert not Path(market.root).exists()


def test_reload_clears_stale_leaderboard_rows_and_preserves_other_dates(market):
    derived.refresh_leaderboards(market)
    assert values(market.read(LEADERBOARD), "trade_date") == [
        (FRI,),
        (FRI,),
        (MON,),
        (MON,),
    ]
    daily.reload_date(market, MON, RUN_TIME)
    assert values(market.read(LEADERBOARD), "trade_date") == [(FRI,), (FRI,)]
    assert market.read_periods(BARS, [TUE]).isEmpty()


def test_leaderboard_falls_back_to_previous_trading_day(market):
    assert derived.refresh_leaderboard_for(market, date(2024, 1, 7)) == FRI
    assert values(market.read(LEADERBOARD), "trade_date", "change_percent") == [
        (FRI, 25),
        (FRI, 25),
    ]


def test_sector_rerun_preserves_original_amount_and_reports_unmapped_industries(market):
    assert values(derived.refresh_sector_bars(market, [MON, WED])) == [
        ("Unlisted trade", 1)
    ]
    daily.rerun_sector_bars(market, RUN_TIME)
    assert values(market.read(SECTOR_BARS), "trade_date", "volume", "amount") == [
        (MON, 500, 100),
        (TUE, 100, 100),
    ]


def test_cleanup_reclassifies_depositary_receipts_as_etfs_and_drops_their_sector(
    market,
):
    derived.refresh_sector_bars(market)
    derived.clean_and_rebuild_sectors(market, RUN_TIME)
    assert values(market.read(STOCKS), "industry") == [
        ("ETF",),
        ("Steel",),
        ("Unlisted trade",),
    ]
    assert values(market.read(tables.INDUSTRIES)) == [
        ("01", "Steel", RUN_TIME),
        ("90", "ETF", RUN_TIME),
    ]
    for table in (tables.SECTORS, SECTOR_BARS):
        assert set(values(market.read(table), "sector_code")) == {("01",), ("90",)}


def test_index_backfill_appends_only_newer_dates_and_bootstraps_only_on_request(market):
    report = {
        index.symbol: (index.status, index.inserted)
        for index in indices.backfill_indices(market, WED)
    }
    assert report == {
        "TWII": ("pending", 1),
        "SOX": ("up_to_date", 0),
        "DJI": ("no_history", 0),
        "IXIC": ("no_history", 0),
    }
    assert [
        index.inserted for index in indices.backfill_indices(market, WED, "twii")
    ] == [0]
    indices.backfill_indices(market, WED, "^Dji", bootstrap_start=THU)
    inserted_df = market.read(tables.INDEX_BARS).filter("close_price IS NOT NULL")
    assert values(inserted_df, "symbol", "trade_date", "close_price", "volume") == [
        ("DJI", MON, 4, 0),
        ("TWII", MON, 2.12, 0),
    ]
    with pytest.raises(ValueError, match="unknown index"):
        indices.backfill_indices(market, WED, "N225")


def test_dry_runs_report_parsed_rows_without_writing(market):
    monthly = fundamentals.load_monthly_revenue(market, RUN_TIME, dry_run=True)
    quarterly = fundamentals.load_quarterly_results(market, RUN_TIME, dry_run=True)
    statements = fundamentals.backfill_statements(market, RUN_TIME, dry_run=True)
    otc = fundamentals.load_otc_revenue(market, RUN_TIME, dry_run=True)
    assert otc.periods == {
        ("REVENUE_TPEX", "2023-11"): 1,
        ("REVENUE_TPEX", "2023-12"): 1,
    }
    assert values(fundamentals.load_earnings_per_share(market, dry_run=True)) == [
        ("1101", 2023, "Q1", 2, "EPS", 7)
    ]
    assert monthly.periods == {("REVENUE", "11212"): 1, ("REVENUE", "other"): 1}
    assert quarterly.periods == {("EPS", "2023Q1"): 1, ("MARGINS", "2023Q1"): 1}
    assert values(quarterly.preview, "gross_margin", "eps") == [(40, 2)]
    assert (
        statements.preview.count(),
        statements.rows_written,
        statements.stocks_without_data,
    ) == (2, 0, 1)
    assert not Path(market.root).exists()


def test_monthly_job_stores_malformed_months_and_uses_last_non_empty_industry(market):
    for _ in range(2):
        fundamentals.load_monthly_revenue(market, RUN_TIME)
    assert values(market.read(tables.REVENUE), "year_month", "revenue") == [
        ("11212", 5),
        ("n/a", None),
    ]
    assert values(market.read(STOCKS).filter("stock_code = '1101'"), "industry") == [
        ("Cement",)
    ]
    assert fundamentals.sync_stock_industries(market).filter("changed").isEmpty()


def test_statement_backfill_updates_margins_preserves_names_and_respects_limit(market):
    fundamentals.load_quarterly_results(market, RUN_TIME)
    assert fundamentals.backfill_statements(market, RUN_TIME, limit=1).rows_written == 1
    assert values(
        market.read(tables.QUARTERS), "stock_code", "stock_name", "gross_margin"
    ) == [("1101", "Alpha", 10)]


def test_new_stock_is_registered_once(market):
    assert values(daily.register_stocks(market, RUN_TIME)) == [
        ("2330", "", "TSE", None, WED, RUN_TIME)
    ]
    assert daily.register_stocks(market, RUN_TIME).isEmpty()


def test_failed_initial_load_logs_error_and_preserves_existing_tables(
    market, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(initial, "load_flows", stop)
        initial.initial_load(market, RUN_TIME)
    assert market.read(BARS).count() == 4
    row_counts = initial.initial_load(market, RUN_TIME)
    assert row_counts == {
        "daily_kline": 3,
        "institutional_investors": 1,
        "monthly_revenue": 2,
        "quarterly_profit": 2,
    }
    log_entries = values(
        market.read(FETCH_LOG).filter("log_id > 7"),
        "status",
        "table_name",
        "records_fetched",
        "error_message",
    )
    assert values(market.read(QUARANTINE), "payload_id", "row_no") == [
        (2, 4),
        (3, 0),
        (10, 0),
    ]
    failure_entry = ("fail", FLOWS.name, 0, "InterruptedError: stopped by the test")
    assert log_entries == [
        failure_entry,
        *(("ok", name, count, None) for name, count in sorted(row_counts.items())),
    ]


def test_landed_files_match_payload_bodies_and_are_ingested_exactly_once(
    market, tmp_path
):
    landing_dir = tmp_path / "landing area"
    late_payloads = [
        quote_payload(20, WED, quote_row("1101", "3")),
        quote_payload(21, WED) | {"body": ""},
    ]
    seed(market, PAYLOADS, late_payloads)
    for _ in range(2):
        assert landing.land_files(market, layouts.QUOTE_FEEDS, str(landing_dir)) == 4
        support.run_with_interruptions(
            lambda: landing.ingest_quote_files(market, str(landing_dir))
        )
    assert (
        landing_dir / "feed=TSE_ALL" / f"request_date={WED}" / "20.json"
    ).read_bytes() == late_payloads[0]["body"].encode()
    assert values(market.read(tables.QUOTE_ROWS), "payload_id", "row_no") == [
        (1, 1),
        (2, 1),
        (2, 2),
        (2, 3),
        (20, 1),
    ]
    assert values(market.read(QUARANTINE), "payload_id", "row_no") == [
        (2, 4),
        (3, 0),
        (21, 0),
    ]


def test_registered_tables_and_views_are_queryable_with_sql(spark, market):
    derived.refresh_sector_bars(market, [MON])
    catalog.register_all(market, WED)
    assert values(spark.sql("SELECT sector_name, close_price FROM v_sector_daily")) == [
        ("Steel", 11)
    ]
    closes_df = spark.sql(
        f"SELECT name, close FROM stocks JOIN stock_prices USING (symbol) WHERE date = '{MON}'"
    )
    assert values(closes_df) == [("Company 1101", 11)]
    assert (
        spark.table("daily_kline").count()
        == spark.table("v_stock_daily_with_basic").count()
        == 4
    )
