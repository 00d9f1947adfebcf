"""Test the built-in queries against hand-computed results, with rows on both sides of each boundary condition."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pytest import approx

from candlemill import Warehouse
from candlemill.queries import common
from candlemill.sources import layouts, tables
from candlemill.sources.tables import (
    BARS,
    FETCH_LOG,
    FLOWS,
    INDEX_BARS,
    PAYLOADS,
    REVENUE,
    STOCKS,
    TRADES,
)
from tests import support
from tests.support import (
    FRI,
    MON,
    THU,
    TUE,
    WED,
    make_bar,
    make_bar_history,
    stock,
    values,
)


def day(day_number: int, month: int = 1) -> date:
    return date(2024, month, 1) + timedelta(day_number - 1)


def make_index_history(
    symbol: str, closes: list[float], start: date = day(1)
) -> list[dict]:
    return [row | {"symbol": symbol} for row in make_bar_history(symbol, closes, start)]


def trades(code: str, *rows: tuple) -> list[dict]:
    """Build trade records from (trade ID, date, seconds after 09:00, side, quantity, price) tuples."""
    return [
        {
            "trade_id": trade_id,
            "stock_code": code,
            "side": side,
            "quantity": quantity,
            "price": price,
        }
        | {
            "traded_at": datetime(trade_date.year, trade_date.month, trade_date.day, 9)
            + timedelta(seconds=offset)
        }
        for trade_id, trade_date, offset, side, quantity, price in rows
    ]


def test_statement_queries_support_any_fiscal_year(query):
    period_ends = [
        "2022-12-31",
        "2025-03-31",
        "2025-06-30",
        "2025-09-30",
        "2025-12-31",
        "2026-03-31",
    ]
    payload = support.statement_payload(
        1, "1101", *((end, "EPS", eps) for eps, end in enumerate(period_ends))
    )
    bars = [
        make_bar("1101", date(2026, 1, 2), 50),
        make_bar("1101", date(2026, 4, 1), 140),
    ]
    records = query("ingest_financial_statements", {PAYLOADS: [payload], BARS: bars})
    assert [str(record[4]) for record in records] == period_ends
    assert [quarter[1] for quarter in query("statement_margins", {})] == [
        2022,
        2025,
        2025,
        2025,
        2025,
        2026,
    ]
    assert [
        str(statement[1]) for statement in query("statement_pivot", {})
    ] == period_ends[1:5]
    assert query("price_earnings", {}) == [
        ("1101", 2026, "Q1", 2 + 3 + 4 + 5, date(2026, 4, 1), 140, 10)
    ]
    assert query("price_earnings", {}, as_of=date(2026, 3, 30)) == [
        ("1101", 2025, "Q4", 10, date(2026, 1, 2), 50, 5)
    ]


def test_reports_all_unmapped_industries(spark, query, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "new_work_folder", lambda *_: str(tmp_path / "trial"))
    stocks = [stock(str(i), f"industry {i:03d}") for i in range(150)]
    assert (
        query("sector_bars_daily", {STOCKS: stocks, BARS: [], tables.SECTORS: []}) == []
    )
    report = Warehouse(spark, str(tmp_path / "trial")).read(tables.UNMAPPED_INDUSTRIES)
    assert values(report) == [(row["industry"], 1) for row in stocks]


def test_momentum_ranks_by_rounded_signal_and_holds_for_one_calendar_month(query):
    january = day(10)
    april = day(10, 4)
    may = day(10, 5)
    june = day(10, 6)
    closes = {
        "a": {
            january: 1000,
            april: 1100.04,
            may: 550.02,
        },  # 10.004 rounds to b's 10.00; the lower code breaks the tie
        "b": {day(2): 1, january: 10, day(20): 0, april: 11, may: 22},
        "c": {january: 10, april: 9, june: 50},
        "d": {day(28, 3): 10, april: 99},
    }
    bars = [
        make_bar(code, trade_date, close)
        for code in closes
        for trade_date, close in closes[code].items()
    ]
    assert query("momentum_backtest", {BARS: bars}) == [
        (day(1, 4), 1, 1, 0, None),
        (day(1, 4), 2, 1, 1, approx(-50)),
        (day(1, 4), 4, 1, 1, approx(100)),
    ]


def test_beta_requires_thirty_date_aligned_return_pairs(query):
    index_bars = make_index_history(
        "TWII", [100, 200] * 15 + [0, 100]
    ) + make_index_history("SOX", [7] * 32)
    bars = (
        make_bar_history("a", [10, 40] * 15 + [999, 10])
        + make_bar_history("b", [10, 40] * 15 + [10])
        + make_bar_history("c", [5] * 32)
    )
    # Index returns alternate between +1 and -0.5; stock a's alternate between +3 and -0.75.
    assert query("index_beta", {BARS: bars, INDEX_BARS: index_bars}) == [
        ("a", 30, approx(2.5), approx(0.5), approx(1)),
        ("c", 30, approx(0), approx(0), None),
    ]


def test_index_lead_requires_lag_of_one_to_five_days(query):
    weekly_dates = [day(1) + timedelta(7 * week) for week in range(31)]
    bars = [
        make_bar(code, trade_date, 10 + 10 * (week % 2))
        for week, trade_date in enumerate(weekly_dates)
        for code in "ab"
    ]
    # Each index also has one bar per week, this many days before the stock bars, and moves inversely to them.
    lead_days = {"SOX": 5, "DJI": 6, "IXIC": 0, "TWII": 1}
    index_bars = [
        {
            "symbol": symbol,
            "trade_date": trade_date - timedelta(lead),
            "close_price": 20 - 10 * (week % 2),
        }
        for symbol, lead in lead_days.items()
        for week, trade_date in enumerate(weekly_dates)
    ]
    input_tables = {
        BARS: bars[:-1],
        STOCKS: [stock("a", "Steel"), stock("b", "Glass")],
        INDEX_BARS: index_bars,
    }
    assert query("overnight_index_lead", input_tables) == [
        ("Steel", "SOX", 30, approx(-1))
    ]


def test_release_return_uses_base_close_within_one_week_and_fifth_bar_after_release(
    query,
):
    bars = [
        *make_bar_history("a", [10, 1, 1, 0, 1, 1, 12, 99], day(15)),
        *[
            make_bar("b", day(8), 10),
            *make_bar_history("b", [1, 1, 1, 1, 10], day(1, 6)),
        ],
        *[make_bar("c", day(7), 10), *make_bar_history("c", [1] * 9, day(16))],
        *make_bar_history("d", [10, 1, 1, 1, 1], day(15)),
        *make_bar_history("e", [99, 10, 1, 1, 1, 1, 5], day(14)),
    ]
    growth = {"a": 5, "b": 0.01, "c": 5, "d": 5, "e": 0}
    reports = [
        {"stock_code": code, "year_month": "11212", "revenue_yoy": growth[code]}
        for code in growth
    ]
    reports += [{"stock_code": "a", "year_month": "2023-12", "revenue_yoy": 5}]
    assert query("revenue_release_returns", {BARS: bars, REVENUE: reports}) == [
        ("11212", "down", 1, 0, approx(-50)),
        ("11212", "up", 2, 1, approx(10)),
    ]


def test_resampling_preserves_null_open_and_starts_weeks_on_monday(query):
    friday, saturday, sunday, monday = (
        day(day_number, 3) for day_number in (29, 30, 31, 32)
    )
    bars = [
        make_bar("a", friday, 5, 1, high_price=6, low_price=4),
        make_bar("a", saturday, 0, 50, open_price=1, high_price=99, low_price=1),
        make_bar("a", sunday, 7, 2, open_price=5, high_price=8),
        make_bar("a", monday, 9, None, open_price=8),
    ]
    march = (None, 8, 4, 7, 3, 2)
    april = (8, None, None, 9, None, 1)
    starts = {"month": day(1, 3), "quarter": day(1), "week": day(25, 3)}
    expected = [
        row
        for period, start in starts.items()
        for row in (("a", period, start, *march), ("a", period, monday, *april))
    ]
    assert query("period_bars", {BARS: bars}) == expected


def test_max_drawdown_breaks_rounded_ties_by_earliest_date(query):
    bars = (
        make_bar_history("a", [300, 300, 200, 0, 299.99, 300, 900, 599.99])
        + make_bar_history("b", [1, 2])
        + make_bar_history("c", [8, 7.99])
    )
    assert query("max_drawdown", {BARS: bars}) == [
        ("a", 33.33, day(1), day(3), day(6)),
        ("b", 0, None, None, None),
        ("c", 0.13, day(1), day(2), None),
    ]


def test_streak_spans_market_wide_gaps_but_breaks_on_per_stock_gaps(query):
    days = [day(day_number) for day_number in (1, 2, 3, 10, 11, 12)]
    flows = {
        "a": [1, 2, 3, 4, 5, 0],
        "b": [7, -1, -1, -1, -1, -1],
        "c": [1, 1, "absent", 1, 1, 1],
        "d": [1, None, 1, 1, 1, 1],
    }
    rows = [
        {"stock_code": code, "trade_date": trade_date, "foreign_buy": shares}
        for code in flows
        for trade_date, shares in zip(days, flows[code], strict=True)
        if shares != "absent"
    ]
    assert query("foreign_buy_streaks", {FLOWS: rows}) == [
        ("a", day(1), day(11), "buy", 5, 15, False),
        ("b", day(2), day(12), "sell", 5, -5, True),
    ]


def test_request_is_open_unless_latest_attempt_by_time_and_id_is_exactly_ok(query):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    attempts = [
        ("a", late, "OK"),
        ("a", early, "fail"),
        ("a", early, "ok"),
        ("a", early, None),
        ("b", early, "ok"),
        ("b", None, "fail"),
        ("c", None, None),
        (None, late, "fail"),
    ]
    log_rows = [
        {
            "log_id": log_id,
            "stock_code": code,
            "start_date": MON,
            "end_date": TUE,
            "created_at": ts,
            "status": status,
        }
        | {"error_message": f"error {log_id}"}
        for log_id, (code, ts, status) in enumerate(attempts)
    ]
    assert query("open_fetch_failures", {FETCH_LOG: log_rows}) == [
        ("a", MON, TUE, 4, 2, 0, "OK", "error 0"),
        ("c", MON, TUE, 1, 1, 6, None, "error 6"),
    ]


def test_fetch_log_reconciliation_uses_inclusive_date_ranges(query):
    base_row = {
        "table_name": "daily_kline",
        "stock_code": "a",
        "start_date": FRI,
        "end_date": TUE,
        "status": "ok",
    }
    overrides = [
        {"records_fetched": 2},
        {"start_date": TUE, "end_date": FRI, "records_fetched": 2},
        {"stock_code": "b"},
        {"status": "OK"},
        {"table_name": None},
        {"end_date": None},
    ]
    log_rows = [
        base_row | override | {"log_id": log_id}
        for log_id, override in enumerate(overrides)
    ]
    bars = [make_bar("a", trade_date, None) for trade_date in (THU, FRI, MON, TUE, WED)]
    assert query("fetch_log_reconciliation", {FETCH_LOG: log_rows, BARS: bars}) == [
        (0, "a", 2, 3, -1),
        (1, "a", 2, 0, 2),
        (2, "b", None, 0, None),
    ]


def test_load_coverage_skips_weekend_due_dates_and_accepts_both_period_formats(query):
    input_tables = {
        BARS: [
            make_bar("a", day(15, 5), None),
            make_bar("b", day(15, 5), 1),
            make_bar("a", day(15, 6), 1),
        ],
        FLOWS: [],
        REVENUE: [
            {"stock_code": "a", "year_month": month}
            for month in ("11304", "2024-04", "2024/4", "11305")
        ],
        tables.OTC_REVENUE: [],
        tables.QUARTERS: [
            {"stock_code": "a", "fiscal_year": 2024, "fiscal_quarter": label}
            for label in ("Q2", "2", "q2")
        ],
    }
    rows = query("load_coverage", input_tables, start=day(15, 5), as_of=day(30, 6))
    assert [row for row in rows if not row[-1]] == [
        ("daily_kline", day(15, 5), 2, False),
        ("monthly_revenue", day(15, 5), 2, False),
        ("quarterly_profit", day(30, 6), 2, False),
    ]
    assert (
        len(rows) == 2 * 33 + 2 + 1
        and ("monthly_revenue_tpex", day(15, 5), 0, True) in rows
    )


def test_trade_reconciliation_treats_bar_low_and_high_as_inclusive(query):
    trade_rows = trades(
        "a",
        *(
            (trade_id, MON, 0, "hold", 1, price)
            for trade_id, price in enumerate([8.99, 9, 11, 11.03])
        ),
        (4, TUE, 0, "buy", 5, 10),
        (5, TUE, 0, "buy", -5, 20),
        (6, WED, 0, "buy", 1, 10),
    )
    bars = [
        make_bar("a", MON, 10, low_price=9, high_price=11),
        make_bar("a", TUE, 10, low_price=9),
    ]
    assert query("trades_against_bars", {TRADES: trade_rows, BARS: bars}) == [
        ("a", MON, 4, 4, 10.01, True, 2),
        ("a", TUE, 2, 0, None, True, None),
        ("a", WED, 1, 1, 10, False, None),
    ]


def test_realized_profit_uses_fifo_across_long_and_short_positions(query):
    trade_rows = trades(
        "a",
        (3, THU, 5, "buy", 10, 2),
        (9, THU, 5, "buy", 10, 1),
        (2, THU, 5, " BUY", 10, 1),
        (4, THU, 9, "hold", 9, 9),
        (5, FRI, 0, "sell", 15, 5),
        (6, FRI, 0, "sell", 0, 5),
        (7, MON, 0, "sell", 5, 4),
        (8, MON, 60, "Sell", 8, 3),
        (1, TUE, 0, "buy", 8, 6),
    )
    assert query("realized_profit", {TRADES: trade_rows}) == [
        ("a", THU, 0, 0, 20, 30),
        ("a", FRI, 15, 10 * (5 - 1) + 5 * (5 - 2), 5, 10),
        ("a", MON, 5, 5 * (4 - 2), -8, -24),
        ("a", TUE, 8, 8 * (3 - 6), 0, 0),
    ]


def test_eps_load_prefers_earnings_reports_and_falls_back_to_statements(query):
    def make_report(quarter: int, eps: str) -> dict:
        return {
            "stock_code": "1101",
            "fiscal_year": "111",
            "fiscal_quarter": str(quarter),
            "eps": eps,
        }

    statement_eps = {
        "2022-03-31": 9,
        "2022-06-30": -2.675,
        "2022-09-30": 1e8,
        "2022-12-31": 4,
    }
    payloads = [
        support.report_payload(
            1,
            layouts.EARNINGS,
            make_report(1, "0"),
            make_report(2, "5"),
            make_report(2, "-"),
        ),
        support.statement_payload(
            2, "1101", *((end, "EPS", eps) for end, eps in statement_eps.items())
        ),
        support.statement_payload(3, "1101", ("2022-11-30", "Revenue", 1)),
    ]
    assert query("earnings_per_share_load", {PAYLOADS: payloads}) == [
        ("1101", 2022, "Q1", 0, "EPS", 1),
        ("1101", 2022, "Q2", -2.68, "STATEMENTS", 2),
    ]


def test_reverting_to_previous_industry_creates_new_scd2_version(query):
    stored = {
        "11201": "Steel",
        "11204": "Steel",
        "11205": "Steel",
        "11206": "Steel",
        "11207": "",
        "11213": "Glass",
    }
    updates = {"11205": " Glass", "11206": ""}
    reports = (
        support.feed_row(
            layouts.REVENUE, "1101", year_month=month, industry=updates[month]
        )
        for month in updates
    )
    input_tables = {
        REVENUE: [
            {"stock_code": "1101", "year_month": month, "industry": stored[month]}
            for month in stored
        ],
        PAYLOADS: [support.revenue_payload(1, *reports)],
    }
    assert query("stock_industry_history", input_tables) == [
        ("1101", date(2023, 1, 1), date(2023, 5, 1), "Steel", 2),
        ("1101", date(2023, 5, 1), date(2023, 6, 1), "Glass", 1),
        ("1101", date(2023, 6, 1), None, "Steel", 1),
    ]


def test_positions_are_marked_to_market_each_trading_day_at_latest_close(query):
    saturday = FRI + timedelta(1)
    trade_rows = [
        *trades(
            "a",
            (1, FRI, 0, " Buy", 10, 5),
            (2, FRI, 0, "buy", 10, 5),
            (3, TUE, 0, "sell", 10, 8),
        ),
        *trades("a", (4, THU, 0, "hold", 1, 1), (5, THU, 0, "buy", 0, 1)),
        *trades("b", (6, saturday, 0, "sell", 2, 3)),
    ]
    bars = [
        make_bar("a", day(1), 4),
        make_bar("a", THU, 0),
        make_bar("a", MON, 7),
        make_bar("b", TUE, 1),
        make_bar("c", WED, None),
    ]
    assert query("position_valuation", {TRADES: trade_rows, BARS: bars}) == [
        ("a", FRI, 10, -50, 4, day(1), 40, -10, -10),
        ("a", saturday, 10, -50, 4, day(1), 40, -10, 0),
        ("a", MON, 10, -50, 7, MON, 70, 20, 30),
        ("a", TUE, 0, 30, 7, MON, 0, 30, 10),
        ("a", WED, 0, 30, 7, MON, 0, 30, 0),
        ("b", saturday, -2, 6, None, None, None, None, None),
        ("b", MON, -2, 6, None, None, None, None, None),
        ("b", TUE, -2, 6, 1, TUE, -2, 4, None),
        ("b", WED, -2, 6, 1, TUE, -2, 4, 0),
    ]
