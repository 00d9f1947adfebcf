"""Test audits and reports against small, hand-computed datasets with rows on both sides of each rule's boundary."""

from __future__ import annotations

import statistics
from datetime import date, datetime, timedelta

from pytest import approx

from candlemill.operators.leaderboard import summarize_leaderboard_appearances
from candlemill.sources import layouts
from candlemill.sources.tables import (
    BARS,
    FLOWS,
    OTC_REVENUE,
    PAYLOADS,
    QUARTERS,
    REVENUE,
    SECTORS,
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

# Start of the recent lookback window (inclusive) for the queries' default as-of date.
RECENT_DATE = date(2026, 3, 15)


def make_sector_rows(*names: str) -> list[dict]:
    return [
        {"sector_code": f"{number:02d}", "sector_name": name}
        for number, name in enumerate(names, 1)
    ][::-1]


def month(
    code: str, year_month: str, revenue: float | None = None, **extra_fields: object
) -> dict:
    return {
        "stock_code": code,
        "year_month": year_month,
        "revenue": revenue,
        **extra_fields,
    }


def make_quarter_row(
    code: str, year: int, quarter: str, **extra_fields: object
) -> dict:
    return {
        "stock_code": code,
        "fiscal_year": year,
        "fiscal_quarter": quarter,
        **extra_fields,
    }


def make_flow_row(code: str, day: date, *net_flows: int | None) -> dict:
    return dict(zip(FLOWS.columns, (code, day, *net_flows)))


def test_industry_sector_map_returns_all_exact_name_matches(query):
    stocks = [
        stock(*row)
        for row in zip("abcdef", ("Steel", "Steel", "Steel ", "steel", "", None))
    ]
    sectors = make_sector_rows("Steel", "Steel", "", "Glass")
    assert query("industry_sector_map", {STOCKS: stocks, SECTORS: sectors}) == [
        ("Steel", "01", 2),
        ("Steel", "02", 2),
    ]


def test_sector_volume_report_keeps_empty_industry_and_rounds_half_to_even(query):
    stocks = [
        stock(*row)
        for row in zip(
            "abcdefg", ("Steel", "Steel", "Steel", "", "Glass", "Glass", None)
        )
    ]
    steel_bars = [
        make_bar("a", MON, 10, 199),
        make_bar("b", MON, 10.01, 1),
        make_bar("c", MON, 99, 0),
        make_bar("a", TUE, None, 5),
    ]
    other_bars = [
        make_bar("d", MON, 3, 900),
        make_bar("e", MON, 8, 100),
        make_bar("f", MON, None),
        make_bar("g", MON, 1),
        make_bar("x", MON, 1),
    ]
    tables = {
        STOCKS: stocks,
        SECTORS: make_sector_rows("Steel", "Steel", ""),
        BARS: steel_bars + other_bars,
    }
    assert query("sector_volume_report", tables) == [
        (MON, "", "???", 3, 900, 1, 1),
        (MON, "Glass", "???", 4, 200, 2, 2),
        (MON, "Steel", "01", 10, 200, 2, 3),  # Exactly 10.00005 before rounding
        (TUE, "Steel", "01", None, 5, 1, 1),
    ]


def test_feed_periods_counts_duplicate_rows_but_skips_duplicate_payloads_and_invalid_rows(
    query,
):
    def make_revenue_feed_row(code: str, year_month: str) -> list:
        return support.feed_row(layouts.REVENUE, code, year_month=year_month)

    first_payload = support.revenue_payload(
        1,
        make_revenue_feed_row("1101", "11212"),
        make_revenue_feed_row(" 1101", " 11212"),
        make_revenue_feed_row("11", "11212"),
    )
    second_payload = support.revenue_payload(
        2, make_revenue_feed_row("1102", "11212"), make_revenue_feed_row("1102", "n/a")
    )
    key = {"stock_code": "1101", "fiscal_year": "114", "fiscal_quarter": "4"}
    earnings_payload = support.report_payload(
        3, layouts.EARNINGS, key, key | {"fiscal_quarter": "5"}
    )
    assert query(
        "feed_periods",
        {PAYLOADS: [first_payload, first_payload, second_payload, earnings_payload]},
    ) == [
        ("EPS", "2025Q4", 1, 1, 1),
        ("REVENUE", "11212", 3, 2, 2),
        ("REVENUE", "n/a", 1, 1, 1),
    ]


def test_quote_corrections_reports_only_changes_from_latest_quote(query):
    stored_bars = [
        make_bar("1101", MON, 10),
        make_bar("1102", MON, 10),
        make_bar("1103", MON, 10, 7, open_price=9),
    ]
    earlier_payload = support.quote_payload(1, MON, support.quote_row("1101", "99"))
    latest_quotes = [
        support.quote_row("1101", "10"),
        *(support.quote_row(code, "10", "5") for code in ("1102", "1103", "1104")),
    ]
    assert query(
        "quote_corrections",
        {
            BARS: stored_bars,
            PAYLOADS: [earlier_payload, support.quote_payload(2, MON, *latest_quotes)],
        },
    ) == [
        ("1102", MON, "volume", 10, 10, 100, 5, 2),
        ("1103", MON, "prices", 10, 10, 7, 5, 2),
        ("1104", MON, "new", None, 10, None, 5, 2),
    ]


def test_flow_sanity_audit_allows_flow_equal_to_volume_but_not_above(query):
    flows_by_code = {
        "a": (-60, -40, 0, -100),
        "b": (-60, -41, 0, -101),
        "c": (1, 2, 3, 7),
        "d": (1, None, 3, 9),
    }
    flows_by_code["e"] = (0, 0, 0, 0)
    flows = [
        make_flow_row(code, MON, *net_flows)
        for code, net_flows in flows_by_code.items()
    ]
    bars = [make_bar(code, MON, 1) for code in "abcd"]
    assert query(
        "flow_sanity_audit", {FLOWS: flows, BARS: [*bars, make_bar("e", TUE, 1)]}
    ) == [
        ("b", MON, "exceeds_volume"),
        ("c", MON, "total_not_sum"),
        ("d", MON, "missing_flow"),
        ("e", MON, "no_bar"),
    ]


def test_bar_sanity_audit_reports_all_violations_and_allows_equal_prices(query):
    ohlcv_by_code = {
        "a": (5, 5, 5, 5, 1),
        "b": (None, 5, None, 5.01, 0),
        "c": (1, 2, 0, 1, None),
        "d": (4, 4, 5, 4, 1),
    }
    bars = [
        dict(zip(BARS.columns, (code, MON, *ohlcv)))
        for code, ohlcv in ohlcv_by_code.items()
    ]
    assert [
        (code, rule) for code, _, rule in query("bar_sanity_audit", {BARS: bars})
    ] == [
        *(("b", rule) for rule in ("missing_price", "no_volume", "outside_range")),
        *(
            ("c", "no_volume"),
            ("c", "non_positive_price"),
            ("d", "high_below_low"),
            ("d", "outside_range"),
        ),
    ]


def test_revenue_restatements_compares_only_consecutive_months(query):
    reports = [
        ("11211", 100, None),
        ("11212", -200, 100),
        ("11301", None, -150),
        ("11302", 7, 5),
        ("11304", 1, 9),
    ]
    revenue_rows = [
        month("a", year_month, revenue, revenue_last_month=prior_revenue)
        for year_month, revenue, prior_revenue in reports
    ]
    assert query("revenue_restatements", {REVENUE: revenue_rows}) == [
        ("a", "11212", -200, -150, 25),
        ("a", "11301", None, 5, None),
    ]


def test_trade_arrival_report_counts_trades_as_late_from_next_calendar_day(query):
    traded_at = datetime(2024, 1, 8, 9)
    arrivals = [("buy", 14), ("buy", 15), ("Buy", 63), ("sell", None)]
    trades = [
        {
            "trade_id": trade_id,
            "stock_code": "a",
            "traded_at": traded_at,
            "price": 1,
            "quantity": 1,
            "side": side,
        }
        | {"created_at": delay_hours and traded_at + timedelta(hours=delay_hours)}
        for trade_id, (side, delay_hours) in enumerate(arrivals)
    ]
    assert query("trade_arrival_report", {TRADES: trades}) == [(MON, 4, 1, 2, 3)]


def test_orphan_codes_uses_exact_matching(query):
    bars = [make_bar("0050", MON, 1), make_bar("50", MON, 1), make_bar("50", TUE, 1)]
    tables = {
        STOCKS: [stock("0050"), stock("a")],
        BARS: bars,
        REVENUE: [month("A", "11212"), month("a", "11212")],
    }
    other_tables = {
        FLOWS: [make_flow_row("0050 ", MON)],
        OTC_REVENUE: [],
        QUARTERS: [],
        TRADES: [],
    }
    assert query("orphan_codes", tables | other_tables) == [
        (BARS.name, "50", 2),
        (FLOWS.name, "0050 ", 1),
        (REVENUE.name, "A", 1),
    ]


def test_stock_trading_gaps_spans_weekends_and_excludes_leading_and_trailing_gaps(
    query,
):
    days_by_code = {"a": (THU, TUE), "b": (FRI, MON, WED)}
    bars = [
        make_bar(code, day, None) for code, days in days_by_code.items() for day in days
    ]
    assert query("stock_trading_gaps", {BARS: bars}) == [
        ("a", FRI, MON, 2),
        ("b", TUE, TUE, 1),
    ]


def test_missing_quarters_accepts_numeric_labels_and_ranks_by_volume(query):
    labels_by_code = {
        "a": ("Q1", "2", "q3"),
        "b": ("Q1", "Q2", "Q3"),
        "c": ("1", "2", "3", "4"),
    }
    quarters = [
        make_quarter_row(code, 2023, label)
        for code, labels in labels_by_code.items()
        for label in labels
    ]
    bars = [make_bar("b", MON, 1, 7), make_bar("a", MON, 1, None)]
    tables = {
        STOCKS: list(map(stock, "abcd")),
        QUARTERS: [*quarters, make_quarter_row("b", 2024, "Q4")],
        BARS: bars,
    }
    assert query("missing_quarters", tables, last_year=2023) == [
        ("a", 2, "2023Q3,2023Q4", 0, 2),
        ("b", 1, "2023Q4", 7, 1),
        ("d", 4, "2023Q1,2023Q2,2023Q3,2023Q4", 0, 3),
    ]


def test_stock_snapshot_uses_latest_valid_period_even_if_value_is_null(query):
    periods = [(2023, "Q4"), (2024, "Q1"), (2024, "2")]
    tables = {
        STOCKS: list(map(stock, "ab")),
        BARS: [make_bar("a", MON, 5), make_bar("a", TUE, None)],
        FLOWS: [
            make_flow_row("a", RECENT_DATE - timedelta(1), 100),
            make_flow_row("a", RECENT_DATE, 3),
            make_flow_row("a", date(2027, 1, 1), 4),
        ],
        REVENUE: [
            month("a", "11212", revenue_yoy=1),
            month("a", "11301"),
            month("a", "11313", revenue_yoy=3),
        ],
        QUARTERS: [
            make_quarter_row("a", *period, gross_margin=n)
            for n, period in enumerate(periods)
        ],
        TRADES: [{"trade_id": trade_id, "stock_code": "a"} for trade_id in range(2)],
    }
    assert query("stock_snapshot", tables) == [
        ("a", "Company a", TUE, None, 7, "11301", None, 2024, "Q1", 1, 2),
        ("b", "Company b", *[None] * 8, 0),
    ]


def test_growth_screen_requires_positive_revenue_growth_margin_and_net_flow(query):
    metrics_by_code = {
        "a": (5, 0.01, 1),
        "b": (9, 1, 1),
        "c": (5, 1, 1),
        "d": (99, 0, 1),
        "e": (99, 1, 0),
        "f": (0, 1, 1),
    }
    metrics_by_code["g"] = (99, 1, 1)
    tables = {
        STOCKS: [
            *(stock(code, "Steel") for code in "abcde"),
            stock("f", "Glass"),
            stock("g", ""),
        ],
        REVENUE: [
            month(code, "11502", revenue_yoy=metrics[0])
            for code, metrics in metrics_by_code.items()
        ],
        QUARTERS: [
            make_quarter_row(code, 2025, "Q4", operating_margin=metrics[1])
            for code, metrics in metrics_by_code.items()
        ],
        FLOWS: [
            make_flow_row(code, RECENT_DATE, 0, 0, 0, metrics[2])
            for code, metrics in metrics_by_code.items()
        ],
    }
    tables[FLOWS].append(make_flow_row("e", RECENT_DATE - timedelta(1), 0, 0, 0, 50))
    assert query("growth_screen", tables, size=2) == [
        ("Steel", 1, "b", 9, 1, 1),
        ("Steel", 2, "a", 5, 0.01, 1),
    ]


def test_leaderboard_streak_spans_weekends_and_resets_on_unranked_day(spark):
    days = (THU - timedelta(1), THU, FRI, MON, TUE, WED)
    closes_by_code = {"a": (1, 2, 4, 8, 8, 16), "b": (1, 1, 1, 1.5, 1.5, 1.5)}
    bars = [
        make_bar(code, day, close)
        for code, closes in closes_by_code.items()
        for day, close in zip(days, closes)
    ]
    assert values(
        summarize_leaderboard_appearances(support.make_bars_df(spark, *bars), size=1)
    ) == [
        ("a", "gainer", 4, 1, WED, 3),
        ("a", "loser", 3, 1, WED, 2),
        ("b", "loser", 1, 1, MON, 1),
    ]


def test_industry_flows_daily_computes_value_only_with_valid_close_price(query):
    flows = [
        make_flow_row("a", MON, 1, None, 3, 10),
        make_flow_row("b", MON, 1, None, 1, 5),
        make_flow_row("a", TUE, 0, 2, 0, -4),
    ]
    tables = {
        STOCKS: [stock("a", "Steel"), stock("b", "Steel"), stock("c", "")],
        FLOWS: [
            *flows,
            make_flow_row("c", MON, 1, 1, 1, 3),
            make_flow_row("x", MON, 1, 1, 1, 3),
        ],
        BARS: [make_bar("a", MON, 2.5), make_bar("b", MON, -1), make_bar("a", TUE, 10)],
    }
    assert query("industry_flows_daily", tables) == [
        ("Steel", MON, 2, 2, 0, 4, 25, 25),
        ("Steel", TUE, 1, 0, 2, 0, -40, -15),
        ("unknown", MON, 2, 2, 2, 2, 0, 0),
    ]


def test_otc_revenue_growth_requires_positive_base_exactly_one_or_twelve_months_prior(
    query,
):
    reports = {
        "2023-02": 800,
        "2023-12": 0,
        "11212": 77,
        "11301": 400,
        "2024-02": 801,
        "2024/3": 5,
        "2024-04": None,
    }
    assert query(
        "otc_revenue_growth",
        {OTC_REVENUE: [month("a", *report) for report in reports.items()]},
    ) == [
        ("a", date(2023, 2, 1), 800, None, None, 800, 1),
        ("a", date(2023, 12, 1), 0, None, None, 800, 2),
        ("a", date(2024, 1, 1), 400, None, None, 400, 1),
        ("a", date(2024, 2, 1), 801, 100.25, 0.13, 1201, 2),
        ("a", date(2024, 4, 1), None, None, None, 1201, 2),
    ]


def test_industry_revenue_growth_compares_only_companies_with_both_months(query):
    listed_revenue = [
        month("a", "11201", 100),
        month("a", "11301", 150),
        month("b", "11301"),
        month("c", "11301", 999),
    ]
    listed_revenue += [month("d", "11201", -5), month("d", "11301", 1)]
    otc_revenue = [
        month("a", "2024-01", 7),
        month("b", "2023-01", 100),
        month("b", "2024-01", -10),
        month("b", "11301", 8),
    ]
    stocks = [*(stock(code, "Steel") for code in "abc"), stock("d", "Glass")]
    assert query(
        "industry_revenue_growth",
        {REVENUE: listed_revenue, OTC_REVENUE: otc_revenue, STOCKS: stocks},
    ) == [
        ("Glass", date(2024, 1, 1), 1, 1, -5, None),
        ("Steel", date(2024, 1, 1), 2, 140, 200, approx(-30)),
    ]


def test_quarter_revenue_reconciliation_uses_inclusive_one_percent_tolerance(query):
    monthly_revenue = [
        month(code, year_month, 1000)
        for code in "ab"
        for year_month in ("11201", "11202", "11203", "11204")
    ]
    quarterly_reports = [
        ("a", "Q1", 3.03),
        ("a", "1", 2.96),
        ("a", "Q2", 1),
        ("a", "Q5", 1),
        ("b", "Q1", None),
        ("b", "Q3", 1),
    ]
    quarters = [
        make_quarter_row(code, 2023, label, revenue=revenue)
        for code, label, revenue in quarterly_reports
    ]
    assert query(
        "quarter_revenue_reconciliation",
        {QUARTERS: quarters, REVENUE: [*monthly_revenue, month("a", "11205")]},
    ) == [
        ("a", 2023, "1", 2.96, 3, 3000, "mismatch"),
        ("a", 2023, "Q1", 3.03, 3, 3000, "match"),
        ("a", 2023, "Q2", 1, 1, 1000, "incomplete"),
        ("b", 2023, "Q1", None, 3, 3000, "incomplete"),
        ("b", 2023, "Q3", 1, 0, None, "incomplete"),
    ]


def test_rolling_price_indicators_are_null_until_window_is_full(query):
    bars = [
        row | {"volume": row["close_price"]}
        for row in make_bar_history("a", [1, 2, 0, *range(3, 61)])
    ]
    indicator_rows = [
        row[2:] for row in query("rolling_price_indicators", {BARS: bars})
    ]
    assert [
        [value is None for value in column].count(True)
        for column in zip(*indicator_rows)
    ] == [4, 19, 59, 29, 20]
    expected_volatility = statistics.pstdev(100 / close for close in range(31, 60))
    assert len(indicator_rows) == 60 and indicator_rows[-1] == approx(
        (58, 50.5, 30.5, expected_volatility, 60 / 49.5)
    )
