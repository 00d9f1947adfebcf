"""Edge-case tests for error-prone operator logic, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from candlemill.operators import (
    fundamentals,
    indicators,
    leaderboard,
    prices,
    quality,
    sectors,
    trading_days,
)
from candlemill.operators.ranking import number_rows
from candlemill.sources import tables
from tests.support import (
    FRI,
    MON,
    THU,
    TUE,
    WED,
    make_bar,
    make_bars_df,
    make_df,
    make_bar_history,
    stock,
    make_stocks_df,
    values,
)


@pytest.fixture
def steel(spark):
    """Return DataFrames for three steel stocks and their sector."""
    sectors_df = make_df(
        spark, tables.SECTORS, [{"sector_code": "01", "sector_name": "Steel"}]
    )
    return make_stocks_df(spark, *(stock(code, "Steel") for code in "abc")), sectors_df


def test_leaderboard_skips_invalid_closes_breaks_ties_by_code_and_does_not_filter_by_sign(
    spark,
):
    closes = {
        "1101": (None, 100, 110),
        "1102": (None, 50, 55),
        "1103": (20, 0, 19),
        "1104": (None, 800, 801),
        "1105": (None, 1000, 1000.01),
        "1106": (None, None, 30),
        "9999": (None, 10, 9),
    }
    rows = [
        make_bar(code, day, close)
        for code in closes
        for day, close in zip((THU, FRI, MON), closes[code], strict=True)
    ]
    leaderboard_df = leaderboard.leaderboard(
        make_bars_df(spark, *rows), make_stocks_df(spark, stock("1101"))
    )
    gainers = values(
        leaderboard_df.filter("category = 'gainer'"),
        "board_rank",
        "stock_name",
        "change_percent",
    )
    assert gainers == [
        (1, "Company 1101", 10),
        (2, "1102", 10),
        (3, "1104", 0.13),
        (4, "1103", -5),
        (5, "9999", -10),
    ]
    losers = values(
        leaderboard_df.filter("category = 'loser'"), "board_rank", "stock_code"
    )
    assert [code for _, code in losers] == ["9999", "1103", "1104", "1101", "1102"]


def test_ranking_selected_dates_matches_filtered_full_ranking(spark):
    rng = Random(3)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(60)]
    bars = make_bars_df(
        spark,
        *(
            make_bar(code, day, rng.randint(-2, 900))
            for code in "abcdefgh"
            for day in rng.sample(days, 20)
        ),
    )
    selected_dates = [days[10], days[11], days[30], days[59]]
    full_ranking = values(leaderboard.leaderboard(bars, make_stocks_df(spark), size=2))
    assert values(
        leaderboard.leaderboard(bars, make_stocks_df(spark), selected_dates, size=2)
    ) == [r for r in full_ranking if r[0] in selected_dates]


def test_changed_date_affects_only_itself_and_next_bar_per_stock(spark):
    bars = make_bars_df(
        spark,
        *(make_bar("a", day, 1) for day in (THU, FRI, MON, TUE)),
        make_bar("b", THU, 1),
        make_bar("b", WED, 1),
    )
    assert leaderboard.find_affected_dates(bars, [THU]) == [THU, FRI, WED]


def test_sector_bars_skip_null_prices_but_count_their_volume(spark, steel):
    bars = make_bars_df(
        spark,
        make_bar("a", MON, 10, 100, open_price=10),
        make_bar("b", MON, 20, 300),
        make_bar("c", MON, 5, 0, open_price=5),
    )
    columns = ("open_price", "high_price", "close_price", "volume", "amount", "trades")
    assert values(sectors.build_sector_bars(bars, *steel), *columns) == [
        (2.5, None, 17.5, 400, 400, 2)
    ]


def test_sector_price_just_below_midpoint_rounds_down(spark, steel):
    bars = make_bars_df(
        spark, make_bar("a", MON, 10, 50_001), make_bar("b", MON, 10.01, 49_999)
    )
    assert values(sectors.build_sector_bars(bars, *steel), "close_price") == [(10,)]


def test_only_history_rebuild_computes_sector_change_across_weekends(spark, steel):
    bars = make_bars_df(
        spark, make_bar("a", FRI, 100), make_bar("a", MON, 110), make_bar("a", TUE, 121)
    )
    assert values(
        sectors.build_sector_bars(bars, *steel), "trade_date", "change_pct"
    ) == [(FRI, None), (MON, None), (TUE, 10)]
    assert values(
        sectors.build_sector_history(bars, *steel), "trade_date", "change_pct"
    ) == [(FRI, None), (MON, 10), (TUE, 10)]


def test_lookback_uses_twice_as_many_calendar_days(spark):
    bars = make_bars_df(
        spark,
        *(
            make_bar("a", day, 1)
            for day in trading_days.list_weekdays(date(2024, 1, 1), date(2024, 1, 30))
        ),
    )
    assert values(
        prices.get_lookback_bars(bars, date(2024, 1, 30), [5, 30]),
        "days_back",
        "trade_date",
    ) == [(5, date(2024, 1, 19))]


def test_period_return_rounds_half_to_even_and_requires_base_price(spark):
    bars = make_bars_df(
        spark,
        *make_bar_history("a", [800, 1, 801]),
        *make_bar_history("zero", [0, 1, 1]),
        *make_bar_history("null", [None, 1, 1]),
    )
    returns = prices.period_return(bars, date(2024, 1, 3), days=1)
    assert values(returns, "stock_code", "return_pct") == [("a", 0.12), ("null", None)]


def test_null_return_sorts_first_for_gainers_and_last_for_losers(spark):
    closes = {
        "up": [1, 2],
        "flat": [1, 1],
        "null": [None, 1],
        "zero": [0, 1],
        "stale": [1],
        "stranger": [1, 9],
    }
    bars = make_bars_df(
        spark, *(row for code in closes for row in make_bar_history(code, closes[code]))
    )
    stocks = make_stocks_df(spark, *map(stock, list(closes)[:-1]))
    for rising, expected in (
        (True, ["null", "up", "flat"]),
        (False, ["flat", "up", "null"]),
    ):
        ranked = values(
            prices.get_top_movers(bars, stocks, rising=rising),
            "list_rank",
            "stock_code",
        )
        assert [code for _, code in ranked] == expected


def test_volatility_uses_only_returns_within_window(spark):
    assert values(
        prices.compute_volatility(
            make_bars_df(spark, *make_bar_history("a", [50, 100, 110, 99])), window=3
        )
    ) == [("a", 2, 0, 10)]


def test_zero_volume_statistic_is_null(spark):
    volumes = {"a": (0, 1, 4), "b": (0, 1, None)}
    rows = [
        make_bar(code, day, 1, volume)
        for code in volumes
        for day, volume in zip((MON, TUE, WED), volumes[code], strict=True)
    ]
    stats = prices.compute_volume_stats(
        make_bars_df(spark, *rows), make_stocks_df(spark, *map(stock, "abc")), WED
    )
    assert values(stats) == [
        ("a", 1, None, 4),
        ("b", 0, None, 1),
        ("c", None, None, None),
    ]


def test_gap_check_excludes_oldest_weekday_or_as_of_date(spark):
    bars = make_bars_df(spark, make_bar("a", MON, None))
    assert values(trading_days.find_gap_dates(bars, WED)) == [(FRI,), (TUE,), (WED,)]
    assert values(trading_days.find_gap_dates(bars, WED, exclude_as_of=True)) == [
        (THU,),
        (FRI,),
        (TUE,),
    ]


@pytest.mark.parametrize("lookback", [1, 7, 23])
def test_new_highs_and_lows_match_brute_force(spark, lookback):
    rng = Random(lookback)
    closes = {
        date(1969, 6, 1) + timedelta(day): rng.randint(1, 30)
        for day in sorted(rng.sample(range(600), 400))
    }

    def compute_expected_row(day):
        prior_closes = [
            close
            for other_day, close in closes.items()
            if 0 < (day - other_day).days <= lookback
        ]
        return (
            day,
            closes[day] > max(prior_closes, default=99),
            closes[day] < min(prior_closes, default=0),
        )

    bars = make_bars_df(
        spark, *(make_bar("a", day, close) for day, close in closes.items())
    )
    breadth = indicators.compute_market_breadth(bars, make_stocks_df(spark), lookback)
    assert values(breadth, "trade_date", "new_highs", "new_lows") == [
        compute_expected_row(day) for day in list(closes)[1:]
    ]


def test_ema_and_rsi_are_independent_of_arrow_batch_size(spark, setting):
    rng = Random(4)
    bars = make_bars_df(
        spark,
        *(
            row
            for code in range(20)
            for row in make_bar_history(str(code), rng.choices(range(1, 9), k=code * 3))
        ),
    )
    expected = values(indicators.compute_ema_and_rsi(bars))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert values(indicators.compute_ema_and_rsi(bars)) == expected


def test_report_is_available_from_day_after_ingestion(spark):
    ingested_at = {
        "11211": datetime(2024, 1, 7, 23, 59),
        "11212": datetime(2024, 1, 8),
        "11210": datetime(2024, 1, 9),
    }
    revenue = make_df(
        spark,
        tables.REVENUE,
        [
            {"stock_code": "a", "year_month": m, "created_at": ts}
            for m, ts in ingested_at.items()
        ],
    )
    bars = make_bars_df(spark, *(make_bar("a", day, 1) for day in (FRI, MON, TUE, WED)))
    enriched_bars = fundamentals.with_point_in_time_fundamentals(
        bars, revenue, make_df(spark, tables.QUARTERS)
    )
    assert values(enriched_bars, "trade_date", "year_month") == [
        (FRI, None),
        (MON, "11211"),
        (TUE, "11212"),
        (WED, "11212"),
    ]


def test_pe_ratio_requires_latest_four_quarters_and_positive_earnings(spark):
    periods = [(2024, "Q3"), (2024, "Q4"), (2025, "Q1"), (2025, "Q2"), (2025, "Q3")]
    earnings = {
        "whole": [9.0, 1.0, 1.0, 1.0, 2.0],
        "hole": [1.0, 1.0, None, 1.0, 1.0],
        "loss": [9.0, *[-1.0] * 4],
    }
    rows = [
        (code, *period, eps)
        for code in earnings
        for period, eps in zip(periods, earnings[code], strict=True)
    ]
    quarters = spark.createDataFrame(
        rows, "stock_code string, fiscal_year int, fiscal_quarter string, eps double"
    )
    bars = make_bars_df(
        spark, *(row for code in earnings for row in make_bar_history(code, [50, 0]))
    )
    ratios = fundamentals.price_earnings(quarters, bars)
    assert values(ratios, "stock_code", "trailing_eps", "price_earnings") == [
        ("loss", -4, None),
        ("whole", 5, 10),
    ]


def test_constraint_audit_detects_injected_violations(spark):
    entries = [
        ("gainer", 1, "a"),
        ("gainer", 1, "b"),
        ("gainer", 51, "a"),
        ("winner", 2, "c" * 21),
        ("loser", None, "d"),
    ]
    rows = [
        {
            "trade_date": MON,
            "category": category,
            "board_rank": rank,
            "stock_code": code,
        }
        for category, rank, code in entries
    ]
    audit = quality.audit_constraints(
        {tables.LEADERBOARD: make_df(spark, tables.LEADERBOARD, rows)}
    )
    rules = [
        "bad_category",
        "bad_rank",
        "duplicate_key",
        "duplicate_stock",
        "null_required",
        "too_long",
    ]
    assert values(audit, "rule_name", "checked_rows", "violations") == [
        (rule, 5, 1) for rule in rules
    ]


def test_rows_are_numbered_across_partitions_with_skewed_periods(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("id", "if(id % 10 < 8, 0, id % 10) AS month")
    ids_by_month = {
        month: [
            n for n in reversed(range(3000)) if (0 if n % 10 < 8 else n % 10) == month
        ]
        for month in (0, 8, 9)
    }
    expected = [
        (n, month, rank, len(ids))
        for month, ids in ids_by_month.items()
        for rank, n in enumerate(ids, 1)
    ]
    assert values(number_rows(df, [F.desc("id")], "place", period="month")) == sorted(
        expected
    )
