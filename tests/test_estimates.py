"""Test that the sketch-based reports match exact results within their documented error bounds."""

from __future__ import annotations

import pytest

from candlemill.queries import duckdb_parts as parts
from candlemill.queries import market, trades
from tests.comparison import run_duckdb


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def join_exact_results(estimates_df, sql, data_dir, join_key):
    return (
        estimates_df.toArrow()
        .to_pandas()
        .merge(run_duckdb(sql, data_dir).to_pandas(), "outer", join_key, validate="1:1")
    )


def quantile_bounds(
    expression: str, percentiles: tuple[int, ...], rank_error: float
) -> str:
    return ", ".join(
        f"quantile_disc({expression}, {percentile / 100 + sign * rank_error:.3f}) AS {bound}{percentile:02d}"
        for percentile in percentiles
        for bound, sign in (("low", -1), ("high", 1))
    )


def assert_within_bounds(joined_pdf, percentiles):
    for suffix in (f"{percentile:02d}" for percentile in percentiles):
        assert (
            joined_pdf[f"p{suffix}"]
            .between(
                joined_pdf[f"low{suffix}"] - 1e-9, joined_pdf[f"high{suffix}"] + 1e-9
            )
            .all()
        )


def test_return_quantiles(spark, data_dir):
    sql = f"""SELECT coalesce(nullif(industry, ''), 'unknown') AS industry,
                     date_trunc('month', trade_date)::DATE AS month_start,
                     count(*) AS exact, {quantile_bounds("day_return * 100", (5, 50, 95), 0.01)}
              FROM {parts.daily_returns_sql()} LEFT JOIN stock_basic USING (stock_code) GROUP BY ALL"""
    joined_pdf = join_exact_results(
        market.approx_return_quantiles(spark, data_dir),
        sql,
        data_dir,
        ["industry", "month_start"],
    )
    assert (joined_pdf.return_count == joined_pdf.exact).all()
    assert_within_bounds(joined_pdf, (5, 50, 95))


def test_trade_value_quantiles(spark, data_dir):
    sql = f"""SELECT stock_code, count(*) AS exact, {quantile_bounds("(price * quantity)::DOUBLE", (50, 90, 99), 0.005)}
              FROM stock_trades WHERE price > 0 AND quantity > 0 GROUP BY ALL"""
    joined_pdf = join_exact_results(
        trades.approx_trade_size_quantiles(spark, data_dir), sql, data_dir, "stock_code"
    )
    assert (joined_pdf.trades == joined_pdf.exact).all()
    assert_within_bounds(joined_pdf, (50, 90, 99))


def test_active_stocks(spark, data_dir):
    sql = """SELECT trade_date, count(*) FILTER (day = trade_date) AS exact,
                    count(DISTINCT stock_code) FILTER (day = trade_date) AS day, count(DISTINCT stock_code) AS month
             FROM (SELECT DISTINCT traded_at::DATE AS trade_date FROM stock_trades)
             JOIN (SELECT stock_code, traded_at::DATE AS day FROM stock_trades)
               ON day BETWEEN trade_date - 29 AND trade_date
             GROUP BY trade_date"""
    joined_pdf = join_exact_results(
        trades.approx_active_stocks(spark, data_dir), sql, data_dir, "trade_date"
    )
    assert (joined_pdf.trades == joined_pdf.exact).all()
    for window in ("day", "month"):
        assert (
            (joined_pdf[f"{window}_stocks"] - joined_pdf[window]).abs()
            <= 0.03 * joined_pdf[window]
        ).all()


def test_most_traded(spark, data_dir):
    sql = """SELECT *, sum(exact) OVER (PARTITION BY week_start)::BIGINT AS total
             FROM (SELECT date_trunc('week', traded_at)::DATE AS week_start, stock_code, count(*) AS exact
                   FROM stock_trades GROUP BY ALL)"""
    joined_pdf = join_exact_results(
        trades.approx_most_traded(spark, data_dir),
        sql,
        data_dir,
        ["week_start", "stock_code"],
    )
    reported_pdf = joined_pdf[joined_pdf.week_trades.notna()]
    omitted_pdf = joined_pdf[joined_pdf.week_trades.isna()]
    assert (omitted_pdf.exact < 0.01 * omitted_pdf.total).all()
    assert (reported_pdf.exact >= 0.008 * reported_pdf.total).all()
    assert (reported_pdf.week_trades == reported_pdf.total).all()
    assert (
        (reported_pdf.estimated_trades - reported_pdf.exact).abs()
        <= 0.001 * reported_pdf.total
    ).all()
