"""Revenue growth, stock overviews and screens."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.sql import literal
from candlemill.operators import fundamentals, overview, research
from candlemill.operators.statements import statement_margins, parse_statement_records
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import AS_OF, read, read_table
from candlemill.queries.duckdb_feeds import FEEDS
from candlemill.sources.tables import (
    BARS,
    FLOWS,
    OTC_REVENUE,
    PAYLOADS,
    QUARTERS,
    REVENUE,
    STOCKS,
    TRADES,
)

_LATEST_FIGURES = f"""
    latest_month AS (
        SELECT stock_code, year_month, revenue_yoy FROM monthly_revenue WHERE {parts.IS_ROC_MONTH}
        QUALIFY year_month = max(year_month) OVER (PARTITION BY stock_code)),
    latest_quarter AS (
        SELECT * EXCLUDE (stock_name) FROM quarterly_profit WHERE {parts.IS_QUARTER}
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY fiscal_year DESC, fiscal_quarter DESC) = 1),
    recent_flows AS (
        SELECT stock_code, sum(foreign_buy)::BIGINT AS foreign_net, sum(total)::BIGINT AS net_total
        FROM institutional_investors WHERE trade_date >= '2026-03-15' GROUP BY stock_code)"""


def stock_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per known stock with its latest price, growth and margin, recent net flow and trade count."""
    stocks, bars, flows, revenue, quarters, trades = read(
        spark, data_dir, STOCKS, BARS, FLOWS, REVENUE, QUARTERS, TRADES
    )
    return overview.stock_snapshot(
        stocks,
        bars=bars,
        flows=flows,
        revenue=revenue,
        quarters=quarters,
        trades=trades,
        as_of=as_of,
    )


STOCK_SNAPSHOT_SQL = f"""
    WITH {_LATEST_FIGURES}
    SELECT stock_code, stock_name, trade_date AS price_date, close_price, foreign_net, year_month, revenue_yoy,
           fiscal_year, fiscal_quarter, gross_margin,
           (SELECT count(*) FROM stock_trades t WHERE t.stock_code = s.stock_code) AS trade_count
    FROM stock_basic s
    LEFT JOIN (FROM daily_kline QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_code)) USING (stock_code)
    LEFT JOIN recent_flows USING (stock_code)
    LEFT JOIN latest_month USING (stock_code)
    LEFT JOIN latest_quarter USING (stock_code)"""


def growth_screen(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, size: int = 5
) -> DataFrame:
    """Return each industry's fastest-growing profitable stocks with net institutional buying."""
    stocks, flows, revenue, quarters = read(
        spark, data_dir, STOCKS, FLOWS, REVENUE, QUARTERS
    )
    return overview.growth_screen(
        stocks, flows=flows, revenue=revenue, quarters=quarters, as_of=as_of, size=size
    )


GROWTH_SCREEN_SQL = f"""
    WITH {_LATEST_FIGURES}
    SELECT industry,
           row_number() OVER (PARTITION BY industry ORDER BY revenue_yoy DESC, stock_code)::INT AS industry_rank,
           stock_code, revenue_yoy, operating_margin, net_total
    FROM stock_basic JOIN latest_month USING (stock_code) JOIN latest_quarter USING (stock_code)
    JOIN recent_flows USING (stock_code)
    WHERE industry <> '' AND revenue_yoy > 0 AND operating_margin > 0 AND net_total > 0
    QUALIFY industry_rank <= 5"""


def price_earnings(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute each stock's trailing P/E ratio from its latest price and last four quarters of EPS.

    If ``as_of`` is set, statements and bars after that date are excluded.
    """
    payloads, bars = read(spark, data_dir, PAYLOADS, BARS)
    quarters = statement_margins(parse_statement_records(payloads, end=as_of))
    return fundamentals.price_earnings(
        quarters, bars.filter(f"trade_date <= {literal(as_of)}") if as_of else bars
    )


PRICE_EARNINGS_SQL = f"""
    WITH {FEEDS},
    quarters AS (SELECT *, make_date(fiscal_year, 3 * fiscal_quarter[2]::INT, 1) AS day FROM statement_quarters),
    earnings AS (
        SELECT stock_code, newest.fiscal_year, newest.fiscal_quarter, round(sum(q.eps), 6) AS trailing_eps
        FROM (FROM quarters QUALIFY day = max(day) OVER (PARTITION BY stock_code)) newest
        JOIN quarters q USING (stock_code)
        WHERE q.day > newest.day - INTERVAL 1 YEAR
        GROUP BY ALL HAVING count(q.eps) = 4)
    SELECT earnings.*, trade_date AS price_date, close_price,
           if(trailing_eps > 0, close_price / trailing_eps, NULL) AS price_earnings
    FROM earnings
    LEFT JOIN (FROM daily_kline WHERE close_price > 0
               QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_code)) USING (stock_code)"""


def otc_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the growth and year-to-date metrics missing from the OTC revenue table."""
    return fundamentals.compute_revenue_growth(read_table(spark, data_dir, OTC_REVENUE))


OTC_REVENUE_GROWTH_SQL = f"""
    WITH months AS (
        SELECT stock_code, {parts.MONTH_START} AS month_start, revenue FROM monthly_revenue_tpex
        WHERE month_start IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY stock_code, month_start ORDER BY length(year_month) DESC) = 1),
    bases AS (SELECT * FROM months WHERE revenue > 0)
    SELECT m.*, {parts.percent("m.revenue", "before.revenue", 26)} AS revenue_mom,
           {parts.percent("m.revenue", "year_ago.revenue", 26)} AS revenue_yoy,
           sum(m.revenue) OVER this_year::DECIMAL(26,2) AS revenue_ytd,
           count(m.revenue) OVER this_year::INT AS ytd_months
    FROM months m
    LEFT JOIN bases before ON before.stock_code = m.stock_code AND before.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN bases year_ago
           ON year_ago.stock_code = m.stock_code AND year_ago.month_start = m.month_start - INTERVAL 1 YEAR
    WINDOW this_year AS (PARTITION BY m.stock_code, year(m.month_start) ORDER BY m.month_start)"""


def industry_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-company year-over-year revenue growth per industry and month, across listed and OTC stocks."""
    return fundamentals.industry_revenue_growth(
        *read(spark, data_dir, REVENUE, OTC_REVENUE, STOCKS)
    )


INDUSTRY_REVENUE_GROWTH_SQL = f"""
    WITH months AS (
        SELECT stock_code, {parts.MONTH_START} AS month_start, revenue
        FROM (SELECT *, 1 AS source FROM monthly_revenue
              UNION ALL BY NAME SELECT *, 2 AS source FROM monthly_revenue_tpex)
        WHERE month_start IS NOT NULL AND revenue IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY stock_code, month_start ORDER BY source, length(year_month) DESC) = 1)
    SELECT industry, m.month_start, count(*) AS companies, sum(m.revenue) AS revenue,
           sum(y.revenue) AS revenue_year_ago,
           if(sum(y.revenue) > 0, (sum(m.revenue) - sum(y.revenue)) / sum(y.revenue) * 100, NULL) AS growth_pct
    FROM months m JOIN stock_basic USING (stock_code)
    JOIN months y ON y.stock_code = m.stock_code AND y.month_start = m.month_start - INTERVAL 1 YEAR
    WHERE industry <> ''
    GROUP BY industry, m.month_start"""


def bars_with_known_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the latest monthly and quarterly fundamentals stored before it, avoiding look-ahead bias."""
    return fundamentals.with_point_in_time_fundamentals(
        *read(spark, data_dir, BARS, REVENUE, QUARTERS)
    )


BARS_WITH_KNOWN_FUNDAMENTALS_SQL = f"""
    SELECT b.stock_code, trade_date, close_price, m.*, q.*
    FROM daily_kline b
    LEFT JOIN LATERAL (SELECT year_month, revenue_yoy FROM monthly_revenue r
                       WHERE r.stock_code = b.stock_code AND r.created_at < trade_date AND {parts.IS_ROC_MONTH}
                       ORDER BY year_month DESC LIMIT 1) m ON true
    LEFT JOIN LATERAL (SELECT fiscal_year, fiscal_quarter, gross_margin FROM quarterly_profit r
                       WHERE r.stock_code = b.stock_code AND r.created_at < trade_date AND {parts.IS_QUARTER}
                       ORDER BY fiscal_year DESC, fiscal_quarter DESC LIMIT 1) q ON true"""


def revenue_release_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize five-bar forward returns after monthly revenue releases, split by revenue growth or decline."""
    return research.revenue_release_returns(*read(spark, data_dir, REVENUE, BARS))


REVENUE_RELEASE_RETURNS_SQL = f"""
    WITH releases AS (
        SELECT *, ({parts.MONTH_START} + INTERVAL 1 MONTH)::DATE + 14 AS release_date FROM monthly_revenue
        WHERE revenue_yoy IS NOT NULL AND {parts.IS_ROC_MONTH}),
    bars AS (SELECT *, lead(close_price, 5) OVER {parts.BY_STOCK} AS outcome FROM daily_kline WHERE close_price > 0)
    SELECT year_month, if(revenue_yoy > 0, 'up', 'down') AS trend, count(*) AS event_count,
           count(*) FILTER (outcome > close_price) AS risers,
           avg((outcome - close_price) / close_price * 100) AS mean_return_pct
    FROM releases r ASOF JOIN bars b ON b.stock_code = r.stock_code AND trade_date <= release_date
    WHERE trade_date >= release_date - 7 AND outcome IS NOT NULL
    GROUP BY ALL"""
