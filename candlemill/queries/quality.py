"""Completeness and consistency reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import fetch_log, fundamentals, quality, trading_days
from candlemill.operators.leaderboard import leaderboard
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import AS_OF, read, read_table, read_or_compute
from candlemill.sources import tables
from candlemill.sources.tables import (
    BARS,
    FETCH_LOG,
    LEADERBOARD,
    QUARTERS,
    REVENUE,
    STOCKS,
    Table,
)

_STOCK_FACTS = (
    BARS,
    tables.FLOWS,
    REVENUE,
    tables.OTC_REVENUE,
    QUARTERS,
    tables.TRADES,
)


def _read_tables(
    spark: SparkSession, data_dir: str, wanted: Iterable[Table]
) -> dict[Table, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in wanted}


def load_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2023, 4, 14),
    as_of: date = AS_OF,
) -> DataFrame:
    """Report the stored row count for each scheduled load of each fact table."""
    return quality.load_coverage(
        _read_tables(spark, data_dir, quality.LOAD_SCHEDULE), start, as_of
    )


_MONTH_BEFORE = """year_month IN (strftime(job_date - 20, '%Y-%m'),
                                  printf('%03d%02d', year(job_date - 20) - 1911, month(job_date - 20)))"""

LOAD_COVERAGE_SQL = f"""
    WITH days AS (SELECT range::DATE AS job_date FROM range(DATE '2023-04-14', DATE '2026-04-15', INTERVAL 1 DAY)),
    weekdays AS (SELECT * FROM days WHERE isodow(job_date) <= 5),
    due(table_name, job_date, loaded_rows) AS (
        SELECT 'daily_kline', *, (SELECT count(*) FROM daily_kline WHERE trade_date = job_date) FROM weekdays
        UNION ALL
        SELECT 'institutional_investors', *, (SELECT count(*) FROM institutional_investors WHERE trade_date = job_date)
        FROM weekdays
        UNION ALL
        SELECT 'monthly_revenue', *, (SELECT count(*) FROM monthly_revenue WHERE {_MONTH_BEFORE})
        FROM weekdays WHERE day(job_date) = 15
        UNION ALL
        SELECT 'monthly_revenue_tpex', *, (SELECT count(*) FROM monthly_revenue_tpex WHERE {_MONTH_BEFORE})
        FROM weekdays WHERE day(job_date) = 15
        UNION ALL
        SELECT 'quarterly_profit', *,
               (SELECT count(*) FROM quarterly_profit WHERE fiscal_year = year(job_date)
                AND fiscal_quarter IN ('Q' || quarter(job_date), quarter(job_date)::VARCHAR))
        FROM days WHERE quarter(job_date) <> quarter(job_date + 1))
    SELECT *, loaded_rows = 0 AS is_missing FROM due"""


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the declared key, not-null, length and check constraints, per table and rule."""
    source_tables = (
        spec.table
        for spec in quality.DECLARED_CONSTRAINTS
        if spec.table is not LEADERBOARD
    )
    table_dfs = _read_tables(spark, data_dir, source_tables)
    leaderboard_df = read_or_compute(
        spark,
        data_dir,
        LEADERBOARD,
        lambda: leaderboard(table_dfs[BARS], table_dfs[STOCKS]),
    )
    return quality.audit_constraints({**table_dfs, LEADERBOARD: leaderboard_df})


def _audit_sql(
    table: str,
    key: str,
    required: str = "",
    too_long: str = "false",
    **extra_rules: str,
) -> str:
    null_condition = " OR ".join(
        f"{column} IS NULL" for column in filter(None, [*key.split(", "), required])
    )
    count_exprs = {
        "duplicate_key": f"count(*) - count(DISTINCT ({key}))",
        "null_required": f"count(*) FILTER ({null_condition})",
        "too_long": f"count(*) FILTER ({too_long})",
        **extra_rules,
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows, {expr} AS violations "
        f"FROM {table}"
        for rule, expr in count_exprs.items()
    )


_LONG_CODE = "length(stock_code) > 20"
_LONG_CODE_OR_NAMES = (
    f"{_LONG_CODE} OR length(stock_name) > 100 OR length(industry) > 100"
)

CONSTRAINT_AUDIT_SQL = f"WITH daily_leaderboard AS ({parts.leaderboard_sql()}) " + " UNION ALL ".join(
    [
        _audit_sql(
            "stock_basic",
            "stock_code",
            "stock_name",
            f"{_LONG_CODE_OR_NAMES} OR length(market) > 20",
        ),
        _audit_sql(
            "sectors",
            "sector_code",
            "sector_name",
            "length(sector_code) > 20 OR length(sector_name) > 100",
        ),
        _audit_sql(
            "daily_kline",
            "stock_code, trade_date",
            too_long=f"{_LONG_CODE} OR length(sector_code) > 20",
        ),
        _audit_sql(
            "institutional_investors", "stock_code, trade_date", too_long=_LONG_CODE
        ),
        _audit_sql(
            "monthly_revenue", "stock_code, year_month", too_long=_LONG_CODE_OR_NAMES
        ),
        _audit_sql("fetch_history", "log_id", "table_name", _LONG_CODE),
        _audit_sql("feed_payloads", "payload_id"),
        _audit_sql(
            "daily_leaderboard",
            "trade_date, category, board_rank",
            too_long=f"{_LONG_CODE} OR length(stock_name) > 100",
            bad_rank="count(*) FILTER (board_rank < 1 OR board_rank > 50)",
            bad_category="count(*) FILTER (category NOT IN ('gainer', 'loser'))",
            duplicate_stock="count(*) - count(DISTINCT (trade_date, category, stock_code))",
        ),
    ]
)


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes in each fact table that are missing from the stock master, with their row counts."""
    return quality.orphan_codes(
        _read_tables(spark, data_dir, _STOCK_FACTS), read_table(spark, data_dir, STOCKS)
    )


ORPHAN_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, stock_code, count(*) AS orphan_rows "
    f"FROM {table.name} ANTI JOIN stock_basic USING (stock_code) GROUP BY stock_code"
    for table in _STOCK_FACTS
)


def bar_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prices and volume of stored bars, returning one row per rule violation."""
    return quality.validate_bars(read_table(spark, data_dir, BARS))


BAR_SANITY_AUDIT_SQL = """
    SELECT stock_code, trade_date, rule_name
    FROM (SELECT stock_code, trade_date,
                 open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL AS missing_price,
                 open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS non_positive_price,
                 high_price < low_price AS high_below_low,
                 open_price > high_price OR open_price < low_price
                     OR close_price > high_price OR close_price < low_price AS outside_range,
                 volume IS NULL OR volume <= 0 AS no_volume
          FROM daily_kline)
    UNPIVOT (is_broken FOR rule_name IN (missing_price, non_positive_price, high_below_low, outside_range, no_volume))
    WHERE is_broken"""


def flow_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find institutional flows with nulls, mismatched totals, no daily bar, or a total exceeding the bar's volume."""
    return quality.validate_flows(*read(spark, data_dir, tables.FLOWS, BARS))


FLOW_SANITY_AUDIT_SQL = """
    SELECT stock_code, trade_date, rule_name
    FROM (SELECT stock_code, trade_date,
                 total::HUGEINT <> foreign_buy::HUGEINT + trust_buy + dealer_buy AS total_not_sum,
                 total_not_sum IS NULL AS missing_flow, b.stock_code IS NULL AS no_bar,
                 volume >= 0 AND abs(total::HUGEINT) > volume AS exceeds_volume
          FROM institutional_investors LEFT JOIN daily_kline b USING (stock_code, trade_date))
    UNPIVOT (is_broken FOR rule_name IN (missing_flow, total_not_sum, no_bar, exceeds_volume))
    WHERE is_broken"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly revenues that were restated in the company's next report."""
    return fundamentals.revenue_restatements(read_table(spark, data_dir, REVENUE))


_RESTATED_BY = f"({parts.cents_sql('later.revenue_last_month')} - {parts.cents_sql('m.revenue')}) * 100"

REVENUE_RESTATEMENTS_SQL = f"""
    WITH months AS (SELECT *, {parts.MONTH_START} AS month_start FROM monthly_revenue WHERE {parts.IS_ROC_MONTH})
    SELECT m.stock_code, m.year_month, m.revenue, later.revenue_last_month AS restated_revenue,
           {parts.ratio_sql(_RESTATED_BY, parts.cents_sql("abs(m.revenue)"), 26)} AS change_pct
    FROM months m
    JOIN months later ON later.stock_code = m.stock_code AND later.month_start = m.month_start + INTERVAL 1 MONTH
    WHERE restated_revenue IS NOT NULL AND restated_revenue IS DISTINCT FROM m.revenue"""


def gap_dates(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, lookback: int = 5
) -> DataFrame:
    """Find recent weekdays with no bars, which the next daily job will backfill."""
    return trading_days.find_gap_dates(
        read_table(spark, data_dir, BARS), as_of, lookback
    )


GAP_DATES_SQL = parts.GAP_DATES


def stock_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing trading days for each stock."""
    return trading_days.stock_trading_gaps(read_table(spark, data_dir, BARS))


STOCK_TRADING_GAPS_SQL = f"""
    SELECT stock_code, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
    FROM (SELECT stock_code, trade_date, lead(trade_date) OVER {parts.BY_STOCK} AS next_date FROM daily_kline)
    JOIN (SELECT DISTINCT trade_date AS day FROM daily_kline) ON day > trade_date AND day < next_date
    GROUP BY stock_code, trade_date"""


def missing_quarters(
    spark: SparkSession, data_dir: str, *, first_year: int = 2023, last_year: int = 2025
) -> DataFrame:
    """Find missing quarterly results for stocks in the stock master, ranked by descending total volume."""
    return fundamentals.missing_quarters(
        *read(spark, data_dir, STOCKS, QUARTERS, BARS), first_year, last_year
    )


MISSING_QUARTERS_SQL = """
    WITH expected AS (
        SELECT stock_code, 2023 + n // 4 AS year, n % 4 + 1 AS quarter
        FROM (SELECT stock_code, unnest(range(12)) AS n FROM stock_basic)),
    lacking AS (
        SELECT stock_code, count(*)::INT AS missing_count,
               string_agg(year || 'Q' || quarter, ',' ORDER BY year, quarter) AS missing_list,
               (SELECT coalesce(sum(volume), 0)::BIGINT FROM daily_kline WHERE stock_code = e.stock_code)
                   AS total_volume
        FROM expected e
        WHERE NOT EXISTS (FROM quarterly_profit WHERE stock_code = e.stock_code AND fiscal_year = year
                          AND fiscal_quarter IN ('Q' || quarter, quarter::VARCHAR))
        GROUP BY stock_code)
    SELECT *, row_number() OVER (ORDER BY total_volume DESC, stock_code) AS backfill_rank FROM lacking"""


def open_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that need a retry because their latest attempt did not succeed."""
    return fetch_log.find_unresolved_failures(read_table(spark, data_dir, FETCH_LOG))


OPEN_FETCH_FAILURES_SQL = """
    WITH attempts AS (
        SELECT *, row_number() OVER (PARTITION BY stock_code, start_date, end_date
                                     ORDER BY created_at NULLS FIRST, log_id) AS attempt
        FROM fetch_history WHERE stock_code IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL)
    SELECT stock_code, start_date, end_date, count(*) AS attempts,
           count(*) - coalesce(max(attempt) FILTER (status = 'ok'), 0) AS failures_in_row,
           last(log_id ORDER BY attempt) AS last_log_id, last(status ORDER BY attempt) AS last_status,
           last(error_message ORDER BY attempt) AS last_error
    FROM attempts GROUP BY stock_code, start_date, end_date HAVING last_status IS DISTINCT FROM 'ok'"""


def fetch_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each successful bar fetch's logged row count with the bars stored for its stock and date range."""
    return fetch_log.reconcile_bar_fetches(*read(spark, data_dir, FETCH_LOG, BARS))


FETCH_LOG_RECONCILIATION_SQL = """
    SELECT log_id, f.stock_code, records_fetched, count(trade_date) AS stored_rows,
           records_fetched - count(trade_date) AS shortfall
    FROM fetch_history f
    LEFT JOIN daily_kline b ON b.stock_code = f.stock_code AND trade_date BETWEEN start_date AND end_date
    WHERE table_name = 'daily_kline' AND status = 'ok'
      AND f.stock_code IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    GROUP BY log_id, f.stock_code, records_fetched"""


def quarter_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each quarter's revenue with the sum of its three monthly reports."""
    return fundamentals.reconcile_quarters(*read(spark, data_dir, QUARTERS, REVENUE))


QUARTER_REVENUE_RECONCILIATION_SQL = f"""
    WITH months AS (SELECT *, {parts.MONTH_START} AS month_start FROM monthly_revenue WHERE {parts.IS_ROC_MONTH}),
    summed AS (
        SELECT q.stock_code, fiscal_year, fiscal_quarter, q.revenue AS quarter_revenue,
               count(m.revenue)::INT AS month_count, sum(m.revenue) AS monthly_sum
        FROM quarterly_profit q
        LEFT JOIN months m ON m.stock_code = q.stock_code AND year(month_start) = fiscal_year
                          AND quarter(month_start)::VARCHAR = right(fiscal_quarter, 1)
        WHERE regexp_full_match(fiscal_quarter, 'Q?[1-4]')
        GROUP BY ALL)
    SELECT *, CASE WHEN month_count < 3 OR quarter_revenue IS NULL THEN 'incomplete'
                   WHEN abs(quarter_revenue * 1000 - monthly_sum) * 100 <= abs(monthly_sum) THEN 'match'
                   ELSE 'mismatch' END AS verdict
    FROM summed"""
