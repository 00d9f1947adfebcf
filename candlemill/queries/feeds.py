"""Queries over the landed feeds: typed rows, rejects and period coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import feeds, statements
from candlemill.plans import daily, landing, steps
from candlemill.plans.fundamentals import STATEMENTS_END, STATEMENTS_START
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import RUN_TIME, read_table, create_scratch_warehouse
from candlemill.queries.duckdb_feeds import FEEDS
from candlemill.session import new_work_folder
from candlemill.sources import layouts, tables
from candlemill.sources.payloads import parse_payloads
from candlemill.sources.tables import PAYLOADS


def _parse_feeds(
    spark: SparkSession, data_dir: str, wanted: Sequence[layouts.Feed]
) -> DataFrame:
    return parse_payloads(read_table(spark, data_dir, PAYLOADS), wanted)


def quote_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the quote responses as JSON files and ingest them into typed rows with file and row lineage."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    folder = new_work_folder(spark, "landing")
    landing.land_files(warehouse, layouts.QUOTE_FEEDS, folder)
    landing.ingest_quote_files(warehouse, folder)
    return warehouse.read(tables.QUOTE_ROWS)


QUOTE_FILES_INGEST_SQL = f"""
    WITH {FEEDS}
    SELECT payload_id, row_no, market, stock_code, trade_date, {parts.BAR_VALUES} FROM quote_rows"""


def revenue_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the revenue reports as CSV files and ingest them into typed rows with file and row lineage."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    folder = new_work_folder(spark, "landing")
    landing.land_files(warehouse, [layouts.REVENUE], folder)
    landing.ingest_revenue_files(warehouse, folder)
    return warehouse.read(tables.REVENUE_ROWS)


REVENUE_FILES_INGEST_SQL = f"""
    WITH {FEEDS}
    SELECT payload_id, row_no, stock_code, year_month, report_date, stock_name, industry, {parts.REVENUE_VALUES}
    FROM revenue_rows"""


def ingest_institutional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid institutional feed rows, typed, with their source payload and row number."""
    return feeds.select_flow_rows(_parse_feeds(spark, data_dir, [layouts.FLOWS]))


INGEST_INSTITUTIONAL_FLOWS_SQL = f"""
    WITH {FEEDS}
    SELECT fetched_at, payload_id, row_no, stock_code, trade_date, foreign_buy, trust_buy, dealer_buy, total
    FROM flow_rows"""


def ingest_quarterly_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid margin report rows, including superseded ones, with lineage columns and the report date."""
    return feeds.select_margin_rows(_parse_feeds(spark, data_dir, [layouts.MARGINS]))


INGEST_QUARTERLY_MARGINS_SQL = f"""
    WITH {FEEDS}
    SELECT fetched_at, payload_id, row_no, stock_code, fiscal_year, fiscal_quarter, report_date, stock_name, revenue,
           {parts.MARGINS}
    FROM margin_rows"""


def ingest_quarterly_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid earnings report rows, including superseded ones, with lineage columns."""
    return feeds.select_earnings_rows(_parse_feeds(spark, data_dir, [layouts.EARNINGS]))


INGEST_QUARTERLY_EPS_SQL = f"""
    WITH {FEEDS}
    SELECT fetched_at, payload_id, row_no, stock_code, fiscal_year, fiscal_quarter, eps, revenue_abs
    FROM earnings_rows"""


def ingest_financial_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return all statement records that have a valid date, for any line item, with lineage columns."""
    return statements.parse_statement_records(
        read_table(spark, data_dir, PAYLOADS), start, end
    )


INGEST_FINANCIAL_STATEMENTS_SQL = f"WITH {FEEDS} SELECT * FROM statement_records"


def quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quote load and return the bars that the landed quotes would insert or update."""
    return daily.preview_quotes(create_scratch_warehouse(spark, data_dir))


QUOTE_CORRECTIONS_SQL = f"""
    WITH {FEEDS}
    SELECT stock_code, trade_date,
           CASE WHEN b.stock_code IS NULL THEN 'new'
                WHEN (q.open_price, q.high_price, q.low_price, q.close_price)
                     IS DISTINCT FROM (b.open_price, b.high_price, b.low_price, b.close_price) THEN 'prices'
                WHEN q.volume IS DISTINCT FROM b.volume THEN 'volume' END AS change,
           b.close_price AS stored_close, q.close_price, b.volume AS stored_volume, q.volume, payload_id
    FROM last_quotes q LEFT JOIN daily_kline b USING (stock_code, trade_date)
    WHERE change IS NOT NULL"""


def feed_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every unusable payload and invalid feed row with its reason, so that nothing is silently dropped."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    steps.quarantine_all_feeds(warehouse)
    return warehouse.read(tables.QUARANTINE)


# All quarantine columns except the free-form detail.
REJECT_REASONS_SQL = f"""
    WITH {FEEDS}
    SELECT payload_id, 0 AS row_no, feed, 'bad_payload' AS reason
    FROM payloads ANTI JOIN sheets USING (payload_id) ANTI JOIN statement_answers USING (payload_id)
    UNION ALL
    SELECT payload_id, row_no, feed, reason
    FROM (FROM checked_quotes UNION ALL BY NAME FROM checked_flows UNION ALL BY NAME FROM checked_revenue
          UNION ALL BY NAME FROM checked_margins UNION ALL BY NAME FROM checked_earnings)
    WHERE reason IS NOT NULL"""


def fetch_audit_log(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Log the valid row count and fetch status for each request date and daily feed."""
    return daily.audit_daily_feeds(create_scratch_warehouse(spark, data_dir), run_time)


FETCH_AUDIT_LOG_SQL = f"""
    WITH {FEEDS},
    sound AS (SELECT request_date, feed FROM quote_rows UNION ALL SELECT request_date, feed FROM flow_rows),
    counted AS (
        SELECT *, (SELECT count(*) FROM payloads WHERE request_date = due.request_date AND feed = due.feed) AS payloads,
               (SELECT count(*) FROM sound WHERE request_date = due.request_date AND feed = due.feed) AS records_fetched
        FROM (SELECT DISTINCT request_date, unnest(['TSE_ALL', 'TPEX_ALL', 'INST_ALL']) AS feed
              FROM payloads p WHERE p.feed LIKE '%ALL' AND request_date IS NOT NULL) due)
    SELECT *, if(records_fetched > 0, 'ok', 'fail') AS status FROM counted"""


def feed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the months and quarters covered by the landed reports, without writing anything."""
    return feeds.summarize_report_periods(
        _parse_feeds(spark, data_dir, layouts.REPORT_FEEDS)
    )


FEED_PERIODS_SQL = f"""
    WITH {FEEDS}
    SELECT feed, coalesce(year_month, fiscal_year || fiscal_quarter) AS period, count(*) AS sound_rows,
           count(DISTINCT stock_code) AS stocks, count(DISTINCT payload_id) AS payloads
    FROM (FROM revenue_rows UNION ALL BY NAME FROM margin_rows UNION ALL BY NAME FROM earnings_rows)
    GROUP BY ALL"""


def quarterly_margins_with_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company's reported quarterly margins with its earnings per share from the earnings report."""
    margins = feeds.select_margin_rows(_parse_feeds(spark, data_dir, [layouts.MARGINS]))
    return feeds.join_margins_with_earnings(
        margins,
        feeds.select_earnings_rows(_parse_feeds(spark, data_dir, [layouts.EARNINGS])),
    )


QUARTERLY_MARGINS_WITH_EPS_SQL = f"""
    WITH {FEEDS}
    SELECT stock_code, fiscal_year, fiscal_quarter, stock_name, revenue, {parts.MARGINS}, eps, revenue_abs
    FROM last_margins LEFT JOIN last_earnings USING (stock_code, fiscal_year, fiscal_quarter)"""


def statement_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = STATEMENTS_START,
    end: date = STATEMENTS_END,
) -> DataFrame:
    """Pivot financial statements to one wide row per stock and statement date."""
    return statements.build_wide_statements(
        statements.parse_statement_records(
            read_table(spark, data_dir, PAYLOADS), start, end
        )
    )


STATEMENT_PIVOT_SQL = f"""
    WITH {FEEDS}
    SELECT * EXCLUDE (payload_id, fetched_at, row_no)
    FROM ({parts.latest_per_key_sql("statements", "stock_code, statement_date")})
    WHERE fiscal_year BETWEEN 2023 AND 2025"""


def statement_margins(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute revenue, margins and EPS for every stock and quarter with a statement, including unknown stocks."""
    return statements.statement_margins(
        statements.parse_statement_records(
            read_table(spark, data_dir, PAYLOADS), start, end
        )
    )


STATEMENT_MARGINS_SQL = f"WITH {FEEDS} SELECT * FROM statement_quarters"
