"""Load jobs, each run against a scratch warehouse."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.sql import is_in
from candlemill.plans import daily, derived, fundamentals, indices, initial
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import AS_OF, RUN_TIME, create_scratch_warehouse
from candlemill.queries.duckdb_feeds import FEEDS, upsert_bars_sql, upsert_flows_sql
from candlemill.session import run_concurrently
from candlemill.sources import tables
from candlemill.sources.layouts import DAILY_FEEDS
from candlemill.sources.tables import BARS, FETCH_LOG, FLOWS, SOURCE, STOCK_DAY
from candlemill.sources.warehouse import Warehouse

_QUARTER_KEY = "stock_code, fiscal_year, fiscal_quarter"
_NEW_ROW = {"created_at": parts.RUN_TIME}


def daily_market_load(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2026, 3, 16),
    end: date = date(2026, 4, 7),
    check_gaps: bool = True,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily job for a date range and recent gaps, and summarize each table per loaded date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_result = daily.load_market_range(
        warehouse, start, end, run_time, check_gaps=check_gaps
    )
    return daily.summarize_load(warehouse, load_result)


DAILY_MARKET_LOAD_SQL = f"""
    WITH {FEEDS},
    gaps AS ({parts.GAP_DATES}),
    load_dates AS (
        SELECT range::DATE AS trade_date FROM range(DATE '2026-03-16', DATE '2026-04-08', INTERVAL 1 DAY)
        WHERE isodow(range) <= 5
        UNION SELECT * FROM gaps),
    new_quotes AS (SELECT * FROM last_quotes SEMI JOIN load_dates USING (trade_date)),
    new_flows AS (SELECT * FROM last_flows SEMI JOIN load_dates USING (trade_date)),
    bars AS ({upsert_bars_sql("new_quotes")}),
    flows AS ({upsert_flows_sql("new_flows")}),
    board AS ({parts.leaderboard_sql("bars")}),
    index_bars AS ({parts.index_bars_sql("(SELECT max(trade_date) FROM load_dates)")})
    SELECT trade_date, trade_date IN (SELECT * FROM gaps) AS was_gap,
           (SELECT count(*) FROM bars WHERE trade_date = d.trade_date) AS bars,
           (SELECT sum(volume)::BIGINT FROM bars WHERE trade_date = d.trade_date) AS volume,
           (SELECT count(*) FROM flows WHERE trade_date = d.trade_date) AS flow_rows,
           (SELECT sum(total)::BIGINT FROM flows WHERE trade_date = d.trade_date) AS net_total,
           (SELECT count(DISTINCT industry) FROM bars JOIN stock_basic USING (stock_code)
            JOIN sectors ON industry = sector_name
            WHERE trade_date = d.trade_date AND volume > 0 AND industry <> '') AS sector_rows,
           (SELECT count(*) FROM board WHERE trade_date = d.trade_date) AS board_rows,
           (SELECT stock_code FROM board
            WHERE trade_date = d.trade_date AND board_rank = 1 AND category = 'gainer') AS top_gainer,
           (SELECT stock_code FROM board
            WHERE trade_date = d.trade_date AND board_rank = 1 AND category = 'loser') AS top_loser,
           (SELECT count(*) FROM index_bars WHERE trade_date = d.trade_date) AS index_rows
    FROM load_dates d"""


def daily_quotes_load(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert all landed quotes for listed and OTC stocks and return the daily bars."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    daily.load_quotes(warehouse, run_time)
    return warehouse.read(BARS).drop(*SOURCE)


DAILY_QUOTES_LOAD_SQL = f"WITH {FEEDS} {upsert_bars_sql()}"


def institutional_flows_load(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert all landed institutional flows and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    daily.load_flows(warehouse, run_time)
    return warehouse.read(FLOWS).drop(*SOURCE)


INSTITUTIONAL_FLOWS_LOAD_SQL = f"WITH {FEEDS} {upsert_flows_sql()}"


def concurrent_feed_loads(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the three daily feeds in independent concurrent runs and reconcile their log entries with stored rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    existing_log = warehouse.read(FETCH_LOG)
    feed_warehouses = {
        feed: Warehouse(spark, warehouse.root, data_dir) for feed in DAILY_FEEDS
    }
    run_concurrently(
        spark,
        *(
            partial(daily.load_feed, wh, run_time, feed)
            for feed, wh in feed_warehouses.items()
        ),
    )
    is_new_entry = (
        F.col("log_id") > existing_log.agg(F.expr("coalesce(max(log_id), 0)")).scalar()
    )
    return daily.reconcile_feed_loads(
        warehouse, warehouse.read(FETCH_LOG).filter(is_new_entry)
    )


# Covers all columns of the feeds' log entries except the IDs, which depend on the order in which the runs finish.
FEED_LOAD_TOTALS_SQL = f"""
    WITH {FEEDS},
    contested AS (SELECT stock_code, trade_date, count(DISTINCT feed) > 1 AS in_both FROM quote_rows GROUP BY ALL),
    stored AS (
        SELECT trade_date, false AS is_flow, if(in_both, NULL, volume) AS amount
        FROM ({upsert_bars_sql()}) LEFT JOIN contested USING (stock_code, trade_date)
        UNION ALL SELECT trade_date, true, total FROM ({upsert_flows_sql()})),
    sound AS (SELECT request_date, feed FROM quote_rows UNION ALL SELECT request_date, feed FROM flow_rows),
    logged AS (
        SELECT *, (SELECT count(*) FROM sound WHERE request_date = due.request_date AND feed = due.feed) AS fetched
        FROM (SELECT DISTINCT feed, request_date FROM payloads WHERE feed LIKE '%ALL' AND request_date IS NOT NULL) due)
    SELECT feed, request_date, fetched AS records_fetched, if(fetched > 0, 'ok', 'fail') AS status,
           count(trade_date) AS stored_rows, coalesce(sum(amount), 0)::DECIMAL(38,0) AS control_sum
    FROM logged LEFT JOIN stored ON trade_date = request_date AND is_flow = (feed = 'INST_ALL')
    GROUP BY feed, request_date, fetched"""


def gap_backfill(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill recent weekdays that have no bars and return the loaded quotes and flow totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    was_loaded = f"{is_in('trade_date', daily.backfill_gaps(warehouse, run_time))} AND source_payload_id IS NOT NULL"
    quotes, flows = (
        warehouse.read(table).filter(was_loaded) for table in (BARS, FLOWS)
    )
    return quotes.join(flows, list(STOCK_DAY), "full").selectExpr(
        "trade_date", "stock_code", *tables.BAR_VALUES, "total"
    )


GAP_BACKFILL_SQL = f"""
    WITH {FEEDS}
    SELECT trade_date, stock_code, {parts.BAR_VALUES}, total
    FROM last_quotes FULL JOIN last_flows USING (stock_code, trade_date)
    WHERE trade_date IN ({parts.GAP_DATES})"""


def outage_recovery(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full daily job for recent gap dates and return their sector, leaderboard and index rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return daily.read_derived_rows(
        warehouse, daily.recover_outage(warehouse, run_time).gaps
    )


OUTAGE_RECOVERY_SQL = f"""
    WITH {FEEDS},
    gaps AS ({parts.GAP_DATES}),
    new_quotes AS (SELECT * FROM last_quotes SEMI JOIN gaps USING (trade_date)),
    bars AS ({upsert_bars_sql("new_quotes")}),
    sums AS ({parts.weighted_bars_sql("bars", parts.SECTOR_MEMBERS)})
    SELECT * FROM (
        SELECT trade_date, 'sector' AS kind, sector_code AS code, NULL::INT AS board_rank,
               close_price, change_pct, volume
        FROM ({parts.calendar_change_sql("sums")})
        UNION ALL
        SELECT trade_date, category, stock_code, board_rank, close_price, change_percent, volume
        FROM ({parts.leaderboard_sql("bars")})
        UNION ALL
        SELECT trade_date, 'index', symbol, NULL, close_price, NULL, volume
        FROM ({parts.index_bars_sql("(SELECT max(trade_date) FROM gaps)")}))
    SEMI JOIN gaps USING (trade_date)"""


def monthly_revenue_load(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the monthly job, which also refreshes each stock's industry, and return the monthly revenue table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    fundamentals.load_monthly_revenue(warehouse, run_time)
    return warehouse.read(tables.REVENUE)


MONTHLY_REVENUE_LOAD_SQL = f"WITH {FEEDS} " + parts.upsert_sql(
    "monthly_revenue",
    "last_revenue",
    "stock_code, year_month",
    f"stock_name, industry, {parts.REVENUE_VALUES}",
    _NEW_ROW,
)


def otc_revenue_load(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert all landed OTC monthly revenue reports and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    fundamentals.load_otc_revenue(warehouse, run_time)
    return warehouse.read(tables.OTC_REVENUE)


OTC_REVENUE_LOAD_SQL = f"""
    WITH feed_payloads AS (
        SELECT * REPLACE ('REVENUE' AS feed) FROM otc_revenue_payloads p WHERE p.feed = 'REVENUE_TPEX'),
    {FEEDS},
    dated AS (
        SELECT * REPLACE (strftime({parts.MONTH_START}, '%Y-%m') AS year_month)
        FROM (FROM revenue_rows WHERE {parts.IS_ROC_MONTH})),
    latest AS ({parts.latest_per_key_sql("dated", "stock_code, year_month")})
    {parts.upsert_sql("monthly_revenue_tpex", "latest", "stock_code, year_month", "revenue", _NEW_ROW)}"""


def quarterly_results_load(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert all landed margin reports and return the quarterly results."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    fundamentals.load_quarterly_results(warehouse, run_time)
    return warehouse.read(tables.QUARTERS)


QUARTERLY_RESULTS_LOAD_SQL = f"WITH {FEEDS} " + parts.upsert_sql(
    "quarterly_profit",
    "last_margins",
    _QUARTER_KEY,
    f"stock_name, revenue, {parts.MARGINS}",
    _NEW_ROW,
)


def statement_backfill(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill each known stock's revenue and margins from its statements and return the quarterly results."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    fundamentals.backfill_statements(warehouse, run_time)
    return warehouse.read(tables.QUARTERS)


STATEMENT_BACKFILL_SQL = f"WITH {FEEDS} " + parts.upsert_sql(
    "quarterly_profit",
    "known_statement_quarters",
    _QUARTER_KEY,
    f"revenue, {parts.MARGINS}",
    {"stock_name": "NULL", **_NEW_ROW},
)


def earnings_per_share_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stock's quarterly EPS and register the result as the ``earnings_per_share`` temp view."""
    earnings = fundamentals.load_earnings_per_share(
        create_scratch_warehouse(spark, data_dir)
    )
    earnings.createOrReplaceTempView(tables.EARNINGS_PER_SHARE.name)
    return earnings


EARNINGS_PER_SHARE_LOAD_SQL = f"""
    WITH {FEEDS},
    reported AS (SELECT {_QUARTER_KEY}, eps, 'EPS' AS source, payload_id FROM last_earnings WHERE eps IS NOT NULL),
    stated AS (
        SELECT {_QUARTER_KEY}, try_cast(try_cast(s.eps::VARCHAR AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS eps,
               'STATEMENTS', payload_id
        FROM ({parts.latest_per_key_sql("statements", _QUARTER_KEY)}) s)
    SELECT * FROM reported
    UNION ALL
    SELECT * FROM stated ANTI JOIN reported USING ({_QUARTER_KEY}) WHERE eps IS NOT NULL"""


def index_bars_backfill(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Append newer downloaded index bars and return the full table, with ``is_new`` flagging the appended rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    table = tables.INDEX_BARS
    existing_keys = warehouse.read(table).selectExpr(*table.key, "false AS is_new")
    indices.backfill_indices(warehouse, as_of)
    return (
        warehouse.read(table)
        .join(existing_keys, list(table.key), "left")
        .fillna({"is_new": True})
    )


INDEX_BARS_BACKFILL_SQL = parts.index_bars_sql("DATE '2026-04-14'")


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and store the top 50 gainers and top 50 losers for each trading day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    derived.refresh_leaderboards(warehouse)
    return warehouse.read(tables.LEADERBOARD)


DAILY_LEADERBOARD_SQL = parts.leaderboard_sql()


def single_date_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2026, 3, 24),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Reload one day's corrected quotes, re-rank only that day and return all leaderboards."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    derived.refresh_leaderboards(warehouse)
    daily.reload_date(warehouse, day, run_time)
    return warehouse.read(tables.LEADERBOARD)


SINGLE_DATE_RELOAD_SQL = f"""
    WITH {FEEDS},
    corrections AS (SELECT * FROM last_quotes WHERE trade_date = '2026-03-24'),
    bars AS ({upsert_bars_sql("corrections")})
    SELECT * FROM ({parts.leaderboard_sql()}) WHERE trade_date <> '2026-03-24'
    UNION ALL
    SELECT * FROM ({parts.leaderboard_sql("bars")}) WHERE trade_date = '2026-03-24'"""


def warehouse_initial_load(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the four fact tables from landed payloads only and return their control totals per period."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    initial.initial_load(warehouse, run_time)
    return initial.control_totals(warehouse)


WAREHOUSE_INITIAL_LOAD_SQL = f"""
    WITH {FEEDS},
    loaded(table_name, period, measure) AS (
        SELECT 'daily_kline', trade_date::VARCHAR, close_price::DECIMAL(38,2) FROM last_quotes
        UNION ALL SELECT 'institutional_investors', trade_date::VARCHAR, total FROM last_flows
        UNION ALL SELECT 'monthly_revenue', year_month, revenue FROM last_revenue
        UNION ALL SELECT 'quarterly_profit', fiscal_year || fiscal_quarter, gross_margin FROM last_margins
        UNION ALL SELECT 'quarterly_profit', fiscal_year || fiscal_quarter, gross_margin
                  FROM known_statement_quarters ANTI JOIN last_margins USING ({_QUARTER_KEY}))
    SELECT table_name, period, count(*) AS row_count, sum(measure) AS control_sum FROM loaded GROUP BY ALL"""


def sync_stock_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each known stock's industry to the latest value in its revenue reports and flag the changed rows."""
    return fundamentals.sync_stock_industries(create_scratch_warehouse(spark, data_dir))


SYNC_STOCK_INDUSTRY_SQL = f"""
    WITH {FEEDS}
    SELECT stock_code, old.industry AS old_industry, coalesce(new.industry, old.industry) AS industry,
           coalesce(new.industry, old.industry) IS DISTINCT FROM old.industry AS changed
    FROM stock_basic old
    LEFT JOIN ({parts.latest_per_key_sql("revenue_rows WHERE industry <> ''", "stock_code")}) new USING (stock_code)"""


def stock_industry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each stock's industry history (SCD Type 2), since the stock table keeps only the current value."""
    return fundamentals.build_industry_history(
        create_scratch_warehouse(spark, data_dir)
    )


STOCK_INDUSTRY_HISTORY_SQL = f"""
    WITH {FEEDS},
    landed AS ({parts.latest_per_key_sql("revenue_rows WHERE industry <> ''", "stock_code, year_month")}),
    reports AS (
        SELECT stock_code, industry, {parts.MONTH_START} AS month,
               row_number() OVER (PARTITION BY stock_code ORDER BY year_month)
               - row_number() OVER (PARTITION BY stock_code, industry ORDER BY year_month) AS run
        FROM (FROM landed UNION ALL BY NAME FROM monthly_revenue ANTI JOIN landed USING (stock_code, year_month))
        WHERE industry <> '' AND {parts.IS_ROC_MONTH})
    SELECT stock_code, min(month) AS valid_from,
           lead(min(month)) OVER (PARTITION BY stock_code ORDER BY min(month)) AS valid_to,
           industry, count(*) AS reports
    FROM reports GROUP BY stock_code, industry, run"""


def register_new_stocks(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert quoted stocks missing from the stock table and return all stocks, with ``is_new`` flagging inserts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    existing_stocks = warehouse.read(tables.STOCKS).selectExpr("*", "false AS is_new")
    return existing_stocks.unionByName(
        daily.register_stocks(warehouse, run_time).selectExpr("*", "true AS is_new")
    )


REGISTER_NEW_STOCKS_SQL = f"""
    WITH {FEEDS}
    SELECT *, false AS is_new FROM stock_basic
    UNION ALL
    SELECT stock_code, coalesce(stock_name, ''), market, NULL, DATE '2026-04-14', {parts.RUN_TIME}, true
    FROM quote_rows ANTI JOIN stock_basic USING (stock_code)
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY fetched_at, payload_id, row_no) = 1"""
