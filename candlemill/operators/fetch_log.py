"""Build fetch log entries, find requests to retry, and reconcile the log against stored data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs, literal
from candlemill.sources.tables import BARS, FETCH_LOG

_REQUEST_KEY = ("stock_code", "start_date", "end_date")
_HAS_REQUEST_KEY = " AND ".join(f"{name} IS NOT NULL" for name in _REQUEST_KEY)
_NUM_SALT_BUCKETS = 256


def assign_ids_and_timestamps(
    entries: DataFrame, last_id: int, run_time: datetime
) -> DataFrame:
    """Add sequential IDs after ``last_id`` and the run timestamp to one run's log entries (a few per day loaded)."""
    log_id = f"{last_id}L + row_number() OVER (ORDER BY start_date, stock_code)"
    return FETCH_LOG.conform(entries).withColumns(
        {"log_id": F.expr(log_id), "created_at": F.expr(literal(run_time))}
    )


def outcomes_to_log_entries(outcomes: DataFrame) -> DataFrame:
    """Convert daily feed outcomes to log entries, with the feed name as ``stock_code`` and a single-day date range."""
    return outcomes.selectExpr(
        "feed AS stock_code",
        "request_date AS start_date",
        "request_date AS end_date",
        "status",
        "records_fetched",
    )


def find_unresolved_failures(log: DataFrame) -> DataFrame:
    """Return requests whose latest attempt is not ``ok``, with the number of failures since their last success.

    A request stuck in a retry loop can heavily skew the log, so this uses aggregations rather than windows and salts
    the join that finds attempts after the last success.
    """
    attempts = log.filter(_HAS_REQUEST_KEY).selectExpr(
        *_REQUEST_KEY,
        "struct(created_at, log_id, status, error_message) AS attempt",
        f"pmod(hash(log_id), {_NUM_SALT_BUCKETS}) AS salt",
    )
    failing_requests = (
        attempts.groupBy(*_REQUEST_KEY)
        .agg(
            *exprs(
                "count(*) AS attempts",
                "max(attempt) AS latest",
                "max(if(attempt.status = 'ok', attempt, NULL)) AS latest_success",
                "collect_set(salt) AS salts",
            )
        )
        .filter("NOT latest.status <=> 'ok'")
        .selectExpr(
            *_REQUEST_KEY,
            "attempts",
            "latest",
            "latest_success",
            "explode(salts) AS salt",
        )
    )
    return (
        attempts.filter("NOT attempt.status <=> 'ok'")
        .join(failing_requests, [*_REQUEST_KEY, "salt"])
        .filter("latest_success IS NULL OR attempt > latest_success")
        .groupBy(*_REQUEST_KEY, "attempts", "latest")
        .count()
        .selectExpr(
            *_REQUEST_KEY,
            "attempts",
            "count AS failures_in_row",
            "latest.log_id AS last_log_id",
            "latest.status AS last_status",
            "latest.error_message AS last_error",
        )
    )


def reconcile_bar_fetches(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each successful bar fetch with the stored bar count for its stock and date range, and the shortfall.

    A range join would compare every log row with every bar of its stock. Instead, each stock's dates are packed into
    a bitmap of 64-bit words, one bit per day, and a range is counted by masking those words and counting set bits.
    """
    epoch_day = "unix_date(trade_date)"
    date_bitmaps = (
        bars.groupBy(
            "stock_code", F.expr(f"{epoch_day} - pmod({epoch_day}, 64) AS first_day")
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, pmod({epoch_day}, 64))) AS bits"))
        .groupBy("stock_code")
        .agg(F.expr("collect_list(struct(first_day, bits)) AS words"))
    )
    fetches = log.filter(
        f"table_name = {literal(BARS.name)} AND status = 'ok' AND {_HAS_REQUEST_KEY}"
    ).selectExpr(
        "log_id",
        "stock_code",
        "records_fetched",
        "unix_date(start_date) AS low",
        "unix_date(end_date) AS high",
    )
    bits_in_range = """if(high < word.first_day OR low > word.first_day + 63, 0, bit_count(
                      word.bits & shiftleft(-1L, greatest(low - word.first_day, 0))
                                & shiftrightunsigned(-1L, greatest(word.first_day + 63 - high, 0))))"""
    return (
        # Rebalancing gives the join a separate shuffle from the aggregation, so AQE can split a skewed stock.
        fetches.join(date_bitmaps.hint("rebalance"), "stock_code", "left")
        .selectExpr(
            "*",
            f"coalesce(aggregate(words, 0L, (found, word) -> found + {bits_in_range}), 0) AS stored_rows",
        )
        .selectExpr(
            "log_id",
            "stock_code",
            "records_fetched",
            "stored_rows",
            "records_fetched - stored_rows AS shortfall",
        )
    )
