"""Streaming jobs over landed feed payloads. Results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.sql import exprs, struct
from candlemill.operators.feeds import select_flow_rows, quote_rows
from candlemill.operators.leaderboard import find_affected_dates
from candlemill.plans.daily import load_quotes
from candlemill.plans.derived import read_bars_since, refresh_leaderboards
from candlemill.plans.steps import loading
from candlemill.sources.layouts import ALL_FEEDS, DAILY_FEEDS, QUOTE_FEEDS
from candlemill.sources.payloads import FEED_ORDER, feed_filter, is_usable
from candlemill.sources.tables import (
    BARS,
    FEED_HEALTH,
    PAYLOAD_OUTCOMES,
    QUOTES_WITH_FLOWS,
    STOCK_DAY,
)
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import (
    MicroBatch,
    deduplicate_across_batches,
    minute_of_day,
    start_foreach_batch,
)

Clock = Callable[[], datetime]

_OUTCOMES = ("no_answer", "http_errors", "bad_bodies", "usable")


def start_daily_bars(
    payloads: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    clock: Clock = datetime.now,
) -> StreamingQuery:
    """Start a stream that upserts daily bars. Bars track their source payload, so older data never overwrites them."""

    def process_batch(batch: MicroBatch) -> None:
        load_quotes(warehouse, clock(), batch.rows)

    return start_foreach_batch(
        payloads.filter(feed_filter(QUOTE_FEEDS)),
        warehouse,
        "daily_bars",
        process_batch,
        every,
        updates=BARS,
    )


def start_leaderboard(
    payloads: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    clock: Clock = datetime.now,
) -> StreamingQuery:
    """Start a stream that updates both daily bars and leaderboards. Use it instead of :func:`start_daily_bars`.

    The first batch does a full refresh, since other jobs may have ranked only some dates. Later batches refresh only
    the affected dates, using the stored closes from before the earliest one.
    """

    def process_batch(batch: MicroBatch) -> None:
        changed_dates = load_quotes(warehouse, clock(), batch.rows)
        if batch.number == 0:
            refresh_leaderboards(warehouse)
        elif changed_dates:
            refresh_leaderboards(
                warehouse,
                find_affected_dates(
                    read_bars_since(warehouse, changed_dates[0]), changed_dates
                ),
            )

    return start_foreach_batch(
        payloads.filter(feed_filter(QUOTE_FEEDS)),
        warehouse,
        "leaderboard",
        process_batch,
        every,
        updates=BARS,
    )


def start_quotes_with_flows(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest quote and flow per stock and date.

    Both structs start with the feed-order columns, so ``max`` selects the latest of each when merging a batch.
    Read the resulting table with :func:`filter_complete_pairs`.
    """
    table = QUOTES_WITH_FLOWS

    def process_batch(batch: MicroBatch) -> None:
        with loading(warehouse, DAILY_FEEDS, batch.rows) as df:
            quotes = quote_rows(df).selectExpr(
                *STOCK_DAY, f"{struct(*FEED_ORDER, 'close_price', 'volume')} AS quote"
            )
            flows = select_flow_rows(df).selectExpr(
                *STOCK_DAY, f"{struct(*FEED_ORDER, 'foreign_buy', 'total')} AS flow"
            )
            updates = quotes.unionByName(flows, allowMissingColumns=True)
            dates = table.partitioning.periods_of(updates)
            grouped = (
                warehouse.read_periods(table, dates)
                .unionByName(updates)
                .groupBy(*STOCK_DAY)
            )
            warehouse.replace_periods(
                table,
                dates,
                grouped.agg(*exprs("max(quote) AS quote", "max(flow) AS flow")),
            )

    return start_foreach_batch(
        payloads.filter(feed_filter(DAILY_FEEDS)),
        warehouse,
        table.name,
        process_batch,
        every,
        builds=[table],
    )


def filter_complete_pairs(quotes_with_flows: DataFrame) -> DataFrame:
    """Return rows that have both a quote and a flow, adding institutional net buying as a share of volume."""
    return quotes_with_flows.filter(
        "quote IS NOT NULL AND flow IS NOT NULL"
    ).selectExpr(
        *STOCK_DAY,
        "quote.close_price",
        "quote.volume",
        "flow.foreign_buy",
        "flow.total",
        "flow.total / quote.volume AS flow_share",
    )


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Return each payload's outcome and fetch time. Bodies are validated and then dropped, so they are not shuffled."""
    outcome = f"""CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_errors'
                       WHEN {is_usable(ALL_FEEDS)} THEN 'usable' ELSE 'bad_bodies' END"""
    time_exprs = ("CAST(fetched_at AS date) AS fetch_date", minute_of_day("fetched_at"))
    return payloads.filter(feed_filter(ALL_FEEDS)).selectExpr(
        "payload_id", "feed", *time_exprs, f"{outcome} AS outcome"
    )


def update_feed_health(health: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add deduplicated outcomes to the counts per feed and fetch date, flagging groups with no usable payload."""
    increments = outcomes.selectExpr(
        *FEED_HEALTH.key,
        "1L AS payloads",
        *(f"if(outcome = '{name}', 1L, 0L) AS {name}" for name in _OUTCOMES),
    )
    grouped = (
        health.drop("needs_alert").unionByName(increments).groupBy(*FEED_HEALTH.key)
    )
    totals = grouped.agg(
        *exprs(*(f"sum({name}) AS {name}" for name in ("payloads", *_OUTCOMES)))
    )
    return totals.selectExpr("*", "usable = 0 AS needs_alert")


def start_feed_health(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts daily fetch successes and failures, deduplicating against stored payload IDs."""

    def process_batch(batch: MicroBatch) -> None:
        new_outcomes = deduplicate_across_batches(
            warehouse, PAYLOAD_OUTCOMES, payload_outcomes(batch.rows), batch
        )
        warehouse.overwrite(
            FEED_HEALTH,
            update_feed_health(warehouse.read(FEED_HEALTH), new_outcomes),
            batch.name,
        )

    return start_foreach_batch(
        payloads,
        warehouse,
        FEED_HEALTH.name,
        process_batch,
        every,
        builds=[PAYLOAD_OUTCOMES, FEED_HEALTH],
    )
