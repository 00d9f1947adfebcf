"""Daily price changes and leaderboards of the top gainers and losers."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import basis_point_change, to_cents, from_hundredths
from candlemill.functions.sql import exprs, is_in, literal
from candlemill.operators.prices import (
    get_current_and_previous_closes,
    filter_priced_bars,
    with_previous_close,
)
from candlemill.operators.ranking import top_per_group
from candlemill.operators.trading_days import (
    collect_trade_dates,
    with_date_bucket,
    with_trading_day,
)
from candlemill.session import repartition_by_key
from candlemill.sources.tables import CHANGE, LEADERBOARD, PRICE, STOCK_DAY

BOARD_SIZE = 50
# Ranking takes just under 1 KB of task memory per bar.
BARS_PER_TASK = 500_000


def compute_daily_changes(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each priced bar's absolute and percent change from the stock's previous close."""
    return _with_display_columns(_compute_price_changes(bars), stocks).selectExpr(
        *STOCK_DAY,
        "stock_name",
        "close_price",
        "previous_close",
        "change_amount",
        "change_percent",
        "volume",
    )


def leaderboard(
    bars: DataFrame,
    stocks: DataFrame,
    dates: Collection[date] | None = None,
    size: int = BOARD_SIZE,
) -> DataFrame:
    """Return the top ``size`` gainers and losers for each of ``dates`` (all dates by default).

    Changes that round to zero are excluded, and ties are broken by ascending stock code. The sign is not checked, so
    on a day with few movers a stock can be both a ``gainer`` and a ``loser``. Names are joined after the top-N filter
    to keep the join small. Eagerly counts the bars so that the number of tasks, not their size, scales with the input.
    """
    return _with_display_columns(_rank_movers(bars, dates, size), stocks).selectExpr(
        *LEADERBOARD.columns
    )


def find_affected_dates(bars: DataFrame, changed_dates: Collection[date]) -> list[date]:
    """Return the leaderboard dates to recompute: ``changed_dates`` and the dates of each stock's next priced bars."""
    if not changed_dates:
        return []
    later_bars = with_date_bucket(
        filter_priced_bars(bars).filter(f"trade_date > {literal(min(changed_dates))}"),
        changed_dates,
    )
    next_bar_dates = later_bars.groupBy("stock_code", "stretch_end").agg(
        F.expr("min(trade_date) AS trade_date")
    )
    return sorted({*changed_dates, *collect_trade_dates(next_bar_dates)})


def summarize_leaderboard_appearances(
    bars: DataFrame, size: int = BOARD_SIZE
) -> DataFrame:
    """Return the appearance count, best rank, last date and longest trading-day streak per stock and category."""
    streak_id_expr = "day_no - row_number() OVER (PARTITION BY stock_code, category ORDER BY day_no) AS run"
    return (
        with_trading_day(_rank_movers(bars, None, size), bars)
        .selectExpr("*", streak_id_expr)
        .groupBy("stock_code", "category", "run")
        .agg(
            *exprs(
                "count(*) AS days",
                "min(board_rank) AS best_rank",
                "max(trade_date) AS last_date",
            )
        )
        .groupBy("stock_code", "category")
        .agg(
            *exprs(
                "sum(days) AS appearances",
                "min(best_rank) AS best_rank",
                "max(last_date) AS last_date",
                "CAST(max(days) AS int) AS longest_run",
            )
        )
    )


def _compute_price_changes(bars: DataFrame) -> DataFrame:
    change_bps = basis_point_change(to_cents("close_price"), to_cents("previous_close"))
    return with_previous_close(bars).selectExpr(
        *STOCK_DAY, "close_price", "previous_close", "volume", f"{change_bps} AS points"
    )


def _rank_movers(
    bars: DataFrame, dates: Collection[date] | None, size: int
) -> DataFrame:
    closes, date_filter = (
        (bars, "true")
        if dates is None
        else (get_current_and_previous_closes(bars, dates), is_in("trade_date", dates))
    )
    changes = _compute_price_changes(
        _repartition_by_stock(closes, bars.filter(date_filter).count())
    ).filter(date_filter)
    candidates = changes.filter("points <> 0").selectExpr(
        "*", "explode(array(-1, 1)) AS side"
    )
    # Presort on a single integer key so Spark uses radix sort, which is much faster than comparing rows. The exact
    # sort for each task's top-N filter then runs on nearly sorted data.
    presort_key = "(unix_date(trade_date) * 4L + side) * 65536 + least(greatest(side * points, -32767), 32767)"
    presorted = candidates.sortWithinPartitions(F.expr(presort_key))
    ranked = top_per_group(
        presorted,
        ["trade_date", "side"],
        "side * points, stock_code",
        size,
        "board_rank",
    )
    return ranked.selectExpr("*", "if(side < 0, 'gainer', 'loser') AS category")


def _repartition_by_stock(closes: DataFrame, bar_count: int) -> DataFrame:
    """Repartition by stock so each task ranks up to about ``BARS_PER_TASK`` bars, with equal task counts per core.

    Spark would size partitions by compressed shuffle bytes, which underestimates memory use here. Each task holds
    three sorts at once: one for the previous closes, and two that contain every bar twice (once per category).
    """
    return repartition_by_key(closes, ["stock_code"], bar_count, BARS_PER_TASK)


def _with_display_columns(changes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the change columns and the stock name, falling back to the code for unknown stocks."""
    return changes.join(
        stocks.selectExpr("stock_code", "stock_name AS known_name"),
        "stock_code",
        "left",
    ).selectExpr(
        "*",
        "coalesce(known_name, stock_code) AS stock_name",
        f"CAST(close_price - previous_close AS {PRICE}) AS change_amount",
        f"{from_hundredths('points', CHANGE)} AS change_percent",
    )
