"""Incremental loading of index bars: find pending date ranges and build bars from downloaded quotes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import to_two_places
from candlemill.functions.periods import parse_iso_date
from candlemill.functions.sql import is_in, literal, literals
from candlemill.operators.merge import first_per_key
from candlemill.sources.tables import INDEX_BARS, PRICE, PRICES

# Indices tracked in the warehouse. The quote source prefixes each symbol with a caret.
HOME_INDEX = "TWII"
SYMBOLS = (HOME_INDEX, "DJI", "IXIC", "SOX")


def resolve_symbols(symbol: str | None) -> Sequence[str]:
    """Return the requested index (case-insensitive, caret prefix optional), or all indices if ``symbol`` is None."""
    if symbol is None:
        return SYMBOLS
    normalized = symbol.upper().removeprefix("^")
    if normalized not in SYMBOLS:
        raise ValueError(f"unknown index {symbol!r}; choose from {', '.join(SYMBOLS)}")
    return (normalized,)


def get_pending_ranges(
    index_bars: DataFrame,
    end: date,
    symbols: Sequence[str] = SYMBOLS,
    bootstrap_start: date | None = None,
) -> DataFrame:
    """Return each index's ``status`` (``pending``, ``up_to_date`` or ``no_history``) and the date range to load.

    Only dates after the latest stored date are pending; earlier gaps are not backfilled. An index with no bars is
    skipped unless ``bootstrap_start`` sets the start date for its initial load.
    """
    latest = (
        index_bars.filter(is_in("symbol", symbols))
        .groupBy("symbol")
        .agg(F.expr("max(trade_date) AS latest_date"))
    )
    return (
        index_bars.sparkSession.sql(
            f"SELECT explode(array({literals(symbols)})) AS symbol"
        )
        .join(latest, "symbol", "left")
        .selectExpr(
            "*",
            f"coalesce(date_add(latest_date, 1), {literal(bootstrap_start)}) AS due",
        )
        .selectExpr(
            "symbol",
            "latest_date",
            f"CASE WHEN due IS NULL THEN 'no_history' WHEN due > {literal(end)} THEN 'up_to_date' "
            "ELSE 'pending' END AS status",
            f"if(due <= {literal(end)}, due, NULL) AS start_date",
            f"if(due <= {literal(end)}, {literal(end)}, NULL) AS end_date",
        )
    )


def build_new_index_bars(quotes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build index bars from the first downloaded quote for each pending index and date.

    Trade dates use the exchange's local time. Invalid prices become null and invalid volumes become zero.
    """
    dated_quotes = quotes.selectExpr(
        "*", f"{parse_iso_date('left(bar_time, 10)')} AS trade_date"
    )
    pending_quotes = dated_quotes.join(
        F.broadcast(ranges.selectExpr("*", "'^' || symbol AS ticker")), "ticker"
    ).filter("trade_date BETWEEN start_date AND end_date")
    return first_per_key(pending_quotes, INDEX_BARS.key, ["quote_id"]).selectExpr(
        *INDEX_BARS.key,
        *(f"{to_two_places(price, PRICE)} AS {price}" for price in PRICES),
        "coalesce(if(volume < pow(2, 63), try_cast(volume AS bigint), NULL), 0) AS volume",
    )
