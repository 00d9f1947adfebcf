"""Parse landed feed responses into typed rows, tagging invalid rows with a reject reason.

Any mix of feeds is parsed in one pass over the bodies, using only built-in expressions. A row's ``reason`` is the
first of these that applies, or null for a valid row:

``bad_payload``  the response failed, lacks its request parameter or is malformed; emitted once, with ``row_no`` 0
``short_row``    the row has too few cells
``bad_code``     the stock code is not four ASCII digits, so it is not an ordinary share
``bad_period``   the year or quarter of a quarterly report, or the month of an OTC report, cannot be parsed
``bad_number``   a numeric cell is neither empty nor a number that fits its type
``no_trade``     a quote has no close price or no volume
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.key_filter import maybe_among
from candlemill.functions.numbers import has_value
from candlemill.functions.periods import iso_month, roc_date, roc_year
from candlemill.functions.sql import is_in, let, literal, literals, struct
from candlemill.functions.text import clean_csv_cell, matches, trim_whitespace
from candlemill.session import is_broadcastable
from candlemill.sources.layouts import (
    NUMBER_FIELDS,
    STATEMENT_RECORDS,
    STATEMENTS,
    Feed,
)

# Ordering columns for deduplication: the last row per key is the latest record.
FEED_ORDER = ("fetched_at", "payload_id", "row_no")

_ORIGIN = ("payload_id", "feed", "request_date", "fetched_at")
_PERIOD_FIELDS = ("fiscal_year", "fiscal_quarter", "iso_month")
_CONVERSIONS = {
    "report_date": roc_date,
    "iso_month": iso_month,
    "fiscal_year": roc_year,
    "fiscal_quarter": lambda text: f"if({text} IN ('1', '2', '3', '4'), 'Q' || {text}, NULL)",
    **{name: number_format.parse for name, number_format in NUMBER_FIELDS.items()},
}
_DESCRIBE_ANSWER = "concat_ws(': ', coalesce('status ' || CAST(http_status AS string), 'no answer'), body)"
_SHAPE_FLAW = f"""CASE WHEN places IS NULL THEN 'bad_payload'
                       WHEN cells IS NULL OR size(cells) < width THEN 'short_row'
                       WHEN {matches("stock_code", "[0-9]{4}")} IS NOT TRUE THEN 'bad_code' END"""


def feed_filter(feeds: Sequence[Feed]) -> str:
    """Return a SQL predicate for payloads or rows that belong to one of the feeds."""
    return is_in("feed", [feed.name for feed in feeds])


def was_answered(feed: Feed) -> str:
    """Return a SQL predicate for the feed's successful responses that have any required request parameter."""
    has_request = f" AND {feed.request} IS NOT NULL" if feed.request else ""
    return f"(feed = {literal(feed.name)} AND http_status = 200{has_request})"


def is_usable(feeds: Sequence[Feed]) -> str:
    """Return a SQL predicate for successful responses whose entire body matches the feed's format."""
    return f"{_grid_expr(feeds, fields=())} IS NOT NULL"


def deduplicate_payloads(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Deduplicate the feeds' payloads by ``payload_id``, shuffling only potential duplicates.

    Duplicate IDs are found without reading the bodies and applied as a filter rather than a join, so the other bodies
    avoid a shuffle however many duplicates there are. A false positive only shuffles that body unnecessarily.
    Partial aggregation drops duplicates before the shuffle, so a heavily duplicated payload does not cause skew.

    Only an input small enough to broadcast is shuffled in full. That is faster than searching for duplicates, and
    distributes the parsing of what is often a single row group across all cores.
    """
    feed_df = payloads.filter(feed_filter(feeds))
    if is_broadcastable(payloads):
        return feed_df.dropDuplicates(["payload_id"])
    maybe_duplicate = maybe_among(
        "payload_id",
        feed_df.groupBy("payload_id").count().filter("count > 1").drop("count"),
    )
    return feed_df.filter(~maybe_duplicate).union(
        feed_df.filter(maybe_duplicate).dropDuplicates(["payload_id"])
    )


def parse_payloads(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Deduplicate the feeds' payloads and parse them into rows."""
    return parse_bodies(deduplicate_payloads(payloads, feeds), feeds)


def parse_bodies(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse bodies into rows with source metadata, a one-based ``row_no``, typed fields, ``reason`` and ``detail``."""
    fields = list(
        dict.fromkeys(["stock_code", *(name for feed in feeds for name in feed.cells)])
    )
    text_exprs = {name: f"texts[{index}]" for index, name in enumerate(fields) if index}
    fallback_grid = _grid_struct(f"array(array({_DESCRIBE_ANSWER}))", "NULL", "NULL")
    return (
        payloads.selectExpr(
            *_ORIGIN,
            f"inline(array(coalesce({_grid_expr(feeds, fields)}, {fallback_grid})))",
        )
        .selectExpr(
            *_ORIGIN, "width", "places", "posexplode(rows) AS (position, cells)"
        )
        .selectExpr(
            "*",
            f"{_trim_cell('get(cells, places[0])', feeds)} AS stock_code",
            f"{_SHAPE_FLAW} AS flaw",
            # Most rows of a full-market response are other instrument types, so this skips most cells.
            f"if(flaw IS NULL, transform(places, place -> {_trim_cell('get(cells, place)', feeds)}), NULL) AS texts",
            *(
                f"{_CONVERSIONS.get(name, str)(expr)} AS {name}"
                for name, expr in text_exprs.items()
            ),
        )
        .selectExpr(
            *_ORIGIN,
            "if(places IS NULL, 0, position + 1) AS row_no",
            *fields,
            f"coalesce(flaw, {_value_reject_reason(feeds, fields)}) AS reason",
            "if(reason IS NULL, NULL, coalesce(array_join(cells, '|', ''), 'null')) AS detail",
        )
    )


def parse_statements(payloads: DataFrame) -> DataFrame:
    """Return one row per distinct statement payload, with source metadata and either ``records`` or a reject reason."""
    result_struct = struct(
        "records AS records", f"if(records IS NULL, {_DESCRIBE_ANSWER}, NULL) AS detail"
    )
    parsed = let(
        "records",
        f"if({was_answered(STATEMENTS)}, {STATEMENT_RECORDS}, NULL)",
        result_struct,
    )
    return (
        deduplicate_payloads(payloads, [STATEMENTS])
        .selectExpr(*_ORIGIN, "request_code", f"inline(array({parsed}))")
        .selectExpr(
            "*", "0 AS row_no", "if(detail IS NULL, NULL, 'bad_payload') AS reason"
        )
    )


def sound_rows(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the valid parsed rows of the given feeds."""
    # Use explode to block predicate pushdown, which would inline every cell's parsing expression into the filter.
    valid_df = df.filter(feed_filter(feeds)).selectExpr(
        "*", "explode(if(reason IS NULL, array(true), NULL)) AS is_sound"
    )
    return valid_df.drop("is_sound", "reason", "detail")


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the payload-level and row-level rejects among parsed rows, with the offending content."""
    reject_expr = "inline(if(reason IS NULL, NULL, array(struct(reason, detail))))"
    return df.selectExpr("payload_id", "row_no", "feed", reject_expr)


def unusable_payloads(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return only the feeds' ``bad_payload`` rejects. Validating the bodies requires no additional shuffle."""
    detail_expr = (
        f"explode(if({is_usable(feeds)}, NULL, array({_DESCRIBE_ANSWER}))) AS detail"
    )
    reject_exprs = (
        "payload_id",
        "0 AS row_no",
        "feed",
        "'bad_payload' AS reason",
        detail_expr,
    )
    return deduplicate_payloads(payloads, feeds).selectExpr(*reject_exprs)


def _grid_expr(feeds: Sequence[Feed], fields: Sequence[str]) -> str:
    """Return SQL for a payload's ``rows``, minimum row ``width`` and field indices (``places``), or null if invalid."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {was_answered(feed)} THEN {_feed_grid_expr(feed, fields)}"
            for feed in feeds
        )
        + " END"
    )


def _grid_struct(rows: str, min_width: int | str, indices: str) -> str:
    return struct(
        f"{rows} AS rows",
        f"CAST({min_width} AS int) AS width",
        f"CAST({indices} AS array<int>) AS places",
    )


def _feed_grid_expr(feed: Feed, fields: Sequence[str]) -> str:
    """Return SQL for one feed's grid struct. Indices are fixed or read from the header; null for unmapped fields."""
    cell_refs = f"array({literals(map(feed.cells.get, fields or feed.cells))})"
    if not feed.is_csv:
        return let(
            "grid",
            feed.grid,
            f"if(grid IS NULL, NULL, {_grid_struct('grid', feed.min_cells, cell_refs)})",
        )
    records = "slice(grid, 2, size(grid))"
    if feed.min_cells:
        expr = f"if(size(get(grid, 0)) >= {feed.min_cells}, {_grid_struct(records, feed.min_cells, cell_refs)}, NULL)"
        return let("grid", feed.grid, expr)
    header = f"transform(get(grid, 0), cell -> {clean_csv_cell('cell')})"
    header_indices = (
        f"transform({cell_refs}, name -> array_position({header}, name) - 1)"
    )
    expr = f"if(array_min(found) >= 0, {_grid_struct(records, 'array_max(found) + 1', 'found')}, NULL)"
    return let("grid", feed.grid, let("found", header_indices, expr))


def _trim_cell(cell: str, feeds: Sequence[Feed]) -> str:
    """Return SQL that cleans a cell's text according to its feed's format."""
    csv_feeds = [feed for feed in feeds if feed.is_csv]
    if not csv_feeds:
        return trim_whitespace(cell)
    if len(csv_feeds) == len(feeds):
        return clean_csv_cell(cell)
    return (
        f"if({feed_filter(csv_feeds)}, {clean_csv_cell(cell)}, {trim_whitespace(cell)})"
    )


def _value_reject_reason(feeds: Sequence[Feed], fields: Sequence[str]) -> str:
    """Return SQL for the first reject reason that applies to a row's typed fields."""
    reject_rules = {"bad_period": [], "bad_number": []}
    for index, name in enumerate(fields):
        if name in _PERIOD_FIELDS:
            reject_rules["bad_period"].append(
                f"{name} IS NULL AND places[{index}] IS NOT NULL"
            )
        elif name in NUMBER_FIELDS:
            reject_rules["bad_number"].append(
                f"{name} IS NULL AND {has_value(f'texts[{index}]')}"
            )
    if quote_feeds := [feed for feed in feeds if "close_price" in feed.cells]:
        reject_rules["no_trade"] = [
            f"{feed_filter(quote_feeds)} AND (close_price <> 0 AND volume > 0) IS NOT TRUE"
        ]
    when_clauses = (
        f"WHEN {' OR '.join(checks) or 'false'} THEN '{reason}'"
        for reason, checks in reject_rules.items()
    )
    return f"CASE {' '.join(when_clauses)} END"
