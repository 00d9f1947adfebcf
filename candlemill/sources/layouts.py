"""Exchange feed layouts: how to extract rows from a response body and map cells to fields."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from candlemill.functions.numbers import NumberFormat
from candlemill.functions.sql import let
from candlemill.functions.text import split_csv_cells, split_csv_records, matches
from candlemill.sources import tables

_PRICE = NumberFormat(tables.PRICE, allows_point=True, allows_commas=True)
_SHARES = NumberFormat("bigint", allows_point=False, allows_commas=True)
_WHOLE_AMOUNT = NumberFormat(tables.AMOUNT, allows_point=False, allows_commas=True)
_AMOUNT = NumberFormat(tables.AMOUNT, allows_point=True, allows_commas=True)
_RATE = NumberFormat(tables.PERCENT, allows_point=True, allows_commas=False)

# Numeric fields and their formats.
NUMBER_FIELDS = {
    **dict.fromkeys(tables.PRICES, _PRICE),
    **dict.fromkeys(("volume", *tables.FLOW_VALUES), _SHARES),
    **dict.fromkeys(("revenue", "revenue_last_month", "revenue_ytd"), _WHOLE_AMOUNT),
    **dict.fromkeys(("revenue_millions", "revenue_abs"), _AMOUNT),
    **dict.fromkeys(
        ("revenue_mom", "revenue_yoy", "revenue_ytd_yoy", "eps", *tables.MARGINS), _RATE
    ),
}

_GRID = "array<array<string>>"
_RECORDS = "array<struct<date: string, type: string, value: double>>"

# Patterns for Spark's JSON type names. VOID is the type of null and the element type of an empty array.
_JSON_TEXT = "STRING|VOID"
_JSON_NUMBER = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID"
_JSON_GRID = f"ARRAY<(?:ARRAY<(?:{_JSON_TEXT})>|VOID)>"
_RECORD_TYPES = {"date": _JSON_TEXT, "type": _JSON_TEXT, "value": _JSON_NUMBER}


@dataclass(frozen=True, eq=False)
class Feed:
    """The layout of a single feed.

    ``grid`` is a SQL expression that parses ``body`` into rows of cells, or null if the body is malformed. The first
    row of a CSV grid is its header. ``cells`` maps each field to its zero-based index or header name.
    ``request`` names the payload column holding the request parameter needed to key the rows.
    """

    name: str
    grid: str
    cells: Mapping[str, int | str]
    min_cells: int = 0
    request: str | None = None
    is_csv: bool = False


def _if_valid_json(expr: str, *checks: str) -> str:
    """Return SQL for ``expr`` if the body is one JSON value that has no duplicate keys and passes ``checks``, else null.

    Spark's parsers stop after the first value, and ``from_json`` coerces any type to string. The body is therefore
    validated as a variant, ``it``, wrapped in an array with the body's hash as a sentinel. A body cannot contain its
    own hash, so the sentinel is the second element only if there is no truncation or trailing content.
    """
    wrapped_body = (
        "try_parse_json('[' || body || ',' || CAST(xxhash64(body) AS string) || ']')"
    )
    is_valid = " AND ".join(
        ["try_variant_get(it, '$[1]', 'bigint') = xxhash64(body)", *checks]
    )
    return let("it", wrapped_body, f"if({is_valid}, {expr}, NULL)")


def _parse_json_fields(fields_ddl: str) -> str:
    """Return SQL that parses fields from a validated body. Reparsing is several times faster than a variant cast."""
    return f"from_json(body, 'struct<{fields_ddl}>', map('columnNameOfCorruptRecord', 'unread'))"


def _variant_get(path: str, sql_type: str = "variant") -> str:
    return f"try_variant_get(it, '$[0].{path}', '{sql_type}')"


def _has_type(expr: str, type_pattern: str) -> str:
    return matches(f"schema_of_variant({expr})", f"(?:{type_pattern})")


def _json_grid(field: str, *checks: str) -> str:
    return _if_valid_json(
        f"{_parse_json_fields(f'{field}: {_GRID}')}.{field}",
        *checks,
        _has_type(_variant_get(field), _JSON_GRID),
    )


def _json_table(index: int, *checks: str) -> str:
    """Return SQL for one table's grid, falling back to a variant cast if another table's shape breaks ``from_json``."""
    path = f"tables[{index}].data"
    parsed = _parse_json_fields(f"tables: array<struct<data: {_GRID}>>, unread: string")
    grid = let(
        "typed",
        parsed,
        f"if(typed.unread IS NULL, typed.{path}, {_variant_get(path, _GRID)})",
    )
    return _if_valid_json(grid, *checks, _has_type(_variant_get(path), _JSON_GRID))


def _is_record_array(path: str) -> str:
    """Return a SQL predicate for an array of statement records. Per-record checks are needed only for extra fields."""
    expected_fields = "".join(
        f"(?:{name}: (?:{pattern})(?:, )?)?" for name, pattern in _RECORD_TYPES.items()
    )
    matches_schema = _has_type(
        _variant_get(path), f"ARRAY<(?:OBJECT<{expected_fields}>|VOID)>"
    )
    is_object_array = _has_type(_variant_get(path), "ARRAY<OBJECT<(?s:.*)>>")
    entries = _variant_get(
        path, "array<struct<date: variant, type: variant, value: variant>>"
    )
    is_record = " AND ".join(
        f"{_has_type(f'entry.{name}', pattern)} IS NOT FALSE"
        for name, pattern in _RECORD_TYPES.items()
    )
    return f"({matches_schema} OR {is_object_array} AND forall({entries}, entry -> {is_record}))"


_IS_OK = f"{_variant_get('stat', 'string')} = 'OK'"

# Only the ninth table of a listed-market response contains quotes.
_LISTED_GRID = _json_table(8, _IS_OK)
_OTC_GRID = _json_grid("aaData")
_FLOW_GRID = _json_grid("data", _IS_OK)
_CSV_GRID = (
    f"transform({split_csv_records('body')}, record -> {split_csv_cells('record')})"
)

# The (date, type, value) records of a statement response; null for an error status or a malformed body.
STATEMENT_RECORDS = _if_valid_json(
    f"{_parse_json_fields(f'data: {_RECORDS}')}.data",
    _has_type(_variant_get("status"), _JSON_NUMBER),
    f"{_variant_get('status', 'double')} = 200",
    _is_record_array("data"),
)
# Statements contain records, not cells: a valid response has an empty grid, so it yields no row-level rejects.
_STATEMENT_GRID = f"if({STATEMENT_RECORDS} IS NOT NULL, CAST(array() AS {_GRID}), NULL)"

# The cell indices and header names below match the formats published by the exchanges.

LISTED_QUOTES = Feed(
    "TSE_ALL",
    _LISTED_GRID,
    {
        "stock_code": 0,
        "stock_name": 1,
        "volume": 2,
        "open_price": 5,
        "high_price": 6,
        "low_price": 7,
        "close_price": 8,
    },
    min_cells=9,
    request="request_date",
)
OTC_QUOTES = Feed(
    "TPEX_ALL",
    _OTC_GRID,
    {
        "stock_code": 0,
        "stock_name": 1,
        "close_price": 2,
        "open_price": 4,
        "high_price": 5,
        "low_price": 6,
        "volume": 7,
    },
    min_cells=8,
    request="request_date",
)
FLOWS = Feed(
    "INST_ALL",
    _FLOW_GRID,
    {"stock_code": 0, "foreign_buy": 4, "trust_buy": 10, "dealer_buy": 16, "total": 18},
    min_cells=19,
    request="request_date",
)
REVENUE = Feed(
    "REVENUE",
    _CSV_GRID,
    {
        "report_date": 0,
        "year_month": 1,
        "stock_code": 2,
        "stock_name": 3,
        "industry": 4,
        "revenue": 5,
        "revenue_last_month": 6,
        "revenue_mom": 8,
        "revenue_yoy": 9,
        "revenue_ytd": 10,
        "revenue_ytd_yoy": 12,
    },
    min_cells=14,
    is_csv=True,
)
# OTC reports use the same layout, but their month is validated and stored as yyyy-mm.
_REVENUE_NUMBERS = {
    name: index for name, index in REVENUE.cells.items() if name in NUMBER_FIELDS
}
OTC_REVENUE = replace(
    REVENUE,
    name="REVENUE_TPEX",
    cells={"iso_month": 1, "stock_code": 2, **_REVENUE_NUMBERS},
)
MARGINS = Feed(
    "MARGINS",
    _CSV_GRID,
    {
        "report_date": "出表日期",
        "fiscal_year": "年度",
        "fiscal_quarter": "季別",
        "stock_code": "公司代號",
        "stock_name": "公司名稱",
        "revenue_millions": "營業收入(百萬元)",
        "gross_margin": "毛利率(%)(營業毛利)/(營業收入)",
        "operating_margin": "營業利益率(%)(營業利益)/(營業收入)",
        "pretax_margin": "稅前純益率(%)(稅前純益)/(營業收入)",
        "aftertax_margin": "稅後純益率(%)(稅後純益)/(營業收入)",
    },
    is_csv=True,
)
EARNINGS = Feed(
    "EPS",
    _CSV_GRID,
    {
        "fiscal_year": "年度",
        "fiscal_quarter": "季別",
        "stock_code": "公司代號",
        "revenue_abs": "營業收入",
        "eps": "基本每股盈餘(元)",
    },
    is_csv=True,
)
STATEMENTS = Feed("STATEMENTS", _STATEMENT_GRID, {}, request="request_code")

QUOTE_FEEDS = (LISTED_QUOTES, OTC_QUOTES)
DAILY_FEEDS = (*QUOTE_FEEDS, FLOWS)
QUARTERLY_FEEDS = (MARGINS, EARNINGS)
REPORT_FEEDS = (REVENUE, *QUARTERLY_FEEDS)
# The feeds that land in the main payload table.
ALL_FEEDS = (*DAILY_FEEDS, *REPORT_FEEDS, STATEMENTS)
