"""The feed parsing rules in DuckDB SQL, for the ``*_SQL`` statements of the queries that read payloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from candlemill.queries.duckdb_parts import (
    BAR_VALUES,
    MARGINS,
    PRICES,
    RUN_TIME,
    latest_per_key_sql,
    round_half_even_sql,
    upsert_sql,
)


def _trim_sql(cell: str) -> str:
    return rf"regexp_replace({cell}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _trim_csv_sql(cell: str) -> str:
    unquoted = f"""if({cell} LIKE '"%"', replace({cell}[2:-2], '""', '"'), {cell})"""
    return f"""trim({_trim_sql(unquoted)}, '"')"""


def _parse_number_sql(
    raw_expr: str, sql_type: str, *, point: bool = True, commas: bool = True
) -> tuple[str, str]:
    cleaned_expr = f"replace({raw_expr}, ',', '')" if commas else raw_expr
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?" if point else "[+-]?[0-9]+"
    return (
        raw_expr,
        f"if(regexp_full_match({cleaned_expr}, '{pattern}'), try_cast({cleaned_expr} AS {sql_type}), NULL)",
    )


def _parse_rate_sql(raw_expr: str) -> tuple[str, str]:
    return _parse_number_sql(raw_expr, "DECIMAL(10,2)", commas=False)


def _validated_rows_sql(
    feeds: str,
    select_exprs: str,
    numeric_fields: Mapping[str, tuple[str, str]],
    early: str = "",
    late: str = "",
) -> str:
    """Build a query for the feeds' typed rows and each row's first reject reason. ``c`` holds the selected cells."""
    numeric_exprs = ", ".join(
        f"{parsed_expr} AS {name}" for name, (_, parsed_expr) in numeric_fields.items()
    )
    has_parse_error = " OR ".join(
        f"({name} IS NULL AND {raw_expr} NOT IN ('', '-'))"
        for name, (raw_expr, _) in numeric_fields.items()
    )
    return f"""
        SELECT * EXCLUDE (c, is_short),
               CASE WHEN is_short THEN 'short_row'
                    WHEN NOT regexp_full_match(coalesce(stock_code, ''), '[0-9]{{4}}') THEN 'bad_code'
                    {early} WHEN {has_parse_error} THEN 'bad_number' {late} END AS reason
        FROM (SELECT *, c[1] AS stock_code, {select_exprs}, {numeric_exprs} FROM feed_cells WHERE feed IN ({feeds}))"""


def _json_array_sql(path: str, condition: str = "true") -> str:
    rows = f"""from_json(doc -> '{path}', '[["VARCHAR"]]')"""
    return f"if({condition} AND json_type(doc, '{path}') = 'ARRAY', {rows}, NULL)"


def _places(headers: Sequence[str]) -> str:
    return (
        "["
        + ", ".join(f"list_position(grid[1], '{header}')" for header in headers)
        + "]"
    )


_QUARTER_HEADERS = ("公司代號", "年度", "季別")
_MARGIN_HEADERS = (
    *_QUARTER_HEADERS,
    "出表日期",
    "公司名稱",
    "營業收入(百萬元)",
    "毛利率(%)(營業毛利)/(營業收入)",
    "營業利益率(%)(營業利益)/(營業收入)",
    "稅前純益率(%)(稅前純益)/(營業收入)",
    "稅後純益率(%)(稅後純益)/(營業收入)",
)
_EARNINGS_HEADERS = (*_QUARTER_HEADERS, "營業收入", "基本每股盈餘(元)")
_IS_OK = "(doc ->> 'stat') = 'OK'"
_QUARTER = "try_cast(c[2] AS SMALLINT)::INT + 1911 AS fiscal_year, 'Q' || c[3] AS fiscal_quarter"
_BAD_PERIOD = "WHEN NOT regexp_full_match(c[2], '[0-9]{1,3}') OR c[3] NOT IN ('1', '2', '3', '4') THEN 'bad_period'"


def _report_date_sql(raw_expr: str) -> str:
    gregorian_date = f"({raw_expr}::INT + 19110000)::VARCHAR"
    return f"if(regexp_full_match({raw_expr}, '[0-9]{{7}}'), try_strptime({gregorian_date}, '%Y%m%d')::DATE, NULL) AS report_date"


_QUOTES = _validated_rows_sql(
    "'TSE_ALL', 'TPEX_ALL'",
    "c[2] AS stock_name, if(feed = 'TSE_ALL', 'TSE', 'TPEx') AS market, request_date AS trade_date",
    {
        **{
            name: _parse_number_sql(f"c[{index}]", "DECIMAL(10,2)")
            for index, name in enumerate(PRICES, 3)
        },
        "volume": _parse_number_sql("c[7]", "BIGINT", point=False),
    },
    late="WHEN coalesce(close_price, 0) = 0 OR coalesce(volume, 0) <= 0 THEN 'no_trade'",
)
_FLOWS = _validated_rows_sql(
    "'INST_ALL'",
    "request_date AS trade_date",
    {
        name: _parse_number_sql(f"c[{index}]", "BIGINT", point=False)
        for index, name in enumerate(
            ("foreign_buy", "trust_buy", "dealer_buy", "total"), 2
        )
    },
)
_REVENUE = _validated_rows_sql(
    "'REVENUE'",
    f"{_report_date_sql('c[2]')}, c[3] AS year_month, c[4] AS stock_name, c[5] AS industry",
    {
        "revenue": _parse_number_sql("c[6]", "DECIMAL(20,2)", point=False),
        "revenue_last_month": _parse_number_sql("c[7]", "DECIMAL(20,2)", point=False),
        "revenue_mom": _parse_rate_sql("c[8]"),
        "revenue_yoy": _parse_rate_sql("c[9]"),
        "revenue_ytd": _parse_number_sql("c[10]", "DECIMAL(20,2)", point=False),
        "revenue_ytd_yoy": _parse_rate_sql("c[11]"),
    },
)
_MARGINS = _validated_rows_sql(
    "'MARGINS'",
    f"{_QUARTER}, {_report_date_sql('c[4]')}, c[5] AS stock_name",
    {
        "revenue": _parse_number_sql("c[6]", "DECIMAL(20,2)"),
        **{
            name: _parse_rate_sql(f"c[{index}]")
            for index, name in enumerate(MARGINS.split(", "), 7)
        },
    },
    early=_BAD_PERIOD,
)
_EARNINGS = _validated_rows_sql(
    "'EPS'",
    _QUARTER,
    {
        "revenue_abs": _parse_number_sql("c[4]", "DECIMAL(20,2)"),
        "eps": _parse_rate_sql("c[5]"),
    },
    early=_BAD_PERIOD,
)
_LINE_ITEMS = {
    "revenue": "Revenue",
    "gross_profit": "GrossProfit",
    "operating_income": "OperatingIncome",
    "pretax_income": "PreTaxIncome",
    "aftertax_income": "IncomeAfterTaxes",
    "eps": "EPS",
}
_PIVOT = ", ".join(
    f"last(value ORDER BY row_no) FILTER (item = '{item}') AS {name}"
    for name, item in _LINE_ITEMS.items()
)
_STATEMENT_MARGINS = ", ".join(
    f"{round_half_even_sql(f'nullif(s.{item}, 0) * 100 / nullif(s.revenue, 0)', 10)} AS {margin}"
    for margin, item in zip(MARGINS.split(", "), list(_LINE_ITEMS)[1:5], strict=True)
)

# Common table expressions that parse every feed's payloads. DuckDB evaluates only those that a query uses.
FEEDS = rf"""
    payloads AS (SELECT DISTINCT * FROM feed_payloads
                 WHERE feed IN ('TSE_ALL', 'TPEX_ALL', 'INST_ALL', 'REVENUE', 'MARGINS', 'EPS', 'STATEMENTS')),
    answers AS (
        SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM payloads
        WHERE http_status = 200 AND (request_date IS NOT NULL OR feed NOT LIKE '%ALL')),
    grids AS (
        SELECT * EXCLUDE (body, doc),
               CASE feed WHEN 'TSE_ALL' THEN {_json_array_sql("$.tables[8].data", _IS_OK)}
                         WHEN 'TPEX_ALL' THEN {_json_array_sql("$.aaData")}
                         WHEN 'INST_ALL' THEN {_json_array_sql("$.data", _IS_OK)}
                         ELSE [[{_trim_csv_sql("cell")}
                                FOR cell IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)]
                               FOR line IN regexp_extract_all(ltrim(body, chr(65279)), '(?:[^"\r\n]|"[^"]*")+')]
               END AS grid
        FROM answers WHERE feed <> 'STATEMENTS'),
    sheets AS (
        SELECT * EXCLUDE (grid), if(feed LIKE '%ALL', grid, grid[2:]) AS lines
        FROM (SELECT *, CASE feed WHEN 'TSE_ALL' THEN [1, 2, 6, 7, 8, 9, 3]
                                  WHEN 'TPEX_ALL' THEN [1, 2, 5, 6, 7, 3, 8]
                                  WHEN 'INST_ALL' THEN [1, 5, 11, 17, 19]
                                  WHEN 'REVENUE' THEN [3, 1, 2, 4, 5, 6, 7, 9, 10, 11, 13, 14]
                                  WHEN 'MARGINS' THEN {_places(_MARGIN_HEADERS)}
                                  ELSE {_places(_EARNINGS_HEADERS)} END AS places
              FROM grids)
        WHERE grid IS NOT NULL AND list_count(places) = len(places) AND (feed <> 'REVENUE' OR len(grid[1]) >= 14)),
    feed_cells AS (
        SELECT payload_id, row_no::INT AS row_no, feed, request_date, fetched_at,
               coalesce(len(cells), 0) < list_max(places) AS is_short,
               [if(feed LIKE '%ALL', {_trim_sql("cells[place]")}, cells[place]) FOR place IN places] AS c
        FROM (SELECT * EXCLUDE (lines), unnest(lines) AS cells, unnest(range(1, len(lines) + 1)) AS row_no
              FROM sheets)),
    checked_quotes AS ({_QUOTES}),
    checked_flows AS ({_FLOWS}),
    checked_revenue AS ({_REVENUE}),
    checked_margins AS ({_MARGINS}),
    checked_earnings AS ({_EARNINGS}),
    quote_rows AS (SELECT * FROM checked_quotes WHERE reason IS NULL),
    flow_rows AS (
        SELECT * REPLACE (coalesce(foreign_buy, 0) AS foreign_buy, coalesce(trust_buy, 0) AS trust_buy,
                          coalesce(dealer_buy, 0) AS dealer_buy, coalesce(total, 0) AS total)
        FROM checked_flows WHERE reason IS NULL),
    revenue_rows AS (SELECT * FROM checked_revenue WHERE reason IS NULL),
    margin_rows AS (SELECT * FROM checked_margins WHERE reason IS NULL),
    earnings_rows AS (SELECT * FROM checked_earnings WHERE reason IS NULL),
    last_quotes AS ({latest_per_key_sql("quote_rows", "stock_code, trade_date")}),
    last_flows AS ({latest_per_key_sql("flow_rows", "stock_code, trade_date")}),
    last_revenue AS ({latest_per_key_sql("revenue_rows", "stock_code, year_month")}),
    last_margins AS ({latest_per_key_sql("margin_rows", "stock_code, fiscal_year, fiscal_quarter")}),
    last_earnings AS ({latest_per_key_sql("earnings_rows", "stock_code, fiscal_year, fiscal_quarter")}),
    statement_answers AS (
        SELECT payload_id, fetched_at, request_code AS stock_code,
               from_json(doc -> 'data', '[{{"date": "VARCHAR", "type": "VARCHAR", "value": "DOUBLE"}}]') AS records
        FROM answers
        WHERE feed = 'STATEMENTS' AND request_code IS NOT NULL
          AND (doc -> 'status')::VARCHAR = '200' AND json_type(doc, '$.data') = 'ARRAY'),
    statement_records AS (
        SELECT fetched_at, payload_id, row_no::INT AS row_no, stock_code,
               try_cast(regexp_extract(record.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS DATE) AS statement_date,
               record.type AS item, record.value AS value
        FROM (SELECT * EXCLUDE (records), unnest(records) AS record, unnest(range(1, len(records) + 1)) AS row_no
              FROM statement_answers)
        WHERE statement_date IS NOT NULL),
    statements AS (
        SELECT payload_id, fetched_at, stock_code, statement_date, min(row_no) AS row_no,
               year(statement_date)::INT AS fiscal_year, 'Q' || quarter(statement_date) AS fiscal_quarter, {_PIVOT}
        FROM statement_records GROUP BY payload_id, fetched_at, stock_code, statement_date),
    statement_quarters AS (
        SELECT stock_code, fiscal_year, fiscal_quarter, {round_half_even_sql("s.revenue", 20)} AS revenue,
               {_STATEMENT_MARGINS}, eps
        FROM ({latest_per_key_sql("statements", "stock_code, fiscal_year, fiscal_quarter")}) s),
    known_statement_quarters AS (
        SELECT * FROM statement_quarters SEMI JOIN stock_basic USING (stock_code)
        WHERE fiscal_year BETWEEN 2023 AND 2025)"""


def upsert_bars_sql(quotes: str = "last_quotes") -> str:
    """Build a query for the daily bars after the quotes are upserted."""
    on_insert = {"sector_code": "left(new.stock_code, 2)", "created_at": RUN_TIME}
    return upsert_sql(
        "daily_kline", quotes, "stock_code, trade_date", BAR_VALUES, on_insert
    )


def upsert_flows_sql(flows: str = "last_flows") -> str:
    """Build a query for the institutional flows after the parsed flows are upserted."""
    update_columns = "foreign_buy, trust_buy, dealer_buy, total"
    return upsert_sql(
        "institutional_investors",
        flows,
        "stock_code, trade_date",
        update_columns,
        {"created_at": RUN_TIME},
    )
