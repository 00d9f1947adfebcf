"""Warehouse table definitions: schemas, primary keys and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.periods import is_roc_month, month_number
from candlemill.functions.sql import is_in

Period = date | int


@dataclass(frozen=True)
class Partitioning:
    """A time-based partition spec, which lets a load rewrite only the affected partitions."""

    column: str
    expression: str
    from_text: Callable[[str], Period]

    def among(self, periods: Iterable[Period]) -> str:
        """Build a SQL predicate that matches rows in the given partitions."""
        return is_in(self.expression, periods)

    def periods_of(self, df: DataFrame) -> list[Period]:
        """Collect the sorted distinct partition values. Their number is bounded by the calendar, not the row count."""
        return sorted(
            row[0] for row in df.selectExpr(self.expression).distinct().collect()
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with SQL types, primary key and optional partitioning."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partitioning: Partitioning | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def path_in(self, folder: str) -> str:
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema, filling missing columns with nulls."""
        present = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({col if col in present else 'NULL'} AS {dtype}) AS {col}"
                for col, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0)).limit(0)


PRICE = PERCENT = "decimal(10,2)"
AMOUNT = "decimal(20,2)"
CHANGE = "decimal(18,2)"
TIME = "timestamp_ntz"

PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume")
FLOW_VALUES = ("foreign_buy", "trust_buy", "dealer_buy", "total")
MARGINS = ("gross_margin", "operating_margin", "pretax_margin", "aftertax_margin")
REVENUE_VALUES = (
    "revenue",
    "revenue_last_month",
    "revenue_yoy",
    "revenue_mom",
    "revenue_ytd",
    "revenue_ytd_yoy",
)
STOCK_DAY = ("stock_code", "trade_date")
STOCK_QUARTER = ("stock_code", "fiscal_year", "fiscal_quarter")

# Lineage columns identifying a daily row's source payload, in feed order. Null for rows that predate any load.
SOURCE = ("source_fetched_at", "source_payload_id")

BY_DAY = Partitioning("trade_date", "trade_date", date.fromisoformat)
BY_MONTH = Partitioning("trade_month", "trunc(trade_date, 'month')", date.fromisoformat)
BY_YEAR = Partitioning("trade_year", "year(trade_date)", int)
BY_FISCAL_YEAR = Partitioning("fiscal_year", "fiscal_year", int)
# Month labels are stored as reported, so all invalid labels go to partition 0.
BY_REPORT_MONTH = Partitioning(
    "report_month",
    f"if({is_roc_month('year_month')}, try_cast(year_month AS int), 0)",
    int,
)
BY_MONTH_NUMBER = Partitioning(
    "month_no", f"coalesce({month_number('year_month')}, 0)", int
)

_STOCK_DAY = {"stock_code": "string", "trade_date": "date"}
_BAR_VALUES = {**dict.fromkeys(PRICES, PRICE), "volume": "bigint"}
_SOURCE = {"source_fetched_at": TIME, "source_payload_id": "bigint"}
_FEED_ROW = {"payload_id": "bigint", "row_no": "int"}
_ARRIVAL = {"minute_of_day": "int", "batch_no": "bigint"}
_REVENUE_VALUES = {
    "revenue": AMOUNT,
    "revenue_last_month": AMOUNT,
    "revenue_yoy": PERCENT,
    "revenue_mom": PERCENT,
    "revenue_ytd": AMOUNT,
    "revenue_ytd_yoy": PERCENT,
}

# Landing tables, written by the downloaders.

PAYLOADS = Table(
    "feed_payloads",
    {
        "payload_id": "bigint",
        "feed": "string",
        "request_date": "date",
        "request_code": "string",
        "fetched_at": TIME,
        "http_status": "int",
        "body": "string",
    },
    key=("payload_id",),
)
OTC_PAYLOADS = Table("otc_revenue_payloads", PAYLOADS.columns, PAYLOADS.key)
INDEX_QUOTES = Table(
    "index_quotes",
    {
        "quote_id": "bigint",
        "ticker": "string",
        "bar_time": "string",
        **dict.fromkeys(BAR_VALUES, "double"),
    },
    key=("quote_id",),
)
TRADES = Table(
    "stock_trades",
    {
        "trade_id": "bigint",
        "stock_code": "string",
        "traded_at": TIME,
        "price": PRICE,
        "quantity": "int",
        "side": "string",
        "created_at": TIME,
    },
    key=("trade_id",),
)

# Dimensions.

STOCKS = Table(
    "stock_basic",
    {
        "stock_code": "string",
        "stock_name": "string",
        "market": "string",
        "industry": "string",
        "list_date": "date",
        "created_at": TIME,
    },
    key=("stock_code",),
)
SECTORS = Table(
    "sectors",
    {
        "sector_code": "string",
        "sector_name": "string",
        "parent_code": "string",
        "sector_level": "int",
    },
    key=("sector_code",),
)
INDUSTRIES = Table(
    "industry", {"code": "string", "name": "string", "updated_at": TIME}, key=("code",)
)

# Facts.

BARS = Table(
    "daily_kline",
    {
        **_STOCK_DAY,
        **_BAR_VALUES,
        "sector_code": "string",
        "created_at": TIME,
        **_SOURCE,
    },
    key=STOCK_DAY,
    partitioning=BY_DAY,
)
FLOWS = Table(
    "institutional_investors",
    {
        **_STOCK_DAY,
        **dict.fromkeys(FLOW_VALUES, "bigint"),
        "created_at": TIME,
        **_SOURCE,
    },
    key=STOCK_DAY,
    partitioning=BY_DAY,
)
REVENUE = Table(
    "monthly_revenue",
    {
        "stock_code": "string",
        "year_month": "string",
        "stock_name": "string",
        "industry": "string",
        **_REVENUE_VALUES,
        "created_at": TIME,
    },
    key=("stock_code", "year_month"),
    partitioning=BY_REPORT_MONTH,
)
OTC_REVENUE = Table(
    "monthly_revenue_tpex",
    {
        "stock_code": "string",
        "year_month": "string",
        "revenue": AMOUNT,
        "created_at": TIME,
    },
    key=("stock_code", "year_month"),
    partitioning=BY_MONTH_NUMBER,
)
QUARTERS = Table(
    "quarterly_profit",
    {
        "stock_code": "string",
        "fiscal_year": "int",
        "fiscal_quarter": "string",
        "stock_name": "string",
        "revenue": AMOUNT,
        **dict.fromkeys(MARGINS, PERCENT),
        "created_at": TIME,
    },
    key=STOCK_QUARTER,
    partitioning=BY_FISCAL_YEAR,
)
EARNINGS_PER_SHARE = Table(
    "earnings_per_share",
    {
        "stock_code": "string",
        "fiscal_year": "int",
        "fiscal_quarter": "string",
        "eps": PRICE,
        "source": "string",
        "payload_id": "bigint",
    },
    key=STOCK_QUARTER,
)
INDEX_BARS = Table(
    "us_index_kline",
    {"symbol": "string", "trade_date": "date", **_BAR_VALUES},
    key=("symbol", "trade_date"),
)

# Derived tables.

INDUSTRY_HISTORY = Table(
    "stock_industry_history",
    {
        "stock_code": "string",
        "valid_from": "date",
        "valid_to": "date",
        "industry": "string",
        "reports": "bigint",
    },
    key=("stock_code", "valid_from"),
)
UNMAPPED_INDUSTRIES = Table(
    "unmapped_industries", {"industry": "string", "stocks": "bigint"}, key=("industry",)
)
SECTOR_BARS = Table(
    "sector_kline",
    {
        "sector_code": "string",
        "trade_date": "date",
        **_BAR_VALUES,
        "change_pct": CHANGE,
        "amount": AMOUNT,
        "trades": "bigint",
    },
    key=("sector_code", "trade_date"),
    partitioning=BY_YEAR,
)
LEADERBOARD = Table(
    "daily_leaderboard",
    {
        "trade_date": "date",
        "category": "string",
        "board_rank": "int",
        "stock_code": "string",
        "stock_name": "string",
        "change_percent": CHANGE,
        "change_amount": PRICE,
        "close_price": PRICE,
        "volume": "bigint",
    },
    key=("trade_date", "category", "board_rank"),
    partitioning=BY_MONTH,
)
PRIOR_CLOSES = Table(
    "prior_closes",
    {**_STOCK_DAY, "close_price": PRICE, "volume": "bigint", "before_date": "date"},
    key=("stock_code", "before_date"),
    partitioning=Partitioning("before_date", "before_date", date.fromisoformat),
)

# Load audit tables.

FETCH_LOG = Table(
    "fetch_history",
    {
        "log_id": "bigint",
        "table_name": "string",
        "stock_code": "string",
        "start_date": "date",
        "end_date": "date",
        "status": "string",
        "records_fetched": "bigint",
        "error_message": "string",
        "created_at": TIME,
        "updated_at": TIME,
    },
    key=("log_id",),
)
QUARANTINE = Table(
    "feed_quarantine",
    {**_FEED_ROW, "feed": "string", "reason": "string", "detail": "string"},
    key=(*_FEED_ROW, "feed"),
)
QUOTE_ROWS = Table(
    "quote_rows",
    {**_FEED_ROW, "market": "string", **_STOCK_DAY, **_BAR_VALUES},
    key=tuple(_FEED_ROW),
)
REVENUE_ROWS = Table(
    "revenue_rows",
    {
        **_FEED_ROW,
        "stock_code": "string",
        "year_month": "string",
        "report_date": "date",
        "stock_name": "string",
        "industry": "string",
        **_REVENUE_VALUES,
    },
    key=tuple(_FEED_ROW),
)

# Tables maintained by the streaming jobs.

QUOTES_WITH_FLOWS = Table(
    "quotes_with_flows",
    {
        **_STOCK_DAY,
        "quote": f"struct<fetched_at: {TIME}, payload_id: bigint, row_no: int, close_price: {PRICE}, volume: bigint>",
        "flow": f"struct<fetched_at: {TIME}, payload_id: bigint, row_no: int, foreign_buy: bigint, total: bigint>",
    },
    key=STOCK_DAY,
    partitioning=BY_DAY,
)
PAYLOAD_OUTCOMES = Table(
    "payload_outcomes",
    {
        "payload_id": "bigint",
        "feed": "string",
        "fetch_date": "date",
        "outcome": "string",
        **_ARRIVAL,
    },
    key=("minute_of_day", "payload_id"),
    partitioning=Partitioning("fetch_date", "fetch_date", date.fromisoformat),
)
FEED_HEALTH = Table(
    "feed_health",
    {
        "feed": "string",
        "fetch_date": "date",
        **dict.fromkeys(
            ("payloads", "no_answer", "http_errors", "bad_bodies", "usable"), "bigint"
        ),
        "needs_alert": "boolean",
    },
    key=("feed", "fetch_date"),
)
MINUTE_BAR_PARTS = Table(
    "minute_bar_parts",
    {
        **_STOCK_DAY,
        "window_start": TIME,
        **_BAR_VALUES,
        "trades": "bigint",
        "opened_at": TIME,
        "open_trade_id": "bigint",
        "closed_at": TIME,
        "close_trade_id": "bigint",
    },
    key=("stock_code", "window_start", "open_trade_id"),
    partitioning=BY_DAY,
)
DISTINCT_TRADES = Table(
    "distinct_trades",
    {
        **_STOCK_DAY,
        "traded_at": TIME,
        "price": PRICE,
        "quantity": "int",
        "is_buy": "boolean",
        **_ARRIVAL,
    },
    key=("minute_of_day", "stock_code", "traded_at", "price", "quantity", "is_buy"),
    partitioning=BY_DAY,
)
POSITIONS = Table(
    "net_positions",
    {
        "stock_code": "string",
        "trades": "bigint",
        "net_quantity": "bigint",
        "net_cash": "decimal(38,2)",
        "last_traded_at": TIME,
    },
    key=("stock_code",),
)
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "trade_id": "bigint",
        "stock_code": "string",
        "traded_at": TIME,
        "price": PRICE,
        "previous_close": PRICE,
        "move_pct": CHANGE,
    },
    key=("trade_id",),
)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
