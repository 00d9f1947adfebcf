"""Data quality reports. Parquet does not enforce key, length or check constraints, so violations are counted here."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.periods import day_in_month, month_number, quarter_number
from candlemill.functions.sql import exprs, literal, struct
from candlemill.operators.leaderboard import BOARD_SIZE
from candlemill.operators.trading_days import build_calendar
from candlemill.sources import tables
from candlemill.sources.tables import PRICES, STOCK_DAY, Table

# Maximum length of each string column, applied to every table that contains it.
MAX_LENGTHS = {
    "stock_code": 20,
    "sector_code": 20,
    "market": 20,
    "stock_name": 100,
    "sector_name": 100,
    "industry": 100,
}

BAR_RULES = {
    "missing_price": " OR ".join(f"{price} IS NULL" for price in PRICES),
    "non_positive_price": f"least({', '.join(PRICES)}) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": "greatest(open_price, close_price) > high_price OR least(open_price, close_price) < low_price",
    "no_volume": "(volume > 0) IS NOT TRUE",
}
FLOW_RULES = {
    "missing_flow": " OR ".join(f"{name} IS NULL" for name in tables.FLOW_VALUES),
    "total_not_sum": "total <> CAST(foreign_buy AS decimal(19,0)) + trust_buy + dealer_buy",
    "no_bar": "has_bar IS NULL",
    "exceeds_volume": "volume >= 0 AND total NOT BETWEEN -volume AND volume",
}


@dataclass(frozen=True)
class Constraints:
    """A table's constraints beyond its primary key: non-null columns, named checks and named unique keys."""

    table: Table
    required: tuple[str, ...] = ()
    forbidden: Mapping[str, str] = field(default_factory=dict)
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


DECLARED_CONSTRAINTS = (
    Constraints(tables.STOCKS, required=("stock_name",)),
    Constraints(tables.SECTORS, required=("sector_name",)),
    Constraints(tables.BARS),
    Constraints(tables.FLOWS),
    Constraints(tables.REVENUE),
    Constraints(tables.FETCH_LOG, required=("table_name",)),
    Constraints(tables.PAYLOADS),
    Constraints(
        tables.LEADERBOARD,
        forbidden={
            "bad_rank": f"board_rank NOT BETWEEN 1 AND {BOARD_SIZE}",
            "bad_category": "category NOT IN ('gainer', 'loser')",
        },
        unique={"duplicate_stock": ("trade_date", "category", "stock_code")},
    ),
)


@dataclass(frozen=True)
class LoadCadence:
    """A table's load schedule: a predicate for due job dates, its period columns and a period's job date expression."""

    is_due: str
    period: tuple[str, ...]
    job_date: str


_WEEKDAYS = LoadCadence("weekday(job_date) < 5", ("trade_date",), "trade_date")
_MID_MONTH = LoadCadence(
    "day(job_date) = 15 AND weekday(job_date) < 5",
    ("year_month",),
    day_in_month(f"{month_number('year_month')} + 1", 15),
)
_QUARTER_END = LoadCadence(
    "job_date = last_day(job_date) AND month(job_date) % 3 = 0",
    ("fiscal_year", "fiscal_quarter"),
    "if(fiscal_year BETWEEN 1 AND 9999, "
    f"last_day(make_date(fiscal_year, 3 * {quarter_number('fiscal_quarter')}, 1)), NULL)",
)
LOAD_SCHEDULE = {
    tables.BARS: _WEEKDAYS,
    tables.FLOWS: _WEEKDAYS,
    tables.REVENUE: _MID_MONTH,
    tables.OTC_REVENUE: _MID_MONTH,
    tables.QUARTERS: _QUARTER_END,
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count the rows checked and the violations for each of a table's rules in a single scan."""
    table = constraints.table
    length_conditions = (
        f"length({name}) > {max_length}"
        for name, max_length in MAX_LENGTHS.items()
        if name in table.columns
    )
    violation_conditions = {
        "null_required": " OR ".join(
            f"{name} IS NULL" for name in (*table.key, *constraints.required)
        ),
        "too_long": " OR ".join(length_conditions) or "false",
        **constraints.forbidden,
    }
    unique_keys = {"duplicate_key": table.key, **constraints.unique}
    count_exprs = {
        **{
            rule: f"count(*) - count(DISTINCT {struct(*key_cols)})"
            for rule, key_cols in unique_keys.items()
        },
        **{
            rule: f"count_if({condition})"
            for rule, condition in violation_conditions.items()
        },
    }
    map_entries = ", ".join(
        f"{literal(rule)}, {count_expr}" for rule, count_expr in count_exprs.items()
    )
    return df.agg(
        *exprs("count(*) AS checked_rows", f"map({map_entries}) AS counts")
    ).selectExpr(
        f"{literal(table.name)} AS table_name",
        "explode(counts) AS (rule_name, violations)",
        "checked_rows",
    )


def audit_constraints(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the violations of every declared constraint in the given tables."""
    audits = (
        count_constraint_violations(table_dfs[constraints.table], constraints)
        for constraints in DECLARED_CONSTRAINTS
        if constraints.table in table_dfs
    )
    return union_all(audits).selectExpr(
        "table_name", "rule_name", "checked_rows", "violations"
    )


def orphan_codes(table_dfs: Mapping[Table, DataFrame], stocks: DataFrame) -> DataFrame:
    """Return the stock codes in each table that are missing from ``stocks``, with their row counts.

    Aggregates first so the join sees each code once per table. Uses a left join because Spark would push an anti-join
    below the aggregation.
    """
    codes = union_all(
        df.selectExpr(f"{literal(table.name)} AS table_name", "stock_code")
        for table, df in table_dfs.items()
    )
    return (
        codes.groupBy("table_name", "stock_code")
        .count()
        .join(
            stocks.select("stock_code", F.expr("true AS is_known")),
            "stock_code",
            "left",
        )
        .filter("is_known IS NULL")
        .selectExpr("table_name", "stock_code", "count AS orphan_rows")
    )


def validate_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule in :data:`BAR_RULES`. Requires no shuffle."""
    return _find_rule_violations(bars, BAR_RULES)


def validate_flows(flows: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per institutional flow and violated rule in :data:`FLOW_RULES`."""
    volumes = bars.selectExpr(*STOCK_DAY, "volume", "true AS has_bar")
    return _find_rule_violations(
        flows.join(volumes, list(STOCK_DAY), "left"), FLOW_RULES
    )


def _find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    violation_exprs = ", ".join(
        f"if({condition}, {literal(rule)}, NULL)" for rule, condition in rules.items()
    )
    invalid_rows = df.filter(" OR ".join(rules.values()))
    return invalid_rows.selectExpr(
        *STOCK_DAY, f"explode(array({violation_exprs})) AS rule_name"
    ).filter("rule_name IS NOT NULL")


def load_coverage(
    table_dfs: Mapping[Table, DataFrame], start: date, end: date
) -> DataFrame:
    """Report the row count of each load due in :data:`LOAD_SCHEDULE` from ``start`` to ``end``, flagging gaps."""
    cadences = {table: LOAD_SCHEDULE[table] for table in table_dfs}
    actual_loads = union_all(
        table_dfs[table]
        .groupBy(*cadence.period)
        .count()
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{cadence.job_date} AS job_date",
            "count",
            "false AS is_due",
        )
        for table, cadence in cadences.items()
    )
    due_tables = ", ".join(
        f"if({cadence.is_due}, {literal(table.name)}, NULL)"
        for table, cadence in cadences.items()
    )
    expected_loads = (
        build_calendar(actual_loads.sparkSession, start, end, "job_date")
        .selectExpr(
            f"explode(array({due_tables})) AS table_name",
            "job_date",
            "0L AS count",
            "true AS is_due",
        )
        .filter("table_name IS NOT NULL")
    )
    return (
        expected_loads.unionByName(actual_loads)
        .groupBy("table_name", "job_date")
        .agg(*exprs("sum(count) AS loaded_rows", "bool_or(is_due) AS is_due"))
        .filter("is_due")
        .selectExpr(
            "table_name", "job_date", "loaded_rows", "loaded_rows = 0 AS is_missing"
        )
    )
