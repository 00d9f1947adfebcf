"""Monthly revenue and quarterly results: growth, completeness checks, reconciliation and point-in-time joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import rounded_ratio
from candlemill.functions.periods import (
    day_in_month,
    is_quarter_label,
    is_roc_month,
    month_number,
    quarter_number,
)
from candlemill.functions.sql import exprs, literals
from candlemill.operators.prices import get_latest_bars, filter_priced_bars
from candlemill.operators.ranking import number_rows
from candlemill.operators.stocks import get_classified_stocks
from candlemill.sources.tables import STOCK_DAY, STOCK_QUARTER

_BY_MONTH = "PARTITION BY stock_code ORDER BY month"


def get_latest_revenue(revenue: DataFrame) -> DataFrame:
    """Return each stock's latest valid ``year_month`` and its ``revenue_yoy``."""
    return (
        revenue.filter(is_roc_month("year_month"))
        .selectExpr("stock_code", "try_cast(year_month AS int) AS month", "revenue_yoy")
        .groupBy("stock_code")
        .agg(
            *exprs(
                "lpad(CAST(max(month) AS string), 5, '0') AS year_month",
                "max_by(revenue_yoy, month) AS revenue_yoy",
            ),
        )
    )


def get_latest_quarter(quarters: DataFrame) -> DataFrame:
    """Return each stock's latest quarter labelled ``Q1`` to ``Q4``, with its gross and operating margins."""
    return (
        quarters.filter(is_quarter_label("fiscal_quarter"))
        .selectExpr("*", "try_cast(right(fiscal_quarter, 1) AS int) AS quarter")
        .selectExpr("*", "fiscal_year * 4L + quarter AS period")
        .groupBy("stock_code")
        .agg(
            *exprs(
                "max(fiscal_year) AS fiscal_year",
                "'Q' || CAST(max_by(quarter, period) AS string) AS fiscal_quarter",
                "max_by(gross_margin, period) AS gross_margin",
                "max_by(operating_margin, period) AS operating_margin",
            )
        )
    )


def compute_revenue_growth(revenue: DataFrame) -> DataFrame:
    """Derive month-on-month growth, year-on-year growth and year-to-date totals from monthly revenue alone.

    Growth is measured against exactly one and twelve calendar months earlier, and is null unless the base is positive.
    """

    def growth_expr(base_col: str) -> str:
        return rounded_ratio(
            f"(revenue - {base_col}) * 100", f"if({base_col} > 0, {base_col}, NULL)", 26
        )

    ytd_window = "OVER (PARTITION BY stock_code, month DIV 12 ORDER BY month)"
    return (
        _deduplicate_by_month(_with_month(revenue, source_rank=0))
        .selectExpr(
            "*",
            f"{_lagged_revenue_expr(1)} AS month_ago",
            f"{_lagged_revenue_expr(12)} AS year_ago",
        )
        .selectExpr(
            "stock_code",
            f"{day_in_month('month')} AS month_start",
            "revenue",
            f"{growth_expr('month_ago')} AS revenue_mom",
            f"{growth_expr('year_ago')} AS revenue_yoy",
            f"CAST(sum(revenue) {ytd_window} AS decimal(26,2)) AS revenue_ytd",
            f"CAST(count(revenue) {ytd_window} AS int) AS ytd_months",
        )
    )


def industry_revenue_growth(
    listed: DataFrame, otc: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Compute year-on-year revenue growth per industry and month, for companies that reported in both periods.

    A company present in both tables is counted once, with the listed figure taking precedence.
    """
    reports = _with_month(listed, source_rank=0).unionByName(
        _with_month(otc, source_rank=1)
    )
    growth_expr = "CAST(revenue - revenue_year_ago AS double) / CAST(revenue_year_ago AS double) * 100"
    return (
        _deduplicate_by_month(reports.filter("revenue IS NOT NULL"))
        .selectExpr("*", f"{_lagged_revenue_expr(12)} AS year_ago")
        .filter("year_ago IS NOT NULL")
        .join(get_classified_stocks(stocks), "stock_code")
        .groupBy("industry", F.expr(f"{day_in_month('month')} AS month_start"))
        .agg(
            *exprs(
                "count(*) AS companies",
                "CAST(sum(revenue) AS decimal(38,2)) AS revenue",
                "CAST(sum(year_ago) AS decimal(38,2)) AS revenue_year_ago",
            )
        )
        .selectExpr("*", f"if(revenue_year_ago > 0, {growth_expr}, NULL) AS growth_pct")
    )


def revenue_restatements(revenue: DataFrame) -> DataFrame:
    """Find months whose stored revenue differs from ``revenue_last_month`` in the next month's report."""
    restated_revenue = f"max(revenue_last_month) OVER ({_BY_MONTH} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    change_pct = rounded_ratio("(restated_revenue - revenue) * 100", "abs(revenue)", 26)
    return (
        revenue.filter(is_roc_month("year_month"))
        .selectExpr("*", f"{month_number('year_month')} AS month")
        .selectExpr(
            "stock_code",
            "year_month",
            "revenue",
            f"{restated_revenue} AS restated_revenue",
        )
        .filter("restated_revenue IS NOT NULL AND NOT revenue <=> restated_revenue")
        .selectExpr("*", f"{change_pct} AS change_pct")
    )


def price_earnings(quarters: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the trailing P/E ratio at the latest close, for stocks with ``eps`` in each of their last four quarters.

    The ratio is null if the stock has no priced bar or its trailing EPS is not positive.
    """
    trailing_eps = (
        quarters.selectExpr(
            "*", f"fiscal_year * 4L + {quarter_number('fiscal_quarter')} AS period"
        )
        .selectExpr("*", "max(period) OVER (PARTITION BY stock_code) - period AS age")
        .filter("age < 4")
        .groupBy("stock_code")
        .agg(
            *exprs(
                "max(fiscal_year) AS fiscal_year",
                "min_by(fiscal_quarter, age) AS fiscal_quarter",
                "if(count(eps) = 4, round(sum(eps), 6), NULL) AS trailing_eps",
            )
        )
        .filter("trailing_eps IS NOT NULL")
    )
    closes = get_latest_bars(filter_priced_bars(bars)).selectExpr(
        "stock_code", "trade_date AS price_date", "close_price"
    )
    joined = trailing_eps.join(closes, "stock_code", "left")
    return joined.selectExpr(
        "*", "if(trailing_eps > 0, close_price / trailing_eps, NULL) AS price_earnings"
    )


def reconcile_quarters(quarters: DataFrame, revenue: DataFrame) -> DataFrame:
    """Reconcile quarterly revenue (in millions) against the sum of its monthly reports (in thousands).

    The tolerance for a ``match`` is one percent. A ``mismatch`` usually indicates a restatement or a unit error.
    """
    join_keys = ["stock_code", "fiscal_year", "quarter"]
    monthly_sums = (
        revenue.filter(f"revenue IS NOT NULL AND {is_roc_month('year_month')}")
        .selectExpr("stock_code", "revenue", f"{month_number('year_month')} AS month")
        .selectExpr(
            "*",
            "CAST(month DIV 12 AS int) AS fiscal_year",
            "CAST(month % 12 DIV 3 + 1 AS int) AS quarter",
        )
        .groupBy(*join_keys)
        .agg(
            *exprs(
                "CAST(count(*) AS int) AS months",
                "CAST(sum(revenue) AS decimal(38,2)) AS monthly_sum",
            )
        )
    )
    status_expr = """CASE WHEN months IS NULL OR months < 3 OR revenue IS NULL THEN 'incomplete'
                      WHEN abs(revenue * 1000 - monthly_sum) * 100 <= abs(monthly_sum) THEN 'match'
                      ELSE 'mismatch' END"""
    return (
        quarters.selectExpr("*", f"{quarter_number('fiscal_quarter')} AS quarter")
        .filter("quarter IS NOT NULL")
        .join(monthly_sums, join_keys, "left")
        .selectExpr(
            *STOCK_QUARTER,
            "revenue AS quarter_revenue",
            "coalesce(months, 0) AS month_count",
            "monthly_sum",
            f"{status_expr} AS verdict",
        )
    )


def missing_quarters(
    stocks: DataFrame,
    quarters: DataFrame,
    bars: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Find known stocks with missing quarterly results in the inclusive year range, ranked by descending volume."""
    expected = literals(
        f"{year}Q{quarter}"
        for year in range(first_year, last_year + 1)
        for quarter in (1, 2, 3, 4)
    )
    quarter_label = f"CAST(fiscal_year AS string) || 'Q' || CAST({quarter_number('fiscal_quarter')} AS string)"
    reported_quarters = (
        quarters.filter(f"fiscal_year BETWEEN {first_year} AND {last_year}")
        .groupBy("stock_code")
        .agg(F.expr(f"collect_set({quarter_label}) AS present"))
    )
    incomplete_stocks = (
        stocks.join(reported_quarters, "stock_code", "left")
        .selectExpr(
            "stock_code",
            f"array_except(array({expected}), coalesce(present, array())) AS missing",
        )
        .filter("size(missing) > 0")
        .join(
            bars.groupBy("stock_code").agg(F.expr("sum(volume) AS volume")),
            "stock_code",
            "left",
        )
        .selectExpr(
            "stock_code",
            "size(missing) AS missing_count",
            "array_join(missing, ',') AS missing_list",
            "coalesce(volume, 0) AS total_volume",
        )
    )
    return number_rows(
        incomplete_stocks, [F.desc("total_volume"), "stock_code"], "backfill_rank"
    ).drop("row_total")


def with_point_in_time_fundamentals(
    bars: DataFrame, revenue: DataFrame, quarters: DataFrame
) -> DataFrame:
    """As-of join each bar to the latest monthly and quarterly reports stored before its trade date.

    Reports are unioned with the bars, effective the day after they were stored, and a running maximum forward-fills
    the latest period. This needs one shuffle, and a late-arriving report never overrides one for a newer period.
    """
    effective_date = "date_add(CAST(created_at AS date), 1) AS trade_date"
    monthly = revenue.filter(
        f"created_at IS NOT NULL AND {is_roc_month('year_month')}"
    ).selectExpr(
        "stock_code", effective_date, "struct(year_month, revenue_yoy) AS monthly"
    )
    quarterly = quarters.filter(
        f"created_at IS NOT NULL AND {is_quarter_label('fiscal_quarter')}"
    ).selectExpr(
        "stock_code",
        effective_date,
        "struct(fiscal_year, fiscal_quarter, gross_margin) AS quarterly",
    )
    window = "OVER (PARTITION BY stock_code ORDER BY trade_date, is_bar NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    return (
        bars.selectExpr(*STOCK_DAY, "close_price", "true AS is_bar")
        .unionByName(monthly, allowMissingColumns=True)
        .unionByName(quarterly, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"max(monthly) {window} AS known_month",
            f"max(quarterly) {window} AS known_quarter",
        )
        .filter("is_bar")
        .selectExpr(*STOCK_DAY, "close_price", "known_month.*", "known_quarter.*")
    )


def _with_month(revenue: DataFrame, source_rank: int) -> DataFrame:
    """Return rows with a parseable ``month``, adding a ``precedence``: by source, then ``yyyy-mm`` over ROC format."""
    return revenue.selectExpr(
        "stock_code",
        f"{month_number('year_month')} AS month",
        "revenue",
        f"{2 * source_rank} + if(contains(year_month, '-'), 0, 1) AS precedence",
    ).filter("month IS NOT NULL")


def _deduplicate_by_month(reports: DataFrame) -> DataFrame:
    # Duplicates are rare, so shuffle by stock once for both this aggregation and the downstream windows.
    by_month = reports.repartition("stock_code").groupBy("stock_code", "month")
    return by_month.agg(F.expr("min_by(revenue, precedence) AS revenue"))


def _lagged_revenue_expr(months: int) -> str:
    return f"max(revenue) OVER ({_BY_MONTH} RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"
