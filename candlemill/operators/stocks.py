"""Stock list operations: lookups, new stock detection and industry classification."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.functions.periods import day_in_month, is_roc_month, month_number
from candlemill.functions.sql import exprs, literal
from candlemill.operators.merge import first_per_key, last_per_key, unseen_rows
from candlemill.operators.ranking import number_rows
from candlemill.sources.payloads import FEED_ORDER


def with_list_position(stocks: DataFrame) -> DataFrame:
    """Return stock codes and names with a 1-based ``list_position``, assigned in code order."""
    numbered = number_rows(
        stocks.select("stock_code", "stock_name"), ["stock_code"], "list_position"
    )
    return numbered.selectExpr("list_position", "stock_code", "stock_name")


def get_stock_universe(stocks: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the stock codes to process, optionally only the first ``limit`` in code order for a trial run."""
    selected = (
        with_list_position(stocks).filter(f"list_position <= {limit}")
        if limit
        else stocks
    )
    return selected.select("stock_code")


def look_up_stocks(stocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the name and creation time of requested stocks that exist. Requests are deduplicated before the join."""
    requested_codes = requests.select("stock_code").distinct()
    return stocks.join(requested_codes, "stock_code", "left_semi").selectExpr(
        "stock_code", "stock_name", "created_at"
    )


def get_classified_stocks(stocks: DataFrame) -> DataFrame:
    """Return the code and industry of stocks whose industry is neither null nor empty."""
    return stocks.filter("industry <> ''").selectExpr("stock_code", "industry")


def count_stocks_by_industry(stocks: DataFrame) -> DataFrame:
    """Return each industry in use with its stock count as ``stocks``."""
    return (
        get_classified_stocks(stocks)
        .groupBy("industry")
        .count()
        .withColumnRenamed("count", "stocks")
    )


def with_industry(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add each stock's ``industry`` to ``df``, defaulting to ``unknown``."""
    return df.join(get_classified_stocks(stocks), "stock_code", "left").fillna(
        {"industry": "unknown"}
    )


def find_new_stocks(
    stocks: DataFrame, quotes: DataFrame, run_time: datetime
) -> DataFrame:
    """Build stock list rows for quoted codes missing from ``stocks``, taking each name from the first quote."""
    first_quotes = first_per_key(quotes, ["stock_code"], FEED_ORDER)
    return unseen_rows(stocks, first_quotes, ["stock_code"]).selectExpr(
        "stock_code",
        "coalesce(stock_name, '') AS stock_name",
        "market",
        "CAST(NULL AS string) AS industry",
        f"{literal(run_time.date())} AS list_date",
        f"{literal(run_time)} AS created_at",
    )


def sync_industries(stocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Update each stock's industry to the latest non-empty value in its revenue reports, if any."""
    latest = last_per_key(reports.filter("industry <> ''"), ["stock_code"], FEED_ORDER)
    columns = (
        "coalesce(reported, industry) AS industry" if name == "industry" else name
        for name in stocks.columns
    )
    reported_industries = latest.selectExpr("stock_code", "industry AS reported")
    return stocks.join(reported_industries, "stock_code", "left").selectExpr(*columns)


def compare_industries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each stock's industry in two snapshots of the stock list, with a ``changed`` flag."""
    joined = before.selectExpr("stock_code", "industry AS old_industry").join(
        after, "stock_code"
    )
    return joined.selectExpr(
        "stock_code",
        "old_industry",
        "industry",
        "NOT old_industry <=> industry AS changed",
    )


def relabel_industries(
    stocks: DataFrame, label_mapping: Mapping[str, str]
) -> DataFrame:
    """Replace industry labels using an old-to-new mapping."""
    return (
        stocks.replace(dict(label_mapping), subset=["industry"])
        if label_mapping
        else stocks
    )


def compute_industry_history(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stock's industry from its monthly reports.

    Consecutive reports with the same industry form one version, valid until the next version starts. Each month uses
    the latest ingested report, falling back to the stored one. Reports without an industry or a valid ROC month are
    ignored, and missing months do not close a version. With one report per stock and month, window partitions stay
    small.
    """
    valid_reports = (
        reports.select("stock_code", "year_month", "industry", *FEED_ORDER)
        .unionByName(
            stored.select("stock_code", "year_month", "industry"),
            allowMissingColumns=True,
        )
        .filter(f"industry <> '' AND {is_roc_month('year_month')}")
    )
    stock_window = "OVER (PARTITION BY stock_code ORDER BY year_month)"
    return (
        last_per_key(valid_reports, ["stock_code", "year_month"], FEED_ORDER)
        .selectExpr("*", f"NOT industry <=> lag(industry) {stock_window} AS is_change")
        .selectExpr("*", f"count_if(is_change) {stock_window} AS version")
        .groupBy("stock_code", "version", "industry")
        .agg(
            *exprs(
                f"min({day_in_month(month_number('year_month'))}) AS valid_from",
                "count(*) AS reports",
            )
        )
        .selectExpr(
            "stock_code",
            "valid_from",
            "lead(valid_from) OVER (PARTITION BY stock_code ORDER BY version) AS valid_to",
            "industry",
            "reports",
        )
    )
