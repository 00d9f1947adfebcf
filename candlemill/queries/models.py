"""Similarity searches and machine learning models. Each model logs its evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import (
    anomalies,
    direction,
    factors,
    industry,
    revenue,
    styles,
    volume,
)
from candlemill.operators import comovement, peers
from candlemill.operators.series import build_return_series
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import read, read_table
from candlemill.sources.tables import BARS, FLOWS, REVENUE, SECTORS, STOCKS


def comovement_clusters(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Find connected components of same-industry stocks linked by highly correlated daily returns."""
    bars, stocks = read(spark, data_dir, BARS, STOCKS)
    return comovement.find_comovement_clusters(
        build_return_series(bars), stocks, threshold
    )


COMOVEMENT_CLUSTERS_SQL = f"""
    WITH RECURSIVE days AS (SELECT DISTINCT trade_date FROM daily_kline ORDER BY trade_date DESC LIMIT 50),
    returns AS (SELECT stock_code, trade_date, capped FROM {parts.daily_returns_sql()} SEMI JOIN days USING (trade_date)),
    slots AS (
        SELECT stock_code, industry, unnest((SELECT list(trade_date) FROM days)) AS trade_date FROM stock_basic
        WHERE industry <> '' AND stock_code IN (SELECT stock_code FROM returns GROUP BY ALL HAVING count(*) >= 30)),
    members AS (
        SELECT stock_code, industry, [value - list_avg(series) FOR value IN series] AS centred
        FROM (SELECT stock_code, industry, list(coalesce(capped, 0) ORDER BY trade_date) AS series
              FROM slots LEFT JOIN returns USING (stock_code, trade_date) GROUP BY ALL)
        WHERE list_min(series) < list_max(series)),
    edges AS MATERIALIZED (
        SELECT a.stock_code, b.stock_code AS other FROM members a JOIN members b USING (industry)
        WHERE a.stock_code <> b.stock_code AND list_cosine_similarity(a.centred, b.centred) >= 0.9),
    reach(stock_code, reached) AS (
        SELECT stock_code, stock_code FROM members
        UNION
        SELECT reach.stock_code, other FROM reach JOIN edges ON edges.stock_code = reached)
    SELECT stock_code, min(reached) AS cluster_code, count(*) AS cluster_size,
           (SELECT count(*) FROM edges WHERE edges.stock_code = reach.stock_code) AS links
    FROM reach GROUP BY stock_code"""


def similar_stocks(spark: SparkSession, data_dir: str, *, size: int = 5) -> DataFrame:
    """Find each stock's nearest neighbours by recent daily returns, across all industries."""
    return peers.find_nearest_peers(
        build_return_series(read_table(spark, data_dir, BARS)), size
    )


def next_day_direction(
    spark: SparkSession, data_dir: str, *, test_start: date = date(2026, 2, 1)
) -> DataFrame:
    """Predict the probability of a higher next close for each bar from ``test_start`` on, training on earlier bars."""
    return direction.forecast_direction(
        *read(spark, data_dir, BARS, FLOWS), test_start
    ).predictions


def volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each stock's volume as a function of lagged volume and the magnitude of the price change."""
    return volume.fit_volume_models(read_table(spark, data_dir, BARS))


def revenue_forecast(
    spark: SparkSession, data_dir: str, *, first_test_month: str = "11409"
) -> DataFrame:
    """Forecast each listed company's revenue one month ahead, training on months before ``first_test_month``."""
    return revenue.forecast_revenue(
        read_table(spark, data_dir, REVENUE), first_test_month
    ).predictions


def stock_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into five styles by price level, liquidity and daily volatility."""
    return styles.cluster_styles(read_table(spark, data_dir, BARS)).stocks


def industry_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors from daily industry returns."""
    return factors.compute_industry_factors(*read(spark, data_dir, BARS, STOCKS))


def missing_industry_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's industry from its price movements, to impute missing labels and flag suspect ones."""
    return industry.predict_industries(
        *read(spark, data_dir, BARS, STOCKS, SECTORS)
    ).guesses


def unusual_bar_detection(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Score each bar against its stock's baseline and classify it as a feed error, unusual trading or normal."""
    return anomalies.score_bars(*read(spark, data_dir, BARS, FLOWS, STOCKS), threshold)
