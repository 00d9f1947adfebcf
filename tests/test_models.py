"""Model tests for held-out accuracy, parity with NumPy and absence of look-ahead bias."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.models import (
    anomalies,
    direction,
    factors,
    industry,
    revenue,
    styles,
    volume,
)
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import read, read_table
from candlemill.sources.tables import BARS, FLOWS, REVENUE, SECTORS, STOCKS
from tests.comparison import assert_same_rows, run_duckdb
from tests.support import (
    make_bar,
    make_bars_df,
    make_df,
    make_bar_history,
    stock,
    make_stocks_df,
    values,
)

TEST_START = date(2026, 2, 1)


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_direction_forecast_is_on_par_with_foreign_flow_baseline(spark, sample_dir):
    forecast = direction.forecast_direction(
        *read(spark, sample_dir, BARS, FLOWS), TEST_START
    )
    sql = f"""SELECT stock_code, trade_date, next_close > close_price AS went_up, foreign_buy / volume AS share
              FROM (SELECT *, lead(close_price) OVER {parts.BY_STOCK} AS next_close,
                           lead(trade_date) OVER {parts.BY_STOCK} AS next_date
                    FROM daily_kline WHERE close_price > 0)
              JOIN institutional_investors USING (stock_code, trade_date)
              WHERE volume > 0 AND went_up IS NOT NULL AND share IS NOT NULL"""
    split_filters = (f"next_date < '{TEST_START}'", f"trade_date >= '{TEST_START}'")
    training, held_out = (
        run_duckdb(f"{sql} AND {predicate}", sample_dir).to_pandas()
        for predicate in split_filters
    )
    rows = forecast.predictions.toArrow().to_pandas().merge(held_out, "outer")
    assert rows.notna().all(axis=None)
    assert forecast.area_under_roc == pytest.approx(
        area_under_roc(rows.up_probability, rows.went_up), abs=1e-3
    )
    assert forecast.area_under_roc >= area_under_roc(rows.share, rows.went_up) - 0.02
    assert rows.up_probability.mean() == pytest.approx(training.went_up.mean(), abs=0.1)


def test_direction_forecast_has_no_look_ahead_bias(spark, sample_dir):
    bars, flows = read(spark, sample_dir, BARS, FLOWS)
    perturbed_bars = bars.withColumn(
        "close_price",
        F.expr("if(trade_date > '2026-03-02', day(trade_date), close_price)"),
    )

    def predict_through_cutoff(df):
        predictions = direction.forecast_direction(
            df, flows, TEST_START
        ).predictions.where("trade_date <= '2026-03-02'")
        return {
            (row.stock_code, row.trade_date): row.up_probability
            for row in predictions.collect()
        }

    assert predict_through_cutoff(perturbed_bars) == pytest.approx(
        predict_through_cutoff(bars), abs=1e-6
    )


def test_revenue_forecast_beats_naive_baseline_without_target_leakage(
    spark, sample_dir
):
    reports = read_table(spark, sample_dir, REVENUE)
    forecast = revenue.forecast_revenue(reports, "11409")
    actual, previous, predicted = np.array(
        values(forecast.predictions, "actual", "previous", "forecast")
    ).T
    assert forecast.model_error == pytest.approx(
        np.abs(np.log(predicted / actual)).mean()
    )
    assert forecast.naive_error == pytest.approx(
        np.abs(np.log(previous / actual)).mean()
    )
    assert forecast.model_error < 0.75 * forecast.naive_error

    perturbed_reports = reports.withColumn(
        "revenue", F.expr("if(year_month >= '11411', revenue * 3, revenue)")
    )
    original_forecasts, perturbed_forecasts = (
        np.array(values(df.where("year_month <= '11411'"), "forecast"))
        for df in (
            forecast.predictions,
            revenue.forecast_revenue(perturbed_reports, "11409").predictions,
        )
    )
    np.testing.assert_allclose(perturbed_forecasts, original_forecasts)


def test_revenue_forecast_covers_every_test_month_with_positive_prior_revenue(
    spark, sample_dir
):
    sql = f"""WITH months AS (SELECT *, {parts.MONTH_START} AS day FROM monthly_revenue
                              WHERE revenue > 0 AND {parts.IS_ROC_MONTH})
              SELECT stock_code, m.year_month, m.revenue AS actual, before.revenue AS previous
              FROM months m JOIN months before USING (stock_code)
              WHERE before.day = m.day - INTERVAL 1 MONTH AND m.day >= '2025-09-01'"""
    predictions = revenue.forecast_revenue(
        read_table(spark, sample_dir, REVENUE), "11409"
    ).predictions
    assert_same_rows(
        predictions.where("forecast > 0").drop("forecast").toArrow(),
        run_duckdb(sql, sample_dir),
    )


def test_volume_models_match_numpy_least_squares(spark, sample_dir):
    sql = "SELECT stock_code, close_price::DOUBLE AS close, volume FROM daily_kline WHERE close > 0 AND volume > 0"
    expected = {}
    for code, rows in (
        run_duckdb(f"{sql} ORDER BY trade_date", sample_dir)
        .to_pandas()
        .groupby("stock_code")
    ):
        log_volume = np.log(rows.volume.to_numpy())
        abs_returns = np.abs(np.diff(np.log(rows.close)))
        if len(abs_returns) >= 30:
            weights, residual, rank, _ = np.linalg.lstsq(
                np.c_[np.ones_like(abs_returns), log_volume[:-1], abs_returns],
                log_volume[1:],
            )
            fit = (
                [*weights, 1 - residual[0] / len(abs_returns) / log_volume[1:].var()]
                if rank == 3
                else [None] * 4
            )
            expected[code] = pytest.approx([len(abs_returns), *fit])
    assert {
        code: fit
        for code, *fit in values(
            volume.fit_volume_models(read_table(spark, sample_dir, BARS))
        )
    } == expected


def test_rank_deficient_volume_model_is_null(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(40)]
    alternating_price_bars = [
        make_bar("seesaw", day, 10 + i % 2 * 0.07, i + 1) for i, day in enumerate(days)
    ]
    constant_volume_bars = [
        make_bar("steady", day, 10 + i**2, 77) for i, day in enumerate(days)
    ]
    fits = volume.fit_volume_models(
        make_bars_df(spark, *alternating_price_bars, *constant_volume_bars)
    )
    assert values(fits) == [
        (code, 39, None, None, None, None) for code in ("seesaw", "steady")
    ]


def test_style_features(spark, sample_dir):
    traded_sql = "(FROM daily_kline WHERE close_price > 0 AND volume > 0)"
    sql = f"""FROM (SELECT stock_code, avg(ln(close_price)) AS price_level, avg(ln(volume)) AS liquidity
                    FROM {traded_sql} GROUP BY ALL HAVING count(*) >= 30)
              JOIN (SELECT stock_code, avg(abs(capped)) AS move_size FROM {parts.daily_returns_sql(traded_sql)} GROUP BY ALL)
              USING (stock_code)"""
    assert_same_rows(
        styles.build_style_features(read_table(spark, sample_dir, BARS)).toArrow(),
        run_duckdb(sql, sample_dir),
    )


def test_style_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(spark, sample_dir):
    result = styles.cluster_styles(read_table(spark, sample_dir, BARS))
    rows = result.stocks.toArrow().to_pandas()
    features = rows[list(styles.FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    assert compute_inertia(rows.style_id.to_numpy()) <= 1.15 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(10)
    )
    assert [
        (centroid.style_id, centroid.stocks) for centroid in result.centres
    ] == list(enumerate(np.bincount(rows.style_id)))
    assert len(result.centres) == 5


@pytest.mark.parametrize(
    ("levels", "sizes"), [([5], [1]), ([5, 5], [2]), ([5, 5, 9], [1, 2])]
)
def test_cluster_count_is_capped_at_distinct_feature_vectors(spark, levels, sizes):
    bars = make_bars_df(
        spark,
        *(
            row
            for code, price in enumerate(levels)
            for row in make_bar_history(str(code), [price] * 30)
        ),
    )
    assert (
        sorted(centroid.stocks for centroid in styles.cluster_styles(bars).centres)
        == sizes
    )


def test_factor_variance_share_is_null_for_constant_prices(spark):
    bars = make_bars_df(
        spark, *make_bar_history("a", [5] * 61), *make_bar_history("b", [7] * 61)
    )
    result = factors.compute_industry_factors(
        bars, make_stocks_df(spark, stock("a", "Steel"), stock("b", "Glass"))
    )
    assert values(result, "factor_no", "variance_share") == [
        (1, None),
        (1, None),
        (2, None),
        (2, None),
    ]
    with pytest.raises(ValueError, match="more than 1"):
        factors.compute_industry_factors(
            bars,
            make_stocks_df(spark, stock("a", "Steel"), stock("b", "Glass")),
            max_industries=1,
        )


def test_factors_match_covariance_eigenvectors(spark, sample_dir):
    sql = f"""SELECT industry, trade_date, avg(capped) AS move
              FROM {parts.daily_returns_sql()} JOIN stock_basic USING (stock_code)
              WHERE industry <> '' GROUP BY ALL"""
    returns = (
        run_duckdb(sql, sample_dir)
        .to_pandas()
        .pivot(index="industry", columns="trade_date", values="move")
    )
    returns = returns.dropna(thresh=60).dropna(axis=1, how="all").fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(returns))
    result = (
        factors.compute_industry_factors(*read(spark, sample_dir, BARS, STOCKS))
        .toArrow()
        .to_pandas()
    )
    assert len(result) == 3 * len(returns)
    for factor_no, rows in result.sort_values("industry").groupby("factor_no"):
        vector = eigenvectors[:, -factor_no]
        np.testing.assert_allclose(
            rows.loading, vector * np.sign(vector[np.abs(vector).argmax()]), atol=1e-9
        )
        np.testing.assert_allclose(
            rows.variance_share, eigenvalues[-factor_no] / eigenvalues.sum()
        )


def test_industry_predictions_beat_majority_baseline_without_label_leakage(
    spark, sample_dir
):
    bars, stocks, sectors = read(spark, sample_dir, BARS, STOCKS, SECTORS)
    result = industry.predict_industries(bars, stocks, sectors)
    sql = """SELECT stock_code, if(industry IN (SELECT sector_name FROM sectors), industry, NULL) AS known_industry
             FROM stock_basic JOIN daily_kline USING (stock_code)
             WHERE close_price > 0 GROUP BY ALL HAVING count(*) >= 60"""
    assert_same_rows(
        result.guesses.select("stock_code", "known_industry").toArrow(),
        run_duckdb(sql, sample_dir),
    )
    rows = result.guesses.toArrow().to_pandas().dropna(subset="known_industry")
    assert result.accuracy == pytest.approx(
        (rows.known_industry == rows.guessed_industry).mean()
    )
    assert (
        result.accuracy > rows.known_industry.value_counts(normalize=True).max() + 0.3
    )

    for row in rows.nsmallest(2, "confidence").itertuples():
        is_target_stock = F.col("stock_code") == row.stock_code
        unlabelled = stocks.withColumn(
            "industry", F.when(~is_target_stock, F.col("industry"))
        )
        prediction = industry.predict_industries(
            bars, unlabelled, sectors
        ).guesses.where(is_target_stock)
        assert values(prediction) == [
            (row.stock_code, None, row.guessed_industry, row.confidence)
        ]


def test_industry_prediction_is_null_without_other_labelled_stocks(spark):
    bars = make_bars_df(
        spark,
        *make_bar_history("a", [1, 2, 1]),
        *make_bar_history("b", [1, 1, 1], start=date(2020, 1, 1)),
    )
    sectors = make_df(spark, SECTORS, [{"sector_code": "01", "sector_name": "Steel"}])
    result = industry.predict_industries(
        bars,
        make_stocks_df(spark, stock("a", "Steel"), stock("b", "Other")),
        sectors,
        min_bars=3,
    )
    assert values(result.guesses) == [("a", "Steel", None, 0), ("b", None, "Steel", 1)]
    unlabelled_result = industry.predict_industries(
        bars, make_stocks_df(spark, stock("a")), sectors, min_bars=3
    )
    assert values(unlabelled_result.guesses) == [("a", None, None, 0)]


def test_detects_injected_anomalies_without_flagging_adjacent_bars(spark):
    rng = np.random.default_rng(10)
    rows = make_bar_history(
        "a", (100 * np.cumprod(1 + rng.uniform(-0.01, 0.01, 80))).tolist()
    )
    for row in rows:
        row["volume"] = int(rng.integers(900, 1100))
    flows = [row | {"total": int(rng.integers(-20, 20))} for row in rows]
    rows[10]["close_price"] *= 10
    rows[20] |= {"high_price": 90, "low_price": 110}
    rows[30]["volume"] *= 40
    flows[40]["total"] = 800
    scored = anomalies.score_bars(
        make_bars_df(spark, *rows), make_df(spark, FLOWS, flows), make_stocks_df(spark)
    )
    assert scored.count() == len(rows)
    errors, unusual = (
        scored.where(F.col("verdict") == verdict)
        for verdict in ("feed_error", "unusual_trading")
    )
    assert values(errors, "trade_date") == [
        (rows[10]["trade_date"],),
        (rows[20]["trade_date"],),
    ]
    assert values(unusual, "trade_date", "main_signal") == [
        (rows[30]["trade_date"], "volume"),
        (rows[40]["trade_date"], "flow"),
    ]


def test_bars_with_insufficient_history_are_not_classified_as_normal(spark):
    scored = anomalies.score_bars(
        make_bars_df(spark, *make_bar_history("a", [5, 6, -1])),
        make_df(spark, FLOWS),
        make_stocks_df(spark),
    )
    assert values(scored, "verdict", "anomaly_score") == [
        ("feed_error", None),
        ("unscored", None),
        ("unscored", None),
    ]
