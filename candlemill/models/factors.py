"""Extract common factors from daily industry returns using principal component analysis."""

from __future__ import annotations

import threading

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.prices import DAILY_LIMIT
from candlemill.operators.ranking import number_rows
from candlemill.operators.research import compute_industry_returns
from candlemill.session import checkpoint_dataframe

_SCHEMA = "factor_no int, industry string, loading double, variance_share double"
# The JVM's LAPACK lazily initialises its machine constants. A race between two threads corrupts them permanently.
_FIT_LOCK = threading.Lock()


def compute_industry_factors(
    bars: DataFrame,
    stocks: DataFrame,
    num_factors: int = 3,
    min_dates: int = 60,
    max_industries: int = 2000,
) -> DataFrame:
    """Return each industry's loadings on the top factors, with each factor's explained variance ratio.

    Bars are aggregated to one return per industry and day, so model size depends only on the number of industries.
    The covariance matrix is decomposed on the driver, so exceeding ``max_industries`` raises an error. Each factor's
    sign is chosen so that its largest-magnitude loading is positive.
    """
    returns = checkpoint_dataframe(compute_industry_returns(bars, stocks, DAILY_LIMIT))
    eligible_industries = (
        returns.groupBy("industry").count().where(f"count >= {min_dates}")
    )
    industry_index = number_rows(
        eligible_industries.select("industry"), ["industry"], "industry_no"
    ).drop("row_total")
    num_industries = industry_index.count()
    if num_industries > max_industries:
        raise ValueError(
            f"{num_industries} industries have returns, which is more than {max_industries}"
        )
    if not num_industries:
        return bars.sparkSession.createDataFrame([], _SCHEMA)
    returns_expr = f"transform(sequence(1L, {num_industries}L), number -> coalesce(try_element_at(returns, number), 0))"
    daily_vectors = (
        returns.join(industry_index, "industry")
        .groupBy("trade_date")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(industry_no, day_return))) AS returns"
            )
        )
        .select(array_to_vector(F.expr(returns_expr)).alias("returns"))
    )
    num_factors = min(num_factors, num_industries)
    with _FIT_LOCK:
        model = PCA(k=num_factors, inputCol="returns").fit(daily_vectors)
    loadings = model.pc.toArray().T
    dominant_loadings = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    columns = {
        "factor_no": np.repeat(
            np.arange(1, num_factors + 1, dtype=np.int32), num_industries
        ),
        "industry_no": np.tile(np.arange(1, num_industries + 1), num_factors),
        "loading": (loadings * np.sign(dominant_loadings)).ravel(),
        "variance_share": pa.array(
            np.repeat(model.explainedVariance.toArray(), num_industries),
            from_pandas=True,
        ),
    }
    industry_loadings = bars.sparkSession.createDataFrame(pa.table(columns)).join(
        industry_index, "industry_no"
    )
    return industry_loadings.select(
        "factor_no", "industry", "loading", "variance_share"
    )
