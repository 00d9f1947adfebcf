"""Fixed-length vectors of each stock's recent returns, used as input to the similarity jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import literals
from candlemill.operators.prices import (
    DAILY_LIMIT,
    get_current_and_previous_closes,
    compute_daily_returns,
)
from candlemill.operators.trading_days import collect_trade_dates
from candlemill.session import register_pickle_by_value

# Each task compares two blocks of about this many series. Larger blocks reduce replication in the shuffle.
BLOCK_SIZE = 4096

_ROWS_PER_CHUNK = 128

register_pickle_by_value(__name__)


def build_return_series(
    bars: DataFrame, lookback_days: int = 50, min_returns: int = 30
) -> DataFrame:
    """Build each stock's ``series`` of clipped returns over the market's last ``lookback_days`` trading days.

    Missing returns are filled with 0. Stocks with fewer than ``min_returns`` returns or a constant series are excluded.
    """
    dates = collect_trade_dates(bars, newest=lookback_days)
    date_array = f"CAST(array({literals(dates)}) AS array<date>)"
    series_expr = (
        f"transform({date_array}, day -> coalesce(try_element_at(returns, day), 0))"
    )
    return (
        compute_daily_returns(get_current_and_previous_closes(bars, dates), DAILY_LIMIT)
        .groupBy("stock_code")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(trade_date, day_return))) AS returns"
            ),
            F.expr(
                f"min(day_return) < max(day_return) OR count(*) < {len(dates)} AND max(day_return) <> 0 AS varies"
            ),
        )
        .filter(f"varies AND size(returns) >= {min_returns}")
        .selectExpr("stock_code", f"{series_expr} AS series")
    )


def with_vectors(series: DataFrame) -> DataFrame:
    """Replace the ``series`` column with a mean-centered unit ``vector``, so that dot products equal correlations.

    Vectors are packed as bytes, which are several times faster to shuffle and transfer via Arrow than double arrays.
    """
    return series.withColumn(
        "vector", F.arrow_udf(_pack_unit_vectors, "binary")("series")
    ).drop("series")


def unpack_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Deserialize the ``vector`` column into a matrix. ``batch`` must not be empty."""
    return np.frombuffer(
        b"".join(batch["vector"].to_numpy(zero_copy_only=False))
    ).reshape(batch.num_rows, -1)


def iter_dot_product_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``left`` and their dot products with ``right``, in chunks that fit in the CPU cache."""
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        row_slice = slice(start, start + _ROWS_PER_CHUNK)
        yield row_slice, left[row_slice] @ right.T


def _pack_unit_vectors(series: pa.Array) -> pa.Array:
    returns = series.flatten().to_numpy().reshape(len(series), -1)
    centered = returns - returns.mean(axis=1, keepdims=True)
    unit_vectors = centered / np.linalg.norm(centered, axis=1, keepdims=True)
    return pa.array([vector.tobytes() for vector in unit_vectors], pa.binary())
