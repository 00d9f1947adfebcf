"""Technical indicators over each stock's priced bars. Each requires one shuffle by stock."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import basis_point_change, to_cents, from_hundredths
from candlemill.functions.sql import exprs
from candlemill.operators.prices import BY_STOCK, filter_priced_bars
from candlemill.session import register_pickle_by_value
from candlemill.sources.tables import PERCENT, STOCK_DAY

SMA_LENGTHS = (5, 20, 60)
EMA_LENGTHS = (12, 26)
RSI_LENGTH = 14
VOLATILITY_LENGTH = 30
VOLUME_LENGTH = 20
PERIOD_TYPES = ("week", "month", "quarter")

_BY_DAY = "PARTITION BY stock_code ORDER BY day"
_RUNNING_MAXIMA = 5
_RUNNING_WINDOW = f"OVER ({BY_STOCK} ROWS UNBOUNDED PRECEDING)"

register_pickle_by_value(__name__)


def period_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to weekly, monthly and quarterly. Weeks start on Monday, and partial periods are included."""
    period_starts = ", ".join(
        f"trunc(trade_date, '{period_type}')" for period_type in PERIOD_TYPES
    )
    period_types = ", ".join(f"'{period_type}'" for period_type in PERIOD_TYPES)
    agg_exprs = {
        "open_price": "min_by(open_price, trade_date)",
        "high_price": "max(high_price)",
        "low_price": "min(low_price)",
        "close_price": "max_by(close_price, trade_date)",
        "volume": "sum(volume)",
        "bars": "count(*)",
    }
    return (
        filter_priced_bars(bars)
        .selectExpr("*", f"posexplode(array({period_starts})) AS (kind, period_start)")
        .groupBy("stock_code", "kind", "period_start")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in agg_exprs.items())))
        .selectExpr(
            "stock_code",
            f"array({period_types})[kind] AS period_type",
            "period_start",
            *agg_exprs,
        )
    )


def compute_rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute simple moving averages, rolling volatility and relative volume. Each is null until its window is full.

    Spark recomputes a sliding frame for every row, so the moving averages use differences of an exact cumulative sum.
    """

    def sma_expr(length: int) -> str:
        window_sum = f"closes - lag(closes, {length}, 0) OVER ({BY_STOCK})"
        return f"if(bar_no >= {length}, ({window_sum}) / {100 * length}, NULL) AS sma_{length}"

    volatility = (
        f"stddev_pop(change) OVER ({BY_STOCK} ROWS {VOLATILITY_LENGTH - 2} PRECEDING)"
    )
    avg_volume = f"avg(volume) OVER ({BY_STOCK} ROWS BETWEEN {VOLUME_LENGTH} PRECEDING AND 1 PRECEDING)"
    return (
        filter_priced_bars(bars)
        .selectExpr(*STOCK_DAY, f"{to_cents('close_price')} AS close", "volume")
        .selectExpr(
            "*",
            f"row_number() OVER ({BY_STOCK}) AS bar_no",
            f"sum(close) {_RUNNING_WINDOW} AS closes",
            f"(close / lag(close) OVER ({BY_STOCK}) - 1) * 100 AS change",
        )
        .selectExpr(
            *STOCK_DAY,
            *map(sma_expr, SMA_LENGTHS),
            f"if(bar_no >= {VOLATILITY_LENGTH}, {volatility}, NULL) AS volatility_{VOLATILITY_LENGTH}",
            f"if(bar_no > {VOLUME_LENGTH}, try_divide(volume, {avg_volume}), NULL) AS volume_ratio",
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown in percent, with its peak, trough and recovery dates."""

    def first_date_expr(condition: str) -> str:
        return f"min(if(worst.points < 0 AND {condition}, trade_date, NULL))"

    drawdown = (
        f"struct({basis_point_change('close', 'peak')} AS points, trade_date, peak)"
    )
    return (
        filter_priced_bars(bars)
        .selectExpr(*STOCK_DAY, f"{to_cents('close_price')} AS close")
        .selectExpr("*", f"max(close) {_RUNNING_WINDOW} AS peak")
        .selectExpr("*", f"min({drawdown}) OVER (PARTITION BY stock_code) AS worst")
        .groupBy("stock_code")
        .agg(
            *exprs(
                f"{from_hundredths('-min(worst.points)', PERCENT)} AS drawdown_pct",
                f"{first_date_expr('close = worst.peak')} AS peak_date",
                f"{first_date_expr('trade_date = worst.trade_date')} AS trough_date",
                f"{first_date_expr('trade_date > worst.trade_date AND close >= worst.peak')} AS recovery_date",
            )
        )
    )


def compute_market_breadth(
    bars: DataFrame, stocks: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Count advancers, decliners, unchanged stocks and new highs and lows per market and day, and add the A/D line."""
    conditions = {
        "advancers": f"close > lag(close) OVER ({_BY_DAY})",
        "decliners": f"close < lag(close) OVER ({_BY_DAY})",
        "unchanged": f"close = lag(close) OVER ({_BY_DAY})",
        "new_highs": _exceeds_rolling_max("close", lookback_days),
        "new_lows": _exceeds_rolling_max("-close", lookback_days),
    }
    # Repartition and sort explicitly, or Spark computes the many window inputs first and shuffles and sorts them too.
    return (
        filter_priced_bars(bars)
        .selectExpr(
            "stock_code",
            "unix_date(trade_date) AS day",
            f"CAST({to_cents('close_price')} AS bigint) AS close",
        )
        .repartition("stock_code")
        .sortWithinPartitions("stock_code", "day")
        .selectExpr(
            "stock_code",
            "day",
            *(f"{condition} AS {name}" for name, condition in conditions.items()),
        )
        .where("advancers IS NOT NULL")
        .join(stocks.selectExpr("stock_code", "market"), "stock_code", "left")
        .groupBy(
            *exprs(
                "coalesce(market, 'unknown') AS market",
                "date_from_unix_date(day) AS trade_date",
            )
        )
        .agg(*exprs(*(f"count_if({name}) AS {name}" for name in conditions)))
        .selectExpr(
            "*",
            "sum(advancers - decliners) OVER (PARTITION BY market ORDER BY trade_date) AS ad_line",
        )
    )


def _exceeds_rolling_max(value: str, days: int) -> str:
    """Build a SQL predicate testing whether a value in cents exceeds its stock's maximum over the prior ``days`` days.

    The lookback window must contain at least one value.

    Spark rescans a sliding frame for every row, but updates a running maximum in constant time. This uses several
    running maxima that reset every ``days`` days, staggered so that one always covers most of the window and only the
    oldest days need a sliding frame. A maximum is reset by adding an offset larger than any price.
    """
    stride = math.ceil(days / _RUNNING_MAXIMA)
    running_window = (
        f"OVER ({_BY_DAY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sliding_window = f"OVER ({_BY_DAY} RANGE BETWEEN {days} PRECEDING AND {days - stride + 1} PRECEDING)"
    offset_exprs = (
        f"(day - pmod(day + {shift}, {days})) * {2**34} + {value}"
        for shift in range(0, days, stride)
    )
    return " AND ".join(
        [
            f"day - lag(day) OVER ({_BY_DAY}) <= {days}",
            *(f"{expr} > max({expr}) {running_window}" for expr in offset_exprs),
            f"({value} > max({value}) {sliding_window}) IS NOT FALSE",
        ]
    )


def compute_ema_and_rsi(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages and Wilder's relative strength index over each stock's full history.

    These indicators are recursive, which a SQL window cannot express, so the sorted bars are streamed through
    pandas with multiple stocks per batch.
    """
    indicators = [*(f"ema_{length}" for length in EMA_LENGTHS), f"rsi_{RSI_LENGTH}"]
    schema = ", ".join(
        [
            "stock_code string",
            "trade_date date",
            *(f"{name} double" for name in indicators),
        ]
    )
    closes = filter_priced_bars(bars).select(
        *STOCK_DAY, F.expr("CAST(close_price AS double) AS close")
    )
    return (
        closes.repartition("stock_code")
        .sortWithinPartitions(*STOCK_DAY)
        .mapInArrow(_smooth_batches, schema)
    )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute indicators per batch, buffering the last stock because its bars may continue in the next batch."""
    buffered = None
    for batch in batches:
        closes = batch if buffered is None else pa.concat_batches([buffered, batch])
        if not closes.num_rows:
            continue
        codes = closes["stock_code"]
        last_stock_start = pc.index(codes, codes[-1]).as_py()
        if last_stock_start:
            yield _smooth(closes.slice(0, last_stock_start))
        buffered = closes.slice(last_stock_start)
    if buffered is not None:
        yield _smooth(buffered)


def _smooth(closes: pa.RecordBatch) -> pa.RecordBatch:
    """Compute EMAs and RSI for a batch containing the complete, sorted history of each of its stocks."""
    stock_ids = closes["stock_code"].dictionary_encode().indices.to_numpy()
    close = pd.Series(closes["close"].to_numpy())
    bar_index = close.groupby(stock_ids).cumcount()

    def ewm_mean(values: pd.Series, alpha: float) -> np.ndarray:
        return (
            values.groupby(stock_ids).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        )

    def wilder_mean(values: pd.Series) -> np.ndarray:
        seed = values.groupby(stock_ids).cumsum() / RSI_LENGTH
        return ewm_mean(
            values.where(bar_index > RSI_LENGTH, seed.where(bar_index == RSI_LENGTH)),
            1 / RSI_LENGTH,
        )

    delta = close.groupby(stock_ids).diff()
    avg_gain = wilder_mean(delta.clip(lower=0))
    avg_loss = wilder_mean((-delta).clip(lower=0))
    rsi = (
        100 * avg_gain / np.where(avg_gain + avg_loss > 0, avg_gain + avg_loss, np.nan)
    )
    return pa.record_batch(
        {
            "stock_code": closes["stock_code"],
            "trade_date": closes["trade_date"],
            **{
                f"ema_{length}": ewm_mean(close, 2 / (length + 1))
                for length in EMA_LENGTHS
            },
            f"rsi_{RSI_LENGTH}": pa.array(rsi, from_pandas=True),
        }
    )
