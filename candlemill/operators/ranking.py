"""Top-k selection and row numbering that avoid moving an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.session import checkpoint_dataframe


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group by the SQL ordering ``order_by``, with a 1-based rank in ``rank_col``.

    Spark rewrites the filter as a per-task limit applied before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups do not cause skew.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {k}")


def top_overall(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the global top ``k`` rows, ranked from 1. Each task keeps a local top-k, which avoids a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    period: str | None = None,
) -> DataFrame:
    """Assign 1-based row numbers by ``order_by``, restarting for each value of the optional ``period`` column.

    Adds ``output_col`` and ``row_total``, the row count of the period (or of all rows if there is no period). Rows
    are range-partitioned and sorted, then each partition's local positions are offset by the row count of the
    preceding partitions. Only the offsets are broadcast: one row per partition and period.
    """
    group_cols = [period] if period else []
    # Range partition bounds are sampled, so checkpoint the sorted rows to keep both reads consistent.
    sorted_df = checkpoint_dataframe(
        df.orderBy(*group_cols, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_clause = f"PARTITION BY {period}" if period else ""
    offsets = (
        sorted_df.groupBy(*group_cols, "range_no")
        .agg(*exprs("count(*) AS size", "min(serial) AS first_serial"))
        .selectExpr(
            *group_cols,
            "range_no",
            f"sum(size) OVER ({partition_clause} ORDER BY range_no) - size - first_serial + 1 AS shift",
            f"sum(size) OVER ({partition_clause}) AS row_total",
        )
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), [*group_cols, "range_no"])
    return with_offsets.selectExpr(
        *df.columns, f"serial + shift AS {output_col}", "row_total"
    )
