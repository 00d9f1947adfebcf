"""Idempotent operations for merging a batch into existing rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from candlemill.functions.sql import struct
from candlemill.operators.ranking import top_per_group


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the last row by ``order_cols``."""
    return top_per_group(
        df, key_cols, ", ".join(f"{name} DESC" for name in order_cols), 1, "place"
    ).drop("place")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row by ``order_cols``."""
    return top_per_group(df, key_cols, ", ".join(order_cols), 1, "place").drop("place")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    update_cols: Collection[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``target``, inserting rows with new keys and updating ``update_cols`` for existing keys.

    Both inputs must have the same columns and one row per key. Incoming nulls overwrite existing values. If
    ``version_cols`` is given, existing rows with a higher version are kept, so batches may arrive out of order.
    """

    def build_version_expr(prefix: str) -> str:
        return struct(*(f"{prefix}_{name} AS {name}" for name in version_cols))

    value_cols = [name for name in target.columns if name not in key_cols]
    existing = target.selectExpr(
        *key_cols,
        "true AS is_stored",
        *(f"{name} AS old_{name}" for name in value_cols),
    )
    incoming = batch.selectExpr(
        *key_cols,
        "true AS is_incoming",
        *(f"{name} AS new_{name}" for name in value_cols),
    )
    update_condition = "is_incoming"
    if version_cols:
        update_condition += (
            f" AND {build_version_expr('new')} >= {build_version_expr('old')}"
        )

    def build_merge_expr(name: str) -> str:
        if name in key_cols:
            return name
        if name in update_cols or name in version_cols:
            return f"if({update_condition}, new_{name}, old_{name}) AS {name}"
        return f"if(is_stored, old_{name}, new_{name}) AS {name}"

    return existing.join(incoming, list(key_cols), "full").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def unseen_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``target``, as inserted by ``ON CONFLICT DO NOTHING``."""
    return batch.join(target.selectExpr(*key_cols), list(key_cols), "left_anti")


def replace_slice(target: DataFrame, batch: DataFrame, condition: str) -> DataFrame:
    """Replace the ``target`` rows matching ``condition`` with ``batch``, even if the batch is empty."""
    return target.filter(f"({condition}) IS NOT TRUE").unionByName(batch)
