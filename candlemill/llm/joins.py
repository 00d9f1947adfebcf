"""Join helpers for corpora with heavy skew (one key may hold a third of the rows) and text that is costly to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.key_filter import maybe_among

SALT_BUCKETS = 1024


def compute_salt(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SALT_BUCKETS))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without loading a whole group into one task.

    Groups are partially aggregated before the shuffle and joined back on a salt of ``salt_by``. Keys must not be null.
    """
    salted = df.withColumn("salt", compute_salt(salt_by))
    groups = salted.groupBy(*keys).agg(*aggregates, F.collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def exclude_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the materialized ``ids``, shuffling only the rows that might match."""
    ids = ids.select(ids[0].cast(df.schema[id_column].dataType).alias(id_column))
    might_match = maybe_among(id_column, ids)
    return df.filter(~might_match).unionByName(
        df.filter(might_match).join(ids, id_column, "left_anti")
    )


def replicate_to_tiles(
    df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its block with blocks 0 to ``partner_blocks`` - 1 of its group.

    A tile is keyed by ``low`` <= ``high`` and holds at most two blocks, regardless of group size.
    """
    paired = df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partner_blocks - 1))
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return paired.withColumns(tile_keys).drop("partner")


def replicate_to_unresolved_tiles(
    df: DataFrame,
    salt_by: str,
    is_settled: Column,
    settled_blocks: Column,
    loose_blocks: Column,
) -> DataFrame:
    """Replicate rows to tiles that pair a group's unresolved rows with all its rows, skipping pairs of resolved blocks.

    With few unresolved rows the tile count is linear in the group size. A fully resolved group produces no tiles.
    """
    num_resolved = settled_blocks.cast("int")
    num_unresolved = loose_blocks.cast("int")
    salt = F.hash(salt_by)
    return replicate_to_tiles(
        df.filter(num_unresolved > 0),
        block=F.when(is_settled, num_unresolved + F.pmod(salt, num_resolved)).otherwise(
            F.pmod(salt, num_unresolved)
        ),
        partner_blocks=F.when(is_settled, num_unresolved).otherwise(
            num_unresolved + num_resolved
        ),
    )
