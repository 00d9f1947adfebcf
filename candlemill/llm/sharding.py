"""Balanced, stable shard assignment using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard has its own preference list over a prime number of slots, and shards claim their next free slot round-robin.
Slot counts therefore differ by at most one, and adding or removing a shard reassigns few of the other shards' rows.

Rows are assigned using only built-in Spark functions. The table depends on the shard ids alone, never on the data.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Supports 655 shards at 100 slots each, which keeps load imbalance within 1%.
DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table.
MAX_SLOTS = 1 << 22


def assign_shards(
    df: DataFrame, shards: int | Iterable[int], key: str, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard_id`` columns using a hash of ``key`` and a broadcast join, with no shuffle.

    ``shards`` is a shard count or the active shard ids. Keep ``slots`` fixed when resharding, or all rows are
    reassigned. Rows with equal keys share a shard, as do rows with null keys, so use a high-cardinality key such as
    the document id. Texts of any length pass through unchanged, empty input returns no rows, and existing columns
    with the output names are overwritten.
    """
    slotted_df = df.withColumn("slot", _hash_to_slot(key, slots))
    return _with_shard_id(
        slotted_df,
        slotted_df["slot"],
        build_shard_lookup(df.sparkSession, shards, slots),
    )


def write_shards(
    df: DataFrame,
    folder: str,
    shards: int | Iterable[int],
    key: str,
    slots: int = DEFAULT_SLOTS,
) -> None:
    """Write rows as partitioned Parquet under ``folder/shard_id=N``, leaving all other columns unchanged.

    Large shards are written by multiple tasks.
    """
    sharded_df = _with_shard_id(
        df,
        _hash_to_slot(df[key], slots),
        build_shard_lookup(df.sparkSession, shards, slots),
    )
    sharded_df.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        folder
    )


def build_shard_lookup(
    spark: SparkSession, shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the lookup table as a DataFrame of ``slot`` and ``shard_id``."""
    shard_ids = F.split(
        F.lit(",".join(map(str, assign_slots_to_shards(shards, slots)))), ","
    ).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_ids).alias("slot", "shard_id")
    )


def assign_slots_to_shards(
    shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard id for each slot. The result is independent of the order of ``shards``."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, not {slots}")
    if not 1 <= len(shard_ids) <= slots:
        raise ValueError(
            f"{slots} slots serve 1 to {slots} shards, not {len(shard_ids)}"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard_id, _preferences(shard_id, slots)) for shard_id in shard_ids]
    )
    for shard_id, preferences in itertools.islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard_id
    return [slot_to_shard[slot] for slot in range(slots)]


def _hash_to_slot(key: Column | str, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def _with_shard_id(df: DataFrame, slot: Column, table: DataFrame) -> DataFrame:
    return (
        df.drop("shard_id")
        .join(F.broadcast(table), slot == table["slot"], "left")
        .drop(table["slot"])
    )


def _preferences(shard_id: int, slots: int) -> Iterator[int]:
    """Yield all slots in a shard's preference order. The slot count is prime, so any stride visits every slot."""
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))
