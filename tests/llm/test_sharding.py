"""Test that the lookup table is balanced and stable, and that shard assignment needs no shuffle or Python UDF."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries, sharding
from tests.llm.corpora import make_documents_df, physical_plan


def test_slots_are_assigned_round_robin_by_preference(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, slots: iter(preferences[shard])
    )
    assert sharding.assign_slots_to_shards(3, slots=7) == [1, 0, 1, 0, 2, 2, 0]


def reference_lookup_table(shards: list[int], slots: int) -> list[int]:
    """Build a Maglev lookup table round-robin, assigning each shard the first free slot in its full preference list."""
    preferences, owners = {}, [None] * slots
    for shard in sorted(shards):
        digest = hashlib.sha256(str(shard).encode()).hexdigest()
        offset, skip = (
            int(digest[:16], 16) % slots,
            int(digest[16:32], 16) % (slots - 1) + 1,
        )
        preferences[shard] = [(offset + step * skip) % slots for step in range(slots)]
    while None in owners:
        for shard, preferred_slots in preferences.items():
            if free_slots := [slot for slot in preferred_slots if owners[slot] is None]:
                owners[free_slots[0]] = shard
    return owners


@pytest.mark.parametrize(
    "shards, slots", [([5], 2), ([9, -1, 4], 101), (list(range(40)), 1009)]
)
def test_shard_assignment_matches_reference_lookup_table(spark, shards, slots):
    table = reference_lookup_table(shards, slots)
    df = sharding.assign_shards(spark.range(20_000), shards, "id", slots).select(
        F.xxhash64("id"), "shard_id"
    )
    assert sharding.assign_slots_to_shards(shards, slots) == table
    assert all(shard == table[key_hash % slots] for key_hash, shard in df.collect())


@pytest.mark.parametrize("shards", [1, 7, 256])
def test_slots_are_balanced_across_shards(shards):
    slot_counts = Counter(sharding.assign_slots_to_shards(shards))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_other_slots():
    before = sharding.assign_slots_to_shards(100)
    after = sharding.assign_slots_to_shards(
        [shard for shard in range(99, -1, -1) if shard != 40]
    )
    assert sum(old not in (new, 40) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        sharding.assign_slots_to_shards(shards, slots)


def test_handles_null_and_duplicate_keys_and_column_collisions(spark):
    docs = make_documents_df(spark, ["a", None, "c", "d", ""], [1, 1, None, None, -5])
    docs = docs.withColumns({"slot": F.lit("old"), "shard_id": F.lit("old")})
    sharded_docs = sharding.assign_shards(docs, [10, 20, 30], "doc_id", slots=101)
    rows = sharded_docs.collect()
    table = sharding.assign_slots_to_shards([10, 20, 30], 101)
    assert sharded_docs.columns == ["doc_id", "text", "slot", "shard_id"]
    assert len(rows) == 5 and all(row.shard_id == table[row.slot] for row in rows)
    assert len({(row.doc_id, row.slot) for row in rows}) == 3
    assert sharding.assign_shards(docs.limit(0), 3, "doc_id").collect() == []


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    df = spark.range(2000).withColumn("slot", F.lit("mine"))
    sharding.write_shards(df, str(tmp_path / "shards"), 5, "id")
    expected = sharding.assign_shards(df, 5, "id").withColumn("slot", F.lit("mine"))
    assert sorted(spark.read.parquet(str(tmp_path / "shards")).collect()) == sorted(
        expected.collect()
    )


def test_query_uses_broadcast_join_without_shuffle(spark, sample_dir):
    result = queries.assign_document_shards(spark, sample_dir)
    plan = physical_plan(result)
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan
        for keyword in ("hashpartitioning", "Python", "Arrow", "ExistingRDD")
    )
    table = sharding.assign_slots_to_shards(queries.NUM_SHARDS)
    rows = result.select(
        "slot", "shard_id", F.xxhash64("doc_id").alias("hash")
    ).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert all(
        row.slot == row.hash % len(table) and row.shard_id == table[row.slot]
        for row in rows
    )
