"""Test the recursively built trie against a dictionary of all prefixes. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.digests import digest_ids
from candlemill.llm.prefix_trie import build_trie
from tests.event_log import recorded_tasks, total_by
from tests.llm.plain import reference_trie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOTALS_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def branching_conversations(
    seed: int, count: int, longest: int
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that branch off earlier ones. Few distinct turns make suffixes recur under different prefixes."""
    rng = random.Random(seed)
    choices = [("user", "yes"), ("bot", "yes"), ("user", "no thank\tyou"), ("", "")]
    conversations = [rng.choices(choices, k=longest)]
    while len(conversations) < count:
        parent = rng.choice(conversations)
        prefix = parent[: rng.randint(0, len(parent) + 1)]
        conversations.append(
            (prefix + rng.choices(choices[:3], k=rng.choice([0, 0, 1, 2, 9, 20])))[
                :longest
            ]
        )
    return dict(zip(rng.sample(range(-50, 300_000), count), conversations))


def table(spark, conversations):
    rows = [
        (conv_id, 3 * i - 7, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    ).coalesce(1)
    return (
        spark.createDataFrame(
            random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA
        ).coalesce(3),
        ids,
    )


def test_report_matches_brute_force(spark):
    conversations = branching_conversations(1, 300, longest=32)
    assert sorted(
        queries.report_trie(*table(spark, conversations)).collect()
    ) == reference_trie(conversations)


def test_conversations_exceeding_per_task_limit_match_brute_force(spark):
    conversations = branching_conversations(2, 150, longest=45)
    nodes = build_trie(*table(spark, conversations), stretch_turns=10).nodes
    assert sorted(nodes.select(*TOTALS_COLUMNS).collect()) == [
        row[:-1] for row in reference_trie(conversations)
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "word " * 300_000
    rows = [
        (1, 0, "b", "x"),
        (1, None, None, None),
        (1, 0, "a", "y"),
        (1, 0, "a", "y"),
        (None, 0, "a", "lost"),
    ]
    rows += [(2, -(2**63), "", ""), (2, 5, "a", "y"), (2, 2**63 - 1, "ay", "")]
    rows += [
        (3, 0, "a", long_text + "1"),
        (4, 0, "a", long_text + "2"),
        (5, 0, "a", long_text + "2"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("name", "a", "position")}
    )
    expected = {
        1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x")],
        2: [("", ""), ("a", "y"), ("ay", "")],
    }
    expected |= {conv_id: [(role, text)] for conv_id, _, role, text in rows[-3:]}
    assert sorted(queries.report_trie(turns).collect()) == reference_trie(expected)


@pytest.mark.parametrize(
    "conversations", [{}, {7: [], 3: []}], ids=["none", "turnless"]
)
def test_handles_empty_table(spark, conversations):
    assert queries.report_trie(
        *table(spark, conversations)
    ).collect() == reference_trie(conversations)


def test_long_conversation_and_common_prefix_do_not_cause_skew(
    spark, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = spark.range(60_000, numPartitions=8).selectExpr(
        *(
            "if(id < 20000, -1, id DIV 2) AS conv_id",
            "if(id < 20000, id, id % 2) AS turn",
        ),
        *("'user' AS role", "if(id % 2 = 0, 'hello there', string(id)) AS text"),
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        nodes = (
            build_trie(turns, stretch_turns=1024)
            .nodes.select(*TOTALS_COLUMNS)
            .toArrow()
            .to_pylist()
        )
    top_nodes = sorted(tuple(node.values()) for node in nodes if node["depth"] < 2)
    assert top_nodes == [
        (-1, 0, None, 20_001, 1, 20_001, 40_000),
        (-1, 1, -1, 20_001, 20_001, 20_001, 40_000),
    ]
    rows_by_stage = total_by(tasks, "stage", "rows_received")
    assert all(
        task.rows_received < 0.3 * max(rows_by_stage[task.stage], 20_000)
        for task in tasks
    )


def test_digest_ids_uses_numeric_order_across_ranges(spark):
    df = spark.range(-700, 5000).selectExpr("if(id = 3, 1L, 0L) AS key", "id")
    serialized_ids = [",".join(str(i) for i in range(-700, 5000) if i != 3), "3"]
    expected = {
        key: hashlib.sha256(text.encode()).hexdigest()
        for key, text in enumerate(serialized_ids)
    }
    assert dict(digest_ids(df, ["key"], "id", range_bits=4).collect()) == expected
