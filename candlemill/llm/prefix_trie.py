"""Build a trie of shared conversation prefixes and count the tokens that prefix caching would save.

The trie is built by van Emde Boas recursion. Each sequence of turns is split at half the height, and the prefix ending
at the split point (the "cut") is assigned a node ID. The upper halves form a trie of half the height, and the lower
halves form a forest rooted at those IDs. Both are split again in the same pass until each piece is a single turn.
Every prefix is a cut exactly once, and conversations that share a prefix derive the same ID independently.

Totals propagate back up the same way: each lower forest's total is added to the upper path that ends at its cut. Sums
are order-independent, so all levels are merged at once and the number of shuffles does not grow with the depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.llm.joins import compute_salt, with_group_aggregates
from candlemill.session import WorkArea, get_work_area, materialize

# Maximum number of turns of one conversation that a task holds at once.
SEGMENT_TURNS = 1 << 12
_TYPICAL_HEIGHT = 16

# A node ID is a pair of 64-bit hashes.
_HASH_LANES = ("a", "b")
_ROOT_ID = "struct(0L AS a, 0L AS b)"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``nodes``, one row per distinct prefix, and ``steps``, one row per prefix of each conversation.

    A step has a ``conv_id``, a ``depth``, the node ID ``name`` and an ``is_last`` flag. A node has ``name``,
    ``parent``, ``depth``, ``n_words`` (words in its last turn), ``n_convs`` (conversations sharing the prefix),
    ``conv_id`` (the smallest of their IDs), ``n_ends`` (conversations ending there), ``parent_conv_id`` and
    ``n_children``. ``n_leaves`` and ``saved_tokens`` are subtree totals; each node saves ``(n_convs - 1) * n_words``.
    """

    nodes: DataFrame
    steps: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    stretch_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build the conversation prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role, text prefix and then hash. Turns are compared
    by a 128-bit hash of the role and full text, treating null as empty. Words are split on ASCII whitespace. The root,
    at depth 0, covers all conversations, including those listed only in ``conv_ids``; there is no root if there are no
    conversations. Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped, and other columns
    are ignored. Texts of any length are hashed before the shuffle, using a few times their size in memory.
    ``stretch_turns`` controls task size and does not affect the result.
    """
    output_area = get_work_area(turns.sparkSession)
    with WorkArea(turns.sparkSession):
        hashed = materialize(_hash_turns(turns))
        numbered = materialize(
            number_turns(hashed, ["role", "opening", *_HASH_LANES], stretch_turns).drop(
                "opening"
            )
        )
        steps = output_area.store(
            _assign_node_ids(numbered, stretch_turns).unionByName(
                _build_root_steps(numbered, conv_ids)
            )
        )
    nodes = _merge_subtries(materialize(_aggregate_nodes(steps)), steps, stretch_turns)
    return PrefixTrie(nodes, steps.select("conv_id", "depth", "name", "is_last"))


def number_turns(
    turns: DataFrame, tiebreakers: Sequence[str], stretch_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Add the conversation ``length`` and a 0-based ``position``, ordered by ``turn`` (nulls first), ``tiebreakers``.

    Conversations are sorted in segments of turn numbers, so a very long one is spread across many tasks. Only rows
    with the same turn number cannot be split across tasks.
    """
    keys = ["conv_id", "stretch"]
    segment = F.expr(f"coalesce(floor(turn / {stretch_turns}), {-(1 << 63)})")
    segmented = turns.filter("conv_id IS NOT NULL").withColumn("stretch", segment)
    offsets = (
        segmented.groupBy(*keys)
        .count()
        .selectExpr(
            *keys,
            "sum(count) OVER (PARTITION BY conv_id ORDER BY stretch) - count AS earlier",
            "sum(count) OVER (PARTITION BY conv_id) AS length",
        )
    )
    position = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy(*keys).orderBy("turn", *tiebreakers))
        - 1
    )
    return (
        segmented.join(offsets, keys)
        .withColumn("position", position)
        .drop("stretch", "earlier")
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    normalized = turns.selectExpr(
        *(f"CAST({name} AS bigint) AS {name}" for name in ("conv_id", "turn")),
        *(
            f"coalesce(CAST({name} AS string), '') AS {name}"
            for name in ("role", "text")
        ),
    )
    return normalized.selectExpr(
        *("conv_id", "turn", "role", "left(text, 24) AS opening"),
        *(f"xxhash64('{lane}', role, text) AS {lane}" for lane in _HASH_LANES),
        r"CAST(regexp_count(text, r'[^\x20\x09-\x0D]+') AS bigint) AS n_words",
    )


def _assign_node_ids(numbered: DataFrame, stretch_turns: int) -> DataFrame:
    """Assign a node ID to every prefix, starting with each whole conversation as one piece under the root.

    A cut past the end of a conversation is a no-op, so the many short conversations skip the top recursion levels.
    """
    pieces = numbered.selectExpr(
        *(
            "conv_id",
            "position",
            "length",
            "n_words",
            *(f"xxhash64(position, {lane}) AS {lane}" for lane in _HASH_LANES),
        ),
        *(
            f"{_ROOT_ID} AS name",
            f"array({_ROOT_ID}) AS cuts_above",
            f"array_repeat({_ROOT_ID}, 0) AS cuts_below",
        ),
    )
    height = 1 << (numbered.agg(F.max("length")).first()[0] or 0).bit_length()
    with_ids = _split_long_pieces(
        pieces.filter(f"length < {_TYPICAL_HEIGHT}"),
        min(height, _TYPICAL_HEIGHT),
        stretch_turns,
    )
    if height > _TYPICAL_HEIGHT:
        with_ids = with_ids.unionByName(
            _split_long_pieces(
                pieces.filter(f"length >= {_TYPICAL_HEIGHT}"), height, stretch_turns
            )
        )
    return with_ids.selectExpr(
        *(
            "conv_id",
            "position + 1 AS depth",
            "name",
            "position + 1 = length AS is_last",
        ),
        *("n_words", "cuts_above", "cuts_below"),
    )


def _split_long_pieces(turns: DataFrame, height: int, stretch_turns: int) -> DataFrame:
    """Recursively split pieces too large for one task, hashing their upper halves with a distributed aggregation."""
    if height <= stretch_turns:
        partitioned = turns.selectExpr(
            "*", f"position DIV {height} AS stretch"
        ).repartition("conv_id", "stretch")
        return _split_pieces_locally(partitioned, height)
    half = height // 2
    to_split = turns.filter(f"length >= {half}").selectExpr(
        "*", f"position DIV {height} AS piece"
    )
    digests = exprs(
        *(f"{_upper_half_digest(lane, half)} AS upper_{lane}" for lane in _HASH_LANES)
    )
    halves = materialize(
        _split_at_midpoint(
            with_group_aggregates(to_split, ["conv_id", "piece"], "position", *digests),
            half,
        )
    )
    return _split_long_pieces(
        turns.filter(f"length < {half}").unionByName(halves), half, stretch_turns
    )


def _split_pieces_locally(turns: DataFrame, height: int) -> DataFrame:
    """Finish the recursion without further shuffles. Rows of upper tries and lower forests are processed together."""
    if height == 1:
        return turns
    half = height // 2
    window_spec = f"PARTITION BY conv_id, stretch, position DIV {height}"
    with_digests = turns.selectExpr(
        "*",
        *(
            f"{_upper_half_digest(lane, half)} OVER ({window_spec}) AS upper_{lane}"
            for lane in _HASH_LANES
        ),
    )
    return _split_pieces_locally(_split_at_midpoint(with_digests, half), half)


def _upper_half_digest(lane: str, half: int) -> str:
    """Return SQL for a digest of a piece's upper half. Turn hashes include the position, so row order is irrelevant."""
    return f"bit_xor(if(position & {half} = 0, {lane}, 0))"


def _split_at_midpoint(turns: DataFrame, half: int) -> DataFrame:
    """Derive each piece's cut ID from its root and upper half, and record which side of the cut each turn is on.

    The last element of a turn's ``cuts_above`` is the root of its piece, and therefore its parent once the recursion
    ends. ``cuts_below`` includes only the cuts that its conversation continues past.
    """
    lanes = (
        f"xxhash64(element_at(cuts_above, -1).{lane}, upper_{lane}) AS {lane}"
        for lane in _HASH_LANES
    )
    cut_id = f"struct({', '.join(lanes)})"
    cut_depth = f"(position - position % {2 * half} + {half})"
    is_above = f"position < {cut_depth} AND length > {cut_depth}"
    updates = {
        "name": f"if(position + 1 = {cut_depth}, {cut_id}, name)",
        "cuts_above": f"if(position >= {cut_depth}, cuts_above || array({cut_id}), cuts_above)",
        "cuts_below": f"if({is_above}, cuts_below || array({cut_id}), cuts_below)",
    }
    updated = turns.withColumns(
        {name: F.expr(update) for name, update in updates.items()}
    )
    return updated.drop("piece", *(f"upper_{lane}" for lane in _HASH_LANES))


def _build_root_steps(numbered: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    conversations = numbered.filter("position = 0").selectExpr(
        "conv_id", "false AS is_last"
    )
    if conv_ids is not None:
        listed_ids = conv_ids.filter("conv_id IS NOT NULL").selectExpr(
            "CAST(conv_id AS bigint)", "true AS is_last"
        )
        conversations = (
            conversations.union(listed_ids)
            .groupBy("conv_id")
            .agg(F.expr("every(is_last) AS is_last"))
        )
    return conversations.selectExpr(
        *("*", "0L AS depth", f"{_ROOT_ID} AS name", "0L AS n_words"),
        *(
            f"array_repeat({_ROOT_ID}, 0) AS cuts_above",
            f"array({_ROOT_ID}) AS cuts_below",
        ),
    )


def _aggregate_nodes(steps: DataFrame) -> DataFrame:
    """Compute each node's own counts. Map-side aggregation keeps a common prefix from becoming a hot key."""
    aggregations = exprs(
        "min(conv_id) AS conv_id", "count(*) AS n_convs", "count_if(is_last) AS n_ends"
    )
    nodes = steps.groupBy("name", "depth", "n_words", "cuts_above").agg(*aggregations)
    return nodes.selectExpr(
        *("*", "try_element_at(cuts_above, -1) AS parent"),
        *(
            "if(n_ends = n_convs, 1L, 0L) AS own_leaves",
            "(n_convs - 1) * n_words AS own_saved",
        ),
    )


def _merge_subtries(
    nodes: DataFrame, steps: DataFrame, stretch_turns: int
) -> DataFrame:
    """Aggregate each lower forest, propagate its totals to the path above its cut, and join nodes to their parents."""
    nodes = nodes.withColumn("salt", compute_salt("name"))
    forests = materialize(
        nodes.selectExpr("*", "explode(cuts_above) AS cut")
        .groupBy("cut")
        .agg(
            *exprs(
                "min(depth) - 1 AS cut_depth",
                "sum(own_leaves) AS leaves",
                "sum(own_saved) AS saved",
            ),
            *exprs(
                "count_if(cut = parent) AS children",
                "collect_set(if(cut = parent, salt, NULL)) AS salts",
            ),
        )
    )
    # The length of the path above a cut is the lowest set bit of its depth. Paths are joined per segment.
    segments = f"sequence((cut_depth & cut_depth - 1) DIV {stretch_turns}, cut_depth DIV {stretch_turns})"
    paths = steps.selectExpr(
        "name", f"depth DIV {stretch_turns} AS stretch", "explode(cuts_below) AS cut"
    ).distinct()
    descendant_totals = (
        paths.join(
            forests.selectExpr(
                "cut", "leaves", "saved", f"explode({segments}) AS stretch"
            ),
            ["cut", "stretch"],
        )
        .groupBy("name")
        .agg(*exprs("sum(leaves) AS leaves", "sum(saved) AS saved"))
    )
    with_children = nodes.join(
        forests.selectExpr("cut AS name", "children", "salts"), "name", "left"
    )
    parents = with_children.selectExpr(
        "name AS parent", "explode(salts) AS salt", "conv_id AS parent_conv_id"
    )
    return (
        with_children.join(descendant_totals, "name", "left")
        .join(parents, ["parent", "salt"], "left")
        .selectExpr(
            *(
                "name",
                "parent",
                "depth",
                "n_words",
                "conv_id",
                "parent_conv_id",
                "n_convs",
                "n_ends",
            ),
            "coalesce(children, 0) AS n_children",
            "own_leaves + coalesce(leaves, 0) AS n_leaves",
            "own_saved + coalesce(saved, 0) AS saved_tokens",
        )
    )
