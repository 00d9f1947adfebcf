"""Transitive closures via iterative joins. Iterations are checkpointed to truncate plans and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.session import checkpoint_dataframe


def ancestors(edges: DataFrame) -> DataFrame:
    """Return all (node, ancestor) pairs, including self-pairs, from a table of distinct nodes and their parents.

    Traversal stops at a parent that is not a node, and cycles are allowed. Uses pointer jumping, so each iteration
    doubles the distance covered.
    """
    paths = edges.selectExpr("node", "array(node) AS path", "parent AS next")
    while not paths.filter("next IS NOT NULL").isEmpty():
        next_paths = paths.selectExpr("node AS next", "path AS rest", "next AS beyond")
        paths = checkpoint_dataframe(
            paths.join(next_paths, "next", "left")
            .selectExpr(
                "node", "coalesce(array_union(path, rest), path) AS path", "beyond"
            )
            .selectExpr(
                "node", "path", "if(array_contains(path, beyond), NULL, beyond) AS next"
            )
        )
    return paths.selectExpr("node", "explode(path) AS ancestor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, the minimum node reachable over undirected (node, other) edges.

    The minimum node of each component is omitted. Implements the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which takes roughly O(log n) iterations even on long chains.
    """
    edges = checkpoint_dataframe(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_small_star(_large_star(edges)))
    return edges.selectExpr("node", "other AS component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    oriented = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return oriented.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*exprs("min(other) AS lowest", "count(*) AS degree"))
    )
    return nodes.filter("lowest < node AND degree > 1").isEmpty()


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``, salting the join to spread high-degree nodes across tasks."""
    salted = edges.selectExpr("*", "pmod(hash(other), 64) AS salt")
    min_neighbours = salted.groupBy("node").agg(
        *exprs("min(other) AS lowest", "collect_set(salt) AS salts")
    )
    return salted.join(
        min_neighbours.withColumn("salt", F.explode("salts")).drop("salts"),
        ["node", "salt"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = _with_lowest_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(node, lowest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _canonicalize_edges(
        _with_lowest_neighbour(edges).selectExpr(
            "stack(2, node, lowest, other, lowest) AS (node, other)"
        )
    )
