"""Find cores: embedding clusters in which every pair provably links, using one exact cosine per member.

Angular distance obeys the triangle inequality, so any two vectors within half the threshold angle of a centroid are
linked. Centroids are estimated from oversized hash buckets, where any large cluster of near duplicates must appear.
They are heuristic: a poor centroid leaves more pairs to compare but never produces a false positive.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.llm.batches import to_scaled_matrix, rebatch_by_group
from candlemill.llm.joins import with_group_aggregates
from candlemill.llm.words import splitmix64
from candlemill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate sample size per bucket. The sample is replicated to every block so all compute the same centroids.
_BUCKET_SAMPLE_SIZE = 64
# Safety margin on the half-angle threshold, well above floating-point rounding error.
_COSINE_MARGIN = 1e-9


def find_cores(
    oversized_entries: DataFrame,
    nodes: DataFrame,
    min_cosine: float,
    block_vectors: int,
) -> DataFrame:
    """Return each core member's ``node``, its ``core`` (the lowest node id in it) and its ``links`` within that core.

    ``oversized_entries`` lists the ``node``s of each oversized ``bucket`` with the bucket's ``count``. ``nodes`` has
    each node's ``vector`` and ``copies``. Only a node's largest bucket is considered, so it joins at most one core.
    """
    largest_buckets = (
        oversized_entries.groupBy("node")
        .agg(F.max(F.struct("count", "bucket")).alias("at"))
        .select("node", "at.*")
    )
    num_blocks = F.ceil(F.col("count") / block_vectors).cast("int")
    assigned = largest_buckets.join(
        nodes.select("node", "copies", "vector"), "node"
    ).withColumns(
        {
            "home": F.pmod(F.hash("node"), num_blocks),
            "is_scout": F.pmod(F.xxhash64("node"), F.col("count"))
            < _BUCKET_SAMPLE_SIZE,
        }
    )
    target_blocks = F.when(
        F.col("is_scout"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array("home"))
    by_block = assigned.withColumn("block", F.explode(target_blocks)).repartition(
        "bucket", "block"
    )
    members = by_block.sortWithinPartitions("bucket", "block", "node").mapInArrow(
        functools.partial(_assign_cores, min_cosine),
        "node long, copies long, centre long",
    )
    aggregates = exprs("min(node) AS core", "sum(copies) AS total")
    cores = with_group_aggregates(materialize(members), ["centre"], "node", *aggregates)
    return cores.selectExpr("node", "core", "total - copies AS links")


def _assign_cores(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to the first centroid of its bucket within half the threshold angle, if any."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _COSINE_MARGIN
    for batch, blocks in rebatch_by_group(batches, "bucket", "block"):
        for block in (batch[rows] for rows in blocks):
            vectors = to_scaled_matrix(block["vector"])
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            is_sampled = block["is_scout"].to_numpy(zero_copy_only=False)
            unassigned = block["home"].to_numpy() == block["block"].to_numpy()
            for centroid_id, centroid in _compute_centroids(
                block["node"].to_numpy()[is_sampled], vectors[is_sampled], min_cosine
            ):
                is_member = unassigned & (vectors @ centroid >= half_angle_cosine)
                unassigned &= ~is_member
                members = block.select(["node", "copies"]).filter(is_member)
                yield members.append_column(
                    "centre", pa.array(np.full(len(members), centroid_id))
                )


def _compute_centroids(
    nodes: np.ndarray, vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.int64, np.ndarray]]:
    """Greedily cluster the sample, largest cluster first, and yield each one's member hash and unit centroid."""
    adjacency = vectors @ vectors.T >= min_cosine
    while (degrees := adjacency.sum(axis=1)).max(initial=0) > 1:
        cluster = np.flatnonzero(adjacency[degrees.argmax()])
        adjacency[cluster, :] = adjacency[:, cluster] = False
        vector_sum = vectors[cluster].sum(axis=0)
        yield splitmix64(nodes[cluster]).view(
            np.int64
        ).sum(), vector_sum / np.linalg.norm(vector_sum)
