"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector has a home bucket in every hash table and probes a few
more, and two vectors are a candidate pair if one probes the other's home bucket. Buckets are processed in two passes:
the first uses compact sign sketches to drop vectors with no close neighbour, and the second verifies those that remain.

An oversized bucket is split into tiles of bounded size. A tile emits a link count per vector and a spanning forest,
never its pairs. Members of a core, a tight cluster of near duplicates, skip pairwise comparison, since ``cores`` proves
their links from one cosine each. Only a cluster too loose for that proof has quadratic cost.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs
from candlemill.llm.batches import (
    to_binary_array,
    byte_view,
    to_scaled_matrix,
    rebatch_by_group,
)
from candlemill.llm.cores import find_cores
from candlemill.llm.joins import (
    replicate_to_unresolved_tiles,
    compute_salt,
    with_group_aggregates,
)
from candlemill.llm.polytope import MAX_TABLES, PolytopeHasher, fit_hasher
from candlemill.operators.graph import connected_components
from candlemill.operators.ranking import top_per_group
from candlemill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MIN_COSINE = 0.9
BLOCK_VECTORS = 512
SAMPLE_VECTORS = 1000
MAX_LENGTHS = 32

_DRAWS = 1 << 48
_HASHED_VALUES = 1 << 17
_TILE = ("bucket", "low", "high")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    probes: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
    sample_vectors: int = SAMPLE_VECTORS,
    max_lengths: int = MAX_LENGTHS,
    max_tables: int = MAX_TABLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the search finds them and their double-precision cosine similarity is at least
    ``min_cosine``. ``recall`` is the fraction of pairs found at exactly that threshold; it is higher for closer pairs,
    and identical vectors are always found. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    minimum id in the row's connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links, and vectors of
    different dimensions are never linked. Rows with duplicate ids count as separate vectors. A row with a null id has
    no links and null ``component_id`` and ``kept``. Empty input returns no rows, and other columns are ignored.

    One hasher per dimension is fitted on at most ``sample_vectors`` vectors and then applied to all of them. Raises an
    error if there are more than ``max_lengths`` distinct dimensions or ``recall`` needs over ``max_tables`` tables.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    vector = F.col(vector_column)
    if vectors.schema[vector_column].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    df = vectors.select(F.col(id_column).alias("vec_id"), vector.alias("vector"))
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("vector"))
    fingerprint = F.when(
        is_valid, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    )
    df = df.withColumns({"fingerprint": fingerprint, "salt": compute_salt("vec_id")})

    grouped = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint", "vector")
    deduplicated = grouped.agg(
        *exprs(
            "min(vec_id) AS lowest", "count(*) AS copies", "collect_set(salt) AS salts"
        )
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    hashers = {
        sample.shape[1]: fit_hasher(
            sample, count, probes, min_cosine, recall, seed, max_tables
        )
        for sample, count in _sample_by_dimension(nodes, sample_vectors, max_lengths)
    }
    edges = materialize(_find_verified_links(nodes, hashers, min_cosine, block_vectors))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.drop("vector")
        .join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
    )
    linked = linked.withColumn("component", F.coalesce("component", "node"))
    clusters = with_group_aggregates(
        linked, ["component"], "node", F.min("lowest").alias("component_id")
    ).selectExpr(
        "fingerprint",
        "explode(salts) AS salt",
        "component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    labelled = df.join(clusters, ["fingerprint", "salt"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return labelled.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all elements are finite and at least one is nonzero.

    NaN sorts above infinity, so checking the minimum and maximum is enough.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        F.get(F.sort_array(vector), 0).isNotNull()
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _sample_by_dimension(
    nodes: DataFrame, size: int, max_lengths: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield a hash-based sample and the total vector count for each dimension.

    The scan is prefiltered to about twice the sample size.
    """
    hashed = nodes.selectExpr(
        "size(vector) AS length",
        f"pmod(xxhash64(fingerprint), {_DRAWS}) AS draw",
        "vector",
    )
    counts = dict(hashed.groupBy("length").count().limit(max_lengths + 1).collect())
    if len(counts) > max_lengths:
        raise ValueError(f"the vectors have more than {max_lengths} different lengths")
    filters = (
        f"length = {length} AND draw < {2 * size * _DRAWS // count}"
        for length, count in counts.items()
    )
    samples = top_per_group(
        hashed.filter(" OR ".join(["false", *filters])),
        ["length"],
        "draw",
        size,
        "rank",
    ).toArrow()
    for length, count in counts.items():
        sample = samples.filter(samples["length"].to_numpy() == length).sort_by("rank")
        yield (
            to_scaled_matrix(sample["vector"].combine_chunks())
            if len(sample)
            else np.empty((0, length))
        ), count


def _find_verified_links(
    nodes: DataFrame,
    hashers: Mapping[int, PolytopeHasher],
    min_cosine: float,
    block_vectors: int,
) -> DataFrame:
    """Return each ``node``'s link count (``links``) and minimum reachable node (``other``) per tile or core."""
    schema = "bucket long, node long, is_own boolean, sketch binary, max_bits int"
    entries = materialize(
        nodes.select("node", "vector").mapInArrow(
            functools.partial(_assign_buckets, hashers), schema
        )
    )
    oversized_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > block_vectors)
    )
    oversized_entries = entries.join(oversized_buckets, "bucket")
    cores = materialize(find_cores(oversized_entries, nodes, min_cosine, block_vectors))
    single_tile_columns = {
        "core": F.col("node"),
        **dict.fromkeys(("block", "low", "high"), F.lit(0)),
    }
    unsplit = entries.join(oversized_buckets, "bucket", "left_anti").withColumns(
        single_tile_columns
    )
    tiled = unsplit.union(
        _cut_into_tiles(oversized_entries, cores, block_vectors).select(unsplit.columns)
    )

    def repartition_by_tile(df: DataFrame) -> DataFrame:
        # Tile cost is quadratic in row count, so Spark must not coalesce these partitions by byte size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(num_partitions, *_TILE).sortWithinPartitions(
            *_TILE, "block"
        )

    candidate_schema = "bucket long, low int, high int, block int, node long"
    candidates = repartition_by_tile(tiled).mapInArrow(
        _filter_by_sketch, candidate_schema
    )
    verify = functools.partial(_verify_candidates, hashers, min_cosine)
    # Members of the same core also collide in small buckets, where the sketch filter does not know their core.
    node_data = nodes.join(cores, "node", "left").selectExpr(
        "node", "copies", "vector", "coalesce(core, node) AS core"
    )
    candidate_vectors = candidates.join(node_data, "node")
    cross_core_links = repartition_by_tile(candidate_vectors).mapInArrow(
        verify, "node long, links long, other long"
    )
    return cross_core_links.unionByName(cores.withColumnRenamed("core", "other"))


def _cut_into_tiles(
    crowds: DataFrame, cores: DataFrame, block_vectors: int
) -> DataFrame:
    """Split each oversized bucket into tiles that cover all pairs of entries except those within its largest core."""
    labelled = crowds.join(cores.select("node", "core"), "node", "left")
    core_sizes = labelled.groupBy("bucket", "core").agg(F.count("core").alias("size"))
    largest_cores = materialize(
        core_sizes.groupBy("bucket").agg(
            F.max(F.struct("size", "core")).alias("largest")
        )
    )
    entries = labelled.join(largest_cores, "bucket").withColumn(
        "core", F.coalesce("core", "node")
    )
    return replicate_to_unresolved_tiles(
        entries,
        "node",
        is_settled=F.col("core").eqNullSafe(F.col("largest.core")),
        settled_blocks=F.ceil(F.col("largest.size") / block_vectors),
        loose_blocks=F.ceil((F.col("count") - F.col("largest.size")) / block_vectors),
    )


def _iter_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a scaled matrix for each chunk of vectors with the same dimension."""
    lengths = vectors.value_lengths().to_numpy()
    for dimension in np.unique(lengths):
        rows = np.flatnonzero(lengths == dimension)
        for chunk in np.array_split(
            rows, min(len(rows), len(rows) * int(dimension) // _HASHED_VALUES + 1)
        ):
            yield chunk, to_scaled_matrix(vectors.take(chunk))


def _assign_buckets(
    hashers: Mapping[int, PolytopeHasher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in _iter_matrices(batch["vector"]):
            hasher = hashers[matrix.shape[1]]
            keys = hasher.buckets(matrix)
            sketches = hasher.sketches(matrix)
            row, _, probe = np.indices(keys.shape).reshape(3, -1)
            entries = {
                "bucket": keys.ravel(),
                "node": batch["node"].take(rows[row]),
                "is_own": probe == 0,
            }
            packed = to_binary_array(
                sketches[row].tobytes(), np.arange(len(row) + 1) * sketches.shape[1]
            )
            max_bits = np.full(len(row), hasher.max_differing_bits, np.int32)
            yield pa.record_batch(
                {**entries, "sketch": packed.cast(pa.binary()), "max_bits": max_bits}
            )


def _split_tile_blocks(
    batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices of each tile's low and high blocks. They are equal if a block is paired with itself."""
    block, low, high = (batch[name].to_numpy() for name in ("block", "low", "high"))
    for rows in tiles:
        if low[rows.start] == high[rows.start]:
            yield rows, rows
        elif block[rows.start] != block[rows.stop - 1]:
            boundary = rows.start + int(np.searchsorted(block[rows], high[rows.start]))
            yield slice(rows.start, boundary), slice(boundary, rows.stop)


def _filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep entries whose sketch is within the Hamming distance threshold of an entry from another core.

    The bucket must be the home bucket of at least one of the two entries.
    """
    for batch, tiles in rebatch_by_group(batches, *_TILE):
        words = _sketches_to_words(batch["sketch"])
        max_bits = batch["max_bits"].to_numpy()
        cores = batch["core"].to_numpy()
        is_home = batch["is_own"].to_numpy(zero_copy_only=False)
        keep = np.zeros(batch.num_rows, bool)
        for sides in _split_tile_blocks(batch, tiles):
            for home_side, probe_side in (
                [sides] if sides[0] == sides[1] else [sides, sides[::-1]]
            ):
                home_rows = home_side.start + np.flatnonzero(is_home[home_side])
                bit_diffs = np.bitwise_count(
                    words.take(home_rows, axis=1)[:, :, None]
                    ^ words[:, None, probe_side]
                )
                is_close = (
                    bit_diffs.sum(axis=0, dtype=np.uint16) <= max_bits[home_side.start]
                )
                is_close &= cores[home_rows, None] != cores[probe_side]
                keep[home_rows] |= is_close.any(axis=1)
                keep[probe_side] |= is_close.any(axis=0)
        yield batch.select([*_TILE, "block", "node"]).filter(keep)


def _sketches_to_words(sketches: pa.Array) -> np.ndarray:
    """Convert each sketch to a column of 64-bit words, zero-padding shorter sketches from other vector dimensions."""
    data, offsets = byte_view(sketches)
    has_data = np.arange(0, np.diff(offsets).max(), 8) < np.diff(offsets)[:, None]
    words = np.zeros(has_data.shape, np.uint64)
    words[has_data] = np.frombuffer(data, np.uint64)
    return np.ascontiguousarray(words.T)


def _verify_candidates(
    hashers: Mapping[int, PolytopeHasher],
    min_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in rebatch_by_group(batches, *_TILE):
        nodes, cores, copies, buckets = (
            batch[name].to_numpy() for name in ("node", "core", "copies", "bucket")
        )
        keys: dict[int, np.ndarray] = {}
        for rows, matrix in _iter_matrices(batch["vector"]):
            keys.update(zip(rows.tolist(), hashers[matrix.shape[1]].buckets(matrix)))
        link_counts = np.zeros(len(nodes), np.int64)
        min_labels = nodes.copy()
        for left, right in _split_tile_blocks(batch, tiles):
            rows = slice(left.start, right.stop)
            matrix = to_scaled_matrix(batch["vector"][rows])
            src, dst = _find_similar_pairs(
                matrix, cores[rows], left.stop - left.start, min_cosine
            )
            if len(src):
                tile_keys = np.array(
                    [keys[row] for row in range(rows.start, rows.stop)]
                )
                src, dst = _deduplicate_candidate_pairs(
                    buckets[rows.start], tile_keys, src, dst
                )
                np.add.at(link_counts[rows], src, copies[rows][dst])
                np.add.at(link_counts[rows], dst, copies[rows][src])
                _propagate_min_labels(min_labels[rows], src, dst)
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "other": min_labels}
        ).filter(link_counts > 0)


def _find_similar_pairs(
    matrix: np.ndarray, cores: np.ndarray, num_left: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of cross-core pairs with cosine similarity of at least ``min_cosine``.

    The first ``num_left`` rows are compared with the remaining rows, or with each other if none remain.
    """
    offset = num_left % len(matrix)
    norms = np.sqrt(np.square(matrix).sum(axis=1))
    is_close = (
        matrix[:num_left]
        @ matrix[offset:].T
        / np.outer(norms[:num_left], norms[offset:])
        >= min_cosine
    )
    is_close &= cores[:num_left, None] != cores[offset:]
    src, dst = np.nonzero(is_close if offset else np.triu(is_close, 1))
    return src, dst + offset


def _deduplicate_candidate_pairs(
    bucket: int, keys: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep candidate pairs that occur in no earlier hash table or lower bucket, so each link is counted once."""
    current_table = int(np.argmax((keys[0] == bucket).any(axis=1)))
    for table in range(current_table + 1):
        # probed[a, b] is true if vector b probes the home bucket of vector a.
        home_keys = keys[:, table, 0]
        probed = np.logical_or.reduce(
            [home_keys[:, None] == probe for probe in keys[:, table].T]
        )
        src_probed = probed[src, dst]
        dst_probed = probed[dst, src]
        if table < current_table:
            keep = ~(src_probed | dst_probed)
        else:
            prefer_src = src_probed & (~dst_probed | (home_keys[src] <= home_keys[dst]))
            keep = (src_probed | dst_probed) & (
                np.where(prefer_src, home_keys[src], home_keys[dst]) == bucket
            )
        src, dst = src[keep], dst[keep]
        if not len(src):
            break
    return src, dst


def _propagate_min_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Update ``labels`` in place so that each row has the minimum label in its connected component."""
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
