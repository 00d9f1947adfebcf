"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Exact duplicates are linked by digest and reduced to one representative. ``jaccard_cells`` assigns the distinct texts
to cells so that every similar pair shares a cell. Within each cell, a ``count_tree`` prunes pairs by overlap bounds
and verifies the remaining candidates. Tasks emit only edges that merge components, so the edge count is linear in the
cluster size. Spark then computes the connected components.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.key_filter import maybe_among
from candlemill.llm.batches import iter_slices, text_or_empty, rebatch_by_group
from candlemill.llm.count_tree import CountVectorTree
from candlemill.llm.jaccard_cells import Similarity, count_shingles, assign_cells
from candlemill.llm.joins import (
    replicate_to_unresolved_tiles,
    replicate_to_tiles,
    with_group_aggregates,
    exclude_ids,
)
from candlemill.llm.shingles import compute_shingle_hashes
from candlemill.operators.graph import connected_components
from candlemill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Cells are split into blocks of about this many shingles. A tree holds at most two blocks.
BLOCK_SHINGLES = 1 << 19
COMMON_SHINGLE_COUNT = 1 << 16

# Fixed weight added to each document's shingle count, which caps blocks of short texts at about 2000 documents.
_DOCUMENT_OVERHEAD = 256
# About this many documents per multi-block cell are replicated to all its blocks to connect large duplicate clusters.
_CELL_SAMPLE_SIZE = 8
_TILE_KEYS = ("cell", "low", "high")


def cluster_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
    common_shingle_count: int = COMMON_SHINGLE_COUNT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in the cluster) for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``. Shingles are
    compared by 64-bit hash. A text with fewer than ``shingle_words`` words is one shingle; a null or blank text has
    none and is never linked. Ids must be integers. Rows with the same id share their links, and rows with a null id
    have no links and a null component. Other columns are ignored, and empty input produces no rows. Very long texts
    are processed in full, using about twenty times their size in memory. ``block_shingles`` and
    ``common_shingle_count`` only tune task size and never affect the result.
    """
    similarity = Similarity(shingle_words, min_percent)
    texts = _fingerprint_texts(docs, F.col(id_column).cast("long"), text_column)
    shingle_counts, sketch = count_shingles(texts, similarity)
    valid_docs = shingle_counts.filter("doc_id IS NOT NULL AND size > 0").distinct()
    canonical_mapping = materialize(
        with_group_aggregates(
            valid_docs, ["digest"], "doc_id", F.min("doc_id").alias("original")
        )
    )
    assignments = assign_cells(
        texts.filter("doc_id IS NOT NULL"), sketch, similarity, common_shingle_count
    )
    canonical_docs = canonical_mapping.filter("doc_id = original").drop("original")
    members = materialize(
        _with_block_counts(
            assignments.join(canonical_docs, ["id", "size"]), block_shingles
        )
    )

    duplicate_links = canonical_mapping.filter("doc_id <> original").selectExpr(
        "doc_id AS node", "original AS other"
    )
    components = connected_components(
        _find_links(_build_intra_block_tiles(members), texts, similarity).union(
            duplicate_links
        )
    )
    multi_block_cells = members.filter("blocks > 1")
    if not multi_block_cells.isEmpty():
        cross_block_tiles = materialize(
            _build_cross_block_tiles(multi_block_cells, components, block_shingles)
        )
        if not cross_block_tiles.isEmpty():
            components = connected_components(
                _find_links(cross_block_tiles, texts, similarity).union(components)
            )
    labelled = shingle_counts.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, unchanged. If several rows share that id, keep one.

    All rows with a null id are retained. ``options`` are passed to ``cluster_near_duplicates``.
    """
    clusters = cluster_near_duplicates(docs, id_column=id_column, **options).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = clusters.groupBy("doc_id").agg(
        F.expr("min(component_id) < doc_id AS is_copy"), F.count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.filter("is_copy OR rows > 1"))
    retained_docs = exclude_ids(docs, id_column, affected_ids.select("doc_id"))
    repeated_ids = affected_ids.filter("NOT is_copy").select(
        F.col("doc_id").alias(id_column)
    )
    if repeated_ids.isEmpty():
        return retained_docs
    max_row = F.max_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return retained_docs.unionByName(
        docs.join(repeated_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(max_row)
        .select("row.*")
    )


def count_links(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
    common_shingle_count: int = COMMON_SHINGLE_COUNT,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links`` (the number of other rows directly linked to it) for each input row.

    Links are defined as in ``cluster_near_duplicates``, but ids are ignored, so they may be null or duplicated.
    Identical texts are deduplicated before comparison. Every link between distinct texts must be verified to be
    counted, so the cost is quadratic in the cluster size, although task size remains bounded.
    """
    similarity = Similarity(shingle_words, min_percent)
    texts = _fingerprint_texts(docs, F.col(id_column), text_column)
    shingle_counts, sketch = count_shingles(texts, similarity)
    doc_stats = materialize(
        with_group_aggregates(
            shingle_counts, ["digest"], "doc_id", F.expr("count_if(size > 0) AS copies")
        )
    )

    distinct_texts = doc_stats.select("id", "size", "digest", "copies").distinct()
    assignments = assign_cells(texts, sketch, similarity, common_shingle_count).join(
        distinct_texts, ["id", "size"]
    )
    cells_per_text = F.expr("collect_list(cell) OVER (PARTITION BY digest)")
    members = materialize(
        _with_block_counts(assignments, block_shingles).withColumn(
            "cells", cells_per_text
        )
    )
    tiles = _with_texts(
        replicate_to_tiles(members, _assign_block(F.col("blocks")), F.col("blocks")),
        texts,
        found_by="id",
    )
    partial_counts = tiles.mapInArrow(
        functools.partial(_count_tile_links, similarity), "digest binary, links long"
    )
    link_counts = materialize(
        partial_counts.groupBy("digest").agg(F.sum("links").alias("links"))
    )
    n_links = "greatest(copies - 1, 0) + coalesce(links, 0) AS n_links"
    return doc_stats.join(link_counts, "digest", "left").selectExpr("doc_id", n_links)


def _fingerprint_texts(docs: DataFrame, doc_id: Column, text_column: str) -> DataFrame:
    """Return each text with its SHA-256 ``digest`` and a shorter hash ``id`` used for cell assignment."""
    text = text_or_empty(text_column)
    digest = F.unhex(F.sha2(text, 256))
    return docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("id"),
        digest.alias("digest"),
        text.alias("text"),
    )


def _document_weight() -> Column:
    return F.col("size") + _DOCUMENT_OVERHEAD


def _required_block_count(weight: Column, block_shingles: int) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / block_shingles).cast("int")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("id"), num_blocks)


def _with_block_counts(cells: DataFrame, block_shingles: int) -> DataFrame:
    """Add per-cell ``documents`` and ``blocks`` counts to each row, and drop single-document cells."""
    aggregates = F.count("*").alias("documents"), _required_block_count(
        _document_weight(), block_shingles
    ).alias("blocks")
    return with_group_aggregates(cells, ["cell"], "id", *aggregates).filter(
        "documents > 1"
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build first-pass tiles, each holding one block plus a sample of its cell. Most cells have a single block."""
    is_sampled = F.pmod(F.xxhash64("id"), F.col("documents")) < _CELL_SAMPLE_SIZE
    target_blocks = F.when(is_sampled, F.expr("sequence(0, blocks - 1)")).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    replicated = members.withColumn("low", F.explode(target_blocks))
    return replicated.selectExpr(
        "doc_id", "digest", "doc_id AS label", "cell", "low", "low AS high"
    )


def _build_cross_block_tiles(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Build second-pass tiles, pairing documents outside a cell's largest component with every document in the cell.

    Pairs within that component are already connected, so a single large duplicate cluster needs no second pass.
    """
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.selectExpr(
        "doc_id", "id", "digest", "size", "cell", "coalesce(component, doc_id) AS label"
    )
    weighted = materialize(
        with_group_aggregates(
            labelled,
            ["cell", "label"],
            "id",
            F.sum(_document_weight()).alias("together"),
        )
    )
    largest_component = F.max(F.struct("together", "label")).alias("largest")
    cells = with_group_aggregates(
        weighted,
        ["cell"],
        "id",
        largest_component,
        F.sum(_document_weight()).alias("total"),
    )
    tiles = replicate_to_unresolved_tiles(
        cells,
        "id",
        is_settled=F.col("label") == F.col("largest.label"),
        settled_blocks=F.ceil(F.col("largest.together") / block_shingles),
        loose_blocks=F.ceil(
            (F.col("total") - F.col("largest.together")) / block_shingles
        ),
    )
    return tiles.select("doc_id", "digest", "label", *_TILE_KEYS)


def _with_texts(tiles: DataFrame, texts: DataFrame, found_by: str) -> DataFrame:
    """Join texts to tile rows and sort by tile. Prefilter on ``found_by`` to avoid shuffling texts that no tile uses."""
    filtered_texts = texts.filter(maybe_among(found_by, tiles.select(found_by))).select(
        "digest", "text"
    )
    # Duplicates are dropped map-side before the shuffle, and the join reuses that shuffle.
    return (
        tiles.join(filtered_texts.dropDuplicates(["digest"]), "digest")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _find_links(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    tiles_with_text = _with_texts(tiles, texts, found_by="doc_id").select(
        *_TILE_KEYS, "label", "text"
    )
    return tiles_with_text.mapInArrow(
        functools.partial(_link_tiles, similarity), "node long, other long"
    )


def _build_tile_trees(
    batch: pa.RecordBatch, tiles: list[slice], similarity: Similarity
) -> Iterator[tuple[slice, CountVectorTree]]:
    shingle_sets = []
    for chunk in iter_slices(batch["text"]):
        hashes, offsets = compute_shingle_hashes(batch["text"][chunk], similarity.width)
        shingle_sets += np.split(hashes, offsets[1:-1])
    return (
        (rows, CountVectorTree(shingle_sets[rows], similarity.percent))
        for rows in tiles
        if rows.stop - rows.start > 1
    )


def _link_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each label to the lowest label in its connected component within the tile."""
    for batch, tiles in rebatch_by_group(batches, *_TILE_KEYS):
        labels = batch["label"].to_numpy()
        merged_labels = labels.copy()
        for rows, tree in _build_tile_trees(batch, tiles, similarity):
            tree.merge_labels(merged_labels[rows])
        yield pa.record_batch({"node": labels, "other": merged_labels}).filter(
            labels != merged_labels
        )


def _count_tile_links(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each link exactly once: in the lowest cell both texts share, in the tile for their pair of blocks."""
    for batch, tiles in rebatch_by_group(batches, *_TILE_KEYS):
        members = batch.select([*_TILE_KEYS, "block", "cells", "copies"]).to_pylist()
        link_counts = np.zeros(len(members), np.int64)
        for rows, tree in _build_tile_trees(batch, tiles, similarity):
            for pair in tree.surviving_pairs():
                left, right = (members[rows.start + index] for index in pair)
                in_assigned_tile = {left["block"], right["block"]} == {
                    left["low"],
                    left["high"],
                }
                if (
                    in_assigned_tile
                    and min({*left["cells"]} & {*right["cells"]}) == left["cell"]
                    and tree.is_similar(*pair)
                ):
                    link_counts[rows][list(pair)] += right["copies"], left["copies"]
        yield pa.record_batch({"digest": batch["digest"], "links": link_counts}).filter(
            link_counts > 0
        )
