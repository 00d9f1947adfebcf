"""Tests that sequence packing follows the sum-of-squares heuristic and preserves every token."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    generate_text,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)


def document_bytes(text: str | None) -> bytes:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    ).tobytes()


def sequence_lengths(pieces, window: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0 and fit the window."""
    lengths: defaultdict[int, int] = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window
    return list(lengths.values())


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels):
        return sum(
            count**2
            for level, count in Counter(fill_levels.values()).items()
            if level < 12
        )

    packer, fill_levels = SumOfSquaresPacker(12), {}
    for length in lengths:
        candidates = [
            fill_levels | {key: level + length}
            for key, level in [*fill_levels.items(), ("new", 0)]
            if level + length <= 12
        ]
        window_id, offset = packer.place(length)
        assert offset == fill_levels.get(window_id, 0)
        fill_levels[window_id] = offset + length
        assert sum_of_squares(fill_levels) == min(map(sum_of_squares, candidates))


def test_sum_of_squares_differs_from_best_fit():
    packer = SumOfSquaresPacker(10)
    assert [packer.place(length)[1] for length in (9, 9, 7, 4, 2)] == [0, 0, 0, 0, 4]


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        " the" * 63,
        " the" * 64,
        generate_text(rng, 30_000),
        *(generate_text(rng, n) for n in range(60)),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"ids": F.lit("old"), "partition": F.lit("x"), "length": F.lit(1)}
    )
    pieces = pack_documents(docs_df, BYTE_BPE, end_id=1, window=64).collect()
    sequence_lengths(pieces, 64)
    reassembled: defaultdict[int, bytes] = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(reassembled[piece.doc_id]),
            len(piece.ids),
        )
        assert piece.length == 64 or piece.start + piece.length == piece.doc_tokens
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == dict(enumerate(map(document_bytes, texts)))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = make_documents_df(spark, ["a b", "a b", "c"], [7, 7, None])
    assert Counter(
        row.doc_id for row in pack_documents(docs_df, BYTE_BPE, 1).collect()
    ) == {7: 2, None: 1}
    assert pack_documents(docs_df.limit(0), BYTE_BPE, 1).collect() == []


def test_packing_is_independent_of_row_order_within_partition(spark):
    texts = [generate_text(random.Random(n), n) for n in range(80)]
    original_df = make_documents_df(spark, texts)
    reversed_df = make_documents_df(spark, texts[::-1], range(79, -1, -1))
    first, second = (
        pack_documents(docs_df.coalesce(1), BYTE_BPE, 1, window=128).collect()
        for docs_df in (original_df, reversed_df)
    )
    assert first == second


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, serialize_ids(7)),
        (0, 0, 2, serialize_ids(5, 6)),
        (1, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert sorted(
        map(tuple, assemble_sequences(pieces_df, pad_id=9, window=8).collect())
    ) == [
        (0, 3, 5, [0, 2], serialize_ids(5, 6, 7, 9, 9, 9, 9, 9)),
        (1, 4, 0, [0], serialize_ids(1, 2, 3, 4)),
    ]


def test_query_packs_sample_with_high_utilization_without_shuffle(spark, sample_dir):
    result_df = queries.get_packed_pieces(spark, sample_dir)
    assert "Exchange" not in physical_plan(result_df)
    bytes_by_doc_id = {
        doc.doc_id: document_bytes(doc.text)
        for doc in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    pieces = result_df.collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            bytes_by_doc_id[piece.doc_id][
                4 * piece.start : 4 * (piece.start + piece.length)
            ]
        )
    lengths = sequence_lengths(pieces, 2048)
    assert 4 * sum(lengths) == sum(map(len, bytes_by_doc_id.values()))
    assert sum(lengths) > 0.98 * 2048 * len(lengths)
