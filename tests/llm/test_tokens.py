"""Test token counts and IDs against the Hugging Face tokenizers library."""

from __future__ import annotations

import json
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.tokens import count_tokens, load_encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    generate_text,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sStdmlrve1٣²é中😀.!-",
    "'s",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    " the",
    "aaaa",
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def actual_token_ids(texts: list[str], path: str = BYTE_BPE) -> list[list[int]]:
    ids, offsets = load_encoder(path).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        min_size=1,
        max_size=6,
    )
)
def test_ids_and_counts_match_reference_tokenizer(texts):
    expected = [reference_token_ids(text) for text in texts]
    assert actual_token_ids(texts) == expected
    assert load_encoder(BYTE_BPE).count(pa.array(texts))[1].tolist() == [
        len(ids) for ids in expected
    ]


def test_unicode_pretokenization_matches_reference_tokenizer():
    code_points = [
        cp
        for cp in range(0, sys.maxunicode, 7)
        if not 0xD800 <= cp < 0xE000 and cp < 0x34000
    ]
    texts = [
        "".join(f"a{chr(cp)}1{chr(cp)}. {chr(cp)}" for cp in chunk)
        for chunk in np.array_split(code_points, 50)
    ]
    pretokens, offsets = load_encoder(BYTE_BPE).split(pa.array(texts))
    assert np.diff(offsets).tolist() == [
        len(REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)) for text in texts
    ]


def test_long_pretokens_are_merged_without_splitting():
    rng = random.Random(1)
    texts = [
        "a" * 47,
        "a" * 48,
        "a" * 49,
        "-" * 5000,
        " " * 3000 + "x",
        "".join(rng.choices("abcdeé", k=200_000)),
    ]
    assert actual_token_ids(texts) == [reference_token_ids(text) for text in texts]


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges(tmp_path):
    spec = json.loads(REFERENCE_TOKENIZER.to_str())
    alphabet = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if len(token) == 1
    }
    spec["model"] |= {
        "vocab": alphabet | {"bc": 256, "ab": 257, "abc": 258},
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    assert b"abc" not in load_encoder(str(path)).whole_tokens.to_pylist()
    assert actual_token_ids(["abc", "ab"], str(path)) == [[alphabet["a"], 256], [257]]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(resolve_tokenizer_path("word_bpe_49k.json"))


def test_handles_edge_cases_and_column_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "the cat",
        "the cat",
        generate_text(random.Random(2), 1000) * 800,
    ]
    docs = make_documents_df(spark, texts, [None] * len(texts)).withColumns(
        {"n_tokens": F.lit("old"), "other": F.lit(1)}
    )
    rows = count_tokens(docs, BYTE_BPE).drop("text").collect()
    assert [(row.n_bytes, row.n_tokens, row.other) for row in rows] == [
        (len((text or "").encode()), len(reference_token_ids(text)), 1)
        for text in texts
    ]
    assert (rows[-2].n_pretokens, rows[-2].n_whole) == (2, 2)
    assert count_tokens(docs.limit(0), BYTE_BPE).collect() == []


def test_query_counts_tokens_for_all_documents_without_shuffle(spark, sample_dir):
    result = queries.count_document_tokens(spark, sample_dir)
    assert "Exchange" not in physical_plan(result)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    counts = {doc.doc_id: len(reference_token_ids(doc.text)) for doc in docs}
    assert {row.doc_id: (row.n_tokens, row.over_limit) for row in result.collect()} == {
        doc_id: (count, count > 512) for doc_id, count in counts.items()
    }
