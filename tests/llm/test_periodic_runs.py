"""Tests that periodic run detection matches a brute-force search over all periods. All texts are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import periodic_runs, queries
from candlemill.llm.periodic_runs import iter_runs, find_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    generate_text,
)
from tests.llm.plain import reference_collapse, reference_runs

periodic_words = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 9)), max_size=8
).map(lambda segments: "".join(unit * repeats for unit, repeats in segments))


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_all_short_binary_sequences_match_brute_force():
    for words in itertools.chain.from_iterable(
        itertools.product("ab", repeat=length) for length in range(12)
    ):
        assert sorted(iter_runs(words, 2)) == sorted(reference_runs(words, 2))


@settings(max_examples=300, deadline=None)
@given(periodic_words, st.integers(1, 3), st.sampled_from([2, 5, 12]))
def test_nested_and_overlapping_runs_match_brute_force(words, repeats, min_words):
    assert sorted(iter_runs(words * repeats, min_words)) == sorted(
        reference_runs(words * repeats, min_words)
    )


@pytest.mark.parametrize("directly_compared", [1, 64])
@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(1500),
        [i.bit_count() % 2 for i in range(1500)],
        "ab" * 300 + "a" + "ab" * 300,
    ],
    ids=["Fibonacci", "Thue-Morse", "a slip in a loop"],
)
def test_texts_with_many_tandem_repeats_match_brute_force(
    monkeypatch, words, directly_compared
):
    monkeypatch.setattr(periodic_runs, "_DIRECTLY_COMPARED", directly_compared)
    assert sorted(iter_runs(words)) == sorted(reference_runs(words))


def test_detects_only_complete_tandem_repeats_across_periods_and_offsets():
    for period, offset in itertools.product(range(6, 140), range(0, 70, 3)):
        words = [*range(-offset, 0), *range(period), *range(period)]
        assert list(iter_runs(words)) == [(offset, 2 * period, period)]
        assert list(iter_runs(words[:-1])) == []


def test_run_is_yielded_as_soon_as_it_ends():
    stream = iter("ab" * 10 + "cdef")
    assert next(iter_runs(stream)) == (0, 20, 2) and list(stream) == list("def")


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 11,
        "ha\t" * 12,
        "ha\t" * 12,
        "Ha ha " * 5 + "Ha\x0bha\x0c",
        "a\xa0a " * 6 + "a " * 6,
    ]
    docs_df = make_documents_df(
        spark, [*texts, "x " * 200_000, f"{passage} " * 3]
    ).withColumn("runs", F.lit("mine"))
    result_df = find_runs(docs_df)
    *rows, repeated_word, repeated_passage = result_df.collect()
    for text, row in zip(texts, rows, strict=True):
        words = (text or "").encode().split()
        assert (row.runs, row.collapsed.encode()) == (
            reference_runs(words),
            b" ".join(reference_collapse(words)),
        )
    assert (repeated_word.runs, repeated_word.n_words, repeated_word.n_kept) == (
        [(0, 200_000, 1)],
        200_000,
        1,
    )
    assert (repeated_passage.runs, repeated_passage.collapsed) == (
        [(0, 120_000, 40_000)],
        passage,
    )
    assert (
        "Exchange" not in physical_plan(result_df)
        and find_runs(docs_df.limit(0)).collect() == []
    )


def test_report_breaks_longest_run_ties_by_earliest_start(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert queries.report_runs(
        make_documents_df(spark, ["x " + "a b c " * 4 + "a " + "d " * 13, None])
    ).collect() == [
        (0, 2, 1, 13, 3, 4333, sha256("1,13,3\n14,13,1\n"), sha256("x a b c d")),
        (1, 0, None, None, None, None, sha256(""), sha256("")),
    ]
