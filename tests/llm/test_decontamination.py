"""Tests that suffix automaton contamination detection agrees with brute-force n-gram matching."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from candlemill.llm.decontamination import decontaminate, find_contamination
from tests.event_log import recorded_tasks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    generate_text,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "window, automaton_bytes",
    [(1, 10_000), (4, 10_000), (5, 30), (6, 100), (13, 10_000)],
)
def test_matches_brute_force_on_heavily_overlapping_items(
    spark, window, automaton_bytes
):
    rng = random.Random(window)

    def random_text(num_words, alphabet):
        return "".join(
            rng.choice(alphabet) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(item_id, random_text(rng.randint(3, 18), "abé")) for item_id in range(12)]
    items += [
        (3, "d d"),
        (None, "É"),
        (20, None),
        (21, "..."),
        (22, items[0][1]),
        items[1],
        (23, items[2][1][6:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng.randint(0, 60), "aAbbééÉdz") for _ in range(200)),
    ]
    texts += [
        random_text(5, "ab") + item_text + random_text(5, "ab")
        for _, item_text in items[:12]
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        window,
        automaton_text_bytes=automaton_bytes,
    )
    rows = (
        result_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids", "contaminated")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        brute_force_contamination(text, items, window) for text in texts
    ]


def test_window_size_and_coverage_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(20)]
    passage = " ".join(words[:13])
    halves = [" ".join(words[:7]), " ".join(words[7:14])]
    texts = [
        " ".join(words[:12]),
        passage + " x" * 247,
        passage + " x" * 248,
        *halves,
        "é, " + "-".join(words[2:]).upper(),
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1),
        make_benchmark_df(spark, [(1, " ".join(words))]),
    )
    rows = result_df.collect()
    assert [(row.n_hit, row.longest_match, row.contaminated) for row in rows] == [
        (0, 0, False),
        (13, 13, True),
        (13, 13, False),
        (0, 0, False),
        (0, 0, False),
        (18, 18, True),
    ]
    assert [tuple(span) for span in rows[-1].spans] == [(1, 19, 3, len(texts[-1]))]
    assert "Exchange" not in physical_plan(result_df)


def test_drops_contaminated_documents_and_removes_long_spans(spark):
    rng = random.Random(5)
    item_text = generate_text(rng, 51, "bb")
    filler = generate_text(rng, 150_000)
    item_suffix = item_text.split(" ", 1)[1]
    texts = [
        item_text,
        f"é {item_text}. {filler} ({item_text})",
        f"{filler} {item_suffix}",
        None,
        "clean",
        "clean",
    ]
    docs = make_documents_df(spark, texts, [0, 1, 2, None, 4, 4]).withColumns(
        {"spans": F.lit("mine"), "row": F.lit(1)}
    )
    clean_df = decontaminate(docs, make_benchmark_df(spark, [(1, item_text)]))
    assert clean_df.columns == docs.columns
    expected = [
        (1, f"é \n. {filler} (\n)"),
        (2, texts[2]),
        (None, None),
        (4, "clean"),
        (4, "clean"),
    ]
    assert [tuple(row) for row in clean_df.collect()] == [
        (*row, "mine", 1) for row in expected
    ]


def test_multiple_automata_share_a_single_document_scan(spark):
    rng = random.Random(8)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(40)]
    docs = make_documents_df(spark, [" and ".join(text for _, text in items), "clean"])
    result_df = find_contamination(
        docs, make_benchmark_df(spark, items), automaton_text_bytes=1000
    )
    assert [
        (row.n_hit, row.longest_match, len(row.item_ids)) for row in result_df.collect()
    ] == [(800, 20, 40), (0, 0, 0)]
    assert (
        result_df.inputFiles() == []
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_benchmark_without_words_has_no_matches(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["one two", ""]),
        make_benchmark_df(spark, [(None, None), (1, "...")]),
    )
    assert [(row.n_words, row.n_hit) for row in result_df.collect()] == [(2, 0), (0, 0)]


def test_empty_tables(spark):
    docs = make_documents_df(spark, ["one two", None])
    benchmark_df = make_benchmark_df(spark, [(1, "one")])
    assert [
        (row.n_words, row.n_hit)
        for row in find_contamination(docs, benchmark_df.limit(0)).collect()
    ] == [(2, 0), (0, 0)]
    assert decontaminate(docs.limit(0), benchmark_df).collect() == []


def test_multiple_passes_materialize_only_matching_documents(spark, tmp_path):
    rng = random.Random(9)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(12)]
    docs = make_documents_df(
        spark,
        [
            " and ".join(text for _, text in items),
            *(generate_text(rng, 30) for _ in range(500)),
        ],
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        result_df = find_contamination(
            docs,
            make_benchmark_df(spark, items),
            automaton_text_bytes=600,
            automata_per_pass=1,
        )
        rows = result_df.orderBy("doc_id").collect()
    assert [(row.n_hit, len(row.item_ids)) for row in rows] == [
        (240, 12),
        *[(0, 0)] * 500,
    ]
    assert 0 < sum(task.rows_written for task in tasks) < 10
