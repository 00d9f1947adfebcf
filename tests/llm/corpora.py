"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.tables import BYTE_BPE_FILE, MULTILINGUAL_PIECES_FILE
from candlemill.llm.tokens import resolve_tokenizer_path

BYTE_BPE = resolve_tokenizer_path(BYTE_BPE_FILE)
MULTILINGUAL_PIECES = resolve_tokenizer_path(MULTILINGUAL_PIECES_FILE)

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu ne sa lo vi".split(),
    "bb": "sch ung keit ber öl tz ach pf".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "!!! ???",
    "\x00\x01",
    "日本語のテキスト",
    "😀 emoji and　spaces",
    "İß ẞ",
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).coalesce(3)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def component_labels(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted((labels[src], labels[dst]))
            labels = [low if label == high else label for label in labels]
    return labels
