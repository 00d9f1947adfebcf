"""Test that each pipeline stage removes the documents it targets and leaves clean documents unchanged."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.session import materialize, get_shared_folder
from tests.llm.corpora import apply_random_edits, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus: IDs 0-59 are clean, 60-69 are low quality, and 100+ are stage-specific cases."""
    rng = random.Random(12)
    root = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 55)
    texts = {
        doc_id: generate_text(rng, rng.randint(100, 900), "bb" if doc_id % 2 else "aa")
        for doc_id in range(60)
    }
    texts |= {
        doc_id: generate_text(rng, 80).upper().replace(" ", "!! ")
        for doc_id in range(60, 70)
    }
    texts |= {
        100: None,
        101: "",
        102: "12 345",
        103: "Мельница стоит у реки",
        104: "qqq zzz xxx kkk",
    }
    texts |= {
        105: base64.b64encode(rng.randbytes(900)).decode(),
        130: generate_text(rng, 500_000),
    }
    texts |= {110: texts[4], 111: apply_random_edits(rng, texts[4], 1)}
    texts |= {
        120: f"{generate_text(rng, 100)} {benchmark_text}",
        122: f"{generate_text(rng, 1500)} {benchmark_text}",
        None: generate_text(rng, 200),
    }
    rows = [
        (
            doc_id,
            text,
            "bb" if doc_id in range(1, 60, 2) else "aa",
            None,
            text and len(text) or None,
        )
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": spark.createDataFrame([*rows, rows[7]], DOCUMENTS_SCHEMA),
        "labels": spark.createDataFrame(
            [(n, int(n < 60)) for n in range(20, 66)], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("score", "row", "component_id", "contaminated", "ids")
        }
    )
    original = {row.doc_id: row for row in docs.collect()}
    expected_ids = set(original)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(100, 106), range(60, 70), (110, 111), [120]]
    ):
        filtered_docs = materialize(stage(spark, docs, folder))
        expected_ids -= set(removed_ids)
        assert (
            filtered_docs.dtypes == docs.dtypes
            and {row.doc_id for row in filtered_docs.collect()} == expected_ids
        )
        docs = filtered_docs
    rows = docs.collect()
    (trimmed,) = [row for row in rows if row != original[row.doc_id]]
    assert len(rows) == len(expected_ids) and (
        trimmed.doc_id,
        len(trimmed.text.split()),
        trimmed.n_chars,
    ) == (122, 1500, len(trimmed.text))


def test_full_run_packs_remaining_documents_and_cleans_up_intermediates(spark, folder):
    existing_paths = set(Path(get_shared_folder(spark)).glob("work-*/*"))
    by_document = corpus_pipeline.run(spark, folder).groupBy("doc_id", "doc_tokens")
    totals = by_document.agg(F.sum("length").alias("packed")).collect()
    assert {row.doc_id for row in totals} == {*range(60), 122, 130, None}
    assert (
        len(set(Path(get_shared_folder(spark)).glob("work-*/*")) - existing_paths) == 1
    )
    assert all(row.packed == row.doc_tokens for row in totals)


def test_empty_tables_produce_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_keeps_documents_with_tied_languages_and_labels(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "kari tomu", "aa", None, 9), (2, "kari tomu", "bb", None, 9)],
        DOCUMENTS_SCHEMA,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, str(tmp_path)).collect() == docs.collect()
