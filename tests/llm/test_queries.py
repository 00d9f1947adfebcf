"""Test queries against their reference SQL where it exists, and the join helpers against standard joins."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from candlemill import llm
from candlemill.llm import joins, queries
from tests.comparison import assert_same_rows, run_duckdb


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archive_round_trip, queries.ARCHIVE_ROUND_TRIP_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["archive", "near_duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_rows(
        query(spark, sample_dir).toArrow(), run_duckdb(sql, Path(sample_dir))
    )


def test_exclude_ids_preserves_nulls_and_column_order(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", None), ("d", 2)], "name string, id int"
    )
    assert sorted(
        map(tuple, joins.exclude_ids(df, "id", spark.range(2, 5)).collect())
    ) == [("a", 1), ("c", None)]


def test_group_aggregates_spread_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(8000).withColumn("key", F.expr("if(id < 7990, 0, id)"))
    result = joins.with_group_aggregates(df, ["key"], "id", F.max("id").alias("top"))
    partition_counts = (
        result.filter("top = greatest(key, 7989)")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 8000
        and max(row["count"] for row in partition_counts) < 1500
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    task_code = [
        llm.capture_index._find_lines,
        llm.suffix_automaton.ItemAutomaton,
        llm.suffix_automaton._build_automaton_batches,
        llm.cores._assign_cores,
        llm.embeddings._verify_candidates,
        llm.extraction.main_text,
        llm.jaccard._link_tiles,
        llm.jaccard_cells._emit_prefix_postings,
        llm.language.LanguageModel,
        llm.packing._split_and_pack,
        llm.periodic_runs._collapse_texts,
        llm.sampler.Sampler,
        llm.ngram_shards.deal_ngrams,
        llm.digests._iter_group_digests,
        llm.polytope.PolytopeHasher,
        llm.quality.QualityModel,
        llm.tokens.FastPathEncoder,
        llm.warc._read_records,
    ]
    load_script = "import pickle, sys; sys.modules['candlemill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=cloudpickle.dumps(task_code),
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
