"""Read corpus tables for the predefined queries from a directory of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.batches import prefer_small_batches

# File names of the public vocabularies used by the queries, relative to the tokenizer directory.
BYTE_BPE_FILE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, such as ``documents`` or ``pages``, with a batch size suited to Python workers."""
    prefer_small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")
