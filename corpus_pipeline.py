"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return the ``documents`` schema.

Every stage returns an empty result for empty input and treats null text as empty. Only ``text`` and ``doc_id`` are
inspected, so any other column may be null. The first four stages pass extra columns through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm import decontamination, jaccard, language, quality
from candlemill.llm.queries import pack_for_training
from candlemill.llm.tables import MULTILINGUAL_PIECES_FILE, read_table
from candlemill.llm.tokens import resolve_tokenizer_path
from candlemill.session import WorkArea


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose most likely language outscores all other languages combined and the background model.

    This drops text with no letters, noise and scripts not seen in training. Documents tied between two languages are
    kept. Duplicate rows are kept or dropped together. Text of any length is scored without truncation, using about
    100 MB of additional memory.
    """
    vocabulary_path = resolve_tokenizer_path(MULTILINGUAL_PIECES_FILE)
    model = language.fit_language_model(
        read_table(spark, sf_dir, "documents"), vocabulary_path
    )
    return language.keep_languages(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality.

    Documents scoring exactly at the threshold are kept. Empty text is scored normally, and duplicate rows are kept or
    dropped together. Long text is scored without truncation, using about 20x its size in memory.
    """
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.keep_good(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact or near duplicates.

    If several rows share that ID, only one is kept. Rows with empty text or a null ID are never treated as duplicates.
    Long text is compared without truncation, using about 20x its size in memory.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, remove long benchmark passages from the rest and update ``n_chars``.

    A document is dropped if at least 5% of its words match the benchmark. Empty text is kept, and duplicate rows are
    kept or dropped together. Long text is scanned without truncation, using about 20x its size in memory.
    """
    return decontamination.decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens.

    Empty text yields only the end token, and duplicate rows are each packed. Long text is tokenized without truncation,
    using about 20x its size in memory, and split across as many sequences as needed. Extra columns are dropped.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    A stage's temporary directories are deleted when it finishes, and its output is deleted when the next stage
    finishes. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_area = WorkArea(spark)
    for _, stage in STAGES:
        output_area = WorkArea(spark)
        with input_area:
            docs = output_area.store(stage(spark, docs, sf_dir))
        input_area = output_area
    return docs
