"""Predefined corpus queries. Each applies one operator to a whole table in a folder and returns per-row results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    decontamination,
    embeddings,
    extraction,
    jaccard,
    language,
    packing,
    periodic_runs,
    perplexity,
    prefix_trie,
    quality,
    sharding,
    tokens,
    warc,
)
from candlemill.llm.digests import EMPTY_SHA256, digest_ids
from candlemill.llm.tables import BYTE_BPE_FILE, MULTILINGUAL_PIECES_FILE, read_table
from candlemill.session import new_work_folder

NUM_SHARDS = 256
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def find_embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its cluster, and whether to keep it."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder, read them back via the URL index, and return each record's metadata."""
    pages = read_table(spark, folder, "pages")
    archive_dir = new_work_folder(spark, "archive")
    warc.write_archive(pages, archive_dir, datetime.now(UTC))
    return warc.read_records(
        warc.find_captures(pages, archive_dir), archive_dir
    ).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def assign_document_shards(
    spark: SparkSession, folder: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document with the slot its id maps to and the shard that owns that slot."""
    return sharding.assign_shards(
        read_table(spark, folder, "documents"), num_shards, "doc_id"
    )


def count_document_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 512 tokens."""
    tokenizer_path = tokens.resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    token_counts = tokens.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_pretokens", "n_whole"
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of a 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def get_packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return pack_for_training(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    tokenizer_path = tokens.resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    pieces = packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, folder, "documents"))


def predict_document_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on all but a 25% holdout set."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    vocabulary_path = tokens.resolve_tokenizer_path(
        MULTILINGUAL_PIECES_FILE, tokenizer_dir
    )
    model = language.fit_language_model(docs.filter(~held_out), vocabulary_path)
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item ids."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on all but a 10% holdout set."""
    held_out = _in_fold(0, of=10)
    scores = perplexity.score_texts(
        read_table(spark, folder, "documents"), learn_from=~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def report_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of its runs and collapsed text."""
    longest_expr = "array_min(transform(runs, run -> struct(-run.length AS rank, run.start, run.period, run.length)))"
    lines_expr = r"transform(runs, run -> format_string('%s,%s,%s\n', run.start, run.length, run.period))"
    doc_runs = periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn(
        "longest", F.expr(longest_expr)
    )
    return doc_runs.selectExpr(
        *(
            "doc_id",
            "CAST(size(runs) AS bigint) AS n_runs",
            "longest.start",
            "longest.length",
            "longest.period",
        ),
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def report_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node with its totals and a digest of the ids of the conversations that end there."""
    trie = prefix_trie.build_trie(turns, conv_ids)
    join_keys = ["a", "b"]
    end_digests = digest_ids(
        trie.steps.filter("is_last").select("name.*", "conv_id"), join_keys, "conv_id"
    )
    return (
        trie.nodes.select("*", "name.*")
        .join(end_digests, join_keys, "left")
        .selectExpr(
            *(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
            ),
            f"coalesce(sha256, '{EMPTY_SHA256}') AS ends_sha256",
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


# Equivalent reference queries in DuckDB SQL, for tests on small tables.

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

ARCHIVE_ROUND_TRIP_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT *, if(payload_bytes >= 1000 AND page_id < newest, newest, NULL) AS refers_to
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS newest
        FROM pages))
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, coalesce(regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+'), []) AS w FROM documents),
numbered AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM words),
runs AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = least(n, 5)),
members AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM runs),
sets AS (SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN runs USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

_BENCHMARK_WORDS = rf"coalesce(regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_BENCHMARK_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_BENCHMARK_WORDS} AS w, least(len(w), 13) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS run
    FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS first,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(first, first + size)) AS word FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# Covers all language model score columns except those that depend on sampling.
UNIGRAM_SCORES_SQL = rf"""
WITH RECURSIVE digits AS (SELECT doc_id, doc_id::VARCHAR AS spelled FROM documents),
crc(doc_id, spelled, step, state) AS (
    SELECT doc_id, spelled, 0, 4294967295 FROM digits
    UNION ALL
    SELECT doc_id, spelled, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, if(step % 8 = 0, xor(state, ascii(spelled[step // 8 + 1])), state) AS fed FROM crc)
    WHERE step < 8 * len(spelled)),
folds AS (SELECT doc_id, xor(state, 4294967295) % 10 = 0 AS held_out FROM crc WHERE step = 8 * len(spelled)),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes GROUP BY doc_id, held_out, n
"""
