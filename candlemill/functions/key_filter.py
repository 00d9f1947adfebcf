"""Approximate key membership filter that needs no join, so non-matching rows can be dropped before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import is_in

MAX_LISTED_KEYS = 2000
MAX_FILTER_BYTES = 32 << 20

# Each key sets four bits of one 64-bit word. At two keys per word, the false positive rate is about 0.1%.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 2
# Number of words per segment. Segments are sorted in parallel across tasks.
_SEGMENT_WORDS = 1 << 14


def maybe_among(
    column: str,
    keys: DataFrame,
    max_listed: int = MAX_LISTED_KEYS,
    max_bytes: int = MAX_FILTER_BYTES,
) -> Column:
    """Build a predicate testing whether the integer ``column`` may be in the single-column DataFrame ``keys``.

    Up to ``max_listed`` keys use an exact IN list, which also enables file skipping. Larger sets use a Bloom filter of
    at most ``max_bytes``. Its false positive rate is 3% at one key per byte and grows with more keys, but there are no
    false negatives. Null keys never match, and the predicate never evaluates to null. ``keys`` may be evaluated three
    times, so it should be cheap to compute or materialized.
    """
    keys = (
        keys.toDF("key")
        .filter("key IS NOT NULL")
        .selectExpr("CAST(key AS bigint) AS key")
    )
    key_rows = keys.limit(max_listed + 1).collect()
    if len(key_rows) <= max_listed:
        predicate = F.expr(is_in(f"`{column}`", sorted({row.key for row in key_rows})))
    else:
        num_words = min(keys.count() // _KEYS_PER_WORD + 1, max(max_bytes // 8, 1))
        word_index, mask = map(
            F.expr, _word_index_and_mask(f"CAST(`{column}` AS bigint)", num_words)
        )
        predicate = (
            F.get(_build_bloom_filter(keys, num_words).scalar(), word_index).bitwiseAND(
                mask
            )
            == mask
        )
    return F.col(f"`{column}`").isNotNull() & predicate


def _word_index_and_mask(key: str, num_words: int) -> tuple[str, str]:
    # shiftleft uses only the lowest six bits of the shift amount.
    bit_masks = (f"shiftleft(1L, hash({key}, {salt}))" for salt in range(_BITS_PER_KEY))
    return f"CAST(pmod(xxhash64({key}), {num_words}) AS int)", " | ".join(bit_masks)


def _build_bloom_filter(keys: DataFrame, num_words: int) -> DataFrame:
    """Build the Bloom filter as one array. Segments are built in parallel; the final task only concatenates them."""
    zero_words = keys.sparkSession.range(num_words).selectExpr(
        "CAST(id AS int) AS word", "0L AS bits"
    )
    return (
        zero_words.union(keys.selectExpr(*_word_index_and_mask("key", num_words)))
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy(F.expr(f"word DIV {_SEGMENT_WORDS} AS stretch"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))
        .agg(F.expr("flatten(sort_array(collect_list(struct(stretch, bits))).bits)"))
    )
