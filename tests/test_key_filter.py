"""Test that the key filter has no false negatives and few false positives."""

from __future__ import annotations

import pytest

from candlemill.functions.key_filter import maybe_among


@pytest.mark.parametrize(
    ("step", "limits", "most_false_hits"),
    [
        (1000, {}, 0),
        (5, {}, 400),
        (5, {"max_bytes": 40_000}, 7000),
        (5, {"max_bytes": 1}, 160_000),
    ],
    ids=["listed", "roomy", "one key per byte", "full"],
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, step, limits, most_false_hits
):
    filtered_df = spark.range(200_000).filter(
        maybe_among("id", spark.range(0, 200_000, step), **limits)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        f"count_if(id % {step} = 0)", f"count_if(id % {step} > 0)"
    ).first()
    assert true_positives == 200_000 // step and false_positives <= most_false_hits


@pytest.mark.parametrize("max_listed", [0, 10])
def test_rejects_nulls_and_supports_mixed_integer_types(spark, max_listed):
    df = spark.sql("VALUES (1), (-2), (3), (NULL) AS rows(`odd name`)")
    keys_df = spark.sql("VALUES (-2L), (-2L), (1L), (NULL)")
    assert [
        row[0]
        for row in df.select(maybe_among("odd name", keys_df, max_listed)).collect()
    ] == [1, 1, 0, 0]
    assert (
        df.filter(~maybe_among("odd name", keys_df.limit(0), max_listed)).count() == 4
    )
