"""Test the shared SQL expressions against exact arithmetic and the standard library."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.functions import numbers, periods, text
from candlemill.functions.sql import literal
from tests.support import csv_body


def evaluate(spark, expression: str, **columns) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns))
        .selectExpr(expression)
        .collect()
    ]


def round_exact(value: Fraction, places: int, half_even: bool) -> Decimal:
    scaled = abs(value) * 10**places
    rounded = round(scaled) if half_even else int(scaled + Fraction(1, 2))
    return Decimal(f"{rounded if value >= 0 else -rounded}e-{places}")


@pytest.mark.parametrize("half_even", [False, True])
def test_percent_change_is_exact_at_ties_and_extremes(spark, half_even):
    rng = Random(1)
    edge_values = [1, -1, 80_000, 80_100, 80_300, 79_900, 10**10 - 1, 1 - 10**10]
    pairs = [(a, b) for a in edge_values for b in edge_values]
    for _ in range(2000):
        factor = rng.randint(1, 400_000)
        pairs.append(
            (
                factor * (20_001 + 2 * rng.randint(-900, 900))
                + rng.choice([-1, 0, 0, 1]),
                factor * 20_000,
            )
        )
    current, base = (
        pa.array([Decimal(pair[i]) / 100 for pair in pairs], pa.decimal128(10, 2))
        for i in (0, 1)
    )
    changes = evaluate(
        spark, numbers.percent_change("a", "b", half_even=half_even), a=current, b=base
    )
    assert changes == [
        round_exact(Fraction(a - b, b) * 100, 2, half_even) for a, b in pairs
    ]


@pytest.mark.parametrize(("places", "half_even"), [(2, False), (4, True)])
def test_high_precision_ratios_avoid_double_rounding(spark, places, half_even):
    rng = Random(2)
    pairs = []
    for _ in range(2000):
        factor = rng.randint(1, 10**13)
        near_tie = factor * 100 * (
            2 * rng.randint(-(10**7), 10**7) + 1
        ) + rng.choice([-1, 0, 1])
        pairs.append((near_tie, rng.choice([-2, 2]) * factor * 10**places))
    numerators = pa.array([Decimal(f"{a}e-2") for a, _ in pairs], pa.decimal128(38, 2))
    ratio_expr = numbers.rounded_ratio("a", "b", 18, places, half_even=half_even)
    expected = [round_exact(Fraction(a, 100 * b), places, half_even) for a, b in pairs]
    assert (
        evaluate(spark, ratio_expr, a=numerators, b=[b for _, b in pairs]) == expected
    )


def test_division_by_zero_returns_null(spark):
    operands = {"a": [Decimal("1.00")], "b": [Decimal("0.00")]}
    assert evaluate(spark, numbers.percent_change("a", "b"), **operands) == [None]
    assert evaluate(spark, numbers.rounded_ratio("a", "b", 18), **operands) == [None]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a甲 ,"\r\n\\'), min_size=1, max_size=5),
        min_size=10,
        max_size=30,
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_round_trip(spark, records, quoting):
    cells_expr = f"transform({text.split_csv_cells('record')}, cell -> {text.clean_csv_cell('cell')})"
    parsed = evaluate(
        spark,
        f"transform({text.split_csv_records('body')}, record -> {cells_expr})",
        body=[csv_body(records, quoting=quoting)],
    )
    assert parsed == [
        [[cell.strip().strip('"') for cell in record] for record in records]
    ]


def test_splits_megabyte_csv_record_without_truncation(spark):
    body = csv_body([['say "hi"\n' * 100_000, *["x"] * 50_000]])
    assert evaluate(
        spark,
        f"size({text.split_csv_cells(text.split_csv_records('body') + '[0]')})",
        body=[body],
    ) == [50_001]


def test_roc_dates_are_validated_against_gregorian_calendar(spark):
    date_strings = ["1130229", "1140229", "113022", "１130229", "1130229\n", None]
    assert evaluate(spark, periods.roc_date("t"), t=date_strings) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]
    assert evaluate(spark, periods.format_roc_date("d"), d=[date(2026, 4, 1)]) == [
        "115/04/01"
    ]


def test_roc_and_iso_formats_parse_to_same_month(spark):
    months = evaluate(
        spark,
        periods.day_in_month(periods.month_number("t")),
        t=["11502", "2026-02", "11513", "2026/2"],
    )
    assert months == [date(2026, 2, 1), date(2026, 2, 1), None, None]


@pytest.mark.parametrize(
    "value",
    [
        "it's a \\ ${spark.master} 甲\n",
        -3,
        date(1, 2, 3),
        datetime(2026, 3, 8, 2, 30),
        None,
    ],
)
def test_sql_literal_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").toArrow()[0].to_pylist() == [value]
