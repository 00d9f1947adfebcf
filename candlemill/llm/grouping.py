"""Task-local grouping and aggregation over integer columns."""

from __future__ import annotations

import numpy as np
import pandas as pd

from candlemill.llm.batches import run_start_mask
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Values that fit in this many bits are used directly as sort keys.
_SMALL_BITS = 22


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize rows in unsigned order, returning each row's group id and the index of each group's first row.

    Sorting values is many times faster than an argsort, so as many columns as fit are packed into a single key
    together with the row index.
    """
    index_bits = len(columns[0]).bit_length()
    keys = np.zeros(len(columns[0]), np.int64)
    key_bits = 0
    for column in map(_compress_value_range, columns):
        column_bits = int(column.max(initial=0)).bit_length()
        while key_bits + column_bits + index_bits > 63:
            available_bits = 63 - index_bits - key_bits
            column_bits -= available_bits
            keys, first_indices = _factorize_keys(
                keys << available_bits | column >> column_bits, index_bits
            )
            column = column & (1 << column_bits) - 1
            key_bits = len(first_indices).bit_length()
        keys = keys << column_bits | column
        key_bits = key_bits + column_bits
    return _factorize_keys(keys, index_bits)


def dense_ranks(column: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank in unsigned order. Only large values require a sort."""
    column = _compress_value_range(column)
    is_present = np.zeros(column.max(initial=0) + 1, bool)
    is_present[column] = True
    return (is_present.cumsum() - 1).take(column)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort small non-negative integers, downcasting them to enable radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def sum_by_index(indices: np.ndarray, counts: np.ndarray, size: int = 0) -> np.ndarray:
    """Sum ``counts`` by index. The result has length ``size``, which defaults to the largest index plus one."""
    sums = np.zeros(size or indices.max(initial=-1) + 1, np.int64)
    np.add.at(sums, indices, counts.astype(np.int64, copy=False))
    return sums


def _compress_value_range(column: np.ndarray) -> np.ndarray:
    """Remap large values, such as hashes, to consecutive integers above the small values, preserving order."""
    if len(large_indices := np.flatnonzero(column.view(np.uint64) >= 1 << _SMALL_BITS)):
        ranks = pd.factorize(column[large_indices].view(np.uint64), sort=True)[0]
        column = column.copy()
        column[large_indices] = 0
        column[large_indices] = column.max() + 1 + ranks
    return column


def _factorize_keys(keys: np.ndarray, index_bits: int) -> tuple[np.ndarray, np.ndarray]:
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    row_indices = packed & (1 << index_bits) - 1
    is_group_start = run_start_mask(packed >> index_bits)
    packed[row_indices] = is_group_start.cumsum() - 1
    return packed, row_indices.compress(is_group_start)
