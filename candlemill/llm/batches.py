"""Helpers for running vectorized code on Arrow batches inside tasks, in slices of bounded size."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Intermediate arrays are tens of times larger than the input text, so tasks process it in slices of this size.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices each, unless the session already configures a batch size.

    The default is up to 64 MB per batch, and the JVM and the Python worker each hold several copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 7 * SLICE_BYTES // 2)


def text_or_empty(name: str) -> Column:
    """Sanitize a text column: nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema`` to ``df``, replacing any of the same name, without a shuffle.

    ``compute`` receives one Arrow array per input and returns one array per new column. The first input must be a
    text column. Only the inputs are serialized to the Python worker.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                results = compute(*batch[row_slice].flatten())
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    compute_udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = f"results_{uuid.uuid4().int}"
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_df = df.withColumn(result_col, compute_udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its class, so that executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def iter_slices(
    texts: pa.Array, max_rows: int = SLICE_ROWS, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices bounded by ``max_rows`` and ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Align batches sorted by numeric ``keys`` to group boundaries, yielding each batch with its group slices.

    This avoids the per-group overhead of a grouped map, which matters when most groups have two rows.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        if batch.num_rows:
            starts = np.flatnonzero(
                run_start_mask(*(batch[key].to_numpy() for key in keys))
            ).tolist()
            if len(starts) > 1:
                yield batch[: starts[-1]], list(map(slice, starts, starts[1:]))
            pending_group = batch[starts[-1] :]
    if pending_group is not None:
        yield pending_group, [slice(0, pending_group.num_rows)]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_view(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of ``byte_view``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix with rows scaled to roughly unit magnitude.

    Scaling by a power of two is exact and guards against overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
