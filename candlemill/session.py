"""Spark session setup, shared work directories and concurrent job execution."""

from __future__ import annotations

import atexit
import math
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RESIZE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()
_CURRENT_AREA: ContextVar[WorkArea | None] = ContextVar("work_area", default=None)

# Static settings that must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The daily job alone generates more classes than the default cache holds, and streams reuse theirs every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless the cluster or the caller has set a value.
_TUNING_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and file writing are expensive relative to input size, so keep small stages parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Payload bodies can reach 1 MB, so the default batch of 4096 rows does not fit in one column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("candlemill").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="candlemill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class WorkArea:
    """A group of temporary work directories that are deleted together once their data has been consumed.

    As a context manager, it owns all work directories created in the block, including by concurrent steps, and
    deletes them on exit, even after an error. DataFrames that read from them must not be used outside the block.
    The area is created under the shared directory, or under ``home``, which must be accessible to all executors.
    """

    def __init__(self, spark: SparkSession, home: str | None = None):
        self._spark = spark
        self._name = f"work-{uuid.uuid4().hex}"
        self._home = home

    def __enter__(self) -> WorkArea:
        self._outer = _CURRENT_AREA.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _CURRENT_AREA.reset(self._outer)
        self.release()

    def new_folder(self, prefix: str) -> str:
        self._home = self._home or get_shared_folder(self._spark).rstrip("/")
        return f"{self._home}/{self._name}/{prefix}-{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Write ``rows`` to a new Parquet directory, optionally partitioned ``by`` a column, and read them back."""
        path = self.new_folder("rows")
        rows.write.parquet(path, partitionBy=by)
        stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        return stored_df.select(rows.columns) if by else stored_df

    def release(self) -> None:
        """Delete the work area's directory. Its name is random, so no other data is affected."""
        if self._home:
            Folder(self._spark, self._home).remove(self._name)


def get_work_area(spark: SparkSession) -> WorkArea:
    """Return the innermost active work area or, if there is none, a new one that is never cleaned up."""
    return _CURRENT_AREA.get() or WorkArea(spark)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path. Outside a :class:`WorkArea` block it is never cleaned up."""
    return get_work_area(spark).new_folder(prefix)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that an executor failure cannot change or lose them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new work directory and read them back, giving Spark size statistics for join planning."""
    return get_work_area(rows.sparkSession).store(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark takes the rows to be within ``spark.sql.autoBroadcastJoinThreshold``. No job is run to find out."""
    size_in_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_in_bytes))
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_by_key(
    rows: DataFrame, key_cols: Sequence[str], row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition by key if ``row_count`` exceeds ``rows_per_task``, rounding up to a multiple of the core count."""
    if row_count <= rows_per_task:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        num_cores * math.ceil(row_count / (num_cores * rows_per_task)), *key_cols
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed.

    The first action populates the cache. Run it on its own, since concurrent actions might each compute the data.
    """
    _persist_in_sized_partitions(rows)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it finishes. Intended for blocks with many large queries.

    Otherwise the files remain until the JVM garbage-collects the query plan.
    """
    with _override_setting(spark, _RELEASE_SHUFFLES_SETTING, "true"):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, wait for all of them and return their results in order.

    The steps inherit the caller's job group and work area.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _persist_in_sized_partitions(rows: DataFrame) -> None:
    """Persist with AQE partition coalescing. Otherwise a small batch gets a task and file per shuffle partition."""
    with _SETTING_LOCK, _override_setting(
        rows.sparkSession, _RESIZE_CACHED_SETTING, "true"
    ):
        rows.persist()


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
