"""A directory of Parquet tables with crash-safe writes.

Overwriting a directory in place loses data if the job fails midway. Data is therefore written to a new directory
and then committed atomically: overwrites update the table's commit marker, and appends rename the staged directory::

    <root>/daily_kline/_current.json
    <root>/daily_kline/write=rows-3f9c.../trade_date=2026-04-14/part-....parquet
    <root>/feed_quarantine/added_to=seed/batch=rows-81d0.../part-....parquet

There is no transaction log and there are no cross-table transactions. Each job orders its steps so that a rerun
completes an interrupted run. Jobs may run concurrently, in one or more processes; per-table locks serialize writers.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs, literal
from candlemill.sources.files import Folder
from candlemill.sources.locks import LEASE_SECONDS, FolderLock
from candlemill.sources.tables import SOURCE, Period, Table

_NOTES = "_notes"
_SEED = "seed"
# The commit already signals a successful write, so Spark's _SUCCESS file is unnecessary.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Locks held in the current context, keyed by lock directory.
_HELD_LOCKS: ContextVar[Mapping[str, FolderLock]] = ContextVar("held_locks")


class MissingColumnError(ValueError):
    """Raised when files lack a required column, which Spark would otherwise silently read as null."""


def require_columns(
    path: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise an error listing any missing required columns. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in actual_columns}
    if missing := [name for name in required_columns if name.lower() not in available]:
        raise MissingColumnError(
            f"{path} has no column {', '.join(missing)}; import it with a column map"
        )


class TableFolder:
    """A directory of plain, read-only tables, each stored as a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def has(self, table: Table) -> bool:
        return Folder(self.spark, table.path_in(self.path)).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. Only the source payload lineage columns may be missing."""
        path = table.path_in(self.path)
        _check_columns(self.spark, table, path, Folder(self.spark, path).modified_at)
        return self.spark.read.schema(table.schema).parquet(path)

    def state_before(self, table: Table, _: Period) -> str:
        """Return a fingerprint that changes when files are added to the table, regardless of partition."""
        return deterministic_write_name(
            self.has(table) and Folder(self.spark, table.path_in(self.path)).modified_at
        )


@dataclass(frozen=True)
class CommitMarker:
    """A table's current write IDs: ``base``, overridden per partition by ``periods``. None marks an empty partition."""

    base: str = _SEED
    periods: Mapping[str, str | None] = field(default_factory=dict)


class Warehouse:
    """The tables under ``root``, seeded from ``seed_dir``. The seed location is persisted on the first write.

    The seed is never copied or modified: reads fall back to it for any partition that has not been overwritten.
    A write can take an alphanumeric ``name`` as an idempotency key, so a retry does not commit it twice.
    If a process is killed while holding a table's lock, other writers are blocked for ``lease_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        lease_seconds: float = LEASE_SECONDS,
    ):
        self.spark = spark
        self.lease_seconds = lease_seconds
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)
        self.seed_dir = self._settle_seed(seed_dir)
        self._seed = open_tables(spark, self.seed_dir) if self.seed_dir else None

    @property
    def landing_dir(self) -> str | None:
        """The landing directory for new input: the plain table directory at the start of the seed chain."""
        return (
            self._seed.landing_dir
            if isinstance(self._seed, Warehouse)
            else self.seed_dir
        )

    def create(self) -> None:
        """Persist the seed location so that the warehouse can be reopened from its root path alone."""
        if not self._folder.has(f"{_NOTES}/{_SEED}.json"):
            self._folder.write_json(f"{_NOTES}/{_SEED}.json", {"folder": self.seed_dir})

    @contextmanager
    def locked(self, *resources: Table | str) -> Iterator[None]:
        """Hold exclusive write locks on the given tables or job state entries, blocking until they are acquired.

        Use this around read-modify-write operations. Readers are never blocked. Calls may be nested if the inner
        locks are already held or their names sort after the outer ones.
        """
        self.create()
        held_locks = dict(_HELD_LOCKS.get({}))
        with ExitStack() as stack:
            for folder in sorted(
                set(map(self._lock_folder, resources)) - held_locks.keys()
            ):
                held_locks[folder] = stack.enter_context(
                    FolderLock(Folder(self.spark, folder), self.lease_seconds)
                )
            stack.callback(_HELD_LOCKS.reset, _HELD_LOCKS.set(held_locks))
            yield

    def note(self, name: str) -> dict:
        """Read the state that a job saved for its next run, or return an empty dict if there is none."""
        return self._folder.read_json(f"{_NOTES}/{name}.json")

    def leave_note(self, name: str, state: dict) -> None:
        self.create()
        self._folder.write_json(f"{_NOTES}/{name}.json", state)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the seed or has been written."""
        commit_paths = (f"{table.name}/_current.json", f"{table.name}/added_to={_SEED}")
        return any(map(self._folder.has, commit_paths)) or self._is_seeded(table)

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. The result is empty if the table does not exist."""
        marker = self._marker(table)
        return self._read(table, marker, marker.periods)

    def read_periods(self, table: Table, periods: Collection[Period]) -> DataFrame:
        """Read only the given partitions, without listing the other partition directories."""
        marker = self._marker(table)
        requested = set(map(str, periods))
        df = self._read(
            table,
            marker,
            requested & marker.periods.keys(),
            requested - marker.periods.keys(),
        )
        return df.filter(table.partitioning.among(periods))

    def read_since(self, table: Table, start_period: Period) -> DataFrame:
        """Read the partitions at or after ``start_period``."""
        marker = self._marker(table)
        partitioning = table.partitioning
        replaced = [
            period
            for period in marker.periods
            if partitioning.from_text(period) >= start_period
        ]
        return self._read(table, marker, replaced).filter(
            f"{partitioning.expression} >= {literal(start_period)}"
        )

    def overwrite(
        self,
        table: Table,
        data: DataFrame | StagingWarehouse,
        name: str | None = None,
        measures: Sequence[str] = (),
    ) -> dict:
        """Overwrite the table with ``data``, which may be derived from it. A staging warehouse's files are moved.

        If a DataFrame is written, return the named aggregates in ``measures``, computed after casting to the schema.
        """
        metrics = {}
        with self.locked(table):
            if name is None or name != _parse_write_name(self._marker(table).base):
                write_id = _new_write_id(name)
                if isinstance(data, StagingWarehouse):
                    data.hand_over(
                        table, self._folder, f"{table.name}/write={write_id}"
                    )
                else:
                    metrics = self._write(table, data, f"write={write_id}", measures)
                self._publish(table, CommitMarker(write_id))
        return metrics

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table."""
        with self.locked(table):
            self._publish(table, CommitMarker(_new_write_id()))

    def append(self, table: Table, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append ``df``, atomically per partition and without rewriting any files, and return its rows as stored."""
        write_id = _new_write_id()
        staging_dir = f"_staged/{write_id}"
        try:
            self._write(table, df, staging_dir)
            with self.locked(table):
                batch_dirs = self._move_in(table, staging_dir, name or write_id)
        finally:
            self._folder.remove(f"{table.name}/{staging_dir}")
        return self._scan(table, batch_dirs) if batch_dirs else table.empty(self.spark)

    def replace_periods(
        self,
        table: Table,
        periods: Collection[Period],
        df: DataFrame,
        name: str | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with ``df``. Those with no rows in ``df`` become empty."""
        if not periods:
            return
        replaced = dict.fromkeys(map(str, periods))
        write_id = _new_write_id(name)
        self._write(table, df, f"write={write_id}")
        written = dict.fromkeys(self._periods_in(table, f"write={write_id}"), write_id)
        if unexpected := written.keys() - replaced.keys():
            raise ValueError(
                f"rows for {table.name} lie outside the periods to replace: {sorted(unexpected)}"
            )
        with self.locked(table):
            marker = self._marker(table)
            self._publish(
                table,
                CommitMarker(marker.base, {**marker.periods, **replaced, **written}),
            )

    def period_names(self, table: Table) -> dict[Period, str]:
        """Map each non-empty overwritten partition to the name of the write that produced it."""
        periods = self._marker(table).periods
        return {
            table.partitioning.from_text(p): _parse_write_name(write_id)
            for p, write_id in periods.items()
            if write_id
        }

    def state_before(self, table: Table, period: Period) -> str:
        """Return a fingerprint of the partitions before ``period``, used to invalidate results derived from them."""
        marker = self._marker(table)
        parse_period = table.partitioning.from_text
        appends = (
            p.split("/")
            for p in self._folder.names(
                f"{table.name}/added_to={marker.base}/*=*/*", depth=2
            )
        )
        writes = [
            *marker.periods.items(),
            *((folder.partition("=")[2], batch) for folder, batch in appends),
        ]
        prior_writes = sorted(
            (value, write_id or "")
            for value, write_id in writes
            if parse_period(value) < period
        )
        return deterministic_write_name(
            marker.base,
            prior_writes,
            self._seed and self._seed.state_before(table, period),
        )

    def _settle_seed(self, seed_dir: str | None) -> str | None:
        stored_uri = self.note(_SEED).get("folder")
        if seed_dir is None:
            return stored_uri
        folder = Folder(self.spark, seed_dir)
        if not folder.exists():
            raise FileNotFoundError(f"the seed folder {seed_dir} does not exist")
        if stored_uri not in (None, folder.uri):
            raise ValueError(
                f"{self.root} was started from {stored_uri}, not from {seed_dir}"
            )
        return folder.uri

    def _is_seeded(self, table: Table) -> bool:
        return self._seed is not None and self._seed.has(table)

    def _marker(self, table: Table) -> CommitMarker:
        return CommitMarker(**self._folder.read_json(f"{table.name}/_current.json"))

    def _lock_folder(self, resource: Table | str) -> str:
        return f"{self.root}/_locks/{resource.name if isinstance(resource, Table) else resource}"

    def _confirm_lock(self, table: Table) -> None:
        _HELD_LOCKS.get()[self._lock_folder(table)].renew()

    def _publish(self, table: Table, marker: CommitMarker) -> None:
        self._confirm_lock(table)
        self._folder.write_json(f"{table.name}/_current.json", asdict(marker))

    def _move_in(self, table: Table, staging_dir: str, batch_name: str) -> list[str]:
        """Commit staged directories by renaming them into the table, skipping any already committed for this batch."""
        marker = self._marker(table)
        periods = self._periods_in(table, staging_dir) if table.partitioning else None
        if periods and (replaced := marker.periods.keys() & periods):
            raise ValueError(
                f"cannot add to periods of {table.name} that were replaced: {sorted(replaced)}"
            )
        self._confirm_lock(table)
        batch_dirs = []
        for suffix in _period_folders(table, periods):
            batch_dirs.append(f"added_to={marker.base}{suffix}/batch={batch_name}")
            if not self._folder.has(f"{table.name}/{batch_dirs[-1]}"):
                self._folder.move(
                    f"{table.name}/{staging_dir}{suffix}",
                    f"{table.name}/{batch_dirs[-1]}",
                )
        return batch_dirs

    def _read(
        self,
        table: Table,
        marker: CommitMarker,
        replaced: Iterable[str],
        base_periods: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the overwritten partitions in ``replaced``, plus ``base_periods`` (default: all) from the rest."""
        dfs = (
            [self._seed.read(table)]
            if marker.base == _SEED and self._is_seeded(table)
            else []
        )
        for base_dir in self._existing(
            table, [f"write={marker.base}", f"added_to={marker.base}"]
        ):
            if dirs := self._existing(
                table,
                [base_dir + suffix for suffix in _period_folders(table, base_periods)],
            ):
                dfs.append(self._scan(table, dirs))
        if marker.periods:
            is_replaced = table.partitioning.among(
                map(table.partitioning.from_text, marker.periods)
            )
            dfs = [df.filter(f"NOT {is_replaced}") for df in dfs]
            writes = ((period, marker.periods[period]) for period in replaced)
            if dirs := [
                f"write={write_id}/{table.partitioning.column}={p}"
                for p, write_id in writes
                if write_id
            ]:
                dfs.append(self._scan(table, dirs))
        return (
            functools.reduce(DataFrame.unionByName, dfs)
            if dfs
            else table.empty(self.spark)
        )

    def _existing(self, table: Table, folders: Iterable[str]) -> list[str]:
        return [
            folder for folder in folders if self._folder.has(f"{table.name}/{folder}")
        ]

    def _periods_in(self, table: Table, folder: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self._folder.names(f"{table.name}/{folder}/*=*")
        ]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*table.columns)

    def _write(
        self, table: Table, df: DataFrame, folder: str, measures: Sequence[str] = ()
    ) -> dict:
        """Write ``df`` to a new, uncommitted directory and return the named aggregates in ``measures``.

        Rebalancing produces one file for a small partition and splits skewed partitions. Sorting enables data
        skipping for single-stock lookups.
        """
        self.create()
        path = f"{self.root}/{table.name}/{folder}"
        df = table.conform(df)
        partition_col = table.partitioning.column if table.partitioning else None
        if partition_col:
            df = df.withColumn(
                partition_col, F.expr(table.partitioning.expression)
            ).hint("rebalance", partition_col)
        if measures:
            # Observe after the shuffle: Spark counts retried tasks exactly once only in a job's final stage.
            df = df.observe(observation := Observation(), *exprs(*measures))
        if partition_col:
            df = df.sortWithinPartitions(partition_col, table.key[0])
        df.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_col)
        return observation.get if measures else {}


class StagingWarehouse(Warehouse):
    """A warehouse nested inside a parent, used to build partitioned tables before promoting them to the parent.

    Truncate a table, load it by overwriting partitions, then pass this object to the parent's
    :meth:`Warehouse.overwrite`. Rows are counted on write and files are moved, so neither step rereads the data.
    """

    def __init__(self, warehouse: Warehouse, root: str):
        super().__init__(warehouse.spark, root, seed_dir=warehouse.root)
        self._inner_path = self.root.removeprefix(f"{warehouse.root}/")
        self._rows_written: dict[str, int] = {}

    def count(self, table: Table) -> int:
        """Return the table's row count, scanning only the live partitions of partially overwritten writes."""
        periods, total = self._marker(table).periods, 0
        for write_id in filter(None, set(periods.values())):
            live = [
                table.partitioning.from_text(period)
                for period in periods
                if periods[period] == write_id
            ]
            all_live = len(live) == len(self._periods_in(table, f"write={write_id}"))
            total += (
                self._rows_written[f"write={write_id}"]
                if all_live
                else self.read_periods(table, live).count()
            )
        return total

    def hand_over(self, table: Table, parent_folder: Folder, target: str) -> None:
        """Move the table's files to a new directory in the parent warehouse, making them unreadable from staging."""
        for period, write_id in self._marker(table).periods.items():
            if write_id:
                subdir = f"{table.partitioning.column}={period}"
                parent_folder.move(
                    f"{self._inner_path}/{table.name}/write={write_id}/{subdir}",
                    f"{target}/{subdir}",
                )

    def _write(
        self, table: Table, df: DataFrame, folder: str, measures: Sequence[str] = ()
    ) -> dict:
        if table.partitioning is None:
            return super()._write(table, df, folder, measures)
        metrics = super()._write(
            table, df, folder, [*measures, "count(*) AS rows_written"]
        )
        self._rows_written[folder] = metrics.pop("rows_written")
        return metrics


def open_tables(spark: SparkSession, path: str) -> TableFolder | Warehouse:
    """Open ``path`` as a warehouse if it has warehouse metadata, otherwise as a directory of plain tables."""
    return (
        Warehouse(spark, path)
        if Folder(spark, path).has(f"{_NOTES}/{_SEED}.json")
        else TableFolder(spark, path)
    )


def deterministic_write_name(*values: object) -> str:
    """Hash ``values`` into a deterministic write name. Each value must have a stable ``repr``."""
    return "v" + hashlib.sha256(repr(values).encode()).hexdigest()[:24]


def _new_write_id(name: str | None = None) -> str:
    return f"{name or 'rows'}-{uuid.uuid4().hex}"


def _parse_write_name(write_id: str) -> str:
    return write_id.rpartition("-")[0]


def _period_folders(table: Table, periods: Iterable[str] | None) -> list[str]:
    """Return the path suffix for each partition, or a single empty suffix (all partitions) if ``periods`` is None."""
    return (
        [""]
        if periods is None
        else [f"/{table.partitioning.column}={period}" for period in periods]
    )


@functools.lru_cache(maxsize=256)
def _check_columns(
    spark: SparkSession, table: Table, path: str, modified_at: int
) -> None:
    """Validate required columns. Schema inference runs a Spark job, so the check is cached until the path changes."""
    try:
        require_columns(
            path,
            spark.read.parquet(path).columns,
            (name for name in table.columns if name not in SOURCE),
        )
    except AnalysisException as error:
        has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not has_no_files_yet:
            raise
