"""Test helpers for building small tables and feed payloads. All stocks, prices and payloads are synthetic."""

from __future__ import annotations

import csv
import io
import json
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candlemill import Warehouse
from candlemill.sources import layouts
from candlemill.sources.files import Folder
from candlemill.sources.tables import BARS, STOCKS, Table

RUN_TIME = datetime(2024, 1, 10, 18)
THU, FRI, MON, TUE, WED = (date(2024, 1, day) for day in (4, 5, 8, 9, 10))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 18, 20)
    },
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the table's schema. Omitted columns are null, and decimals accept plain numbers."""
    rows = list(rows)

    def build_column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else round(Decimal(str(value)), 2)
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[sql_type])

    return pa.table(
        {name: build_column(name, sql_type) for name, sql_type in table.columns.items()}
    )


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_table(base_dir: str | Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to the table in `base_dir`. Source columns are omitted, as in tables predating the loads."""
    table_dir = Path(table.path_in(str(base_dir)))
    table_dir.mkdir(exist_ok=True)
    arrow_table = make_arrow_table(table, rows)
    arrow_table = arrow_table.select(
        [name for name in arrow_table.column_names if not name.startswith("source_")]
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def seed(warehouse: Warehouse, table: Table, rows: Iterable[Mapping]) -> None:
    write_table(warehouse.seed_dir.removeprefix("file:"), table, rows)


def run_with_interruptions(job: Callable[[], object]) -> set[str]:
    """Retry a job until it completes, interrupting it after its first commit to each table.

    A commit writes a table's marker or renames a directory into the table. After an interruption, concurrent steps
    cannot commit either. Returns the names of the tables at which the job was interrupted.
    """
    interrupted_tables = set()
    interrupted = threading.Event()
    commit_lock = threading.Lock()

    def interrupt_after(commit: Callable, path_arg_index: int) -> Callable:
        def commit_then_interrupt(folder: Folder, *args: object) -> None:
            table_name = args[path_arg_index].partition("/")[0]
            with commit_lock:
                if not interrupted.is_set():
                    commit(folder, *args)
                    if table_name == "_notes" or table_name in interrupted_tables:
                        return
                    interrupted_tables.add(table_name)
                    interrupted.set()
            raise InterruptedError("stopped by the test")

        return commit_then_interrupt

    with mock.patch.multiple(
        Folder,
        write_json=interrupt_after(Folder.write_json, 0),
        move=interrupt_after(Folder.move, 1),
    ):
        while True:
            interrupted.clear()
            try:
                job()
                return interrupted_tables
            except Exception:
                if not interrupted.is_set():
                    raise


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, converting decimals to floats for comparison with plain literals."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )


def make_bar(
    code: str, day: date, close: float | None, volume: int | None = 100, **more: object
) -> dict:
    return {
        "stock_code": code,
        "trade_date": day,
        "close_price": close,
        "volume": volume,
        **more,
    }


def make_bar_history(
    code: str, closes: Sequence[float | None], start: date = date(2024, 1, 1)
) -> list[dict]:
    """Build one bar per closing price on consecutive calendar days."""
    return [
        make_bar(code, start + timedelta(offset), close)
        for offset, close in enumerate(closes)
    ]


def stock(code: str, industry: str | None = None, **more: object) -> dict:
    return {
        "stock_code": code,
        "stock_name": f"Company {code}",
        "industry": industry,
        **more,
    }


def make_bars_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, BARS, rows)


def make_stocks_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, STOCKS, rows)


def payload(
    payload_id: int, feed: layouts.Feed, body: str | None, **more: object
) -> dict:
    """Build a payload row. Defaults to a successful response whose fetch time increases with `payload_id`."""
    fetched_at = datetime(2024, 1, 10, 14) + timedelta(seconds=payload_id)
    defaults = {
        "payload_id": payload_id,
        "feed": feed.name,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
    }
    return defaults | more


def feed_row(feed: layouts.Feed, code: str | None, **cells: str | None) -> list:
    """Build a row for a feed with a positional layout. Unspecified cells are empty strings."""
    row = [""] * feed.min_cells
    for name, text in {"stock_code": code, **cells}.items():
        row[feed.cells[name]] = text
    return row


def quote_row(
    code: str | None, close: str | None, volume: str | None = "100", **cells: str | None
) -> list:
    return feed_row(
        layouts.LISTED_QUOTES, code, close_price=close, volume=volume, **cells
    )


def quote_body(rows: Sequence) -> str:
    return json.dumps({"stat": "OK", "tables": [*[{}] * 8, {"data": rows}]})


def quote_payload(
    payload_id: int, day: date | None, *rows: Sequence, **more: object
) -> dict:
    return payload(
        payload_id, layouts.LISTED_QUOTES, quote_body(rows), request_date=day, **more
    )


def flow_payload(
    payload_id: int, day: date, code: str, total: str, **more: object
) -> dict:
    body = json.dumps(
        {"stat": "OK", "data": [feed_row(layouts.FLOWS, code, total=total)]}
    )
    return payload(payload_id, layouts.FLOWS, body, request_date=day, **more)


def csv_body(records: Iterable[Sequence], **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def revenue_payload(payload_id: int, *rows: Sequence, **dialect: object) -> dict:
    header = [f"column {index}" for index in range(layouts.REVENUE.min_cells)]
    return payload(payload_id, layouts.REVENUE, csv_body([header, *rows], **dialect))


def report_payload(
    payload_id: int, feed: layouts.Feed, *rows: Mapping[str, str]
) -> dict:
    """Build a quarterly report payload with its columns in reverse order."""
    fields = list(reversed(feed.cells))
    records = [
        [feed.cells[name] for name in fields],
        *([row.get(name, "") for name in fields] for row in rows),
    ]
    return payload(payload_id, feed, csv_body(records))


def statement_payload(
    payload_id: int, code: str | None, *records: tuple, status: int = 200
) -> dict:
    data = [
        dict(zip(("date", "type", "value"), record, strict=True)) for record in records
    ]
    return payload(
        payload_id,
        layouts.STATEMENTS,
        json.dumps({"status": status, "data": data}),
        request_code=code,
    )
