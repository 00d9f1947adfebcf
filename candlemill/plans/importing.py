"""Import a live database export into a warehouse, mapping source column names to the warehouse schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs, literal, literals
from candlemill.operators.quality import union_all
from candlemill.session import run_concurrently
from candlemill.sources import tables
from candlemill.sources.tables import Table
from candlemill.sources.warehouse import Warehouse, require_columns

# Per-table mapping from warehouse column name to export column name, where the two differ.
ColumnMaps = Mapping[Table, Mapping[str, str]]
# Per-table counts and control sums collected during the write.
TableMetrics = Mapping[Table, dict]

_SHORT_PRICE_NAMES = {name: name.removesuffix("_price") for name in tables.PRICES}

# Tables in a live market database and their column mappings.
LIVE_COLUMN_MAPS: ColumnMaps = {
    tables.STOCKS: {},
    tables.SECTORS: {
        "sector_code": "code",
        "sector_name": "name",
        "sector_level": "level",
    },
    tables.BARS: _SHORT_PRICE_NAMES,
    tables.FLOWS: {},
    tables.REVENUE: {},
    tables.OTC_REVENUE: {},
    tables.QUARTERS: {"fiscal_year": "year", "fiscal_quarter": "quarter"},
    tables.INDEX_BARS: _SHORT_PRICE_NAMES,
    tables.FETCH_LOG: {},
    tables.TRADES: {
        "trade_id": "id",
        "stock_code": "symbol",
        "traded_at": "date",
        "side": "type",
    },
}


def source_columns(table: Table, column_map: Mapping[str, str]) -> dict[str, str]:
    """Map each required table column to its name in the export."""
    if unknown_columns := column_map.keys() - table.columns.keys():
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))} to import into"
        )
    return {
        name: column_map.get(name, name)
        for name in table.columns
        if name not in tables.SOURCE
    }


def import_tables(
    warehouse: Warehouse, export_dir: str, column_maps: ColumnMaps = LIVE_COLUMN_MAPS
) -> TableMetrics:
    """Overwrite each mapped table with the export's ``<table>.parquet``, copying values unchanged.

    An export with missing columns is rejected before any write. Each table is fully overwritten, so a completed or
    interrupted import is safe to rerun. Return the write metrics used by :func:`column_totals`.
    """
    writes = []
    for table, column_map in column_maps.items():
        path, source_names = table.path_in(export_dir), source_columns(
            table, column_map
        )
        export_df = warehouse.spark.read.parquet(path)
        require_columns(path, export_df.columns, source_names.values())
        mapped_df = export_df.selectExpr(
            *(
                f"`{source.replace('`', '``')}` AS {name}"
                for name, source in source_names.items()
            )
        )
        writes.append(
            partial(
                warehouse.overwrite,
                table,
                mapped_df,
                measures=_metric_exprs(table, column_map),
            )
        )
    return dict(
        zip(column_maps, run_concurrently(warehouse.spark, *writes), strict=True)
    )


def column_totals(
    warehouse: Warehouse,
    column_maps: ColumnMaps = LIVE_COLUMN_MAPS,
    import_metrics: TableMetrics | None = None,
) -> DataFrame:
    """Return each imported column's row count, null count and control sum for reconciliation with the source database.

    The control sum adds numbers by value, strings by length, and dates and timestamps as days since the Unix epoch.
    If ``import_metrics`` is given, no table is read. Otherwise each is scanned once to measure its current contents.
    """

    def get_metrics(table: Table) -> DataFrame:
        if import_metrics is None:
            return warehouse.read(table).agg(
                *exprs(*_metric_exprs(table, column_maps[table]))
            )
        metrics = import_metrics[table]
        return warehouse.spark.sql(
            f"VALUES ({literals(metrics.values())}) AS figures({', '.join(metrics)})"
        )

    return union_all(
        _unpivot_metrics(table, get_metrics(table), column_map)
        for table, column_map in column_maps.items()
    )


def _metric_exprs(table: Table, column_map: Mapping[str, str]) -> list[str]:
    columns = source_columns(table, column_map)
    return [
        "count(*) AS row_count",
        *(f"count(*) - count({name}) AS nulls_{name}" for name in columns),
        *(
            f"sum({_control_sum_expr(name, table.columns[name])}) AS sum_{name}"
            for name in columns
        ),
    ]


def _unpivot_metrics(
    table: Table, metrics_df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Unpivot a table's single row of metrics into one row per column."""
    struct_exprs = (
        f"struct({literals([name, source])}, CAST(row_count AS bigint), CAST(nulls_{name} AS bigint), "
        f"CAST(sum_{name} AS decimal(38,2)))"
        for name, source in source_columns(table, column_map).items()
    )
    return metrics_df.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"inline(array({', '.join(struct_exprs)})) AS (column_name, source_column, row_count, null_count, control_sum)",
    )


def _control_sum_expr(column: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"length({column})"
    if sql_type in ("date", tables.TIME):
        return f"unix_date(CAST({column} AS date))"
    return f"CAST({column} AS decimal(22,2))"
