"""Test importing exported tables and computing their control totals. All rows are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.plans import importing
from candlemill.sources.tables import BARS, FLOWS, SECTORS, STOCKS
from tests.event_log import recorded_tasks
from tests.support import MON, TUE, make_arrow_table, make_bar, stock, write_table


def test_import_scans_source_once_and_control_totals_match_stored_data(
    spark, warehouse, tmp_path
):
    rows_by_table = {
        BARS: [
            *[make_bar("0050", MON, -0.01, 2**63 - 1)] * 2,
            make_bar(None, None, None, None),
            make_bar("", TUE, 0.02),
        ],
        STOCKS: [stock(" 台積 "), stock(None)],
        FLOWS: [],
        SECTORS: [],
    }
    for table, rows in rows_by_table.items():
        write_table(tmp_path, table, rows)
    column_mappings = dict.fromkeys(rows_by_table, {})
    with recorded_tasks(spark, tmp_path) as tasks:
        import_metrics = importing.import_tables(
            warehouse, str(tmp_path), column_mappings
        )
        totals_df = importing.column_totals(warehouse, column_mappings, import_metrics)
        rows = sorted(totals_df.collect())
    assert sum(task.rows_read for task in tasks) == sum(
        map(len, rows_by_table.values())
    )
    stored_totals_df = importing.column_totals(warehouse, column_mappings)
    assert (
        rows == sorted(stored_totals_df.collect())
        and totals_df.dtypes == stored_totals_df.dtypes
    )
    totals_by_column = {row[:2]: row[3:] for row in rows}
    assert totals_by_column[BARS.name, "volume"] == (4, 1, 2 * (2**63 - 1) + 100)
    assert totals_by_column[BARS.name, "close_price"] == (4, 1, 0)
    assert totals_by_column[STOCKS.name, "stock_code"] == (2, 1, 4)
    assert totals_by_column[STOCKS.name, "industry"] == (2, 2, None)
    assert (
        totals_by_column[FLOWS.name, "total"]
        == totals_by_column[SECTORS.name, "sector_code"]
        == (0, 0, None)
    )


def test_control_totals_use_values_cast_to_target_schema(warehouse, tmp_path):
    exported_bars = make_arrow_table(
        BARS, [make_bar("0050", MON, None), make_bar("0050", TUE, None)]
    )
    pq.write_table(
        exported_bars.append_column("last", pa.array(["1.004", "2.004"])),
        BARS.path_in(str(tmp_path)),
    )
    column_mappings = {BARS: {"close_price": "last"}}
    totals_df = importing.column_totals(
        warehouse,
        column_mappings,
        importing.import_tables(warehouse, str(tmp_path), column_mappings),
    )
    assert totals_df.filter("source_column = 'last'").first().control_sum == Decimal(
        "3.00"
    )
