"""End-to-end CLI tests, from initializing a warehouse to querying the loaded data."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill import Warehouse
from candlemill.cli import main
from candlemill.queries.catalog import QUERIES
from candlemill.sources.tables import BARS, PAYLOADS, STOCKS
from candlemill.sources.warehouse import MissingColumnError
from tests.support import (
    MON,
    TUE,
    WED,
    make_arrow_table,
    make_bar,
    quote_row,
    quote_payload,
    seed,
    stock,
    values,
)


def test_daily_load_then_query(spark, warehouse, tmp_path, capsys):
    seed(warehouse, STOCKS, [stock("1101")])
    seed(warehouse, BARS, [make_bar("1101", MON, 10), make_bar("1102", MON, 10)])
    seed(warehouse, PAYLOADS, [quote_payload(1, TUE, quote_row("1101", "11"))])
    main(["init", warehouse.root, "--seed", warehouse.seed_dir])
    main(["daily-load", warehouse.root, "--date", str(TUE)])
    capsys.readouterr()

    main(
        [
            "sql",
            warehouse.root,
            "SELECT stock_name, change_percent FROM daily_leaderboard",
        ]
    )
    assert "|Company 1101|10.00" in capsys.readouterr().out

    output_path = str(tmp_path / "returns")
    options = [
        "--now",
        "2024-01-10",
        "--set",
        "days=1",
        "--stock",
        "1101",
        "--output",
        output_path,
    ]
    main(["query", warehouse.root, "period_return", *options])
    assert values(spark.read.parquet(output_path)) == [("1101", 11, 10, 10)]
    with pytest.raises(ValueError, match="has no argument weeks"):
        main(["query", warehouse.root, "period_return", "--set", "weeks=1"])


def test_import_then_look_up_quotes(spark, warehouse, tmp_path):
    export_dir = tmp_path / "export"
    output_path = str(tmp_path / "answers")
    export_dir.mkdir()
    bars = make_arrow_table(
        BARS,
        [
            make_bar("0050", MON, 10),
            make_bar("0050", TUE, None),
            make_bar("9999", MON, 3),
        ],
    )
    source_column_names = {
        "open_price": "open",
        "high_price": "high",
        "low_price": "low",
        "close_price": "last",
    }
    pq.write_table(
        bars.rename_columns(source_column_names), BARS.path_in(str(export_dir))
    )
    pq.write_table(
        make_arrow_table(STOCKS, [stock("0050")]), STOCKS.path_in(str(export_dir))
    )
    main(["init", warehouse.root])
    command = [
        "import",
        warehouse.root,
        str(export_dir),
        "--table",
        STOCKS.name,
        "--table",
        BARS.name,
    ]
    with pytest.raises(MissingColumnError, match="has no column close"):
        main(command)
    assert not Warehouse(spark, warehouse.root).has(STOCKS)
    for _ in range(2):
        main([*command, "--column", "daily_kline.close_price=last"])

    main(
        [
            "quote",
            warehouse.root,
            f"0050@{MON}",
            "0050",
            f"0050@{WED}",
            "9999",
            "50",
            "--output",
            output_path,
        ]
    )
    assert values(
        spark.read.parquet(output_path),
        "request_id",
        "outcome",
        "stock_name",
        "trade_date",
        "close_price",
    ) == [
        (1, "found", "Company 0050", MON, 10),
        (2, "found", "Company 0050", TUE, None),
        (3, "no_bar", "Company 0050", None, None),
        (4, "found", None, MON, 3),
        (5, "unknown_stock", None, None, None),
    ]


def test_missing_warehouse_exits_with_error(warehouse):
    with pytest.raises(SystemExit, match="no warehouse at"):
        main(["load-quotes", warehouse.root])


def test_explicit_spark_conf_overrides_recommended_default(spark, warehouse, setting):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    assert spark.conf.get(conf_key) == "256"
    setting(conf_key, "100")
    main(["init", warehouse.root, "--seed", warehouse.seed_dir])
    assert spark.conf.get(conf_key) == "100"
    main(["init", warehouse.root, "--conf", f"{conf_key}=64"])
    assert spark.conf.get(conf_key) == "64"


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
