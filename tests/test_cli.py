"""Test the CLI end to end, from the initial import to querying the published marts."""

from tallyfolio.cli import main
from tallyfolio.queries.catalog import get_all_queries
from tests.samples import SMALL_LANDING, SMALL_PORTFOLIO, make_sheet_csv
from tests.support import collect_sorted_rows, write_table


def test_nightly_pipeline_runs_from_csv_sheets_to_reports(
    spark, tables, warehouse, tmp_path, capsys
):
    sheets_dir = tmp_path / "sheets"
    output_path = str(tmp_path / "saved")
    sheets_dir.mkdir()
    # Simulate a data entry error by selling more units than are held.
    (sheets_dir / "may.csv").write_text(
        make_sheet_csv("2026-05-06,EEE,20,CHF,3", "2026-05-06,AAA,130,USD,-7")
    )
    input_args = ["--input", tables(**SMALL_PORTFOLIO, **SMALL_LANDING)]
    warehouse_args = ["--warehouse", warehouse.root.path]
    nightly_args = [
        "nightly",
        *input_args,
        *warehouse_args,
        "--sheets",
        str(sheets_dir),
        "--as-of",
        "2026-05-06",
    ]

    assert main(["import", *input_args, *warehouse_args]) == 0
    assert main([*nightly_args, "--guard"]) == 1
    assert "no_response" in capsys.readouterr().out
    assert main(nightly_args) == 1
    assert (sheets_dir / "may.csv").read_text() == make_sheet_csv("")
    assert "not_oversold" in capsys.readouterr().out
    assert main(["dashboard", *warehouse_args]) == 1

    assert main([*nightly_args, "--screen"]) == 0
    assert main(["dashboard", *warehouse_args]) == 0
    assert collect_sorted_rows(
        warehouse.table("asset_allocation").read(), "ticker", "value_base", "weight"
    ) == [("EEE", 129, 1)]
    statement = "SELECT (SELECT count(*) FROM ledger_sheet) AS typed, count(*) AS booked FROM fact_transactions"
    assert main(["sql", *warehouse_args, "--save", output_path, statement]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(9, 1)]


def test_stream_processes_available_files_in_landing_directory(warehouse, tmp_path):
    table_name = "raw_transactions"
    write_table(
        tmp_path / f"{table_name}.parquet" / "first.parquet",
        table_name,
        SMALL_PORTFOLIO[table_name],
    )
    assert (
        main(
            [
                "stream",
                "positions",
                "--input",
                str(tmp_path),
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 0
    )
    positions_df = warehouse.keyed_table(
        "positions", ["ticker", "currency_code"]
    ).read()
    assert collect_sorted_rows(positions_df, "ticker", "net_amount") == [
        ("AAA", 6),
        ("BBB", 2),
        ("CCC", 0),
        ("DDD", 1),
    ]


def test_queries_can_be_listed_and_run(spark, tables, capsys):
    assert main(["list"]) == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    assert (
        main(
            [
                "query",
                "asset_allocation",
                "--input",
                tables(**SMALL_PORTFOLIO),
                "--as-of",
                "2026-05-05",
            ]
        )
        == 0
    )
    assert "468.75" in capsys.readouterr().out
