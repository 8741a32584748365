"""Tests for exactly-once ledger ingestion from sheets that are still being edited. All trades are synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from tallyfolio.plans.sheets import IncrementalSheetReader, SheetTables
from tallyfolio.sources import inbox
from tallyfolio.sources.schemas import SHEET_TRADES_SCHEMA
from tallyfolio.storage.folders import Folder
from tests.samples import HEADER
from tests.support import Crash, crashing_after_write, collect_sorted_rows


@pytest.fixture
def sheet_path(tmp_path) -> Path:
    path = tmp_path / "sheets" / "desk one" / "trades 100%.csv"
    path.parent.mkdir(parents=True)
    path.write_text(f"\ufeff{HEADER}\n", encoding="utf-8")
    path.with_name("notes.txt").write_text(f"{HEADER}\n2026-01-05,NOTE,10,USD,1")
    return path


@pytest.fixture
def stored(warehouse) -> SheetTables:
    ledger = warehouse.table("ledger", SHEET_TRADES_SCHEMA)
    return SheetTables(
        ledger, warehouse.quarantine("lines"), warehouse.archive("files")
    )


@pytest.fixture
def sheets(warehouse, sheet_path) -> IncrementalSheetReader:
    return IncrementalSheetReader(warehouse, str(sheet_path.parents[1]))


def append_trades(path: Path, *tickers: str) -> None:
    with path.open("a", encoding="utf-8") as sheet:
        sheet.writelines(f"2026-01-05,{ticker},10,USD,1\n" for ticker in tickers)


def collect_tickers(df) -> str:
    return "".join(ticker for (ticker,) in collect_sorted_rows(df, "ticker"))


@pytest.mark.parametrize(
    "last_write", ["loads/sheets", "tables/ledger", "archive/files"]
)
def test_trades_are_ingested_exactly_once_when_sheet_grows_after_crash(
    sheets, stored, sheet_path, last_write
):
    append_trades(sheet_path, "A", "É")
    with crashing_after_write(last_write), pytest.raises(Crash):
        sheets.drain(stored)
    for tickers in ("AB", "AB", ""):
        append_trades(sheet_path, *tickers)
        sheets.drain(stored)
        assert sheet_path.read_text(encoding="utf-8") == f"\ufeff{HEADER}\n"
    assert [
        collect_tickers(stored.ledger.read_batch(batch_id)) for batch_id in (1, 2, 3, 4)
    ] == ["AÉ", "AB", "AB", ""]
    assert collect_tickers(inbox.parse_sheets(stored.archive.read())) == "AAABBÉ"
    assert len(list(sheet_path.parents[1].glob("_archive/*/*.csv"))) == 2


def test_sheet_is_recreated_after_crash_between_move_and_replace(
    sheets, stored, sheet_path
):
    append_trades(sheet_path, "A")
    with mock.patch.object(Folder, "create_editable", side_effect=Crash), pytest.raises(
        Crash
    ):
        sheets.drain(stored)
    sheets.drain(stored)
    assert (
        collect_tickers(stored.ledger.read()) == "A"
        and sheet_path.read_text(encoding="utf-8-sig") == f"{HEADER}\n"
    )


def test_sheet_appended_to_during_load_is_not_cleared_until_next_load(
    sheets, stored, sheet_path
):
    append_trades(sheet_path, "A")
    sheets.drain(stored, on_step=lambda _: append_trades(sheet_path, "B"))
    assert sheet_path.read_text(encoding="utf-8").count("USD") == 2
    sheets.drain(stored)
    assert collect_tickers(
        stored.ledger.read()
    ) == "AB" and "USD" not in sheet_path.read_text(encoding="utf-8")


def test_read_raises_if_loaded_lines_are_edited_before_clearing(sheets, sheet_path):
    append_trades(sheet_path, "A")
    sheets.read()
    sheet_path.write_text(f"{HEADER}\n2026-01-05,B,10,USD,1\n2026-01-05,C,10,USD,1\n")
    with pytest.raises(Exception, match="have been edited"):
        sheets.read()
