"""Test parsing of CSV trade sheets. The malformed sheets are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from tallyfolio.queries.ingestion import read_trade_inbox, scan_raw_sql
from tallyfolio.sources.schemas import SHEET_HEADINGS
from tests.samples import HEADER, SMALL_PORTFOLIO, make_sheet_csv
from tests.support import collect_sorted_rows

RECEIVED_AT = datetime(2026, 1, 5, 18)


@pytest.fixture
def read_sheets(spark, tables, warehouse):
    """Return a function that parses CSV sheets into accepted trades and quarantined lines."""

    def read(*contents: str | None):
        input_dir = tables(
            trade_inbox=[
                (file_id, RECEIVED_AT, content)
                for file_id, content in enumerate(contents)
            ]
            * 2
        )
        accepted = collect_sorted_rows(
            read_trade_inbox(spark, input_dir, warehouse.root.path)
        )
        return accepted, collect_sorted_rows(
            warehouse.quarantine("pending_sheets").read()
        )

    return read


def test_csv_writer_output_round_trips(read_sheets):
    rng, contents, expected = random.Random(1), [], []

    def generate_text() -> str:
        return "".join(rng.choices("ab ,\"\\'#\té𝔸", k=rng.randrange(5)))

    for file_id in range(30):
        column_order, buffer = rng.sample(range(5), 5), io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        trades = [
            (
                generate_text(),
                generate_text(),
                rng.uniform(-1e9, 1e9),
                generate_text(),
                rng.choice(["", 1e-7]),
            )
            for _ in range(20)
        ]
        writer.writerows(
            [row[i] for i in column_order]
            for row in [list(SHEET_HEADINGS.values()), *trades]
        )
        contents.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
        expected += [
            (file_id, line_no, *(v or None for v in trade))
            for line_no, trade in enumerate(trades, start=2)
        ]
    assert read_sheets(*contents) == (expected, [])


def test_skips_empty_lines_but_preserves_line_numbers_and_duplicates(read_sheets):
    accepted, rejected = read_sheets(
        make_sheet_csv("", "d,T, +1.5 ,C,-2e1", "", "d,T, +1.5 ,C,-2e1", ",,,,", "")
    )
    assert accepted == [
        (0, 3, "d", "T", 1.5, "C", -20.0),
        (0, 5, "d", "T", 1.5, "C", -20.0),
        (0, 6, *[None] * 5),
    ]
    assert rejected == []


def test_bare_carriage_returns_and_embedded_quotes_are_parsed_literally(read_sheets):
    assert read_sheets(make_sheet_csv('a\rb,6" pipe,1, "C",2'))[0] == [
        (0, 2, "a\rb", '6" pipe', 1.0, ' "C"', 2.0)
    ]


def test_malformed_lines_are_quarantined_with_raw_text(read_sheets):
    reason_by_line = {
        "d,T,1": "bad_fields",
        "d,T,1,5,C,2": "bad_fields",
        "d,T,1,C,2,": "bad_fields",
        'd,"T,1,C,2': "bad_fields",
        " ": "bad_fields",
        'd,T,"1,5",C,2': "bad_number",
        "d,T,1,C,2 pcs": "bad_number",
        "d,T,NaN,C,2": "bad_number",
        "d,T,1e999,C,2": "bad_number",
        "d,T, ,C,2": "bad_number",
    }
    accepted, rejected = read_sheets(make_sheet_csv(*reason_by_line))
    assert accepted == []
    assert rejected == [
        (0, line_no, *rejection)
        for line_no, rejection in enumerate(reason_by_line.items(), start=2)
    ]


def test_invalid_header_quarantines_entire_file(read_sheets):
    headers = [
        HEADER.lower(),
        HEADER + ",Note",
        HEADER.replace("Currency code", "Ticker"),
        " " + HEADER,
        "\n" + HEADER,
    ]
    contents = [f"{header}\nd,T,1,C,2" for header in headers]
    accepted, rejected = read_sheets(*contents, None, "", HEADER)
    assert accepted == []
    assert rejected == [
        (file_id, 1, content, "bad_header") for file_id, content in enumerate(contents)
    ]


def test_long_fields_and_large_files_are_not_truncated(read_sheets):
    long_ticker = 'a",' * 50_000
    accepted, _ = read_sheets(
        make_sheet_csv(
            'd,"{}",1,C,2'.format(long_ticker.replace('"', '""')),
            *["d,T,1,C,2"] * 30_000,
        )
    )
    assert [row[1] for row in accepted] == list(range(2, 30_003))
    assert accepted[0][3] == long_ticker


def test_ad_hoc_sql_can_reference_sheet_headers(spark, tables):
    statement = "SELECT `Date YYYY-MM-DD` FROM ledger_sheet WHERE `Amount + for buy - for sell` > 5"
    assert collect_sorted_rows(
        scan_raw_sql(spark, tables(**SMALL_PORTFOLIO), statement=statement)
    ) == [("2026.05.01.",)]
