"""Tests for parsing and rejecting raw values in staging. The corrupted values are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tallyfolio.operators import staging
from tallyfolio.queries.staging import (
    publish_views,
    stage_metadata,
    stage_prices,
    stage_trades,
)
from tallyfolio.sources.readers import read_table
from tests.samples import INFINITY, NAN, SMALL_PORTFOLIO, generate_dirty_tables
from tests.support import collect_sorted_rows

MARCH_7 = date(2025, 3, 7)

# Each case is (date string, valid for trades, valid for prices, valid for FX rates).
DATE_PARSING_CASES = [
    ("2025-03-07", True, True, True),
    ("2025-3-7", True, True, True),
    ("2025-03-07T23:30:00-05:00", True, True, False),
    ("2025.03.07.", True, False, False),
    ("2025.3.7.", False, False, False),
    ("2025-3-7 9:30", False, False, False),
    ("2025-3-7T", False, False, False),
    ("2025-3-7\n", False, False, False),
    ("2025-3-7\t", False, False, False),
    (" 2025-3-7", False, False, False),
    ("\x7f2025-3-7", False, False, False),
    ("+2025-3-7", False, False, False),
    ("02025-3-7", False, False, False),
    ("2025-003-7", False, False, False),
    ("２０２５-03-07", False, False, False),
    ("0000-03-07", False, False, False),
    ("2025-02-29", False, False, False),
    ("2025-03", False, False, False),
    ("2025", False, False, False),
    ("", False, False, False),
]


def test_each_table_parses_only_its_supported_date_formats(spark, tables):
    folder = tables(
        raw_transactions=[
            (text, str(n), 1.0, "USD", 1.0)
            for n, (text, *_) in enumerate(DATE_PARSING_CASES)
        ],
        raw_asset_prices=[
            (text, str(n), "1") for n, (text, *_) in enumerate(DATE_PARSING_CASES)
        ],
        raw_currency_exchange_price=[
            (text, str(n), 1.0) for n, (text, *_) in enumerate(DATE_PARSING_CASES)
        ],
    )
    cleaned_dfs = [
        staging.clean_trades(read_table(spark, folder, "raw_transactions")),
        staging.clean_prices(read_table(spark, folder, "raw_asset_prices")),
        staging.clean_rates(read_table(spark, folder, "raw_currency_exchange_price")),
    ]
    for index, df in enumerate(cleaned_dfs, start=1):
        parsed_dates = {
            DATE_PARSING_CASES[int(row[1])][0]: row.date for row in df.collect()
        }
        assert parsed_dates == {
            case[0]: MARCH_7 for case in DATE_PARSING_CASES if case[index]
        }


def test_prices_must_be_finite_decimal_numbers(spark, tables):
    valid_prices = {
        "12,5": 12.5,
        " -1e2 ": -100.0,
        "+.5": 0.5,
        "7.": 7.0,
        "0": 0.0,
        "1.0E7": 1e7,
    }
    invalid_prices = [
        "1.234,5",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "12d",
        "1f",
        "0x1p3",
    ]
    invalid_prices += ["", " ", ".", "1 2", "\t1", "1\n"]
    raw_prices = [*valid_prices, *invalid_prices]
    folder = tables(
        raw_asset_prices=[
            ("2025-03-07", str(index), text) for index, text in enumerate(raw_prices)
        ]
    )
    assert {
        raw_prices[int(row.ticker)]: row.price
        for row in stage_prices(spark, folder).collect()
    } == valid_prices


def test_trade_codes_are_upper_cased_but_not_trimmed(spark, tables):
    folder = tables(raw_transactions=[("2025-03-07", " straße", 1.0, "", -0.0)] * 2)
    assert (
        collect_sorted_rows(stage_trades(spark, folder))
        == [(MARCH_7, " STRASSE", 1.0, "", 0.0)] * 2
    )


def test_metadata_codes_are_trimmed_of_unicode_whitespace(spark, tables):
    rows = [
        ("\t é a \n", " Name ", "\u3000"),
        ("É A", " Name ", ""),
        ("É A", "name", ""),
    ]
    staged_df = stage_metadata(spark, tables(raw_asset_metadatas=rows))
    assert collect_sorted_rows(staged_df) == [
        ("É A", " Name ", ""),
        ("É A", "name", ""),
    ]


def test_rejected_trades_are_quarantined_with_first_failure_reason(
    spark, tables, warehouse
):
    rows = [
        ("soon", "A", NAN, None, 1.0),
        ("soon", "B", NAN, "USD", 1.0),
        ("2025-03-07", "C", 1.0, "USD", INFINITY),
    ]
    assert stage_trades(
        spark, tables(raw_transactions=rows), warehouse.root.path
    ).isEmpty()
    assert collect_sorted_rows(
        warehouse.quarantine("raw_transactions").read(),
        "ticker",
        "trade_date",
        "reason",
    ) == [
        ("A", "soon", "null_field"),
        ("B", "soon", "bad_date"),
        ("C", "2025-03-07", "bad_number"),
    ]


@pytest.mark.parametrize(
    ("table", "clean"),
    [
        ("raw_transactions", staging.clean_trades),
        ("raw_asset_prices", staging.clean_prices),
        ("raw_currency_exchange_price", staging.clean_rates),
    ],
)
def test_every_row_is_either_accepted_or_rejected(spark, tables, table, clean):
    rows = generate_dirty_tables()[table]
    raw_df = read_table(spark, tables(**{table: rows}), table).selectExpr(
        "*", "_metadata.row_index AS place"
    )
    row_indices = collect_sorted_rows(clean(raw_df), "place") + collect_sorted_rows(
        staging.get_rejected_rows(table, raw_df), "place"
    )
    assert Counter(row_indices) == Counter((index,) for index in range(len(rows)))


def test_staging_views_are_queryable_with_sql(spark, tables):
    counts = dict(publish_views(spark, tables(**SMALL_PORTFOLIO)).collect())
    assert counts == {
        "stage_trades": 7,
        "stage_prices": 6,
        "stage_fx_rates": 3,
        "stage_metadata": 3,
    }
    assert collect_sorted_rows(
        spark.sql("SELECT rate FROM stage_fx_rates WHERE date = '2026-05-01'")
    ) == [(1.25,)]
