"""Tests for parsing JSON responses. The malformed payloads are synthetic."""

from datetime import datetime

import pytest

from tallyfolio.queries import ingestion
from tallyfolio.sources.readers import read_table
from tallyfolio.sources.responses import ParsedResponses
from tests.samples import (
    SMALL_PORTFOLIO,
    make_fx_payload,
    make_metadata_payload,
    make_price_payload,
    make_small_portfolio,
)
from tests.support import collect_sorted_rows

NIGHT = datetime(2026, 5, 6, 2)
NEXT_NIGHT = datetime(2026, 5, 7, 2)

INVALID_JSON_PAYLOADS = [
    " ",
    "[",
    "[] x",
    "[] []",
    "[]]",
    "[],[]",
    "{}}",
    "[1,]",
    "[NaN]",
    "[01]",
    "{'a': 1}",
    '"a\tb"',
    "<html>",
]
COMMON_REJECTION_REASONS = {
    None: "no_payload",
    "": "no_payload",
    **dict.fromkeys(INVALID_JSON_PAYLOADS, "not_json"),
    **dict.fromkeys(
        ["null", "7", '"[]"', "true", "{}", '{"detail": "later"}', "[null]", "[[]]"],
        "wrong_shape",
    ),
}
REJECTION_REASONS_BY_TABLE = {
    "price_responses": {
        " [ ]\n": None,
        '[{"date": "", "adjClose": 1}, 7, {"date": 7}]': None,
        '[{"date": "d", "adjClose": 1e3, "low": 1, "low": 2}]': None,
        '[{"date": "d", "adjClose": "1", "adjClose": 1}]': None,
        '{"date": "d", "adjClose": 1, "low": 1, "low": 2}': "wrong_shape",
        '[{"low": 1, "low": 2}] x': "not_json",
        '{"date": "d", "adjClose": 1}': "wrong_shape",
        '[{"date": 20260105, "adjClose": 1}]': "wrong_shape",
        '[{"date": "d", "adjClose": "1"}]': "wrong_shape",
        '[{"date": "d", "adjClose": true}]': "wrong_shape",
        '[{"date": "d", "adjclose": 1}]': "wrong_shape",
        '[{"date": "d", "adjClose": null}, {"date": "d", "adjClose": 1}]': "wrong_shape",
    },
    "metadata_responses": {
        '{"name": null, "exchangeCode": ""}': None,
        '{"name": "A"}': "wrong_shape",
        '{"name": 1, "exchangeCode": "X"}': "wrong_shape",
        '{"name": "A", "exchangeCode": ["X"]}': "wrong_shape",
        '[{"name": "A", "exchangeCode": "X"}]': "wrong_shape",
        "[]": "wrong_shape",
    },
    "fx_responses": {
        "[]": None,
        '[{"date": "d", "quote": "", "rate": -1}]': None,
        '[{"date": "d", "quote": "USD", "rate": 1}, {"date": "d", "quote": "GBP"}]': "wrong_shape",
        '[{"date": "d", "quote": "USD", "rate": 1}, 7]': "wrong_shape",
        '[{"date": "d", "quote": null, "rate": 1}]': "wrong_shape",
    },
}


@pytest.mark.parametrize("table", REJECTION_REASONS_BY_TABLE)
def test_each_payload_gets_expected_rejection_reason(spark, tables, table):
    expected = COMMON_REJECTION_REASONS | REJECTION_REASONS_BY_TABLE[table]
    ticker_field = [] if table == "fx_responses" else ["AAA"]
    folder = tables(
        **{
            table: [
                (response_id, NIGHT, *ticker_field, payload)
                for response_id, payload in enumerate(expected)
            ]
        }
    )
    parsed_df = ParsedResponses.parse(table, read_table(spark, folder, table)).parsed
    assert dict(parsed_df.select("payload", "reason").collect()) == expected
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_extract_prices_preserves_precision_and_filters_to_held_tickers(
    spark, tables, warehouse
):
    closes = [0.1 + 0.2, 123456789.12345679, 1e-12, 7]
    rows = [
        (response_id, NIGHT, "aaa", make_price_payload("2026-05-05", close))
        for response_id, close in enumerate(closes)
    ]
    rows += [
        (8, NIGHT, "CCC", make_price_payload("2026-05-05", 1)),
        (9, NIGHT, "CCC", "<html>"),
    ]
    prices_df = ingestion.extract_prices(
        spark, tables(**SMALL_PORTFOLIO, price_responses=rows), warehouse.root.path
    )
    assert collect_sorted_rows(prices_df) == [
        (response_id, "2026-05-05T00:00:00.000Z", "aaa", close)
        for response_id, close in enumerate(closes)
    ]
    assert collect_sorted_rows(
        warehouse.quarantine("price_responses").read(), "response_id", "payload"
    ) == [(9, "<html>")]


def test_extract_metadata_uses_latest_valid_response_even_if_blank(spark, tables):
    rows = [
        (1, NEXT_NIGHT, "AAA", make_metadata_payload("Lost the tie")),
        (2, NEXT_NIGHT, "aaa", make_metadata_payload(' Société "A" ', "xa")),
        (3, NEXT_NIGHT, "AAA", "{}"),
        (4, NIGHT, "AAA", make_metadata_payload("Older")),
        (5, NIGHT, "BBB", make_metadata_payload("Beta")),
        (6, NEXT_NIGHT, "BBB", make_metadata_payload("Beta", None)),
        (7, NIGHT, "NEVER TRADED", make_metadata_payload("Other")),
    ]
    metadata_df = ingestion.extract_metadata(
        spark, tables(**SMALL_PORTFOLIO, metadata_responses=rows)
    )
    assert collect_sorted_rows(metadata_df) == [("aaa", ' Société "A" ', "xa", 2)]


def test_extract_fx_rates_preserves_position_in_unfiltered_response(spark, tables):
    folder = tables(
        **SMALL_PORTFOLIO,
        fx_responses=[(1, NIGHT, make_fx_payload("soon", GBP=0.8, EUR=1, usd=1.5))]
    )
    assert collect_sorted_rows(ingestion.extract_fx_rates(spark, folder)) == [
        (1, 3, "soon", "usd", 1.5)
    ]


def test_fetch_lists_ignore_case_and_rounding_error_in_closed_positions(spark, tables):
    trades = [("2026-05-01", "EEE", 1.0, "CHF", units) for units in (0.1, 0.2, -0.3)]
    folder = tables(
        **make_small_portfolio(
            raw_transactions=[*trades, ("2026-05-01", "bbb", 1.0, "eur", 1.0)]
        )
    )
    assert collect_sorted_rows(ingestion.fetch_lists(spark, folder)) == [
        *(("metadata", ticker) for ticker in ("AAA", "BBB", "CCC", "DDD", "EEE")),
        *(("prices", ticker) for ticker in ("AAA", "BBB", "DDD")),
        ("rates", "USD"),
    ]
