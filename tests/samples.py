"""Test input tables. All names, prices and malformed payloads are synthetic."""

import json
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd

from tallyfolio.sources.schemas import SHEET_HEADINGS

HEADER = ",".join(SHEET_HEADINGS.values())
NAN, INFINITY = float("nan"), float("inf")

# A portfolio small enough to value by hand. May 1 is a Friday, so May 2 and 3 must be forward-filled.
SMALL_AS_OF = date(2026, 5, 5)
SMALL_PORTFOLIO = {
    "raw_transactions": [
        ("2026.05.01.", "aaa", 100.0, "usd", 10.0),
        ("2026-05-04", "AAA", 120.0, "USD", -4.0),
        ("2026-05-01", "BBB", 50.0, "EUR", 1.0),
        ("2026-05-01", "BBB", 50.0, "EUR", 1.0),
        ("2026-05-01 09:30", "CCC", 10.0, "GBP", 5.0),
        ("2026-05-05", "CCC", 12.0, "GBP", -5.0),
        ("2026-05-02", "DDD", 1.0, "USD", 1.0),
    ],
    "raw_asset_prices": [
        ("2026-05-01T00:00:00.000Z", "AAA", "100"),
        ("2026-05-01T00:00:00.000Z", "aaa", "100,0"),
        ("2026-05-04T00:00:00.000Z", "AAA", "120"),
        ("2026-05-05T00:00:00.000Z", "AAA", "125"),
        ("2026-05-04T00:00:00.000Z", "BBB", "55"),
        ("2026-05-01T00:00:00.000Z", "CCC", "10"),
        ("2026-05-04T00:00:00.000Z", "CCC", "11"),
    ],
    "raw_currency_exchange_price": [
        ("2026-05-01", "USD", 1.0),
        ("2026-05-01", "usd", 1.5),
        ("2026-05-04", "USD", 1.6),
        ("2026-05-04", "GBP", 0.8),
    ],
    "raw_asset_metadatas": [
        (" aaa ", "Alpha Inc", " xa "),
        ("BBB", "Beta SA", "XB"),
        ("CCC", "Gamma plc", "XC"),
    ],
}


def make_small_portfolio(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the small portfolio with extra rows appended to the named input tables."""
    return {
        name: SMALL_PORTFOLIO.get(name, []) + extra_rows.get(name, [])
        for name in {*SMALL_PORTFOLIO, *extra_rows}
    }


def make_sheet_csv(*lines: str) -> str:
    return "\n".join([HEADER, *lines])


def make_price_payload(day: str, close: float) -> str:
    return json.dumps([{"date": f"{day}T00:00:00.000Z", "close": 1, "adjClose": close}])


def make_metadata_payload(name: str | None, exchange: str | None = "XA") -> str:
    return json.dumps({"name": name, "exchangeCode": exchange})


def make_fx_payload(day: str, **rates: float) -> str:
    return json.dumps(
        [
            {"date": day, "base": "EUR", "quote": quote, "rate": rate}
            for quote, rate in rates.items()
        ]
    )


# One nightly batch for the small portfolio: a new holding in a new currency, with duplicate and malformed records.
_LANDED_AT = datetime(2026, 5, 7, 2)
SMALL_LANDING = {
    "trade_inbox": [
        (
            1,
            _LANDED_AT,
            make_sheet_csv(
                "2026-05-06,eee,20,CHF,3", "2026-05-06,eee,20,CHF,3", "ask the broker"
            ),
        )
    ]
    * 2,
    "price_responses": [
        (1, _LANDED_AT, "EEE", make_price_payload("2026-05-06", 21.5)),
        (2, _LANDED_AT, "EEE", make_price_payload("2026-05-06", 21.5)),
        (3, _LANDED_AT, "CCC", make_price_payload("2026-05-06", 12)),
        (4, _LANDED_AT, "AAA", "<html>"),
    ],
    "metadata_responses": [
        (1, _LANDED_AT, "AAA", make_metadata_payload("Alpha Corp")),
        (2, _LANDED_AT, "EEE", make_metadata_payload("Epsilon AG")),
    ],
    "fx_responses": [(1, _LANDED_AT, make_fx_payload("2026-05-06", CHF=0.5, GBP=0.8))],
}


def make_price_rows(
    returns: Mapping[str, np.ndarray], end_date: str = "2025-12-31"
) -> list[tuple]:
    """Build raw price rows from the given log returns, on weekdays up to ``end_date``."""
    rows = []
    for ticker, log_returns in returns.items():
        prices = 100 * np.exp(np.cumsum([0, *log_returns]))
        days = pd.bdate_range(end=end_date, periods=len(prices))
        rows += [
            (f"{day:%Y-%m-%d}", ticker, repr(float(price)))
            for day, price in zip(days, prices)
        ]
    return rows


def generate_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate raw and landing tables with varied data quality issues, skewed so one ticker has a third of the rows."""
    rng = random.Random(seed)
    currency_by_ticker = {
        "HOT": "USD",
        "AAA": "EUR",
        "AAB": "GBP",
        "ÉCU": "CHF",
        "𝔸X": "USD",
        "ＡX": "USD",
        "": "JPY",
        "NORATE": "GBX",
        "NOPRICE": "USD",
        "FLAT": "EUR",
        "TWICE": "USD",
        "TWONAMES": "EUR",
        "SHARED": "USD",
    }
    tables = {
        **_generate_dirty_raw_tables(rng, currency_by_ticker),
        **_generate_dirty_landing_tables(rng, currency_by_ticker),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _pick_skewed_ticker(rng: random.Random, tickers: Mapping[str, str]) -> str:
    return "HOT" if rng.random() < 1 / 3 else rng.choice(list(tickers))


def _randomize_case(rng: random.Random, code: str) -> str:
    return code.lower() if rng.random() < 0.2 else code


def _add_dirty_rows(
    rng: random.Random, rows: list[tuple], *bad_values_by_column: list
) -> list[tuple]:
    """Return the rows plus duplicates, one corrupted row per column and bad value (including null), and an all-null row."""
    corrupted_rows = []
    for column_index, values in enumerate(bad_values_by_column):
        for value in [None, *values]:
            row = rng.choice(rows)
            corrupted_rows.append(
                (*row[:column_index], value, *row[column_index + 1 :])
            )
    return [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *corrupted_rows,
        (None,) * len(bad_values_by_column),
    ]


def _generate_dirty_raw_tables(
    rng: random.Random, currency_by_ticker: Mapping[str, str]
) -> dict[str, list[tuple]]:
    days = [day.date() for day in pd.bdate_range("2024-12-16", "2025-12-31")]
    bad_dates = [
        "",
        "2025",
        "2025-03",
        "2025-02-30",
        "2025-3-7 9:30",
        " 2025-3-7",
        "07.03.2025",
    ]
    bad_dates += ["2026-01-01", "2205-01-01"]
    date_formats = [
        "{:%Y-%m-%d}",
        "{:%Y.%m.%d.}",
        "{0.year}-{0.month}-{0.day}",
        "{:%Y-%m-%d}T23:30:00-05:00",
    ]

    trades = []
    for _ in range(900):
        ticker = _pick_skewed_ticker(rng, currency_by_ticker)
        raw_date = rng.choice(date_formats).format(
            rng.choice(days) - timedelta(rng.randrange(3))
        )
        price = rng.uniform(70, 130)
        amount = rng.randrange(-60, 80) / 8
        trades.append(
            (
                raw_date,
                _randomize_case(rng, ticker),
                price,
                _randomize_case(rng, currency_by_ticker[ticker]),
                amount,
            )
        )
    trades = _add_dirty_rows(
        rng,
        trades,
        bad_dates,
        ["HOT ", "\tAAA", "AAC", "HT", "HOTS", "ECU", "𝔸", "Z", "UNHEARD"],
        [NAN, INFINITY, 0.0, -5.0],
        [],
        [NAN, -INFINITY, 0.0],
    )
    trades += [("2205-01-01", "TWICE", 1.0, "GBP", 1.0)]
    for day, units in ((2, 0.1), (3, 0.2), (4, -0.3)):
        trades.append((f"2025-06-0{day}", "RESIDUE", 3.0 * day, "EUR", units))

    prices = []
    market_returns = [rng.gauss(0, 0.01) for _ in days]
    for ticker in sorted({*currency_by_ticker, "UNTRADED"} - {"NOPRICE"}):
        close, quoted_range = 100.0, range(
            rng.randrange(30), len(days) - rng.choice([0, 0, 4, 20])
        )
        for day_index in (
            day_index for day_index in quoted_range if rng.random() > 0.15
        ):
            close *= (
                1
                if ticker == "FLAT"
                else 1 + market_returns[day_index] + rng.gauss(0, 0.01)
            )
            raw_price = f"{close:.2f}".replace(".", rng.choice("....,"))
            prices.append(
                (
                    f"{days[day_index]}T00:00:00.000Z",
                    _randomize_case(rng, ticker),
                    raw_price,
                )
            )
    bad_prices = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1.234,5",
        "12d",
        "0x1p3",
        "0",
        "-3",
        " 1e3 ",
        "+.5",
        "1200.",
    ]
    prices = _add_dirty_rows(
        rng, prices, [*bad_dates, "2025.03.07"], ["HOT "], bad_prices
    )
    prices += [("2025-03-08", "AAB", "0"), ("2025-03-15", "AAB", "-1")]

    fx_specs = [
        ("USD", 1.1, 0),
        ("GBP", 0.8, 90),
        ("CHF", 0.9, 5),
        ("JPY", 160, 0),
        ("EUR", 2, 200),
    ]
    rates = [
        (str(day), _randomize_case(rng, currency), mean_rate * rng.uniform(0.98, 1.02))
        for currency, mean_rate, start_index in fx_specs
        for day in days[start_index:]
        for _ in range(rng.randrange(3))
    ]
    rates = _add_dirty_rows(
        rng,
        rates,
        [*bad_dates, "2025-03-07T16:00:00Z"],
        ["USD ", "XXX"],
        [NAN, INFINITY, 0.0],
    )
    rates += [("2025-05-03", "USD", 0.0), ("2025-05-10", "CHF", -1.0)]

    metadata = [
        (ticker, f"{ticker} Holding", rng.choice(["XA", " xb\t", ""]))
        for ticker in [*currency_by_ticker, "RESIDUE"]
    ]
    metadata += [
        ("\u00a0aaa\u2003", "AAA Holding", metadata[1][2]),
        ("TWONAMES", "Other Name", "XA"),
        ("UNTRADED", "SHARED Holding", "XA"),
        ("BLANK1", "", "XA"),
        ("BLANK2", "", "XA"),
    ]
    return {
        "raw_transactions": trades,
        "raw_asset_prices": prices,
        "raw_currency_exchange_price": rates,
        "raw_asset_metadatas": _add_dirty_rows(rng, metadata, [], [], []),
    }


def _generate_dirty_landing_tables(
    rng: random.Random, currency_by_ticker: Mapping[str, str]
) -> dict[str, list[tuple]]:
    landing_currencies = {**currency_by_ticker, "UNTRADED": "SEK"}
    bad_payloads = [None, "", " ", "[]", "{}", "null", "7", '{"detail": "later"}']
    bad_payloads += ['[{"date": "2026-01', "<html>", "[] []", "[7]"]

    def pick_date() -> str:
        return rng.choice(
            [
                "2025-11-03",
                "2025-12-31",
                "2026-01-05",
                "2026-01-05",
                "2026-01-06",
                "2026-02-30",
            ]
        )

    def pick_timestamp() -> datetime:
        return datetime(2026, 1, 5) + timedelta(
            hours=12 * rng.randrange(5), minutes=rng.choice([0, 0, 9, 10])
        )

    def make_trade_line() -> str:
        ticker = _pick_skewed_ticker(rng, landing_currencies)
        amount = rng.choice(["1", "-2.5", " +3 ", "4e0", "", "5 pcs", "1,5"])
        fields = [
            pick_date(),
            _randomize_case(rng, ticker),
            f"{rng.uniform(70, 130):.4f}",
            landing_currencies[ticker],
            amount,
        ]
        return ",".join(
            f'"{field}"' if rng.random() < 0.2 else field for field in fields
        )

    contents = [
        make_sheet_csv(*(make_trade_line() for _ in range(rng.randrange(12))))
        for _ in range(20)
    ]
    contents += [
        None,
        "",
        "Date,Ticker\n1,2",
        "\ufeff"
        + make_sheet_csv(make_trade_line(), "", make_trade_line()).replace(
            "\n", "\r\n"
        ),
    ]
    contents += [make_sheet_csv("2026-01-07,AAB,1,USD,1", "2024-11-30,AAA,90,EUR,1")]
    inbox = [
        (file_id, pick_timestamp(), content) for file_id, content in enumerate(contents)
    ]

    def make_responses(payloads: list[str | None]) -> list[tuple]:
        ids = rng.sample(range(10_000), len(payloads) + len(bad_payloads))
        return [
            (
                response_id,
                pick_timestamp(),
                _randomize_case(rng, _pick_skewed_ticker(rng, landing_currencies)),
                payload,
            )
            for response_id, payload in zip(ids, payloads + bad_payloads)
        ]

    names = [f"Name {number}" for number in range(300)] + ["", None] * 20
    price_payloads = [
        make_price_payload(pick_date(), rng.choice([0, 99.5, 100, 101.25]))
        for _ in range(200)
    ]
    metadata_payloads = [
        make_metadata_payload(rng.choice(names), rng.choice(["XA", " xa", "XB"]))
        for _ in range(70)
    ]
    fx_payloads = [
        make_fx_payload(pick_date(), USD=rng.uniform(1, 1.2), gbp=0.8, SEK=11, NOK=12)
        for _ in range(20)
    ]
    return {
        "trade_inbox": inbox + rng.choices(inbox, k=12),
        "price_responses": make_responses(
            [*price_payloads, '[{"date": "2026-01-05", "adjClose": "1"}]']
        ),
        "metadata_responses": make_responses(
            [
                *metadata_payloads,
                '{"name": 1, "exchangeCode": "XA"}',
                '{"name": "Alone"}',
            ]
        ),
        "fx_responses": [
            (response_id, timestamp, payload)
            for response_id, timestamp, _, payload in make_responses(fx_payloads)
        ],
    }
