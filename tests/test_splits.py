"""Tests for announced and inferred share splits, using one synthetic ticker per scenario."""

from datetime import date, datetime

import numpy as np
import pytest

from tallyfolio.queries.accounting import split_adjusted_positions
from tests.samples import make_price_rows
from tests.support import collect_sorted_rows

CLOSES = [
    (day, float(price))
    for day, _, price in make_price_rows(
        {"": np.random.default_rng(6).normal(0, 0.003, 59)}
    )
]
SPLIT, SIX_DAYS = 30, (0, 10, 20, 30, 40, 50)


def scale_before_split(factor: float):
    return lambda day: factor if day < SPLIT else 1


def scale_on_split_day(factor: float):
    return lambda day: factor if day == SPLIT else 1


UNSCALED = scale_before_split(1)
# Each scenario is (close price multiplier, trade price multiplier, days on which 100 units are bought,
# expected final units, suspected but unconfirmed split ratio).
SPLIT_SCENARIOS = {
    "ADJUSTED": (UNSCALED, scale_before_split(4), SIX_DAYS, 1500, None),
    "TWO DAYS BEFORE": (UNSCALED, scale_before_split(4), SIX_DAYS[1:], 1100, None),
    "BOUGHT ONCE": (UNSCALED, scale_before_split(4), (0,), 100, 4),
    "REVERSE": (UNSCALED, scale_before_split(0.01), SIX_DAYS, 303, None),
    "FIVE FOR FOUR": (UNSCALED, scale_before_split(1.25), SIX_DAYS, 675, None),
    "FIVE FOR TWO": (UNSCALED, scale_before_split(2.5), SIX_DAYS, 1050, None),
    "AS FETCHED": (scale_before_split(2), scale_before_split(2), SIX_DAYS, 900, None),
    "REVERSE AS FETCHED": (
        scale_before_split(0.01),
        scale_before_split(0.01),
        SIX_DAYS,
        303,
        None,
    ),
    "SMALL AS FETCHED": (
        scale_before_split(1.25),
        scale_before_split(1.25),
        SIX_DAYS,
        675,
        None,
    ),
    "SUSPENDED": (scale_before_split(2), scale_before_split(2), (0,), 200, None),
    "SECOND CURRENCY": (UNSCALED, UNSCALED, (0, 5, 50), 600, None),
    "SPIKE": (scale_on_split_day(10), UNSCALED, SIX_DAYS, 600, None),
    "TYPO": (UNSCALED, scale_on_split_day(10), SIX_DAYS, 600, None),
    "CRASH": (scale_before_split(2.13), scale_before_split(2.13), SIX_DAYS, 600, None),
}


def test_splits_are_inferred_from_prices_or_ledger_without_false_positives(
    spark, tables
):
    prices = []
    trades = [
        (CLOSES[n][0], "SECOND CURRENCY", 1.5 * CLOSES[n][1], "USD", 100.0)
        for n in (20, 30, 40)
    ]
    for ticker, (
        close_factor,
        trade_price_factor,
        trade_days,
        _,
        _,
    ) in SPLIT_SCENARIOS.items():
        quoted_days = (
            n for n in range(60) if ticker != "SUSPENDED" or not 25 <= n < 35
        )
        prices += [
            (CLOSES[n][0], ticker, str(CLOSES[n][1] * close_factor(n)))
            for n in quoted_days
        ]
        trades += [
            (CLOSES[n][0], ticker, CLOSES[n][1] * trade_price_factor(n), "EUR", 100.0)
            for n in trade_days
        ]
    rows = collect_sorted_rows(
        split_adjusted_positions(
            spark, tables(raw_asset_prices=prices, raw_transactions=trades)
        )
    )
    assert {row[0]: row[5] for row in rows} == pytest.approx(
        {ticker: scenario[3] for ticker, scenario in SPLIT_SCENARIOS.items()}
    )
    assert [(row[0], *row[6:]) for row in rows if row[6]] == [
        ("BOUGHT ONCE", 4, "ledger", 1)
    ]
    assert {row[1] for row in rows if row[2] != 1 and row[0] != "SUSPENDED"} == {
        date.fromisoformat(CLOSES[SPLIT][0])
    }


def test_latest_valid_split_notice_is_applied(spark, tables):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 6, 1)
    notices = [
        (2, early, "AAA", "2025-03-03", 3, 1),
        (1, late, " aaa ", "2025-03-03T00:00:00.000Z", 21, 20),
        (3, late, "AAA", "2025-03-03", 2, 0),
        (4, early, "AAA", "2025-03-04", 1, 10),
        (5, late, "AAA", "2025-04-01", 2, 1),
        (6, late, "AAA", "2025-04-01", 1, 1),
        (7, late, "AAA", "2026-01-05", 2, 1),
        (8, late, "AAA", "soon", 2, 1),
        (9, late, "NEVER TRADED", "2025-03-03", 2, 1),
        (10, late, None, None, None, None),
    ]
    trades = [(day, "AAA", 1.0, "EUR", 200.0) for day in ("2025-03-02", "2025-03-03")]
    positions_df = split_adjusted_positions(
        spark, tables(raw_transactions=trades, share_splits=notices)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            positions_df, "date", "split_ratio", "booked_units", "adjusted_units"
        )
    ] == [
        pytest.approx(row)
        for row in [(1, 200, 21), (1.05, 400, 41), (0.1, 400, 41), (1, 400, 41)]
    ]


def test_only_announced_splits_are_applied_to_sample_data(spark, sample_dir):
    positions_df = split_adjusted_positions(spark, sample_dir("sf0.1"))
    assert collect_sorted_rows(
        positions_df.filter("split_ratio <> 1").select("evidence").distinct()
    ) == [("notice",)]
