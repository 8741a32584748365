"""Test accounting, risk and audit queries against hand-calculated results. All input is synthetic."""

from datetime import date, datetime

import pytest

from tallyfolio.queries import accounting, audits, ingestion, reports, risk
from tests.samples import (
    NAN,
    make_fx_payload,
    make_metadata_payload,
    make_price_payload,
)
from tests.support import collect_sorted_rows

NIGHT = datetime(2025, 3, 6, 2)
NEXT_NIGHT = datetime(2025, 3, 7, 2)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def trades(ticker: str, currency: str, *rows: tuple[int, float, float]) -> list[tuple]:
    """Build raw transaction rows from (day in March, price, amount) tuples."""
    return [
        (str(march_date(day)), ticker, float(price), currency, float(amount))
        for day, price, amount in rows
    ]


def closes(ticker: str, *prices: float) -> list[tuple]:
    """Build one closing price row per day, starting on March 1."""
    return [
        (str(march_date(day)), ticker, str(price))
        for day, price in enumerate(prices, start=1)
    ]


def make_usd_rates(*rates: float) -> list[tuple]:
    return [
        (str(march_date(day)), "USD", float(rate))
        for day, rate in enumerate(rates, start=1)
    ]


def described(*tickers: str) -> list[tuple]:
    return [(ticker, ticker, "XA") for ticker in tickers]


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row, abs=1e-9) for row in rows]


@pytest.fixture
def lots(tables):
    """Input tables where A buys 20 units for 150 EUR and 10 for 300, B first sells more than it later buys,
    and C sells exactly one lot.
    """
    return tables(
        raw_transactions=trades(
            "A", "USD", (1, 10, 10), (1, 20, 10), (2, 30, 10), (2, 40, -5), (3, 50, -19)
        )
        + trades("B", "EUR", (1, 10, -4), (2, 6, 3))
        + trades("C", "EUR", (1, 1, 5), (2, 2, 5), (3, 3, -5)),
        raw_asset_prices=closes("A", 10, 30, 60),
        raw_currency_exchange_price=make_usd_rates(2, 1, 2),
        raw_asset_metadatas=described("A", "B", "C"),
    )


def test_realised_gains_match_sales_to_lots_in_fifo_order(spark, lots):
    assert collect_sorted_rows(
        accounting.fifo_realised_gains(spark, lots, march_date(5))
    ) == approx_rows(
        ("A", 20250302, 5, 5, 200, 37.5, 162.5),
        ("A", 20250303, 19, 19, 475, 15 * 7.5 + 4 * 30, 242.5),
        ("B", 20250301, 4, 3, 30, 18, 12),
        ("C", 20250303, 5, 5, 15, 5, 10),
    )


def test_open_lots_contain_only_unsold_units(spark, lots):
    assert collect_sorted_rows(
        accounting.fifo_open_lots(spark, lots, march_date(5))
    ) == approx_rows(("A", 20250302, 3, 6, 180, 180), ("C", 20250302, 3, 5, 10, 0))


def test_average_cost_handles_oversold_closed_and_reopened_positions(spark, tables):
    history = [
        (1, 10, 10),
        (2, 20, 10),
        (2, 30, -5),
        (3, 10, -100),
        (4, 9, -1),
        (5, 8, 2),
        (6, 9, -2),
        (7, 7, 1),
    ]
    fractional_trades = [(1, 10, 0.1), (2, 10, 0.2), (3, 10, -0.3)]
    rows = trades("A", "EUR", *history) + trades("B", "EUR", *fractional_trades)
    input_dir = tables(raw_transactions=rows, raw_asset_metadatas=described("A", "B"))
    assert [
        row[2:]
        for row in collect_sorted_rows(accounting.average_cost_basis(spark, input_dir))
    ] == approx_rows(
        *[
            (10, 10, 0),
            (15, 15, 75),
            (0, None, -75),
            (0, None, 0),
            (2, 8, 0),
            (0, None, 2),
            (1, 7, 0),
        ],
        *[(0.1, 10, 0), (0.3, 10, 0), (0, None, 0)],
    )


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark, tables):
    prices = (
        closes("TIES", 100, 100, 50, 50, 100, 200, 100)
        + closes("SUNK", 10, 8, 9)
        + closes("UP", 1, 1, 2)
    )
    assert collect_sorted_rows(
        risk.max_drawdown(spark, tables(raw_asset_prices=prices))
    ) == [
        ("SUNK", pytest.approx(0.2), march_date(1), march_date(2), None),
        ("TIES", 0.5, march_date(1), march_date(3), march_date(5)),
        ("UP", 0, None, None, None),
    ]


def test_value_at_risk_rounds_up_tail_day_count(spark, tables):
    # Both holdings end at 100 EUR. Out of 21 days, the tail is the worst 2 at 95% confidence and the worst 1 at 99%.
    input_dir = tables(
        raw_transactions=trades("E", "EUR", (1, 1, 1)) + trades("U", "USD", (1, 1, 2)),
        raw_asset_prices=closes("E", 100, 80, 100, 90, *[100] * 18) + closes("U", 100),
        raw_currency_exchange_price=make_usd_rates(1, 1, 1, 2),
        raw_asset_metadatas=described("E", "U"),
    )
    assert collect_sorted_rows(
        risk.historical_value_at_risk(spark, input_dir)
    ) == approx_rows(
        *[("*", 95, 20, 40), ("*", 99, 60, 60)],
        *[("EUR", 95, 10, 15), ("EUR", 99, 20, 20)],
        *[("USD", 95, 0, 25), ("USD", 99, 50, 50)],
    )


def test_time_weighted_return_ignores_cash_flows_and_days_without_holdings(
    spark, tables
):
    input_dir = tables(
        raw_transactions=trades(
            "A", "EUR", (1, 10, 1), (2, 20, 9), (3, 10, -10), (5, 40, 1)
        ),
        raw_asset_prices=closes("A", 10, 20, 10, 99, 40, 60),
        raw_asset_metadatas=described("A"),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            reports.time_weighted_return(spark, input_dir, march_date(6))
        )
    ] == approx_rows(
        (1, 1, 1), (2, 2, 1), (0.5, 1, 0.5), (1, 1, 0.5), (1, 1, 0.5), (1.5, 1.5, 0.75)
    )


def test_daily_gain_attribution_uses_overnight_positions(spark, tables):
    input_dir = tables(
        raw_transactions=trades("A", "USD", (1, 10, 10), (2, 10, 10)),
        raw_asset_prices=closes("A", 10, 12, 15),
        raw_currency_exchange_price=make_usd_rates(1, 2, 0),
        raw_asset_metadatas=described("A"),
    )
    # Buying below the close on March 2 adds a gain of 10. A zero FX rate zeroes the value with no price or FX effect.
    assert collect_sorted_rows(
        reports.daily_gain_explain(spark, input_dir, march_date(3))
    ) == approx_rows((20250302, "USD", 20, -60, -30), (20250303, "USD", 0, 0, -120))


def test_holding_period_ends_when_position_is_flat_or_changes_side(spark, tables):
    history = [
        (1, 1, 0.1),
        (2, 1, 0.2),
        (4, 1, -0.3),
        (5, 1, 4),
        (5, 1, -4),
        (6, 1, -2),
        (7, 1, 5),
        (9, 1, -1),
    ]
    assert collect_sorted_rows(
        audits.position_spells(
            spark, tables(raw_transactions=trades("A", "EUR", *history)), march_date(10)
        )
    ) == [
        ("A", march_date(1), march_date(3), "long", False, 3, pytest.approx(0.3)),
        ("A", march_date(6), march_date(6), "short", False, 1, 2),
        ("A", march_date(7), march_date(10), "long", True, 4, 3),
    ]


def test_price_spike_requires_five_prior_quotes_and_over_50_percent_deviation_from_median(
    spark, tables
):
    prices = closes("EARLY", 10, 10, 10, 10, 99) + closes("EDGE", *[10] * 5, 15, 5)
    prices += closes("EVEN", 10, 10, 10, 12, 12, 12, 22, 3)
    assert collect_sorted_rows(
        audits.price_spikes(spark, tables(raw_asset_prices=prices))
    ) == [
        ("EVEN", march_date(7), 22, 11, 2),
        ("EVEN", march_date(8), 3, 12, 0.25),
    ]


def test_reconciliation_assigns_first_matching_outcome_to_each_raw_trade(spark, tables):
    invalid_trades = [
        (None,) * 5,
        ("soon", "a", NAN, "USD", -2.0),
        ("2025-03-02", "A", 1.0, "USD", NAN),
    ]
    input_dir = tables(
        raw_transactions=invalid_trades
        + trades("A", "USD", (1, 1, 1), (2, 1, 3), (5, 1, -3), (6, 1, 7))
        + trades("A ", "USD", (9, 1, 1))
        + trades("B", "USD", (2, 1, 1))
        + trades("B", "EUR", (9, 1, 1)),
        raw_currency_exchange_price=make_usd_rates(0, 2),
        raw_asset_metadatas=described("A", "B"),
    )
    assert collect_sorted_rows(
        audits.ledger_reconciliation(spark, input_dir, march_date(5))
    ) == [
        ("", "null_field", 1, 0),
        ("A", "bad_date", 1, 2),
        ("A", "bad_number", 1, 0),
        ("A", "no_rate", 1, 1),
        ("A", "outside_calendar", 1, 7),
        ("A", "valued", 2, 6),
        ("A ", "no_metadata", 1, 1),
        ("B", "ambiguous_asset", 2, 2),
    ]


def test_backfill_uses_latest_response_containing_each_missing_close(spark, tables):
    def make_history_payload(*quotes: tuple[int, float]) -> str:
        return (
            "["
            + ",".join(
                make_price_payload(str(march_date(day)), close)[1:-1]
                for day, close in quotes
            )
            + "]"
        )

    responses = [
        (3, NIGHT, "A", make_history_payload((3, 30), (2, 20), (1, 99))),
        (1, NEXT_NIGHT, "a", make_history_payload((4, 41), (3, 31))),
        (2, NEXT_NIGHT, "A", make_history_payload((4, 42), (4, 43))),
    ]
    backfilled_df = ingestion.backfill_prices(
        spark, tables(raw_asset_prices=closes("A", 10), price_responses=responses)
    )
    assert collect_sorted_rows(backfilled_df) == [
        (march_date(2), "A", 20, 3),
        (march_date(3), "A", 31, 1),
        (march_date(4), "A", 42, 2),
    ]


def test_unanswered_requests_report_failure_reason(spark, tables):
    input_dir = tables(
        raw_transactions=trades("A", "USD", (1, 1, 1))
        + trades("B", "GBP", (1, 1, 1))
        + trades("C", "CHF", (1, 1, 0)),
        metadata_responses=[
            (1, NIGHT, "a", make_metadata_payload("Alpha")),
            (2, NIGHT, "B", make_metadata_payload("Beta")),
            (3, NIGHT, "B", make_metadata_payload("")),
        ],
        price_responses=[
            (1, NIGHT, "A", "[]"),
            (2, NIGHT, "A", "<html>"),
            (3, NIGHT, "B", None),
        ],
        fx_responses=[(1, NIGHT, make_fx_payload("2025-03-05", usd=1.1))],
    )
    assert collect_sorted_rows(ingestion.unanswered_requests(spark, input_dir)) == [
        ("metadata", "B", "not_found"),
        ("metadata", "C", "no_response"),
        ("prices", "A", "not_found"),
        ("prices", "B", "rejected"),
        ("rates", "GBP", "not_found"),
    ]
