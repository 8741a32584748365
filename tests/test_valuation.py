"""Test the marts against manually calculated portfolio valuations."""

from datetime import date

import pytest

from tallyfolio.operators.staging import Staged
from tallyfolio.operators.valuation import MEASURES
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.queries import marts, reports
from tallyfolio.sources.readers import read_tables
from tallyfolio.sources.schemas import RAW_TABLES
from tests.samples import (
    SMALL_AS_OF,
    SMALL_PORTFOLIO,
    generate_dirty_tables,
    make_small_portfolio,
)
from tests.support import assert_same_rows, collect_sorted_rows, session_settings

# Each entry is (ticker, days in May, expected values of the six measures).
EXPECTED_VALUATIONS = [
    ("AAA", (1, 2, 3), (10, 1000, 800, 1000, 800, 800)),
    ("AAA", (4,), (6, 720, 450, 520, 500, 692.307692)),
    ("AAA", (5,), (6, 750, 468.75, 520, 500, 721.153846)),
    ("BBB", (1, 2, 3), (2, 0, 0, 100, 100, 0)),
    ("BBB", (4, 5), (2, 110, 110, 100, 100, 110)),
    ("CCC", (1, 2, 3), (5, 50, 0, 50, 0, 0)),
    ("CCC", (4,), (5, 55, 68.75, 50, 0, 0)),
    ("CCC", (5,), (0, 0, 0, -10, -75, 0)),
]
EXPECTED_MEASURES = {
    (ticker, 20260500 + day): pytest.approx(values)
    for ticker, days, values in EXPECTED_VALUATIONS
    for day in days
}


@pytest.fixture
def portfolio_with(spark, tables):
    """Return a factory that builds the small sample portfolio with optional extra rows."""
    return lambda as_of=SMALL_AS_OF, **extra_rows: Portfolio.read(
        spark, tables(**make_small_portfolio(**extra_rows)), as_of
    )


def collect_measures(portfolio: Portfolio) -> dict[tuple[str, int], tuple]:
    return {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            portfolio.daily_snapshot(), "ticker", "date_id", *MEASURES
        )
    }


def test_marts_match_manual_valuation(portfolio_with):
    portfolio = portfolio_with()
    assert collect_measures(portfolio) == EXPECTED_MEASURES
    assert collect_sorted_rows(portfolio.dim_date())[0] == (
        20260501,
        date(2026, 5, 1),
        2026,
        5,
        "May",
        1,
        "Friday",
    )
    assert collect_sorted_rows(portfolio.dim_assets().drop("ticker_id"))[0] == (
        "AAA",
        "Alpha Inc",
        "XA",
        "USD",
    )
    assert portfolio.fact_transactions().count() == 6
    assert (
        collect_sorted_rows(
            portfolio.fact_asset_prices().filter("asset_price IS NULL"), "ticker"
        )
        == [("BBB",)] * 3
    )
    assert (
        collect_sorted_rows(
            portfolio.fact_fx_rates().filter("currency_rate IS NULL"), "currency_code"
        )
        == [("GBP",)] * 3
    )


def test_gain_attribution_separates_asset_and_fx_gains(spark, tables):
    gains = collect_sorted_rows(
        reports.gain_attribution(spark, tables(**SMALL_PORTFOLIO), SMALL_AS_OF)
    )
    assert [row[2:] for row in gains] == [
        pytest.approx((221.153846, -252.403846, -31.25)),
        (10, 0, 10),
        (75, 0, 75),
    ]


def test_eur_holdings_have_zero_eur_value_without_base_currency(spark, tables):
    staged = Staged.from_raw(read_tables(spark, tables(**SMALL_PORTFOLIO), RAW_TABLES))
    unconverted = {
        ("BBB", 20260500 + day): (2, 110 * (day > 3), 0, 100, 0, 0)
        for day in range(1, 6)
    }
    assert (
        collect_measures(Portfolio(spark, staged, SMALL_AS_OF, base_currency=None))
        == EXPECTED_MEASURES | unconverted
    )


def test_conflicting_prices_deduplicate_to_highest_price(portfolio_with):
    measures = collect_measures(
        portfolio_with(raw_asset_prices=[("2026-05-04", "AAA", "121")])
    )
    assert measures.keys() == EXPECTED_MEASURES.keys()
    assert measures["AAA", 20260504][:2] == (6, 726)


def test_trades_and_prices_after_as_of_date_are_ignored(portfolio_with):
    trade = ("2026-05-06", "AAA", 1.0, "USD", 9.0)
    price = ("2026-5-6", "AAA", "9")
    assert (
        collect_measures(
            portfolio_with(raw_transactions=[trade], raw_asset_prices=[price])
        )
        == EXPECTED_MEASURES
    )


def test_conflicting_metadata_or_currency_on_any_date_excludes_ticker(portfolio_with):
    portfolio = portfolio_with(
        raw_transactions=[("2030-01-01", "AAA", 1.0, "GBP", 1.0)],
        raw_asset_metadatas=[("BBB", "Beta AG", "XB")],
    )
    assert {ticker for ticker, _ in collect_measures(portfolio)} == {"CCC"}
    assert portfolio.dim_assets().count() == 5


def test_zero_fx_rate_is_treated_as_missing(portfolio_with):
    measures = collect_measures(
        portfolio_with(raw_currency_exchange_price=[("2026-05-05", "USD", 0.0)])
    )
    assert measures["AAA", 20260505] == pytest.approx((6, 750, 0, 520, 500, 721.153846))


def test_closed_position_rounding_error_is_treated_as_zero(portfolio_with):
    portfolio = portfolio_with(
        raw_transactions=[
            ("2026-05-01", "DUST", 7.0, "USD", units) for units in (0.1, 0.2, -0.3)
        ],
        raw_asset_prices=[("2026-05-01", "DUST", "1e12")],
        raw_asset_metadatas=[("DUST", "Dust", "XA")],
    )
    assert collect_measures(portfolio)["DUST", 20260505][:3] == (0, 0, 0)


def test_small_cost_is_preserved_after_large_trades(spark, tables):
    trades = [
        ("2026-05-01", 1e15, 1.0),
        ("2026-05-02", 1e15, -1.0),
        ("2026-05-03", 8.0, 1.0),
    ]
    folder = tables(
        raw_transactions=[
            (day, "BIG", price, "EUR", amount) for day, price, amount in trades
        ],
        raw_asset_prices=[("2026-05-03", "BIG", "10")],
        raw_asset_metadatas=[("BIG", "Big", "XA")],
    )
    assert collect_measures(Portfolio.read(spark, folder, SMALL_AS_OF))[
        "BIG", 20260505
    ] == (1, 10, 10, 8, 8, 10)
    assert collect_sorted_rows(
        reports.gain_attribution(spark, folder, SMALL_AS_OF), "asset_gain", "fx_gain"
    ) == [(2, 0)]


def test_calendar_start_is_clamped_to_2000_and_earlier_rows_are_not_carried_forward(
    portfolio_with,
):
    portfolio = portfolio_with(
        date(2000, 1, 2),
        raw_transactions=[
            ("1999-12-31", "BBB", 5.0, "EUR", 9.0),
            ("2000-01-02", "BBB", 5.0, "EUR", 1.0),
        ],
        raw_asset_prices=[("0001-01-01", "BBB", "4"), ("1999-12-31", "BBB", "5")],
    )
    assert collect_sorted_rows(
        portfolio.closing_valuation(), "ticker", "cumulative_amount", "asset_price"
    )[1] == ("BBB", 1, None)
    measures = collect_measures(portfolio)
    assert len(measures) == 6
    assert (measures["BBB", 20000101], measures["BBB", 20000102]) == (
        (0,) * 6,
        (1, 0, 0, 5, 5, 0),
    )


def test_valuation_is_empty_before_history_begins(portfolio_with):
    portfolio = portfolio_with(date(2026, 4, 30))
    assert portfolio.closing_valuation().isEmpty()
    for name in ("dim_date", "fact_asset_prices", "fact_fx_rates", "daily_snapshot"):
        assert portfolio.mart(name).isEmpty()


def test_prices_forward_fill_to_calendar_end_and_later_dates_raise(portfolio_with):
    assert collect_sorted_rows(
        portfolio_with(date(2099, 12, 31)).closing_valuation(), "ticker", "asset_price"
    )[0] == ("AAA", 125)
    with pytest.raises(ValueError, match="end of the calendar"):
        portfolio_with(date(2100, 1, 1)).daily_snapshot()


def test_snapshot_is_independent_of_row_order_and_session_settings(spark, tables):
    rows_by_table = generate_dirty_tables()
    expected = marts.daily_snapshot(spark, tables(**rows_by_table)).toArrow()
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, conf_overrides):
        assert_same_rows(
            marts.daily_snapshot(
                spark,
                tables(**{name: rows_by_table[name][::-1] for name in rows_by_table}),
            ),
            expected,
        )
