"""Tests that verify solver results by substituting them into their defining equations."""

import numpy as np
import pandas as pd
import pytest

from tallyfolio.analytics import series
from tallyfolio.analytics.rebalancing import (
    compute_capped_weights,
    compute_risk_parity_weights,
)
from tallyfolio.functions.frames import create_small_frame
from tallyfolio.queries import accounting, risk
from tests.samples import generate_dirty_tables
from tests.support import (
    make_return_matrix,
    load_2025_returns,
    collect_sorted_rows,
    run_reference_sql,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_dir, tables):
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else tables(**generate_dirty_tables())
    )


def assert_equal_risk(weights: pd.Series, returns: pd.DataFrame) -> None:
    covariance = returns[weights.index].cov().to_numpy()
    risk_contributions = weights.to_numpy() * (
        (covariance + np.diag(np.diag(covariance))) / 2 @ weights.to_numpy()
    )
    assert weights.sum() == pytest.approx(1) and (weights > 0).all()
    np.testing.assert_allclose(risk_contributions, risk_contributions.mean(), rtol=1e-8)


def test_money_weighted_returns_solve_irr_equation(spark, folder):
    flows = run_reference_sql(folder, "daily_trade_flows").to_pandas()
    flows["years"] = (
        pd.Timestamp("2025-12-31") - pd.to_datetime(flows.date_id, format="%Y%m%d")
    ).dt.days / 365
    final_values = (
        run_reference_sql(folder, "asset_allocation")
        .to_pandas()
        .set_index("ticker")
        .value_base
    )
    results_by_ticker = {
        row.ticker: row
        for row in accounting.money_weighted_return(spark, folder).collect()
    }
    assert results_by_ticker.keys() == set(flows.ticker)

    def brackets_root(
        ticker_flows: pd.DataFrame, final_value: float, *rates: float
    ) -> bool:
        low_residual, high_residual = (
            (ticker_flows.daily_cost_base * (1 + rate) ** ticker_flows.years).sum()
            - final_value
            for rate in rates
        )
        return low_residual * high_residual < 0

    for ticker, ticker_flows in flows.groupby("ticker"):
        row = results_by_ticker[ticker]
        assert (row.flow_days, row.final_value) == (
            len(ticker_flows),
            pytest.approx(final_values[ticker]),
        )
        assert (
            row.solved
            == brackets_root(ticker_flows, final_values[ticker], -0.99, 10)
            == (row.annual_return is not None)
        )
        assert not row.solved or brackets_root(
            ticker_flows,
            final_values[ticker],
            row.annual_return - 1e-7,
            row.annual_return + 1e-7,
        )


def test_money_weighted_return_matches_simple_return_over_one_year(spark, tables):
    folder = tables(
        raw_transactions=[("2024-12-31", "A", 100.0, "EUR", 1.0)],
        raw_asset_prices=[("2025-12-31", "A", "110")],
        raw_asset_metadatas=[("A", "Alpha", "XA")],
    )
    assert collect_sorted_rows(accounting.money_weighted_return(spark, folder)) == [
        ("A", 1, 110, True, pytest.approx(0.1))
    ]


def test_risk_parity_weights_equalise_risk(spark, folder):
    held_tickers = (
        run_reference_sql(folder, "asset_allocation")
        .to_pandas()
        .query("value_base > 0")
        .ticker
    )
    returns = load_2025_returns(folder, min_observations=60, tickers=set(held_tickers))
    weights = risk.risk_parity_weights(spark, folder).toPandas().set_index("ticker")
    assert weights.observations.to_dict() == returns.count().to_dict()
    assert_equal_risk(weights.target_weight, returns.fillna(0))


@pytest.mark.parametrize("tickers", [1, 300])
def test_risk_parity_handles_hedges_duplicate_series_and_more_tickers_than_days(
    spark, tickers
):
    rng = np.random.default_rng(5)
    market_returns = rng.normal(0, 0.01, 70)
    returns = {
        f"T{index}": (
            rng.normal(market_returns * rng.choice([-5, 1, 3]), 10.0 ** -(index % 5))
            if index % 3
            else market_returns
        )
        for index in range(tickers)
    }
    weights = (
        compute_risk_parity_weights(make_return_matrix(spark, returns))
        .toPandas()
        .set_index("ticker")
        .target_weight
    )
    assert_equal_risk(weights, pd.DataFrame(returns))


def test_sum_blocks_aggregates_many_partitions_in_stages(spark, monkeypatch):
    monkeypatch.setattr(series, "_FAN_IN", 2)
    matrix = make_return_matrix(
        spark, {f"T{index}": np.arange(5.0) for index in range(20)}
    )
    repartitioned = series.ReturnMatrix(
        matrix.rows.repartition(7), matrix.tickers, matrix.days
    )
    assert repartitioned.sum_blocks(lambda block: block.sum(axis=0)).tolist() == [
        -40,
        -20,
        0,
        20,
        40,
    ]


def test_capping_repeats_until_no_weight_exceeds_cap(spark):
    holdings = [
        ("HUGE", 1e6),
        ("LARGE", 1e3),
        *((f"T{index}", 1.0 + index % 2) for index in range(10)),
        ("SHORT", -5.0),
    ]
    targets_df = compute_capped_weights(
        create_small_frame(spark, holdings, "ticker string, market_value_base double")
    )
    weights = dict(targets_df.select("ticker", "target_weight").collect())
    assert weights == pytest.approx(
        {
            "HUGE": 0.25,
            "LARGE": 0.25,
            **{ticker: value / 30 for ticker, value in holdings[2:-1]},
        }
    )
