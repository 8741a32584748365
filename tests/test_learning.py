"""Test model outputs against brute-force results or by their accuracy on held-out data."""

from dataclasses import astuple
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.learning import volatility
from tallyfolio.learning.clusters import assign_risk_clusters
from tallyfolio.learning.factors import compute_principal_factors
from tallyfolio.learning.similarity import find_similar_pairs
from tallyfolio.queries import models
from tests.samples import make_price_rows
from tests.support import (
    assert_same_rows,
    make_return_matrix,
    load_2025_returns,
    collect_sorted_rows,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return sample_dir("sf0.01")


def mean_log_error(predicted: pd.Series, actual: pd.Series) -> float:
    return np.log(predicted / actual).abs().mean()


def generate_correlated_returns(
    seed: int, tickers: int, days: int
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    market_returns = rng.normal(0, 0.01, days)
    return {f"T{i}": rng.normal(market_returns, 0.01) for i in range(tickers)}


def assert_all_similar_pairs(pairs_df, returns: pd.DataFrame) -> None:
    correlations = sorted(returns.fillna(0).corr().stack().items())
    expected = [
        (left, right, pytest.approx(corr))
        for (left, right), corr in correlations
        if left < right and corr >= 0.9
    ]
    assert expected and collect_sorted_rows(pairs_df) == expected


def test_similar_pairs_match_brute_force_on_sample_data(spark, sample):
    assert_all_similar_pairs(
        models.similar_asset_pairs(spark, sample),
        load_2025_returns(sample, min_observations=120),
    )


def test_finds_similar_pairs_near_threshold_and_among_duplicate_series(spark):
    rng, returns = np.random.default_rng(7), generate_correlated_returns(
        8, tickers=60, days=200
    )
    returns |= {
        f"{ticker} twin": rng.normal(series, 0.0066)
        for ticker, series in returns.items()
    }
    returns |= {f"copy {i}": returns["T0"] for i in range(60)}
    returns |= {
        "near copy": rng.normal(returns["T0"], 0.001),
        "mirror": -returns["T1"],
        "levered": 3 * returns["T2"],
    }
    assert_all_similar_pairs(
        find_similar_pairs(make_return_matrix(spark, returns)), pd.DataFrame(returns)
    )


def assert_principal_components(factors_df, returns: pd.DataFrame) -> None:
    factors_df = factors_df.toPandas()
    correlations = returns.fillna(0).corr()
    loadings = factors_df.pivot(index="ticker", columns="factor", values="loading")
    assert set(loadings.index) == set(correlations.index) and list(
        loadings.columns
    ) == [1, 2, 3]
    eigenvectors = loadings.loc[correlations.index].to_numpy()
    eigenvalues = np.linalg.eigvalsh(correlations)[::-1][:3]
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        np.diag(eigenvectors.T @ correlations.to_numpy() @ eigenvectors),
        eigenvalues,
        atol=1e-8,
    )
    np.testing.assert_allclose(
        factors_df.variance_share,
        eigenvalues[factors_df.factor - 1] / len(eigenvectors),
        atol=1e-9,
    )
    assert (eigenvectors.sum(axis=0) >= -1e-9).all()


def test_return_factors_match_principal_components(spark, sample):
    assert_principal_components(
        models.return_factors(spark, sample),
        load_2025_returns(sample, min_observations=120),
    )


def test_pca_requires_three_tickers_and_handles_rank_deficient_returns(spark):
    returns = generate_correlated_returns(9, tickers=2, days=130)
    assert compute_principal_factors(make_return_matrix(spark, returns)).isEmpty()
    returns |= {"copy": returns["T0"], "mirror": -returns["T1"]}
    assert_principal_components(
        compute_principal_factors(make_return_matrix(spark, returns)),
        pd.DataFrame(returns),
    )


def test_risk_clusters_are_deterministic_and_have_lower_inertia_than_volatility_quartiles(
    spark, sample
):
    result = models.asset_risk_clusters(spark, sample).toArrow()
    assert_same_rows(
        result.drop_columns("cluster"),
        run_reference_sql(sample, "market_beta").select(result.column_names[:-1]),
    )
    assert_same_rows(
        assign_risk_clusters(
            spark.createDataFrame(result.sort_by("beta")).repartition(3)
        ),
        result,
    )

    assets = result.to_pandas().sort_values(["volatility", "ticker"], ignore_index=True)
    features = assets[["beta", "correlation"]].assign(
        volatility=np.log(assets.volatility)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(assets.cluster).mean()
    nearest_cluster = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.volatility.is_monotonic_increasing
    )
    assert (nearest_cluster == assets.cluster).mean() >= 0.95
    assert compute_inertia(assets.cluster) <= 0.9 * compute_inertia(
        assets.index * 4 // len(assets)
    )


@pytest.mark.parametrize("tickers", [1, 6])
def test_identical_assets_form_one_cluster(spark, tickers):
    rows = [(f"T{i}", 0.2, 1.0, 0.5) for i in range(tickers)]
    betas_df = create_small_frame(
        spark, rows, "ticker string, volatility double, beta double, correlation double"
    )
    assert (
        collect_sorted_rows(assign_risk_clusters(betas_df), "cluster")
        == [(0,)] * tickers
    )


def test_volatility_forecasts_beat_previous_month_baseline_on_held_out_months(
    spark, sample
):
    forecasts = models.volatility_forecast(spark, sample).toArrow()
    assert_same_rows(
        forecasts.drop_columns("forecast"), run_reference_sql(sample, "forecast_months")
    )
    holdout = forecasts.to_pandas()
    assert mean_log_error(holdout.forecast, holdout.actual) <= 0.95 * mean_log_error(
        holdout.previous, holdout.actual
    )


def test_volatility_forecast_has_no_leakage_from_target_month(spark, tables):
    returns = generate_correlated_returns(10, tickers=8, days=400)
    december_shock_returns = {
        ticker: np.concatenate([series[:-20], 5 * series[-20:]])
        for ticker, series in returns.items()
    }
    input_dirs = [
        tables(raw_asset_prices=make_price_rows(history))
        for history in (returns, december_shock_returns)
    ]
    baseline, shocked = (
        collect_sorted_rows(
            models.volatility_forecast(spark, input_dir).drop("previous", "actual")
        )
        for input_dir in input_dirs
    )
    assert len(baseline) == 8 * 6 and baseline == shocked


@pytest.mark.parametrize(("months", "tolerance"), [(10, 0.2), (10_000, 0.001)])
def test_volatility_model_recovers_coefficients_from_small_and_large_training_sets(
    spark, months, tolerance
):
    features_df = spark.range(months).selectExpr(
        "DATE '2025-01-01' AS month",
        "0d AS usual",
        "sin(id) AS month_excess",
        "cos(id) AS quarter_excess",
    )
    features_df = features_df.selectExpr(
        "*", "exp(0.3 - 0.5 * month_excess + quarter_excess) AS actual"
    )
    assert astuple(volatility.train(features_df, date(2025, 7, 1))) == pytest.approx(
        (0.3, -0.5, 1), abs=tolerance
    )
    assert (
        volatility.train(features_df, date(2025, 1, 1)) == volatility.VolatilityModel()
    )


def test_price_estimates_beat_forward_fill_on_held_out_days(spark, sample):
    estimates = models.missing_price_estimates(spark, sample).toArrow()
    assert_same_rows(
        estimates.drop_columns("estimate"), run_reference_sql(sample, "held_out_quotes")
    )
    holdout = estimates.to_pandas()
    assert mean_log_error(holdout.estimate, holdout.price) <= 0.95 * mean_log_error(
        holdout.previous_price, holdout.price
    )


def test_price_estimate_has_no_leakage_from_target_or_future_prices(spark, tables):
    prices = make_price_rows(generate_correlated_returns(11, tickers=5, days=150))
    holdout_date = "2025-11-14"
    perturbed_prices = [
        (
            day,
            ticker,
            (
                repr(float(price) * 1.2)
                if day > holdout_date or (day, ticker) == (holdout_date, "T0")
                else price
            ),
        )
        for day, ticker, price in prices
    ]
    original_df, perturbed_df = (
        models.missing_price_estimates(spark, input_dir).where(
            f"ticker = 'T0' AND date <= '{holdout_date}'"
        )
        for input_dir in (
            tables(raw_asset_prices=prices),
            tables(raw_asset_prices=perturbed_prices),
        )
    )
    assert (
        collect_sorted_rows(original_df, "date", "estimate")
        == collect_sorted_rows(perturbed_df, "date", "estimate")
        != []
    )


def test_injected_entry_errors_rank_highest_with_correct_suspected_cause(spark, tables):
    rng = np.random.default_rng(12)
    prices = make_price_rows(generate_correlated_returns(13, tickers=2, days=200))
    typical_sizes = {"T0": 10, "T1": 10_000}
    trades = [
        (
            day,
            ticker,
            float(price) * rng.normal(1, 0.004),
            "EUR",
            typical_sizes[ticker] * rng.lognormal(0, 0.3),
        )
        for day, ticker, price in prices * 3
    ]
    day = "2025-11-14"
    price = next(float(row[2]) for row in prices if row[:2] == ("2025-11-14", "T0"))
    # Synthetic data entry errors. A size of 10,000 is an outlier for T0 but typical for T1, which has no market prices.
    injected_errors = {
        (day, "T0", price * 10, "EUR", 10.0): "price",
        (day, "T0", price * 2, "EUR", 10.0): "price",
        (day, "TO", price, "EUR", 11.0): "ticker",
        (day, "T0", price, "USD", 12.0): "currency",
        (day, "T0", -price, "EUR", 10.0): "price",
        (day, "T1", 0.5, "EUR", 10_000.0): "price",
        (day, "T0", price, "EUR", -10_000.0): "size",
        (day, "T0", price, "EUR", 0.0): "size",
        ("2025-11-16", "T0", price, "EUR", 10.0): "timing",
        ("2205-11-14", "T0", price, "EUR", 10.0): "timing",
    }
    input_dir = tables(
        raw_transactions=[*trades, *injected_errors],
        raw_asset_prices=[row for row in prices if row[1] == "T0"],
        raw_asset_metadatas=[(ticker, ticker, "XA") for ticker in typical_sizes],
    )
    ranked = models.trade_anomaly_scores(spark, input_dir).toPandas()
    top_anomalies = ranked.nsmallest(len(injected_errors), "rank")
    assert {
        (row.date, row.trade_price, row.amount): row.suspect
        for row in top_anomalies.itertuples()
    } == {
        (date.fromisoformat(trade[0]), trade[2], trade[4]): cause
        for trade, cause in injected_errors.items()
    }
    assert (
        len(ranked) == len(trades) + len(injected_errors)
        and ranked.score.between(0, 15).all()
    )
    rank_10x, rank_2x = (
        top_anomalies.set_index("trade_price")["rank"][price * factor]
        for factor in (10, 2)
    )
    assert rank_10x < rank_2x
    assert (ranked["rank"] == ranked.score.rank(method="min", ascending=False)).all()
