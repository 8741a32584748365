"""Similarity search and machine learning models over prices and trades."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.analytics.returns import market_beta, compute_plausible_returns
from tallyfolio.analytics.series import ReturnMatrix
from tallyfolio.learning import (
    anomalies,
    clusters,
    factors,
    imputation,
    similarity,
    volatility,
)
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.queries.common import AS_OF
from tallyfolio.storage.scratch import materialize


def similar_asset_pairs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find ticker pairs with near-identical returns over the past year, indicating duplicate exposure."""
    return similarity.find_similar_pairs(_build_return_matrix(spark, data_dir, as_of))


def return_factors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the three principal factors of the past year's returns, and each ticker's factor loadings."""
    return factors.compute_principal_factors(
        _build_return_matrix(spark, data_dir, as_of)
    )


def asset_risk_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster assets into four risk classes, since the metadata has no asset class."""
    return clusters.assign_risk_clusters(
        market_beta(_read_returns(spark, data_dir, as_of))
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each ticker's volatility for the last six months with a model trained on earlier data."""
    cutoff = _start_of_last_months(as_of, 6)
    features = materialize(
        volatility.build_monthly_features(_read_returns(spark, data_dir, as_of))
    )
    return volatility.forecast(
        features, volatility.train(features, before=cutoff), since=cutoff
    )


def missing_price_estimates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Impute each close in the last three months as if it were missing, with a model trained on earlier data."""
    cutoff = _start_of_last_months(as_of, 3)
    features = imputation.with_market_return(
        materialize(_read_returns(spark, data_dir, as_of)), as_of
    )
    return imputation.estimate(
        features, imputation.train(features, before=cutoff), since=cutoff
    )


def trade_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank every staged trade by the likelihood of a data entry error in its size, price, date, ticker or currency."""
    portfolio = Portfolio.read(spark, data_dir, as_of).compute("trade_days", "closes")
    staged = portfolio.staged
    return anomalies.rank_trades(
        staged.trades, portfolio.trade_days, portfolio.closes, staged.metadata, as_of
    )


def _read_returns(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return compute_plausible_returns(Portfolio.read(spark, data_dir, as_of).quotes())


def _build_return_matrix(
    spark: SparkSession, data_dir: str, as_of: date
) -> ReturnMatrix:
    return ReturnMatrix.of_year(
        _read_returns(spark, data_dir, as_of), as_of, min_observations=120
    )


def _start_of_last_months(as_of: date, months: int) -> date:
    year, month = divmod(as_of.year * 12 + as_of.month - months, 12)
    return date(year, month + 1, 1)
