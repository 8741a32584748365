"""Returns, risk metrics and target weights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.analytics import rebalancing, returns, risk
from tallyfolio.analytics.series import ReturnMatrix
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.queries.common import AS_OF
from tallyfolio.storage.scratch import materialize


def daily_returns(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each ticker's log returns between consecutive quotes, the basis for all risk metrics."""
    return returns.daily_returns(Portfolio.read(spark, data_dir, as_of).quotes())


def rolling_volatility(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each ticker's annualised volatility over a rolling window of 20 returns."""
    return returns.compute_rolling_volatility(
        returns.compute_plausible_returns(
            Portfolio.read(spark, data_dir, as_of).quotes()
        )
    )


def max_drawdown(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each ticker's maximum peak-to-trough drawdown and its recovery date."""
    return returns.max_drawdown(Portfolio.read(spark, data_dir, as_of).quotes())


def market_beta(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each ticker's volatility and beta, using all priced tickers as the market."""
    return returns.market_beta(
        returns.compute_plausible_returns(
            Portfolio.read(spark, data_dir, as_of).quotes()
        )
    )


def top_holdings_correlation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute pairwise return correlations for the 50 largest holdings."""
    portfolio = _read_portfolio_with_prices(spark, data_dir, as_of)
    return risk.compute_top_holdings_correlation(
        portfolio.closing_valuation(), portfolio.quotes()
    )


def historical_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the holdings' one-day value at risk and expected shortfall from the past year's returns."""
    portfolio = _read_portfolio_with_prices(spark, data_dir, as_of)
    closing_valuation = materialize(portfolio.closing_valuation())
    asset_returns = returns.daily_returns(portfolio.quotes())
    return risk.value_at_risk(
        risk.compute_scenario_losses(
            closing_valuation, asset_returns, portfolio.rates.table, as_of
        )
    )


def capped_rebalance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each holding's target weight, capped at three times the equal weight."""
    return rebalancing.compute_capped_weights(
        Portfolio.read(spark, data_dir, as_of).closing_valuation()
    )


def risk_parity_weights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute weights that give each current holding an equal risk contribution."""
    portfolio = _read_portfolio_with_prices(spark, data_dir, as_of)
    held_tickers = (
        portfolio.closing_valuation().filter("market_value_base > 0").select("ticker")
    )
    asset_returns = returns.compute_plausible_returns(
        portfolio.quotes().join(held_tickers, "ticker", "left_semi")
    )
    return rebalancing.compute_risk_parity_weights(
        ReturnMatrix.of_year(asset_returns, as_of, min_observations=60)
    )


def _read_portfolio_with_prices(
    spark: SparkSession, data_dir: str, as_of: date
) -> Portfolio:
    """Read a portfolio, parsing its price log once for reuse in both valuation and returns."""
    return Portfolio.read(spark, data_dir, as_of).compute(
        "trade_days", "closes", "rates"
    )
