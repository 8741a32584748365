"""Reports on value, gain, exposure and trading activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.analytics import activity, holdings, performance
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.queries.common import AS_OF, read_staged
from tallyfolio.storage.scratch import materialize


def portfolio_value_over_time(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the portfolio's total value, net cost and gain per day."""
    return performance.compute_daily_portfolio_value(
        Portfolio.read(spark, data_dir, as_of).daily_snapshot()
    )


def portfolio_value_in_usd(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Convert daily value and cost to US dollars, using trade-date FX rates for the cost."""
    portfolio = Portfolio.read(spark, data_dir, as_of)
    usd_valuation = performance.convert_valuation_to_currency(
        portfolio.daily_valuation(),
        portfolio.daily_flows(),
        portfolio.rates.table,
        "USD",
    )
    return usd_valuation.toDF("date_id", "usd_rate", "value_usd", "cost_usd")


def time_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the portfolio's growth index, excluding the effect of cash flows, and its drawdown."""
    return performance.compute_time_weighted_return(
        portfolio_value_over_time(spark, data_dir, as_of)
    )


def top_bottom_performers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top five and bottom five assets by gain."""
    return holdings.rank_top_and_bottom_assets(
        materialize(Portfolio.read(spark, data_dir, as_of).closing_valuation())
    )


def asset_allocation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each asset's value, portfolio weight and gain."""
    return holdings.compute_allocation(
        materialize(Portfolio.read(spark, data_dir, as_of).closing_valuation())
    )


def gain_attribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split each asset's gain into price and FX components."""
    return holdings.gain_attribution(
        Portfolio.read(spark, data_dir, as_of).closing_valuation()
    )


def exposure_cube(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate value and gains by currency and exchange, with subtotals for each and a grand total."""
    return holdings.build_exposure_cube(
        materialize(Portfolio.read(spark, data_dir, as_of).closing_valuation())
    )


def monthly_gain_attribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a monthly statement per asset that reconciles its opening and closing values."""
    return performance.build_monthly_statements(
        Portfolio.read(spark, data_dir, as_of).daily_valuation(), as_of
    )


def daily_gain_explain(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute the daily gain per currency to price and FX rate changes on overnight positions."""
    return performance.compute_daily_gain_attribution(
        Portfolio.read(spark, data_dir, as_of).overnight_valuation()
    )


def concentration_over_time(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the portfolio's daily concentration in its largest holdings."""
    return performance.compute_concentration(
        Portfolio.read(spark, data_dir, as_of).daily_valuation()
    )


def monthly_turnover(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly purchases and sales relative to the portfolio's average value."""
    portfolio = Portfolio.read(spark, data_dir, as_of)
    return performance.compute_monthly_turnover(
        portfolio.daily_valuation(), portfolio.daily_flows()
    )


def approx_trade_size_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the approximate median and tail quantiles of trade size per currency and month."""
    return activity.compute_trade_size_quantiles(
        Portfolio.read(spark, data_dir, as_of).valued_trades()
    )


def approx_traded_tickers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each day's approximate distinct count of traded tickers over a trailing 30-day window."""
    return activity.compute_rolling_trade_activity(
        read_staged(spark, data_dir).trades, as_of
    )
