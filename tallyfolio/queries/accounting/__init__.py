"""Cost bases, realised gains and rates of return per asset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.analytics import internal_return, lots, splits
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.queries.common import AS_OF
from tallyfolio.sources.readers import read_optional_table
from tallyfolio.sources.schemas import SHARE_SPLITS


def fifo_realised_gains(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute FIFO realised gains on each day's sales, converting purchases and sales at their trade-date FX rates."""
    return lots.compute_fifo_realised_gains(
        Portfolio.read(spark, data_dir, as_of).daily_flows()
    )


def fifo_open_lots(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the lots still open after FIFO matching, with their age, cost and value."""
    portfolio = Portfolio.read(spark, data_dir, as_of)
    return lots.compute_fifo_open_lots(
        portfolio.daily_flows(), portfolio.closing_valuation(), as_of
    )


def average_cost_basis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each asset's moving average cost basis and the gain realised against it."""
    return lots.compute_average_cost_basis(
        Portfolio.read(spark, data_dir, as_of).booked_days()
    )


def money_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each asset's annualised internal rate of return from its cash flows and its value on ``as_of``."""
    portfolio = Portfolio.read(spark, data_dir, as_of)
    return internal_return.compute_money_weighted_return(
        portfolio.daily_flows(), portfolio.closing_valuation(), as_of
    )


def split_adjusted_positions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Adjust positions for share splits, whether announced or inferred from prices. The ledger is never adjusted."""
    portfolio = Portfolio.read(spark, data_dir, as_of).compute("trade_days", "closes")
    announced_splits = splits.get_announced_splits(
        read_optional_table(spark, data_dir, SHARE_SPLITS)
    )
    all_splits = splits.merge_splits(
        announced_splits, splits.infer_splits(portfolio.trade_days, portfolio.quotes())
    )
    return splits.compute_split_adjusted_positions(
        portfolio.trade_days, all_splits, as_of
    )
