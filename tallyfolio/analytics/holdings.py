"""Reports on a single day's holdings.

``closing`` is that day's snapshot enriched with asset metadata. Reports that need a total or two rankings
scan it twice, so it should be stored or materialised.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    try_divide,
)

from tallyfolio.analytics.gains import asset_gain, fx_gain, total_gain

ALL_CODES = "*"


def rank_top_and_bottom_assets(closing: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the assets with the highest and lowest total gain, breaking ties by ticker."""
    gains = closing.select("ticker", "asset_name", total_gain().alias("total_gain"))

    def rank_assets(side: str, sort_order: Column) -> DataFrame:
        selected = (
            gains.orderBy(sort_order, "ticker")
            .limit(top_n)
            .select(lit(side).alias("side"), "*")
        )
        rank = row_number().over(
            Window.partitionBy("side").orderBy(sort_order, "ticker")
        )
        return selected.select("side", rank.alias("rank"), *gains.columns)

    return rank_assets("top", desc("total_gain")).union(
        rank_assets("bottom", asc("total_gain"))
    )


def compute_allocation(closing: DataFrame) -> DataFrame:
    """Return each asset's value, portfolio weight and gain. Short positions have negative weights."""
    return closing.select(
        "ticker",
        "asset_name",
        "exchange_code",
        "currency_code",
        col("market_value_base").alias("value_base"),
        try_divide("market_value_base", _portfolio_value(closing)).alias("weight"),
        total_gain().alias("total_gain"),
    )


def gain_attribution(closing: DataFrame) -> DataFrame:
    """Split each asset's total gain into asset and FX components."""
    gain_cols = [
        asset_gain().alias("asset_gain"),
        fx_gain().alias("fx_gain"),
        total_gain().alias("total_gain"),
    ]
    return closing.select("ticker", "currency_code", *gain_cols)


def build_exposure_cube(closing: DataFrame) -> DataFrame:
    """Aggregate value and gains by currency and exchange, with subtotals for each and a grand total."""
    levels = lit(["currency_exchange", "currency", "exchange", "total"])
    cube = closing.cube("currency_code", "exchange_code").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        count("*").alias("assets"),
        F.sum("market_value_base").alias("value_base"),
        F.sum(asset_gain()).alias("asset_gain"),
        F.sum(fx_gain()).alias("fx_gain"),
    )
    weight = try_divide("value_base", _portfolio_value(closing)).alias("weight")
    return cube.fillna(ALL_CODES, ["currency_code", "exchange_code"]).select(
        "level",
        "currency_code",
        "exchange_code",
        "assets",
        "value_base",
        weight,
        "asset_gain",
        "fx_gain",
    )


def summarise_portfolio(closing: DataFrame) -> DataFrame:
    """Return one row with the holding count, value, cost and gains, or no rows for an empty portfolio."""
    return closing.groupBy("date_id").agg(
        count_if(col("cumulative_amount") > 0).alias("assets_held"),
        F.sum("market_value_base").alias("value_base"),
        F.sum("cumulative_cost_base").alias("cost_base"),
        F.sum(asset_gain()).alias("asset_gain"),
        F.sum(fx_gain()).alias("fx_gain"),
        F.sum(total_gain()).alias("total_gain"),
    )


def _portfolio_value(closing: DataFrame) -> Column:
    return closing.agg(F.sum("market_value_base")).scalar()
