"""Queries that run the declared data quality checks, by check type or as a full suite."""

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfolio.concurrency import run_for_each, run_concurrently
from tallyfolio.functions.dates import date_id
from tallyfolio.functions.frames import create_small_frame
from tallyfolio.operators.staging import Staged, stage_once
from tallyfolio.plans.portfolio import MARTS, Portfolio
from tallyfolio.quality import checks, suite
from tallyfolio.queries.common import AS_OF, open_warehouse, read_staged
from tallyfolio.sources.readers import read_tables
from tallyfolio.sources.schemas import RAW_TABLES
from tallyfolio.storage.scratch import materialize, scratch_scope


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run all 81 checks on the raw, staging and mart layers, then write and return each check's failure count."""
    raw = read_tables(spark, data_dir, RAW_TABLES)
    with scratch_scope(spark):
        staged, rejects = stage_once(raw)
        inputs = ChainMap(suite.get_raw_relations(raw, rejects), staged.relations())
        portfolio = Portfolio(spark, staged, as_of)
        input_results, mart_results = run_concurrently(
            spark,
            lambda: suite.run_checks(inputs, as_of),
            lambda: suite.run_checks(_build_marts(portfolio), as_of),
        )
    report = open_warehouse(spark, output_dir).table("quality_report")
    report.replace(suite.results_to_dataframe(spark, input_results + mart_results))
    return report.read()


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count nulls in every required column of every layer and quarantine the rows that contain them."""
    relations = _build_all_layers(spark, data_dir, as_of)
    warehouse = open_warehouse(spark, output_dir)
    counts = suite.count_nulls(relations)

    def quarantine_null_rows(name: str) -> None:
        quarantine = warehouse.quarantine(f"{name}_with_nulls")
        if any(null_rows for relation, _, _, null_rows in counts if relation == name):
            quarantine.replace(
                checks.find_rows_with_nulls(relations[name], suite.RULES[name].required)
            )
        elif quarantine.batches():
            quarantine.replace(relations[name].limit(0))

    run_for_each(spark, quarantine_null_rows, relations)
    return create_small_frame(
        spark,
        counts,
        "relation string, column_name string, total_rows long, null_rows long",
    )


def check_unique(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return duplicate values in columns declared unique."""
    return suite.build_duplicate_report(_build_all_layers(spark, data_dir, as_of))


def check_composite_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of ticker, name, exchange and currency in the asset dimension."""
    assets = Portfolio.read(spark, data_dir, AS_OF).dim_assets()
    return checks.find_duplicate_combinations(
        assets, suite.RULES["dim_assets"].unique_together
    )


def check_relationships(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return fact table foreign keys that have no matching dimension row."""
    return suite.build_orphan_report(_build_all_layers(spark, data_dir, as_of))


def check_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative market prices, daily exchange rates and trade prices."""
    return suite.build_negative_report(read_staged(spark, data_dir).relations())


def check_negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged market prices that are negative."""
    return (
        read_staged(spark, data_dir)
        .prices.filter(checks.is_negative("price"))
        .distinct()
    )


def check_negative_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean exchange rates that are negative."""
    return read_staged(spark, data_dir).rates.filter(checks.is_negative("rate"))


def check_negative_trade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trades with a negative price."""
    return read_staged(spark, data_dir).trades.filter(checks.is_negative("trade_price"))


def check_oversold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers whose total units sold exceed total units bought."""
    return checks.find_oversold_tickers(read_staged(spark, data_dir).trades)


def check_future_trades(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return booked trades dated after ``as_of``."""
    trades = Portfolio.read(spark, data_dir, as_of).booked_trades(col("date") > as_of)
    return trades.select(
        date_id("date").alias("date_id"), "ticker", "trade_price", "amount"
    )


def _build_marts(portfolio: Portfolio) -> suite.Relations:
    """Build the six marts. Only the asset dimension is materialized, because it is small and many checks read it."""
    marts = run_for_each(portfolio.spark, portfolio.prepare().mart, MARTS)
    return {**marts, "dim_assets": materialize(marts["dim_assets"])}


def _build_all_layers(
    spark: SparkSession, data_dir: str, as_of: date
) -> suite.Relations:
    raw = read_tables(spark, data_dir, RAW_TABLES)
    staged = Staged.from_raw(raw)
    return {
        **raw,
        **staged.relations(),
        **_build_marts(Portfolio(spark, staged, as_of)),
    }
