"""The staging layer. Each query returns cleaned rows and quarantines invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import staging
from tallyfolio.queries.common import open_warehouse, read_staged
from tallyfolio.sources.readers import read_table
from tallyfolio.sources.schemas import RAW_METADATA, RAW_PRICES, RAW_RATES, RAW_TRADES


def stage_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the manually entered ledger into typed trade records."""
    return staging.clean_trades(
        _read_and_quarantine(spark, data_dir, output_dir, RAW_TRADES)
    )


def stage_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fetched prices with decimal commas normalised and exact duplicates removed."""
    return staging.clean_prices(
        _read_and_quarantine(spark, data_dir, output_dir, RAW_PRICES)
    ).distinct()


def stage_fx_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mean FX rate per currency and day."""
    return staging.compute_mean_daily_rates(
        staging.clean_rates(
            _read_and_quarantine(spark, data_dir, output_dir, RAW_RATES)
        )
    )


def stage_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return asset metadata with codes normalised and duplicates removed."""
    return staging.clean_metadata(
        _read_and_quarantine(spark, data_dir, output_dir, RAW_METADATA)
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four SQL staging views in this session, and return their row counts."""
    views = read_staged(spark, data_dir).create_views()
    count_queries = (
        f"SELECT '{view}' AS relation, count(*) AS row_count FROM {view}"
        for view in views
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def _read_and_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    raw_df = read_table(spark, data_dir, table)
    open_warehouse(spark, output_dir).quarantine(table).replace(
        staging.get_rejected_rows(table, raw_df)
    )
    return raw_df
