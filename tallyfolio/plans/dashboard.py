"""Refresh the dashboard's reporting tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyfolio.analytics import holdings, performance
from tallyfolio.concurrency import run_for_each
from tallyfolio.functions.dates import date_id
from tallyfolio.functions.frames import filter_unique_keys
from tallyfolio.operators.valuation import MEASURES
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse, snapshot: DataFrame, assets: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild the four report tables from the ``daily_snapshot`` and ``dim_assets`` marts.

    The snapshot is scanned once and aggregated to one total per earlier day and one row per ticker on ``as_of``.
    The reports and the returned summary metrics are all derived from this aggregate.
    """
    as_of_ticker = when(col("date_id") == date_id(lit(as_of)), col("ticker")).alias(
        "ticker"
    )
    measure_sums = (F.sum(measure).alias(measure) for measure in MEASURES)
    aggregated_df = materialize(
        snapshot.groupBy("date_id", as_of_ticker).agg(*measure_sums)
    )
    closing_positions = materialize(
        aggregated_df.join(filter_unique_keys(assets, "ticker"), "ticker")
    )
    reports = {
        "portfolio_value_over_time": performance.compute_daily_portfolio_value(
            aggregated_df
        ),
        "top_bottom_performers": holdings.rank_top_and_bottom_assets(closing_positions),
        "asset_allocation": holdings.compute_allocation(closing_positions),
        "gain_attribution": holdings.gain_attribution(closing_positions),
    }
    run_for_each(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(reports[name]),
        reports,
    )
    return holdings.summarise_portfolio(closing_positions)
