"""Cost basis and realised gains under the FIFO and average cost methods.

Trades have no intraday order, so a day's purchases form one lot and its sales one disposal. The input has
one row per ticker and day, so each ticker's row count is bounded by the number of calendar days.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    desc,
    expr,
    isnotnull,
    last,
    lead,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
)

from tallyfolio.functions.dates import date_id
from tallyfolio.functions.numbers import zero_if_null, total, value_in_base
from tallyfolio.operators.timeseries import date_window, cumulative_window
from tallyfolio.settings import UNIT_TOLERANCE


def compute_fifo_realised_gains(flows: DataFrame) -> DataFrame:
    """Return the proceeds, cost basis and gain of each disposal, matching units to lots in FIFO order.

    The cumulative units of lots and disposals define boundaries that split the unit range into intervals.
    Each interval is assigned to the first lot and the first disposal ending at or after it. This needs a sort
    but no join, and produces one interval per lot or disposal.
    """
    boundaries = _with_cumulative_units(flows).selectExpr(
        "ticker",
        "date",
        """stack(2, true, bought_through, units_bought, bought_base, false, sold_through, units_sold, sold_base)
           AS (is_lot, last_unit, units, money)""",
    )
    desc_window = Window.partitionBy("ticker").orderBy(
        desc("last_unit"), desc("date"), "is_lot"
    )
    fill_window = desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    intervals = boundaries.filter("units > 0").select(
        "ticker",
        (col("last_unit") - lead("last_unit", default=0.0).over(desc_window)).alias(
            "length"
        ),
        last(expr("if(is_lot, money / units, null)"), ignorenulls=True)
        .over(fill_window)
        .alias("unit_cost"),
        last(expr("if(is_lot, null, struct(date, units, money))"), ignorenulls=True)
        .over(fill_window)
        .alias("sale"),
    )
    disposals = (
        intervals.dropna(subset="sale")
        .groupBy("ticker", "sale.date", "sale.units", "sale.money")
        .agg(
            total("length", isnotnull("unit_cost")).alias("units_matched"),
            total(col("length") * col("unit_cost")).alias("cost_basis_base"),
        )
    )
    proceeds = col("money") * col("units_matched") / col("units")
    return disposals.select(
        "ticker",
        date_id("date").alias("date_id"),
        col("units").alias("units_sold"),
        "units_matched",
        proceeds.alias("proceeds_base"),
        "cost_basis_base",
        (proceeds - col("cost_basis_base")).alias("gain_base"),
    )


def compute_fifo_open_lots(
    flows: DataFrame, closing: DataFrame, as_of: date
) -> DataFrame:
    """Return the lots still open after FIFO matching, with their remaining units, age, cost basis and value."""
    unbounded_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unsold_units = col("bought_through") - F.sum("units_sold").over(unbounded_window)
    lots = _with_cumulative_units(flows).select(
        "ticker",
        "date",
        "units_bought",
        "bought_base",
        least("units_bought", unsold_units).alias("units_left"),
    )
    units_left = col("units_left")
    closing_prices = closing.select("ticker", "asset_price", "currency_rate")
    return (
        lots.filter(units_left > UNIT_TOLERANCE)
        .join(closing_prices, "ticker")
        .select(
            "ticker",
            date_id("date").alias("date_id"),
            datediff(lit(as_of), "date").alias("age_days"),
            "units_left",
            (col("bought_base") * units_left / col("units_bought")).alias(
                "cost_basis_base"
            ),
            value_in_base(units_left, col("asset_price"), col("currency_rate")).alias(
                "value_base"
            ),
        )
    )


def compute_average_cost_basis(daily_trades: DataFrame) -> DataFrame:
    """Return units held, moving average cost and realised gain per ticker and trade date.

    Book cost is a recurrence that window functions cannot express. Each ticker's history is therefore collected in
    date order and processed sequentially, vectorised across the tickers in a batch. Amounts are in the asset's currency.
    """
    record = struct(
        date_id("date").alias("date_id"),
        "units_bought",
        "paid",
        "units_sold",
        "received",
    )
    histories = daily_trades.groupBy("ticker").agg(
        sort_array(collect_list(record)).alias("days")
    )
    schema = "ticker string, date_id long, units_held double, book_cost double, realised_gain double"
    average_cost = try_divide("book_cost", "units_held").alias("average_cost")
    positions = histories.mapInArrow(_compute_cost_basis_batches, schema)
    return positions.select(
        "ticker", "date_id", "units_held", average_cost, "realised_gain"
    )


def _compute_cost_basis_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        date_ids, bought, paid, sold, received = (
            field.to_numpy() for field in batch["days"].flatten().flatten()
        )
        lengths = batch["days"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        units_held, book_cost, gain = np.zeros((3, len(date_ids)))
        for step in range(lengths.max(initial=0)):
            idx = offsets[lengths > step] + step
            units = bought[idx] + (units_held[idx - 1] if step else 0)
            cost = paid[idx] + (book_cost[idx - 1] if step else 0)
            matched_units = np.minimum(sold[idx], units)
            matched_cost = cost * (
                matched_units / np.where(matched_units > 0, units, 1)
            )
            gain[idx] = (
                matched_units
                * (received[idx] / np.where(matched_units > 0, sold[idx], 1))
                - matched_cost
            )
            is_open = units - matched_units > UNIT_TOLERANCE
            units_held[idx], book_cost[idx] = np.where(
                is_open, [units - matched_units, cost - matched_cost], 0
            )
        tickers = batch["ticker"].take(np.repeat(np.arange(len(lengths)), lengths))
        column_names = ["ticker", "date_id", "units_held", "book_cost", "realised_gain"]
        yield pa.record_batch(
            [tickers, date_ids, units_held, book_cost, gain], column_names
        )


def _with_cumulative_units(flows: DataFrame) -> DataFrame:
    """Add cumulative units bought and sold, and each day's purchase and sale amounts in the base currency."""
    return flows.withColumns(
        {
            "bought_through": F.sum("units_bought").over(cumulative_window()),
            "sold_through": F.sum("units_sold").over(cumulative_window()),
            "bought_base": zero_if_null(try_divide("paid", "currency_rate")),
            "sold_base": zero_if_null(try_divide("received", "currency_rate")),
        }
    )
