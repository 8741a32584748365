"""A persisted table with one price per ticker and day, into which revised quotes are upserted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from tallyfolio.operators.facts import get_daily_closes
from tallyfolio.operators.timeseries import prune_to_matching_dates
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.warehouse import Warehouse

_KEYS = ["date", "ticker"]
_FETCH_TYPE = "struct<fetched_at: timestamp_ntz, response_id: long>"


class PriceBook:
    """Daily prices, each with its initial ``old_price`` (null if inserted later) and the fetch that last set it.

    Tracking the fetch makes merges idempotent and independent of the order of the responses.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.keyed_table("price_book", _KEYS)

    def start(self, prices: DataFrame) -> None:
        """Initialize the table from staged prices, once. Sorting by date lets a merge skip most of each file."""
        closes = get_daily_closes(prices).selectExpr(
            *_KEYS, "price", "price AS old_price"
        )
        closes = closes.withColumn("source", lit(None).cast(_FETCH_TYPE))
        self._table.merge(closes.sortWithinPartitions("date"), batch=0)

    def merge(self, quotes: DataFrame) -> None:
        """Upsert the latest fetched quote per ticker and day, unless the stored one was fetched later."""
        source = struct("fetched_at", "response_id")
        latest = quotes.groupBy(_KEYS).agg(
            max_by("price", source).alias("price"), F.max(source).alias("source")
        )
        updates = materialize(latest)
        current = prune_to_matching_dates(self._table.read(), updates).selectExpr(
            *_KEYS, "old_price", "source AS stored_source"
        )
        self._table.merge(
            updates.join(current, _KEYS, "left").filter(
                "stored_source IS NULL OR source > stored_source"
            )
        )

    def read(self) -> DataFrame:
        """Return all prices, with an ``action`` column showing how each row has changed since initialization."""
        action = (
            when(isnull("old_price"), "inserted")
            .when(col("price") != col("old_price"), "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *_KEYS, "price", "old_price", action.alias("action")
        )
