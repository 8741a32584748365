"""Asset metadata history and grouping of tickers by issuer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallyfolio.functions.text import normalise_code
from tallyfolio.operators.components import connected_components
from tallyfolio.operators.history import build_version_history
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize


def descriptions(raw_metadata: DataFrame) -> DataFrame:
    """Return metadata rows that have both a name and an exchange, with codes normalised as in staging."""
    valid_metadata = raw_metadata.filter("asset_name <> '' AND exchange_code <> ''")
    code_cols = [
        normalise_code("tickers").alias("ticker"),
        normalise_code("exchange_code").alias("exchange_code"),
    ]
    return valid_metadata.select(*code_cols, "asset_name", "fetched_at", "response_id")


def build_listing_history(raw_metadata: DataFrame) -> DataFrame:
    """Return every version of each ticker's name and exchange with its validity period (SCD Type 2)."""
    attributes = ["asset_name", "exchange_code"]
    return build_version_history(
        descriptions(raw_metadata), "ticker", "fetched_at", "response_id", attributes
    )


def group_linked_listings(listings: DataFrame) -> DataFrame:
    """Group tickers that are connected through shared, non-empty values of ``asset_name``.

    Tickers that share a name are linked to the minimum ticker with that name instead of pairwise, so the
    edge count stays linear in the number of tickers even for very common names.
    """
    listings = materialize(listings.select("ticker", "asset_name").distinct())
    name_groups = (
        listings.filter("asset_name <> ''")
        .groupBy("asset_name")
        .agg(F.min("ticker").alias("first_bearer"), count("*").alias("bearers"))
    )
    edges = Lookup(name_groups.filter("bearers > 1"), ["asset_name"]).join(
        listings, "inner"
    )
    components = connected_components(edges.select("ticker", "first_bearer")).toDF(
        "ticker", "group_ticker"
    )
    sizes = Lookup(
        components.groupBy("group_ticker").agg((count("*") + 1).alias("group_size")),
        ["group_ticker"],
    )

    tickers = listings.select("ticker").distinct().join(components, "ticker", "left")
    grouped = tickers.withColumn("group_ticker", coalesce("group_ticker", "ticker"))
    return sizes.join(grouped).select("ticker", "group_ticker", "group_size").fillna(1)
