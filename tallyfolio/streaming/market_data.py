"""Streaming jobs on price, metadata and exchange-rate responses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, window

from tallyfolio.functions.frames import union_all
from tallyfolio.operators.staging import clean_fetched_prices, clean_rates
from tallyfolio.operators.timeseries import prune_to_matching_dates
from tallyfolio.sources.responses import (
    ParsedResponses,
    parse_fetched_prices,
    parse_fetched_rates,
)
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.warehouse import Warehouse
from tallyfolio.streaming.jobs import (
    INITIAL_STATE_BATCH_ID,
    StreamJob,
    for_each_batch,
    merge_updates,
    build_upsert_job,
)

# The result type of latest_quote_agg.
QUOTE_TYPE = (
    "struct<date: date, fetched_at: timestamp_ntz, response_id: long, price: double>"
)

_PRICE_COLUMNS = ["date", "ticker", "price"]
_RATE_KEYS = ["date", "currency_code"]


def latest_quote_agg() -> Column:
    """Return an aggregate that selects the latest quote by date, then fetch time, regardless of arrival order."""
    return F.max(struct("date", "fetched_at", "response_id", "price"))


def aggregate_rate_totals(rates: DataFrame) -> DataFrame:
    """Count and sum intraday rates per date and currency. Unlike means, these totals are additive."""
    return rates.groupBy(_RATE_KEYS).agg(
        count("*").alias("quotes"), F.sum("rate").alias("rate_sum")
    )


def maintain_latest_prices(responses: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain the latest price for each ticker."""
    latest_quotes = (
        clean_fetched_prices(parse_fetched_prices(responses))
        .groupBy("ticker")
        .agg(latest_quote_agg().alias("quote"))
    )
    latest_prices = latest_quotes.select(
        "ticker", "quote.date", "quote.price", "quote.response_id"
    )
    return build_upsert_job(latest_prices, warehouse, "latest_prices", ["ticker"])


def append_new_prices(
    responses: DataFrame, known_prices: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append incoming prices, deduplicated against the staged ``known_prices`` and earlier batches."""
    known_prices = known_prices.select(_PRICE_COLUMNS)
    history = warehouse.held().table("new_prices_history", known_prices.schema)
    history.append(known_prices.sortWithinPartitions("date"), INITIAL_STATE_BATCH_ID)
    sink = warehouse.held().journal("new_prices", known_prices.schema)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        incoming = materialize(batch_df.distinct())
        existing = prune_to_matching_dates(
            history.read().union(sink.read(before=batch)), incoming
        )
        sink.append(
            incoming.join(existing.distinct(), _PRICE_COLUMNS, "left_anti"), batch
        )

    quotes = clean_fetched_prices(parse_fetched_prices(responses)).select(
        _PRICE_COLUMNS
    )
    return StreamJob(
        for_each_batch(quotes, warehouse, "new_prices", process_batch), sink.read
    )


def maintain_daily_rates(
    responses: DataFrame, raw_rates: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain each currency's daily mean rate across the loaded ``raw_rates`` and all subsequent responses."""

    def compute_mean_rates(totals: DataFrame) -> DataFrame:
        return totals.selectExpr(*_RATE_KEYS, "quotes", "rate_sum / quotes AS rate")

    history = warehouse.table("daily_rates_history")
    history.append(
        aggregate_rate_totals(clean_rates(raw_rates)), INITIAL_STATE_BATCH_ID
    )
    table = warehouse.held().keyed_table("daily_rates", _RATE_KEYS)
    table.merge(compute_mean_rates(history.read()), INITIAL_STATE_BATCH_ID)
    loaded_totals = history.read().toDF(*_RATE_KEYS, "loaded_quotes", "loaded_sum")

    def upsert_batch(batch_df: DataFrame, batch: int) -> None:
        totals = batch_df.join(loaded_totals, _RATE_KEYS, "left").selectExpr(
            *_RATE_KEYS,
            "quotes + coalesce(loaded_quotes, 0) AS quotes",
            "rate_sum + coalesce(loaded_sum, 0) AS rate_sum",
        )
        merge_updates(table, compute_mean_rates(totals), batch)

    streamed_totals = aggregate_rate_totals(clean_rates(parse_fetched_rates(responses)))
    return StreamJob(
        for_each_batch(
            streamed_totals, warehouse, "daily_rates", upsert_batch, "update"
        ),
        table.read,
    )


def monitor_fetch_health(
    responses: Mapping[str, DataFrame],
    warehouse: Warehouse,
    window_duration: str = "10 minutes",
) -> StreamJob:
    """Track the count and share of rejected responses per table, in tumbling windows on fetch time."""
    outcomes = union_all(
        ParsedResponses.parse(table, stream).outcomes()
        for table, stream in responses.items()
    )
    windowed_counts = outcomes.groupBy(
        "table_name", window("fetched_at", window_duration)
    ).agg(count("*").alias("responses"), count("reason").alias("rejected"))
    health = windowed_counts.selectExpr(
        "table_name",
        "window.start AS period_start",
        "responses",
        "rejected",
        "rejected / responses AS reject_share",
    )
    return build_upsert_job(
        health, warehouse, "fetch_health", ["table_name", "period_start"]
    )
