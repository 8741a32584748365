"""Determine which market data the ledger requires and select the matching raw rows from landed responses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, upper, when

from tallyfolio.functions.frames import union_all
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.timeseries import prune_to_matching_dates
from tallyfolio.settings import BASE_CURRENCY, UNIT_TOLERANCE
from tallyfolio.sources.responses import ParsedResponses
from tallyfolio.sources.schemas import FX_RESPONSES, METADATA_RESPONSES, PRICE_RESPONSES
from tallyfolio.storage.scratch import materialize

_LIST_KEYS = ["list_name", "code"]


def compute_net_positions(trades: DataFrame) -> DataFrame:
    """Compute the net ``amount`` per ticker and currency across all trades, regardless of date."""
    return trades.groupBy("ticker", "currency_code").agg(
        F.sum("amount").alias("amount")
    )


def traded_tickers(positions: DataFrame) -> DataFrame:
    """Return every ticker ever traded. Closed positions still need metadata."""
    return positions.select("ticker").distinct()


def held_tickers(positions: DataFrame) -> DataFrame:
    """Return the tickers that need prices: those with a positive net position."""
    net_positions = positions.groupBy("ticker").agg(F.sum("amount").alias("amount"))
    return net_positions.filter(col("amount") > UNIT_TOLERANCE).select("ticker")


def held_currencies(
    positions: DataFrame, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return the foreign currencies that need rates: those with at least one positive position."""
    held = positions.filter(
        (col("amount") > UNIT_TOLERANCE) & (col("currency_code") != base_currency)
    )
    return held.select("currency_code").distinct()


def build_fetch_lists(positions: DataFrame) -> DataFrame:
    """Build the metadata, price and rate lists as (``list_name``, ``code``) rows for the fetcher to request."""
    builders = {
        "metadata": traded_tickers,
        "prices": held_tickers,
        "rates": held_currencies,
    }
    return union_all(
        build(positions).toDF("code").select(lit(name).alias("list_name"), "code")
        for name, build in builders.items()
    )


def wanted_prices(fetched: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter fetched prices to held tickers, preserving duplicates."""
    return _filter_by_codes(fetched, "tickers", held_tickers(positions))


def wanted_rates(fetched: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter fetched rates to held currencies, preserving duplicates."""
    return _filter_by_codes(fetched, "currency_code", held_currencies(positions))


def wanted_metadata(fetched: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the latest metadata per traded ticker. A blank record is dropped, with no fallback to an older one."""
    response = struct(
        "fetched_at", "response_id", "tickers", "asset_name", "exchange_code"
    )
    latest = fetched.groupBy(upper("tickers").alias("ticker")).agg(
        F.max(response).alias("latest")
    )
    traded = latest.join(traded_tickers(positions), "ticker", "left_semi").select(
        "latest.*"
    )
    non_blank = traded.filter("asset_name <> '' AND exchange_code <> ''")
    return non_blank.select("tickers", "asset_name", "exchange_code", "response_id")


def find_unanswered_codes(
    positions: DataFrame, responses: Mapping[str, ParsedResponses]
) -> DataFrame:
    """Return the ``build_fetch_lists`` entries that have no data in the responses, each with a ``reason``.

    The reason is ``not_found`` if a valid response has no data for the code, ``rejected`` if all of its responses
    are invalid, and ``no_response`` otherwise. A rates response applies to every currency.
    """
    metadata, prices, rates = (
        responses[name] for name in (METADATA_RESPONSES, PRICE_RESPONSES, FX_RESPONSES)
    )

    def to_entries(
        list_name: str, df: DataFrame, code_col: str, *extra_cols: Column
    ) -> DataFrame:
        return df.select(
            lit(list_name).alias("list_name"),
            upper(code_col).alias("code"),
            *extra_cols
        )

    answered = [
        to_entries(
            "metadata", wanted_metadata(metadata.raw_rows(), positions), "tickers"
        ),
        to_entries("prices", prices.raw_rows(), "tickers"),
        to_entries("rates", rates.raw_rows(), "currency_code"),
    ]
    is_valid = isnull("reason").alias("sound")
    attempts = to_entries("metadata", metadata.parsed, "ticker", is_valid).union(
        to_entries("prices", prices.parsed, "ticker", is_valid)
    )
    attempts = attempts.groupBy(*_LIST_KEYS).agg(F.max("sound").alias("sound"))
    any_valid = when(
        col("list_name") == "rates", rates.parsed.agg(F.max(is_valid)).scalar()
    ).otherwise(col("sound"))
    reason = (
        when(any_valid, "not_found")
        .when(~any_valid, "rejected")
        .otherwise("no_response")
    )
    unanswered = build_fetch_lists(positions).join(
        union_all(answered).distinct(), _LIST_KEYS, "left_anti"
    )
    return unanswered.join(attempts, _LIST_KEYS, "left").select(
        *_LIST_KEYS, reason.alias("reason")
    )


def failed_fetches(unanswered: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the ``find_unanswered_codes`` rows that indicate an outage.

    These are rejected codes, and tickers with no metadata response whose staged metadata would be lost.
    """
    no_response = unanswered.filter("reason = 'no_response' AND list_name = 'metadata'")
    previously_staged = no_response.join(
        metadata.selectExpr("ticker AS code").distinct(), "code", "left_semi"
    )
    return unanswered.filter("reason = 'rejected'").unionByName(previously_staged)


def find_missing_closes(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the most recently fetched quote for each ticker and date missing from the staged ``prices``."""
    recency = struct("fetched_at", "response_id", -col("element_no"))
    latest = quotes.groupBy("date", "ticker").agg(
        max_by(struct("price", "response_id"), recency).alias("quote")
    )
    candidates = materialize(latest.select("date", "ticker", "quote.*"))
    existing_keys = (
        prune_to_matching_dates(prices, candidates).select("date", "ticker").distinct()
    )
    return candidates.join(existing_keys, ["date", "ticker"], "left_anti")


def _filter_by_codes(fetched: DataFrame, code_col: str, codes: DataFrame) -> DataFrame:
    code_lookup = Lookup(codes.toDF("code"), ["code"])
    return code_lookup.join(
        fetched.withColumn("code", upper(code_col)), "left_semi"
    ).drop("code")
