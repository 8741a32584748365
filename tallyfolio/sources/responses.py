"""Parse the JSON payloads of landed market-data responses into typed fields or a rejection reason.

The ``reason`` is null for a valid response, otherwise ``no_payload``, ``not_json`` or ``wrong_shape``. The same
parsing applies to batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tallyfolio.concurrency import run_for_each
from tallyfolio.functions.frames import with_columns_evaluated_once
from tallyfolio.functions.payloads import (
    is_string_or_json_null,
    json_number,
    json_string,
    parse_wrapped_json,
    parse_json_with_duplicate_keys,
    unwrap_json,
)
from tallyfolio.sources.schemas import (
    FX_RESPONSES,
    METADATA_RESPONSES,
    PRICE_RESPONSES,
    RESPONSE_TABLES,
)
from tallyfolio.storage.scratch import materialize

# The fields read from each payload type. They remain variants until their JSON type is validated.
PRICE_PAYLOAD_SCHEMA = "array<struct<date: variant, adjClose: variant>>"
METADATA_PAYLOAD_SCHEMA = "struct<name: variant, exchangeCode: variant>"
FX_PAYLOAD_SCHEMA = "array<struct<date: variant, quote: variant, rate: variant>>"


@dataclass(frozen=True)
class ParsedResponses:
    """Responses from one table, each with its parsed fields and any rejection ``reason``."""

    table: str
    parsed: DataFrame

    @classmethod
    def parse(cls, table: str, responses: DataFrame) -> ParsedResponses:
        return cls(table, _PARSERS[table](responses))

    def materialized(self) -> ParsedResponses:
        """Return a materialized copy to avoid reparsing. The payload is set to null for valid responses."""
        pruned = self.parsed.withColumn(
            "payload", when(isnotnull("reason"), col("payload"))
        )
        return ParsedResponses(self.table, materialize(pruned))

    def raw_rows(self) -> DataFrame:
        """Convert valid responses to rows of the corresponding raw table, with their ``response_id``."""
        return _RAW_ROW_CONVERTERS[self.table](self.parsed.filter("reason IS NULL"))

    def outcomes(self) -> DataFrame:
        """Return every response with its ``table_name`` and ``reason``."""
        table_name = lit(self.table).alias("table_name")
        return self.parsed.select(
            table_name, "response_id", "fetched_at", "reason", "payload"
        )

    def rejects(self) -> DataFrame:
        """Return the ``outcomes`` of rejected responses."""
        return self.outcomes().filter("reason IS NOT NULL")


def parse_all(landed_tables: Mapping[str, DataFrame]) -> dict[str, ParsedResponses]:
    """Parse and materialize the three response tables, and return them keyed by name."""
    spark = landed_tables[PRICE_RESPONSES].sparkSession
    return run_for_each(
        spark,
        lambda name: ParsedResponses.parse(name, landed_tables[name]).materialized(),
        RESPONSE_TABLES,
    )


def parse_fetched_prices(responses: DataFrame) -> DataFrame:
    """Return a raw price row for each valid, non-empty price response."""
    return ParsedResponses.parse(PRICE_RESPONSES, responses).raw_rows()


def parse_fetched_price_history(responses: DataFrame) -> DataFrame:
    """Return a raw price row for every complete element of a price response, with a 1-based ``element_no``."""
    elements = _with_parsed_body(responses, PRICE_PAYLOAD_SCHEMA).selectExpr(
        "response_id", "fetched_at", "ticker", "posexplode(body) AS (offset, element)"
    )
    quotes = with_columns_evaluated_once(
        elements, **_quote_fields(col("element"))
    ).dropna(subset=["dates", "price"])
    return quotes.selectExpr(
        "response_id",
        "offset + 1 AS element_no",
        "fetched_at",
        "dates",
        "ticker AS tickers",
        "price",
    )


def parse_fetched_metadata(responses: DataFrame) -> DataFrame:
    """Return a raw metadata row for each valid metadata response, including those with blank fields."""
    return ParsedResponses.parse(METADATA_RESPONSES, responses).raw_rows()


def parse_fetched_rates(responses: DataFrame) -> DataFrame:
    """Return a raw rate row for each element of each valid FX response, with a 1-based ``element_no``."""
    return ParsedResponses.parse(FX_RESPONSES, responses).raw_rows()


def _quote_fields(element: Column) -> dict[str, Column]:
    return {
        "dates": json_string(element["date"]),
        "price": json_number(element["adjClose"]),
    }


def _parse_prices(responses: DataFrame) -> DataFrame:
    """Add ``dates`` and ``price`` from the first (latest) element. An empty array is valid and yields nulls."""
    parsed = with_columns_evaluated_once(
        _with_parsed_body(responses, PRICE_PAYLOAD_SCHEMA),
        **_quote_fields(get("body", 0)),
    )
    return _with_rejection_reason(
        parsed, expr("size(body) = 0 OR (dates IS NOT NULL AND price IS NOT NULL)")
    )


def _parse_metadata(responses: DataFrame) -> DataFrame:
    """Add ``asset_name`` and ``exchange_code``. Both JSON keys are required, but their values may be null."""
    name = col("body.name")
    exchange = col("body.exchangeCode")
    parsed = _with_parsed_body(responses, METADATA_PAYLOAD_SCHEMA).withColumns(
        {
            "asset_name": name.try_cast("string"),
            "exchange_code": exchange.try_cast("string"),
        }
    )
    return _with_rejection_reason(
        parsed, is_string_or_json_null(name) & is_string_or_json_null(exchange)
    )


def _parse_rates(responses: DataFrame) -> DataFrame:
    """Add ``rates``, an array of raw rate rows. Reject the whole response if any element is incomplete."""

    def to_raw_rate(element: Column) -> Column:
        return struct(
            json_string(element["date"]).alias("dates"),
            json_string(element["quote"]).alias("currency_code"),
            json_number(element["rate"]).alias("rate"),
        )

    def is_complete(rate: Column) -> Column:
        return (
            rate["dates"].isNotNull()
            & rate["currency_code"].isNotNull()
            & rate["rate"].isNotNull()
        )

    parsed = with_columns_evaluated_once(
        _with_parsed_body(responses, FX_PAYLOAD_SCHEMA),
        rates=transform("body", to_raw_rate),
    )
    return _with_rejection_reason(parsed, forall("rates", is_complete))


def _to_price_rows(sound: DataFrame) -> DataFrame:
    return sound.dropna(subset="price").selectExpr(
        "response_id", "fetched_at", "dates", "ticker AS tickers", "price"
    )


def _to_metadata_rows(sound: DataFrame) -> DataFrame:
    return sound.selectExpr(
        "response_id", "fetched_at", "ticker AS tickers", "asset_name", "exchange_code"
    )


def _to_rate_rows(sound: DataFrame) -> DataFrame:
    elements = sound.select(
        "response_id", posexplode("rates").alias("offset", "element")
    )
    return elements.selectExpr("response_id", "offset + 1 AS element_no", "element.*")


def _with_parsed_body(responses: DataFrame, schema: str) -> DataFrame:
    json_value = unwrap_json(col("enclosed"), col("payload"))
    parsed = with_columns_evaluated_once(
        responses, enclosed=parse_wrapped_json(col("payload"))
    )
    fallback_expr = when(
        json_value.isNull(), parse_json_with_duplicate_keys(col("payload"), schema)
    )
    parsed = with_columns_evaluated_once(
        parsed,
        read=fallback_expr.otherwise(struct(json_value.try_cast(schema).alias("body"))),
    )
    return parsed.withColumns(
        {"is_json": isnotnull("read"), "body": col("read.body")}
    ).drop("enclosed", "read")


def _with_rejection_reason(parsed: DataFrame, matches_schema: Column) -> DataFrame:
    reason = (
        when(expr("payload IS NULL OR payload = ''"), "no_payload")
        .when(~col("is_json"), "not_json")
        .when(matches_schema, None)
        .otherwise("wrong_shape")
    )
    return parsed.withColumn("reason", reason).drop("is_json", "body")


_PARSERS = {
    PRICE_RESPONSES: _parse_prices,
    METADATA_RESPONSES: _parse_metadata,
    FX_RESPONSES: _parse_rates,
}
_RAW_ROW_CONVERTERS = {
    PRICE_RESPONSES: _to_price_rows,
    METADATA_RESPONSES: _to_metadata_rows,
    FX_RESPONSES: _to_rate_rows,
}
