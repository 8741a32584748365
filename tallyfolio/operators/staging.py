"""Staging: parse and normalise raw rows, and separate out the invalid ones.

``judge_*`` validates rows, adding the parsed fields and a rejection ``reason`` that is null for valid rows.
``clean_*`` returns the valid rows, passing through any columns outside the raw schema. Both support streaming.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, isnull, lit, replace, when

from tallyfolio.functions.dates import parse_date, parse_date_prefix, parse_manual_date
from tallyfolio.functions.frames import LazyFrames, with_columns_evaluated_once
from tallyfolio.functions.keys import file_row_position, row_id
from tallyfolio.functions.numbers import is_finite, parse_decimal
from tallyfolio.functions.partitions import spread
from tallyfolio.functions.text import normalise_code
from tallyfolio.sources.schemas import (
    RAW_METADATA,
    RAW_PRICES,
    RAW_RATES,
    RAW_TRADES,
    SCHEMAS,
)
from tallyfolio.storage.scratch import materialize

_TRADE_COLUMNS = [
    "date",
    "upper(ticker) AS ticker",
    "trade_price",
    "upper(currency_code) AS currency_code",
    "amount",
]
_PRICE_COLUMNS = ["date", "upper(tickers) AS ticker", "number AS price"]


def judge_trades(raw: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        raw, date=parse_manual_date(col("trade_date"))
    )
    return parsed_df.withColumn(
        "reason",
        _rejection_reason(RAW_TRADES, is_finite("trade_price") & is_finite("amount")),
    )


def judge_prices(raw: DataFrame) -> DataFrame:
    price_text = replace(col("price").cast("string"), lit(","), lit("."))
    parsed_df = with_columns_evaluated_once(
        raw, date=parse_date_prefix(col("dates")), number=parse_decimal(price_text)
    )
    return parsed_df.withColumn(
        "reason", _rejection_reason(RAW_PRICES, is_finite("number"))
    )


def judge_rates(raw: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(raw, date=parse_date(col("dates")))
    return parsed_df.withColumn(
        "reason", _rejection_reason(RAW_RATES, is_finite("rate"))
    )


def judge_metadata(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", when(_has_null(RAW_METADATA), "null_field"))


_VALIDATORS = {
    RAW_TRADES: judge_trades,
    RAW_PRICES: judge_prices,
    RAW_RATES: judge_rates,
    RAW_METADATA: judge_metadata,
}


def get_rejected_rows(table: str, raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their original values and a rejection ``reason``."""
    return (
        _VALIDATORS[table](raw)
        .filter("reason IS NOT NULL")
        .select(*raw.columns, "reason")
    )


def clean_trades(raw: DataFrame) -> DataFrame:
    """Return valid, typed trades. Codes are upper-cased but not trimmed, and duplicates are kept."""
    return _select_valid_rows(RAW_TRADES, raw, _TRADE_COLUMNS)


def clean_prices(raw: DataFrame) -> DataFrame:
    """Return valid, typed prices, treating decimal commas as decimal points. Duplicates are kept."""
    return _select_valid_rows(RAW_PRICES, raw, _PRICE_COLUMNS)


def clean_fetched_prices(fetched_df: DataFrame) -> DataFrame:
    """Like ``clean_prices``, but for API response rows whose price is already numeric."""
    parsed_df = with_columns_evaluated_once(
        fetched_df, date=parse_date_prefix(col("dates"))
    ).filter("date IS NOT NULL")
    other_columns = [
        name for name in fetched_df.columns if name not in ("dates", "tickers")
    ]
    return parsed_df.selectExpr("date", "upper(tickers) AS ticker", *other_columns)


def clean_rates(raw: DataFrame) -> DataFrame:
    """Return valid, typed intraday rates. Duplicates are kept."""
    return _select_valid_rows(
        RAW_RATES, raw, ["date", "upper(currency_code) AS currency_code", "rate"]
    )


def compute_mean_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the unweighted mean of the intraday rates per currency and day."""
    return rates.groupBy("date", "currency_code").agg(avg("rate").alias("rate"))


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Return deduplicated metadata. Tickers and exchange codes are trimmed and upper-cased; names are unchanged."""
    non_null_df = raw.filter(~_has_null(RAW_METADATA))
    return non_null_df.select(
        normalise_code("tickers").alias("ticker"),
        "asset_name",
        normalise_code("exchange_code").alias("exchange_code"),
    ).distinct()


class Staged:
    """The cleaned inputs of a build, backed by a mapping with one entry per property.

    If the mapping includes ``raw_trades`` and ``raw_prices``, trades and prices can be counted without parsing them.
    """

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = frames

    @classmethod
    def from_raw(cls, raw: Mapping[str, DataFrame]) -> Staged:
        """Stage the four raw tables, keyed by name. Trade IDs derive from row positions in the raw Parquet files."""
        factories = {
            "trades": lambda: clean_trades(raw[RAW_TRADES]),
            "identified_trades": lambda: _with_transaction_id(
                clean_trades(raw[RAW_TRADES].withColumn("origin", file_row_position()))
            ),
            "raw_trades": lambda: raw[RAW_TRADES],
            "prices": lambda: clean_prices(raw[RAW_PRICES]),
            "raw_prices": lambda: raw[RAW_PRICES],
            "rates": lambda: compute_mean_daily_rates(clean_rates(raw[RAW_RATES])),
            "metadata": lambda: clean_metadata(raw[RAW_METADATA]),
        }
        return cls(LazyFrames(factories))

    @property
    def trades(self) -> DataFrame:
        return self._frames["trades"]

    @property
    def identified_trades(self) -> DataFrame:
        """The trades with a ``transaction_id``, which only the trade fact table needs."""
        return self._frames["identified_trades"]

    @property
    def prices(self) -> DataFrame:
        """Prices, including exact duplicates. Consumers take a daily maximum, so deduplication is unnecessary."""
        return self._frames["prices"]

    @property
    def rates(self) -> DataFrame:
        return self._frames["rates"]

    @property
    def metadata(self) -> DataFrame:
        return self._frames["metadata"]

    def price_count(self) -> int:
        """Return the approximate row count of ``prices``, for sizing a shuffle."""
        return self._frames.get("raw_prices", self.prices).count()

    def spread_trades(self) -> DataFrame:
        """Return ``trades`` in bounded partitions for grouping by ticker and date. Hot tickers are split by date."""
        return spread(
            self.trades,
            self._frames.get("raw_trades", self.trades).count(),
            "ticker",
            "date",
        )

    def spread_prices(self) -> DataFrame:
        """Return ``prices`` in bounded partitions for grouping by ticker and date. Hot tickers are split by date."""
        return spread(self.prices, self.price_count(), "ticker", "date")

    def relations(self) -> Mapping[str, DataFrame]:
        """Return the user-facing staging relations, keyed by name."""
        factories = {
            "stage_trades": lambda: self.trades,
            "stage_prices": lambda: self.spread_prices().distinct(),
            "stage_fx_rates": lambda: self.rates,
            "stage_metadata": lambda: self.metadata,
        }
        return LazyFrames(factories)

    def create_views(self) -> Mapping[str, DataFrame]:
        """Register the ``relations`` as temporary views and return them."""
        relations = self.relations()
        for name, relation in relations.items():
            relation.createOrReplaceTempView(name)
        return relations


def stage_once(raw: Mapping[str, DataFrame]) -> tuple[Staged, Mapping[str, DataFrame]]:
    """Return the staged tables and each raw table's rejected rows, for jobs that read them repeatedly.

    Raw trades and prices are parsed once, on first use, and materialized in scratch storage for all downstream reads.
    """
    large_tables = {
        RAW_TRADES: (
            raw[RAW_TRADES].withColumn("origin", file_row_position()),
            [*_TRADE_COLUMNS, "origin"],
        ),
        RAW_PRICES: (raw[RAW_PRICES], _PRICE_COLUMNS),
    }

    def parse(table: str) -> DataFrame:
        df, columns = large_tables[table]
        rejected_expr = f"if(reason IS NULL, NULL, struct({', '.join(SCHEMAS[table].names)}, reason)) AS rejected"
        validated_df = _VALIDATORS[table](df).selectExpr(
            *columns, "reason IS NULL AS accepted", rejected_expr
        )
        return materialize(validated_df, compact=True)

    parsed = LazyFrames({table: partial(parse, table) for table in large_tables})
    staged = Staged.from_raw(raw)

    def select_accepted(table: str) -> DataFrame:
        return parsed[table].filter("accepted").drop("accepted", "rejected")

    def select_rejected(table: str) -> DataFrame:
        if table in large_tables:
            return parsed[table].filter("NOT accepted").select("rejected.*")
        return get_rejected_rows(table, raw[table])

    factories = {
        "trades": lambda: select_accepted(RAW_TRADES).drop("origin"),
        "identified_trades": lambda: _with_transaction_id(select_accepted(RAW_TRADES)),
        "prices": lambda: select_accepted(RAW_PRICES),
        "rates": lambda: staged.rates,
        "metadata": lambda: staged.metadata,
    }
    return Staged(LazyFrames(factories)), LazyFrames(
        {table: partial(select_rejected, table) for table in _VALIDATORS}
    )


def _with_transaction_id(trades: DataFrame) -> DataFrame:
    return trades.withColumn("transaction_id", row_id(col("origin"))).drop("origin")


def _has_null(table: str) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in SCHEMAS[table].names))


def _rejection_reason(table: str, numbers_are_finite: Column) -> Column:
    return (
        when(_has_null(table), "null_field")
        .when(isnull("date"), "bad_date")
        .when(numbers_are_finite, None)
        .otherwise("bad_number")
    )


def _select_valid_rows(table: str, raw: DataFrame, columns: list[str]) -> DataFrame:
    extra_columns = [name for name in raw.columns if name not in SCHEMAS[table].names]
    # Filter nulls separately so the predicate is pushed down to the scan.
    non_null_df = raw.filter(~_has_null(table))
    return (
        _VALIDATORS[table](non_null_df)
        .filter("reason IS NULL")
        .selectExpr(*columns, *extra_columns)
    )
