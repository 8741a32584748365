"""The portfolio model: derives the marts and their intermediate relations from staged data."""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfolio.concurrency import run_for_each
from tallyfolio.functions.dates import in_calendar
from tallyfolio.functions.keys import ticker_id
from tallyfolio.operators import dimensions, facts, valuation
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.staging import Staged
from tallyfolio.settings import BASE_CURRENCY, CALENDAR_START
from tallyfolio.sources.readers import read_tables
from tallyfolio.sources.schemas import RAW_TABLES
from tallyfolio.storage.scratch import materialize

MARTS = (
    "dim_assets",
    "dim_date",
    "fact_transactions",
    "fact_asset_prices",
    "fact_fx_rates",
    "daily_snapshot",
)


class Portfolio:
    """A point-in-time view of a portfolio on ``as_of``.

    Methods return lazy DataFrames. Properties hold the intermediate results that they share:
    each is computed on first access and materialized in the shared scratch folder. After that, only
    trade-level results rescan the large raw tables, however many results one ``Portfolio`` produces.
    """

    def __init__(
        self,
        spark: SparkSession,
        staged: Staged,
        as_of: date,
        base_currency: str | None = BASE_CURRENCY,
    ):
        self.spark = spark
        self.staged = staged
        self.as_of = as_of
        self.base_currency = base_currency

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, as_of: date) -> Portfolio:
        """Create a portfolio from a directory containing the four raw tables."""
        return cls(
            spark, Staged.from_raw(read_tables(spark, data_dir, RAW_TABLES)), as_of
        )

    # Shared intermediate results

    @cached_property
    def trade_days(self) -> DataFrame:
        """The ledger aggregated to one row per ticker, currency and date."""
        return materialize(
            valuation.trade_days(self.staged.spread_trades()), compact=True
        )

    @cached_property
    def first_trades(self) -> DataFrame:
        """The first trade date per ticker and currency, which is all the dimensions need from the ledger."""
        return materialize(
            self.staged.trades.groupBy("ticker", "currency_code").agg(
                F.min("date").alias("date")
            )
        )

    @cached_property
    def packed_closes(self) -> DataFrame:
        """``closes`` packed into one row per ticker and month for storage and shuffling."""
        return materialize(
            facts.packed_closes(self.staged.prices, self.staged.price_count()),
            compact=True,
        )

    @cached_property
    def closes(self) -> DataFrame:
        """The price log reduced to one closing price per ticker and date."""
        return facts.unpack_closes(self.packed_closes)

    @cached_property
    def rates(self) -> Lookup:
        """The forward-filled daily FX rate of each quoted currency."""
        filled_rates = facts.forward_fill_rates(
            self.staged.rates, self.as_of, self.base_currency
        )
        return Lookup(filled_rates, ["currency_code", "date"])

    @cached_property
    def assets(self) -> Lookup:
        """The tickers that can be valued, with their ID and currency."""
        assets = dimensions.get_unambiguous_assets(
            dimensions.get_traded_pairs(self._trades()), self.staged.metadata
        )
        return Lookup(
            assets.select("ticker", ticker_id().alias("ticker_id"), "currency_code"),
            ["ticker"],
        )

    @cached_property
    def first_day(self) -> date | None:
        """The first day of the calendar, or None if the calendar is empty."""
        bounds = self.calendar_bounds().first()
        return bounds.first_day if bounds else None

    @property
    def asset_days(self) -> int:
        """The row count of a daily mart: the number of ``assets`` times the number of calendar days."""
        self.compute("assets", "first_day")
        return (
            self.assets.row_count * ((self.as_of - self.first_day).days + 1)
            if self.first_day
            else 0
        )

    @cached_property
    def has_days(self) -> bool:
        """Whether the calendar is non-empty. Unlike ``first_day``, this short-circuits on the first matching row."""
        inputs_to_date = (
            df.filter(col("date") <= self.as_of) for df in self._dated_inputs()
        )
        return self.as_of >= CALENDAR_START and any(
            not df.isEmpty() for df in inputs_to_date
        )

    def compute(self, *properties: str) -> Portfolio:
        """Compute the named cached properties concurrently. They must not depend on each other."""
        run_for_each(
            self.spark,
            partial(getattr, self),
            [name for name in properties if not self._has(name)],
        )
        return self

    def reuse(self, trade_days: DataFrame, closes: DataFrame) -> Portfolio:
        """Reuse ``trade_days`` and ``closes`` from an earlier run to avoid scanning the large raw tables."""
        self.trade_days, self.closes = trade_days, closes
        return self

    def prepare(self) -> Portfolio:
        """Compute all results shared by the marts, so that the marts can be built from multiple threads."""
        return self.compute("trade_days", "closes", "rates").compute(
            "assets", "first_day"
        )

    # Intermediate relations between staging and the marts

    def calendar_bounds(self) -> DataFrame:
        return dimensions.calendar_bounds(self._dated_inputs(), self.as_of)

    def asset_spans(self) -> DataFrame:
        """Return the tickers that can be valued, each with its currency and the calendar's ``first_day``."""
        return self.compute("assets", "first_day")._from_first_day(self.assets.table)

    def booked_trades(self, condition: Column | None = None) -> DataFrame:
        """Return the staged trades of tickers that can be valued. ``condition`` is applied before the join."""
        if condition is None:
            return self.assets.join(
                self.staged.trades, "left_semi", key_counts=self._trade_counts()
            )
        return self.assets.join(self.staged.trades.filter(condition), "left_semi")

    def valued_trades(self) -> DataFrame:
        """Return booked trades within the calendar, with their trade-date FX rate and cost in both currencies."""
        self.compute("assets", "rates")
        return valuation.convert_trades(
            self.booked_trades(in_calendar(self.as_of)), self.rates
        )

    def booked_days(self) -> DataFrame:
        """Return ``trade_days`` filtered to the calendar range and to tickers that can be valued."""
        daily_trades = self.trade_days.filter(in_calendar(self.as_of))
        return daily_trades.join(self.assets.table, "ticker", "left_semi")

    def daily_flows(self) -> DataFrame:
        """Return ``valued_trades`` summed per ticker and day."""
        self.compute("trade_days", "rates")
        return valuation.convert_trade_days(self.booked_days(), self.rates)

    def quotes(self) -> DataFrame:
        """Return the daily closes used to calculate returns: positive, within the calendar and not forward-filled."""
        closes = (
            self.closes
            if self._has("closes")
            else facts.get_daily_closes(self.staged.spread_prices())
        )
        return closes.filter(in_calendar(self.as_of) & (col("price") > 0))

    def daily_prices(self) -> DataFrame:
        """Return the forward-filled price of each valued ticker on each calendar day."""
        self.compute("trade_days", "closes")
        return facts.forward_fill_prices(
            self._closes_to_shuffle(), self.asset_spans(), self.as_of, self.asset_days
        )

    def daily_valuation(
        self, spans: Lookup | None = None, sized_for: int | None = None
    ) -> DataFrame:
        """Return the snapshot measures by ``ticker`` and ``date``, with the underlying currency, price and rate.

        ``spans`` restricts the result to a subset of ``asset_spans``, each of which may have a later ``first_day``.
        A full valuation is partitioned for ``sized_for`` rows, which defaults to its own row count.
        """
        flows = valuation.convert_trade_days(self.prepare().trade_days, self.rates)
        if spans is None:
            closes = self._closes_to_shuffle()
            row_count = sized_for or self.asset_days
            return valuation.compute_daily_valuation(
                flows, closes, self.asset_spans(), self.rates, self.as_of, row_count
            )
        flows, closes = valuation.collapse_prior_history(
            flows, self.closes, spans, self.as_of
        )
        return valuation.compute_daily_valuation(
            flows, closes, spans.table, self.rates, self.as_of
        )

    def overnight_valuation(self) -> DataFrame:
        """Return the full ``daily_valuation``, with the previous day's values in a ``day_before`` struct."""
        flows = valuation.convert_trade_days(self.prepare().trade_days, self.rates)
        closes = self._closes_to_shuffle()
        return valuation.compute_valuation_with_previous_day(
            flows, closes, self.asset_spans(), self.rates, self.as_of, self.asset_days
        )

    def closing_valuation(self) -> DataFrame:
        """Return the ``daily_valuation`` rows for ``as_of``, with each asset's metadata."""
        self.compute("rates", "has_days")
        convert = (
            valuation.convert_trade_days
            if self._has("trade_days")
            else valuation.convert_trades
        )
        flows = convert(self._trades(), self.rates)
        closing = valuation.compute_valuation_on_day(
            flows, self._prices(), self.staged.metadata, self.rates, self.as_of
        )
        return closing if self.has_days else closing.limit(0)

    # Marts

    def mart(self, name: str) -> DataFrame:
        """Return the named mart, which must be one of ``MARTS``."""
        if name not in MARTS:
            raise KeyError(f"{name} is not a mart")
        return getattr(self, name)()

    def dim_assets(self) -> DataFrame:
        return dimensions.build_asset_dimension(
            dimensions.get_traded_pairs(self._traded()), self.staged.metadata
        )

    def dim_date(self) -> DataFrame:
        last_day = self.spark.range(1, numPartitions=1).select(
            lit(self.as_of).alias("last_day")
        )
        return dimensions.build_date_dimension(
            dimensions.build_date_spine(self._from_first_day(last_day))
        )

    def fact_transactions(self) -> DataFrame:
        trades = self.staged.identified_trades
        return facts.build_trade_facts(
            self.assets.join(trades, "inner", ["ticker_id"], self._trade_counts())
        )

    def fact_asset_prices(self) -> DataFrame:
        return facts.build_price_facts(self.daily_prices())

    def fact_fx_rates(self) -> DataFrame:
        self.compute(
            "rates", "first_day" if self._has("trade_days") else "first_trades"
        )
        currencies = self._from_first_day(
            self.dim_assets().select("currency_code").distinct()
        )
        return facts.build_rate_facts(
            self.rates.join(facts.build_day_grid(currencies, self.as_of))
        )

    def daily_snapshot(self) -> DataFrame:
        return valuation.select_snapshot_columns(self.daily_valuation())

    def _has(self, property_name: str) -> bool:
        return property_name in vars(self)

    def _trades(self) -> DataFrame:
        """Return ``trade_days`` if cached, else the staged trades, as aggregating is not worth it for one pass."""
        return self.trade_days if self._has("trade_days") else self.staged.trades

    def _traded(self) -> DataFrame:
        return self.first_trades if self._has("first_trades") else self._trades()

    def _trade_counts(self) -> DataFrame | None:
        """Return trade counts keyed by ticker, or None if that would require rescanning the ledger."""
        return (
            self.trade_days.selectExpr("ticker", "trades AS count")
            if self._has("trade_days")
            else None
        )

    def _prices(self) -> DataFrame:
        """Return ``closes`` if cached, else the staged prices."""
        return self.closes if self._has("closes") else self.staged.prices

    def _closes_to_shuffle(self) -> DataFrame:
        """Return ``packed_closes``, or ``closes`` if they were reused from an earlier run."""
        return self.packed_closes if self._has("packed_closes") else self.closes

    def _dated_inputs(self) -> list[DataFrame]:
        return [self._traded(), self._prices(), self.staged.rates]

    def _from_first_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("first_day", lit(self.first_day).cast("date")).filter(
            "first_day IS NOT NULL"
        )
