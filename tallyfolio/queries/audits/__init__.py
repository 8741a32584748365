"""Audits for data errors that pass the declared quality checks but still distort the valuation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.analytics import listings
from tallyfolio.functions.frames import union_all
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.quality import ledger_audits, price_audits
from tallyfolio.quality.profiling import profile_tables
from tallyfolio.queries.common import AS_OF, read_staged
from tallyfolio.sources.readers import read_table, read_tables
from tallyfolio.sources.responses import parse_fetched_metadata
from tallyfolio.sources.schemas import METADATA_RESPONSES, RAW_TABLES, RAW_TRADES


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile raw trades with the valuation, showing whether they are fully included or where they are dropped."""
    portfolio = Portfolio.read(spark, data_dir, as_of).compute("assets", "rates")
    ledger = read_table(spark, data_dir, RAW_TRADES)
    return ledger_audits.reconcile_ledger(
        ledger,
        portfolio.staged.metadata,
        portfolio.assets.table,
        portfolio.rates,
        as_of,
    )


def trades_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded tickers that have no metadata, each with a suggested correction."""
    staged = read_staged(spark, data_dir)
    return ledger_audits.find_tickers_without_metadata(staged.trades, staged.metadata)


def repeated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trades for review, since a sheet loaded twice is indistinguishable from a repeated order."""
    row_count = read_table(spark, data_dir, RAW_TRADES).count()
    return ledger_audits.repeated_trades(read_staged(spark, data_dir).trades, row_count)


def off_market_trades(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return trades whose price deviates by more than 25% from that day's market price."""
    portfolio = Portfolio.read(spark, data_dir, as_of).compute("assets", "closes")
    closes = portfolio.closes.join(portfolio.assets.table, "ticker", "left_semi")
    return ledger_audits.off_market_trades(portfolio.staged.trades, closes, as_of)


def valuation_blind_spots(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return holdings with a zero value or understated cost caused solely by a missing price or FX rate."""
    portfolio = Portfolio.read(spark, data_dir, as_of)
    return ledger_audits.find_missing_market_data(
        portfolio.daily_valuation(), portfolio.daily_flows()
    )


def position_spells(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each ticker's continuous long or short holding periods, including temporary short positions."""
    return ledger_audits.find_holding_periods(
        read_staged(spark, data_dir).trades, as_of
    )


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a ticker has multiple distinct prices."""
    return price_audits.price_conflicts(read_staged(spark, data_dir).spread_prices())


def stale_holdings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return holdings whose latest price is missing or more than five days old."""
    staged = read_staged(spark, data_dir)
    return price_audits.find_stale_holdings(staged.trades, staged.prices, as_of)


def price_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return ranges of weekdays with no fetched price, as candidates for backfilling."""
    return price_audits.find_price_gaps(read_staged(spark, data_dir).prices, as_of)


def price_spikes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return quotes that deviate by more than 50% from the median of the previous 20 quotes."""
    return price_audits.find_price_spikes(
        Portfolio.read(spark, data_dir, as_of).quotes()
    )


def linked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers by issuer, linking those that share a current or historical name."""
    fetched_metadata = listings.descriptions(
        parse_fetched_metadata(read_table(spark, data_dir, METADATA_RESPONSES))
    )
    return listings.group_linked_listings(
        union_all([read_staged(spark, data_dir).metadata, fetched_metadata])
    )


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's row count, nulls, cardinality and frequent values to detect bad loads and skew."""
    return profile_tables(read_tables(spark, data_dir, RAW_TABLES))
