"""Structured Streaming jobs for trade ingestion, positions and currency conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when
from pyspark.sql.types import StructType

from tallyfolio.functions.numbers import zero_if_negligible
from tallyfolio.operators.as_of import AsOfLookup
from tallyfolio.operators.staging import clean_trades
from tallyfolio.plans.sheets import SheetTables
from tallyfolio.settings import BASE_CURRENCY
from tallyfolio.sources.schemas import SHEET_TRADES_SCHEMA
from tallyfolio.storage.warehouse import Warehouse
from tallyfolio.streaming.jobs import (
    SeenFiles,
    StreamJob,
    for_each_batch,
    build_upsert_job,
)


def ingest_trades(inbox_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Ingest each inbox file once: append its trades to the ledger, archive it and quarantine invalid rows."""
    table_name, store = "ledger", warehouse.held()
    tables = SheetTables(
        store.table(table_name, SHEET_TRADES_SCHEMA),
        store.quarantine(table_name),
        store.archive(table_name),
    )
    seen_files = SeenFiles(store, table_name)

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        tables.store(seen_files.first_deliveries(files_df, batch_id), batch_id)

    return StreamJob(
        for_each_batch(inbox_df, warehouse, table_name, ingest_batch),
        tables.ledger.read,
    )


def maintain_positions(ledger_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert the trade count, net units, net cost and latest trade date per ticker and currency."""
    positions_df = (
        clean_trades(ledger_df)
        .groupBy("ticker", "currency_code")
        .agg(
            count("*").alias("trades"),
            zero_if_negligible(F.sum("amount")).alias("net_amount"),
            F.sum(col("trade_price") * col("amount")).alias("net_cost"),
            F.max("date").alias("last_date"),
        )
    )
    return build_upsert_job(
        positions_df, warehouse, "positions", ["ticker", "currency_code"]
    )


def convert_trades(
    ledger_df: DataFrame,
    rates_df: DataFrame,
    warehouse: Warehouse,
    base_currency: str = BASE_CURRENCY,
) -> StreamJob:
    """As-of join trades to the staged ``rates_df`` and append them with their rate and base-currency cost."""
    rate_lookup = AsOfLookup(
        rates_df.select("currency_code", "date", "rate"), "currency_code"
    )
    is_base_currency = col("currency_code") == base_currency
    rate = when(is_base_currency, 1.0).otherwise(col("quote.rate"))
    conversion_columns = [
        when(is_base_currency, col("date"))
        .otherwise(col("quote.date"))
        .alias("rate_date"),
        rate.alias("currency_rate"),
        try_divide(col("trade_price") * col("amount"), rate).alias("cost_base"),
    ]
    trades_df = clean_trades(ledger_df)
    added_fields = StructType.fromDDL(
        "rate_date date, currency_rate double, cost_base double"
    )
    converted_table = warehouse.held().table(
        "converted_trades", StructType([*trades_df.schema, *added_fields])
    )

    def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
        converted_table.append(
            rate_lookup.join(batch_df, "quote").select(
                *trades_df.columns, *conversion_columns
            ),
            batch_id,
        )

    return StreamJob(
        for_each_batch(trades_df, warehouse, "converted_trades", convert_batch),
        converted_table.read,
    )
