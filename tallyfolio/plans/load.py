"""The extract-and-load job: ingest landed trades and market data into the raw tables, exactly once.

A load starts by recording a claim: the IDs of the files and responses it will process. Every later step reads
from that claim and uses the load ID as its batch ID, which makes the writes idempotent. An interrupted load is
therefore resumed by the next run with the same input, even if more has landed since.

A guarded load validates the fetches after storing its trades. If any failed, it aborts and releases its
claim on the responses, so that the next load processes them together with any refetched responses.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import LongType, StringType, StructType

from tallyfolio.concurrency import run_for_each, run_concurrently
from tallyfolio.functions.frames import union_all
from tallyfolio.operators import fetching
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.staging import clean_metadata, clean_trades
from tallyfolio.plans.sheets import SheetTables, StepListener, log_step
from tallyfolio.sources.responses import ParsedResponses, parse_all
from tallyfolio.sources.schemas import (
    FX_RESPONSES,
    LANDED_TABLES,
    METADATA_RESPONSES,
    PRICE_RESPONSES,
    RAW_METADATA,
    RAW_PRICES,
    RAW_RATES,
    RAW_TABLES,
    RAW_TRADES,
    RESPONSE_TABLES,
    TRADE_INBOX,
)
from tallyfolio.storage.scratch import materialize, scratch_scope
from tallyfolio.storage.warehouse import Warehouse

FAILED_FETCHES = "failed_fetches"

_HISTORY_LOAD_ID = 0
_CLAIMS_SCHEMA = StructType().add("source", StringType()).add("id", LongType())
_RECEIPTS_SCHEMA = StructType().add("source", StringType()).add("count", LongType())
_CODE_COLUMNS = {
    RAW_TRADES: "ticker",
    RAW_PRICES: "tickers",
    RAW_RATES: "currency_code",
    RAW_METADATA: "tickers",
}


class LoadAbortedError(Exception):
    """A guarded load stored its trades but no market data. See the ``FAILED_FETCHES`` quarantine table for the cause."""

    def __init__(self, load_id: int, failure_count: int):
        super().__init__(
            f"load {load_id} stopped before the market data, because {failure_count} fetches failed"
        )
        self.load, self.failures = load_id, failure_count


def import_history(warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]) -> None:
    """Seed the warehouse's raw tables from existing ones. This is idempotent."""
    run_for_each(
        warehouse.spark,
        lambda name: warehouse.raw(name).append(raw_tables[name], _HISTORY_LOAD_ID),
        RAW_TABLES,
    )


def run_load(
    warehouse: Warehouse,
    landed: Mapping[str, DataFrame],
    on_step: StepListener = log_step,
    guarded: bool = False,
) -> list[int]:
    """Resume any interrupted load, then load the remaining landed input.

    Returns the IDs of the completed loads. ``on_step`` is called after each of ``trades``, ``prices`` and ``rates``
    is stored. Input may be deleted once its load has finished. A ``guarded`` load raises ``LoadAbortedError``
    if a fetch has failed, and its responses must be retained until a later load has processed them.
    """
    load_ids = []
    for find_load in (_find_interrupted_load, _claim_pending):
        if (load_id := find_load(warehouse, landed)) is not None:
            with scratch_scope(warehouse.spark):
                _execute_load(warehouse, landed, load_id, on_step, guarded)
            load_ids.append(load_id)
    if load_ids and (failure_count := _count_failed_fetches(warehouse, load_ids[-1])):
        raise LoadAbortedError(load_ids[-1], failure_count)
    return load_ids


def summarize_loads(warehouse: Warehouse, load_ids: Sequence[int]) -> DataFrame:
    """Count the current rows and the rows added by the given loads, per raw table and ticker or currency."""

    def tag_rows(name: str) -> DataFrame:
        table = warehouse.raw(name)
        code_expr = f"coalesce(upper({_CODE_COLUMNS[name]}), '') AS code"
        added = table.read_batch(*(load_ids[-1:] if name == RAW_METADATA else load_ids))
        tagged = (
            table.read()
            .selectExpr(code_expr, "false AS loaded")
            .union(added.selectExpr(code_expr, "true AS loaded"))
        )
        return tagged.withColumn("table_name", lit(name))

    return (
        union_all(map(tag_rows, RAW_TABLES))
        .groupBy("table_name", "code")
        .agg(
            count_if("loaded").alias("rows_loaded"),
            count_if(~col("loaded")).alias("rows_after"),
        )
    )


def _get_landed_ids(landed: Mapping[str, DataFrame]) -> DataFrame:
    ids = (
        landed[name].selectExpr(f"'{name}' AS source", f"{_id_column(name)} AS id")
        for name in LANDED_TABLES
    )
    return union_all(ids).distinct()


def _find_interrupted_load(
    warehouse: Warehouse, landed: Mapping[str, DataFrame]
) -> int | None:
    """Return the ID of the load with a claim but no receipt. Raise if any of its input is missing, to avoid data loss."""
    claims = warehouse.load_log("claims", _CLAIMS_SCHEMA)
    load_id = max(
        set(claims.batches())
        - set(warehouse.load_log("receipts", _RECEIPTS_SCHEMA).batches()),
        default=None,
    )
    if load_id is not None:
        missing = (
            claims.read_batch(load_id)
            .join(_get_landed_ids(landed), _CLAIMS_SCHEMA.names, "left_anti")
            .first()
        )
        if missing:
            raise FileNotFoundError(
                f"load {load_id} cannot finish until {missing.id} of {missing.source} has landed again"
            )
    return load_id


def _claim_pending(warehouse: Warehouse, landed: Mapping[str, DataFrame]) -> int | None:
    """Claim the pending input for a new load and return its ID.

    Returns None if nothing is pending, unless this is the first load or the previous one was aborted.
    """
    claims = warehouse.load_log("claims", _CLAIMS_SCHEMA)
    last_load_id = max(claims.batches(), default=_HISTORY_LOAD_ID)
    released = warehouse.load_log("released", _CLAIMS_SCHEMA)
    claimed = (
        claims.read().exceptAll(released.read())
        if released.batches()
        else claims.read()
    )
    pending = _get_landed_ids(landed).join(claimed, _CLAIMS_SCHEMA.names, "left_anti")
    if (
        last_load_id not in (_HISTORY_LOAD_ID, *released.batches())
        and pending.isEmpty()
    ):
        return None
    claims.append(pending, last_load_id + 1)
    return last_load_id + 1


def _count_failed_fetches(warehouse: Warehouse, load_id: int) -> int:
    """Return the number of failed fetches recorded by a load, or 0 if it did not validate them."""
    quarantine = warehouse.quarantine(FAILED_FETCHES)
    return (
        quarantine.read_batch(load_id).count() if load_id in quarantine.batches() else 0
    )


def _execute_load(
    warehouse: Warehouse,
    landed: Mapping[str, DataFrame],
    load_id: int,
    on_step: StepListener,
    guarded: bool,
) -> None:
    spark = warehouse.spark
    claims = warehouse.load_log("claims", _CLAIMS_SCHEMA).read_batch(load_id)

    def get_claimed_input(name: str) -> DataFrame:
        ids = claims.filter(col("source") == name).select(
            col("id").alias(_id_column(name))
        )
        return Lookup(ids, ids.columns).join(landed[name], "left_semi")

    def store_trades_and_compute_positions() -> DataFrame:
        """Store the new trades first, because market data is filtered by the net positions of the full ledger."""
        sheet_tables.store(get_claimed_input(TRADE_INBOX), load_id, on_step)
        return materialize(
            fetching.compute_net_positions(clean_trades(sheet_tables.ledger.read()))
        )

    sheet_tables = SheetTables(
        warehouse.raw(RAW_TRADES),
        warehouse.quarantine(TRADE_INBOX),
        warehouse.archive(TRADE_INBOX),
    )
    positions, responses = run_concurrently(
        spark,
        store_trades_and_compute_positions,
        lambda: parse_all(run_for_each(spark, get_claimed_input, RESPONSE_TABLES)),
    )

    # A retry keeps the stored validation result, and must run to completion if market data was already written.
    if guarded and not any(
        load_id in warehouse.raw(name).batches() for name in (RAW_METADATA, RAW_PRICES)
    ):
        unanswered = fetching.find_unanswered_codes(positions, parse_all(landed))
        metadata = clean_metadata(warehouse.raw(RAW_METADATA).read())
        warehouse.quarantine(FAILED_FETCHES).append(
            fetching.failed_fetches(materialize(unanswered), metadata), load_id
        )
    if _count_failed_fetches(warehouse, load_id):
        warehouse.load_log("released", _CLAIMS_SCHEMA).append(
            claims.filter(col("source") != TRADE_INBOX), load_id
        )
    else:
        _store_market_data(warehouse, responses, positions, load_id, on_step)
    warehouse.load_log("receipts", _RECEIPTS_SCHEMA).append(
        claims.groupBy("source").count(), load_id
    )


def _store_market_data(
    warehouse: Warehouse,
    responses: Mapping[str, ParsedResponses],
    positions: DataFrame,
    load_id: int,
    on_step: StepListener,
) -> None:
    def replace_metadata() -> None:
        metadata_archive = warehouse.archive("descriptions")
        metadata_archive.append(responses[METADATA_RESPONSES].raw_rows(), load_id)
        warehouse.raw(RAW_METADATA).replace(
            fetching.wanted_metadata(metadata_archive.read(), positions), load_id
        )

    def append_prices() -> None:
        warehouse.raw(RAW_PRICES).append(
            fetching.wanted_prices(responses[PRICE_RESPONSES].raw_rows(), positions),
            load_id,
        )

    def quarantine_responses() -> None:
        warehouse.quarantine("responses").append(
            union_all(parsed.rejects() for parsed in responses.values()), load_id
        )

    run_concurrently(
        warehouse.spark, replace_metadata, append_prices, quarantine_responses
    )
    on_step("prices")
    warehouse.raw(RAW_RATES).append(
        fetching.wanted_rates(responses[FX_RESPONSES].raw_rows(), positions), load_id
    )
    on_step("rates")


def _id_column(table_name: str) -> str:
    return "file_id" if table_name == TRADE_INBOX else "response_id"
