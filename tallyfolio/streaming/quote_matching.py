"""Join trades by ticker and date to closing prices fetched within 24 hours after the trade sheet was received."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyfolio.concurrency import run_concurrently
from tallyfolio.operators.staging import clean_fetched_prices, clean_trades
from tallyfolio.operators.tiling import tiled_join
from tallyfolio.operators.timeseries import prune_to_matching_dates
from tallyfolio.sources.inbox import get_accepted_trades, parse_sheets
from tallyfolio.sources.responses import parse_fetched_prices
from tallyfolio.sources.schemas import PRICE_RESPONSES, TRADE_INBOX
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.warehouse import Warehouse
from tallyfolio.streaming.jobs import (
    SeenFiles,
    StreamJob,
    for_each_batch,
    multiplex_streams,
    demultiplex_table,
)

_JOB_NAME = "trade_quote_matches"
_JOIN_KEYS = ["ticker", "date"]


def match_trades_to_quotes(
    inbox: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append each trade-quote pair exactly once, regardless of arrival order or lateness.

    A stream-stream join would keep both sides in the state store indefinitely, so they are logged to tables instead.
    """
    job_warehouse = warehouse.held()
    trade_log = job_warehouse.journal(f"{_JOB_NAME}_trades", _trades(inbox).schema)
    quote_log = job_warehouse.journal(f"{_JOB_NAME}_quotes", _quotes(responses).schema)
    matches = job_warehouse.table(
        _JOB_NAME,
        _filter_within_match_window(
            trade_log.read().join(quote_log.read(), _JOIN_KEYS)
        ).schema,
    )
    seen_files = SeenFiles(job_warehouse, _JOB_NAME)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        trades, quotes = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                _trades(
                    seen_files.first_deliveries(
                        demultiplex_table(batch_df, TRADE_INBOX), batch
                    )
                )
            ),
            lambda: materialize(_quotes(demultiplex_table(batch_df, PRICE_RESPONSES))),
        )
        pairs = _join_new_pairs(
            trades, quotes, trade_log.read(before=batch), quote_log.read(before=batch)
        )
        run_concurrently(
            warehouse.spark,
            lambda: trade_log.append(trades, batch),
            lambda: quote_log.append(quotes, batch),
            lambda: matches.append(_filter_within_match_window(pairs), batch),
        )

    multiplexed = multiplex_streams({TRADE_INBOX: inbox, PRICE_RESPONSES: responses})
    return StreamJob(
        for_each_batch(multiplexed, warehouse, _JOB_NAME, process_batch), matches.read
    )


def _trades(files: DataFrame) -> DataFrame:
    return clean_trades(get_accepted_trades(parse_sheets(files), "received_at")).drop(
        "currency_code", "amount"
    )


def _quotes(responses: DataFrame) -> DataFrame:
    return clean_fetched_prices(parse_fetched_prices(responses))


def _join_new_pairs(
    new_trades: DataFrame,
    new_quotes: DataFrame,
    trade_log: DataFrame,
    quote_log: DataFrame,
) -> DataFrame:
    """Match new trades to all quotes so far, and new quotes to earlier trades, in a single join."""
    all_quotes, old_trades = run_concurrently(
        new_trades.sparkSession,
        lambda: prune_to_matching_dates(quote_log.union(new_quotes), new_trades),
        lambda: prune_to_matching_dates(trade_log, new_quotes),
    )

    def tag_and_union(
        for_new_trades: DataFrame, for_old_trades: DataFrame
    ) -> DataFrame:
        return for_new_trades.withColumn("is_new", lit(True)).union(
            for_old_trades.withColumn("is_new", lit(False))
        )

    return tiled_join(
        tag_and_union(new_trades, old_trades),
        tag_and_union(all_quotes, new_quotes),
        [*_JOIN_KEYS, "is_new"],
    )


def _filter_within_match_window(pairs: DataFrame) -> DataFrame:
    return pairs.filter(
        "fetched_at BETWEEN received_at AND received_at + INTERVAL 24 HOURS"
    ).selectExpr(
        "file_id",
        "line_no",
        "response_id",
        *_JOIN_KEYS,
        "trade_price",
        "price AS close_price",
        "try_divide(trade_price, price) AS ratio",
    )
