"""Incrementally update the stored daily snapshot as trades arrive, upserting only the affected rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tallyfolio.concurrency import run_concurrently
from tallyfolio.functions.dates import date_id, explode_date_range, in_calendar
from tallyfolio.operators.facts import get_daily_closes
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.staging import Staged, clean_trades
from tallyfolio.operators.valuation import select_snapshot_columns, trade_days
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.sources import inbox
from tallyfolio.sources.schemas import SHEET_TRADES_SCHEMA
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.warehouse import Warehouse


class IncrementalSnapshot:
    """A ``daily_snapshot`` that always matches a full rebuild from the raw tables plus all ingested inbox trades.

    The raw tables must not change after the initial load; if they do, start over from a full build.
    """

    def __init__(self, warehouse: Warehouse, raw: Mapping[str, DataFrame]):
        self._spark = warehouse.spark
        self._raw = raw
        self._rows = warehouse.keyed_table(
            "incremental_snapshot", ["date_id", "ticker"]
        )
        # State tables: aggregates from the initial load, inbox trades ingested since, and each ticker's stored date
        # range. These are written first; a batch is committed only once the snapshot has a batch with the same ID.
        self._trade_days = warehouse.table("incremental_snapshot_trade_days")
        self._closes = warehouse.table("incremental_snapshot_closes")
        self._added = warehouse.table(
            "incremental_snapshot_trades", SHEET_TRADES_SCHEMA
        )
        self._coverage = warehouse.table("incremental_snapshot_coverage")

    def read(self) -> DataFrame:
        return self._rows.read()

    def start(self, as_of: date) -> None:
        """Run the initial full load from the raw tables. Does nothing if the snapshot already exists."""
        if self._rows.batches():
            return
        staged = Staged.from_raw(self._raw)
        batch_id = self._next_attempt()
        run_concurrently(
            self._spark,
            lambda: self._trade_days.replace(trade_days(staged.trades), batch_id),
            lambda: self._closes.replace(get_daily_closes(staged.prices), batch_id),
        )
        portfolio = self._portfolio(self._trade_days.read(), as_of)
        self._coverage.replace(_coverage(portfolio), batch_id)
        self._rows.merge(portfolio.daily_snapshot(), batch_id)

    def update(self, files: DataFrame, as_of: date) -> DataFrame:
        """Ingest trades from unprocessed inbox files and extend the snapshot through ``as_of``.

        Returns the upserted rows, with ``action`` set to ``inserted`` or ``restated``.
        Tickers that the new trades made ambiguous are deleted. A failed update has no effect.
        """
        committed_batches = self._rows.batches()
        batch_id = self._next_attempt()
        pending_files = inbox.get_pending_files(
            files, self._added.read_batch(*committed_batches)
        )
        self._added.append(
            inbox.get_accepted_trades(inbox.parse_sheets(pending_files)), batch_id
        )

        inbox_trade_days = trade_days(
            clean_trades(self._added.read_batch(*committed_batches, batch_id))
        )
        portfolio = self._portfolio(
            self._trade_days.read().union(inbox_trade_days), as_of
        )
        stored_coverage = self._coverage.read_batch(*committed_batches[-1:])
        target_coverage = _coverage(portfolio)
        self._coverage.replace(target_coverage, batch_id)

        changes = materialize(
            _find_changed_rows(
                portfolio,
                stored_coverage,
                clean_trades(self._added.read_batch(batch_id)),
            )
        )
        self._rows.merge(
            changes.drop("action"),
            batch_id,
            deletes=_find_keys_to_delete(stored_coverage, target_coverage),
        )
        return changes

    def _portfolio(self, daily_trades: DataFrame, as_of: date) -> Portfolio:
        portfolio = Portfolio(self._spark, Staged.from_raw(self._raw), as_of).reuse(
            daily_trades, self._closes.read()
        )
        return portfolio.compute("rates", "assets", "first_day")

    def _next_attempt(self) -> int:
        return max(
            table.next_batch()
            for table in (self._trade_days, self._closes, self._added, self._coverage)
        )


def _coverage(portfolio: Portfolio) -> DataFrame:
    return portfolio.asset_spans().select(
        "ticker",
        col("first_day").alias("stored_from"),
        lit(portfolio.as_of).alias("stored_through"),
    )


def _find_changed_rows(
    portfolio: Portfolio, stored_coverage: DataFrame, new_trades: DataFrame
) -> DataFrame:
    in_range_trades = new_trades.filter(in_calendar(portfolio.as_of))
    affected_tickers = in_range_trades.groupBy("ticker").agg(
        F.min("date").alias("restated_from")
    )
    tickers = (
        portfolio.asset_spans()
        .join(stored_coverage, "ticker", "left")
        .join(affected_tickers, "ticker", "left")
    )
    # A trade that predates all history moves the calendar's start date back, requiring a backfill for every ticker.
    first_change_date = expr(
        "if(stored_from <= first_day, least(restated_from, date_add(stored_through, 1)), first_day)"
    )
    changed_tickers = tickers.withColumn("first_day", first_change_date).filter(
        col("first_day") <= portfolio.as_of
    )
    spans = Lookup(changed_tickers, ["ticker"])
    action = expr(
        "if(date BETWEEN stored_from AND stored_through, if(date >= restated_from, 'restated', null), 'inserted')"
    )
    valuation = spans.join(
        portfolio.daily_valuation(spans),
        "inner",
        ["stored_from", "stored_through", "restated_from"],
    )
    return select_snapshot_columns(
        valuation.withColumn("action", action).dropna(subset="action"), "action"
    )


def _find_keys_to_delete(stored_coverage: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return stored keys outside the ``wanted`` coverage: removed tickers, or days after an earlier ``as_of``."""
    cutoffs = wanted.selectExpr(
        "ticker", "date_add(stored_through, 1) AS first_dropped"
    )
    stale_dates = explode_date_range(
        greatest("first_dropped", "stored_from"), col("stored_through")
    ).alias("date")
    return (
        stored_coverage.join(cutoffs, "ticker", "left")
        .select("ticker", stale_dates)
        .select("ticker", date_id("date").alias("date_id"))
    )
