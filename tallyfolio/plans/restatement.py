"""Attribute the differences between previously reported portfolio values and a later, restated valuation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, struct, when

from tallyfolio.concurrency import run_concurrently
from tallyfolio.functions.dates import date_id
from tallyfolio.functions.frames import union_all
from tallyfolio.functions.numbers import total, value_in_base
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.warehouse import Warehouse

_AMOUNT_COLUMNS = (
    "value_before",
    "coverage_effect",
    "trade_effect",
    "price_effect",
    "rate_effect",
    "value_after",
)


def copartition_valuations(
    old: Portfolio, new: Portfolio
) -> tuple[DataFrame, DataFrame]:
    """Return both daily valuations, co-partitioned and sized for their combined rows, so matching them needs no shuffle."""
    run_concurrently(old.spark, old.prepare, new.prepare)
    row_count = old.asset_days + new.asset_days
    return old.daily_valuation(sized_for=row_count), new.daily_valuation(
        sized_for=row_count
    )


def audit_restatement(
    warehouse: Warehouse, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compare two valuations of the same days. Store the changed ticker-days, and store and return the daily totals.

    Both outputs come from one pass, which aggregates unchanged rows per day and keeps changed rows at ticker level.
    """
    changed_ticker = when(col("change") != "unchanged", col("ticker")).alias("ticker")
    sums = [total(name).alias(name) for name in _AMOUNT_COLUMNS]
    effects = compute_restatement_effects(old, new).groupBy(
        date_id("date").alias("date_id"), changed_ticker, "change"
    )
    summary = materialize(effects.agg(*sums))
    counts = (
        count_if(col("change") == change).alias(f"tickers_{change}")
        for change in ("added", "dropped")
    )
    daily_totals = summary.groupBy("date_id").agg(*counts, *sums)
    report = warehouse.table("restatement_report")
    run_concurrently(
        warehouse.spark,
        lambda: report.replace(daily_totals),
        lambda: warehouse.table("restated_holdings").replace(
            summary.dropna(subset="ticker")
        ),
    )
    return report.read()


def compute_restatement_effects(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``change`` type, both values and the four effects explaining the difference, per ticker and day.

    A row present on only one side is a coverage effect. For matched rows, the units, price and rate
    are updated in that order, and each effect is the change in value at that step.
    """
    state = struct(
        col("cumulative_amount").alias("units"), "asset_price", "currency_rate"
    )
    sides = (
        df.select("ticker", "date", state.alias(side))
        for side, df in (("old", old), ("new", new))
    )
    paired = (
        union_all(sides)
        .groupBy("ticker", "date")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )

    def compute_value(units_side: str, price_side: str, rate_side: str) -> Column:
        return value_in_base(
            col(f"{units_side}.units"),
            col(f"{price_side}.asset_price"),
            col(f"{rate_side}.currency_rate"),
        )

    step_values = [
        compute_value(*["new"] * num_updated, *["old"] * (3 - num_updated))
        for num_updated in range(4)
    ]
    is_matched = isnotnull("old") & isnotnull("new")
    effects = (
        when(is_matched, after - before)
        for before, after in zip(step_values, step_values[1:])
    )
    amounts = [
        step_values[0],
        when(~is_matched, step_values[-1] - step_values[0]),
        *effects,
        step_values[-1],
    ]
    change = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' END"
    )
    change = coalesce(change, expr("if(old = new, 'unchanged', 'restated')")).alias(
        "change"
    )
    return paired.select(
        "ticker",
        "date",
        change,
        *(amount.alias(name) for name, amount in zip(_AMOUNT_COLUMNS, amounts)),
    )
