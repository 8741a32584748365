"""Detect announced and inferred stock splits, and compute split-adjusted positions.

An unannounced split shows up in one of two ways. If the price history was adjusted retroactively, earlier ledger
prices are a multiple of the closes. If the closes are unadjusted, the closes themselves drop by that multiple.
Both cause a persistent level shift by a simple ratio. Shifts with insufficient evidence are reported but not applied.

Each split row has ``ticker``, ``date``, ``ratio`` (new shares per old share), ``evidence``, ``support`` (the number
of notices, or of days on the shorter side of the shift) and a ``confirmed`` flag.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    expr,
    lag,
    lead,
    least,
    lit,
    ln,
    max_by,
    median,
    min_by,
    product,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyfolio.functions.dates import in_calendar, parse_date_prefix
from tallyfolio.functions.frames import union_all, with_columns_evaluated_once
from tallyfolio.functions.numbers import zero_if_negligible, total
from tallyfolio.functions.text import normalise_code
from tallyfolio.operators.timeseries import date_window, cumulative_window

# Levels are on a log scale. Two levels within this tolerance are treated as equal.
_LEVEL_TOLERANCE = 0.15
# Relative tolerance for matching an integer ratio. For fractional ratios it is divided by the denominator.
_RATIO_TOLERANCE = 0.04
_DENOMINATORS = (1, 2, 3, 4, 5)
_CONFIRMING_DAYS = 2
# Minimum shift in closes, in median daily moves, to rule out volatility. Higher for small shifts, often due to news.
_USUAL_MOVES, _USUAL_MOVES_IF_SMALL = 10, 40
_SMALL_STEP_THRESHOLD = 0.35


def get_announced_splits(notices: DataFrame) -> DataFrame:
    """Return the split from the latest valid notice per ticker and effective date. A 1-for-1 notice cancels it."""
    valid_notices = notices.filter(
        "ticker IS NOT NULL AND new_shares > 0 AND old_shares > 0"
    )
    keys = [
        normalise_code("ticker").alias("ticker"),
        parse_date_prefix(col("effective_date")).alias("date"),
    ]
    ratio = max_by(expr("new_shares / old_shares"), struct("announced_at", "split_id"))
    latest = valid_notices.groupBy(*keys).agg(
        ratio.alias("ratio"), count("*").alias("support")
    )
    return latest.dropna(subset="date").withColumns(
        {"evidence": lit("notice"), "confirmed": lit(True)}
    )


def infer_splits(trade_days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Infer splits from level shifts in ``trade_days`` and ``quotes``.

    A split detected in the ledger is dated on the first trade at the new price, or on the day after the last trade
    if there has been none since.
    """
    # A level of 0 needs no supporting days, since ledger prices are expected to match the closes.
    support_by_side = [
        when(F.abs(side) > _LEVEL_TOLERANCE, col(f"days_{side}"))
        for side in ("before", "after")
    ]
    ledger_splits = _detect_level_shifts(
        _segment_by_level(_compute_price_premiums(trade_days, quotes)),
        before="level",
        after="level",
        final_level=0.0,
    ).withColumns(
        {
            "support": least(*support_by_side),
            "evidence": lit("ledger"),
            "beyond_market": lit(True),
        }
    )

    shift_size = F.abs(col("before") - col("after"))
    move_multiplier = when(
        shift_size < _SMALL_STEP_THRESHOLD, _USUAL_MOVES_IF_SMALL
    ).otherwise(_USUAL_MOVES)
    close_segments = _segment_by_level(
        quotes.select("ticker", "date", ln("price").alias("level"))
    )
    close_splits = _detect_level_shifts(
        close_segments, before="last_level", after="first_level"
    ).withColumns(
        {
            "support": least("days_before", "days_after"),
            "evidence": lit("closes"),
            "beyond_market": shift_size
            >= move_multiplier * col("usual_move") * sqrt("gap_days"),
        }
    )
    confirmed = (col("beyond_market") & (col("support") >= _CONFIRMING_DAYS)).alias(
        "confirmed"
    )
    candidates = ledger_splits.unionByName(close_splits).dropna(subset="support")
    return candidates.select(
        "ticker", "date", "ratio", "support", "evidence", confirmed
    )


def merge_splits(announced: DataFrame, inferred: DataFrame) -> DataFrame:
    """Union announced splits with the inferred splits of tickers that have no notice, to avoid double counting."""
    return announced.unionByName(inferred.join(announced, "ticker", "left_anti"))


def compute_split_adjusted_positions(
    trade_days: DataFrame, splits: DataFrame, as_of: date
) -> DataFrame:
    """Compute each traded ticker's position on trade and split dates, both as booked and adjusted to ``as_of``.

    ``split_factor`` is the product of all later confirmed split ratios. Use ``adjusted_units`` with adjusted
    prices. Unconfirmed splits are reported in ``suspected_ratio``.
    """
    net_trades = trade_days.filter(in_calendar(as_of)).selectExpr(
        "ticker", "date", "units_bought - units_sold AS amount"
    )
    events = (
        union_all([net_trades, splits.filter(in_calendar(as_of))])
        .groupBy("ticker", "date")
        .agg(
            count("amount").alias("trades"),
            total("amount").alias("amount"),
            coalesce(product(expr("if(confirmed, ratio, null)")), lit(1.0)).alias(
                "split_ratio"
            ),
            F.max(expr("if(confirmed, null, ratio)")).alias("suspected_ratio"),
            F.max(struct("confirmed", "support", "evidence")).alias("best"),
        )
    )
    desc_window = Window.partitionBy("ticker").orderBy(desc("date"))
    split_factor = product("split_ratio").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_trades = F.sum("trades").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_factors = events.withColumns(
        {
            "split_factor": coalesce(split_factor, lit(1.0)),
            "is_traded": total_trades > 0,
        }
    )
    return with_factors.filter("is_traded").select(
        "ticker",
        "date",
        "split_ratio",
        "split_factor",
        zero_if_negligible(F.sum("amount").over(cumulative_window())).alias(
            "booked_units"
        ),
        zero_if_negligible(
            F.sum(expr("amount * split_factor")).over(cumulative_window())
        ).alias("adjusted_units"),
        "suspected_ratio",
        "best.evidence",
        "best.support",
    )


def _compute_price_premiums(trade_days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute ``level``, the log ratio of ledger price to close, which cancels out market moves.

    Quotes have no currency, so assume the one in which the most trade days match the quoted price.
    """
    avg_trade_price = try_divide(
        expr("paid + received"), expr("units_bought + units_sold")
    )
    levels = (
        trade_days.join(quotes, ["ticker", "date"])
        .withColumn("level", ln(avg_trade_price) - ln("price"))
        .dropna()
    )
    currency_window = Window.partitionBy("ticker", "currency_code")
    match_count = count_if(F.abs("level") <= _LEVEL_TOLERANCE).over(currency_window)
    with_fit = levels.withColumn(
        "fit", struct(match_count, count("*").over(currency_window), "currency_code")
    )
    with_best_fit = with_fit.withColumn(
        "best", F.max("fit").over(Window.partitionBy("ticker"))
    )
    return with_best_fit.filter("fit = best").select("ticker", "date", "level")


def _segment_by_level(levels: DataFrame) -> DataFrame:
    """Segment each ticker's series at shifts in ``level`` and summarise each segment, excluding one-day spikes."""

    def exceeds_tolerance(left: Column, right: Column) -> Column:
        return F.abs(left - right) > _LEVEL_TOLERANCE

    level = col("level")
    prev_level = lag("level").over(date_window())
    next_level = lead("level").over(date_window())
    is_spike = (
        exceeds_tolerance(level, prev_level)
        & exceeds_tolerance(level, next_level)
        & ~exceeds_tolerance(prev_level, next_level)
    )
    without_spikes = levels.withColumn("is_spike", is_spike).filter(
        "is_spike IS NOT TRUE"
    )
    moves = without_spikes.withColumn("move", F.abs(level - prev_level)).withColumns(
        {
            "run": count_if(col("move") > _LEVEL_TOLERANCE).over(cumulative_window()),
            "usual_move": median("move").over(Window.partitionBy("ticker")),
        }
    )
    return moves.groupBy("ticker", "run", "usual_move").agg(
        F.min("date").alias("date"),
        F.max("date").alias("last_date"),
        count("*").alias("days"),
        min_by("level", "date").alias("first_level"),
        max_by("level", "date").alias("last_level"),
        median("level").alias("level"),
    )


def _detect_level_shifts(
    segments: DataFrame, before: str, after: str, final_level: float | None = None
) -> DataFrame:
    """Find shifts between segments that match a split ratio, assuming ``final_level`` after a ticker's last segment."""
    next_date = coalesce(lead("date").over(date_window()), date_add("last_date", 1))
    shifts = segments.select(
        "ticker",
        next_date.alias("date"),
        datediff(next_date, "last_date").alias("gap_days"),
        "usual_move",
        col(before).alias("before"),
        lead(after, 1, final_level).over(date_window()).alias("after"),
        col("days").alias("days_before"),
        lead("days").over(date_window()).alias("days_after"),
    )
    return with_columns_evaluated_once(
        shifts, ratio=_match_split_ratio(col("before") - col("after"))
    ).dropna(subset="ratio")


def _match_split_ratio(log_shift: Column) -> Column:
    """Return the simplest ratio other than 1 whose logarithm is close to ``log_shift``, or null if none matches."""
    observed_ratio = exp(F.abs(log_shift))
    candidates = []
    for denominator in _DENOMINATORS:
        nearest = rint(observed_ratio * denominator) / denominator
        is_match = (nearest > 1) & (
            F.abs(observed_ratio / nearest - 1) <= _RATIO_TOLERANCE / denominator
        )
        candidates.append(
            when(is_match, when(log_shift > 0, nearest).otherwise(1 / nearest))
        )
    return coalesce(*candidates)
