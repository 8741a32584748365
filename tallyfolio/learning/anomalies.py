"""Rank manually entered trades by anomaly score relative to other trades of the same asset.

Size, price, timing, ticker and currency are each scored on a common z-score scale (standard deviations of a normal
distribution). A profile needs only sums and counts, so it is fitted in one pass regardless of trade volume.
A ticker without metadata may itself be a typo, so it is scored against the global profile of all trades.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    log1p,
    rint,
    signum,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tallyfolio.functions.dates import in_calendar
from tallyfolio.operators.facts import with_last_close
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize

# Score for invalid values: no units, no positive price, or a date outside the calendar.
_IMPOSSIBLE_VALUE_SCORE = 500.0
# Score for a ticker with no metadata and a single trade. It decays with trade count, as a typo becomes less likely.
_UNKNOWN_TICKER_SCORE = 50.0

# Minimum standard deviation of each feature in a profile, on the log scale.
_MIN_SPREADS = {"size": 0.25, "market_gap": 0.01, "price_level": 0.1}
# Market gaps are clipped to this during fitting, so that a misplaced decimal point does not skew the profile.
_MAX_LEARNED_GAP = 0.1
# Smoothing pseudo-counts added to each asset's trade counts per weekday (Monday to Sunday) and per currency.
_PRIOR_TRADES = (4, 4, 4, 4, 4, 0.1, 0.1)
_PRIOR_CURRENCY_TRADES = 1e-6
_SCORE_COMPONENTS = ("size", "price", "timing", "ticker", "currency")


def rank_trades(
    trades: DataFrame,
    trade_days: DataFrame,
    closes: DataFrame,
    metadata: DataFrame,
    as_of: date,
) -> DataFrame:
    """Fit a profile for each asset, then score and rank every trade."""
    ticker_dates = (
        trade_days.filter(in_calendar(as_of)).select("ticker", "date").distinct()
    )
    close_lookup = Lookup(
        with_last_close(ticker_dates, closes, as_of), ["ticker", "date"]
    )
    features = with_features(
        materialize(
            close_lookup.join(
                trades, key_counts=trade_days.withColumnRenamed("trades", "count")
            )
        )
    )
    return with_rank(
        score_trades(features, fit_profiles(features, trade_days, metadata), as_of)
    )


def with_features(priced_trades: DataFrame) -> DataFrame:
    """Add nullable log-scale features to trades that already have the ``asset_price`` for their date."""
    return priced_trades.withColumns(
        {
            "size": ln(F.abs("amount")),
            "price_level": ln("trade_price"),
            "market_gap": ln("trade_price") - ln("asset_price"),
        }
    )


def fit_profiles(
    trades: DataFrame, trade_days: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Compute baseline statistics (``usual``) and the ticker and currency scores for each ticker-currency pair."""
    gap = col("market_gap")
    clipped = trades.withColumn(
        "market_gap", signum(gap) * least(F.abs(gap), lit(_MAX_LEARNED_GAP))
    )
    weekday_counts = [
        count_if(F.weekday("date") == weekday) + prior
        for weekday, prior in enumerate(_PRIOR_TRADES)
    ]
    baseline_stats = struct(
        *(avg(name).alias(f"{name}_mean") for name in _MIN_SPREADS),
        *(
            greatest(stddev_pop(name), lit(min_stddev)).alias(f"{name}_spread")
            for name, min_stddev in _MIN_SPREADS.items()
        ),
        array(*weekday_counts).alias("weekdays"),
    )
    profiles = materialize(clipped.rollup("ticker").agg(baseline_stats.alias("own")))
    global_profile = profiles.filter("ticker IS NULL").select("own").scalar()

    pair_counts = trade_days.groupBy("ticker", "currency_code").agg(
        F.sum("trades").alias("trades")
    )
    ticker_window = Window.partitionBy("ticker")
    ticker_score = when(
        isnull("own"), _UNKNOWN_TICKER_SCORE / sqrt(F.sum("trades").over(ticker_window))
    ).otherwise(0.0)
    max_count = F.max("trades").over(ticker_window)
    currency_score = when(
        col("trades") < max_count,
        _rarity_score(col("trades") + _PRIOR_CURRENCY_TRADES, max_count),
    ).otherwise(0.0)
    return pair_counts.join(
        profiles.join(metadata, "ticker", "left_semi"), "ticker", "left"
    ).select(
        "ticker",
        "currency_code",
        coalesce("own", global_profile).alias("usual"),
        ticker_score.alias("ticker_score"),
        currency_score.alias("currency_score"),
    )


def score_trades(trades: DataFrame, profiles: DataFrame, as_of: date) -> DataFrame:
    """Return each trade with five component scores, the top component (``suspect``) and a combined log ``score``.

    Prices are compared with the market price, falling back to the asset's other trades if there is none.
    """

    def abs_z_score(name: str) -> Column:
        return F.abs(col(name) - col(f"usual.{name}_mean")) / col(
            f"usual.{name}_spread"
        )

    weekday_rarity = _rarity_score(
        get("usual.weekdays", F.weekday("date")), array_max("usual.weekdays")
    )
    # These scores are null when the trade has an invalid value.
    scores = {
        "size_score": abs_z_score("size"),
        "price_score": coalesce(abs_z_score("market_gap"), abs_z_score("price_level")),
        "timing_score": when(in_calendar(as_of), weekday_rarity),
    }
    with_profiles = Lookup(profiles, ["ticker", "currency_code"]).join(trades)
    scored = with_profiles.withColumns(
        {
            name: coalesce(score, lit(_IMPOSSIBLE_VALUE_SCORE))
            for name, score in scores.items()
        }
    )
    score_cols = [col(f"{component}_score") for component in _SCORE_COMPONENTS]
    components = [
        struct(score.alias("score"), lit(name).alias("name"))
        for score, name in zip(score_cols, _SCORE_COMPONENTS)
    ]
    return scored.select(
        "date",
        "ticker",
        "trade_price",
        "currency_code",
        "amount",
        "asset_price",
        *score_cols,
        greatest(*components)["name"].alias("suspect"),
        (
            rint(log1p(sqrt(sum(score * score for score in score_cols))) * 1000) / 1000
        ).alias("score"),
    )


def with_rank(scored: DataFrame) -> DataFrame:
    """Add each trade's ``rank``, where 1 is the most anomalous and ties share a rank.

    Scores are logarithms rounded to three decimals, so the full double range gives under 15,000 distinct values.
    Ranks are derived from the counts per score, which avoids sorting or shuffling the trades.
    """
    score_window = Window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank = F.sum("count").over(score_window) - col("count") + 1
    ranks = scored.groupBy("score").count().select("score", rank.alias("rank"))
    return scored.join(broadcast(ranks), "score").select(*scored.columns, "rank")


def _rarity_score(count: Column, max_count: Column) -> Column:
    """Score a value's rarity relative to the most frequent one, excluding the scored trade (leave-one-out)."""
    return sqrt(2 * ln(max_count / (count - 1)))
