"""Risk metrics for the current holdings, based on historical returns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_samp,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tallyfolio.analytics.holdings import ALL_CODES
from tallyfolio.analytics.returns import compute_plausible_returns, varies
from tallyfolio.functions.dates import in_trailing_year
from tallyfolio.functions.numbers import zero_if_null
from tallyfolio.operators.timeseries import date_window
from tallyfolio.storage.scratch import materialize


def compute_top_holdings_correlation(
    closing: DataFrame, quotes: DataFrame, top_n: int = 50, min_days: int = 60
) -> DataFrame:
    """Compute pairwise return correlations for the ``top_n`` largest holdings, over each pair's common dates.

    Quotes are filtered to those tickers first, so the self-join does not grow with the portfolio.
    """
    holdings = closing.filter("market_value_base > 0")
    top_tickers = materialize(
        holdings.orderBy(desc("market_value_base"), "ticker")
        .limit(top_n)
        .select("ticker")
    )
    returns = compute_plausible_returns(
        quotes.join(broadcast(top_tickers), "ticker", "left_semi")
    )
    returns_a = returns.selectExpr(
        "date", "ticker AS ticker_a", "log_return AS return_a"
    )
    returns_b = returns.selectExpr(
        "date", "ticker AS ticker_b", "log_return AS return_b"
    )
    stddev_product = stddev_samp("return_a") * stddev_samp("return_b")
    correlation = try_divide(covar_samp("return_a", "return_b"), stddev_product)
    pairs = (
        returns_a.join(returns_b, "date")
        .filter("ticker_a < ticker_b")
        .groupBy("ticker_a", "ticker_b")
        .agg(
            count("*").alias("common_days"),
            when(varies("return_a") & varies("return_b"), correlation).alias(
                "correlation"
            ),
        )
    )
    return pairs.filter(col("common_days") >= min_days)


def compute_scenario_losses(
    closing: DataFrame, returns: DataFrame, daily_rates: DataFrame, as_of: date
) -> DataFrame:
    """Compute losses per currency by historical simulation, with one scenario per ``date`` in the trailing year.

    A holding's loss is ``value * (1 - rate_move * exp(return))``. Holdings in a currency share the same FX move,
    so only observed returns need to be summed, which avoids a cross join of tickers and dates.
    """
    keys = ["currency_code", "date"]
    recent_returns = returns.filter(in_trailing_year(as_of))
    holding_returns = recent_returns.filter("plausible").join(
        closing.select("ticker", "currency_code", "market_value_base"), "ticker"
    )
    price_gains = holding_returns.groupBy(keys).agg(
        expr("sum(market_value_base * expm1(log_return)) AS price_gain")
    )

    dates = recent_returns.select("date").distinct().agg(collect_list("date")).scalar()
    exposures = closing.groupBy("currency_code").agg(
        F.sum("market_value_base").alias("exposure")
    )
    scenarios = exposures.withColumn("dates", dates).selectExpr(
        "currency_code", "exposure", "explode(dates) AS date"
    )

    rate = col("currency_rate")
    previous_rate = lag("currency_rate").over(date_window("currency_code"))
    rate_moves = daily_rates.withColumn(
        "rate_move", when((rate > 0) & (previous_rate > 0), previous_rate / rate)
    )
    fx_factor = coalesce("rate_move", lit(1.0))
    loss = col("exposure") * (1 - fx_factor) - fx_factor * zero_if_null("price_gain")
    return (
        scenarios.join(price_gains, keys, "left")
        .join(rate_moves, keys, "left")
        .select(*keys, loss.alias("loss"))
    )


def value_at_risk(
    losses: DataFrame, confidence_levels: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute VaR and expected shortfall from ``compute_scenario_losses`` output, per currency and overall."""
    loss_totals = losses.groupingSets(
        [["date", "currency_code"], ["date"]], "date", "currency_code"
    ).agg(F.sum("loss").alias("loss"))
    window = Window.partitionBy("currency_code")
    ranked = loss_totals.fillna(ALL_CODES, ["currency_code"]).withColumns(
        {
            "place": row_number().over(window.orderBy(desc("loss"))),
            "scenarios": count("*").over(window),
        }
    )
    by_level = ranked.withColumn("level", explode(lit(list(confidence_levels))))
    tail_losses = by_level.filter("place <= ceil(scenarios * (100 - level) / 100)")
    return tail_losses.groupBy("currency_code", "level").agg(
        F.min("loss").alias("value_at_risk"), avg("loss").alias("expected_shortfall")
    )
