"""Cluster assets into risk classes using k-means on their beta, market correlation and volatility."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    ln,
    stddev_pop,
)

from tallyfolio.storage.scratch import materialize_with_metrics

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4
# Differences beyond this precision come from summation order and must not affect the result.
_ROUNDING_DIGITS = 7
_MIN_STDDEV = 1e-12


def assign_risk_clusters(
    betas: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each ticker's ``cluster``, numbered in ascending order of volatility."""
    feature_cols = [col("beta"), col("correlation"), ln("volatility")]
    df, metrics = materialize_with_metrics(
        betas.select("ticker", "volatility", "beta", "correlation"),
        tickers=count("*"),
        means=array(*map(avg, feature_cols)),
        spreads=array(*map(stddev_pop, feature_cols)),
    )
    if metrics["tickers"] < 2:
        return df.withColumn("cluster", lit(0))
    scaled_cols = map(_standardise, feature_cols, metrics["means"], metrics["spreads"])
    features_df = df.withColumn("features", array_to_vector(array(*scaled_cols)))

    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(metrics["tickers"] / _ROWS_PER_PARTITION)
    )
    training_df = features_df.repartition(
        num_partitions, "ticker"
    ).sortWithinPartitions("ticker")
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(training_df)

    centroids = model.clusterCenters()
    ids_by_volatility = sorted(
        range(len(centroids)), key=lambda index: centroids[index][-1]
    )
    cluster = array_position(lit(ids_by_volatility), col("prediction")) - 1
    return model.transform(features_df).select(
        *df.columns, cluster.cast("int").alias("cluster")
    )


def _standardise(coordinate: Column, mean: float, spread: float) -> Column:
    return (
        F.round((coordinate - mean) / spread, _ROUNDING_DIGITS)
        if spread > _MIN_STDDEV
        else lit(0.0)
    )
