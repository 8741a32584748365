"""One year of returns as a distributed tall-and-skinny matrix with one row per ticker.

The matrix has at most 366 columns. Algorithms use fixed-size day-by-day matrix products instead of the
ticker covariance matrix, which grows quadratically with the number of tickers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr

from tallyfolio.analytics.returns import varies
from tallyfolio.functions.dates import in_trailing_year
from tallyfolio.storage.scratch import materialize_with_metrics

# Maximum number of partial sums combined by any task or by the driver during tree aggregation.
_FAN_IN = 64


@dataclass(frozen=True)
class ReturnMatrix:
    """Per-ticker ``observations``, ``days`` and ``returns`` in ``rows``, with the union of all dates in ``days``."""

    rows: DataFrame
    tickers: int
    days: np.ndarray

    @classmethod
    def of_year(
        cls, returns: DataFrame, as_of: date, min_observations: int
    ) -> ReturnMatrix:
        """Build the matrix for the year ending on ``as_of``, excluding series that are constant or too short."""
        ticker_series = (
            returns.filter(in_trailing_year(as_of))
            .groupBy("ticker")
            .agg(
                count("*").alias("observations"),
                varies("log_return").alias("varies"),
                expr(
                    "sort_array(collect_list(struct(unix_date(date) AS day, log_return))) AS series"
                ),
            )
        )
        valid_series = ticker_series.filter(
            col("varies") & (col("observations") >= min_observations)
        )
        rows, metrics = materialize_with_metrics(
            valid_series.selectExpr(
                "ticker",
                "observations",
                "series.day AS days",
                "series.log_return AS returns",
            ),
            tickers=count("*"),
        )
        days = rows.select(explode("days").alias("day")).distinct().toArrow()["day"]
        return cls(rows, metrics["tickers"], np.sort(days.to_numpy()))

    def map_blocks(
        self, func: Callable[[pa.RecordBatch, np.ndarray], dict], extra_schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return ``ticker``, ``observations`` and the ``extra_schema`` columns.

        A block is a record batch and its dense return matrix over all days, zero-filled and then mean-centred by row.
        """
        days = self.days

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passthrough_cols = {
                    name: batch[name] for name in ("ticker", "observations")
                }
                yield pa.record_batch(
                    {**passthrough_cols, **func(batch, _centre_series(batch, days))}
                )

        return self.rows.mapInArrow(
            map_partition, f"ticker string, observations long, {extra_schema}"
        )

    def sum_blocks(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to each block and sum the flattened results. Requires at least one ticker."""
        days = self.days

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_as_row(
                func(_centre_series(batch, days)).ravel() for batch in batches
            )

        partial_sums = self.rows.mapInArrow(sum_partition, "cells array<double>")
        num_partitions = self.rows.rdd.getNumPartitions()
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
                _sum_partials, partial_sums.schema
            )
        return sum(_iter_cell_vectors(partial_sums.toArrow().to_batches()))


def normalise_rows(series: np.ndarray) -> np.ndarray:
    """Scale centred series to unit L2 norm, so that the dot product of two rows is their correlation."""
    return series / np.linalg.norm(series, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _centre_series(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    row_idx = np.repeat(
        np.arange(batch.num_rows), batch["days"].value_lengths().to_numpy()
    )
    series = np.zeros((batch.num_rows, len(days)))
    series[row_idx, np.searchsorted(days, batch["days"].flatten().to_numpy())] = (
        batch["returns"].flatten().to_numpy()
    )
    return series - series.mean(axis=1, keepdims=True)


def _iter_cell_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (cells.values.to_numpy() for batch in batches for cells in batch["cells"])


def _sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_as_row(_iter_cell_vectors(batches))


def _sum_as_row(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(vectors, None)
    if first is not None:
        yield pa.record_batch({"cells": to_list_array(sum(vectors, first)[np.newaxis])})
