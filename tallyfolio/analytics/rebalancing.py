"""Target weights for the current holdings."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from tallyfolio.analytics.series import ReturnMatrix, normalise_rows
from tallyfolio.functions.numbers import total
from tallyfolio.storage.scratch import materialize_with_metrics

_NEWTON_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


def compute_capped_weights(closing: DataFrame, cap_multiple: float = 3.0) -> DataFrame:
    """Cap each holding at ``cap_multiple`` times the equal weight and redistribute the excess pro rata.

    Redistribution can push more holdings over the cap, so the scale factor is raised until the capped set is stable.
    Each iteration runs a single aggregation and needs no sort.
    """
    if cap_multiple <= 1:
        raise ValueError("the cap must be more than an equal share")
    value = col("value")
    holdings, metrics = materialize_with_metrics(
        closing.filter("market_value_base > 0").selectExpr(
            "ticker", "market_value_base AS value"
        ),
        count=count("*"),
        value=F.sum(value),
    )
    portfolio_value = metrics["value"] or 1.0
    cap = cap_multiple / (metrics["count"] or 1)
    previous_num_capped = 0
    scale = 1 / portfolio_value
    while True:
        exceeds_cap = value * scale > cap
        num_capped, uncapped_value = holdings.agg(
            count_if(exceeds_cap), total(value, ~exceeds_cap)
        ).first()
        if num_capped <= previous_num_capped:
            break
        previous_num_capped = num_capped
        scale = max(scale, (1 - num_capped * cap) / uncapped_value)
    target_weight = least(lit(cap), value * scale)
    return holdings.select(
        "ticker",
        (value / portfolio_value).alias("current_weight"),
        target_weight.alias("target_weight"),
        (target_weight * portfolio_value).alias("target_value"),
    )


def compute_risk_parity_weights(matrix: ReturnMatrix) -> DataFrame:
    """Compute equal risk contribution weights, with covariances between tickers shrunk by half.

    Let ``x`` be a ticker's unit-norm return series and ``y`` its scaled weight (weight times volatility).
    With ``z`` the sum of ``y * x`` over all tickers, risk contributions are equal when every ``y * (x.z + y) = 1``.
    Given ``z``, each ``y`` can be solved independently, so only ``z`` is optimised. It has one entry per day.
    """
    portfolio_series = _minimise_dual(matrix) if matrix.tickers else np.zeros(0)

    def compute_raw_weights(_: pa.RecordBatch, series: np.ndarray) -> dict:
        return {
            "weight": _solve_scaled_weights(normalise_rows(series) @ portfolio_series)
            / np.linalg.norm(series, axis=1)
        }

    weights, metrics = materialize_with_metrics(
        matrix.map_blocks(compute_raw_weights, "weight double"), sum=F.sum("weight")
    )
    return weights.select(
        "ticker",
        "observations",
        (col("weight") / metrics["sum"]).alias("target_weight"),
    )


def _solve_scaled_weights(exposures: np.ndarray) -> np.ndarray:
    """Return the positive root of ``y * (exposure + y) = 1``."""
    return np.exp(-np.arcsinh(exposures / 2))


def _minimise_dual(matrix: ReturnMatrix) -> np.ndarray:
    """Minimise the convex dual using Newton's method, halving any step that increases the objective."""
    _, gradient, _ = _evaluate_dual(matrix, np.zeros(len(matrix.days)))
    # Initialise from equal scaled weights, clipped to the maximum possible norm of the solution.
    series = -gradient / max(1.0, np.linalg.norm(gradient) / math.sqrt(matrix.tickers))
    best_objective = math.inf
    step = np.zeros_like(series)
    for _ in range(_MAX_ITERATIONS):
        objective, gradient, hessian = _evaluate_dual(matrix, series + step)
        if objective > best_objective + 1e-12 * (abs(best_objective) + matrix.tickers):
            step /= 2
            continue
        series = series + step
        best_objective = objective
        step = -np.linalg.solve(hessian, gradient)
        if np.linalg.norm(step) < _NEWTON_TOLERANCE:
            return series + step
    raise ArithmeticError("risk parity weights did not converge")


def _evaluate_dual(
    matrix: ReturnMatrix, series: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the dual objective, gradient and Hessian in a single pass over the tickers."""

    def compute_block_terms(block: np.ndarray) -> np.ndarray:
        unit_vectors = normalise_rows(block)
        exposures = unit_vectors @ series
        scaled_weights = _solve_scaled_weights(exposures)
        objective = np.sum(np.log(scaled_weights) + scaled_weights**2 / 2)
        curvature = (
            unit_vectors.T * (scaled_weights / np.hypot(exposures, 2))
        ) @ unit_vectors
        return np.concatenate(
            [[objective], scaled_weights @ unit_vectors, curvature.ravel()]
        )

    size = len(series)
    objective, implied_series, curvature = np.split(
        matrix.sum_blocks(compute_block_terms), [1, 1 + size]
    )
    return (
        series @ series / 2 + objective[0],
        series - implied_series,
        np.eye(size) + curvature.reshape(size, size),
    )
