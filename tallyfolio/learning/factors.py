"""Extract common factors from asset returns by principal component analysis (PCA) of their correlation matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode

from tallyfolio.analytics.series import ReturnMatrix, to_list_array, normalise_rows
from tallyfolio.functions.frames import create_small_frame

_MIN_VARIANCE = 1e-10


def compute_principal_factors(matrix: ReturnMatrix, num_factors: int = 3) -> DataFrame:
    """Compute each ticker's ``loading`` on the top ``num_factors`` factors, and each factor's ``variance_share``.

    The ticker correlation matrix is never materialised. The day-by-day Gram matrix has the same nonzero
    eigenvalues and a fixed size, and a ticker's loadings are its series projected onto that matrix's eigenvectors.
    Each factor's sign is chosen so that the sum of its loadings is non-negative.
    """
    if matrix.tickers < num_factors:
        schema = "ticker string, factor int, loading double, variance_share double"
        return create_small_frame(matrix.rows.sparkSession, [], schema)
    variances, projection = _decompose(matrix, num_factors)
    loadings = _compute_loadings(
        matrix, projection, _compute_fallback_loadings(matrix, variances, projection)
    )
    variance_shares = lit((variances / matrix.tickers).tolist())
    return loadings.select(
        "ticker", posexplode("loadings").alias("place", "loading")
    ).select(
        "ticker",
        (col("place") + 1).alias("factor"),
        "loading",
        get(variance_shares, "place").alias("variance_share"),
    )


def _decompose(matrix: ReturnMatrix, num_factors: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenvalues and the days-by-factors projection matrix that maps a series to its loadings."""

    def compute_gram_and_sums(series: np.ndarray) -> np.ndarray:
        unit_vectors = normalise_rows(series)
        return np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])

    gram_and_sums = matrix.sum_blocks(compute_gram_and_sums).reshape(
        -1, len(matrix.days)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_and_sums[:-1])
    rank = min(
        num_factors, np.count_nonzero(eigenvalues > _MIN_VARIANCE * matrix.tickers)
    )
    variances = np.zeros(num_factors)
    projection = np.zeros((len(matrix.days), num_factors))
    variances[:rank] = eigenvalues[::-1][:rank]
    projection[:, :rank] = eigenvectors[:, ::-1][:, :rank] / np.sqrt(variances[:rank])
    return variances, projection * np.where(gram_and_sums[-1] @ projection < 0, -1, 1)


def _compute_loadings(
    matrix: ReturnMatrix,
    projection: np.ndarray,
    fallback_loadings: dict[str, np.ndarray],
) -> DataFrame:
    def project(batch: pa.RecordBatch, series: np.ndarray) -> dict:
        loadings = normalise_rows(series) @ projection
        for ticker, fallback in fallback_loadings.items():
            loadings[
                batch["ticker"].to_numpy(zero_copy_only=False) == ticker
            ] += fallback
        return {"loadings": to_list_array(loadings)}

    return matrix.map_blocks(project, "loadings array<double>")


def _compute_fallback_loadings(
    matrix: ReturnMatrix, variances: np.ndarray, projection: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute loadings for zero-variance factors, which occur when, for example, only one or two series are distinct.

    Any unit vectors orthogonal to the other factors are valid, so they are built from just the first few tickers.
    """
    num_factors = len(variances)
    rank = np.count_nonzero(variances)
    if rank == num_factors:
        return {}
    first_rows = (
        _compute_loadings(matrix, projection, {}).orderBy("ticker").take(num_factors)
    )
    basis = np.linalg.svd(np.array([row.loadings for row in first_rows]))[0]
    basis[:, :rank] = 0
    basis *= np.where(basis.sum(axis=0) < 0, -1, 1)
    return {row.ticker: fallback for row, fallback in zip(first_rows, basis)}
