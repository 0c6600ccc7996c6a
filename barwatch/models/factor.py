"""Market factor: the leading uncentred principal component of all tickers' daily returns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barwatch.models.vectors import MAX_MATRIX_CELLS, ReturnVectors, iter_dense_blocks

_TOLERANCE = 1e-12
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MarketFactor:
    """A fitted market factor, with its ``values`` per date and its ``loadings`` per ticker."""

    values: DataFrame
    loadings: DataFrame


def fit_market_factor(
    vectors: ReturnVectors, max_cells: int = MAX_MATRIX_CELLS
) -> MarketFactor:
    """Fit the unit vector that maximises the sum of squared dot products with the return vectors.

    The sign is chosen so that the loadings have a non-negative sum. ``explained_share`` is the mean
    squared loading.
    """
    dimensions = vectors.dimensions
    factor, eigenvalue = np.zeros(0), 0.0
    if vectors.count:
        factor, eigenvalue = _compute_leading_eigenpair(vectors, max_cells)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_dense_blocks(batches, dimensions):
            yield pa.record_batch(
                {
                    "ticker": rows["ticker"],
                    "return_days": rows["days"].value_lengths().cast(pa.int64()),
                    "loading": np.clip(block @ factor, -1.0, 1.0),
                }
            )

    loadings = vectors.rows.mapInArrow(
        project, "ticker string, return_days bigint, loading double"
    )
    by_day = pa.table({"day": np.arange(len(factor), dtype=np.int32), "factor": factor})
    values = vectors.calendar.join(
        loadings.sparkSession.createDataFrame(by_day), "day"
    ).drop("day")
    explained_share = lit(eigenvalue / max(vectors.count, 1))
    return MarketFactor(values, loadings.withColumn("explained_share", explained_share))


def _compute_leading_eigenpair(
    vectors: ReturnVectors, max_cells: int
) -> tuple[np.ndarray, float]:
    """Compute the leading eigenpair of the date-by-date Gram matrix using subspace iteration.

    Each pass multiplies the Gram matrix by a basis of bounded size, using the distributed vectors
    so that the matrix is never materialised. For up to eight years of dates, the basis spans the
    full space and one pass is exact. Iteration stops when the factor converges to an eigenvector,
    or when the residual is small and has stagnated, which indicates nearly tied eigenvalues.
    """
    dimensions = vectors.dimensions
    basis_size = min(dimensions, max(max_cells // dimensions, 1))
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, basis_size))
    ).Q
    prev_residual = np.inf
    while True:
        # The extra column holds the sum of all vectors, which determines the factor's sign.
        sums = vectors.sum_over_blocks(
            lambda block, basis=basis: block.T
            @ np.c_[block @ basis, np.ones(len(block))]
        )
        product, vector_sum = sums[:, :-1], sums[:, -1]
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        factor = basis @ eigenvectors[:, -1]
        eigenvalue = float(eigenvalues[-1])
        residual = (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * factor)
            / eigenvalue
        )
        if residual <= _TOLERANCE or 0.99 * prev_residual <= residual <= _TIE_TOLERANCE:
            return (factor if factor @ vector_sum >= 0 else -factor), eigenvalue
        basis, prev_residual = np.linalg.qr(product).Q, residual
