"""Latent semantic analysis via truncated SVD of the document-feature matrix.

The matrix A stays distributed. Block Lanczos iteration (Musco and Musco, 2015) needs only the
products A'AQ for thin matrices Q. Each product takes one scan, with about ten scans in total.
The broadcast and collected matrices have one row per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.operators.learning.matrix_sums import (
    CHUNK_SCHEMA,
    sum_chunks,
    split_into_chunks,
)
from termweave.operators.sparse_rows import SparseRows, matrix_to_list_array

OVERSAMPLING_DIMS = 20
MAX_SCANS = 40
SMALLEST_SINGULAR_VALUE = 0.001


@dataclass(frozen=True)
class LatentAxes:
    """Singular values in descending order, with one column of feature ``loadings`` for each."""

    singular_values: np.ndarray
    loadings: np.ndarray

    def project(self, points: DataFrame) -> DataFrame:
        """Project each point onto the latent axes, returning its ``id`` and ``coordinates``."""
        loadings_bc = points.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(self.loadings)
        )

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                coordinates = SparseRows.of(batch["indices"], batch["values"]).times(
                    loadings_bc.value
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "coordinates": matrix_to_list_array(coordinates),
                    }
                )

        return points.mapInArrow(
            project_batches, "id bigint, coordinates array<double>"
        )


def _gram_product(points: DataFrame, block: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix A'A by ``block``, where the points are the rows of A."""
    block_bc = points.sparkSession.sparkContext.broadcast(np.ascontiguousarray(block))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros_like(block_bc.value)
        for batch in batches:
            rows = SparseRows.of(batch["indices"], batch["values"])
            partial_sum += rows.transposed(len(partial_sum)).times(
                rows.times(block_bc.value)
            )
        yield split_into_chunks(partial_sum)

    product = sum_chunks(
        points.select("indices", "values").mapInArrow(multiply_partition, CHUNK_SCHEMA),
        block.shape,
    )
    block_bc.destroy()
    return product


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against ``basis``. Returns no columns if it already lies in the span of ``basis``."""
    for _ in range(2):
        threshold = 1e-14 * (block**2).sum(axis=0).max(initial=0)
        block = block - basis @ (basis.T @ block)
        eigvals, eigvecs = np.linalg.eigh(block.T @ block)
        block = block @ (
            eigvecs[:, eigvals > threshold] / np.sqrt(eigvals[eigvals > threshold])
        )
    return block


def fit_axes(
    points: DataFrame,
    n_features: int,
    n_axes: int = 20,
    tolerance: float = 0.002,
    seed: int = 0,
) -> LatentAxes:
    """Fit up to ``n_axes`` latent axes to the uncentred points.

    Iteration stops once the relative change in every singular value is within ``tolerance``.
    """
    basis = np.empty((n_features, 0))
    projected = np.empty((0, 0))
    block = _orthonormalize_block(
        np.random.default_rng(seed).standard_normal(
            (n_features, n_axes + OVERSAMPLING_DIMS)
        ),
        basis,
    )
    values, eigvecs = np.empty(0), np.empty((0, 0))
    for _ in range(MAX_SCANS):
        if not block.shape[1]:
            break
        product = _gram_product(points, block)
        basis = np.hstack([basis, block])
        projected = np.hstack(
            [np.pad(projected, ((0, block.shape[1]), (0, 0))), basis.T @ product]
        )
        eigvals, eigvecs = np.linalg.eigh(projected, UPLO="U")
        prev_values = values
        values = np.sqrt(eigvals[eigvals >= SMALLEST_SINGULAR_VALUE**2])[::-1][:n_axes]
        if (
            len(values)
            and len(values) == len(prev_values)
            and np.allclose(values, prev_values, rtol=tolerance)
        ):
            break
        block = _orthonormalize_block(product, basis)
    else:
        raise ArithmeticError(
            f"the singular values did not settle in {MAX_SCANS} scans"
        )
    return LatentAxes(values, basis @ eigvecs[:, ::-1][:, : len(values)])
