"""Randomised singular value decomposition (SVD) of a distributed, row-partitioned sparse matrix.

Implements the subspace iteration of Halko, Martinsson and Tropp (2011). Each iteration makes one pass
over the rows; only matrices of roughly ``n_columns`` by ``rank`` are shuffled or collected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm import sparse
from tillcast.llm.tables import sum_partition_arrays

GramProduct = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def _sparse_product(batch: pa.RecordBatch, dense: np.ndarray) -> np.ndarray:
    matrix = sparse.from_arrow(batch)
    return matrix.transposed(len(dense)).times(matrix.times(dense))


def _gram_product(
    df: DataFrame, dense: np.ndarray, of_batch: GramProduct
) -> np.ndarray:
    """Compute ``A.T @ A @ dense``, where ``df`` holds the rows of ``A``."""
    factor = np.ascontiguousarray(dense, np.float32)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(factor.shape)
        for batch in batches:
            total += of_batch(batch, factor)
        return total

    return sum_partition_arrays(df, multiply_partition, dense.shape)


def randomised_svd(
    df: DataFrame,
    n_columns: int,
    rank: int,
    oversampling: int = 16,
    iterations: int = 2,
    seed: int = 0,
    of_batch: GramProduct = _sparse_product,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``rank`` singular values and their right singular vectors (as columns).

    ``df`` holds the materialised sparse rows. For schemas other than ``SPARSE_COLUMNS``, pass an
    ``of_batch`` function that computes one batch's contribution to ``A.T @ A @ dense``.
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (n_columns, min(n_columns, rank + oversampling))
    )
    for _ in range(max(1, iterations)):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(df, basis, of_batch)
    # The Nystrom factor gives ordered vectors without another pass. Clip eigenvalues, as the products are float32.
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    factor = sketch @ eigvecs / np.sqrt(eigvals.clip(max(1e-7 * eigvals[-1], 1e-300)))
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return singular_values[:rank], singular_vectors[:, :rank]
