"""Sparse feature matrices for the texts processed by a single task."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.texts import sizes_to_bounds, segment_ids, run_starts

SPARSE_COLUMNS = "columns array<int>, values array<float>"


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row ``i`` holds the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row(self, row_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        entries = slice(self.bounds[row_idx], self.bounds[row_idx + 1])
        return self.columns[entries], self.values[entries]

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        return np.bincount(
            segment_ids(self.bounds), values, len(self.bounds) - 1
        ).astype(np.float64)

    def normalised(self) -> "SparseRows":
        """Return the L2-normalised rows. All-zero rows are unchanged."""
        norms = np.sqrt(self.row_sums(self.values**2)).astype(np.float32)
        norms[norms == 0] = 1
        return self._replace(
            values=self.values / np.repeat(norms, np.diff(self.bounds))
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        product = np.empty((len(self.bounds) - 1, dense.shape[1]), dense.dtype)
        for row_idx, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            product[row_idx] = self.values[start:end] @ dense.take(
                self.columns[start:end], axis=0
            )
        return product

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transpose of this matrix, given its number of columns."""
        order = np.argsort(self.columns, kind="stable")
        bounds = sizes_to_bounds(np.bincount(self.columns, minlength=n_columns))
        return SparseRows(bounds, segment_ids(self.bounds)[order], self.values[order])

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert the rows to Arrow arrays matching the ``SPARSE_COLUMNS`` schema."""
        offsets = pa.array(self.bounds, pa.int32())
        return {
            "columns": pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.values.astype(np.float32)),
        }


def from_arrow(table: pa.Table | pa.RecordBatch) -> SparseRows:
    """Build a CSR matrix from Arrow data with the ``SPARSE_COLUMNS`` schema."""
    sizes = pc.list_value_length(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return SparseRows(sizes_to_bounds(sizes), columns, values)


def count_cells(cells: np.ndarray, n_rows: int, column_bits: int) -> SparseRows:
    """Build a sparse count matrix from cell coordinates packed as ``row << column_bits | column``."""
    cells = np.sort(cells)
    starts = run_starts(cells)
    unique_cells = cells[starts].astype(np.int64)
    bounds = np.searchsorted(unique_cells, np.arange(n_rows + 1) << column_bits)
    counts = np.diff(starts, append=len(cells)).astype(np.float32)
    return SparseRows(bounds, unique_cells & ((1 << column_bits) - 1), counts)
