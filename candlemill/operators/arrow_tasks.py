"""Helpers for operators that process Arrow batches with NumPy."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert a column to a NumPy array, with nulls as NaN."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def to_dense_matrix(
    cells: pa.Array | pa.ChunkedArray, days: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a dense matrix with one row per list of ``(day, value)`` cells and one column per day.

    ``days`` must be sorted and contain every day that appears in ``cells``.
    """
    cells = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    cell_days, cell_values = (
        field.to_numpy(zero_copy_only=False) for field in cells.flatten().flatten()
    )
    row_indices = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    matrix = np.full((len(cells), len(days)), fill_value)
    matrix[row_indices, np.searchsorted(days, cell_days)] = cell_values
    return matrix


register_pickle_by_value(__name__)
