"""Conversions between Arrow list columns and NumPy arrays that avoid per-row Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Concatenate the elements of all lists into a 1-D array."""
    return np.asarray(pc.list_flatten(lists))


def to_matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Reshape a list column into a matrix with ``width`` columns. The result may be read-only."""
    return flatten(vectors).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row. A 1-D array is treated as a single row."""
    matrix = np.atleast_2d(matrix)
    return to_ragged_array(matrix, np.ones(len(matrix), int))


def to_ragged_array(matrix: np.ndarray, row_counts: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array in which list ``i`` concatenates the next ``row_counts[i]`` rows."""
    offsets = np.append(0, np.cumsum(row_counts)) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())
