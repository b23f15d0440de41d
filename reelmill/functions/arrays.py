"""Conversions between Arrow list columns and NumPy arrays, plus vector math, for use on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
Batches = Iterator[pa.RecordBatch]


def unpack_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths (0 for null lists) and the flattened values."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return lengths, pc.list_flatten(column).to_numpy()


def pack_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split flattened values into lists of the given lengths."""
    offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    values = pc.list_flatten(column).to_numpy().astype(np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return pack_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(offsets, lengths) + np.arange(lengths.sum())


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise dot products, summing components in order from first to last."""
    total = np.zeros(len(left))
    for products in (left * right).T:
        total += products
    return total


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(row_dot_products(vectors, vectors))
