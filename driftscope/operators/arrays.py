"""Conversions between Arrow columns and NumPy arrays inside Spark tasks."""

import ctypes
import io
import sys
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa

# Column type for matrices read only inside tasks. Binary values are copied in bulk rather than element by element.
MATRIX_TYPE = "binary"


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-copy matrix view of equal-length vectors, one per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a numeric column to a 1-D array, or stack a vector or matrix column row-wise into one matrix."""
    if pa.types.is_binary(values.type):
        return np.concatenate([from_cell(matrix) for matrix in values])
    return (
        to_matrix(values)
        if pa.types.is_list(values.type)
        else values.to_numpy(zero_copy_only=False)
    )


def from_cell(cell: pa.Scalar) -> Any:
    """Convert an Arrow scalar to a NumPy array if it holds a list or matrix, otherwise to a Python object."""
    if pa.types.is_binary(cell.type):
        return np.load(io.BytesIO(cell.as_py()))
    return to_numpy(cell.values) if pa.types.is_list(cell.type) else cell.as_py()


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to a scalar column, or a matrix to a list column with one entry per row."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def to_cells(values: Sequence[Any], data_type: pa.DataType) -> pa.Array:
    """Build an Arrow column with one row per item in ``values``. Inverse of :func:`from_cell`."""
    if pa.types.is_binary(data_type):
        return pa.array([_to_bytes(matrix) for matrix in values], data_type)
    if not pa.types.is_list(data_type):
        return pa.array(values, data_type)
    elements = pa.concat_arrays(
        [to_arrow(value).cast(data_type.value_type) for value in values]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, values)], dtype=np.int32), elements
    )


def release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle workers alive, and each would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates on the libc heap, which Arrow does not trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix, allow_pickle=False)
    return buffer.getvalue()
