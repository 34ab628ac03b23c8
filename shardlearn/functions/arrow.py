"""Vectorized conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    values = list_array.flatten()
    width = len(values) // max(1, len(list_array))
    if (
        list_array.null_count
        or values.null_count
        or np.any(np.diff(list_array.offsets.to_numpy()) != width)
    ):
        raise ValueError("Expected vectors of one length, without nulls")
    return values.to_numpy().reshape(len(list_array), width)


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow list array, with the first axis as rows and one nesting level per remaining axis."""
    column = pa.array(values.reshape(-1))
    for axis in range(values.ndim - 1, 0, -1):
        offsets = np.arange(math.prod(values.shape[:axis]) + 1) * values.shape[axis]
        column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), column)
    return column


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize float matrix rows to bytes, which Spark shuffles, caches and transfers much faster than arrays."""
    matrix = np.ascontiguousarray(
        matrix, np.float32 if matrix.dtype == np.float32 else np.float64
    )
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def unpack_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize a non-empty column from ``pack_rows``, inferring the float precision from the bytes per row."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    row_bytes = rows[0].as_buffer().size
    offsets = np.frombuffer(
        rows.buffers()[1], np.int64 if pa.types.is_large_binary(rows.type) else np.int32
    )
    offsets = offsets[rows.offset : rows.offset + len(rows) + 1]
    if np.any(np.diff(offsets) != row_bytes):
        raise ValueError("Expected rows of one length, without nulls")
    values = np.frombuffer(
        rows.buffers()[2], f"f{row_bytes // width}", len(rows) * width, offsets[0]
    )
    return values.reshape(len(rows), width)
