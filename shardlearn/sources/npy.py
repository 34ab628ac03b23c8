"""Read NPY tensor files as one row per slice along the first axis.

Input is either a binary column or files in a folder. A file in a folder is never loaded whole: it is split into
row ranges that tasks read independently, so it may be larger than any machine's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from tokenize import TokenError

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy_format
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shardlearn.functions.arrow import to_list_array
from shardlearn.runtime import materialize, parallelism, ship_package
from shardlearn.sources import files

VALUES_PER_READ = 1 << 22

_HEADER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "problem": pa.string(),
        "dtype": pa.string(),
        "shape": pa.list_(pa.int64()),
        "fortran_order": pa.bool_(),
        "data_offset": pa.int64(),
        "rows_per_read": pa.int64(),
    }
)
_TILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "dtype": pa.string(),
        "shape": pa.list_(pa.int64()),
        "start": pa.int64(),
        "column": pa.int64(),
        "stored": pa.binary(),
    }
)
_HEADER_READERS = {
    (1, 0): npy_format.read_array_header_1_0,
    (2, 0): npy_format.read_array_header_2_0,
}


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the full ``path`` of one file, or of every file under a folder, without reading any content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(location))
        .select("path")
    )


def read_headers(
    tensor_files: DataFrame, values_per_read: int = VALUES_PER_READ
) -> DataFrame:
    """Return each file's ``dtype`` and ``shape``, or the ``problem`` that makes it invalid.

    Input rows have a ``path`` and optionally ``content``; without it, the file is read from the path. ``problem``
    is one of ``wrong_name``, ``unreadable``, ``not_npy``, ``unsupported`` and ``cut_off``.
    """
    ship_package(tensor_files.sparkSession)

    def parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_parse_header(file, values_per_read) for file in _iter_rows([batch])],
                _HEADER_SCHEMA,
            )

    return tensor_files.mapInArrow(parse_headers, from_arrow_schema(_HEADER_SCHEMA))


def read_slices(
    tensor_files: DataFrame,
    values_per_read: int = VALUES_PER_READ,
    precision: type[np.floating] = np.float64,
) -> DataFrame:
    """Return ``path``, ``position``, ``dtype`` and row-major, unscaled ``values`` for each slice of each valid file."""
    spark = tensor_files.sparkSession
    ship_package(spark)
    values_type = "array<float>" if precision is np.float32 else "array<double>"
    schema = f"path string, position bigint, dtype string, values {values_type}"

    def slice_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            file |= _parse_header(file, values_per_read)
            if file["problem"] is None:
                values = np.frombuffer(
                    file["content"],
                    file["dtype"],
                    math.prod(file["shape"]),
                    file["data_offset"],
                )
                tensor = values.reshape(
                    file["shape"], order="F" if file["fortran_order"] else "C"
                )
                for start in range(0, len(tensor), file["rows_per_read"]):
                    yield _slices_to_record_batch(
                        file,
                        start,
                        tensor[start : start + file["rows_per_read"]],
                        precision,
                    )

    def read_row_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            (n_rows, *slice_shape), start = file["shape"], file["start"]
            row_count = min(file["rows_per_read"], n_rows - start)
            width = math.prod(slice_shape)
            values = _read_values(file, start * width, row_count * width)
            yield _slices_to_record_batch(
                file, start, values.reshape(row_count, width), precision
            )

    def merge_column_tiles(tiles: pa.Table) -> pa.Table:
        file = tiles.slice(0, 1).to_pylist()[0]
        values = np.frombuffer(
            b"".join(tiles.sort_by("column")["stored"].to_pylist()), file["dtype"]
        )
        return pa.table(
            _slices_to_record_batch(
                file,
                file["start"],
                values.reshape((-1, *file["shape"][1:]), order="F"),
                precision,
            )
        )

    if "content" in tensor_files.columns:
        return tensor_files.mapInArrow(slice_contents, schema)
    n_rows = F.get("shape", 0)
    rows_per_read = F.col("rows_per_read")
    valid_files = materialize(
        read_headers(tensor_files, values_per_read).where(
            F.col("problem").isNull() & (n_rows > 0)
        )
    )
    is_column_major = F.col("fortran_order") & (_values_per_slice() > 1)
    row_ranges = valid_files.where(~is_column_major).withColumn(
        "start", _explode_offsets(n_rows, rows_per_read)
    )
    tiles = _read_column_tiles(valid_files.where(is_column_major), values_per_read)
    row_major_slices = row_ranges.repartition(
        parallelism(spark), "path", "start"
    ).mapInArrow(read_row_ranges, schema)
    return row_major_slices.union(
        tiles.groupBy("path", "start").applyInArrow(merge_column_tiles, schema)
    )


def _read_column_tiles(fortran_files: DataFrame, values_per_read: int) -> DataFrame:
    """Split Fortran-order files into tiles by row range, so that a shuffle can group each range's columns.

    Each read is one long contiguous range: several whole columns, or part of one. Values keep their stored dtype.
    """

    def read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            n_rows, start_row, step = (
                file["shape"][0],
                file["top"],
                file["rows_per_read"],
            )
            row_count = min(file["rows"], n_rows - start_row)
            column_count = min(
                file["columns"], math.prod(file["shape"][1:]) - file["column"]
            )
            values = _read_values(
                file, file["column"] * n_rows + start_row, column_count * row_count
            ).reshape(column_count, row_count)
            tiles = [
                {"start": start_row + i, "stored": values[:, i : i + step].tobytes()}
                for i in range(0, row_count, step)
            ]
            yield pa.RecordBatch.from_pylist(
                [file | tile for tile in tiles], _TILE_SCHEMA
            )

    n_rows = F.get("shape", 0)
    max_values = F.lit(values_per_read)
    rows_per_range = F.when(n_rows <= max_values, n_rows).otherwise(
        max_values - max_values % F.col("rows_per_read")
    )
    read_ranges = (
        fortran_files.withColumns(
            {
                "rows": rows_per_range,
                "columns": F.greatest(F.lit(1), F.floor(max_values / n_rows)),
            }
        )
        .withColumn("column", _explode_offsets(_values_per_slice(), F.col("columns")))
        .withColumn("top", _explode_offsets(n_rows, F.col("rows")))
    )
    repartitioned = read_ranges.repartition(
        parallelism(read_ranges.sparkSession), "path", "column", "top"
    )
    return repartitioned.mapInArrow(read_tiles, from_arrow_schema(_TILE_SCHEMA))


def _values_per_slice() -> Column:
    return F.aggregate(
        F.slice("shape", 2, F.size("shape")),
        F.lit(1).cast("bigint"),
        lambda acc, dim: acc * dim,
    )


def _explode_offsets(length: Column, step: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), length - 1, step))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row at a time to avoid copying a whole batch of file contents at once."""
    return (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(len(batch))
    )


def _open(file: dict) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"])
    fs, fs_path = files.resolve_arrow_path(file["path"])
    return fs.open_input_file(fs_path)


def _parse_header(file: dict, values_per_read: int) -> dict:
    def make_error_row(problem: str) -> dict:
        return {"path": file["path"], "problem": problem}

    if not file["path"].endswith(".npy"):
        return make_error_row("wrong_name")
    if file.get("content", b"") is None:
        return make_error_row("unreadable")
    with _open(file) as stream:
        try:
            shape, fortran_order, dtype = _HEADER_READERS[
                npy_format.read_magic(stream)
            ](stream)
        except (KeyError, SyntaxError, TokenError, TypeError, ValueError):
            return make_error_row("not_npy")
        data_offset = stream.tell()
        file_size = stream.size()
    if not shape or min(shape) < 0 or dtype.kind not in "biuf":
        return make_error_row("unsupported")
    if data_offset + math.prod(shape) * dtype.itemsize > file_size:
        return make_error_row("cut_off")
    return {
        "path": file["path"],
        "problem": None,
        "dtype": dtype.str,
        "shape": shape,
        "fortran_order": fortran_order,
        "data_offset": data_offset,
        "rows_per_read": max(1, values_per_read // max(1, math.prod(shape[1:]))),
    }


def _read_values(file: dict, start: int, count: int) -> np.ndarray:
    dtype = np.dtype(file["dtype"])
    with _open(file) as stream:
        buffer = stream.read_at(
            count * dtype.itemsize, file["data_offset"] + start * dtype.itemsize
        )
    return np.frombuffer(buffer, dtype)


def _slices_to_record_batch(
    file: dict, start: int, tensor: np.ndarray, precision: type[np.floating]
) -> pa.RecordBatch:
    row_count = len(tensor)
    return pa.record_batch(
        {
            "path": pa.repeat(file["path"], row_count),
            "position": np.arange(start, start + row_count),
            "dtype": pa.repeat(file["dtype"], row_count),
            "values": to_list_array(tensor.reshape(row_count, -1).astype(precision)),
        }
    )
