"""Helpers to build small inputs and to compare results."""

import struct
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from shardlearn.runtime import create_local_df
from shardlearn.sources.tables import SCHEMAS, table_path


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame matches an Arrow table or a list of tuples, ignoring row order."""
    actual = actual.toArrow()
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(
            records, pa.schema(zip(actual.column_names, actual.schema.types))
        )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in non_float_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if name in non_float_columns:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
        else:
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance / 1000, err_msg=name
            )


def physical_plan(df):
    """Return the initial physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def png_file(samples, palette=None):
    """Encode greyscale, greyscale-alpha, RGB or RGBA samples, or palette indexes, as an 8-bit PNG."""
    samples = np.atleast_3d(np.asarray(samples, np.uint8))
    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]

    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
        )
        + (
            b""
            if palette is None
            else encode_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
        )
        + encode_chunk(
            b"IDAT",
            zlib.compress(b"".join(b"\0" + scanline.tobytes() for scanline in samples)),
        )
        + encode_chunk(b"IEND", b"")
    )


def solid_png(colour, width=3, height=2):
    """Create a PNG filled with a single RGB colour."""
    return png_file(np.full((height, width, 3), colour))
