"""Helpers for processing text as UTF-8 bytes, in Spark columns and in bounded-size flat arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardlearn.runtime import ship_package

# The six ASCII whitespace characters, for use inside a regex character class. ``bytes.split`` uses the same set.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{ASCII_WHITESPACE}]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_SLICE_BYTES = 1 << 20

Columns = Mapping[str, object]


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def select_id_and_bytes(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), utf8(text_col).alias("text")
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already sets it."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each non-empty Arrow batch, emitting one output batch per column mapping it yields."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in batch_fn(batch):
                yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def measure_texts(
    spark: SparkSession,
    text_col: str,
    batch_fn: Callable[[pa.BinaryArray], Columns],
    schema: str,
) -> Column:
    """Return a struct column computed by applying ``batch_fn`` to the text bytes in slices of about 1 MB."""
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(batch_fn(texts[row_slice]), arrow_schema)
            for row_slice in iter_batch_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and evaluate it twice.
    return F.arrow_udf(process_texts, return_type).asNondeterministic()(utf8(text_col))


def flatten_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and their boundary offsets. ``texts`` must have no nulls."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Split a flat byte array at ``bounds`` into an Arrow binary array. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def split_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def span_lists(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Build lists of ``struct<start int, end int>`` spans, split at ``bounds``."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return split_lists(spans, bounds)


def iter_batch_slices(texts: pa.BinaryArray) -> Iterator[slice]:
    """Return consecutive row slices of about 1 MB each. A single text is never split, regardless of its size."""
    _, bounds = flatten_bytes(texts)
    split_points = [
        *np.flatnonzero(np.diff(bounds[:-1] // _SLICE_BYTES, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, split_points[:-1], split_points[1:])
