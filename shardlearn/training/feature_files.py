"""Store features in write-once NPY files, so reordering examples only shuffles their keys."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import unpack_rows
from shardlearn.runtime import scratch_folder, ship_package
from shardlearn.sources import files

# An address is encoded as file_id * _ROWS_PER_FILE + row_index.
_ROWS_PER_FILE = 1 << 32


@contextmanager
def stored_features(rows: DataFrame, width: int) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows with packed ``features`` replaced by an ``address``, and the directory for ``read_features``.

    Each partition's features are written to one file. The shared directory must be mounted.
    """
    spark = rows.sparkSession
    schema = StructType([*rows.drop("features").schema]).add("address", "long")
    ship_package(spark)
    with scratch_folder(spark, "features") as folder:
        keys_path = files.subpath(folder, "keys")
        rows.mapInArrow(
            lambda batches: _write(batches, folder, width), schema
        ).write.parquet(keys_path)
        yield spark.read.schema(schema).parquet(keys_path), folder


def read_features(folder: str, addresses: np.ndarray) -> np.ndarray:
    """Read features for one or more addresses, in input order. Runs in a task and memory-maps one file at a time."""
    file_ids, row_indices = np.divmod(addresses, _ROWS_PER_FILE)
    storage_order = np.argsort(addresses)
    features = None
    for positions in np.split(
        storage_order, np.flatnonzero(np.diff(file_ids[storage_order])) + 1
    ):
        file_features = np.load(
            _feature_file_path(folder, file_ids[positions[0]]), mmap_mode="r"
        )
        if features is None:
            features = np.empty(
                (len(addresses), file_features.shape[1]), file_features.dtype
            )
        features[positions] = file_features[row_indices[positions]]
    return features


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, width: int
) -> Iterator[pa.RecordBatch]:
    # Each task attempt writes its own file, so the data at addresses that Spark commits is never overwritten.
    file_id = TaskContext.get().taskAttemptId()
    n_rows = 0
    with _feature_file_path(folder, file_id).open("xb") as file:
        for batch in filter(len, batches):
            features = unpack_rows(batch["features"], width)
            addresses = file_id * _ROWS_PER_FILE + np.arange(
                n_rows, n_rows + len(batch)
            )
            n_rows += len(batch)
            # NumPy pads the header, so the row count can be updated in place.
            header = np.lib.format.header_data_from_array_1_0(features) | {
                "shape": (n_rows, width)
            }
            file.seek(0)
            np.lib.format.write_array_header_1_0(file, header)
            file.seek(0, os.SEEK_END)
            file.write(features)
            yield batch.drop_columns("features").append_column(
                "address", pa.array(addresses)
            )


def _feature_file_path(folder: str, file_id: int) -> Path:
    return Path(files.resolve_arrow_path(folder)[1], f"{file_id}.npy")
