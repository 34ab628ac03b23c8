"""Image stores: a Parquet table clustered by class, or a directory tree of ``<split>/<class>/<id>.jpg`` files."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.paths import TRAIN, filter_image_paths, with_path_parts
from shardlearn.runtime import (
    materialize,
    parallelism,
    ship_package,
    ensure_min_partitions,
)
from shardlearn.sources import files
from shardlearn.sources.versioned import (
    COMMIT_MARKER_PREFIX,
    VersionedTable,
    new_commit,
)

_SCHEMA = "path string, landmark_id bigint, id string, content binary, split string, class_range bigint"
_LOOSE_FILES_SCHEMA = "path string, modified_at timestamp, content binary"
_FOLDER_ENTRIES_SCHEMA = "path string, modified_at timestamp, is_file boolean"
_CLASS_RANGE_BITS = 10


class ImageStore(VersionedTable):
    """A versioned table of image files, keyed by ``path``.

    Writes require ``path`` and ``content``; ``append`` upserts by path. Reads also return the ``split``,
    ``landmark_id`` and ``id`` parsed from each path, which are null if it does not match the expected layout.

    Data is partitioned by split and range of 1,024 class ids, and sorted by class within each partition. Reading
    one class therefore scans a single partition, without creating a small file for every small class.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, _SCHEMA, keys=["path"], partition_by=["split", "class_range"]
        )

    def read_class(self, split: str, landmark_id: int) -> DataFrame:
        """Read the files of one class in the given split."""
        partition_filter = (F.col("split") == split) & (
            F.col("class_range") == landmark_id >> _CLASS_RANGE_BITS
        )
        return self.read(partition_filter & (F.col("landmark_id") == landmark_id))

    def read_spread(self, predicate: Column | None = None) -> DataFrame:
        """Like ``read``, but repartition a store with few files so that decoding jobs use all cores."""
        df = self.read(predicate)
        n_cores = self.spark.sparkContext.defaultParallelism
        return df if len(df.inputFiles()) >= 4 * n_cores else df.repartition(n_cores)

    def _write(self, rows: DataFrame, tag: str) -> None:
        super()._write(_cluster_by_class(rows), tag)


def _cluster_by_class(images: DataFrame) -> DataFrame:
    df = with_path_parts(images.select("path", "content"))
    df = df.withColumn("class_range", F.shiftright("landmark_id", _CLASS_RANGE_BITS))
    # Rebalancing splits a large partition across several tasks and needs no sampling pass over the input.
    rebalanced = df.hint("rebalance", F.col("split"), F.col("class_range"))
    return rebalanced.sortWithinPartitions("split", "class_range", "landmark_id", "id")


def read_loose_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively and return each file's relative ``path``, ``modified_at`` and ``content``.

    Spark's reader skips empty files and names that begin with a dot or an underscore. Executors therefore also list
    the tree and read any skipped files, except the commit marker and its checksum file.
    """
    ship_package(spark)
    root = files.qualify_path(spark, folder)
    scanned_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    is_marker, is_checksum = (
        F.col("path").startswith(files.subpath(root, name))
        for name in (COMMIT_MARKER_PREFIX, f".{COMMIT_MARKER_PREFIX}")
    )
    all_files = _list_tree(spark, root).filter(~is_marker & ~is_checksum)
    skipped_files = all_files.join(
        scanned_files.select("path"), "path", "left_anti"
    ).mapInArrow(_read_files, _LOOSE_FILES_SCHEMA)
    combined = scanned_files.select(
        "path", F.col("modificationTime").alias("modified_at"), "content"
    ).union(materialize(skipped_files))
    return combined.withColumn(
        "path", F.substr("path", F.lit(len(files.subpath(root, "")) + 1))
    )


def read_store(spark: SparkSession, location: str, split: str = TRAIN) -> DataFrame:
    """Read ``path`` and ``content`` from an ``ImageStore``, a ``.parquet`` table or a directory tree.

    Top-level class folders in a directory tree are assigned to ``split``.
    """
    store = ImageStore(spark, location)
    if store.exists():
        return store.read_spread().select("path", "content")
    if str(location).rstrip("/").endswith(".parquet"):
        return ensure_min_partitions(
            spark.read.parquet(str(location)).select("path", "content")
        )
    path = F.regexp_replace("path", r"\A(?=[0-9]+/)", f"{split}/")
    return ensure_min_partitions(
        read_loose_files(spark, location).select(path.alias("path"), "content")
    )


def write_loose_files(stored_files: DataFrame, folder: str) -> str:
    """Write files with valid image paths to one folder per split and class, and return the root path.

    The output is a new commit of ``folder``, so existing files are never overwritten.
    """
    spark = stored_files.sparkSession
    ship_package(spark)
    images = (
        filter_image_paths(stored_files)
        .filter(F.col("content").isNotNull())
        .select("path", "content")
    )
    with new_commit(spark, folder) as commit_path:
        root = files.qualify_path(spark, commit_path)
        images.mapInArrow(
            lambda batches: _write_files(batches, root), "n_files bigint"
        ).count()
    return root


def _list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the full ``path`` and ``modified_at`` of all files under ``root``, with one Spark job per level."""
    levels = []
    folders = spark.range(1).select(F.lit(root).alias("path"))
    while not folders.isEmpty():
        repartitioned = folders.repartition(parallelism(spark), "path")
        levels.append(
            materialize(repartitioned.mapInArrow(_list_folders, _FOLDER_ENTRIES_SCHEMA))
        )
        folders = levels[-1].filter("NOT is_file")
    return reduce(DataFrame.union, levels).filter("is_file").drop("is_file")


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        fs, fs_path = files.resolve_arrow_path(folder)
        if entries := fs.get_file_info(FileSelector(fs_path)):
            yield pa.record_batch(
                {
                    "path": [
                        files.subpath(folder, entry.base_name) for entry in entries
                    ],
                    "modified_at": [entry.mtime for entry in entries],
                    "is_file": [entry.is_file for entry in entries],
                }
            )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            fs, fs_path = files.resolve_arrow_path(path)
            with fs.open_input_file(fs_path) as stream:
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = files.resolve_arrow_path(root)
    for batch in batches:
        output_paths = [
            files.subpath(base_path, path) for path in batch["path"].to_pylist()
        ]
        for class_folder in set(map(posixpath.dirname, output_paths)):
            fs.create_dir(class_folder)
        for output_path, content in zip(output_paths, batch["content"]):
            with fs.open_output_stream(output_path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"n_files": [batch.num_rows]})
