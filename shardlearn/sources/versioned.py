"""Versioned output folders that can be rewritten without deleting data or exposing partial writes.

Every write goes to a new subfolder ``commit=<number>-<random>`` and commits by creating an empty marker file
there. Readers see only committed subfolders, so a job can safely fail at any point, on any file system. Each
folder supports one writer at a time; removing superseded commits is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shardlearn.sources import files

COMMIT_MARKER_PREFIX = "_COMMITTED."
_OVERWRITE_COMMIT = "full"
_APPEND_COMMIT = "rows"


class Commit(NamedTuple):
    """A completed write."""

    path: str
    number: int
    tag: str


def list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List a folder's commits, oldest first."""
    commits = []
    for marker in files.glob(
        spark, files.subpath(folder, "commit=*", f"{COMMIT_MARKER_PREFIX}*")
    ):
        path, _, tag = marker.rpartition(f"/{COMMIT_MARKER_PREFIX}")
        commits.append(
            Commit(path, int(path.rpartition("commit=")[2].partition("-")[0]), tag)
        )
    return commits


def latest_commit(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest commit, or None if there are no commits."""
    commits = list_commits(spark, folder)
    return commits[-1].path if commits else None


@contextmanager
def new_commit(
    spark: SparkSession, folder: str, tag: str = _OVERWRITE_COMMIT
) -> Iterator[str]:
    """Yield a new commit path, which becomes visible to readers only if the block exits without an error."""
    commit_number = (
        max((commit.number for commit in list_commits(spark, folder)), default=0) + 1
    )
    path = files.subpath(folder, f"commit={commit_number:09d}-{uuid.uuid4().hex[:8]}")
    yield path
    files.write_bytes(spark, files.subpath(path, COMMIT_MARKER_PREFIX + tag), b"")


class VersionedTable:
    """A Parquet table stored in a versioned folder.

    With ``keys``, a row supersedes those with the same key in earlier commits, which makes ``append`` an
    upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.write_options = write_options or {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(list_commits(self.spark, self.folder))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return bool(self._batch_paths(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given micro-batch."""
        return self._scan(self._batch_paths(batch_id)).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, _OVERWRITE_COMMIT)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Idempotent per ``batch_id``: a micro-batch replayed after a restart is not written twice."""
        if batch_id is None:
            self._write(rows, _APPEND_COMMIT)
        elif not self.has_batch(batch_id):
            self._write(rows, _batch_tag(batch_id))

    def compact(self, max_commits: int = 1) -> None:
        """Rewrite the table as one commit if the current snapshot spans more than ``max_commits``."""
        if len(self._live_paths()) > max_commits:
            self.replace(self.read())

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit.

        ``predicate`` is pushed down to every scan, so it must give the same result for all versions of a key.
        """
        paths = self._live_paths()
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)

        def scan(commit_paths: list[str]) -> DataFrame:
            return self._scan(commit_paths).filter(
                F.lit(True) if predicate is None else predicate
            )

        if not self.keys or len(paths) == 1:
            return scan(paths).select(*self.schema.names)
        # The first commit is usually by far the largest; joining it to a small set of keys avoids shuffling it.
        latest_versions = (
            scan(paths[1:]).groupBy(*self.keys).agg(F.max("commit").alias("_newest"))
        )
        current_rows = (
            scan(paths[:-1])
            .join(latest_versions, self.keys, "left")
            .filter("_newest IS NULL OR _newest = commit")
        )
        return current_rows.select(*self.schema.names).union(
            scan(paths[-1:]).select(*self.schema.names)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        read_schema = StructType(list(self.schema)).add("commit", StringType())
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _batch_paths(self, batch_id: int) -> list[str]:
        return [
            commit.path
            for commit in list_commits(self.spark, self.folder)
            if commit.tag == _batch_tag(batch_id)
        ]

    def _live_paths(self) -> list[str]:
        paths: list[str] = []
        for commit in list_commits(self.spark, self.folder):
            if commit.tag == _OVERWRITE_COMMIT:
                paths.clear()
            paths.append(commit.path)
        return paths

    def _write(self, rows: DataFrame, tag: str) -> None:
        typed_rows = rows.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        with new_commit(self.spark, self.folder, tag) as path:
            typed_rows.write.options(**self.write_options).parquet(
                path, partitionBy=self.partition_by or None
            )


def publish(
    rows: DataFrame, folder: str, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Commit ``rows`` as the folder's current snapshot and return a DataFrame that reads it back."""
    table = VersionedTable(
        rows.sparkSession, folder, rows.schema, write_options=write_options
    )
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot that ``publish`` wrote to a folder."""
    path = latest_commit(spark, folder)
    if path is None:
        raise FileNotFoundError(f"Nothing has been published to {folder}")
    return spark.read.parquet(path)


def _batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id}"
