"""Spark session utilities: shared storage, checkpointing, parallelism and code distribution."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardlearn.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up the checkpoints of completed rounds during a long run.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every expression slows down the planning of many short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_session(app_name: str = "shardlearn") -> SparkSession:
    """Return the active session or create one. Master, memory and the shared directory come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not _is_local(sc):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="shardlearn-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return files.subpath(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def staged(rows: DataFrame, *partition_by: str, **options: str) -> Iterator[DataFrame]:
    """Stage rows as temporary Parquet, partitioned to allow partition pruning, and yield the staged DataFrame."""
    with staged_folder(rows, *partition_by, **options) as folder:
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged_folder(rows: DataFrame, *partition_by: str, **options: str) -> Iterator[str]:
    """Like ``staged``, but yield the fully qualified path of the Parquet directory."""
    with scratch_folder(
        rows.sparkSession, "-by-".join(["staged", *partition_by])
    ) as folder:
        rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
        yield folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a fully qualified path from ``new_temp_path`` and delete it on exit."""
    folder = new_temp_path(spark, purpose)
    try:
        yield files.qualify_path(spark, folder)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Caching is eager so that the planner knows its partitioning."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame once to the shared directory, so that executor loss never triggers recomputation."""
    if rows not in _checkpoints:
        shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpoints.add(rows)
    return rows


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but have Spark clean up the upstream shuffle files immediately.

    This temporarily changes a session-wide setting, so it is not safe for concurrent jobs.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame reads the setting at creation time, so derive a new one.
        return materialize(rows.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is expensive relative to its input size."""
    sc = spark.sparkContext
    if _is_local(sc) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(PARTITIONS_SETTING)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. A DataFrame that already has enough partitions is not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Distribute rows evenly across cores, for work that costs far more per row than a shuffle.

    Input splits follow byte ranges and files, so some may be empty, and one extra split leaves all other cores idle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores * max(1, -(-df.rdd.getNumPartitions() // n_cores)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a learning curve. Keys not in the schema are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, wherever the session was started."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc not in _contexts_with_package:
            modules = _python_sources(resources.files(__package__), __package__)
            sc.addPyFile(
                publish_archive(spark, "shardlearn-modules.zip", dict(modules))
            )
            _contexts_with_package.add(sc)


def publish_archive(
    spark: SparkSession, name: str, members: Mapping[str, bytes]
) -> str:
    """Write a zip archive to the shared directory and return its URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    path = files.subpath(new_temp_path(spark, "code"), name)
    files.write_bytes(spark, path, buffer.getvalue())
    return files.to_uri(spark, path)


def _is_local(sc: SparkContext) -> bool:
    return sc.master.startswith("local")


def _python_sources(folder: Traversable, prefix: str) -> Iterable[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _python_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
