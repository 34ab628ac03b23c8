"""Create streaming sources and run streaming jobs.

A job in this package is a function that takes streams and an output directory and returns a ``DataStreamWriter``.
Its checkpoint is stored in that directory, so restarting it there neither loses nor duplicates input. Jobs do not
use watermarks, because duplicates and join matches must be handled however late they arrive. State is therefore
stored in RocksDB, which spills to disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shardlearn.runtime import PARTITIONS_SETTING, new_temp_path, parallelism
from shardlearn.sources.files import subpath
from shardlearn.sources.tables import SCHEMAS, read_table

# Tables read by every micro-batch are compacted once they exceed this many commits.
MAX_COMMITS = 32

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job."""
    df = read_table(spark, data_dir, table)
    files_per_batch = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(df.rdd.getNumPartitions() / n_batches),
    )
    landing_dir = new_temp_path(spark, f"landing-{table}")
    df.repartition(n_batches * files_per_batch).write.parquet(landing_dir)
    return read_file_stream(spark, landing_dir, table, files_per_batch)


def checkpointed_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer that checkpoints its progress and state under the output directory."""
    return stream.writeStream.option(
        "checkpointLocation", subpath(output, "checkpoint")
    )


def for_each_batch(
    stream: DataFrame, output: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its ID. A restart may replay the last batch."""
    return checkpointed_writer(stream, output).foreachBatch(handler)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with RocksDB state partitioned across all cores, unless the session config overrides this."""
    default_conf = _STATE_SETTINGS | {PARTITIONS_SETTING: str(parallelism(spark))}
    missing_conf = {
        key: value
        for key, value in default_conf.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
