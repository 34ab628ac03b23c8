"""Weights that concurrent jobs read and update asynchronously, stored as a table of blocks in shared storage."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.models.learner import check_weight_bytes
from shardlearn.runtime import materialize, new_temp_path, parallelism, ship_package
from shardlearn.sources import files
from shardlearn.training.exchange import BLOCK_VALUES, COLLECT_VALUES, assemble_vector

# Above this count, the parts are compacted into their sum so that read cost stays bounded during a run.
_MAX_PARTS = 4


class SharedWeights:
    """The initial weights minus all committed deltas, aggregated per block on the executors.

    The lock guards only the list of parts. No Spark job runs while it is held, so shards do not block each other.
    """

    def __init__(self, spark: SparkSession, start: np.ndarray) -> None:
        check_weight_bytes(start.nbytes)
        ship_package(spark)
        self._spark = spark
        self._length = len(start)
        self._starts = np.arange(0, len(start), BLOCK_VALUES, dtype=np.int32)
        self._lock = threading.Lock()
        blocks = pa.table(
            {
                "start": self._starts,
                "vector": np.split(start.astype(np.float64), self._starts[1:]),
            }
        )
        self._parts = [materialize(spark.createDataFrame(blocks))]

    def subtract(self, deltas_df: DataFrame, rate: float) -> None:
        """Subtract ``rate`` times each ``delta`` from the weights. ``deltas_df`` must already be materialized."""
        block = F.transform(
            F.slice("delta", F.col("start") + 1, BLOCK_VALUES),
            lambda value: -rate * value,
        )
        blocks_df = deltas_df.withColumn(
            "start", F.explode(F.lit(self._starts))
        ).select("start", block.alias("vector"))
        with self._lock:
            self._parts.append(blocks_df)

    @contextmanager
    def lend(self) -> Iterator[StoredWeights]:
        """Snapshot the current weights to a temporary directory for tasks to read, and delete it on exit."""
        snapshot_dir = new_temp_path(self._spark, "weights")
        self._sum().write.parquet(snapshot_dir)
        try:
            yield StoredWeights(
                files.qualify_path(self._spark, snapshot_dir), self._length
            )
        finally:
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, snapshot_dir)
            fs.delete(hadoop_path, True)

    def collect(self) -> np.ndarray:
        """Collect the current weights to the driver."""
        return assemble_vector(self._sum().toArrow(), self._length)

    def _sum(self) -> DataFrame:
        with self._lock:
            parts = list(self._parts)
        if len(parts) == 1:
            return parts[0]
        n_tasks = min(len(self._starts), parallelism(self._spark))
        blocks_df = reduce(DataFrame.union, parts).withColumn(
            "block", (F.col("start") / BLOCK_VALUES).cast("int")
        )
        vector = vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias(
            "vector"
        )
        # Skip the shuffle when the sum fits in one task, since shuffle files would outlive the read.
        fits_one_task = len(parts) * self._length <= COLLECT_VALUES
        partitioned_df = (
            blocks_df.coalesce(1)
            if fits_one_task
            else blocks_df.repartitionById(n_tasks, "block")
        )
        sum_df = (
            partitioned_df.groupBy("block")
            .agg(vector)
            .select((F.col("block") * BLOCK_VALUES).alias("start"), "vector")
        )
        if len(parts) > _MAX_PARTS:
            sum_df = materialize(sum_df)
            with self._lock:
                # A concurrent reader may have already compacted these parts.
                if self._parts[0] is parts[0]:
                    self._parts[: len(parts)] = [sum_df]
        return sum_df


@dataclass
class StoredWeights:
    """A snapshot of the shared weights that a task loads lazily on first access."""

    folder: str
    length: int

    @cached_property
    def value(self) -> np.ndarray:
        fs, path = files.resolve_arrow_path(self.folder)
        return assemble_vector(pq.read_table(path, filesystem=fs), self.length)
