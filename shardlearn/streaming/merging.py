"""Merge shard updates as they arrive, and recompute a round on late, duplicate or superseding updates.

Each update is as large as a model, so updates are appended to a Parquet log instead of held in streaming state.
Each micro-batch recomputes only the affected rounds, using the same operators as the batch job.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardlearn.operators import merging
from shardlearn.operators.merging import ROUND
from shardlearn.operators.skew import skew_aware_join
from shardlearn.runtime import materialize
from shardlearn.sources.files import subpath
from shardlearn.sources.tables import SCHEMAS
from shardlearn.sources.versioned import VersionedTable
from shardlearn.streaming.runner import for_each_batch

_LOG_BUCKETS = 32
_BLOCK_KEY = [*ROUND, "tensor", "start"]
_MERGED_SCHEMA = "run_id bigint, round_no int, tensor int, start int, n_shards int, values array<double>"


def read_merged(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest merged delta of each round, as blocks of ``values`` at offset ``start`` of a ``tensor``."""
    return _merged_table(spark, output).read().filter(F.col("n_shards") > 0)


def merge_updates(updates: DataFrame, runs: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer that upserts each round's merged delta, using the weightages in ``runs``."""
    return for_each_batch(updates, output, partial(_merge_batch, runs, output))


def _merged_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, subpath(output, "merged"), _MERGED_SCHEMA, _BLOCK_KEY)


def _update_log_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = f"{SCHEMAS['shard_updates']}, bucket int"
    return VersionedTable(
        spark, subpath(output, "update_log"), schema, partition_by=["bucket"]
    )


def _read_pruned_log(log: VersionedTable, round_keys: DataFrame) -> DataFrame:
    """Read the update log, pruning partitions by bucket and skipping files outside the affected ``run_id`` range."""
    buckets, min_run_id, max_run_id = round_keys.agg(
        F.collect_set("bucket"), F.min("run_id"), F.max("run_id")
    ).first()
    return log.read(
        F.col("bucket").isin(buckets) & F.col("run_id").between(min_run_id, max_run_id)
    ).drop("bucket")


def _merge_batch(
    runs: DataFrame, output: str, arrived: DataFrame, batch_id: int
) -> None:
    spark = arrived.sparkSession
    log = _update_log_table(spark, output)
    bucketed = arrived.withColumn(
        "bucket", F.pmod(F.hash("run_id"), F.lit(_LOG_BUCKETS))
    )
    log.append(
        bucketed.hint("rebalance", F.col("bucket")).sortWithinPartitions(
            "bucket", *ROUND
        ),
        batch_id,
    )

    round_keys = materialize(bucketed.select("bucket", *ROUND).distinct())
    history = skew_aware_join(
        _read_pruned_log(log, round_keys),
        round_keys,
        ROUND,
        salt_by="update_id",
        how="left_semi",
    )
    weighted = merging.with_merge_weights(merging.get_latest_updates(history), runs)
    merged = merging.pack_deltas(merging.weighted_deltas(weighted))

    # An update with a null accuracy may supersede a round's only valid update; empty blocks then retract the round.
    tombstones = (
        merging.blocks(arrived.filter(F.col("acc").isNull()))
        .select(*_BLOCK_KEY)
        .distinct()
    )
    _merged_table(spark, output).append(
        merged.join(tombstones, _BLOCK_KEY, "full").fillna(0, ["n_shards"]), batch_id
    )
