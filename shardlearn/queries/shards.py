"""Queries that show how the training examples are ordered, sharded and batched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.paths import TRAIN
from shardlearn.operators import sharding
from shardlearn.operators.skew import number_rows
from shardlearn.sources.tensors import TensorFolder

N_SHARDS = 8
VALIDATION_SPLIT = 0.1


def shuffle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's position after a deterministic shuffle."""
    return number_rows(
        _load_train_labels(spark, data_dir), sharding.example_order(shuffled=True)
    ).drop("group_size")


def shard_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign examples to eight shards, co-locating all examples with the same label."""
    return sharding.assign_shards(
        _load_train_labels(spark, data_dir), "label", N_SHARDS
    )


def shard_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number examples in ``row_id`` order and split them into eight contiguous shards of near-equal size."""
    return sharding.assign_shards(
        _load_train_labels(spark, data_dir), "contiguous", N_SHARDS
    ).drop("group_size")


def rebalance_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's label shard and its new shard after rebalancing across four workers."""
    label_shards = shard_by_label(spark, data_dir).select(
        "row_id", F.col("shard").alias("old_shard")
    )
    return sharding.rebalance(label_shards, n_workers=4)


def shard_by_custom_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard examples by a custom key: the count of pixel values >= 0.5, minus 24 (half of the 48 values)."""
    brightness = F.array_size(F.filter("features", lambda value: value >= 0.5)) - 24
    keyed = (
        TensorFolder(spark, data_dir)
        .examples(TRAIN)
        .select("row_id", brightness.alias("shard_key"))
    )
    return sharding.shard_by(keyed, "shard_key", N_SHARDS)


def shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label shard's label distribution and whether its row count exceeds the batch size of 128."""
    return sharding.profile_shards(shard_by_label(spark, data_dir), batch_size=128)


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's position and role in its label shard, holding out the last 10% for validation."""
    flagged = sharding.with_validation_flag(
        shard_by_label(spark, data_dir).drop("label"), VALIDATION_SPLIT
    )
    return flagged.select(
        "row_id", "shard", "position", sharding.split_role().alias("role")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each label shard with enough examples for training into consecutive batches of 32."""
    return sharding.split_into_batches(shard_by_label(spark, data_dir), batch_size=32)


def compare_shard_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shard size skew and label skew across three layouts with 2, 4, 8 and 16 shards."""
    return sharding.compute_layout_skew(
        _load_train_labels(spark, data_dir),
        ("label", "contiguous", "shuffled"),
        (2, 4, 8, 16),
    )


def _load_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TensorFolder(spark, data_dir).labels(TRAIN)
