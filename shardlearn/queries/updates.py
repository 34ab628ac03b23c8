"""Queries on run requests and the updates returned by their workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.operators import merging, run_settings
from shardlearn.plans.replay import replay_runs
from shardlearn.runtime import new_temp_path
from shardlearn.sources.tables import read_table


def read_saved_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distributed settings from each run's saved JSON, applying defaults and listing extra keys."""
    return run_settings.parse_saved_configs(read_table(spark, data_dir, "run_settings"))


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request's effective training settings, validation errors and merge rule."""
    runs, models = (
        read_table(spark, data_dir, name) for name in ("run_settings", "model_weights")
    )
    return run_settings.validate_run_requests(runs, models)


def shard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's merge weight per round from its shares of training accuracy and row count."""
    return _load_weighted_updates(spark, data_dir).select(
        *merging.SHARD, "update_id", "weight"
    )


def merge_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each round's updates using an unweighted mean."""
    return merging.mean_deltas(_load_current_updates(spark, data_dir))


def merge_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each round's updates using the shards' merge weights."""
    return merging.weighted_deltas(_load_weighted_updates(spark, data_dir))


def merge_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all of each run's updates without scaling, as asynchronous training applies them."""
    return merging.summed_deltas(read_table(spark, data_dir, "shard_updates"))


def scale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's contribution to each tensor after scaling its update by its merge weight."""
    return merging.compute_contributions(_load_weighted_updates(spark, data_dir))


def update_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each shard's update deviates from the mean update of its round."""
    return merging.compute_drift(_load_current_updates(spark, data_dir))


def subtract_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the weights of model ``saved`` from those of model ``start``."""
    weights = read_table(spark, data_dir, "model_weights")
    return merging.subtract_model_weights(
        *(weights.filter(F.col("model") == name) for name in ("start", "saved"))
    )


def replay_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and save each run's master model from its initial model and logged rounds."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("shard_updates", "run_settings", "model_weights")
    )
    return replay_runs(*tables, new_temp_path(spark, "replay"))


def _load_current_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.get_latest_updates(read_table(spark, data_dir, "shard_updates"))


def _load_weighted_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.with_merge_weights(
        _load_current_updates(spark, data_dir),
        read_table(spark, data_dir, "run_settings"),
    )
