"""Rebuild each run's master model by replaying its logged worker updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlearn.operators import merging
from shardlearn.sources.files import subpath
from shardlearn.sources.versioned import VersionedTable, publish

_MASTER_MODELS_SCHEMA = (
    "run_id bigint, tensor int, position int, n_rounds int, value double"
)


def master_models_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned table of each run's current weights."""
    return VersionedTable(
        spark,
        subpath(output, "master_models"),
        _MASTER_MODELS_SCHEMA,
        ["run_id", "tensor", "position"],
    )


def replay_runs(
    updates: DataFrame, runs: DataFrame, model_weights: DataFrame, output: str
) -> DataFrame:
    """Upsert the master model of every run in ``updates`` and return the full table.

    Models are always rebuilt from their initial weights, so ``updates`` must contain each run's complete log, and
    replays are idempotent. Runs whose initial model is unknown are listed in ``runs_without_model``.
    """
    weighted_updates = merging.with_merge_weights(
        merging.get_latest_updates(updates), runs
    )
    table = master_models_table(updates.sparkSession, output)
    table.append(merging.replay_model_updates(weighted_updates, runs, model_weights))
    publish(
        merging.runs_without_model(updates, runs, model_weights),
        subpath(output, "runs_without_model"),
    )
    return table.read()
