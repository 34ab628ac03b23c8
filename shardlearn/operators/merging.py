"""Weight, merge and compare logged shard updates for any number of runs at once.

An update's ``deltas`` are its old weights minus its new weights, one array per tensor. Sums use native Spark
aggregation in double precision, so no single task has to hold a large model or all updates of a large run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.tensors import squared_norm, total
from shardlearn.operators.run_settings import has_valid_weightages
from shardlearn.operators.skew import skew_aware_join
from shardlearn.runtime import materialize

ROUND = ["run_id", "round_no"]
SHARD = [*ROUND, "shard"]

# Tensors are shuffled in blocks of BLOCK_VALUES values, co-located in buckets of up to 2**_BUNDLE_BITS updates.
BLOCK_VALUES = 16_384
_BUNDLE_BITS = 8


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per shard and round, unless its accuracy is null (shard too small to train)."""
    latest_cols = [
        F.max_by(name, "update_id").alias(name) for name in ("acc", "n", "deltas")
    ]
    return (
        updates.groupBy(*SHARD)
        .agg(F.max("update_id").alias("update_id"), *latest_cols)
        .filter(F.col("acc").isNotNull())
    )


def with_merge_weights(latest_updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each update's merge ``weight``, normalized to sum to 1 per round.

    A run's ``weightages`` [a, b] weight a shard's share of the round's summed accuracy and its share of the rows.
    Shards get equal shares if the weightages are missing or invalid, or if the relevant total is zero.
    """
    coefficients = runs.filter(has_valid_weightages()).select(
        "run_id",
        F.get("weightages", 0).alias("by_accuracy"),
        F.get("weightages", 1).alias("by_size"),
    )
    round_totals = latest_updates.groupBy(*ROUND).agg(
        (1 / F.count("*")).alias("equal_share"),
        F.sum("acc").alias("total_acc"),
        F.sum("n").alias("total_n"),
    )

    def share_of_total(name: str) -> Column:
        return F.coalesce(F.try_divide(name, f"total_{name}"), "equal_share")

    by_accuracy = F.col("by_accuracy")
    by_size = F.col("by_size")
    weighted_share = (
        by_accuracy * share_of_total("acc") + by_size * share_of_total("n")
    ) / (by_accuracy + by_size)
    joined = skew_aware_join(
        latest_updates,
        round_totals.join(coefficients, "run_id", "left"),
        ROUND,
        salt_by="shard",
    )
    return joined.select(
        *latest_updates.columns,
        F.coalesce(weighted_share, "equal_share").alias("weight"),
    )


def mean_deltas(latest_updates: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each round's updates, as a ``delta`` per ``tensor`` and ``position``."""
    return _aggregate_deltas(latest_updates, F.avg("value"))


def weighted_deltas(weighted: DataFrame) -> DataFrame:
    """Sum each round's updates scaled by ``weight``, returning a ``delta`` per ``tensor`` and ``position``."""
    return _aggregate_deltas(weighted, F.sum(F.col("weight") * F.col("value")))


def _aggregate_deltas(updates: DataFrame, agg_expr: Column) -> DataFrame:
    grouped = _explode_update_values(updates, ROUND, "shard").groupBy(
        *ROUND, "tensor", "position"
    )
    return grouped.agg(
        F.count("*").cast("int").alias("n_shards"), agg_expr.alias("delta")
    )


def summed_deltas(updates: DataFrame) -> DataFrame:
    """Sum each run's deduplicated updates, including superseded ones, as asynchronous training does."""
    deduplicated = updates.select("update_id", "run_id", "deltas").dropDuplicates(
        ["update_id"]
    )
    grouped = _explode_update_values(deduplicated, ["run_id"], "update_id").groupBy(
        "run_id", "tensor", "position"
    )
    return grouped.agg(F.count("*").alias("n_updates"), F.sum("value").alias("delta"))


def compute_contributions(weighted: DataFrame) -> DataFrame:
    """Compute the length, sum and L2 norm of each tensor in each update, after scaling by ``weight``."""
    tensors = weighted.select(
        *SHARD, "weight", F.posexplode("deltas").alias("tensor", "values")
    )
    return tensors.select(
        *SHARD,
        "tensor",
        F.array_size("values").alias("n_values"),
        (F.col("weight") * total("values")).alias("scaled_sum"),
        (F.col("weight") * F.sqrt(squared_norm("values"))).alias("scaled_l2"),
    )


def compute_drift(latest_updates: DataFrame) -> DataFrame:
    """Compute each update's L2 norm, and its ``distance`` and ``cosine`` similarity to the mean of its round."""
    latest_updates = materialize(latest_updates.select(*SHARD, "deltas"))
    # Replicate the mean for each bucket of shards, so a round with many shards does not become a hot join key.
    bucketed = _assign_update_buckets(latest_updates, "shard")
    buckets = bucketed.select(*ROUND, "bundle").distinct()
    means = (
        pack_deltas(mean_deltas(latest_updates))
        .withColumnRenamed("values", "means")
        .join(buckets, ROUND)
    )
    joined = blocks(bucketed).join(means, [*ROUND, "bundle", "tensor", "start"])
    shard_stats = joined.groupBy(*SHARD).agg(
        F.sqrt(F.sum(squared_norm("values"))).alias("delta_l2"),
        F.sqrt(F.sum(squared_norm("means"))).alias("mean_l2"),
        F.sqrt(
            F.sum(
                squared_norm(
                    F.zip_with("values", "means", lambda value, mean: value - mean)
                )
            )
        ).alias("distance"),
        F.sum(
            total(F.zip_with("values", "means", lambda value, mean: value * mean))
        ).alias("product"),
    )
    cosine = F.try_divide("product", F.col("delta_l2") * F.col("mean_l2"))
    return shard_stats.select(*SHARD, "delta_l2", "distance", cosine.alias("cosine"))


def blocks(updates: DataFrame) -> DataFrame:
    """Explode ``deltas`` into rows of ``tensor``, ``start`` offset and at most ``BLOCK_VALUES`` ``values``."""
    tensors = updates.select(
        "*", F.posexplode("deltas").alias("tensor", "values")
    ).drop("deltas")
    last_index = F.greatest(F.array_size("values") - 1, F.lit(0))
    block_starts = tensors.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_index, F.lit(BLOCK_VALUES)))
    )
    return block_starts.withColumn(
        "values", F.slice("values", F.col("start") + 1, BLOCK_VALUES)
    )


def pack_deltas(merged_deltas: DataFrame) -> DataFrame:
    """Pack merged deltas into the format returned by ``blocks``."""
    start = (F.col("position") - F.col("position") % BLOCK_VALUES).alias("start")
    values = F.sort_array(F.collect_list(F.struct("position", "delta")))["delta"]
    return merged_deltas.groupBy(*ROUND, "n_shards", "tensor", start).agg(
        values.alias("values")
    )


def replay_model_updates(
    weighted: DataFrame, runs: DataFrame, model_weights: DataFrame
) -> DataFrame:
    """Subtract all rounds' merged deltas from each run's initial model, giving a ``value`` per tensor and position."""
    changes = _explode_update_values(weighted, ["run_id"], "update_id").groupBy(
        "run_id", "tensor", "position"
    )
    changes = changes.agg(F.sum(F.col("weight") * F.col("value")).alias("change"))
    round_counts = weighted.groupBy("run_id").agg(
        F.count_distinct("round_no").cast("int").alias("n_rounds")
    )
    joined = skew_aware_join(
        changes,
        round_counts.join(runs.select("run_id", "model"), "run_id"),
        ["run_id"],
        salt_by="position",
    )
    initial_weights = model_weights.select(
        "model", "tensor", F.posexplode("weights").alias("position", "initial")
    )
    return joined.join(initial_weights, ["model", "tensor", "position"]).select(
        "run_id",
        "tensor",
        "position",
        "n_rounds",
        (F.col("initial") - F.col("change")).alias("value"),
    )


def runs_without_model(
    updates: DataFrame, runs: DataFrame, model_weights: DataFrame
) -> DataFrame:
    """Return runs that logged updates but whose initial ``model`` is null or unknown."""
    logged_runs = (
        updates.select("run_id")
        .distinct()
        .join(runs.select("run_id", "model"), "run_id", "left")
    )
    known_models = model_weights.select("model").distinct()
    return skew_aware_join(
        logged_runs, known_models, ["model"], salt_by="run_id", how="left_anti"
    ).select("run_id", "model")


def subtract_model_weights(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute ``before`` minus ``after`` element-wise, for two models with one row per tensor.

    Raises ``ValueError`` if their tensors differ in number or shape.
    """
    after_renamed = after.select(
        "tensor",
        F.col("shape").alias("later_shape"),
        F.col("weights").alias("later_weights"),
    )
    joined = before.join(after_renamed, "tensor", "full")
    shapes_match = (F.col("shape") == F.col("later_shape")) & (
        F.array_size("weights") == F.array_size("later_weights")
    )
    mismatch = (
        joined.filter(~F.coalesce(shapes_match, F.lit(False)))
        .select("tensor", "shape", "later_shape")
        .first()
    )
    if mismatch is not None:
        raise ValueError(
            "Tensor {} has the shape {} in one model and {} in the other".format(
                *mismatch
            )
        )
    deltas = F.zip_with(
        "weights", "later_weights", lambda old, new: old.cast("double") - new
    )
    exploded = joined.select(
        "tensor", "name", F.posexplode(deltas).alias("position", "delta")
    )
    return exploded.select("tensor", "position", "name", "delta")


def _assign_update_buckets(updates: DataFrame, id_col: str) -> DataFrame:
    """Assign updates to bounded-size buckets (``bundle``) by ``id_col``, an integer unique within each aggregation."""
    return updates.withColumn("bundle", F.shiftright(id_col, _BUNDLE_BITS))


def _explode_update_values(
    updates: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Explode updates to one row per ``value``, partitioned for aggregation by ``keys``, tensor and position.

    Blocks in the same group are co-located while they are still compact arrays. Partial aggregation then
    reduces the exploded rows locally, so they are never shuffled individually.
    """
    partitioned = blocks(_assign_update_buckets(updates, id_col)).repartition(
        *keys, "bundle", "tensor", "start"
    )
    exploded = partitioned.select(
        "*", F.posexplode("values").alias("offset", "value")
    ).drop("values")
    return exploded.withColumns(
        {
            "position": F.col("start") + F.col("offset"),
            "value": F.col("value").cast("double"),
        }
    )
