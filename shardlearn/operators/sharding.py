"""Assign examples to shards, and split shards into validation sets and batches.

A shard is a column value, not a Spark partition, so results do not depend on file layout, core count or adaptive
query execution. Ordering is always based on ``row_id`` or a seeded hash of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.hashing import DEFAULT_SEED, seeded_digest, seeded_hash
from shardlearn.operators.skew import number_rows
from shardlearn.runtime import materialize

LAYOUTS = ("label", "contiguous", "shuffled", "unequal", "given")
RANKED_LAYOUTS = ("contiguous", "shuffled", "unequal")


def example_order(shuffled: bool, seed: int = DEFAULT_SEED) -> list[Column]:
    """Return sort keys for the stored order of examples, or for a deterministic shuffle."""
    return [seeded_digest("shuffle", "row_id", seed)] if shuffled else [F.col("row_id")]


def shard_by(examples: DataFrame, key: Column | str, n_shards: int) -> DataFrame:
    """Set ``shard`` to any integer expression modulo ``n_shards``; the key may be negative or come from a UDF."""
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    return examples.withColumn("shard", F.pmod(key, F.lit(n_shards)).cast("int"))


def rebalance(
    examples: DataFrame, n_workers: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Redistribute examples across ``n_workers`` shards by seeded hash, replacing the existing layout."""
    return shard_by(examples, seeded_hash("rebalance", "row_id", seed), n_workers)


def assign_shards(
    examples: DataFrame, layout: str, n_shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``shard`` column using one of these layouts:

    * ``label``: all examples with the same label go to the same shard;
    * ``contiguous``: contiguous ranges of roughly equal size;
    * ``shuffled``: the same after shuffling, so that all shards have a similar label distribution;
    * ``unequal``: contiguous ranges of decreasing size;
    * ``given``: use the existing ``shard`` column, e.g. from ``shard_by``.

    The range-based layouts also add each example's global ``position`` and the total count as ``group_size``.
    """
    return shard_by(
        _rank_for_layout(examples, layout, seed),
        _layout_key(layout, n_shards),
        n_shards,
    )


def _rank_for_layout(examples: DataFrame, layout: str, seed: int) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    return (
        number_rows(examples, example_order(layout == "shuffled", seed))
        if layout in RANKED_LAYOUTS
        else examples
    )


def _layout_key(layout: str, n_shards: int) -> Column:
    if layout == "unequal":
        # Use decimals because the squared terms overflow 64 bits at about a billion examples.
        position = "CAST(position AS DECIMAL(19))"
        size = "CAST(group_size AS DECIMAL(19))"
        return F.expr(f"({position} * position * {n_shards}) DIV ({size} * group_size)")
    if layout in RANKED_LAYOUTS:
        return F.expr(f"(position * {n_shards}) DIV group_size")
    return F.col("label" if layout == "label" else "shard")


def training_size(shard_size: int, validation_split: float) -> int:
    """Return the number of training examples in a shard after the validation split."""
    return int(shard_size * _training_fraction(validation_split))


def _training_fraction(validation_split: float) -> Fraction:
    return 1 - Fraction(validation_split).limit_denominator(1_000_000)


def is_validation_row(validation_split: float) -> Column:
    """Return whether ``position`` is in the validation set at the end of a shard of ``group_size`` examples."""
    train_fraction = _training_fraction(validation_split)
    return F.expr(
        f"position >= (group_size * {train_fraction.numerator}) DIV {train_fraction.denominator}"
    )


def with_validation_flag(
    sharded_df: DataFrame,
    validation_split: float,
    order: Sequence[Column | str] = ("row_id",),
) -> DataFrame:
    """Add each example's ``position`` within its shard and a ``held_out`` flag for validation rows."""
    numbered_df = number_rows(
        sharded_df.drop("position", "group_size"), order, within=["shard"]
    )
    return numbered_df.withColumn("held_out", is_validation_row(validation_split)).drop(
        "group_size"
    )


def split_role() -> Column:
    """Return ``validation`` for held-out examples and ``train`` otherwise."""
    return F.when(F.col("held_out"), "validation").otherwise("train")


def batch_number(batch_size: int) -> Column:
    """Return the zero-based batch index for an example's ``position`` within its shard."""
    return F.expr(f"position DIV {int(batch_size)}")


def range_partition_id(
    key: Column,
    lower_bounds: Sequence,
    start: Column | int = 0,
    end: Column | None = None,
) -> Column:
    """Return the index of the range containing ``key``, using binary search over the ranges' lower bounds.

    Only ``lower_bounds[start:end]`` is searched, so only that slice needs to be sorted in ascending order.
    """
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])
    bounds, end = F.lit(list(lower_bounds)), len(lower_bounds) if end is None else end

    def binary_search(target: Column) -> Column:
        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                (idx + step < end) & (F.get(bounds, idx + step) <= target), idx + step
            ).otherwise(idx)

        return F.aggregate(steps, F.lit(start).cast("int"), advance)

    # Wrap the key in an array so it is evaluated once rather than at every search step.
    return F.get(F.transform(F.array(key), binary_search), 0)


def split_into_batches(sharded_df: DataFrame, batch_size: int) -> DataFrame:
    """Summarize the consecutive batches of each shard larger than one batch; the last batch may be partial."""
    numbered_df = number_rows(
        sharded_df.select("row_id", "shard"), ["row_id"], within=["shard"]
    )
    return (
        numbered_df.filter(F.col("group_size") > batch_size)
        .groupBy("shard", batch_number(batch_size).alias("batch"))
        .agg(
            F.count("*").cast("int").alias("n"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def profile_shards(sharded_df: DataFrame, batch_size: int) -> DataFrame:
    """Return each label's count and share per shard, and whether the shard is large enough to train on."""
    counts = sharded_df.groupBy("shard", "label").agg(F.count("*").alias("n"))
    counts = counts.withColumn("shard_n", F.sum("n").over(Window.partitionBy("shard")))
    return counts.withColumns(
        {
            "share": F.col("n") / F.col("shard_n"),
            "trainable": F.col("shard_n") > batch_size,
        }
    )


def compute_layout_skew(
    examples: DataFrame,
    layouts: Sequence[str],
    shard_counts: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each shard's size, distinct label count and ``label_distance`` for every layout and shard count.

    ``label_distance`` is the total variation distance between the shard's label distribution and the overall one.
    Both sum to 1, so it equals the sum of the shard's excess shares, and labels absent from the shard need no rows.
    """
    examples = materialize(examples)

    def count_labels(layout: str) -> DataFrame:
        assignments = [
            F.struct(
                F.lit(count).alias("n_shards"),
                (_layout_key(layout, count) % count).cast("int").alias("shard"),
            )
            for count in shard_counts
        ]
        assigned_df = _rank_for_layout(examples, layout, seed).select(
            "label", F.inline(F.array(*assignments))
        )
        return assigned_df.groupBy(
            F.lit(layout).alias("layout"), "n_shards", "shard", "label"
        ).count()

    shard_keys = ["layout", "n_shards", "shard"]
    overall_shares = examples.groupBy("label").agg(
        (F.count("*") / max(1, examples.count())).alias("overall_share")
    )
    counts = reduce(DataFrame.union, map(count_labels, layouts)).join(
        overall_shares, "label"
    )
    excess = F.col("count") / F.sum("count").over(
        Window.partitionBy(*shard_keys)
    ) - F.col("overall_share")
    return (
        counts.withColumn("excess", F.greatest(excess, F.lit(0.0)))
        .groupBy(*shard_keys)
        .agg(
            F.sum("count").alias("n"),
            F.count("*").cast("int").alias("n_labels"),
            F.sum("excess").alias("label_distance"),
        )
    )
