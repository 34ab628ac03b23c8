"""Assign each example a shard and a position within it, and persist the examples for repeated reads by a trainer."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.hashing import seeded_digest
from shardlearn.models.learner import Model
from shardlearn.operators import sharding
from shardlearn.operators.skew import number_rows
from shardlearn.runtime import materialize
from shardlearn.training.settings import HOGWILD, TrainingSettings

log = logging.getLogger(__name__)


class ShardedExamples:
    """Rows of ``row_id``, ``label`` and ``features``, assigned to shards according to the settings.

    Attributes:
        pack: Serializes ``features`` to the bytes that tasks read. Applied after the joins, as it may widen the rows.
        frozen: The frozen layers that ``pack`` applies, if any.
        rows: The packed examples with their ``shard``.
        sizes: The number of examples in each non-empty shard.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        settings: TrainingSettings,
        n_features: int,
        pack: Callable[[DataFrame], DataFrame],
        frozen: Model | None = None,
    ) -> None:
        self.pack = pack
        self.frozen = frozen
        self.settings = settings
        self.n_features = n_features
        self._lock = threading.Lock()
        self._examples = examples_df.select("row_id", "label", "features")
        is_ranked = (
            settings.layout in sharding.RANKED_LAYOUTS and not settings.num_workers
        )
        sharded_df = self._deal(
            examples_df.select("row_id") if is_ranked else examples_df
        )
        self._runs = sharded_df if is_ranked else None
        self._keys = sharded_df.select("row_id", "shard")
        self._dealt = (
            self._examples.join(self._keys, "row_id") if is_ranked else sharded_df
        )
        self.sizes = dict(self._keys.groupBy("shard").count().collect())
        if None in self.sizes:
            raise ValueError(
                f"{self.sizes[None]} examples have no shard, because their key is null"
            )
        if skipped := sorted(
            shard
            for shard, size in self.sizes.items()
            if not _is_trainable_shard(size, settings)
        ):
            log.warning("Shards %s are too small to train and sit out", skipped)
        if settings.mode == HOGWILD:
            # Each shard builds its own layout and would otherwise recompute the joins over the full dataset.
            self._ranked = materialize(self._ranked)
            self._dealt = self._ranked.drop("position", "held_out")
        self.rows = pack(self._dealt)

    def dealt(self) -> DataFrame:
        """Return the unpacked rows with their ``shard``. Range-based shards are assigned directly by sort key."""
        if self._runs is None or self.settings.mode == HOGWILD or not self.sizes:
            return self._dealt
        (key,) = sharding.example_order(
            self.settings.layout == "shuffled", self.settings.seed
        )
        shards = sorted(self.sizes)
        starts = np.cumsum([0, *(self.sizes[shard] for shard in shards[:-1])]).tolist()
        lower_bounds = dict(
            self._runs.filter(F.col("position").isin(starts))
            .select("shard", key)
            .collect()
        )
        range_id = sharding.range_partition_id(
            key, [lower_bounds[shard] for shard in shards]
        )
        return self._examples.filter(F.col("row_id").isNotNull()).withColumn(
            "shard", F.get(F.lit(shards), range_id)
        )

    def places(self) -> DataFrame:
        """Return the same rows as ``ranked``, without labels and features."""
        with self._lock:
            return self._places

    def ranked(self) -> DataFrame:
        """Return the unpacked rows with their initial ``position`` and ``held_out`` flag.

        Only keys go through the distributed sort; the features are joined back afterwards.
        """
        with self._lock:
            return self._ranked

    def ranked_by_epoch(self) -> DataFrame:
        """Like ``ranked``, but with a ``positions`` array of one position per epoch, computed in a single sort."""
        with self._lock:
            keys_df = self._places.drop("position")
        exploded_df = keys_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), F.lit(self.settings.epochs)))
        )
        sort_keys = [
            "held_out",
            seeded_digest(F.col("epoch"), "row_id", self.settings.seed),
        ]
        positions = F.sort_array(F.collect_list(F.struct("epoch", "position")))[
            "position"
        ]
        grouped_ranks = number_rows(
            exploded_df, sort_keys, within=["shard", "epoch"]
        ).groupBy(*keys_df.columns)
        return self._examples.join(
            grouped_ranks.agg(positions.alias("positions")), "row_id"
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        return self._examples.join(self._places, "row_id")

    @cached_property
    def _places(self) -> DataFrame:
        settings = self.settings
        if self._runs is None or settings.shuffle != (settings.layout == "shuffled"):
            sort_keys = sharding.example_order(settings.shuffle, settings.seed)
            return sharding.with_validation_flag(
                self._keys, settings.held_out_share, sort_keys
            )
        # Shard assignment used the same ordering, so reuse its positions to avoid a second sort.
        sizes = np.array(
            [self.sizes.get(shard, 0) for shard in range(settings.n_shards)], np.int64
        )
        start, size = (
            F.get(F.lit(values), "shard") for values in (sizes.cumsum() - sizes, sizes)
        )
        positions_df = self._runs.withColumns(
            {"position": F.col("position") - start, "group_size": size}
        )
        return positions_df.select(
            "row_id",
            "shard",
            "position",
            sharding.is_validation_row(settings.held_out_share).alias("held_out"),
        )

    def _deal(self, rows: DataFrame) -> DataFrame:
        settings = self.settings
        if settings.num_workers:
            return sharding.rebalance(rows, settings.num_workers, settings.seed)
        return sharding.assign_shards(
            rows, settings.layout, settings.n_shards, settings.seed
        )


class Placement:
    """The physical layout in which tasks read sharded examples. Each trainer type has its own subclass.

    Use it as a context manager to release caches and staged files on exit.

    Attributes:
        sizes: The number of examples in each shard.
        shards: The trainable shards. A shard's index in this list is its ``slot``.
        largest: The size of the largest trainable shard.
        training_sizes: The number of training examples per slot.
        tail_sizes: The number of validation examples per slot, taken from the end of the shard.
    """

    def __init__(
        self, examples: ShardedExamples, shard_ids: Sequence[int] | None = None
    ) -> None:
        self.spark = examples.rows.sparkSession
        self.sizes = {
            shard: examples.sizes[shard]
            for shard in sorted(shard_ids or examples.sizes)
        }
        self.shards = [
            shard
            for shard, size in self.sizes.items()
            if _is_trainable_shard(size, examples.settings)
        ]
        self.largest = max((self.sizes[shard] for shard in self.shards), default=0)
        sizes = [self.sizes[shard] for shard in self.shards]
        validation_split = examples.settings.held_out_share
        self.training_sizes = np.array(
            [sharding.training_size(size, validation_split) for size in sizes], np.int64
        )
        self.tail_sizes = np.array(sizes, np.int64) - self.training_sizes
        self._examples = examples
        self._settings = examples.settings
        self._lock = threading.Lock()
        self._resources = ExitStack()
        self._kept = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._resources.close()

    def only(self, shards: Sequence[int]) -> Self:
        """Return a placement for a subset of the shards, with its own caches."""
        return type(self)(self._examples, shards)

    def slotted(self, rows: DataFrame) -> DataFrame:
        """Filter to trainable shards and replace the ``shard`` column with ``slot``."""
        slots = np.full(max(self.shards) + 1, -1, np.int32)
        slots[self.shards] = range(len(self.shards))
        return (
            rows.withColumn("slot", F.get(F.lit(slots), "shard"))
            .filter(F.col("slot") >= 0)
            .drop("shard")
        )

    def unslotted(self, rows: DataFrame) -> DataFrame:
        """Map the ``slot`` column back to ``shard``."""
        return rows.withColumn(
            "shard", F.get(F.lit(np.array(self.shards, np.int32)), "slot")
        ).drop("slot")

    def by_slot(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per slot. Hash partitioning would cause collisions and empty partitions."""
        return rows.repartitionById(len(self.shards), "slot")

    def _keep[T](
        self,
        build_layout: Callable[[], AbstractContextManager[T]],
        cache_key: str = "rows",
    ) -> T:
        """Build a layout on first use and cache it for all epochs and all runs that share this placement."""
        with self._lock:
            if cache_key not in self._kept:
                self._kept[cache_key] = self._resources.enter_context(build_layout())
            return self._kept[cache_key]


def _is_trainable_shard(size: int, settings: TrainingSettings) -> bool:
    too_small = settings.skip_small_shards and size <= (settings.batch_size or 0)
    return not too_small and sharding.training_size(size, settings.held_out_share) > 0
