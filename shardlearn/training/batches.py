"""Data placement for large batches: each batch is distributed across all tasks and can be read independently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.hashing import seeded_digest
from shardlearn.runtime import (
    cached,
    materialize,
    parallelism,
    ensure_min_partitions,
    staged,
)
from shardlearn.training.placement import Placement

# Sentinel batch number for the held-out validation examples.
TAIL = -1

# Up to this many steps per epoch, a full scan per step is cheaper than rewriting the examples in a new order.
FEW_BATCHES = 8

BatchLoader = Callable[[int], DataFrame]
# Maps (epoch, slot, batch) to the first digest in that batch.
_Bounds = dict[tuple[int, int, int], str]

_COLUMNS = ["slot", "row_id", "label", "features"]
_AFTER_ALL_DIGESTS = "g"


class BatchPlacement(Placement):
    """Placement in which batch ``n`` combines the ``n``-th batch (zero-based) of every shard that has one."""

    @property
    def n_batches(self) -> int:
        """Number of steps per epoch for the largest shard."""
        return math.ceil(self.training_sizes.max(initial=0) / self._batch_size)

    def pieces(self, batch: int) -> np.ndarray:
        """Return each slot's number of splits for a batch, so that all cores are used and each split fits a task."""
        sizes = (
            self.tail_sizes
            if batch == TAIL
            else self.training_sizes - batch * self._batch_size
        )
        sizes = sizes.clip(1, None if batch == TAIL else self._batch_size)
        max_rows_per_task = self._settings.values_per_task / self._examples.n_features
        rows_per_task = min(sizes.sum() / parallelism(self.spark), max_rows_per_task)
        return np.ceil(sizes / max(1, rows_per_task)).astype(np.int64)

    @contextmanager
    def batches(self, epoch: int) -> Iterator[BatchLoader]:
        """Yield a loader of ``slot``, ``row_id``, ``label`` and ``features`` for a given batch number or ``TAIL``."""
        settings = self._settings
        n_tasks = parallelism(self.spark)
        order = epoch - 1 if settings.reshuffle else 0
        if self.n_batches == 1 and not settings.held_out_share:
            # A sum over a whole shard is order-independent, so no shuffle is needed.
            full_batch_df = self._keep(
                lambda: cached(self.slotted(self._examples.rows).select(*_COLUMNS))
            )
            yield lambda _: full_batch_df
        elif settings.reshuffle and self.n_batches <= FEW_BATCHES:
            yield partial(self._between_bounds, *self._keep(self._with_bounds), epoch)
        elif (
            sum(self.sizes.values()) * self._examples.n_features
            <= n_tasks * settings.values_per_task
        ):
            # Sorting within partitions lets cache scans skip other batches using block statistics.
            df = self._keep(
                lambda: cached(
                    self._numbered()
                    .repartition(n_tasks, "row_id")
                    .sortWithinPartitions("b0")
                )
            )
            yield lambda batch: df.filter(f"b{order} = {batch}").select(*_COLUMNS)
        elif settings.reshuffle:
            with self._staged(
                self._keep(lambda: nullcontext(materialize(self._numbered()))), order
            ) as load_batch:
                yield load_batch
        else:
            yield self._keep(lambda: self._staged(self._numbered(), order))

    @property
    def _batch_size(self) -> int:
        return self._settings.batch_size or max(1, self.largest)

    @contextmanager
    def _with_bounds(self) -> Iterator[tuple[DataFrame, _Bounds]]:
        if self._settings.held_out_share:
            df = self._examples.ranked()
        else:
            df = self._examples.dealt().withColumn("held_out", F.lit(False))
        partitioned_df = (
            self.slotted(df)
            .select(*_COLUMNS, "held_out")
            .repartition(parallelism(self.spark), "row_id")
        )
        with cached(self._examples.pack(partitioned_df)) as cached_df:
            yield cached_df, self._bounds(
                cached_df.filter("NOT held_out").select("slot", "row_id")
            )

    def _bounds(self, keys: DataFrame) -> _Bounds:
        """Compute exact batch bounds without a full sort: count digests by prefix, rank only buckets with a bound."""
        settings, size = self._settings, self._batch_size
        prefix_length = max(1, math.ceil(math.log(self.largest, 16) / 2))
        epoch_digests = (
            keys.withColumn(
                "epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.epochs)))
            )
            .withColumn(
                "digest", seeded_digest(F.col("epoch"), "row_id", settings.seed)
            )
            .withColumn("prefix", F.substring("digest", 1, prefix_length))
        )
        bucket_key = ["epoch", "slot", "prefix"]
        bucket_offset = F.sum("count").over(
            Window.partitionBy("epoch", "slot").orderBy("prefix")
        ) - F.col("count")
        bucket_counts = (
            epoch_digests.groupBy(*bucket_key)
            .count()
            .withColumn("before", bucket_offset)
        )
        boundary_buckets = materialize(
            bucket_counts.filter(F.pmod(-F.col("before"), F.lit(size)) < F.col("count"))
        )
        position = (
            F.col("before")
            + F.row_number().over(Window.partitionBy(*bucket_key).orderBy("digest"))
            - 1
        )
        ranked = epoch_digests.join(
            F.broadcast(boundary_buckets), bucket_key
        ).withColumn("position", position)
        bounds = ranked.filter(f"position % {size} = 0").selectExpr(
            "epoch", "slot", f"position DIV {size}", "digest"
        )
        return {
            (epoch, slot, batch): digest
            for epoch, slot, batch, digest in bounds.collect()
        }

    def _between_bounds(
        self, rows: DataFrame, bounds: _Bounds, epoch: int, batch: int
    ) -> DataFrame:
        if batch == TAIL:
            return rows.filter("held_out").select(*_COLUMNS)
        digest = seeded_digest(epoch, "row_id", self._settings.seed)
        slots = range(len(self.shards))
        start, end = (
            F.get(
                F.lit(
                    [
                        bounds.get((epoch, slot, batch_no), _AFTER_ALL_DIGESTS)
                        for slot in slots
                    ]
                ),
                "slot",
            )
            for batch_no in (batch, batch + 1)
        )
        return rows.filter(
            ~F.col("held_out") & (digest >= start) & (digest < end)
        ).select(*_COLUMNS)

    def _numbered(self) -> DataFrame:
        """Return the examples with one batch number column per ordering: ``b0``, ``b1`` and so on."""
        if self._settings.reshuffle:
            df = self._examples.ranked_by_epoch()
            positions = [f"positions[{i}]" for i in range(self._settings.epochs)]
        else:
            df, positions = self._examples.ranked(), ["position"]
        batch_exprs = [
            f"IF(held_out, {TAIL}, {pos} DIV {self._batch_size}) AS b{i}"
            for i, pos in enumerate(positions)
        ]
        return self._examples.pack(self.slotted(df)).selectExpr(*_COLUMNS, *batch_exprs)

    @contextmanager
    def _staged(self, batched_df: DataFrame, order: int) -> Iterator[BatchLoader]:
        # Stage to files, because a cache that has spilled to disk would be fully scanned on every step.
        df = batched_df.select(*_COLUMNS, F.col(f"b{order}").alias("batch")).hint(
            "rebalance", F.col("batch")
        )
        with staged(df, "batch") as staged_df:
            yield lambda batch: ensure_min_partitions(
                staged_df.filter(f"batch = {batch}").select(*_COLUMNS)
            )
