"""Per-round communication with shards: broadcast model weights, compute merge weights and aggregate deltas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import to_matrix
from shardlearn.models.learner import Learner, check_weight_bytes
from shardlearn.runtime import materialize, parallelism, ship_package
from shardlearn.training.placement import Placement
from shardlearn.training.progress import OPTIMIZER_COLUMNS, SHARD_STATE_SCHEMA
from shardlearn.training.settings import TrainingSettings
from shardlearn.training.tallies import MetricAggregator, MetricSummary

# Up to this many values (64 MiB) are collected directly; larger results are first aggregated on the executors.
COLLECT_VALUES = 1 << 23
BLOCK_VALUES = 1 << 16

_REPORTED = ["slot", "steps", "trained", "validated", "delta_l2"]
DELTA_BLOCKS = StructType(
    [*(SHARD_STATE_SCHEMA[name] for name in _REPORTED), SHARD_STATE_SCHEMA["delta"]]
).add("start", "integer")


@dataclass(frozen=True)
class ShardRoundMetrics:
    """Metrics for one shard in one round.

    ``trained`` covers the last epoch, with each batch scored before its step. ``validated`` covers the held-out
    examples after training. ``steps`` is the cumulative number of optimizer steps.
    """

    shard: int
    n: int
    steps: int
    trained: MetricSummary
    validated: MetricSummary
    delta_l2: float
    weight: float

    def as_row(self) -> dict:
        """Return the main metrics as a flat dict."""
        train_metrics = {
            "n_trained": self.trained.n,
            "acc": self.trained.accuracy,
            "loss": self.trained.loss,
        }
        val_metrics = {
            "val_accuracy": self.validated.accuracy,
            "val_loss": self.validated.loss,
        }
        merge_metrics = {"delta_l2": self.delta_l2, "weight": self.weight}
        return {
            "shard": self.shard,
            "n": self.n,
            **train_metrics,
            **val_metrics,
            **merge_metrics,
        }


class WeightsHandle(Protocol):
    """A handle that tasks use to fetch model weights, such as a broadcast variable."""

    @property
    def value(self) -> np.ndarray: ...


class Trainer(ABC):
    """Trains all shards of a placement, one round at a time.

    Attributes:
        optimizers: Per-shard optimizer state (``slot`` and ``OPTIMIZER_COLUMNS``) carried over to the next round.
    """

    def __init__(
        self,
        learner: Learner,
        placement: Placement,
        settings: TrainingSettings,
        optimizers: DataFrame | None = None,
    ) -> None:
        self.optimizers = optimizers
        self._tallier = MetricAggregator(learner, settings.metrics)
        self._placement = placement
        self._settings = settings

    @property
    def n_rounds(self) -> int:
        """Total number of rounds in the run."""
        return self._settings.n_rounds

    @abstractmethod
    def run_round(
        self, weights: np.ndarray, round_no: int
    ) -> tuple[np.ndarray, list[ShardRoundMetrics]]:
        """Run a round and return the merged delta to subtract from the global weights and metrics per trained shard."""

    def _collects_deltas(self, n_weights: int) -> bool:
        return len(self._placement.shards) * n_weights <= COLLECT_VALUES

    def _merge(
        self, state_df: DataFrame, n_weights: int
    ) -> tuple[np.ndarray, list[ShardRoundMetrics]]:
        """Merge a round's deltas from the shard state table, or its ``DELTA_BLOCKS`` if no state carries over."""
        if not self._settings.averages:
            self.optimizers = state_df.select("slot", *OPTIMIZER_COLUMNS)
        state_df = state_df.filter(F.get("trained", 0) > 0)
        if self._collects_deltas(n_weights):
            table = state_df.select(*_REPORTED, "delta").toArrow().sort_by("slot")
            reports = self._reports(table)
            return (
                sum(
                    report.weight * delta
                    for report, delta in zip(reports, to_matrix(table["delta"]))
                ),
                reports,
            )
        if "start" not in state_df.columns:
            split = make_block_splitter()
            deltas = state_df.select(*_REPORTED, "delta")
            state_df = deltas.mapInArrow(
                lambda batches: (block for b in batches for block in split(b)),
                DELTA_BLOCKS,
            )
        return self._merge_blocks(materialize(state_df), n_weights)

    def _merge_blocks(
        self, blocks: DataFrame, n_weights: int
    ) -> tuple[np.ndarray, list[ShardRoundMetrics]]:
        table = blocks.filter("start = 0").select(*_REPORTED).toArrow().sort_by("slot")
        reports = self._reports(table)
        merge_weights = np.zeros(len(self._placement.shards))
        merge_weights[table["slot"]] = [report.weight for report in reports]
        weighted_sum = Summarizer.sum(
            array_to_vector("delta"), F.get(F.lit(merge_weights), "slot")
        )
        # Each partition holds one shard, so map-side aggregation would only buffer its entire delta in memory.
        by_start = blocks.repartition(
            parallelism(self._placement.spark), "start"
        ).groupBy("start")
        return (
            assemble_vector(
                by_start.agg(vector_to_array(weighted_sum).alias("vector")).toArrow(),
                n_weights,
            ),
            reports,
        )

    def _reports(self, shard_states: pa.Table) -> list[ShardRoundMetrics]:
        rows = shard_states.select(_REPORTED).to_pylist()
        summarize = self._tallier.read
        shards = [self._placement.shards[row["slot"]] for row in rows]
        sizes = [self._placement.sizes[shard] for shard in shards]
        weights = compute_merge_weights(
            [summarize(row["trained"]).accuracy for row in rows], sizes, self._settings
        ).tolist()
        return [
            ShardRoundMetrics(
                shard,
                n,
                row["steps"],
                summarize(row["trained"]),
                summarize(row["validated"]),
                row["delta_l2"],
                weight,
            )
            for row, shard, n, weight in zip(rows, shards, sizes, weights)
        ]


class TableTrainer(Trainer):
    """A trainer whose shards return their updates in a DataFrame."""

    def run_round(
        self, weights: np.ndarray, round_no: int
    ) -> tuple[np.ndarray, list[ShardRoundMetrics]]:
        with broadcast_weights(self._placement.spark, weights) as broadcast:
            return self._merge(
                self._train(broadcast, len(weights), round_no), len(weights)
            )

    def run_unmerged(
        self, weights_handle: WeightsHandle, n_weights: int, round_no: int
    ) -> tuple[DataFrame, list[ShardRoundMetrics]]:
        """Run a round and return each trained shard's materialized ``delta`` and metrics. For non-averaging runs."""
        state_df = materialize(self._train(weights_handle, n_weights, round_no))
        self.optimizers = state_df.select("slot", *OPTIMIZER_COLUMNS)
        trained_df = state_df.filter(F.get("trained", 0) > 0)
        return trained_df.select("delta"), self._reports(
            trained_df.select(*_REPORTED).toArrow().sort_by("slot")
        )

    @abstractmethod
    def _train(
        self, weights_handle: WeightsHandle, n_weights: int, round_no: int
    ) -> DataFrame:
        """Train for one round and return the shard results in the format expected by ``_merge``."""


def make_block_splitter() -> (
    Callable[[pa.Table | pa.RecordBatch], Iterator[pa.RecordBatch]]
):
    """Return an executor-side function that splits shard state rows into ``DELTA_BLOCKS`` to avoid model-sized rows."""
    block_size = BLOCK_VALUES

    def split_into_blocks(
        shard_states: pa.Table | pa.RecordBatch,
    ) -> Iterator[pa.RecordBatch]:
        for row_index, delta in enumerate(shard_states["delta"]):
            offsets = np.append(
                np.arange(0, len(delta), block_size), len(delta)
            ).astype(np.int32)
            metrics = pa.table(shard_states.select(_REPORTED)).take(
                np.full(len(offsets) - 1, row_index)
            )
            blocks = metrics.append_column(
                "delta", pa.ListArray.from_arrays(offsets, delta.values)
            )
            yield from blocks.append_column("start", pa.array(offsets[:-1])).to_batches(
                1
            )

    return split_into_blocks


@contextmanager
def broadcast_weights(spark: SparkSession, weights: np.ndarray) -> Iterator[Broadcast]:
    """Broadcast model weights to the executors and destroy the broadcast on exit.

    Their size is validated first. It depends on the architecture and settings, never on the data.
    """
    check_weight_bytes(weights.nbytes)
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(weights)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def compute_merge_weights(
    accuracies: Sequence[float], sizes: Sequence[int], settings: TrainingSettings
) -> np.ndarray:
    """Compute the weight applied to each shard's delta in the merge."""
    if not settings.averages:
        weights = np.ones(len(sizes))
    elif settings.weightages is None:
        weights = _normalize(np.ones(len(sizes)))
    else:
        weights = np.average(
            [_normalize(accuracies), _normalize(sizes)],
            axis=0,
            weights=settings.weightages,
        )
    return settings.merge_rate * weights


def _normalize(values: Sequence[float]) -> np.ndarray:
    values = np.asarray(values, np.float64)
    return (
        values / values.sum() if values.any() else np.full(len(values), 1 / len(values))
    )


def reduce_vector_blocks(
    vectors: DataFrame, rows_per_slot: int, length: int
) -> DataFrame:
    """Reduce ``slot`` and ``vector`` rows so that each slot's rows fit in memory for ``assemble_vector``.

    If the vectors are too many or too long, they are split into blocks and summed in parallel on the executors,
    with partial aggregation before the shuffle.
    """
    if rows_per_slot * length <= COLLECT_VALUES:
        return vectors.select("slot", F.lit(0).alias("start"), "vector")
    offsets = F.explode(F.sequence(F.lit(0), F.lit(length - 1), F.lit(BLOCK_VALUES)))
    block = array_to_vector(F.slice("vector", F.col("start") + 1, BLOCK_VALUES))
    blocks = vectors.withColumn("start", offsets).select(
        "slot", "start", block.alias("block")
    )
    return blocks.groupBy("slot", "start").agg(
        vector_to_array(Summarizer.sum(F.col("block"))).alias("vector")
    )


def assemble_vector(blocks: pa.Table, length: int) -> np.ndarray:
    """Sum one slot's blocks from ``reduce_vector_blocks`` into a single vector."""
    total = np.zeros(length)
    for start, vector in zip(blocks["start"].to_pylist(), blocks["vector"]):
        total[start : start + len(vector)] += vector.values.to_numpy()
    return total
