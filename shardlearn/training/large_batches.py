"""Large-batch local training: each optimizer step is a Spark job distributed across all executors.

A batch's gradient is a sum over its examples, so each task aggregates the examples in its own partition,
regardless of their shard. Large or skewed shards therefore cause no straggler tasks.
Each task emits a model-sized partial sum per shard, so input splits are coalesced to the available parallelism.
Per-shard optimizer updates run on the executors: each round broadcasts one model and collects one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.arrow import to_list_array, to_matrix, unpack_rows
from shardlearn.models.learner import Model, row_chunks
from shardlearn.operators.scoring import pack_features
from shardlearn.runtime import materialize, parallelism
from shardlearn.training.batches import TAIL
from shardlearn.training.exchange import (
    COLLECT_VALUES,
    WeightsHandle,
    ShardRoundMetrics,
    TableTrainer,
    Trainer,
    assemble_vector,
    broadcast_weights,
    reduce_vector_blocks,
)
from shardlearn.training.progress import (
    OPTIMIZER_COLUMNS,
    SHARD_STATE_SCHEMA,
    ShardState,
)
from shardlearn.training.tallies import MetricAggregator

_PARTIAL_SUMS_SCHEMA = "slot int, vector array<double>"


class _DistributedStepMixin(Trainer):
    @property
    def n_rounds(self) -> int:
        per_batch = self._settings.exchanges_every_batch
        return (
            self._settings.epochs * self._placement.n_batches
            if per_batch
            else super().n_rounds
        )

    def _schedule(self, round_no: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and DataFrame of each batch in a round, followed by the validation batch, if any."""
        epochs = self._settings.epochs_of(round_no)
        batch_ids = range(self._placement.n_batches)
        if self._settings.exchanges_every_batch:
            completed_epochs, batch_id = divmod(round_no - 1, len(batch_ids))
            epochs = [completed_epochs + 1]
            batch_ids = [batch_id]
        for epoch in epochs:
            should_validate = self._settings.held_out_share and epoch == epochs[-1]
            with self._placement.batches(epoch) as get_batch:
                for batch_id in [*batch_ids, TAIL] if should_validate else batch_ids:
                    yield batch_id, get_batch(batch_id)

    def _sums_in_place(
        self, batch_df: DataFrame, shared_weights: WeightsHandle, batch_id: int
    ) -> DataFrame:
        """Compute partial sums without a shuffle, for use while all shards still have the shared weights."""
        aggregator = self._tallier
        precision = self._settings.precision
        return batch_df.coalesce(parallelism(batch_df.sparkSession)).mapInArrow(
            lambda batches: _compute_partial_sums(
                batches,
                aggregator,
                shared_weights.value.astype(precision),
                batch_id != TAIL,
            ),
            _PARTIAL_SUMS_SCHEMA,
        )


class LargeBatchTrainer(_DistributedStepMixin, TableTrainer):
    """Trains a ``BatchPlacement`` with any number of shards, keeping weights and optimizer state in a DataFrame."""

    def _train(
        self, shared_weights: WeightsHandle, n_weights: int, round_no: int
    ) -> DataFrame:
        state_df = self.optimizers
        for n_completed, (batch_id, batch_df) in enumerate(self._schedule(round_no)):
            if n_completed:
                sums_df = self._sums_by_shard(
                    batch_df, shared_weights, batch_id, state_df
                )
            else:
                sums_df = self._sums_in_place(batch_df, shared_weights, batch_id)
            state_df = materialize(
                self._apply(sums_df, shared_weights, batch_id, state_df, n_weights)
            )
        return state_df

    def _sums_by_shard(
        self,
        batch_df: DataFrame,
        shared_weights: WeightsHandle,
        batch_id: int,
        state_df: DataFrame,
    ) -> DataFrame:
        """Compute partial sums after weights diverge, cogrouping each piece of a batch with its shard's delta."""
        aggregator = self._tallier
        precision = self._settings.precision

        def compute_piece_sums(piece: pa.Table, shard_delta: pa.Table) -> pa.Table:
            weights = (
                shared_weights.value.astype(precision)
                - to_matrix(shard_delta["delta"])[0]
            ).astype(precision)
            sums = _compute_partial_sums(
                filter(len, piece.to_batches()), aggregator, weights, batch_id != TAIL
            )
            return pa.Table.from_batches(
                sums, pa.schema({"slot": pa.int32(), "vector": pa.list_(pa.float64())})
            )

        n_pieces = F.get(F.lit(self._placement.pieces(batch_id)), "slot")
        grouped_pieces = batch_df.withColumn(
            "piece", F.pmod(F.xxhash64("row_id"), n_pieces)
        ).groupBy("slot", "piece")
        deltas_df = state_df.select(
            "slot",
            "delta",
            F.explode(F.sequence(F.lit(0), n_pieces - 1)).alias("piece"),
        )
        return grouped_pieces.cogroup(deltas_df.groupBy("slot", "piece")).applyInArrow(
            compute_piece_sums, _PARTIAL_SUMS_SCHEMA
        )

    def _apply(
        self,
        sums_df: DataFrame,
        shared_weights: WeightsHandle,
        batch_id: int,
        state_df: DataFrame | None,
        n_weights: int,
    ) -> DataFrame:
        aggregator = self._tallier
        settings = self._settings
        placement = self._placement
        vector_size = aggregator.size + (0 if batch_id == TAIL else n_weights)

        def update_state(blocks: pa.Table, state_row: pa.Table | None) -> pa.Table:
            state = ShardState.take_over(
                state_row, shared_weights.value, aggregator, settings
            )
            if blocks:
                _apply_batch_sums(state, assemble_vector(blocks, vector_size), batch_id)
            return state.hand_over((blocks or state_row)["slot"][0].as_py())

        rows_per_slot = max(
            parallelism(placement.spark), placement.pieces(batch_id).max()
        )
        grouped_blocks = placement.by_slot(
            reduce_vector_blocks(sums_df, rows_per_slot, vector_size)
        ).groupBy("slot")
        if state_df is None:
            return grouped_blocks.applyInArrow(
                lambda blocks: update_state(blocks, None), SHARD_STATE_SCHEMA
            )
        return grouped_blocks.cogroup(
            placement.by_slot(state_df).groupBy("slot")
        ).applyInArrow(update_state, SHARD_STATE_SCHEMA)


class PooledTrainer(_DistributedStepMixin):
    """Trains a single-shard ``BatchPlacement``. The optimizer runs on the driver, which saves one job per step."""

    _lasting: pa.Table | None = None

    def run_round(
        self, weights: np.ndarray, round_no: int
    ) -> tuple[np.ndarray, list[ShardRoundMetrics]]:
        spark = self._placement.spark
        if self._lasting is None and self.optimizers is not None:
            self._lasting = self.optimizers.toArrow()
        state = ShardState.take_over(
            self._lasting, weights, self._tallier, self._settings
        )
        for batch_id, batch_df in self._schedule(round_no):
            vector_size = self._tallier.size + (0 if batch_id == TAIL else len(weights))
            with broadcast_weights(spark, state.weights) as shared_weights:
                blocks_df = reduce_vector_blocks(
                    self._sums_in_place(batch_df, shared_weights, batch_id),
                    parallelism(spark),
                    vector_size,
                )
                _apply_batch_sums(
                    state, assemble_vector(blocks_df.toArrow(), vector_size), batch_id
                )
        state_row = state.hand_over(slot=0)
        if not self._settings.averages:
            self._lasting = state_row.select(["slot", *OPTIMIZER_COLUMNS])
            self.optimizers = spark.createDataFrame(self._lasting)
        reports = self._reports(state_row)
        return reports[0].weight * to_matrix(state_row["delta"])[0], reports


def shard_gradients(sharded_df: DataFrame, model: Model) -> DataFrame:
    """Return each shard's size ``n``, accuracy ``acc`` and mean-loss ``gradient``, one row per weight ``index``."""
    aggregator = MetricAggregator(model.learner)
    packed_df = pack_features(sharded_df, model.learner.n_features).coalesce(
        parallelism(sharded_df.sparkSession)
    )
    sums_df = packed_df.select(
        F.col("shard").alias("slot"), "label", "features"
    ).mapInArrow(
        lambda batches: _compute_partial_sums(batches, aggregator, model.weights, True),
        _PARTIAL_SUMS_SCHEMA,
    )
    exploded_df = sums_df.select(
        F.col("slot").alias("shard"),
        F.get("vector", 0).alias("n"),
        F.get("vector", 1).alias("metric"),
        F.slice("vector", aggregator.size + 1, len(model.weights)).alias("gradient"),
    ).select("shard", "n", "metric", F.posexplode("gradient").alias("index", "value"))
    return exploded_df.groupBy("shard", "index").agg(
        F.sum("n").cast("bigint").alias("n"),
        (F.sum("metric") / F.sum("n")).alias("acc"),
        (F.sum("value") / F.sum("n")).alias("gradient"),
    )


def _apply_batch_sums(state: ShardState, sums: np.ndarray, batch_id: int) -> None:
    metric_sums, gradient = np.split(sums, [len(state.trained)])
    if batch_id == TAIL:
        state.validated = metric_sums
    else:
        state.trained = state.trained + metric_sums if batch_id else metric_sums
        state.step((gradient / metric_sums[0]).astype(state.weights.dtype))


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
    aggregator: MetricAggregator,
    weights: np.ndarray,
    with_gradient: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial sums by slot: the metric sums, followed by the summed gradient if requested."""
    learner = aggregator.learner
    sums = defaultdict(
        lambda: np.zeros(aggregator.size + (len(weights) if with_gradient else 0))
    )
    for slot, features, labels in _chunks_by_slot(batches, learner.n_features):
        features = features.astype(weights.dtype, copy=False)
        if with_gradient:
            gradient, scores = learner.gradient(weights, features, labels)
            sums[slot][aggregator.size :] += gradient * len(labels)
        else:
            scores = learner.scores(weights, features)
        sums[slot][: aggregator.size] += aggregator.sums(scores, labels)
        # Flush early to bound memory usage when a task processes many shards.
        if (len(sums) - 1) * len(weights) > COLLECT_VALUES:
            yield from _flush_partial_sums(sums)
    yield from _flush_partial_sums(sums)


def _flush_partial_sums(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while sums:
        slot, vector = sums.popitem()
        yield pa.record_batch(
            {
                "slot": pa.array([slot], pa.int32()),
                "vector": to_list_array(vector[None]),
            }
        )


def _chunks_by_slot(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        slots = batch["slot"].to_numpy()
        labels = batch["label"].to_numpy()
        features = unpack_rows(batch["features"], n_features)
        for slot in np.unique(slots).tolist():
            slot_features = features[slots == slot]
            slot_labels = labels[slots == slot]
            for chunk in row_chunks(slot_features):
                yield slot, slot_features[chunk], slot_labels[chunk]
