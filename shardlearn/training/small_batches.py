"""Local mini-batch training: shards train in parallel, each running its optimizer steps inside a task.

Each step depends on the previous one, so a shard cannot be split across concurrent tasks; add shards to increase
parallelism. A shard can, however, be split across sequential tasks. One that is too large for a single task is
trained *segment* by segment. Each task reads a small group of segments (a *stint*), one at a time, and passes its
state to the next task as a checkpointed DataFrame, so losing an executor only requires recomputing that group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shardlearn.functions.arrow import unpack_rows
from shardlearn.models.learner import Descent, Model, row_chunks
from shardlearn.runtime import materialize
from shardlearn.training.exchange import (
    DELTA_BLOCKS,
    WeightsHandle,
    TableTrainer,
    make_block_splitter,
)
from shardlearn.training.legs import LEG_ORDER, read_segments
from shardlearn.training.progress import SHARD_STATE_SCHEMA, ShardState
from shardlearn.training.settings import LARGE_BATCH, TrainingSettings
from shardlearn.training.tallies import MetricAggregator

_VALUES_PER_COPY = 1 << 18
# Computing metrics for a small batch costs about as much as computing them for this many examples at once.
_ROWS_PER_EVAL_BATCH = 1024
# Small enough for the activations of small frozen layers to stay in the CPU cache.
_ROWS_PER_FROZEN_PASS = 128


class SmallBatchTrainer(TableTrainer):
    """Trains on a ``SegmentPlacement``, using one Spark job per round if each shard fits in one segment group."""

    def _train(
        self, weights_handle: WeightsHandle, n_weights: int, round_no: int
    ) -> DataFrame:
        settings = self._settings
        fits_one_group = self._placement.fits_one_stint
        epochs, passes = settings.epochs_of(round_no), 1
        if fits_one_group and not settings.reshuffle:
            epochs, passes = epochs[:1], len(epochs)
        state_df = self.optimizers
        for epoch in epochs:
            with self._placement.stints(epoch) as segment_groups:
                for group_index, group_df in enumerate(segment_groups):
                    task = _SegmentTask(
                        self._tallier,
                        settings,
                        self._placement.training_sizes,
                        passes,
                        opens_epoch=group_index == 0,
                        in_last_epoch=epoch == epochs[-1],
                        hands_on=not (
                            settings.averages
                            and group_df is segment_groups[-1]
                            and epoch == epochs[-1]
                        ),
                        frozen=self._placement.unapplied_layers,
                    )
                    state_df = self._run(
                        task, weights_handle, group_df, state_df, n_weights
                    )
        return state_df

    def _run(
        self,
        task: _SegmentTask,
        weights_handle: WeightsHandle,
        group_df: DataFrame,
        state_df: DataFrame | None,
        n_weights: int,
    ) -> DataFrame:
        skip_split = task.hands_on or self._collects_deltas(n_weights)
        split_into_blocks = make_block_splitter()

        def train_shard(rows: pa.Table, previous_state: pa.Table | None) -> pa.Table:
            state_row = task.run(weights_handle.value, rows, previous_state)
            return (
                state_row
                if skip_split
                else pa.Table.from_batches(split_into_blocks(state_row))
            )

        shards = group_df.groupBy("slot")
        schema = SHARD_STATE_SCHEMA if skip_split else DELTA_BLOCKS
        if state_df is None:
            result_df = shards.applyInArrow(
                lambda rows: train_shard(rows, None), schema
            )
        else:
            result_df = shards.cogroup(
                self._placement.by_slot(state_df).groupBy("slot")
            ).applyInArrow(train_shard, schema)
        segments_expire_after_epoch = (
            self._settings.reshuffle and not self._placement.fits_one_leg
        )
        return (
            materialize(result_df)
            if task.hands_on or segments_expire_after_epoch
            else result_df
        )


@dataclass(frozen=True)
class _SegmentTask:
    """Trains one shard on one segment group, given the position of that group within the round."""

    tallier: MetricAggregator
    settings: TrainingSettings
    training_sizes: np.ndarray
    passes: int
    opens_epoch: bool
    in_last_epoch: bool
    hands_on: bool
    frozen: Model | None = None

    def run(
        self,
        shared_weights: np.ndarray,
        rows: pa.Table,
        previous_state: pa.Table | None,
    ) -> pa.Table:
        slot = (rows or previous_state)["slot"][0].as_py()
        state = ShardState.take_over(
            previous_state, shared_weights, self.tallier, self.settings
        )
        train = self._train_in_parts
        batch_size = self.settings.batch_size
        if batch_size < LARGE_BATCH:
            train = partial(
                self._train,
                self.tallier.learner.descent(state.weights, batch_size, state.step),
            )
        for pass_no in range(1, self.passes + 1):
            if self.opens_epoch:
                state.trained[:] = 0
            for features, labels, validation_start in chain.from_iterable(
                map(self._pieces, read_segments(rows))
            ):
                train(
                    state,
                    features[:validation_start],
                    labels[:validation_start],
                    self.training_sizes[slot],
                )
                if self.in_last_epoch and pass_no == self.passes:
                    self._validate(
                        state, features[validation_start:], labels[validation_start:]
                    )
                # Free this segment before reading the next one.
                del features
        return state.hand_over(slot, with_optimizer=self.hands_on)

    def _pieces(
        self, segment: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Like ``_in_order``, but yield an already sorted segment in batches to avoid a full copy."""
        if not _is_sorted(segment):
            yield self._in_order(segment)
            return
        for batch in filter(len, segment.to_batches(LARGE_BATCH)):
            features = self._features(batch).astype(self.settings.precision)
            yield features, np.array(batch["label"]), batch["held_out"].false_count

    def _in_order(self, segment: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a segment's sorted features and labels, and the index where its validation rows start."""
        n_features = self.tallier.learner.n_features
        order = pc.sort_indices(segment, LEG_ORDER).to_numpy()
        # Write each batch directly to its sorted positions so that the segment is copied only once.
        features = np.empty((len(segment), n_features), self.settings.precision)
        positions = np.empty_like(order)
        offset = 0
        positions[order] = np.arange(len(segment))
        for batch in segment.to_batches(max(1, _VALUES_PER_COPY // n_features)):
            if len(batch):
                features[positions[offset : offset + len(batch)]] = self._features(
                    batch
                )
                offset += len(batch)
        validation_start = (
            len(segment) - pc.sum(segment["held_out"], min_count=0).as_py()
        )
        return features, segment["label"].to_numpy()[order], validation_start

    def _features(self, batch: pa.RecordBatch) -> np.ndarray:
        if self.frozen is None:
            return unpack_rows(batch["features"], self.tallier.learner.n_features)
        layers = self.frozen.learner
        weights = self.frozen.weights
        inputs = unpack_rows(batch["features"], layers.n_features)
        chunks = np.split(
            inputs, range(_ROWS_PER_FROZEN_PASS, len(inputs), _ROWS_PER_FROZEN_PASS)
        )
        outputs = [
            layers.outputs(weights, chunk.astype(np.float64)).reshape(len(chunk), -1)
            for chunk in chunks
        ]
        return np.concatenate(outputs)

    def _train(
        self,
        run_descent: Descent,
        state: ShardState,
        features: np.ndarray,
        labels: np.ndarray,
        training_size: int,
    ) -> None:
        if state.waiting.size:
            buffered_rows = state.waiting.reshape(-1, 1 + features.shape[1])
            labels = np.concatenate([buffered_rows[:, 0].astype(labels.dtype), labels])
            features = np.concatenate(
                [buffered_rows[:, 1:].astype(features.dtype), features]
            )
        # Only the last batch of an epoch may be partial. Buffer any other remainder for the next segment.
        batch_size = self.settings.batch_size
        n_usable = len(labels)
        if state.trained[0] + n_usable < training_size:
            n_usable -= n_usable % batch_size
        state.waiting = np.column_stack([labels[n_usable:], features[n_usable:]])
        eval_batch_size = max(1, _ROWS_PER_EVAL_BATCH // batch_size) * batch_size
        for start in range(0, n_usable, eval_batch_size):
            rows = slice(start, min(start + eval_batch_size, n_usable))
            state.trained += self.tallier.sums(
                run_descent(features[rows], labels[rows]), labels[rows]
            )

    def _train_in_parts(
        self,
        state: ShardState,
        features: np.ndarray,
        labels: np.ndarray,
        training_size: int,
    ) -> None:
        """Train with gradient accumulation over chunks, so that memory use does not grow with the batch size."""
        batch_size = self.settings.batch_size
        batch_ends = range(
            batch_size - int(state.trained[0]) % batch_size, len(labels), batch_size
        )
        for batch_features, batch_labels in zip(
            np.split(features, batch_ends), np.split(labels, batch_ends)
        ):
            for chunk in row_chunks(batch_features):
                chunk_features = batch_features[chunk]
                chunk_labels = batch_labels[chunk]
                gradient, scores = self.tallier.learner.gradient(
                    state.weights, chunk_features, chunk_labels
                )
                state.trained += self.tallier.sums(scores, chunk_labels)
                if not state.waiting.size:
                    state.waiting = np.zeros(len(gradient))
                state.waiting += gradient * len(chunk_features)
            n_accumulated = (int(state.trained[0]) - 1) % batch_size + 1
            if state.waiting.size and (
                n_accumulated == batch_size or state.trained[0] == training_size
            ):
                state.step((state.waiting / n_accumulated).astype(state.weights.dtype))
                state.waiting = np.zeros(0)

    def _validate(
        self, state: ShardState, features: np.ndarray, labels: np.ndarray
    ) -> None:
        for chunk in row_chunks(features):
            scores = self.tallier.learner.scores(state.weights, features[chunk])
            state.validated += self.tallier.sums(scores, labels[chunk])


def _is_sorted(segment: pa.Table) -> bool:
    prev_rows, next_rows = segment[:-1], segment[1:]
    is_ascending = pc.less_equal(prev_rows["position"], next_rows["position"])
    is_ordered = pc.if_else(
        pc.equal(prev_rows["held_out"], next_rows["held_out"]),
        is_ascending,
        next_rows["held_out"],
    )
    return bool(pc.all(is_ordered, skip_nulls=False, min_count=0).as_py())
