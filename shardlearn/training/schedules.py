"""Schedule when shards read and update the shared weights: in synchronized rounds or independently (Hogwild)."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from shardlearn.models.learner import Learner, Model
from shardlearn.runtime import parallelism
from shardlearn.training.exchange import ShardRoundMetrics, TableTrainer, Trainer
from shardlearn.training.large_batches import LargeBatchTrainer, PooledTrainer
from shardlearn.training.placement import Placement
from shardlearn.training.settings import HOGWILD, TrainingSettings
from shardlearn.training.shared_weights import SharedWeights
from shardlearn.training.small_batches import SmallBatchTrainer


class RoundResult(NamedTuple):
    """The shared weights after a round, the metrics of its updates, and any optimizer state to carry over."""

    round_no: int
    weights: np.ndarray
    reports: list[ShardRoundMetrics]
    optimizers: DataFrame | None = None


def run_synchronized_rounds(
    model: Model,
    placement: Placement,
    settings: TrainingSettings,
    completed_rounds: int = 0,
    optimizers: DataFrame | None = None,
) -> Iterator[RoundResult]:
    """Run the rounds after ``completed_rounds``. All shards start each round from the same weights."""
    trainer = _create_trainer(model.learner, placement, settings, optimizers)
    weights, reports = model.weights, []
    for round_no in range(completed_rounds + 1, trainer.n_rounds + 1):
        if placement.shards:
            delta, reports = trainer.run_round(weights, round_no)
            weights = weights - delta
        yield RoundResult(round_no, weights, reports, trainer.optimizers)


def run_hogwild_rounds(
    model: Model, placement: Placement, settings: TrainingSettings
) -> Iterator[RoundResult]:
    """Run Hogwild training (Niu et al., 2011). Results depend on timing and are nondeterministic.

    Each shard runs its own Spark jobs. As soon as a core is free, a shard reads the current shared weights,
    trains and subtracts its delta, with no lock or barrier. A round ends whenever another epoch's worth of
    updates has completed, from any shards. Weights and deltas stay in the shared folder, and only one model per
    round is collected.
    """
    if not placement.shards:
        yield from run_synchronized_rounds(model, placement, settings)
        return
    shared_weights = SharedWeights(placement.spark, model.weights)

    def run_update(trainer: TableTrainer, round_no: int) -> list[ShardRoundMetrics]:
        with shared_weights.lend() as weights:
            deltas, reports = trainer.run_unmerged(
                weights, len(model.weights), round_no
            )
        shared_weights.subtract(deltas, settings.merge_rate)
        return reports

    def iter_updates(
        trainers: list[TableTrainer], pool: ThreadPoolExecutor
    ) -> Iterator[list[ShardRoundMetrics]]:
        running = {}

        def submit(trainer: TableTrainer, round_no: int) -> None:
            future = pool.submit(
                inheritable_thread_target(placement.spark)(run_update),
                trainer,
                round_no,
            )
            running[future] = trainer, round_no

        for trainer in trainers:
            submit(trainer, 1)
        while running:
            for completed in wait(running, return_when=FIRST_COMPLETED).done:
                reports, (trainer, round_no) = completed.result(), running.pop(
                    completed
                )
                if round_no < trainer.n_rounds:
                    submit(trainer, round_no + 1)
                yield reports

    with ExitStack() as resources:
        shard_placements = [
            resources.enter_context(placement.only([shard]))
            for shard in placement.shards
        ]
        trainers = [
            _create_trainer(model.learner, shard_placement, settings)
            for shard_placement in shard_placements
        ]
        pool = ThreadPoolExecutor(parallelism(placement.spark))
        resources.callback(pool.shutdown, cancel_futures=True)
        updates = iter_updates(trainers, pool)
        update_ids_by_round = np.array_split(
            range(sum(trainer.n_rounds for trainer in trainers)), settings.n_rounds
        )
        for round_no, update_ids in enumerate(update_ids_by_round, start=1):
            reports = [report for _ in update_ids for report in next(updates)]
            yield RoundResult(round_no, shared_weights.collect(), reports)


def _create_trainer(
    learner: Learner,
    placement: Placement,
    settings: TrainingSettings,
    optimizers: DataFrame | None = None,
) -> Trainer:
    if not settings.steps_are_jobs:
        return SmallBatchTrainer(learner, placement, settings, optimizers)
    has_one_optimizer = len(placement.shards) == 1 and settings.mode != HOGWILD
    return (PooledTrainer if has_one_optimizer else LargeBatchTrainer)(
        learner, placement, settings, optimizers
    )
