"""Settings for a training run, validated on construction before any Spark job starts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from numbers import Real
from typing import Any

from shardlearn.functions.hashing import DEFAULT_SEED
from shardlearn.models.metrics import Accuracy, Metric
from shardlearn.models.optimizers import Adam, Optimizer
from shardlearn.operators.sharding import LAYOUTS

SYNCHRONOUS = "synchronous"
ASYNCHRONOUS = "asynchronous"
HOGWILD = "hogwild"
MODES = (SYNCHRONOUS, ASYNCHRONOUS, HOGWILD)
FREQUENCIES = ("epoch", "batch")
PRECISIONS = ("float64", "float32")

# Minimum batch size at which computing the gradient justifies a dedicated Spark job.
LARGE_BATCH = 4096


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for sharding examples, training each shard and merging deltas into the shared weights.

    Attributes:
        mode: ``synchronous`` averages the shards' deltas and resets the optimizers after each round.
            ``asynchronous`` applies every delta in full and keeps each shard's optimizer state; all shards read
            the same weights, so timing has no effect. ``hogwild`` removes that barrier: no shard waits for another.
        frequency: Whether ``asynchronous`` and ``hogwild`` exchange weights per ``epoch`` or per ``batch``.
            Per-batch exchange disables the validation split.
        epochs: Total passes over the data. Trailing epochs that do not fill a round are skipped.
        epochs_per_round: Number of epochs between weight exchanges.
        batch_size: Examples per step, or None for one step on the whole shard.
        validation_split: The fraction at the end of each shard that is held out for validation.
        weightages: Relative weights of a shard's training accuracy and size in a synchronous merge. None gives
            the unweighted mean, and (0, 1) is federated averaging (McMahan et al., 2017).
        merge_rate: The fraction of the merged delta to apply. Shards with similar data produce similar deltas, whose
            sum overshoots when epochs are long; a rate of one over the number of shards prevents that.
        layout: One of the layouts supported by ``assign_shards``.
        n_shards: Number of shards in the layout.
        num_workers: If set, ignore the layout and distribute examples randomly across this many shards.
        shuffle: Order each shard randomly instead of by ``row_id`` before taking the validation split.
        reshuffle: Reshuffle the training examples in every epoch.
        skip_small_shards: Skip shards that contain at most one batch.
        data_parallel: Distribute every step across all executors, even if batches fit in a single task.
        optimizer: The optimizer that each shard uses to apply its gradients.
        metrics: Metrics to report on the training, validation and test examples after every round.
        precision: Floating-point precision of local steps. Merging and testing always use double precision.
        values_per_task: Maximum number of feature values that one task trains on (128 MiB by default). It trades
            memory against the number of Spark jobs and does not affect the result.
        seed: Seed for all random orderings.
        extras: Free-form JSON values that are saved with the model.
    """

    mode: str = SYNCHRONOUS
    frequency: str = "epoch"
    epochs: int = 20
    epochs_per_round: int = 1
    batch_size: int | None = 128
    validation_split: float = 0.1
    weightages: tuple[float, float] | None = None
    merge_rate: float = 1.0
    layout: str = "label"
    n_shards: int = 8
    num_workers: int | None = None
    shuffle: bool = False
    reshuffle: bool = False
    skip_small_shards: bool = True
    data_parallel: bool = False
    optimizer: Optimizer = field(default_factory=Adam)
    metrics: tuple[Metric, ...] = (Accuracy(),)
    precision: str = "float64"
    values_per_task: int = 1 << 24
    seed: int = DEFAULT_SEED
    extras: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        choices = {
            "mode": MODES,
            "frequency": FREQUENCIES,
            "layout": LAYOUTS,
            "precision": PRECISIONS,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        for name in (
            "epochs",
            "epochs_per_round",
            "batch_size",
            "n_shards",
            "num_workers",
            "values_per_task",
        ):
            if (count := getattr(self, name)) is not None and count < 1:
                raise ValueError(f"{name} must be at least 1, not {count}")
        if self.epochs_per_round > self.epochs:
            raise ValueError(
                f"epochs_per_round must be at most epochs, not {self.epochs_per_round}"
            )
        if not 0 <= self.validation_split < 1:
            raise ValueError(
                f"validation_split must be at least 0 and below 1, not {self.validation_split}"
            )
        if self.weightages is not None and not _are_valid_weightages(self.weightages):
            raise ValueError(
                f"weightages must be two non-negative numbers with a positive sum, not {self.weightages}"
            )
        if not 0 < self.merge_rate <= 1:
            raise ValueError(
                f"merge_rate must be above 0 and at most 1, not {self.merge_rate}"
            )
        if not isinstance(self.optimizer, Optimizer):
            raise TypeError(f"optimizer must be an Optimizer, not {self.optimizer!r}")
        if len({metric.name for metric in self.metrics}) < len(self.metrics):
            raise ValueError(
                f"metrics must have different names, unlike {self.metrics}"
            )

    @property
    def averages(self) -> bool:
        """Whether deltas are averaged and optimizers are reset in every round."""
        return self.mode == SYNCHRONOUS

    @property
    def n_rounds(self) -> int:
        """The number of complete rounds that fit in ``epochs``."""
        return self.epochs // self.epochs_per_round

    @property
    def exchanges_every_batch(self) -> bool:
        """Whether weights are exchanged after every batch, making each round a single step."""
        return self.frequency == "batch" and not self.averages

    @property
    def held_out_share(self) -> float:
        """The effective validation split."""
        return 0.0 if self.exchanges_every_batch else self.validation_split

    @property
    def steps_are_jobs(self) -> bool:
        """Whether each step is distributed across all executors, rather than one task running many steps.

        Hogwild shards cannot share a job, so this would overload the driver with one job per shard per step.
        """
        has_large_batches = self.batch_size is None or (
            self.batch_size >= LARGE_BATCH and self.mode != HOGWILD
        )
        return self.data_parallel or self.exchanges_every_batch or has_large_batches

    @property
    def placement_key(self) -> tuple:
        """The placement cache key. Runs with equal keys can share one copy of the sharded examples."""
        sharding_key = (
            self.layout,
            self.n_shards,
            self.num_workers,
            self.shuffle,
            self.reshuffle,
            self.seed,
        )
        batching_key = (
            self.batch_size,
            self.held_out_share,
            self.skip_small_shards,
            self.steps_are_jobs,
        )
        return (
            *sharding_key,
            *batching_key,
            self.precision,
            self.values_per_task,
            self.epochs if self.reshuffle else None,
        )

    def epochs_of(self, round_no: int) -> range:
        """Return the epochs in a round. Epoch and round numbers are 1-based."""
        return range(
            (round_no - 1) * self.epochs_per_round + 1,
            round_no * self.epochs_per_round + 1,
        )


def _are_valid_weightages(weightages: Sequence[float]) -> bool:
    all_valid = all(
        isinstance(value, Real) and 0 <= value < math.inf for value in weightages
    )
    return len(weightages) == 2 and all_valid and sum(weightages) > 0
