"""Train an initial model on a dataset with one or more training configurations."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.models.learner import Model
from shardlearn.models.network import as_backbone, split_frozen, stack_models
from shardlearn.operators.scoring import pack_features
from shardlearn.runtime import run_concurrently, staged
from shardlearn.sources.tables import wide_row_options
from shardlearn.training.batches import BatchPlacement
from shardlearn.training.curves import LearningCurve, evaluate_versions
from shardlearn.training.legs import SegmentPlacement
from shardlearn.training.placement import Placement, ShardedExamples
from shardlearn.training.schedules import (
    RoundResult,
    run_synchronized_rounds,
    run_hogwild_rounds,
)
from shardlearn.training.settings import HOGWILD, TrainingSettings
from shardlearn.training.tallies import MetricAggregator, MetricSummary

log = logging.getLogger(__name__)

Observer = Callable[[Model], Mapping]

_SHARDED_COLUMNS = ("row_id", "label", "features", "shard")


@dataclass(frozen=True)
class Run:
    """A completed training run. Its lists scale with the number of rounds and shards, not with the dataset size.

    Attributes:
        model: The final model, including frozen layers.
        settings: The settings used for training.
        history: Per round from 0: ``round_no``, ``n_trained``, ``n_test``, ``test_loss`` and ``test_accuracy``.
        shards: Per non-empty shard: ``shard``, its size ``n`` and a ``trains`` flag.
        shard_rounds: Per round and trained shard: ``round_no`` and the fields from ``ShardRoundMetrics.as_row``.
        metrics: Per ``round_no``, non-empty split (``part``) and configured ``metric``: the mean ``value`` over the
            split's ``n`` examples across all shards. The splits are ``train``, ``validation`` and ``test``.
    """

    model: Model
    settings: TrainingSettings
    history: list[dict]
    shards: list[dict]
    shard_rounds: list[dict]
    metrics: list[dict]


class Experiment:
    """An initial model with training and test sets, whose rows have a unique ``row_id``, a ``label`` and ``features``.

    The model's leading frozen layers are applied to each example once per layout rather than every epoch, and only
    the head weights are exchanged. The frozen layers run before sharding only if that reduces the data size.
    Short runs on large shards do recompute them every epoch if their outputs would need far more storage.
    """

    def __init__(
        self, model: Model, train: DataFrame, test: DataFrame | None = None
    ) -> None:
        self.spark = train.sparkSession
        self._frozen, self._head = split_frozen(model)
        backbone = None if self._frozen is None else as_backbone(self._frozen)
        pack = partial(
            pack_features, n_features=model.learner.n_features, backbone=backbone
        )
        # Frozen layers output double precision, while inputs are usually single precision.
        reduces_size = 2 * self._head.learner.n_features < model.learner.n_features
        self._train = (
            pack(_with_validated_label(train))
            if reduces_size
            else _with_validated_label(train)
        )
        self._pack = _skip_packing if reduces_size else pack
        self._n_inputs = model.learner.n_features
        self._test = None if test is None else pack(_with_validated_label(test))

    def fit(self, settings: TrainingSettings, observe: Observer | None = None) -> Run:
        """Train and evaluate. The optional ``observe`` callback maps each round's model to extra history fields."""
        with self.place(settings) as placement:
            return self._fit(placement, settings, observe)

    def compare(
        self, variants: Mapping[Hashable, TrainingSettings]
    ) -> dict[Hashable, Run]:
        """Train all variants concurrently. Variants with the same placement key share one copy of the examples."""
        layouts = {settings.placement_key: settings for settings in variants.values()}
        train, pack = self._train, self._pack
        with ExitStack() as stack:
            if len(layouts) > 1:
                if self._frozen is None:
                    train, pack = pack(train), _skip_packing
                projected_df = train.select(
                    [name for name in train.columns if name.lower() in _SHARDED_COLUMNS]
                )
                train = stack.enter_context(
                    staged(projected_df, **wide_row_options(self._n_inputs))
                )
            sharded = run_concurrently(
                self.spark,
                [partial(self._place, train, pack, cfg) for cfg in layouts.values()],
            )
            placements = dict(zip(layouts, map(stack.enter_context, sharded)))
            fit_jobs = [
                partial(self._fit, placements[cfg.placement_key], cfg, None)
                for cfg in variants.values()
            ]
            return dict(zip(variants, run_concurrently(self.spark, fit_jobs)))

    def place(self, settings: TrainingSettings) -> Placement:
        """Assign the training examples to shards, for callers that iterate over ``rounds`` directly."""
        return self._place(self._train, self._pack, settings)

    def rounds(
        self,
        placement: Placement,
        settings: TrainingSettings,
        n_completed: int = 0,
        optimizers: DataFrame | None = None,
    ) -> Iterator[RoundResult]:
        """Train round by round, using the initial model and ``optimizers`` as state after ``n_completed`` rounds."""
        if settings.mode != HOGWILD:
            return run_synchronized_rounds(
                self._head, placement, settings, n_completed, optimizers
            )
        if n_completed:
            raise ValueError(
                "A hogwild run cannot be continued: its shards never stand at the same round"
            )
        return run_hogwild_rounds(self._head, placement, settings)

    def untrained(self) -> RoundResult:
        """Return the round 0 result, which holds the initial weights."""
        return RoundResult(0, self._head.weights, [])

    def model_after(self, result: RoundResult) -> Model:
        """Return the full model after the given round, including frozen layers."""
        head = Model(self._head.learner, result.weights)
        return head if self._frozen is None else stack_models(self._frozen, head)

    def new_curve(self, settings: TrainingSettings) -> LearningCurve:
        """Create an empty learning curve for the test set."""
        return LearningCurve(
            MetricAggregator(self._head.learner, settings.metrics, testing=True),
            self._test,
        )

    def training_loss(self, model: Model) -> float | None:
        """Compute a trained model's mean loss over the training set, using the same loss as the optimizer."""
        head = split_frozen(model)[1]
        return evaluate_versions(
            self._pack(self._train), MetricAggregator(head.learner), [head.weights]
        )[0].loss

    def _place(
        self,
        train: DataFrame,
        pack: Callable[..., DataFrame],
        settings: TrainingSettings,
    ) -> Placement:
        placement_cls = BatchPlacement if settings.steps_are_jobs else SegmentPlacement
        frozen = None if pack is _skip_packing else self._frozen
        pack = partial(pack, single_precision=settings.precision == "float32")
        return placement_cls(
            ShardedExamples(
                train, settings, self._head.learner.n_features, pack, frozen
            )
        )

    def _fit(
        self, placement: Placement, settings: TrainingSettings, observe: Observer | None
    ) -> Run:
        curve = self.new_curve(settings)
        shard_rounds = []
        metrics = []
        with closing(self.rounds(placement, settings)) as rounds:
            for result in chain([self.untrained()], rounds):
                model = self.model_after(result)
                curve.add(
                    {**history_row(result), **(observe(model) if observe else {})},
                    result.weights,
                )
                shard_rounds += [
                    {"round_no": result.round_no, **report.as_row()}
                    for report in result.reports
                ]
                metrics += _metric_rows(
                    result.round_no,
                    "train",
                    [report.trained for report in result.reports],
                )
                metrics += _metric_rows(
                    result.round_no,
                    "validation",
                    [report.validated for report in result.reports],
                )
                log.info(
                    "Finished round %d with %d updates",
                    result.round_no,
                    len(result.reports),
                )
        for row, summary in curve.tested():
            metrics += _metric_rows(row["round_no"], "test", [summary])
        training_shards = set(placement.shards)
        shards = [
            {"shard": shard, "n": n, "trains": shard in training_shards}
            for shard, n in placement.sizes.items()
        ]
        return Run(model, settings, curve.rows(), shards, shard_rounds, metrics)


def history_row(result: RoundResult) -> dict:
    """Return the round number and the number of examples trained on in the round's last epoch."""
    return {
        "round_no": result.round_no,
        "n_trained": sum(report.trained.n for report in result.reports),
    }


def _metric_rows(
    round_no: int, split: str, summaries: list[MetricSummary]
) -> list[dict]:
    n = sum(summary.n for summary in summaries)
    totals = Counter()
    for summary in summaries:
        totals.update(
            {name: summary.n * mean for name, mean in summary.metrics.items()}
        )
    return [
        {
            "round_no": round_no,
            "part": split,
            "metric": name,
            "n": n,
            "value": total / n,
        }
        for name, total in totals.items()
    ]


def _skip_packing(rows: DataFrame, **_: bool) -> DataFrame:
    return rows


def _with_validated_label(examples: DataFrame) -> DataFrame:
    # NumPy would interpret a negative label as an index from the end.
    invalid_label_error = F.raise_error("Every example needs a label of 0 or more")
    label = F.when(F.col("label") >= 0, F.col("label").cast("int")).otherwise(
        invalid_label_error
    )
    return examples.withColumn("label", label)
