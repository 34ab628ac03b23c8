"""Metric sums over scored examples, which can be aggregated across batches and tasks and converted to means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shardlearn.models.learner import Learner
from shardlearn.models.metrics import Accuracy, Metric


class MetricSummary(NamedTuple):
    """The example count and mean metrics. The means are None or omitted if there are no examples."""

    n: int
    accuracy: float | None
    loss: float | None
    metrics: Mapping[str, float]


@dataclass(frozen=True)
class MetricAggregator:
    """Computes a vector of sums: the example count, the learner's metric, the loss, then each of ``metrics``.

    Uses the training loss by default, or the loss reported in learning curves if ``testing`` is set.
    """

    learner: Learner
    metrics: Sequence[Metric] = ()
    testing: bool = False

    @property
    def size(self) -> int:
        """The length of the vector of sums."""
        return 3 + len(self.metrics)

    def sums(self, scores: np.ndarray, labels: np.ndarray) -> list[float]:
        """Compute the vector of sums for one batch."""
        loss_fn = self.learner.test_losses if self.testing else self.learner.losses
        accuracy_sum = self.learner.metric(scores, labels).sum()
        metric_sums = [
            (
                accuracy_sum
                if type(metric) is Accuracy
                else metric.values(self.learner, scores, labels).sum()
            )
            for metric in self.metrics
        ]
        return [len(labels), accuracy_sum, loss_fn(scores, labels).sum(), *metric_sums]

    def read(self, sums: Sequence[float] | None) -> MetricSummary:
        """Convert a vector of sums to means, treating None as zero examples."""
        if sums is None or not sums[0]:
            return MetricSummary(0, None, None, {})
        accuracy, loss, *means = np.divide(sums[1 : self.size], sums[0]).tolist()
        return MetricSummary(
            int(sums[0]),
            accuracy,
            loss,
            {metric.name: mean for metric, mean in zip(self.metrics, means)},
        )
