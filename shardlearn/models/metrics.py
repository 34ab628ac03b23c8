"""Named evaluation metrics. Subclass ``Metric`` to report a custom metric."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np

from shardlearn.models.learner import Learner


@dataclass(frozen=True)
class Metric(ABC):
    """Base class for metrics, which are averaged over examples and never affect training."""

    name: str

    @abstractmethod
    def values(
        self, learner: Learner, scores: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the metric value for each example."""


@dataclass(frozen=True)
class Accuracy(Metric):
    """Accuracy as defined by the learner: by default, whether the prediction matches the label."""

    name: str = "accuracy"

    def values(
        self, learner: Learner, scores: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return learner.metric(scores, labels)


@dataclass(frozen=True)
class Loss(Metric):
    """The loss reported in learning curves."""

    name: str = "loss"

    def values(
        self, learner: Learner, scores: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return learner.test_losses(scores, labels)


@dataclass(frozen=True)
class TopKAccuracy(Metric):
    """Whether the label is among the ``k`` highest-scoring classes. Ties favour the lower class index."""

    name: str = "top5_accuracy"
    k: int = 5

    def values(
        self, learner: Learner, scores: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        label_scores = np.take_along_axis(scores, labels[:, None], axis=1)
        outranks_label = np.where(
            np.arange(scores.shape[1]) < labels[:, None],
            scores >= label_scores,
            scores > label_scores,
        )
        return outranks_label.sum(axis=1) < self.k


@dataclass(frozen=True)
class SquaredError(Metric):
    """The mean squared error between the predicted probabilities and the one-hot label."""

    name: str = "mse"

    def values(
        self, learner: Learner, scores: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return np.square(
            learner.probabilities(scores)
            - (np.arange(scores.shape[1]) == labels[:, None])
        ).mean(axis=1)


BUILT_IN_METRICS = {
    metric.name: metric
    for metric in (Accuracy(), Loss(), TopKAccuracy(), SquaredError())
}
