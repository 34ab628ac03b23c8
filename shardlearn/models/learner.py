"""The model interface used by the trainers. Subclass ``Learner`` to train a custom model."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

MAX_WEIGHT_BYTES = 2 << 30

BatchGradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Applies a gradient to the weights in place. May overwrite the gradient.
Step = Callable[[np.ndarray], None]
# Runs one optimizer step per consecutive batch of features and labels, and returns each batch's pre-update scores.
Descent = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ROWS_PER_CHUNK = 512
_VALUES_PER_CHUNK = 1 << 20


class Learner(ABC):
    """A model's per-batch computations, as functions of a flat weight vector. Instances must be picklable."""

    @property
    @abstractmethod
    def n_features(self) -> int:
        """The number of features per example."""

    @abstractmethod
    def scores(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return a score per example and class; the highest-scoring class is the prediction."""

    @abstractmethod
    def losses(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the per-example loss."""

    @abstractmethod
    def gradient(
        self, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean batch loss and the scores used to compute it."""

    def gradient_at(self, weights: np.ndarray) -> BatchGradient:
        """Bind ``gradient`` to weights that are updated in place. Each call may overwrite the previous gradient."""
        return partial(self.gradient, weights)

    def descent(self, weights: np.ndarray, batch_size: int, step: Step) -> Descent:
        """Return a mini-batch training function. The last batch may be partial; calls may overwrite earlier scores."""
        gradient_fn = self.gradient_at(weights)

        def train_batches(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
            batch_scores = []
            for start in range(0, len(labels), batch_size):
                batch = slice(start, start + batch_size)
                gradient, scores = gradient_fn(features[batch], labels[batch])
                batch_scores.append(scores)
                step(gradient)
            return np.concatenate(batch_scores)

        return train_batches

    def test_losses(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the per-example loss reported in learning curves."""
        return self.losses(scores, labels)

    def metric(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each example's non-negative contribution to accuracy: by default, whether it is predicted correctly."""
        return scores.argmax(axis=1) == labels

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the softmax of the scores."""
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class Model:
    """A learner and its weights. Weight size is limited because every task receives a copy."""

    learner: Learner
    weights: np.ndarray

    def __post_init__(self) -> None:
        if not isinstance(self.learner, Learner):
            raise TypeError(
                "A model needs a Learner, which defines its scores, its loss and their gradient"
            )
        if self.weights.ndim != 1:
            raise ValueError("The weights must be one flat vector")
        check_weight_bytes(self.weights.nbytes)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each example."""
        return self.learner.probabilities(self.learner.scores(self.weights, features))


def check_weight_bytes(n_bytes: int) -> None:
    """Raise ``ValueError`` if the weights are too large to send to every task."""
    if n_bytes > MAX_WEIGHT_BYTES:
        raise ValueError(
            f"{n_bytes} bytes of weights exceed the {MAX_WEIGHT_BYTES} that a task may hold"
        )


def row_chunks(features: np.ndarray) -> Iterator[slice]:
    """Split a batch into row slices to limit activation memory."""
    step = min(
        _ROWS_PER_CHUNK, math.ceil(_VALUES_PER_CHUNK / max(1, features.shape[1]))
    )
    return (slice(start, start + step) for start in range(0, len(features), step))
