"""Optimizers that update weights from gradients. Subclass ``Optimizer`` to implement a custom one."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Stepper = Callable[[np.ndarray, int], None]

# The moments of an inactive weight decay to subnormal floats, which are many times slower on the CPU.
_FLUSH_THRESHOLD = 1e-30
_FLUSH_INTERVAL = 100
# Sized so that one chunk each of the weights, gradient and both moments stays in the CPU cache for a whole step.
_CHUNK_BYTES = 1 << 17


class Optimizer(ABC):
    """Base optimizer. All state is stored in one flat array so that Spark can pass it between jobs."""

    def initial_state(self, weights: np.ndarray) -> np.ndarray:
        """Return the optimizer state before the first step."""
        return np.zeros(0, weights.dtype)

    @abstractmethod
    def step(
        self, weights: np.ndarray, gradient: np.ndarray, state: np.ndarray, step_no: int
    ) -> None:
        """Update the weights and state in place. ``step_no`` is 1-based, and the gradient may be overwritten."""

    def stepper(self, weights: np.ndarray, state: np.ndarray) -> Stepper:
        """Return a reusable ``step`` function bound to the given weights and state arrays."""
        return lambda gradient, step_no: self.step(weights, gradient, state, step_no)


@dataclass(frozen=True)
class GradientDescent(Optimizer):
    """Plain gradient descent with a fixed learning rate."""

    rate: float

    def step(
        self, weights: np.ndarray, gradient: np.ndarray, state: np.ndarray, step_no: int
    ) -> None:
        weights -= self.rate * gradient


@dataclass(frozen=True)
class Adam(Optimizer):
    """Adam with the bias correction folded into the learning rate (Kingma and Ba, 2015, end of section 2)."""

    rate: float = 0.0001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8

    def initial_state(self, weights: np.ndarray) -> np.ndarray:
        return np.zeros(2 * len(weights), weights.dtype)

    def step(
        self, weights: np.ndarray, gradient: np.ndarray, state: np.ndarray, step_no: int
    ) -> None:
        self._stepper(weights, state)(gradient, step_no)

    def stepper(self, weights: np.ndarray, state: np.ndarray) -> Stepper:
        is_overridden = type(self).step is not Adam.step
        return (
            super().stepper(weights, state)
            if is_overridden
            else self._stepper(weights, state)
        )

    def _stepper(self, weights: np.ndarray, state: np.ndarray) -> Stepper:
        # Both moments are stored without their (1 - beta) factors, which saves two passes over the weights.
        first_moments = state[: len(weights)]
        second_moments = state[len(weights) :]
        chunk_size = _CHUNK_BYTES // weights.itemsize
        spans = [
            slice(start, start + chunk_size)
            for start in range(0, len(weights), chunk_size)
        ]
        chunks = [
            (span, weights[span], first_moments[span], second_moments[span])
            for span in spans
        ]
        beta1 = np.array(self.beta1, state.dtype)
        beta2 = np.array(self.beta2, state.dtype)
        second_moment_scale = math.sqrt(1 - self.beta2)
        epsilon = self.epsilon / second_moment_scale

        def step(gradient: np.ndarray, step_no: int) -> None:
            bias_correction = math.sqrt(1 - self.beta2**step_no) / (
                1 - self.beta1**step_no
            )
            step_size = (
                self.rate * bias_correction * (1 - self.beta1) / second_moment_scale
            )
            for span, weight_chunk, first_moment, second_moment in chunks:
                update = gradient[span]
                first_moment *= beta1
                first_moment += update
                second_moment *= beta2
                second_moment += np.square(update, update)
                if step_no % _FLUSH_INTERVAL == 0:
                    first_moment[np.abs(first_moment) < _FLUSH_THRESHOLD] = 0
                    second_moment[
                        second_moment < np.finfo(second_moment.dtype).smallest_normal
                    ] = 0
                np.sqrt(second_moment, update)
                update += epsilon
                np.divide(first_moment, update, update)
                update *= step_size
                weight_chunk -= update

        return step
