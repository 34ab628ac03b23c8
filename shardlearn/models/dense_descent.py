"""Mini-batch gradient descent for dense ReLU networks, using preallocated buffers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shardlearn.models.learner import Step

# Softmax denominators lose no precision while their squares, and those of their reciprocals, stay below this limit.
_MAX_SAFE_SQUARE = 1e260


class DenseDescent:
    """A double-precision ``Descent`` for dense layers that are all trainable and have a bias.

    Each bias follows its kernel in the weight vector, so the two form one augmented matrix. With a column of ones
    appended to the inputs, a layer's output and its gradient each take a single matrix multiplication.
    """

    def __init__(
        self,
        kernel_shapes: Sequence[tuple[int, ...]],
        weights: np.ndarray,
        batch_size: int,
        step: Step,
    ):
        self._batch_size, self._step = batch_size, step
        self._gradient = np.empty_like(weights)
        self._matrices = _matrices(weights, kernel_shapes)
        self._gradients = _matrices(self._gradient, kernel_shapes)
        self._ones = np.ones(kernel_shapes[-1][1])
        self._allocate_rows(0)
        self._allocate_batch(0)

    def __call__(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        n_rows = len(labels)
        if n_rows > len(self._inputs):
            self._allocate_rows(n_rows)
        self._inputs[:n_rows, :-1] = features
        tail_start = n_rows - n_rows % self._batch_size
        for rows, size in (
            (slice(tail_start), self._batch_size),
            (slice(tail_start, n_rows), n_rows - tail_start),
        ):
            if len(labels[rows]):
                self._take_steps(rows, labels[rows], size)
        scores = self._logits[:n_rows]
        scores -= np.log(self._totals[:n_rows, None])
        return scores

    def _allocate_rows(self, n_rows: int) -> None:
        """Allocate per-example buffers for inputs, targets, logits and softmax denominators."""
        self._inputs, self._totals = np.ones(
            (n_rows, len(self._matrices[0]))
        ), np.empty(n_rows)
        self._targets, self._logits = np.zeros((2, n_rows, len(self._ones)))

    def _allocate_batch(self, size: int) -> None:
        """Allocate per-batch buffers for hidden activations (with a bias column), ReLU masks and logit gradients."""
        shapes = [(size, len(matrix)) for matrix in self._matrices[1:]]
        self._hidden = [(np.empty(shape), np.empty(shape, bool)) for shape in shapes]
        self._slope = np.empty((size, len(self._ones)))

    def _take_steps(self, rows: slice, labels: np.ndarray, size: int) -> None:
        if size != len(self._slope):
            self._allocate_batch(size)
        grad_logits = self._slope
        ones = self._ones
        example_weight = np.array(1 / size)
        scales = np.empty(size)
        scale_column = scales[:, None]
        label_indices = (np.arange(len(labels)), labels)
        self._targets[rows][label_indices] = example_weight
        buffers = self._inputs, self._targets, self._logits, self._totals
        batches = [
            buffer[rows].reshape(-1, size, *buffer.shape[1:]) for buffer in buffers
        ]
        with np.errstate(over="ignore", divide="ignore"):
            for inputs, targets, logits, exp_sums in zip(*batches):
                self._forward(inputs).dot(self._matrices[-1], logits)
                np.divide(
                    example_weight,
                    np.exp(logits, grad_logits).dot(ones, exp_sums),
                    scales,
                )
                if not exp_sums.dot(exp_sums) + scales.dot(scales) < _MAX_SAFE_SQUARE:
                    logits -= logits.max(axis=1, keepdims=True)
                    np.divide(
                        example_weight,
                        np.exp(logits, grad_logits).dot(ones, exp_sums),
                        scales,
                    )
                grad_logits *= scale_column
                grad_logits -= targets
                np.matmul(inputs.T, self._backward(grad_logits), self._gradients[0])
                self._step(self._gradient)
        self._targets[rows][label_indices] = 0

    def _forward(self, inputs: np.ndarray) -> np.ndarray:
        """Run the hidden layers and return the output layer's inputs."""
        for depth, (outputs, _) in enumerate(self._hidden):
            np.matmul(inputs, self._matrices[depth], outputs[:, :-1])
            outputs[:, -1] = 1
            inputs = outputs.clip(0, np.inf, outputs)
        return inputs

    def _backward(self, grad_output: np.ndarray) -> np.ndarray:
        """Write the weight gradients of all layers but the first, and return the first layer's output gradient.

        Each layer's output gradient overwrites its activations, which are still in the CPU cache.
        """
        for depth in range(len(self._hidden), 0, -1):
            activations, relu_mask = self._hidden[depth - 1]
            np.greater(activations, 0, relu_mask)
            np.matmul(activations.T, grad_output, self._gradients[depth])
            grad_output = np.matmul(
                grad_output, self._matrices[depth][:-1].T, activations[:, :-1]
            )
            activations *= relu_mask
        return grad_output


def _matrices(
    vector: np.ndarray, kernel_shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    end_offsets = np.cumsum(
        [(n_inputs + 1) * n_outputs for n_inputs, n_outputs in kernel_shapes]
    )
    return [
        part.reshape(-1, shape[1])
        for part, shape in zip(np.split(vector, end_offsets), kernel_shapes)
    ]
