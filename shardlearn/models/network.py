"""The built-in learner, a sequential network with a softmax output, and helpers to freeze, split and extend it."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

import numpy as np

from shardlearn.models.dense_descent import DenseDescent
from shardlearn.models.layers import Dense, Flatten, Layer, Relu, Tensors, WeightedLayer
from shardlearn.models.learner import BatchGradient, Descent, Learner, Model, Step

# Reported losses clip probabilities to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-7

Backbone = Callable[[np.ndarray], np.ndarray]

# In double precision, logits below this magnitude can be exponentiated safely without subtracting the maximum.
_MAX_SAFE_LOGIT = 300
_ones = cache(np.ones)


@dataclass(frozen=True)
class Network(Learner):
    """A sequential network trained with cross-entropy loss. Its scores are log-probabilities."""

    input_shape: tuple[int, ...]
    layers: tuple[Layer, ...]

    @property
    def n_features(self) -> int:
        return math.prod(self.input_shape)

    @property
    def n_weights(self) -> int:
        """The length of the weight vector."""
        return sum(
            math.prod(shape)
            for layer in self.layers
            for shape in layer.tensor_shapes.values()
        )

    @cached_property
    def first_learning_layer(self) -> int:
        """The index of the first trainable layer, or 0 if there is none."""
        return next(
            (depth for depth, layer in enumerate(self.layers) if layer.learns), 0
        )

    def tensors(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return views of the weight vector keyed by tensor name, in layer order."""
        layers = zip(self.layers, self._by_layer(weights))
        return {
            name: tensor
            for layer, tensors in layers
            for name, tensor in zip(layer.tensor_shapes, tensors)
        }

    def outputs(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Run a forward pass on flat features and return the last layer's output."""
        activations = features.reshape(len(features), *self.input_shape)
        for layer, tensors in zip(self.layers, self._by_layer(weights)):
            activations = layer.forward(tensors, activations)
        return activations

    def scores(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        return _log_softmax(self.outputs(weights, features))

    def losses(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return -scores[np.arange(len(labels)), labels]

    def test_losses(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self.losses(scores, labels).clip(
            -math.log(1 - PROBABILITY_EPSILON), -math.log(PROBABILITY_EPSILON)
        )

    def gradient(
        self, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._backpropagation(weights)(features, labels)

    def gradient_at(self, weights: np.ndarray) -> BatchGradient:
        is_overridden = type(self).gradient is not Network.gradient
        return (
            super().gradient_at(weights)
            if is_overridden
            else self._backpropagation(weights)
        )

    def descent(self, weights: np.ndarray, batch_size: int, step: Step) -> Descent:
        layers = [layer for layer in self.layers if layer != Flatten()]
        dense_layers = layers[::2]
        activation_layers = layers[1::2]
        is_dense = all(
            type(layer) is Dense and layer.learns and layer.use_bias
            for layer in dense_layers
        )
        is_relu_stack = (
            type(self) is Network
            and dense_layers
            and activation_layers == [Relu()] * (len(dense_layers) - 1)
        )
        if is_dense and is_relu_stack and weights.dtype == np.float64:
            return DenseDescent(
                [layer.kernel_shape for layer in dense_layers],
                weights,
                batch_size,
                step,
            )
        return super().descent(weights, batch_size, step)

    def _backpropagation(self, weights: np.ndarray) -> BatchGradient:
        gradient = np.empty_like(weights)
        first_trainable = self.first_learning_layer
        layer_views = list(
            zip(self.layers, self._by_layer(weights), self._by_layer(gradient))
        )
        frozen_grads = [
            tensor
            for layer, _, gradients in layer_views
            if not layer.learns
            for tensor in gradients
        ]

        def compute_gradient(
            features: np.ndarray, labels: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            activations = [features.reshape(len(features), *self.input_shape)]
            for layer, tensors, _ in layer_views:
                activations.append(layer.forward(tensors, activations[-1]))
            scores, grad_output = _log_probs_and_gradient(activations.pop(), labels)
            for depth in range(len(layer_views) - 1, first_trainable - 1, -1):
                (layer, tensors, gradients), inputs = (
                    layer_views[depth],
                    activations.pop(),
                )
                if layer.learns:
                    layer.write_gradients(gradients, inputs, grad_output)
                if depth > first_trainable:
                    grad_output = layer.backward(tensors, inputs, grad_output)
            for tensor in frozen_grads:
                tensor.fill(0)
            return gradient, scores

        return compute_gradient

    def _by_layer(self, vector: np.ndarray) -> list[Tensors]:
        return [
            [vector[span].reshape(shape) for span, shape in layer_spans]
            for layer_spans in self._spans
        ]

    @cached_property
    def _spans(self) -> list[list[tuple[slice, tuple[int, ...]]]]:
        spans, end = [], 0
        for layer in self.layers:
            spans.append([])
            for shape in layer.tensor_shapes.values():
                start, end = end, end + math.prod(shape)
                spans[-1].append((slice(start, end), shape))
        return spans


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _log_probs_and_gradient(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-probabilities and the gradient of the mean cross-entropy with respect to the logits."""
    label_indices = np.arange(len(labels)), labels
    if logits.dtype == np.float64 and np.abs(logits).max(initial=0) < _MAX_SAFE_LOGIT:
        grad_logits = np.exp(logits)
        exp_sums = grad_logits.dot(_ones(logits.shape[1]))[:, None]
        log_probs = logits - np.log(exp_sums)
        grad_logits /= exp_sums
    else:
        log_probs = _log_softmax(logits)
        grad_logits = np.exp(log_probs)
    grad_logits[label_indices] -= 1
    grad_logits /= len(labels)
    return log_probs, grad_logits


def build_dense_head(
    n_features: int, hidden: Sequence[int], n_classes: int, seed: int
) -> Model:
    """Build ReLU layers of the given widths and an output layer, with Glorot-uniform kernels and zero biases."""
    widths = [n_features, *hidden]
    layers: list[Layer] = []
    for index, shape in enumerate(zip(widths, hidden), start=1):
        layers += [Dense(f"dense{index}", shape), Relu()]
    network = Network((n_features,), (*layers, Dense("out", (widths[-1], n_classes))))
    weights = np.zeros(network.n_weights)
    rng = np.random.default_rng(seed)
    for tensor in network.tensors(weights).values():
        if tensor.ndim == 2:
            limit = math.sqrt(6 / sum(tensor.shape))
            tensor[:] = rng.uniform(-limit, limit, tensor.shape)
    return Model(network, weights)


def split_model(model: Model, depth: int) -> tuple[Model, Model]:
    """Split a model into its first ``depth`` layers and the remaining layers."""
    network = model.learner
    base = Network(network.input_shape, network.layers[:depth])
    base_weights, head_weights = np.split(model.weights, [base.n_weights])
    head_input_shape = base.outputs(
        base_weights, np.zeros((1, network.n_features))
    ).shape[1:]
    return Model(base, base_weights), Model(
        Network(head_input_shape, network.layers[depth:]), head_weights
    )


def stack_models(base: Model, head: Model) -> Model:
    """Stack two models into one network; the inverse of ``split_model``."""
    network = Network(
        base.learner.input_shape, base.learner.layers + head.learner.layers
    )
    return Model(network, np.concatenate([base.weights, head.weights]))


def split_frozen(model: Model) -> tuple[Model | None, Model]:
    """Split a model into its leading frozen layers (None if there are none) and the trainable remainder."""
    if isinstance(model.learner, Network):
        frozen, trainable = split_model(model, model.learner.first_learning_layer)
        if len(frozen.weights):
            return frozen, trainable
    return None, model


def convolutional_base(model: Model) -> Model:
    """Return the submodel before the ``Flatten`` layer."""
    return split_model(model, model.learner.layers.index(Flatten()))[0]


def as_backbone(model: Model) -> Backbone:
    """Return the network as a picklable function from flat features to outputs."""
    return partial(model.learner.outputs, model.weights)


def with_new_head(
    model: Model, hidden: Sequence[int], n_classes: int, seed: int
) -> Model:
    """Replace all layers after ``Flatten`` with an untrained dense head."""
    base, head = split_model(model, model.learner.layers.index(Flatten()) + 1)
    return stack_models(
        base, build_dense_head(head.learner.n_features, hidden, n_classes, seed)
    )


def with_new_output(model: Model, n_classes: int, seed: int) -> Model:
    """Replace the last layer with an untrained output layer for ``n_classes`` classes."""
    base, output = split_model(model, len(model.learner.layers) - 1)
    return stack_models(
        base, build_dense_head(output.learner.n_features, (), n_classes, seed)
    )


def set_trainable(
    model: Model, layer_names: Collection[str], trainable: bool = True
) -> Model:
    """Return a model with the named layers frozen or unfrozen."""
    network = model.learner
    layers_by_name = {
        layer.name: layer
        for layer in network.layers
        if isinstance(layer, WeightedLayer)
    }
    if unknown := set(layer_names) - set(layers_by_name):
        raise ValueError(f"The model has no layers named {sorted(unknown)}")
    updated = {
        layers_by_name[name]: replace(layers_by_name[name], trainable=trainable)
        for name in layer_names
    }
    return Model(
        replace(
            network, layers=tuple(updated.get(layer, layer) for layer in network.layers)
        ),
        model.weights,
    )
