"""A simple single-machine reference implementation of federated training, independent of the library code."""

import hashlib
import io
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from tests.support import read_input_rows


class Examples(NamedTuple):
    ids: np.ndarray
    pixels: np.ndarray
    labels: np.ndarray

    def take(self, rows):
        return Examples(self.ids[rows], self.pixels[rows], self.labels[rows])

    def __len__(self):
        return len(self.ids)


def load_pictures(data_dir, split):
    rows = sorted(
        read_input_rows(data_dir, f"x_{split}"), key=lambda row: row["row_id"]
    )
    return np.array([row["row_id"] for row in rows]), np.array(
        [row["pixels"] for row in rows]
    )


def load_examples(data_dir, split):
    ids, pixels = load_pictures(data_dir, split)
    rows = read_input_rows(data_dir, f"y_{split}")
    labels = {
        row["row_id"]: row["onehot"].index(1) for row in rows if 1 in row["onehot"]
    }
    has_label = np.array([row_id in labels for row_id in ids])
    return Examples(
        ids[has_label],
        pixels[has_label],
        np.array([labels[row_id] for row_id in ids[has_label]]),
    )


def load_exports(data_dir):
    """Load the labelled examples from all complete pairs of NPY files, ordered by directory and position."""
    arrays, images, labels = {}, [], []
    for row in read_input_rows(data_dir, "tensor_files"):
        with suppress(EOFError, ValueError):
            arrays[row["path"]] = np.load(io.BytesIO(row["content"]))
    for directory in sorted({path.rpartition("/")[0] for path in arrays}):
        for x, y in zip(
            arrays.get(f"{directory}/x.npy", ()), arrays.get(f"{directory}/y.npy", ())
        ):
            if 1 in y:
                images.append(x / 255 if x.dtype == np.uint8 else x.astype(float))
                labels.append(y.tolist().index(1))
    return Examples(np.arange(len(labels)), np.array(images), np.array(labels))


def load_weights(data_dir, model):
    rows = sorted(
        read_input_rows(data_dir, "model_weights"), key=lambda row: row["tensor"]
    )
    return {
        row["name"]: np.reshape(row["weights"], row["shape"])
        for row in rows
        if row["model"] == model
    }


def hash_order(examples, salt):
    return np.argsort(
        [
            hashlib.md5(f"1234:{salt}:{row_id}".encode()).hexdigest()
            for row_id in examples.ids
        ]
    )


def shard_by_label(examples, n_shards=8):
    return [
        examples.take(examples.labels % n_shards == shard) for shard in range(n_shards)
    ]


def shard_by_rank(examples, order, power=1, n_shards=8):
    ranks = np.argsort(order)
    return [
        examples.take(n_shards * ranks**power // len(examples) ** power == shard)
        for shard in range(n_shards)
    ]


def features(weights, pixels):
    """Extract image features by applying the convolution, max pooling and flatten layers."""
    conv_layers = [
        name.removesuffix("/kernel")
        for name, tensor in weights.items()
        if tensor.ndim == 4
    ]
    x = pixels
    for name in conv_layers:
        padded, kernel = (
            np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0))),
            weights[f"{name}/kernel"],
        )
        shifted = (
            padded[:, i : i + x.shape[1], j : j + x.shape[2]] @ kernel[i, j]
            for i in range(3)
            for j in range(3)
        )
        x = np.maximum(0, sum(shifted) + weights[f"{name}/bias"])
    if conv_layers:
        x = np.max([x[:, i::2, j::2] for i in range(2) for j in range(2)], axis=0)
    return x.reshape(len(x), -1)


def _dense_layers(weights):
    return [
        name.removesuffix("/kernel")
        for name, tensor in weights.items()
        if tensor.ndim == 2
    ]


def _forward(weights, pixels):
    inputs = [features(weights, pixels)]
    for name in _dense_layers(weights):
        logits = inputs[-1] @ weights[f"{name}/kernel"] + weights.get(f"{name}/bias", 0)
        inputs.append(np.maximum(0, logits))
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return inputs[:-1], exp_logits / exp_logits.sum(axis=1, keepdims=True)


def probabilities(weights, pixels):
    return _forward(weights, pixels)[1]


def evaluate(weights, examples, margin=1e-7):
    """Return the mean cross-entropy loss and the accuracy."""
    probs = probabilities(weights, examples.pixels)
    true_class_probs = probs[np.arange(len(examples)), examples.labels].clip(
        margin, 1 - margin
    )
    return (
        -np.log(true_class_probs).mean(),
        (probs.argmax(axis=1) == examples.labels).mean(),
    )


def compute_gradients(weights, examples):
    """Return the gradients of the dense layers and the number of correct predictions."""
    inputs, probs = _forward(weights, examples.pixels)
    error = (probs - np.eye(probs.shape[1])[examples.labels]) / len(examples)
    gradients = {}
    for name, layer_input in reversed(list(zip(_dense_layers(weights), inputs))):
        gradients[f"{name}/kernel"] = layer_input.T @ error
        if f"{name}/bias" in weights:
            gradients[f"{name}/bias"] = error.sum(axis=0)
        error = (error @ weights[f"{name}/kernel"].T) * (layer_input > 0)
    return gradients, (probs.argmax(axis=1) == examples.labels).sum()


class Adam:
    def __init__(self, rate=0.0001):
        self.rate = rate
        self.t = 0
        self.m = {}
        self.v = {}

    def step(self, weights, gradients):
        self.t += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
        for name, gradient in gradients.items():
            self.m[name] = 0.9 * self.m.get(name, 0) + 0.1 * gradient
            self.v[name] = 0.999 * self.v.get(name, 0) + 0.001 * gradient**2
        return weights | {
            name: weights[name] - rate * self.m[name] / (np.sqrt(self.v[name]) + 1e-8)
            for name in gradients
        }


def train_epoch(weights, optimizer, examples, batch_size):
    """Train for one epoch and return the weights and the accuracy, scoring each batch before its update."""
    n_correct = 0
    for start in range(0, len(examples), batch_size):
        gradients, batch_correct = compute_gradients(
            weights, examples.take(slice(start, start + batch_size))
        )
        weights = optimizer.step(weights, gradients)
        n_correct = n_correct + batch_correct
    return weights, n_correct / len(examples)


def train_validation_split(shard):
    return shard.take(slice(len(shard) * 9 // 10)), shard.take(
        slice(len(shard) * 9 // 10, None)
    )


def normalize(values):
    return (
        np.divide(values, sum(values))
        if sum(values)
        else np.full(len(values), 1 / len(values))
    )


def merge_deltas(weights, results, factors):
    return {
        name: tensor
        - sum(
            factor * (tensor - result[name]) for factor, result in zip(factors, results)
        )
        for name, tensor in weights.items()
    }


def norm(tensors):
    return np.sqrt(sum((tensor**2).sum() for tensor in tensors))


def train_federated(
    weights,
    shards,
    rounds=20,
    epochs=1,
    batch_size=128,
    blend=None,
    summed=False,
    shuffle=False,
    rate=1e-4,
):
    """Return the shared weights per round, from round 0. ``summed`` reuses each shard's optimizer and sums deltas."""
    shards = [shard for shard in shards if len(shard) > batch_size]
    train_sets = [
        train_validation_split(
            shard.take(hash_order(shard, "shuffle")) if shuffle else shard
        )[0]
        for shard in shards
    ]
    shard_optimizers = [Adam(rate) for _ in shards]
    history = [weights]
    for round_no in range(rounds):
        results, accuracies = [], []
        for train_set, shard_optimizer in zip(train_sets, shard_optimizers):
            local_weights = history[-1]
            optimizer = shard_optimizer if summed else Adam(rate)
            for epoch in range(round_no * epochs + 1, (round_no + 1) * epochs + 1):
                epoch_examples = (
                    train_set.take(hash_order(train_set, epoch))
                    if shuffle
                    else train_set
                )
                local_weights, accuracy = train_epoch(
                    local_weights, optimizer, epoch_examples, batch_size
                )
            results.append(local_weights)
            accuracies.append(accuracy)
        factors = np.ones(len(shards)) / (1 if summed else max(1, len(shards)))
        if blend and shards:
            factors = (
                blend[0] * normalize(accuracies)
                + blend[1] * normalize(list(map(len, shards)))
            ) / sum(blend)
        history.append(merge_deltas(history[-1], results, factors))
    return history


def train_stepwise(weights, shards, batch_size, epochs=1, rate=1e-4):
    """Return the shared weights and example count per step, from step 0, merging deltas after every batch."""
    shards = [shard for shard in shards if len(shard) > batch_size]
    optimizers = [Adam(rate) for _ in shards]
    steps = [(weights, 0)]
    for start in [*range(0, max(map(len, shards)), batch_size)] * epochs:
        batches = [
            (shard.take(slice(start, start + batch_size)), adam)
            for shard, adam in zip(shards, optimizers)
        ]
        results = [
            adam.step(weights, compute_gradients(weights, batch)[0])
            for batch, adam in batches
            if len(batch)
        ]
        weights = merge_deltas(weights, results, np.ones(len(results)))
        steps.append((weights, sum(len(batch) for batch, _ in batches)))
    return steps


def train_pooled(weights, examples, epochs, batch_size, rate=1e-4):
    """Return the weights per epoch, from epoch 0, using a single optimizer and reshuffling every epoch."""
    optimizer, history = Adam(rate), [weights]
    for epoch in range(1, epochs + 1):
        epoch_examples = examples.take(hash_order(examples, epoch))
        history.append(
            train_epoch(history[-1], optimizer, epoch_examples, batch_size)[0]
        )
    return history


def train_and_score_epoch(weights, optimizer, examples, batch_size):
    """Train for one epoch and return the weights and the probabilities predicted for each batch before its update."""
    probs = []
    for start in range(0, len(examples), batch_size):
        batch = examples.take(slice(start, start + batch_size))
        probs.append(probabilities(weights, batch.pixels))
        weights = optimizer.step(weights, compute_gradients(weights, batch)[0])
    return weights, np.concatenate(probs)


def metrics(probs, labels):
    """Return the mean of each built-in metric, keyed by name."""
    ranking = np.argsort(-probs, axis=1, kind="stable")
    return {
        "loss": -np.log(
            probs[np.arange(len(labels)), labels].clip(1e-7, 1 - 1e-7)
        ).mean(),
        "accuracy": (ranking[:, 0] == labels).mean(),
        "top5_accuracy": (ranking[:, :5] == labels[:, None]).any(axis=1).mean(),
        "mse": ((probs - np.eye(probs.shape[1])[labels]) ** 2).mean(),
    }


def backbone_features(data_dir, pixels):
    """Extract features from square images using the five blocks of the full-size backbone."""
    table = pq.read_table(f"{data_dir}/backbone_weights.parquet")
    tensors = zip(
        table["name"].to_pylist(), table["shape"].to_pylist(), table["weights"]
    )
    weights = {
        name: values.values.to_numpy().reshape(shape) for name, shape, values in tensors
    }
    for block in ((1, 2), (3, 4), (5, 6, 7), (8, 9, 10), (11, 12, 13)):
        names, size = [
            f"conv{n}/{param}" for n in block for param in ("kernel", "bias")
        ], pixels.shape[1] // 2
        pixels = features({name: weights[name] for name in names}, pixels).reshape(
            len(pixels), size, size, -1
        )
    return pixels.reshape(len(pixels), -1)
