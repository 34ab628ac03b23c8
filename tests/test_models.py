"""Tests for gradients, optimizers and model persistence."""

import numpy as np
import pytest

from shardlearn.models import learner
from shardlearn.models.layers import Conv, Dense, Flatten, MaxPool, Relu
from shardlearn.models.learner import Learner, Model
from shardlearn.models.network import (
    Network,
    as_backbone,
    build_dense_head,
    set_trainable,
    split_frozen,
    stack_models,
)
from shardlearn.models.optimizers import Adam
from shardlearn.queries.inputs import load_stored_backbone
from shardlearn.sources.model_store import save_model

CONV_NETWORK = Network(
    (4, 6, 2),
    (
        *(
            Conv("conv1", (3, 3, 2, 3)),
            Relu(),
            Conv("conv2", (3, 1, 3, 2)),
            Relu(),
            MaxPool(),
            Flatten(),
        ),
        *(Dense("dense1", (12, 5), use_bias=False), Relu(), Dense("out", (5, 3))),
    ),
)


def random_model(network=CONV_NETWORK):
    return Model(
        network, np.random.default_rng(1).normal(scale=0.5, size=network.n_weights)
    )


def random_batch(n_features):
    return np.random.default_rng(2).random((6, n_features)), np.arange(6) % 3


@pytest.mark.parametrize("model", [random_model()])
def test_gradients_match_finite_differences(model):
    model_learner, (features, labels) = model.learner, random_batch(
        model.learner.n_features
    )

    def compute_loss(weights):
        return model_learner.losses(
            model_learner.scores(weights, features), labels
        ).mean()

    perturbations = 1e-6 * np.eye(len(model.weights))
    expected = [
        (compute_loss(model.weights + delta) - compute_loss(model.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        model_learner.gradient(model.weights, features, labels)[0], expected, atol=1e-7
    )


def test_frozen_layers_have_zero_gradient_at_any_depth():
    model = set_trainable(random_model(), ["conv1", "dense1"], trainable=False)
    gradient, _ = model.learner.gradient(model.weights, *random_batch(48))
    layers_with_gradient = {
        name.partition("/")[0]
        for name, tensor in model.learner.tensors(gradient).items()
        if tensor.any()
    }
    assert layers_with_gradient == {"conv2", "out"}
    with pytest.raises(ValueError, match="conv9"):
        set_trainable(model, ["conv9"])


def test_split_frozen_preserves_predictions():
    model = set_trainable(random_model(), ["conv1"], trainable=False)
    frozen, trainable = split_frozen(model)
    features, _ = random_batch(48)
    activations = as_backbone(frozen)(features).reshape(6, -1)
    np.testing.assert_array_equal(
        trainable.probabilities(activations), model.probabilities(features)
    )
    assert stack_models(frozen, trainable).learner == model.learner


def test_first_adam_step_moves_against_gradient_by_learning_rate():
    adam, weights = Adam(rate=0.1), np.ones(3)
    adam.step(weights, np.array([5.0, -0.02, 0.0]), adam.initial_state(weights), 1)
    assert weights == pytest.approx([0.9, 1.1, 1.0], abs=1e-5)


def test_clips_evaluation_loss_but_not_training_loss():
    network = Network((1,), (Dense("out", (1, 2), use_bias=False),))
    scores = network.scores(np.array([0.0, 1000.0]), np.ones((1, 1)))
    labels = np.array([0])
    assert network.losses(scores, labels) == pytest.approx([1000])
    assert network.test_losses(scores, labels) == pytest.approx([-np.log(1e-7)])


def test_rejects_model_without_loss_function():
    class LearnerWithoutLoss(Learner):
        n_features = scores = gradient = None

    with pytest.raises(TypeError, match="losses"):
        LearnerWithoutLoss()
    with pytest.raises(TypeError, match="loss"):
        Model(object(), np.zeros(1))


def test_rejects_weights_exceeding_task_size_limit(monkeypatch):
    monkeypatch.setattr(learner, "MAX_WEIGHT_BYTES", 100)
    with pytest.raises(ValueError, match="exceed"):
        random_model()


def test_full_size_classifier_matches_published_parameter_count(spark, small_tables):
    backbone = set_trainable(
        load_stored_backbone(spark, small_tables), ["conv12", "conv13"]
    )
    model = stack_models(
        backbone, build_dense_head(7 * 7 * 512, (256, 256), n_classes=1066, seed=0)
    )
    assert len(model.weights) == 21_477_226
    assert len(split_frozen(model)[1].weights) == 11_482_154
