"""Tests that scoring queries using stored models match a reference NumPy forward pass."""

from collections import Counter

import numpy as np
import pytest

from shardlearn.queries import streams
from tests import brute_force as brute
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def saved(medium_tables):
    return brute.load_weights(medium_tables, "saved")


@pytest.fixture(scope="module")
def held_out(medium_tables):
    return brute.load_examples(medium_tables, "test")


@pytest.fixture
def check(spark, medium_tables):
    return lambda query, expected: assert_same_rows(
        query(spark, medium_tables), expected
    )


def reference_predictions(data_dir, split, weights):
    ids, pixels = brute.load_pictures(data_dir, split)
    probabilities = brute.probabilities(weights, pixels)
    return list(zip(ids, probabilities.argmax(axis=1), probabilities.max(axis=1)))


def reference_label_metrics(weights, examples):
    predicted = brute.probabilities(weights, examples.pixels).argmax(axis=1)
    for label in np.unique(examples.labels):
        label_mask = examples.labels == label
        error_counts = Counter(predicted[label_mask & (predicted != label)])
        confused_with = min(
            error_counts,
            key=lambda predicted_label: (
                -error_counts[predicted_label],
                predicted_label,
            ),
            default=None,
        )
        loss = brute.evaluate(weights, examples.take(label_mask))[0]
        yield label, label_mask.sum(), label_mask.sum() - error_counts.total(), (
            predicted == label
        ).sum(), loss, confused_with


def test_stream_predict_classes(check, medium_tables, saved):
    check(
        streams.stream_predict_classes,
        reference_predictions(medium_tables, "test", saved),
    )


def test_stream_evaluate(check, saved, held_out):
    expected = [
        (label, n, n_correct, loss)
        for label, n, n_correct, _, loss, _ in reference_label_metrics(saved, held_out)
    ]
    check(streams.stream_evaluate, expected)
