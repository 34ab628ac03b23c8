"""Check that training queries match a single-machine reference implementation or meet accuracy and loss thresholds."""

import math
from itertools import pairwise

import numpy as np
import pytest

from shardlearn.queries import builds_sql, training
from tests import brute_force as brute
from tests.support import assert_same_rows, run_sql, read_input_rows

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def train(small_tables):
    return brute.load_examples(small_tables, "train")


@pytest.fixture(scope="module")
def held_out(small_tables):
    return brute.load_examples(small_tables, "test")


@pytest.fixture(scope="module")
def models(small_tables):
    return {
        name: brute.load_weights(small_tables, name)
        for name in ("start", "saved", "linear")
    }


@pytest.fixture
def check(spark, small_tables):
    return lambda query, expected: assert_same_rows(
        query(spark, small_tables), expected, TOLERANCE
    )


def count_training_examples_per_round(shards, batch_size):
    return sum(len(shard) * 9 // 10 for shard in shards if len(shard) > batch_size)


def evaluate_runs(runs, held_out):
    return [
        (key, round_no, *brute.evaluate(weights, held_out))
        for key, versions in runs.items()
        for round_no, weights in enumerate(versions)
    ]


def test_federated_fit(spark, medium_tables):
    shards = brute.shard_by_label(brute.load_examples(medium_tables, "train"))
    assert min(map(len, shards)) > 128
    versions = brute.train_federated(
        brute.load_weights(medium_tables, "start"), shards, blend=(1, 0), shuffle=True
    )
    n = count_training_examples_per_round(shards, 128)
    held_out = brute.load_examples(medium_tables, "test")
    expected = [
        (r, n if r else 0, *brute.evaluate(w, held_out)) for r, w in enumerate(versions)
    ]
    assert_same_rows(training.federated_fit(spark, medium_tables), expected, TOLERANCE)


def test_multi_metric_fit(check, models, train, held_out):
    shards = [shard for shard in brute.shard_by_label(train) if len(shard) > 128]
    expected = []
    versions = brute.train_federated(
        models["start"], shards, blend=(1, 0), shuffle=True
    )
    for round_no, (initial_weights, merged_weights) in enumerate(
        pairwise(versions), start=1
    ):
        test_outputs = (
            brute.probabilities(merged_weights, held_out.pixels),
            held_out.labels,
        )
        outputs_by_split = {"train": [], "validation": [], "test": [test_outputs]}
        for shard in shards:
            train_set, val_set = brute.train_validation_split(
                shard.take(brute.hash_order(shard, "shuffle"))
            )
            train_set = train_set.take(brute.hash_order(train_set, round_no))
            weights, predictions = brute.train_and_score_epoch(
                initial_weights, brute.Adam(), train_set, 128
            )
            outputs_by_split["train"].append((predictions, train_set.labels))
            outputs_by_split["validation"].append(
                (brute.probabilities(weights, val_set.pixels), val_set.labels)
            )
        for split, outputs in outputs_by_split.items():
            predictions, labels = map(np.concatenate, zip(*outputs))
            metrics = brute.metrics(predictions, labels)
            expected += [
                (round_no, split, name, len(labels), value)
                for name, value in metrics.items()
            ]
    check(training.multi_metric_fit, expected)


def test_fit_from_tensor_files(spark, medium_tables):
    shards = brute.shard_by_label(brute.load_exports(medium_tables))
    versions = brute.train_federated(
        brute.load_weights(medium_tables, "start"), shards, batch_size=32, blend=(1, 0)
    )
    n = count_training_examples_per_round(shards, 32)
    held_out = brute.load_examples(medium_tables, "test")
    assert n > 0
    expected = [
        (r, n if r else 0, *brute.evaluate(w, held_out)) for r, w in enumerate(versions)
    ]
    assert_same_rows(
        training.fit_from_tensor_files(spark, medium_tables), expected, TOLERANCE
    )


def test_resume_async_fit(check, models, train, held_out):
    shards = brute.shard_by_label(train)
    versions = brute.train_federated(
        models["linear"], shards, batch_size=32, summed=True
    )
    n = count_training_examples_per_round(shards, 32)
    expected = [
        (e, 1 if e <= 10 else 2, n if e else 0, *brute.evaluate(w, held_out))
        for e, w in enumerate(versions)
    ]
    check(training.resume_async_fit, expected)


def test_resume_pooled_fit(check, models, train, held_out):
    batch_size = 256
    assert len(train) > 4 * batch_size
    steps = math.ceil(len(train) / batch_size)
    expected = [
        (
            e,
            1 if e <= 25 else 2,
            len(train) if e else 0,
            batch_size,
            e * steps,
            *brute.evaluate(w, held_out),
        )
        for e, w in enumerate(
            brute.train_pooled(models["start"], train, 50, batch_size)
        )
    ]
    check(training.resume_pooled_fit, expected)


def test_async_epoch_fit(check, models, train, held_out):
    shards = brute.shard_by_label(train)
    versions = brute.train_federated(
        models["start"], shards, batch_size=32, summed=True
    )
    n = count_training_examples_per_round(shards, 32)
    check(
        training.async_epoch_fit,
        [
            (e, n if e else 0, *brute.evaluate(w, held_out))
            for e, w in enumerate(versions)
        ],
    )


def test_async_batch_fit(check, models, train, held_out):
    steps = brute.train_stepwise(
        models["linear"],
        brute.shard_by_label(train),
        max(32, math.ceil(len(train) / 100)),
    )
    check(
        training.async_batch_fit,
        [(step, n, *brute.evaluate(w, held_out)) for step, (w, n) in enumerate(steps)],
    )


def test_resume_federated_fit_matches_uninterrupted_run(check, models, train, held_out):
    versions = brute.train_federated(
        models["linear"], brute.shard_by_label(train), blend=(0, 1)
    )
    expected = [
        (r, 1 if r <= 10 else 2, *brute.evaluate(w, held_out))
        for r, w in enumerate(versions)
    ]
    check(training.resume_federated_fit, expected)


def test_pooled_gradient_fit(check, models, train, held_out):
    weights, expected = models["linear"], []
    for step in range(11):
        train_loss = brute.evaluate(weights, train, margin=0)[0]
        expected.append(
            (
                step,
                train_loss,
                brute.norm(weights.values()),
                *brute.evaluate(weights, held_out),
            )
        )
        gradients, _ = brute.compute_gradients(weights, train)
        weights = {name: tensor - gradients[name] for name, tensor in weights.items()}
    check(training.pooled_gradient_fit, expected)


def test_local_updates(check, models, train):
    expected = []
    for shard_id, shard in enumerate(brute.shard_by_label(train)):
        gradients, n_correct = brute.compute_gradients(models["linear"], shard)
        expected += [
            (
                shard_id,
                tensor_index,
                position,
                len(shard),
                n_correct / len(shard),
                delta,
            )
            for tensor_index, name in enumerate(models["linear"])
            for position, delta in enumerate(gradients[name].flat)
        ]
    check(training.local_updates, expected)


def test_federated_round(check, models, train, held_out):
    initial_weights = models["linear"]
    local_weights = []
    reports = []
    for shard_id, shard in enumerate(brute.shard_by_label(train)):
        (train_set, val_set), weights, adam = (
            brute.train_validation_split(shard),
            initial_weights,
            brute.Adam(),
        )
        for _ in range(10):
            weights, accuracy = brute.train_epoch(weights, adam, train_set, 32)
        delta_norm = brute.norm(
            initial_weights[name] - weights[name] for name in initial_weights
        )
        local_weights.append(weights)
        reports.append(
            (
                shard_id,
                len(shard),
                accuracy,
                brute.evaluate(weights, val_set)[1],
                delta_norm,
            )
        )
    test_metrics = brute.evaluate(
        brute.merge_deltas(initial_weights, local_weights, [1 / 8] * 8), held_out
    )
    check(training.federated_round, [(*report, *test_metrics) for report in reports])


def test_federated_round_embeddings(check, small_tables):
    rows = [
        row
        for row in read_input_rows(small_tables, "embeddings")
        if row["embedding"] and row["label"] is not None
    ]
    vectors = brute.Examples(
        *(
            np.array([row[name] for row in rows])
            for name in ("vec_id", "embedding", "label")
        )
    )
    weights = {
        "out/kernel": np.array(
            [
                [((c * 64 + j) * 37 % 101 - 50) / 100 for c in range(10)]
                for j in range(64)
            ]
        )
    }
    shards = brute.shard_by_label(vectors.take(vectors.ids % 5 != 0))
    updates = [brute.compute_gradients(weights, shard) for shard in shards]
    sizes = list(map(len, shards))
    deltas = [gradients["out/kernel"] for gradients, _ in updates]
    accuracies = [n_correct / size for (_, n_correct), size in zip(updates, sizes)]
    factors = (brute.normalize(accuracies) + brute.normalize(sizes)) / 2
    merged_weights = {
        "out/kernel": weights["out/kernel"] - np.tensordot(factors, deltas, 1)
    }
    test_metrics = brute.evaluate(merged_weights, vectors.take(vectors.ids % 5 == 0))
    reports = zip(range(8), sizes, accuracies, factors, map(np.linalg.norm, deltas))
    check(
        training.federated_round_embeddings,
        [(*report, *test_metrics) for report in reports],
    )


def test_custom_learner_fit(check, train, held_out):
    def build_features_and_targets(examples):
        features = examples.pixels.reshape(len(examples), -1) - 0.5
        return (
            np.column_stack([features, np.ones(len(features))]),
            np.eye(42)[examples.labels],
        )

    def train_two_steps(coefs, shard):
        x, y = build_features_and_targets(shard)
        for _ in range(2):
            coefs = coefs - 0.5 * x.T @ (x @ coefs - y) / len(x)
        return coefs

    coefs, (x_test, y_test), expected = (
        np.zeros((49, 42)),
        build_features_and_targets(held_out),
        [],
    )
    for round_no in range(6):
        scores = x_test @ coefs
        accuracy = (scores.argmax(axis=1) == held_out.labels).mean()
        expected.append(
            (round_no, ((scores - y_test) ** 2).sum(axis=1).mean() / 2, accuracy)
        )
        coefs = sum(
            train_two_steps(coefs, shard) * len(shard) / len(train)
            for shard in brute.shard_by_label(train)
        )
    check(training.custom_learner_fit, expected)


def test_warm_start_fit(spark, small_tables, models, train):
    saved_weights = models["saved"]
    final_weights = brute.train_federated(
        saved_weights, brute.shard_by_label(train), rounds=5, blend=(0, 1)
    )[-1]
    expected = [
        (
            tensor_index,
            name,
            np.linalg.norm(tensor),
            np.linalg.norm(tensor - saved_weights[name]),
        )
        for tensor_index, (name, tensor) in enumerate(final_weights.items())
    ]
    result_df = training.warm_start_fit(spark, small_tables)
    assert_same_rows(result_df, expected, TOLERANCE)
    assert all(
        (row.change_l2 == 0) == row.name.startswith("conv")
        for row in result_df.collect()
    )


def test_shard_learning_curves(spark, small_tables, models, train):
    shards = {
        shard_id: shard
        for shard_id, shard in enumerate(brute.shard_by_label(train))
        if len(shard) > 128
    }
    expected = []
    for round_no, initial_weights in enumerate(
        brute.train_federated(models["linear"], shards.values(), blend=(1, 0))[:-1],
        start=1,
    ):
        reports = []
        for shard_id, shard in shards.items():
            train_set, val_set = brute.train_validation_split(shard)
            weights, predictions = brute.train_and_score_epoch(
                initial_weights, brute.Adam(), train_set, 128
            )
            train_metrics = [
                brute.metrics(predictions, train_set.labels)[name]
                for name in ("accuracy", "loss")
            ]
            val_loss, val_accuracy = brute.evaluate(weights, val_set, margin=0)
            delta_norm = brute.norm(
                initial_weights[name] - weights[name] for name in initial_weights
            )
            reports.append(
                (
                    round_no,
                    shard_id,
                    len(shard),
                    len(train_set),
                    *train_metrics,
                    val_accuracy,
                    val_loss,
                    delta_norm,
                )
            )
        expected += [
            (*report, factor)
            for report, factor in zip(
                reports, brute.normalize([row[4] for row in reports])
            )
        ]
    assert_same_rows(
        training.shard_learning_curves(spark, small_tables), expected, TOLERANCE
    )


def test_even_shards_fit_meets_metric_thresholds(spark, medium_tables):
    curve = training.federated_fit_even_shards(spark, medium_tables).collect()
    sizes = map(len, np.array_split(brute.load_examples(medium_tables, "train").ids, 8))
    assert [row.n_trained for row in curve] == [0] + [
        sum(size * 9 // 10 for size in sizes)
    ] * 20
    assert curve[20].test_accuracy >= 0.3
    assert curve[20].test_loss < 0.8 * curve[0].test_loss


def test_rebalanced_fit_balances_shards_and_meets_metric_thresholds(
    spark, medium_tables
):
    curve = training.rebalanced_fit(spark, medium_tables).collect()
    n = len(brute.load_examples(medium_tables, "train"))
    for row in curve:
        assert row.n_examples == n
        assert [row.min_shard_size, row.max_shard_size] == pytest.approx(
            [n / 4] * 2, abs=1 + 2.5 * math.sqrt(n)
        )
    assert curve[20].test_accuracy >= 0.5
    assert curve[20].test_loss < 0.8 * curve[0].test_loss


def test_pooled_fit_uses_all_examples_and_meets_metric_thresholds(spark, medium_tables):
    curve = training.pooled_fit(spark, medium_tables).collect()
    n = len(brute.load_examples(medium_tables, "train"))
    assert [row.n_trained for row in curve] == [0] + [n] * 50
    assert {row.batch_size for row in curve} == {math.ceil(n / 4)}
    assert curve[50].test_accuracy >= 0.7
    assert curve[50].test_loss < 1.2


def test_hogwild_fit_meets_metric_thresholds(spark, medium_tables):
    curve = training.hogwild_fit(spark, medium_tables).collect()
    sizes = map(len, np.array_split(brute.load_examples(medium_tables, "train").ids, 8))
    assert sum(row.n_trained for row in curve) == 10 * sum(
        size * 9 // 10 for size in sizes
    )
    assert max(row.test_accuracy for row in curve) >= 0.2
    assert curve[10].test_loss < curve[0].test_loss


def test_fit_dense_head_meets_accuracy_threshold(spark, medium_tables):
    predictions = (
        training.fit_dense_head(spark, medium_tables).orderBy("row_id").collect()
    )
    held_out = brute.load_examples(medium_tables, "test")
    assert [(row.row_id, row.label) for row in predictions] == list(
        zip(held_out.ids, held_out.labels)
    )
    assert all(0 < row.probability <= 1 for row in predictions)
    assert np.mean([row.prediction == row.label for row in predictions]) >= 0.7


def test_fine_tuning_updates_only_unfrozen_conv_layer(spark, medium_tables):
    curve = training.fine_tune_backbone(spark, medium_tables).collect()
    assert [(row.conv1_changed, row.conv2_changed) for row in curve] == [
        (False, False)
    ] + [(False, True)] * 20
    assert curve[20].test_accuracy >= 0.3


def test_index_to_model(spark, medium_tables):
    curve = training.index_to_model(spark, medium_tables).collect()
    totals_sql = f"SELECT count_if(n_train > 0), sum(n_train), sum(n_test) FROM ({builds_sql.CURATION_REPORT})"
    expected = tuple(run_sql(medium_tables, totals_sql).to_pylist()[0].values())
    assert [(row.n_classes, row.n_train, row.n_test) for row in curve] == [
        expected
    ] * 21
    assert curve[20].test_loss < curve[0].test_loss
