"""Tests that the training strategies used for large datasets produce the same results as the simple ones."""

import logging
import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from shardlearn.models.network import build_dense_head
from shardlearn.models.optimizers import Adam, GradientDescent, Optimizer
from shardlearn.operators.scoring import extract_features
from shardlearn.operators.sharding import shard_by
from shardlearn.plans import training
from shardlearn.sources.model_store import load_model
from shardlearn.sources.tensors import TensorFolder
from shardlearn.sources.versioned import list_commits, read_published
from shardlearn.training import curves, exchange, shared_weights
from shardlearn.training import settings as settings_module
from shardlearn.training.estimator import ShardedClassifier
from shardlearn.training.experiment import Experiment
from shardlearn.training.settings import TrainingSettings
from tests import brute_force as brute
from tests.support import create_df, collect_sorted_rows

MODEL = build_dense_head(n_features=3, hidden=[5], n_classes=4, seed=0)
INITIAL_TENSORS = MODEL.learner.tensors(MODEL.weights)
BASE_SETTINGS = TrainingSettings(
    epochs=2, batch_size=8, n_shards=4, optimizer=Adam(0.01)
)

# The classes are imbalanced: label 0 has most of the examples and label 3 has only one batch.
LABELS = np.random.default_rng(3).permutation(np.repeat(range(4), [70, 33, 20, 8]))
FEATURES = (
    np.eye(4, 3)[LABELS]
    + np.random.default_rng(4).normal(scale=0.2, size=(len(LABELS), 3))
).astype(np.float32)
DATA = brute.Examples(
    np.arange(len(LABELS)) * 2**40 - 5, FEATURES.astype(float), LABELS
)
SHARDS = brute.shard_by_label(DATA, 4)


@pytest.fixture
def examples(spark):
    return create_df(
        spark,
        zip(DATA.ids, DATA.labels, FEATURES),
        "row_id bigint, label int, features array<float>",
    )


@pytest.fixture
def tensors(spark, tmp_path):
    for split in ("train", "test"):
        np.save(tmp_path / f"x_{split}.npy", FEATURES)
        np.save(tmp_path / f"y_{split}.npy", np.eye(4)[LABELS])
    return TensorFolder(spark, tmp_path)


def assert_weights_close(model, expected):
    expected_weights = np.concatenate(
        [tensor.reshape(-1) for tensor in expected.values()]
    )
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-10)


SCHEDULES = {
    "weighted": (
        {"weightages": (1, 1), "epochs_per_round": 2},
        {"rounds": 1, "epochs": 2, "blend": (1, 1)},
    ),
    "summed": ({"mode": "asynchronous"}, {"rounds": 2, "summed": True}),
    "shuffled": (
        {"shuffle": True, "reshuffle": True, "epochs_per_round": 2},
        {"rounds": 1, "epochs": 2, "shuffle": True},
    ),
}


@pytest.mark.parametrize(("changes", "plainly"), SCHEDULES.values(), ids=SCHEDULES)
def test_execution_strategies_match_reference(monkeypatch, examples, changes, plainly):
    settings = replace(BASE_SETTINGS, batch_size=16, **changes)
    expected = brute.train_federated(
        INITIAL_TENSORS, SHARDS, batch_size=16, rate=0.01, **plainly
    )[-1]
    single_task_run = Experiment(MODEL, examples).fit(settings)
    monkeypatch.setattr(exchange, "COLLECT_VALUES", 0)
    monkeypatch.setattr(exchange, "BLOCK_VALUES", 10)
    blockwise_run = Experiment(MODEL, examples).fit(settings)
    segmented_run = Experiment(MODEL, examples).fit(
        replace(settings, values_per_task=3 * 32)
    )
    monkeypatch.setattr(settings_module, "LARGE_BATCH", 16)
    job_per_step_run = Experiment(MODEL, examples).fit(
        replace(settings, values_per_task=1)
    )
    for run in (single_task_run, blockwise_run, segmented_run, job_per_step_run):
        assert_weights_close(run.model, expected)
        assert run.shard_rounds == [
            pytest.approx(report) for report in single_task_run.shard_rounds
        ]


@pytest.mark.parametrize("values_per_task", [BASE_SETTINGS.values_per_task, 3 * 40])
def test_features_are_computed_once_for_all_epochs(spark, examples, values_per_task):
    row_counter = spark.sparkContext.accumulator(0)

    def counting_backbone(features):
        row_counter.add(len(features))
        return features

    settings = replace(
        BASE_SETTINGS,
        shuffle=True,
        reshuffle=True,
        skip_small_shards=False,
        values_per_task=values_per_task,
    )
    Experiment(MODEL, extract_features(examples, counting_backbone)).fit(settings)
    assert row_counter.value == len(DATA)


def test_partitions_hold_at_most_one_segment(examples):
    settings = replace(BASE_SETTINGS, values_per_task=3 * 30)
    with Experiment(MODEL, examples).place(
        settings
    ) as shard_placement, shard_placement.legs(epoch=1) as segments:
        partition_sizes = [
            [
                count
                for _, count in collect_sorted_rows(
                    df.groupBy(F.spark_partition_id()).count()
                )
            ]
            for df in segments
        ]
    assert partition_sizes == [[24, 24, 20], [24, 9], [22]]


def test_per_batch_weight_exchange_matches_reference_over_two_epochs(examples):
    run = Experiment(MODEL, examples).fit(
        replace(BASE_SETTINGS, mode="asynchronous", frequency="batch", batch_size=30)
    )
    steps = brute.train_stepwise(INITIAL_TENSORS, SHARDS, 30, epochs=2, rate=0.01)
    assert (
        [row["n_trained"] for row in run.history]
        == [n for _, n in steps]
        == [0, 60, 33, 10, 60, 33, 10]
    )
    assert_weights_close(run.model, steps[-1][0])


def test_size_weighted_average_of_shard_steps_matches_full_batch_step(examples):
    settings = TrainingSettings(
        epochs=1,
        batch_size=None,
        validation_split=0,
        weightages=(0, 1),
        optimizer=GradientDescent(1),
    )
    gradients, _ = brute.compute_gradients(INITIAL_TENSORS, DATA)
    presharded_df = shard_by(examples, F.floor(F.get("features", 0) * 5), 3)
    variants = {
        "label": settings,
        "unequal": replace(settings, layout="unequal"),
        "given": replace(settings, layout="given", n_shards=3),
        "workers": replace(settings, num_workers=5),
    }
    runs = Experiment(MODEL, presharded_df).compare(variants)
    assert {name: len(run.shards) for name, run in runs.items()} == {
        "label": 4,
        "unequal": 8,
        "given": 3,
        "workers": 5,
    }
    for run in runs.values():
        assert_weights_close(
            run.model,
            {
                name: tensor - gradients[name]
                for name, tensor in INITIAL_TENSORS.items()
            },
        )


@pytest.mark.parametrize("mode", settings_module.MODES)
def test_weights_are_unchanged_when_all_shards_are_skipped(examples, caplog, mode):
    with caplog.at_level(logging.WARNING):
        run = Experiment(MODEL, examples, examples.limit(0)).fit(
            replace(BASE_SETTINGS, mode=mode, batch_size=70)
        )
    assert_weights_close(run.model, INITIAL_TENSORS)
    assert [(row["n_trained"], row["test_loss"]) for row in run.history] == [
        (0, None)
    ] * 3
    assert "sit out" in caplog.text


def test_multi_pass_evaluation_matches_single_pass_learning_curve(
    monkeypatch, examples
):
    expected = Experiment(MODEL, examples, examples).fit(BASE_SETTINGS).history
    monkeypatch.setattr(curves, "PENDING_BYTES", 1)
    assert Experiment(MODEL, examples, examples).fit(BASE_SETTINGS).history == [
        pytest.approx(row) for row in expected
    ]


def test_single_shard_hogwild_matches_asynchronous_training(examples):
    epoch_settings = replace(BASE_SETTINGS, mode="hogwild", n_shards=1, batch_size=50)
    runs = Experiment(MODEL, examples).compare(
        {"epoch": epoch_settings, "batch": replace(epoch_settings, frequency="batch")}
    )
    assert_weights_close(
        runs["epoch"].model,
        brute.train_federated(
            INITIAL_TENSORS, [DATA], 2, batch_size=50, summed=True, rate=0.01
        )[-1],
    )
    assert_weights_close(
        runs["batch"].model,
        brute.train_stepwise(INITIAL_TENSORS, [DATA], 50, epochs=2, rate=0.01)[-1][0],
    )


@pytest.mark.parametrize("values_per_sum", [exchange.COLLECT_VALUES, 1])
def test_hogwild_applies_each_update_once_and_collects_one_model_per_round(
    monkeypatch, examples, values_per_sum
):
    class DecrementOptimizer(Optimizer):
        def step(self, weights, gradient, state, step_no):
            weights -= 1

    collected_columns = []
    to_arrow = type(examples).toArrow
    monkeypatch.setattr(
        type(examples),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or to_arrow(df),
    )
    monkeypatch.setattr(shared_weights, "BLOCK_VALUES", 16)
    monkeypatch.setattr(shared_weights, "COLLECT_VALUES", values_per_sum)
    settings = replace(
        BASE_SETTINGS,
        mode="hogwild",
        epochs=3,
        optimizer=DecrementOptimizer(),
        merge_rate=0.5,
    )
    run = Experiment(MODEL, examples).fit(settings)
    n_steps = sum(
        -(-report["n_trained"] // settings.batch_size) for report in run.shard_rounds
    )
    assert n_steps == 45
    assert run.model.weights == pytest.approx(MODEL.weights - 0.5 * n_steps)
    assert (
        "delta" not in collected_columns
        and collected_columns.count("vector") == settings.epochs
    )


def test_shard_failure_aborts_hogwild_run(examples):
    class FailingOptimizer(Optimizer):
        def step(self, weights, gradient, state, step_no):
            raise ArithmeticError("the optimizer broke")

    with pytest.raises(Exception, match="the optimizer broke"):
        Experiment(MODEL, examples).fit(
            replace(BASE_SETTINGS, mode="hogwild", optimizer=FailingOptimizer())
        )


@pytest.mark.parametrize("values_per_task", [BASE_SETTINGS.values_per_task, 3 * 40])
def test_clearing_cache_between_rounds_does_not_affect_weights(
    spark, examples, values_per_task
):
    settings = replace(
        BASE_SETTINGS, mode="asynchronous", values_per_task=values_per_task
    )
    run = Experiment(MODEL, examples).fit(
        settings, observe=lambda _: spark.catalog.clearCache() or {}
    )
    assert_weights_close(
        run.model,
        brute.train_federated(
            INITIAL_TENSORS, SHARDS, rounds=2, batch_size=8, summed=True, rate=0.01
        )[-1],
    )


def test_training_leaves_nothing_cached(spark, examples):
    spark.catalog.clearCache()
    Experiment(MODEL, examples).fit(BASE_SETTINGS)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    ("column", "value", "message"),
    [
        ("label", "label - 1", "label of 0 or more"),
        ("features", "slice(features, 1, 2)", "takes 3 features"),
    ],
)
def test_fit_raises_on_invalid_examples(examples, column, value, message):
    with pytest.raises(Exception, match=message):
        Experiment(MODEL, examples.withColumn(column, F.expr(value))).fit(BASE_SETTINGS)


@pytest.mark.parametrize(
    "changes",
    [
        *(
            {"mode": "Synchronous"},
            {"frequency": "round"},
            {"layout": "even"},
            {"epochs": 0},
            {"batch_size": 0},
        ),
        *(
            {"validation_split": 1},
            {"epochs_per_round": 21},
            {"num_workers": 0},
            {"merge_rate": 0},
        ),
        *(
            {"weightages": merge_weights}
            for merge_weights in ((0, 0), (-1, 2), (1,), (1, None), (1, float("nan")))
        ),
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        TrainingSettings(**changes)


def test_resuming_asynchronous_run_restores_per_shard_optimizer_state(
    spark, tensors, output
):
    training.init_resumable_run(
        spark, MODEL, replace(BASE_SETTINGS, mode="asynchronous", epochs=3), output
    )
    training.resume(tensors, output, stop_after_round=1)
    assert [row["attempt"] for row in training.resume(tensors, output)] == [1, 1, 2, 2]
    expected = brute.train_federated(
        INITIAL_TENSORS, SHARDS, rounds=3, batch_size=8, summed=True, rate=0.01
    )[-1]
    assert_weights_close(
        load_model(spark, training.model_folder(output)).model, expected
    )


def test_train_saves_model_and_publishes_reports(spark, tensors, output):
    run = training.train(tensors, MODEL, BASE_SETTINGS, output)
    saved = load_model(spark, training.model_folder(output))
    np.testing.assert_array_equal(saved.model.weights, run.model.weights)
    assert (saved.settings, saved.history) == (BASE_SETTINGS, run.history)
    shards = collect_sorted_rows(read_published(spark, f"{output}/shards"))
    assert shards == [(0, 70, True), (1, 33, True), (2, 20, True), (3, 8, False)]
    assert read_published(spark, f"{output}/shard_rounds").dropna().count() == 2 * 3


def test_resume_ignores_partial_checkpoint_and_skips_completed_rounds(
    spark, tensors, output
):
    settings = replace(BASE_SETTINGS, epochs=4, shuffle=True, reshuffle=True)
    training.init_resumable_run(spark, MODEL, settings, output)
    training.resume(tensors, output, stop_after_round=2)
    # Simulate a checkpoint that was interrupted while writing its metadata.
    partial_commit_dir = (
        Path(training.model_folder(output)) / "commit=000000005-ffffffff"
    )
    partial_commit_dir.mkdir()
    (partial_commit_dir / "model.json").write_text('{"learner": {"@ty')
    history = training.resume(tensors, output)
    assert [(row["round_no"], row["attempt"]) for row in history] == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    uninterrupted = Experiment(MODEL, tensors.examples("train")).fit(settings)
    resumed = load_model(spark, training.model_folder(output))
    np.testing.assert_array_equal(resumed.model.weights, uninterrupted.model.weights)
    commits = list_commits(spark, training.model_folder(output))
    assert training.resume(tensors, output) == history
    assert list_commits(spark, training.model_folder(output)) == commits


def test_checkpoint_is_saved_in_background_even_if_next_round_fails(
    monkeypatch, spark, tensors, output
):
    training.init_resumable_run(spark, MODEL, BASE_SETTINGS, output)
    second_round_started = threading.Event()
    run_round = exchange.TableTrainer.run_round
    save_model = training.save_model

    def fail_on_second_round(trainer, weights, round_no):
        if round_no == 2:
            second_round_started.set()
            raise ArithmeticError("the round broke")
        return run_round(trainer, weights, round_no)

    def wait_and_save(session, folder, saved):
        assert saved.history[-1]["round_no"] == 0 or second_round_started.wait(30)
        save_model(session, folder, saved)

    monkeypatch.setattr(exchange.TableTrainer, "run_round", fail_on_second_round)
    monkeypatch.setattr(training, "save_model", wait_and_save)
    with pytest.raises(ArithmeticError, match="the round broke"):
        training.resume(tensors, output)
    assert [
        row["round_no"]
        for row in load_model(spark, training.model_folder(output)).history
    ] == [0, 1]


def test_estimator_supports_pipeline_save_and_load(examples, output):
    dataset = examples.select(
        "row_id",
        F.col("label").cast("double"),
        array_to_vector("features").alias("vector"),
    )
    settings = replace(
        BASE_SETTINGS,
        layout="shuffled",
        epochs=30,
        epochs_per_round=15,
        optimizer=Adam(0.03),
    )
    classifier = ShardedClassifier(
        initialModel=MODEL, settings=settings, featuresCol="vector"
    )
    fitted = Pipeline(stages=[classifier]).fit(dataset)
    fitted.save(output)
    loaded = PipelineModel.load(output)
    assert loaded.stages[0].trained.settings == settings
    assert loaded.transform(dataset).collect() == fitted.transform(dataset).collect()
    assert (
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
            loaded.transform(dataset)
        )
        > 0.85
    )
