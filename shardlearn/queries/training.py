"""Queries that train a model and return its learning curve.

Unless stated otherwise, a query uses the ``TrainingSettings`` defaults: 8 label shards, 20 synchronous
rounds of one epoch, batch size 128, a trailing 10% validation split and Adam with learning rate 0.0001.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from numpy.linalg import norm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.paths import TEST, TRAIN
from shardlearn.models.layers import Dense
from shardlearn.models.learner import Model
from shardlearn.models.least_squares import LeastSquares
from shardlearn.models.metrics import BUILT_IN_METRICS
from shardlearn.models.network import Network, set_trainable, with_new_head
from shardlearn.models.optimizers import Adam, GradientDescent
from shardlearn.operators.scoring import with_predictions
from shardlearn.operators.sharding import assign_shards
from shardlearn.plans import training
from shardlearn.plans.recognition import recognize_photos
from shardlearn.queries.inputs import (
    load_experiment,
    load_index_and_fetcher,
    load_stored_backbone,
    load_stored_model,
)
from shardlearn.queries.shards import N_SHARDS
from shardlearn.runtime import (
    create_local_df,
    new_temp_path,
    ensure_min_partitions,
    repartition_evenly,
)
from shardlearn.sources.tables import N_LABELS, PICTURE_SHAPE, read_table
from shardlearn.sources.tensors import TensorFolder
from shardlearn.training.experiment import Experiment, Observer, Run
from shardlearn.training.large_batches import shard_gradients
from shardlearn.training.pooled import BASE_BATCH, pooled_settings
from shardlearn.training.settings import ASYNCHRONOUS, HOGWILD, TrainingSettings

BY_ACCURACY = TrainingSettings(weightages=(1, 0))
BY_SIZE = TrainingSettings(weightages=(0, 1))
LABEL_SHARDS = replace(BY_ACCURACY, shuffle=True, reshuffle=True)
EVEN_SHARDS = replace(LABEL_SHARDS, layout="shuffled", precision="float32")
WHOLE_SHARD_STEPS = TrainingSettings(
    batch_size=None, validation_split=0.0, optimizer=GradientDescent(1.0)
)

TEST_METRICS = "test_loss double, test_accuracy double"


def federated_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main experiment: train model ``start`` on shuffled label shards, weighted by training accuracy."""
    return _history_to_df(
        spark,
        _train(
            spark, data_dir, load_stored_model(spark, data_dir, "start"), LABEL_SHARDS
        ).history,
    )


def federated_fit_even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the control experiment: ``federated_fit`` on equal-sized shards with similar label distributions."""
    return _history_to_df(
        spark,
        _train(
            spark, data_dir, load_stored_model(spark, data_dir, "start"), EVEN_SHARDS
        ).history,
    )


def async_epoch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``start`` with batch size 32, applying each shard's full delta after every epoch."""
    settings = TrainingSettings(mode=ASYNCHRONOUS, batch_size=32)
    return _history_to_df(
        spark,
        _train(
            spark, data_dir, load_stored_model(spark, data_dir, "start"), settings
        ).history,
        "epoch",
    )


def async_batch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``linear`` for one epoch, syncing weights after every batch (1% of the examples, at least 32)."""
    batch_size = max(
        32, math.ceil(TensorFolder(spark, data_dir).labels(TRAIN).count() / 100)
    )
    settings = TrainingSettings(
        mode=ASYNCHRONOUS, frequency="batch", epochs=1, batch_size=batch_size
    )
    return _history_to_df(
        spark, load_experiment(spark, data_dir, "linear").fit(settings).history, "step"
    )


def hogwild_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``start`` for ten epochs on even shards with lock-free asynchronous updates.

    Every delta is applied unscaled. The batch size is 1% of the examples, and at least 128: with many more steps
    between syncs, shards with similar data would collectively overshoot. The learning curve depends on timing, so it
    varies slightly between runs.
    """
    batch_size = max(
        128, math.ceil(TensorFolder(spark, data_dir).labels(TRAIN).count() / 100)
    )
    settings = replace(
        EVEN_SHARDS, mode=HOGWILD, weightages=None, epochs=10, batch_size=batch_size
    )
    return _history_to_df(
        spark,
        _train(
            spark, data_dir, load_stored_model(spark, data_dir, "start"), settings
        ).history,
        "epoch",
    )


def pooled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline: train model ``start`` with a single optimizer on all examples for 50 epochs."""
    tensors = TensorFolder(spark, data_dir)
    output_path = new_temp_path(spark, "pooled")
    settings = training.prepare_pooled_settings(tensors, output_path)
    run = training.train(
        tensors, load_stored_model(spark, data_dir, "start"), settings, output_path
    )
    rows = [
        row | {"epoch": row["round_no"], "batch_size": run.settings.batch_size}
        for row in run.history
    ]
    return create_local_df(
        spark, rows, f"epoch int, n_trained bigint, batch_size bigint, {TEST_METRICS}"
    )


def pooled_gradient_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``linear`` for ten full-batch gradient steps, which are independent of the shard layout."""
    settings = replace(WHOLE_SHARD_STEPS, epochs=10, n_shards=1)
    experiment = load_experiment(spark, data_dir, "linear")
    run = experiment.fit(settings, lambda model: {"weight_l2": norm(model.weights)})
    # Each step reports the loss before its update, so only the final weights need an extra pass.
    losses = {report["round_no"] - 1: report["loss"] for report in run.shard_rounds}
    losses[settings.epochs] = experiment.training_loss(run.model)
    rows = [
        row | {"step": row["round_no"], "train_loss": losses.get(row["round_no"])}
        for row in run.history
    ]
    return create_local_df(
        spark, rows, f"step int, train_loss double, weight_l2 double, {TEST_METRICS}"
    )


def resume_federated_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``linear``, stop after round 10, and resume in a second attempt using only the checkpoint."""
    history = _stop_and_resume(spark, data_dir, "linear", BY_SIZE)
    return create_local_df(spark, history, f"round_no int, attempt int, {TEST_METRICS}")


def resume_async_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume an asynchronous run with batch size 32, restoring each shard's optimizer state."""
    history = _stop_and_resume(
        spark, data_dir, "linear", TrainingSettings(mode=ASYNCHRONOUS, batch_size=32)
    )
    rows = [row | {"epoch": row["round_no"]} for row in history]
    return create_local_df(
        spark, rows, f"epoch int, attempt int, n_trained bigint, {TEST_METRICS}"
    )


def resume_pooled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pooled baseline after 25 of its 50 epochs, and resume it from the checkpoint.

    Adam keeps its default learning rate, which cannot offset fewer steps, so the batch size is 256 for any dataset.
    Steps that small do not justify a Spark job each, so they run inside tasks in consecutive bounded segments.
    """
    n_examples = TensorFolder(spark, data_dir).labels(TRAIN).count()
    settings = replace(
        pooled_settings(n_examples, batch_size=BASE_BATCH, rate=Adam.rate),
        data_parallel=False,
    )
    history = _stop_and_resume(spark, data_dir, "start", settings)
    rows = [
        row | {"epoch": row["round_no"], "batch_size": settings.batch_size}
        for row in history
    ]
    schema = f"epoch int, attempt int, n_trained bigint, batch_size bigint, n_steps bigint, {TEST_METRICS}"
    return create_local_df(spark, rows, schema)


def rebalanced_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``start`` after rebalancing the label shards across four workers, and also report shard sizes."""
    n_workers = 4
    run = _train(
        spark,
        data_dir,
        load_stored_model(spark, data_dir, "start"),
        replace(LABEL_SHARDS, num_workers=n_workers),
    )
    sizes = [shard["n"] for shard in run.shards] + [0] * (n_workers - len(run.shards))
    size_stats = {
        "n_examples": sum(sizes),
        "min_shard_size": min(sizes),
        "max_shard_size": max(sizes),
    }
    schema = "round_no int, n_examples bigint, min_shard_size bigint, max_shard_size bigint, n_trained bigint"
    return create_local_df(
        spark, [row | size_stats for row in run.history], f"{schema}, {TEST_METRICS}"
    )


def multi_metric_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main experiment, reporting four metrics per round on the training, validation and test sets."""
    settings = replace(LABEL_SHARDS, metrics=tuple(BUILT_IN_METRICS.values()))
    run = _train(spark, data_dir, load_stored_model(spark, data_dir, "start"), settings)
    return create_local_df(
        spark, [row for row in run.metrics if row["round_no"]], training.METRICS
    )


def fit_from_tensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``start`` directly from the NPY exports with batch size 32, weighting label shards by accuracy."""
    exports = ensure_min_partitions(read_table(spark, data_dir, "tensor_files"))
    test_examples = TensorFolder(spark, data_dir).examples(TEST)
    model = load_stored_model(spark, data_dir, "start")
    settings = replace(BY_ACCURACY, batch_size=32)
    run = training.train_from_exports(
        exports, test_examples, model, settings, new_temp_path(spark, "export-training")
    )
    return _history_to_df(spark, run.history)


def recognize_stored_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full-size classifier on the stored training photos, and predict the landmark in each test photo."""
    schedule = {
        "epochs": 12,
        "epochs_per_round": 4,
        "batch_size": 32,
        "reshuffle": False,
        "validation_split": 0.0,
    }
    settings = replace(
        EVEN_SHARDS, weightages=(0, 1), skip_small_shards=False, **schedule
    )
    photos = repartition_evenly(read_table(spark, data_dir, "image_store"))
    backbone = load_stored_backbone(spark, data_dir)
    return recognize_photos(
        photos, backbone, settings, new_temp_path(spark, "recognition")
    )


def index_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and test sets from the photo index, convert them, then train on even shards and evaluate."""
    base_model = load_stored_model(spark, data_dir, "start")
    output_path = new_temp_path(spark, "index-to-model")
    run, n_classes = training.train_from_index(
        *load_index_and_fetcher(spark, data_dir), base_model, EVEN_SHARDS, output_path
    )
    counts = {
        "n_classes": n_classes,
        "n_train": sum(shard["n"] for shard in run.shards),
    }
    schema = (
        f"round_no int, n_classes int, n_train bigint, n_test bigint, {TEST_METRICS}"
    )
    return create_local_df(spark, [row | counts for row in run.history], schema)


def local_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label shard's update after one full-batch step of model ``linear`` at learning rate 1."""
    model = load_stored_model(spark, data_dir, "linear")
    sharded = assign_shards(
        TensorFolder(spark, data_dir).examples(TRAIN), "label", N_SHARDS
    )
    sizes = [tensor.size for tensor in model.learner.tensors(model.weights).values()]
    offsets = F.lit(np.cumsum([0, *sizes[:-1]], dtype=np.int32))
    tensor_index = (
        F.array_size(F.filter(offsets, lambda offset: offset <= F.col("index"))) - 1
    )
    return shard_gradients(sharded, model).select(
        "shard",
        tensor_index.alias("tensor"),
        (F.col("index") - offsets[tensor_index]).alias("position"),
        "n",
        "acc",
        F.col("gradient").alias("delta"),
    )


def federated_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-shard metrics for ten local epochs of model ``linear`` (batch size 32) and one unweighted merge."""
    run = load_experiment(spark, data_dir, "linear").fit(
        TrainingSettings(epochs=10, epochs_per_round=10, batch_size=32)
    )
    return _single_round_metrics(
        spark,
        run,
        "shard int, n bigint, acc double, val_accuracy double, delta_l2 double",
    )


def shard_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label shard's training and validation metrics and merge weight per round of model ``linear``.

    Shards are weighted by accuracy, so the curves show whether an easy shard comes to dominate the model.
    """
    run = load_experiment(spark, data_dir, "linear").fit(BY_ACCURACY)
    return create_local_df(spark, run.shard_rounds, training.SHARD_ROUNDS)


def federated_round_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-shard metrics for one softmax step on precomputed embeddings, weighted equally by accuracy and size.

    Embeddings whose id is divisible by 5 form the test set. The initial weights follow a fixed pattern: with zero
    initialization every example would be predicted as label 0, and one shard would get the entire accuracy weight.
    """
    n_features, n_labels = 64, 10
    kernel = (
        (np.arange(n_labels * n_features).reshape(n_labels, n_features).T * 37) % 101
        - 50
    ) / 100
    model = Model(
        Network((n_features,), (Dense("out", kernel.shape, use_bias=False),)),
        kernel.reshape(-1),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    embeddings = ensure_min_partitions(read_table(spark, data_dir, "embeddings"))
    valid_embeddings = embeddings.filter(
        F.col("label").between(0, n_labels - 1)
        & (F.array_size("embedding") == n_features)
        & is_finite
    )
    examples = valid_embeddings.select(
        F.col("vec_id").alias("row_id"), "label", F.col("embedding").alias("features")
    )
    is_test = F.col("row_id") % 5 == 0
    settings = replace(WHOLE_SHARD_STEPS, epochs=1, weightages=(1, 1))
    run = Experiment(model, examples.filter(~is_test), examples.filter(is_test)).fit(
        settings
    )
    return _single_round_metrics(
        spark, run, "shard int, n bigint, acc double, weight double, delta_l2 double"
    )


def fit_dense_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new head of two ReLU layers on the frozen base of model ``start``, and return test set predictions."""
    settings = replace(
        EVEN_SHARDS,
        epochs=10,
        weightages=(0, 1),
        skip_small_shards=False,
        optimizer=Adam(0.001),
    )
    model = with_new_head(
        load_stored_model(spark, data_dir, "start"), (256, 256), N_LABELS, settings.seed
    )
    run = _train(spark, data_dir, model, settings)
    return with_predictions(TensorFolder(spark, data_dir).examples(TEST), run.model)


def custom_learner_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a user-defined least-squares model for five rounds of two full-batch steps, weighting shards by size."""
    model = LeastSquares(math.prod(PICTURE_SHAPE), N_LABELS, centre=0.5).untrained()
    settings = replace(
        WHOLE_SHARD_STEPS,
        epochs=10,
        epochs_per_round=2,
        weightages=(0, 1),
        optimizer=GradientDescent(0.5),
    )
    return create_local_df(
        spark,
        load_experiment(spark, data_dir, model).fit(settings).history,
        f"round_no int, {TEST_METRICS}",
    )


def warm_start_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train model ``saved`` for five more rounds, and return the L2 norms of each tensor and its delta."""
    saved_model = load_stored_model(spark, data_dir, "saved")
    weights = _train(
        spark, data_dir, saved_model, replace(BY_SIZE, epochs=5)
    ).model.weights
    deltas = saved_model.learner.tensors(weights - saved_model.weights)
    rows = [
        {
            "tensor": index,
            "name": name,
            "weight_l2": norm(values),
            "change_l2": norm(deltas[name]),
        }
        for index, (name, values) in enumerate(
            saved_model.learner.tensors(weights).items()
        )
    ]
    return create_local_df(
        spark, rows, "tensor int, name string, weight_l2 double, change_l2 double"
    )


def fine_tune_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune ``conv2`` and the head of model ``start`` on even shards, keeping ``conv1`` frozen."""
    initial_model = set_trainable(
        load_stored_model(spark, data_dir, "start"), ["conv2"]
    )

    def detect_changed_layers(model: Model) -> dict[str, bool]:
        deltas = initial_model.learner.tensors(model.weights - initial_model.weights)
        changed_layers = {
            name.partition("/")[0] for name, delta in deltas.items() if delta.any()
        }
        return {
            f"{layer}_changed": layer in changed_layers for layer in ("conv1", "conv2")
        }

    history = _train(
        spark, data_dir, initial_model, EVEN_SHARDS, detect_changed_layers
    ).history
    return create_local_df(
        spark,
        history,
        f"round_no int, conv1_changed boolean, conv2_changed boolean, {TEST_METRICS}",
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    settings: TrainingSettings,
    observe: Observer | None = None,
) -> Run:
    return training.train(
        TensorFolder(spark, data_dir),
        model,
        settings,
        new_temp_path(spark, "training"),
        observe,
    )


def _stop_and_resume(
    spark: SparkSession, data_dir: str, model: str, settings: TrainingSettings
) -> list[dict]:
    output_path = new_temp_path(spark, "resumable")
    training.init_resumable_run(
        spark, load_stored_model(spark, data_dir, model), settings, output_path
    )
    training.resume(
        TensorFolder(spark, data_dir),
        output_path,
        stop_after_round=settings.n_rounds // 2,
    )
    return training.resume(TensorFolder(spark, data_dir), output_path)


def _history_to_df(
    spark: SparkSession, history: Sequence[dict], counted_in: str = "round_no"
) -> DataFrame:
    history_df = create_local_df(
        spark, history, f"round_no int, n_trained bigint, {TEST_METRICS}"
    )
    return history_df.withColumnRenamed("round_no", counted_in)


def _single_round_metrics(
    spark: SparkSession, run: Run, shard_columns: str
) -> DataFrame:
    rows = [run.history[-1] | report for report in run.shard_rounds]
    return create_local_df(spark, rows, f"{shard_columns}, {TEST_METRICS}")
