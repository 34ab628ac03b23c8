"""Jobs that train and save a model from a tensor folder or the raw index.

Each job writes to a single output folder:

* ``model``: the final model with its settings and learning curve;
* ``history``: the learning curve as a table;
* ``shards``: each shard's size, and whether it is trained on or skipped;
* ``shard_rounds``: each shard's training and validation metrics and merge weight per round;
* ``metrics``: the configured metrics on the training, validation and test examples, per round;
* ``rejected_rows``: unmatched or unlabelled tensor rows.

A resumable run writes only ``model``, checkpointing it after every round.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.paths import TEST, TRAIN
from shardlearn.models.learner import Model
from shardlearn.models.network import with_new_output
from shardlearn.operators.resizing import ImageTarget
from shardlearn.operators.sampling import (
    DEFAULT_CLASS_COUNT,
    TEST_QUOTAS,
    TRAIN_QUOTAS,
    Quotas,
)
from shardlearn.operators.skew import broadcast_if_small, number_rows
from shardlearn.plans import curation
from shardlearn.plans.ingest import import_exports
from shardlearn.plans.stores import write_tensors
from shardlearn.runtime import create_local_df, run_concurrently
from shardlearn.sources.fetchers import Fetcher
from shardlearn.sources.files import subpath
from shardlearn.sources.image_store import read_store
from shardlearn.sources.model_store import SavedModel, load_model, save_model
from shardlearn.sources.tensors import TensorFolder, union_splits
from shardlearn.sources.versioned import publish
from shardlearn.training.experiment import Experiment, Observer, Run, history_row
from shardlearn.training.pooled import pooled_settings
from shardlearn.training.schedules import RoundResult
from shardlearn.training.settings import HOGWILD, TrainingSettings

HISTORY = "round_no int, n_trained bigint, n_test bigint, test_loss double, test_accuracy double"
SHARDS = "shard int, n bigint, trains boolean"
SHARD_ROUNDS = (
    "round_no int, shard int, n bigint, n_trained bigint, acc double, loss double, val_accuracy double, "
    "val_loss double, delta_l2 double, weight double"
)
METRICS = "round_no int, part string, metric string, n bigint, value double"


class CuratedRun(NamedTuple):
    """A training run on newly built datasets, and their class count."""

    run: Run
    n_classes: int


def model_folder(output: str) -> str:
    """Return the model path under a job's output folder."""
    return subpath(output, "model")


def train(
    tensors: TensorFolder,
    model: Model,
    settings: TrainingSettings,
    output: str,
    observe: Observer | None = None,
) -> Run:
    """Train across shards, evaluating after every round, and save the model and reports."""
    experiment = Experiment(model, tensors.examples(TRAIN), tensors.examples(TEST))
    write_rejected_rows = partial(
        publish, union_splits(tensors.unusable_rows), subpath(output, "rejected_rows")
    )
    run, _ = run_concurrently(
        tensors.spark, [partial(experiment.fit, settings, observe), write_rejected_rows]
    )
    deliver(tensors.spark, run, output, tensors.classes())
    return run


def prepare_pooled_settings(
    tensors: TensorFolder, output: str, **choices: float | None
) -> TrainingSettings:
    """Write the training tensor shapes to ``shapes`` and return ``pooled_settings`` with ``choices`` applied."""
    publish(tensors.shapes(TRAIN), subpath(output, "shapes"))
    return pooled_settings(tensors.labels(TRAIN).count(), **choices)


def train_from_exports(
    tensor_files: DataFrame,
    test: DataFrame | None,
    model: Model,
    settings: TrainingSettings,
    output: str,
) -> Run:
    """Train on the labelled slices of every folder's ``x.npy`` and ``y.npy``, ordered by folder and position.

    ``tensor_files`` comes from a table or ``npy.list_files``. Folders without a valid pair are listed in ``problems``.
    """
    labelled_df = import_exports(tensor_files, output).filter(
        F.col("label").isNotNull()
    )
    numbered_df = number_rows(
        labelled_df.withColumnRenamed("position", "slice"), ["folder", "slice"]
    )
    run = Experiment(
        model, numbered_df.withColumnRenamed("position", "row_id"), test
    ).fit(settings)
    deliver(tensor_files.sparkSession, run, output)
    return run


def deliver(
    spark: SparkSession, run: Run, output: str, classes: DataFrame | None = None
) -> None:
    """Save a run's model, and publish its reports as tables."""
    reports = {
        "history": create_local_df(spark, run.history, HISTORY),
        "shards": create_local_df(spark, run.shards, SHARDS),
        "shard_rounds": create_local_df(spark, run.shard_rounds, SHARD_ROUNDS),
        "metrics": create_local_df(spark, run.metrics, METRICS),
    }
    save_job = partial(
        save_model,
        spark,
        model_folder(output),
        SavedModel(run.model, run.settings, run.history, classes),
    )
    report_jobs = [
        partial(publish, df.coalesce(1), subpath(output, name))
        for name, df in reports.items()
    ]
    run_concurrently(spark, [save_job, *report_jobs])


def init_resumable_run(
    spark: SparkSession, model: Model, settings: TrainingSettings, output: str
) -> None:
    """Save the initial model and its settings as a checkpoint for ``resume``."""
    if settings.mode == HOGWILD:
        raise ValueError(
            "A hogwild run cannot be resumed: its shards never stand at the same round"
        )
    save_model(spark, model_folder(output), SavedModel(model, settings))


def resume(
    tensors: TensorFolder,
    output: str,
    stop_after_round: int | None = None,
    custom_types: tuple[type, ...] = (),
) -> list[dict]:
    """Resume from the last complete checkpoint in ``output``, saving the model and any optimizer state each round.

    Each round is evaluated and checkpointed while the next one trains. The write completes even if that training fails.

    Returns the full history. Each round records the ``attempt`` that ran it and ``n_steps``, the optimizer step
    count summed across shards.
    """
    spark = tensors.spark
    model, settings, prior_history, _, saved_optimizers = load_model(
        spark, model_folder(output), custom_types
    )
    attempt = prior_history[-1].get("attempt", 1) + 1 if prior_history else 1
    experiment = Experiment(model, tensors.examples(TRAIN), tensors.examples(TEST))
    curve = experiment.new_curve(settings)
    classes = tensors.classes()

    def evaluate_and_checkpoint(result: RoundResult) -> None:
        n_steps = sum(report.steps for report in result.reports)
        curve.add(
            history_row(result) | {"attempt": attempt, "n_steps": n_steps},
            result.weights,
        )
        optimizers = (
            None
            if result.optimizers is None
            else placement.unslotted(result.optimizers)
        )
        checkpoint = SavedModel(
            experiment.model_after(result),
            settings,
            [*prior_history, *curve.rows()],
            classes,
        )
        save_model(
            spark, model_folder(output), checkpoint._replace(optimizers=optimizers)
        )

    with experiment.place(settings) as placement:
        optimizers = (
            None if saved_optimizers is None else placement.slotted(saved_optimizers)
        )
        rounds = experiment.rounds(
            placement, settings, max(0, len(prior_history) - 1), optimizers
        )
        if not prior_history:
            rounds = chain([experiment.untrained()], rounds)
        if stop_after_round is not None:
            rounds = islice(rounds, max(0, stop_after_round + 1 - len(prior_history)))
        result = next(rounds, None)
        while result is not None:
            result, _ = run_concurrently(
                spark,
                [partial(next, rounds, None), partial(evaluate_and_checkpoint, result)],
            )
    return [*prior_history, *curve.rows()]


def train_from_index(
    index: DataFrame,
    fetcher: Fetcher,
    base_model: Model,
    settings: TrainingSettings,
    output: str,
    quotas: Quotas = TRAIN_QUOTAS,
    test_quotas: Quotas = TEST_QUOTAS,
    n_classes: int = DEFAULT_CLASS_COUNT,
) -> CuratedRun:
    """Build the training and test sets, convert them to ``tensors`` and train ``base_model`` with a new output layer.

    Images are resized directly to the network's input shape and stored losslessly. Images from earlier builds
    are reused only if they belong to the new datasets.
    """
    spark = index.sparkSession
    height, width, _ = base_model.learner.input_shape
    target = ImageTarget(width, height, image_format="png")
    training_set = curation.build_train_set(
        index, fetcher, output, quotas, n_classes, target
    )
    test_set = curation.build_test_set(
        index, training_set.select("path"), fetcher, output, test_quotas, target
    )
    dataset_paths = broadcast_if_small(training_set.union(test_set).select("path"))
    images = read_store(spark, curation.store_folder(output)).join(
        dataset_paths, "path", "left_semi"
    )
    tensors = write_tensors(images, target, subpath(output, "tensors"))
    model = with_new_output(base_model, max(1, tensors.n_classes), settings.seed)
    return CuratedRun(
        train(TensorFolder(spark, subpath(output, "tensors")), model, settings, output),
        tensors.n_classes,
    )
