"""Commands for model training and inference."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.cli.options import add_command, add_target_options, target
from shardlearn.functions.paths import TEST, TRAIN
from shardlearn.models.learner import Model
from shardlearn.models.metrics import BUILT_IN_METRICS
from shardlearn.models.network import build_dense_head, set_trainable
from shardlearn.models.onnx import OnnxBackbone
from shardlearn.models.optimizers import Adam
from shardlearn.operators import scoring
from shardlearn.operators.resizing import TRAIN_TARGET
from shardlearn.operators.sharding import RANKED_LAYOUTS
from shardlearn.operators.skew import skew_aware_join
from shardlearn.plans import training
from shardlearn.plans.features import write_image_features
from shardlearn.plans.recognition import recognize_photos
from shardlearn.runtime import get_session, create_local_df
from shardlearn.sources import files, npy
from shardlearn.sources.image_store import read_store
from shardlearn.sources.model_store import load_model, read_backbone, read_network
from shardlearn.sources.tensors import TensorFolder
from shardlearn.sources.versioned import publish
from shardlearn.training.pooled import STEPS_PER_EPOCH
from shardlearn.training.settings import (
    FREQUENCIES,
    MODES,
    PRECISIONS,
    TrainingSettings,
)

_DEFAULTS = TrainingSettings()
_SETTING_OPTIONS = {
    "mode": {"choices": MODES, "help": "how changes reach the shared weights"},
    "frequency": {
        "choices": FREQUENCIES,
        "help": "how often the unaveraged modes exchange weights",
    },
    "epochs": {"type": int, "help": "passes over the data in all"},
    "epochs_per_round": {"type": int, "help": "passes between two merges"},
    "batch_size": {"type": int, "help": "examples per step"},
    "validation_split": {
        "type": float,
        "help": "the share of each shard that is held out",
    },
    "merge_rate": {
        "type": float,
        "help": "the share of a merged change that is applied",
    },
    "layout": {
        "choices": ("label", *RANKED_LAYOUTS),
        "help": "how examples are dealt to shards",
    },
    "n_shards": {"type": int, "help": "how many shards the layout has"},
    "num_workers": {
        "type": int,
        "help": "discard the layout for a random spread over this many shards",
    },
    "precision": {"choices": PRECISIONS, "help": "of the local steps"},
    "values_per_task": {
        "type": int,
        "help": "the most feature values that one task holds",
    },
}


def register(subparsers) -> None:
    """Register the training and inference subcommands."""
    sharded_parser = add_command(subparsers, train, "data", "output")
    exports_parser = add_command(subparsers, train_exports, "exports", "data", "output")
    recognize_parser = add_command(subparsers, recognize, "store", "backbone", "output")
    for parser in (sharded_parser, exports_parser, recognize_parser):
        _add_training_options(parser)

    pooled_parser = add_command(subparsers, train_pooled, "data", "output")
    pooled_parser.add_argument(
        "--epochs", type=int, default=50, help="passes over the data"
    )
    pooled_parser.add_argument(
        "--batch-size",
        type=int,
        help="examples per step; None follows from --steps-per-epoch",
    )
    pooled_parser.add_argument(
        "--steps-per-epoch",
        type=int,
        default=STEPS_PER_EPOCH,
        help="at most; each is a Spark job",
    )
    pooled_parser.add_argument(
        "--rate", type=float, help="of the Adam optimizer; None grows with the batch"
    )

    for parser in (sharded_parser, pooled_parser, exports_parser, recognize_parser):
        parser.add_argument(
            "--seed",
            type=int,
            default=_DEFAULTS.seed,
            help="decides new weights and random orders",
        )
    for parser in (sharded_parser, pooled_parser, exports_parser):
        _add_initial_model_options(parser)
    for parser in (sharded_parser, pooled_parser):
        _add_backbone_options(parser)
        parser.add_argument(
            "--resumable",
            action="store_true",
            help="save after every round, for the command resume",
        )
    _add_backbone_options(add_command(subparsers, resume, "data", "output"))
    _add_backbone_options(add_command(subparsers, predict, "model", "data", "output"))
    _add_backbone_options(add_command(subparsers, evaluate, "model", "data"))

    features_parser = add_command(subparsers, extract_features, "store", "output")
    features_parser.add_argument(
        "--backbone", required=True, metavar="ONNX", help="the pretrained network"
    )
    add_target_options(features_parser, TRAIN_TARGET)


def train(arguments: Namespace) -> None:
    """Train across shards, evaluate after every round and save the model to OUTPUT/model."""
    settings = _settings(arguments)
    _train(arguments, _open_tensor_folder(arguments), settings)


def train_pooled(arguments: Namespace) -> None:
    """Train the baseline model with a single optimizer over all examples and save it to OUTPUT/model."""
    tensors = _open_tensor_folder(arguments)
    hyperparams = {
        name: getattr(arguments, name)
        for name in ("epochs", "batch_size", "rate", "steps_per_epoch")
    }
    settings = training.prepare_pooled_settings(
        tensors, arguments.output, **hyperparams
    )
    _train(arguments, tensors, replace(settings, seed=arguments.seed))


def train_exports(arguments: Namespace) -> None:
    """Train across shards on exported image and label files, and evaluate on the test tensors in DATA."""
    settings = _settings(arguments)
    tensors = TensorFolder(get_session(), arguments.data)
    exports = npy.list_files(tensors.spark, arguments.exports)
    model = _build_initial_model(arguments, tensors, TEST)
    _show_learning_curve(
        training.train_from_exports(
            exports, tensors.examples(TEST), model, settings, arguments.output
        ).history
    )


def recognize(arguments: Namespace) -> None:
    """Train a full-size classifier on a store's training images and predict the class of every test image."""
    settings = _settings(arguments)
    spark = get_session()
    backbone = read_backbone(spark.read.parquet(arguments.backbone))
    predictions = recognize_photos(
        read_store(spark, arguments.store), backbone, settings, arguments.output
    )
    print(
        publish(predictions, files.subpath(arguments.output, "predictions")).count(),
        "photos named",
    )


def resume(arguments: Namespace) -> None:
    """Resume a training run that was started with --resumable."""
    _show_learning_curve(
        training.resume(_open_tensor_folder(arguments), arguments.output)
    )


def predict(arguments: Namespace) -> None:
    """Predict labels for the images in x_test, adding class ids if the model has a class mapping."""
    saved_model = load_model(get_session(), arguments.model)
    predictions = scoring.with_predictions(
        _open_tensor_folder(arguments).pictures(TEST), saved_model.model
    )
    if saved_model.classes is not None:
        classes = saved_model.classes.withColumnRenamed("label", "prediction")
        predictions = skew_aware_join(
            predictions, classes, ["prediction"], salt_by="row_id", how="left"
        )
    print(publish(predictions, arguments.output).count(), "pictures labelled")


def evaluate(arguments: Namespace) -> None:
    """Print a saved model's loss and accuracy on the test examples."""
    model = load_model(get_session(), arguments.model).model
    scoring.compute_metrics(
        scoring.with_probabilities(_open_tensor_folder(arguments).examples(TEST), model)
    ).show()


def extract_features(arguments: Namespace) -> None:
    """Extract and save features for every stored image using a pretrained network."""
    image_target = target(arguments)
    spark = get_session()
    backbone = OnnxBackbone(
        files.read_bytes(spark, arguments.backbone),
        (image_target.height, image_target.width, 3),
    )
    features = write_image_features(
        read_store(spark, arguments.store), backbone, image_target, arguments.output
    )
    print(features.count(), "images passed through the network")


def _add_training_options(parser: ArgumentParser) -> None:
    for name, option in _SETTING_OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=getattr(_DEFAULTS, name), **option
        )
    parser.add_argument(
        "--weightages",
        type=float,
        nargs=2,
        metavar=("ACCURACY", "SIZE"),
        help="None takes the mean",
    )
    parser.add_argument(
        "--shuffle",
        action=BooleanOptionalAction,
        default=True,
        help="at first and in every epoch",
    )
    parser.add_argument(
        "--rate", type=float, default=Adam.rate, help="of the Adam optimizer"
    )
    parser.add_argument(
        "--metrics",
        nargs="+",
        choices=BUILT_IN_METRICS,
        default=["accuracy"],
        help="to report",
    )


def _settings(arguments: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(arguments, name) for name in _SETTING_OPTIONS},
        weightages=arguments.weightages and tuple(arguments.weightages),
        shuffle=arguments.shuffle,
        reshuffle=arguments.shuffle,
        optimizer=Adam(arguments.rate),
        metrics=tuple(BUILT_IN_METRICS[name] for name in arguments.metrics),
        seed=arguments.seed,
    )


def _train(
    arguments: Namespace, tensors: TensorFolder, settings: TrainingSettings
) -> None:
    model = _build_initial_model(arguments, tensors)
    if arguments.resumable:
        training.init_resumable_run(tensors.spark, model, settings, arguments.output)
        _show_learning_curve(training.resume(tensors, arguments.output))
    else:
        _show_learning_curve(
            training.train(tensors, model, settings, arguments.output).history
        )


def _add_initial_model_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--start-from",
        metavar="MODEL",
        help="a saved model; without any, a new dense head trains",
    )
    source_group.add_argument(
        "--weights",
        nargs=2,
        metavar=("TABLE", "NAME"),
        help="a model in a Parquet table of tensors",
    )
    parser.add_argument(
        "--hidden",
        type=int,
        nargs="*",
        default=(256, 256),
        help="the widths of a new head",
    )
    parser.add_argument(
        "--thaw", nargs="+", metavar="LAYER", help="frozen layers to train too"
    )


def _add_backbone_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--backbone",
        metavar="ONNX",
        help="a frozen network that the pictures pass through first",
    )
    parser.add_argument(
        "--side",
        type=int,
        default=TRAIN_TARGET.width,
        help="of a pretrained network's input",
    )


def _open_tensor_folder(arguments: Namespace) -> TensorFolder:
    spark, backbone = get_session(), None
    if arguments.backbone is not None:
        backbone = OnnxBackbone(
            files.read_bytes(spark, arguments.backbone),
            (arguments.side, arguments.side, 3),
        )
    return TensorFolder(spark, arguments.data, backbone)


def _build_initial_model(
    arguments: Namespace, tensors: TensorFolder, shape_split: str = TRAIN
) -> Model:
    spark = tensors.spark
    if arguments.start_from:
        model = load_model(spark, arguments.start_from).model
    elif arguments.weights:
        model = read_network(
            spark.read.parquet(arguments.weights[0]), arguments.weights[1]
        )
    else:
        n_features = _get_vector_size(tensors.pictures(shape_split), "features")
        model = build_dense_head(
            n_features,
            arguments.hidden,
            _get_vector_size(tensors.onehots(shape_split), "onehot"),
            arguments.seed,
        )
    return set_trainable(model, arguments.thaw) if arguments.thaw else model


def _get_vector_size(tensor: DataFrame, column: str) -> int:
    row = tensor.select(F.array_size(column)).first()
    if row is None:
        raise ValueError("There are no examples to size a new model by")
    return row[0]


def _show_learning_curve(history: Sequence[dict]) -> None:
    create_local_df(get_session(), history, training.HISTORY).show(len(history))
