"""Streaming commands that process Parquet files from a landing folder. Each resumes from its last checkpoint."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shardlearn.cli.options import (
    add_command,
    add_fetcher_options,
    add_target_options,
    fetcher,
    target,
)
from shardlearn.operators.resizing import TRAIN_TARGET
from shardlearn.runtime import get_session
from shardlearn.sources.model_store import load_model
from shardlearn.sources.tables import SCHEMAS
from shardlearn.streaming import curation, merging, runner, scoring


def register(subparsers) -> None:
    """Register the streaming subcommands."""
    _add_stream_command(subparsers, stream_counts, "landing")
    add_fetcher_options(_add_stream_command(subparsers, stream_fetch, "landing"))
    add_target_options(
        _add_stream_command(subparsers, stream_resize, "landing"), TRAIN_TARGET
    )
    _add_stream_command(subparsers, stream_predict, "model", "landing")
    _add_stream_command(
        subparsers, stream_evaluate, "model", "landing", "label_landing"
    )
    _add_stream_command(subparsers, stream_merge, "runs", "landing")


def stream_counts(arguments: Namespace) -> None:
    """Maintain a running image count per class from a stream of index rows."""
    _run(
        arguments,
        curation.count_classes(
            _read_landing_stream(arguments, "image_index"), arguments.output
        ),
    )


def stream_fetch(arguments: Namespace) -> None:
    """Download the images for incoming index rows into OUTPUT/store."""
    _run(
        arguments,
        curation.fetch_to_store(
            _read_landing_stream(arguments, "image_index"),
            fetcher(arguments),
            arguments.output,
        ),
    )


def stream_resize(arguments: Namespace) -> None:
    """Validate and resize incoming training images and write them to OUTPUT/store."""
    _run(
        arguments,
        curation.resize_to_store(
            _read_landing_stream(arguments, "image_store"),
            arguments.output,
            target(arguments),
        ),
    )


def stream_predict(arguments: Namespace) -> None:
    """Predict labels for incoming images with a saved model."""
    model = load_model(get_session(), arguments.model).model
    _run(
        arguments,
        scoring.predict(
            _read_landing_stream(arguments, "x_test"), model, arguments.output
        ),
    )


def stream_evaluate(arguments: Namespace) -> None:
    """Maintain a saved model's per-label metrics from streams of images and labels."""
    model = load_model(get_session(), arguments.model).model
    label_stream = runner.read_file_stream(
        get_session(), arguments.label_landing, "y_test", arguments.files_per_batch
    )
    _run(
        arguments,
        scoring.evaluate(
            _read_landing_stream(arguments, "x_test"),
            label_stream,
            model,
            arguments.output,
        ),
    )


def stream_merge(arguments: Namespace) -> None:
    """Maintain each round's merged delta from a stream of shard updates."""
    run_settings = (
        get_session().read.schema(SCHEMAS["run_settings"]).parquet(arguments.runs)
    )
    _run(
        arguments,
        merging.merge_updates(
            _read_landing_stream(arguments, "shard_updates"),
            run_settings,
            arguments.output,
        ),
    )


def _add_stream_command(
    subparsers, run: Callable[[Namespace], None], *arg_names: str
) -> ArgumentParser:
    parser = add_command(subparsers, run, *arg_names, "output")
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all that has arrived so far is done",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="None takes all new files at once"
    )
    return parser


def _read_landing_stream(arguments: Namespace, table: str) -> DataFrame:
    return runner.read_file_stream(
        get_session(), arguments.landing, table, arguments.files_per_batch
    )


def _run(arguments: Namespace, writer: DataStreamWriter) -> None:
    if arguments.once:
        runner.run_available_now(get_session(), writer)
    else:
        runner.start(get_session(), writer).awaitTermination()
