"""Shared helpers for loading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlearn.functions.paths import TEST, TRAIN
from shardlearn.models.learner import Model
from shardlearn.sources.fetchers import RecordedFetcher
from shardlearn.sources.model_store import read_backbone, read_network
from shardlearn.sources.tables import read_table
from shardlearn.sources.tensors import TensorFolder
from shardlearn.training.experiment import Experiment


def load_recorded_fetcher(spark: SparkSession, data_dir: str) -> RecordedFetcher:
    """Return a fetcher that replays the responses recorded in ``url_responses``."""
    return RecordedFetcher(read_table(spark, data_dir, "url_responses"))


def load_index_and_fetcher(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedFetcher]:
    """Return the photo index and a fetcher that replays recorded responses for its URLs."""
    return read_table(spark, data_dir, "image_index"), load_recorded_fetcher(
        spark, data_dir
    )


def load_stored_model(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Load a model by name from ``model_weights``."""
    return read_network(read_table(spark, data_dir, "model_weights"), name)


def load_stored_backbone(spark: SparkSession, data_dir: str) -> Model:
    """Load the full-size convolutional backbone from ``backbone_weights``."""
    return read_backbone(read_table(spark, data_dir, "backbone_weights"))


def load_experiment(
    spark: SparkSession, data_dir: str, model: Model | str
) -> Experiment:
    """Build an experiment from a model or stored model name, using the training and test sets in ``data_dir``."""
    tensors = TensorFolder(spark, data_dir)
    model = (
        load_stored_model(spark, data_dir, model) if isinstance(model, str) else model
    )
    return Experiment(model, tensors.examples(TRAIN), tensors.examples(TEST))
