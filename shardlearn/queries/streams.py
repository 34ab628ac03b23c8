"""Queries that replay full tables through the streaming jobs and return the jobs' output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.tensors import squared_norm, total
from shardlearn.operators.merging import ROUND
from shardlearn.queries.inputs import load_recorded_fetcher, load_stored_model
from shardlearn.runtime import new_temp_path
from shardlearn.sources.tables import read_table
from shardlearn.streaming import curation, merging, scoring
from shardlearn.streaming.runner import run_available_now, replay_as_stream


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each class's distinct photo count and eligibility from the index stream."""
    output_path = new_temp_path(spark, "class-counts")
    run_available_now(
        spark,
        curation.count_classes(
            replay_as_stream(spark, data_dir, "image_index"), output_path
        ),
    )
    return curation.class_counts_table(spark, output_path).read()


def stream_fetch_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store photos from the index stream, and return each photo's line count and storage status."""
    output_path = new_temp_path(spark, "fetched-store")
    run_available_now(
        spark,
        curation.fetch_to_store(
            replay_as_stream(spark, data_dir, "image_index"),
            load_recorded_fetcher(spark, data_dir),
            output_path,
        ),
    )
    return curation.fetch_manifest_table(spark, output_path).read()


def stream_resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize streamed training images to 224x224 and return each file's original and resized dimensions."""
    output_path = new_temp_path(spark, "resized-store")
    run_available_now(
        spark,
        curation.resize_to_store(
            replay_as_stream(spark, data_dir, "image_store"), output_path
        ),
    )
    return curation.resize_log_table(spark, output_path).read()


def stream_predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes for streamed test images with the ``saved`` model."""
    output_path = new_temp_path(spark, "predictions")
    run_available_now(
        spark,
        scoring.predict(
            replay_as_stream(spark, data_dir, "x_test"),
            load_stored_model(spark, data_dir, "saved"),
            output_path,
        ),
    )
    return scoring.read_predictions(spark, output_path)


def stream_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``saved`` model's correct counts and loss per label, from separate test image and label streams."""
    output_path = new_temp_path(spark, "live-quality")
    image_stream = replay_as_stream(spark, data_dir, "x_test")
    label_stream = replay_as_stream(spark, data_dir, "y_test")
    run_available_now(
        spark,
        scoring.evaluate(
            image_stream,
            label_stream,
            load_stored_model(spark, data_dir, "saved"),
            output_path,
        ),
    )
    return scoring.label_metrics_table(spark, output_path).read()


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a weighted merge to streamed updates and return each merged tensor's sum and L2 norm per round."""
    output_path = new_temp_path(spark, "live-merge")
    run_settings = read_table(spark, data_dir, "run_settings")
    run_available_now(
        spark,
        merging.merge_updates(
            replay_as_stream(spark, data_dir, "shard_updates"),
            run_settings,
            output_path,
        ),
    )
    grouped_tensors = merging.read_merged(spark, output_path).groupBy(
        *ROUND, "tensor", "n_shards"
    )
    return grouped_tensors.agg(
        F.sum(total("values")).alias("delta_sum"),
        F.sqrt(F.sum(squared_norm("values"))).alias("delta_l2"),
    )
