"""Classify streaming images and incrementally update model metrics as images and labels arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardlearn.models.learner import Model
from shardlearn.operators.examples import decode_labels, flatten_images
from shardlearn.operators.scoring import (
    compute_metrics,
    with_predictions,
    with_probabilities,
)
from shardlearn.runtime import materialize
from shardlearn.sources.files import subpath
from shardlearn.sources.versioned import VersionedTable
from shardlearn.streaming.runner import MAX_COMMITS, checkpointed_writer, for_each_batch


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions from all committed micro-batches."""
    schema = "row_id bigint, prediction int, probability double"
    return spark.read.schema(schema).parquet(subpath(output, "predictions"))


def predict(images: DataFrame, model: Model, output: str) -> DataStreamWriter:
    """Return a writer that appends each incoming image's predicted label to a table, exactly once."""
    predictions = with_predictions(flatten_images(images), model)
    return (
        checkpointed_writer(predictions, output)
        .format("parquet")
        .option("path", subpath(output, "predictions"))
    )


def label_metrics_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of running metrics, keyed by label."""
    schema = "label int, n bigint, n_correct bigint, loss double"
    return VersionedTable(spark, subpath(output, "quality"), schema, ["label"])


def evaluate(
    images: DataFrame, one_hot_labels: DataFrame, model: Model, output: str
) -> DataStreamWriter:
    """Join images and labels on ``row_id``, in any arrival order, and upsert each label's correct count and loss.

    Images are scored before the join, so the join state stores probabilities rather than pixels.
    """
    scored = with_probabilities(flatten_images(images), model).drop("features")

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        table = label_metrics_table(batch_df.sparkSession, output)
        batch_metrics = materialize(
            compute_metrics(batch_df, ["label"]).drop("accuracy")
        )
        combined_metrics = (
            table.read().join(batch_metrics, "label", "left_semi").union(batch_metrics)
        )
        updated_metrics = combined_metrics.groupBy("label").agg(
            F.sum("n").alias("n"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum(F.col("loss") * F.col("n")) / F.sum("n")).alias("loss"),
        )
        table.append(updated_metrics, batch_id)
        table.compact(MAX_COMMITS)

    return for_each_batch(
        scored.join(decode_labels(one_hot_labels), "row_id"), output, upsert_metrics
    )
