"""Run backbone or model inference on a DataFrame of ``features`` and compute evaluation metrics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.arrow import pack_rows, to_list_array, to_matrix
from shardlearn.functions.tensors import argmax
from shardlearn.models.learner import Model, row_chunks
from shardlearn.models.network import PROBABILITY_EPSILON, Backbone
from shardlearn.runtime import materialize, ship_package


def extract_features(rows: DataFrame, backbone: Backbone) -> DataFrame:
    """Replace ``features`` with the flattened output of a frozen backbone network.

    The backbone takes a matrix with one example per row and returns an array whose first axis is the batch dimension.
    """
    return rows.withColumn(
        "features", _apply_inference_udf(rows.sparkSession, backbone, "features")
    )


def pack_features(
    rows: DataFrame,
    n_features: int,
    backbone: Backbone | None = None,
    single_precision: bool = False,
) -> DataFrame:
    """Serialize ``features`` to binary, applying ``backbone`` first if given. Inputs need ``n_features`` values."""
    ship_package(rows.sparkSession)

    @F.arrow_udf("binary")
    def pack(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        if matrix.shape[1] != n_features:
            raise ValueError(
                f"The model takes {n_features} features, but the examples have {matrix.shape[1]}"
            )
        values = matrix if backbone is None else _apply_in_chunks(backbone, matrix)
        return pack_rows(
            values.astype(np.float32, copy=False) if single_precision else values
        )

    return rows.withColumn("features", pack("features"))


def extract_image_features(images: DataFrame, backbone: Backbone) -> DataFrame:
    """Replace ``pixels``, the RGB bytes of equally sized images, with ``features`` extracted by the backbone.

    Pixels are transferred as bytes and scaled to floats in [0, 1] in batches. The backbone's ``pictures_per_call``
    attribute sets the batch size (default 1). Null pixels produce null features.
    """
    ship_package(images.sparkSession)
    batch_size = getattr(backbone, "pictures_per_call", 1)

    def iter_features(batch: pa.Array) -> Iterator[np.ndarray]:
        for buffers in batched(
            (pixels.as_buffer() for pixels in batch if pixels.is_valid), batch_size
        ):
            inputs = np.stack(
                [np.frombuffer(pixels, np.uint8) for pixels in buffers]
            ) / np.float32(255)
            yield from backbone(inputs).reshape(len(buffers), -1).astype(np.float32)

    @F.arrow_udf("array<float>")
    def extract(batch: pa.Array) -> pa.Array:
        features = iter_features(batch)
        return pa.array(
            [next(features) if pixels.is_valid else None for pixels in batch],
            pa.list_(pa.float32()),
        )

    return images.withColumn("features", extract("pixels")).drop("pixels")


def probabilities(
    spark: SparkSession, model: Model, features: Column | str = "features"
) -> Column:
    """Return an array column with the model's predicted probability for each label."""
    return _apply_inference_udf(spark, model.probabilities, features)


def with_probabilities(rows: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``probabilities``."""
    return rows.withColumn("probabilities", probabilities(rows.sparkSession, model))


def with_predictions(rows: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with the top ``prediction`` and its ``probability``, breaking ties by lowest label."""
    prediction_columns = {
        "prediction": argmax("probabilities"),
        "probability": F.array_max("probabilities"),
    }
    return (
        with_probabilities(rows, model)
        .withColumns(prediction_columns)
        .drop("features", "probabilities")
    )


def example_loss() -> Column:
    """Return the cross-entropy loss for a row's ``label``, clipping the probability to keep the loss finite."""
    probability = F.col("probabilities")[F.col("label")]
    return -F.log(
        F.greatest(
            F.lit(PROBABILITY_EPSILON),
            F.least(probability, F.lit(1 - PROBABILITY_EPSILON)),
        )
    )


def compute_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_correct``, mean ``loss`` and ``accuracy`` from ``probabilities`` and ``label``."""
    totals = scored.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_if(argmax("probabilities") == F.col("label")).alias("n_correct"),
        F.avg(example_loss()).alias("loss"),
    )
    return totals.withColumn("accuracy", F.try_divide("n_correct", "n"))


def compute_metrics_by_model(
    examples: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Evaluate each named ``model`` with ``compute_metrics`` in a single pass over the examples."""
    scores = [
        F.struct(F.lit(name), probabilities(examples.sparkSession, model))
        for name, model in models.items()
    ]
    return compute_metrics(
        examples.select(
            "label", F.inline(F.array(*scores)).alias("model", "probabilities")
        ),
        ["model"],
    )


def compute_metrics_by_label(scored: DataFrame) -> DataFrame:
    """Compute each label's example and prediction counts, loss and most common misprediction (``confused_with``)."""
    confusion_matrix = materialize(
        scored.groupBy("label", argmax("probabilities").alias("prediction")).agg(
            F.count("*").alias("times"), F.sum(example_loss()).alias("summed_loss")
        )
    )
    is_correct = F.col("prediction") == F.col("label")
    error_sort_key = F.when(~is_correct, F.struct(-F.col("times"), "prediction"))
    label_metrics = confusion_matrix.groupBy("label").agg(
        F.sum("times").alias("n"),
        F.sum(F.when(is_correct, F.col("times")).otherwise(0)).alias("n_correct"),
        (F.sum("summed_loss") / F.sum("times")).alias("loss"),
        F.min(error_sort_key)["prediction"].alias("confused_with"),
    )
    pred_counts = confusion_matrix.groupBy(F.col("prediction").alias("label")).agg(
        F.sum("times").alias("n_predicted")
    )
    joined = label_metrics.join(pred_counts, "label", "left").fillna(0, ["n_predicted"])
    return joined.select(
        "label", "n", "n_correct", "n_predicted", "loss", "confused_with"
    )


def _apply_inference_udf(
    spark: SparkSession, inference_fn: Backbone, features: Column | str
) -> Column:
    ship_package(spark)

    @F.arrow_udf("array<double>")
    def run_inference(batch: pa.Array) -> pa.Array:
        return to_list_array(_apply_in_chunks(inference_fn, to_matrix(batch)))

    return run_inference(features)


def _apply_in_chunks(inference_fn: Backbone, matrix: np.ndarray) -> np.ndarray:
    outputs = [
        inference_fn(matrix[chunk].astype(np.float64)) for chunk in row_chunks(matrix)
    ]
    return np.concatenate(outputs, dtype=np.float64).reshape(len(matrix), -1)
