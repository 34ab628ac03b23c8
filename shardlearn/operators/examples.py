"""Convert images and one-hot labels into examples: rows of ``row_id``, ``label`` and flat ``features``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shardlearn.functions.arrow import to_list_array, to_matrix
from shardlearn.functions.tensors import flatten_image, onehot_to_label
from shardlearn.runtime import ship_package

_EXPORT_FILE_PATTERN = r"(?s)\A(.*)/([xy])\.npy\z"


def flatten_images(images: DataFrame) -> DataFrame:
    """Replace nested ``pixels`` with flat ``features``."""
    return images.withColumn("features", flatten_image("pixels")).drop("pixels")


def decode_labels(onehot_labels: DataFrame) -> DataFrame:
    """Decode one-hot vectors into rows of ``row_id`` and ``label``, dropping unlabelled rows."""
    return onehot_labels.select(
        "row_id", onehot_to_label("onehot").alias("label")
    ).filter(F.col("label").isNotNull())


def join_images_with_labels(images: DataFrame, onehot_labels: DataFrame) -> DataFrame:
    """Build examples by inner-joining flattened images with decoded labels on ``row_id``."""
    return images.join(decode_labels(onehot_labels), "row_id").select(
        "row_id", "label", "features"
    )


def unusable_rows(images: DataFrame, onehot_labels: DataFrame) -> DataFrame:
    """Return the rows ``join_images_with_labels`` drops, with a ``reason``: no_picture, no_label_row or no_label."""
    left = images.select("row_id", F.lit(True).alias("has_picture"))
    right = onehot_labels.select(
        "row_id", onehot_to_label("onehot").isNotNull().alias("has_label")
    )
    reason = (
        F.when(F.col("has_picture").isNull(), "no_picture")
        .when(F.col("has_label").isNull(), "no_label_row")
        .when(~F.col("has_label"), "no_label")
    )
    return (
        left.join(right, "row_id", "full")
        .select("row_id", reason.alias("reason"))
        .dropna()
    )


def tensor_shape(df: DataFrame, column: str, other: DataFrame) -> DataFrame:
    """Profile a nested array column in one row: ``shape``, values per row and count of rows unmatched in ``other``."""
    depth = df.schema[column].dataType.simpleString().count("array<")
    values = F.col(column)
    lengths = [F.array_size(values)]
    for _ in range(depth - 1):
        lengths.append(
            F.array_max(F.transform(values, lambda inner: F.array_size(inner)))
        )
        values = F.flatten(values)
    row_sizes = df.select(
        "row_id",
        F.array(*lengths).alias("lengths"),
        F.array_size(values).alias("n_values"),
    )
    dimensions = [
        F.count("*"),
        *(F.coalesce(F.max(F.get("lengths", axis)), F.lit(0)) for axis in range(depth)),
    ]
    return row_sizes.join(
        other.select("row_id", F.lit(True).alias("paired")), "row_id", "left"
    ).agg(
        F.count("*").alias("n_rows"),
        F.concat_ws("x", *dimensions).alias("shape"),
        F.min("n_values").alias("min_values"),
        F.max("n_values").alias("max_values"),
        F.count_if(F.col("paired").isNull()).alias("n_unpaired"),
    )


def with_nested_pixels(images: DataFrame, shape: Sequence[int]) -> DataFrame:
    """Reshape flat ``pixels`` to (row, column, channel). Binary input is read as uint8 and scaled to [0, 1].

    Missing trailing dimensions in ``shape`` default to 1.
    """
    if len(shape) > 3:
        raise ValueError(
            f"A picture has at most three axes, not the shape {tuple(shape)}"
        )
    ship_package(images.sparkSession)
    full_shape = (*shape, 1, 1, 1)[:3]
    is_binary = images.schema["pixels"].dataType == BinaryType()

    @F.arrow_udf("array<array<array<float>>>")
    def reshape_pixels(pixels: pa.Array) -> pa.Array:
        if is_binary:
            values = np.frombuffer(b"".join(pixels.to_pylist()), np.uint8) / np.float32(
                255
            )
        else:
            values = to_matrix(pixels)
        return to_list_array(values.reshape(len(pixels), *full_shape))

    return images.withColumn("pixels", reshape_pixels("pixels"))


def normalized_pixel_values() -> Column:
    """Return the pixel ``values`` of an NPY slice, scaled to [0, 1] if they were stored as uint8."""
    scaled = F.transform("values", lambda value: value / 255)
    return F.when(F.col("dtype") == "|u1", scaled).otherwise(F.col("values"))


def filter_export_files(tensor_files: DataFrame, file_stem: str) -> DataFrame:
    """Filter to files named ``<folder>/x.npy`` or ``<folder>/y.npy``, depending on ``file_stem``."""
    return tensor_files.filter(F.col("path").endswith(f"/{file_stem}.npy"))


def join_exports(image_slices: DataFrame, label_slices: DataFrame) -> DataFrame:
    """Join each folder's image and label slices on ``position``, truncating to the shorter file."""
    images = image_slices.select(
        _export_folder(), "position", normalized_pixel_values().alias("features")
    )
    labels = label_slices.select(
        _export_folder(), "position", onehot_to_label("values").alias("label")
    )
    # Force a sort-merge join: Spark estimates the slices' size from their file paths and would broadcast them.
    return images.join(labels.hint("merge"), ["folder", "position"])


def find_export_problems(headers: DataFrame) -> DataFrame:
    """Return folders whose image and label files do not match, with both lengths and a ``problem``.

    The problem is ``missing_file``, ``unreadable_file`` or ``unequal_lengths``.
    """
    file_stem = F.regexp_extract("path", _EXPORT_FILE_PATTERN, 2)
    folders = headers.groupBy(_export_folder()).agg(
        F.count_if(file_stem != "").alias("n_files"),
        F.max(F.when(file_stem == "x", F.get("shape", 0))).alias("n_pictures"),
        F.max(F.when(file_stem == "y", F.get("shape", 0))).alias("n_labels"),
    )
    problem = (
        F.when(F.col("n_files") < 2, "missing_file")
        .when(
            F.col("n_pictures").isNull() | F.col("n_labels").isNull(), "unreadable_file"
        )
        .when(F.col("n_pictures") != F.col("n_labels"), "unequal_lengths")
    )
    return folders.select(
        "folder", "n_pictures", "n_labels", problem.alias("problem")
    ).dropna(subset="problem")


def _export_folder() -> Column:
    return F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder")
