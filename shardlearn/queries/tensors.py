"""Queries on the image and label tensors stored in tables or NPY files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.paths import TEST, TRAIN
from shardlearn.functions.tensors import (
    mean,
    onehot_to_label,
    position_weighted_sum,
    total,
)
from shardlearn.plans.ingest import import_examples, import_exports, import_tensor_files
from shardlearn.runtime import new_temp_path, ensure_min_partitions
from shardlearn.sources.tables import read_table
from shardlearn.sources.tensors import TensorFolder, union_splits


def read_tensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every complete NPY file, and return the size and two checksums of each slice along its first axis."""
    slices = import_tensor_files(
        ensure_min_partitions(read_table(spark, data_dir, "tensor_files")),
        new_temp_path(spark, "npy-import"),
    )
    return slices.select(
        "path",
        "position",
        "dtype",
        F.array_size("values").alias("n_values"),
        total("values").alias("value_sum"),
        position_weighted_sum("values").alias("weighted_sum"),
    )


def pair_tensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each export's image and label files into a table, and return each example's label and pixel mean."""
    examples = import_exports(
        ensure_min_partitions(read_table(spark, data_dir, "tensor_files")),
        new_temp_path(spark, "export-import"),
    )
    return examples.select(
        "folder", "position", "label", mean("features").alias("pixel_mean")
    )


def zip_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits as flattened, labelled examples. Return every joined row, labelled or not, with a checksum."""
    tensors = TensorFolder(spark, data_dir)
    import_examples(tensors, new_temp_path(spark, "examples"))
    joined = union_splits(
        lambda split: tensors.pictures(split).join(tensors.onehots(split), "row_id")
    )
    return joined.select(
        "split",
        "row_id",
        onehot_to_label("onehot").alias("label"),
        (
            F.array_size("onehot")
            - F.array_size(F.array_remove("onehot", F.lit(1).cast("float")))
        ).alias("n_ones"),
        F.array_size("features").alias("n_features"),
        position_weighted_sum("features").alias("weighted_sum"),
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed shape and unmatched row count of the image and label tensors in both splits."""
    tensors = TensorFolder(spark, data_dir)
    return tensors.shapes(TRAIN).union(tensors.shapes(TEST))
