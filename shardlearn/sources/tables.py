"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlearn.sources.files import subpath

# Height, width and channels of the images in x_train and x_test; also the input shape of the stored models.
PICTURE_SHAPE = (4, 4, 3)
# Length of the one-hot vectors in y_train and y_test.
N_LABELS = 42
# Input shape of the network in backbone_weights, and the last convolution in each of its five blocks.
BACKBONE_SHAPE = (224, 224, 3)
BACKBONE_BLOCK_ENDS = ("conv2", "conv4", "conv7", "conv10", "conv13")

_VALUES_PER_ROW_GROUP = 1 << 22

_PICTURES_SCHEMA = "row_id bigint, pixels array<array<array<float>>>"
_LABELS_SCHEMA = "row_id bigint, onehot array<float>"
_TENSORS_SCHEMA = "model string, tensor int, name string, shape array<int>, trainable boolean, weights array<float>"

SCHEMAS = {
    "image_index": "line_no bigint, id string, url string, landmark_id bigint",
    "index_lines": "line_no bigint, line string",
    "url_responses": "url string, host string, status int, content_type string, body binary",
    "image_store": "path string, modified_at timestamp, content binary",
    "x_train": _PICTURES_SCHEMA,
    "x_test": _PICTURES_SCHEMA,
    "y_train": _LABELS_SCHEMA,
    "y_test": _LABELS_SCHEMA,
    "tensor_files": "path string, content binary",
    "model_weights": _TENSORS_SCHEMA,
    "backbone_weights": _TENSORS_SCHEMA,
    "run_settings": (
        "run_id bigint, model string, saved_config string, epochs int, batch_size int, "
        "validation_split double, weightages array<double>"
    ),
    "shard_updates": (
        "update_id bigint, run_id bigint, round_no int, shard int, received_at timestamp, acc double, "
        "n bigint, deltas array<array<float>>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return subpath(data_dir, f"{name}.parquet")


def wide_row_options(values_per_row: int) -> dict[str, str]:
    """Return Parquet write options that limit the row group size for rows of ``values_per_row`` numbers.

    Readers decode thousands of rows of a row group at once, and pixels compress so well that a default-sized row
    group would not fit in a task's memory.
    """
    return {
        "parquet.block.row.count.limit": str(
            max(1, _VALUES_PER_ROW_GROUP // max(1, values_per_row))
        )
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a single Parquet file or a folder of them."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
