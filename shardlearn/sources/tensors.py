"""Read the four training input tensors from a folder: ``x_train``, ``y_train``, ``x_test`` and ``y_test``."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.paths import SPLITS
from shardlearn.models.network import Backbone
from shardlearn.operators import examples
from shardlearn.operators.scoring import extract_features
from shardlearn.runtime import new_temp_path, ensure_min_partitions
from shardlearn.sources import files, npy
from shardlearn.sources.tables import read_table, table_path, wide_row_options
from shardlearn.sources.versioned import latest_commit


def union_splits(read_split: Callable[[str], DataFrame]) -> DataFrame:
    """Call ``read_split`` for each split and union the results, with ``split`` as the first column."""
    train, test = (
        read_split(split).select(F.lit(split).alias("split"), "*") for split in SPLITS
    )
    return train.union(test)


class TensorFolder:
    """Reads the tensors from ``<name>.parquet`` tables or ``<name>.npy`` files.

    A versioned folder is read at its latest commit. An NPY file is converted to Parquet on first use, so that
    counting and ranking do not reread its values; each row's index in the file becomes its ``row_id``. If a
    ``backbone`` is given, it is used to extract the features of each image.
    """

    def __init__(
        self, spark: SparkSession, folder: str, backbone: Backbone | None = None
    ) -> None:
        self.spark = spark
        self.folder = latest_commit(spark, folder) or str(folder)
        self._backbone = backbone
        self._tables: dict[str, DataFrame] = {}

    def pictures(self, split: str) -> DataFrame:
        """Return ``row_id`` and flattened ``features`` of all images, labelled or not, partitioned across all cores."""
        flattened = ensure_min_partitions(
            examples.flatten_images(self._table(f"x_{split}"))
        )
        return (
            flattened
            if self._backbone is None
            else extract_features(flattened, self._backbone)
        )

    def onehots(self, split: str) -> DataFrame:
        """Return the split's one-hot labels as ``row_id`` and ``onehot``."""
        return self._table(f"y_{split}")

    def examples(self, split: str) -> DataFrame:
        """Return ``row_id``, ``label`` and ``features`` of the labelled images."""
        return examples.join_images_with_labels(
            self.pictures(split), self.onehots(split)
        )

    def labels(self, split: str) -> DataFrame:
        """Return ``row_id`` and ``label`` of the labelled images."""
        return examples.decode_labels(self.onehots(split)).join(
            self._table(f"x_{split}"), "row_id", "left_semi"
        )

    def unusable_rows(self, split: str) -> DataFrame:
        """Return ``row_id`` and ``reason`` for rows that cannot be used as examples."""
        return examples.unusable_rows(self._table(f"x_{split}"), self.onehots(split))

    def shapes(self, split: str) -> DataFrame:
        """Return the name, measured shape and unmatched row count for each of the split's two tensors."""
        x = self._table(f"x_{split}")
        y = self.onehots(split)
        x_shape = examples.tensor_shape(x, "pixels", y).select(
            F.lit(f"x_{split}").alias("tensor"), "*"
        )
        return x_shape.union(
            examples.tensor_shape(y, "onehot", x).select(F.lit(f"y_{split}"), "*")
        )

    def classes(self) -> DataFrame | None:
        """Return the table that maps labels to class ids, or None if the folder has none."""
        path = table_path(self.folder, "classes")
        return self.spark.read.parquet(path) if files.exists(self.spark, path) else None

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            npy_path = files.subpath(self.folder, f"{name}.npy")
            if files.exists(self.spark, npy_path):
                self._tables[name] = self._converted(name, npy_path)
            else:
                self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def _converted(self, name: str, npy_path: str) -> DataFrame:
        file_df = npy.list_files(self.spark, npy_path)
        header = npy.read_headers(file_df).first()
        if header is None or header["problem"]:
            raise ValueError(
                f"{npy_path} is unusable: {header['problem'] if header else 'empty'}"
            )
        slices = npy.read_slices(file_df, precision=np.float32).withColumnRenamed(
            "position", "row_id"
        )
        if name.startswith("y_"):
            df = slices.select(
                "row_id", F.col("values").cast("array<float>").alias("onehot")
            )
        else:
            df = slices.select(
                "row_id",
                examples.normalized_pixel_values().cast("array<float>").alias("pixels"),
            )
            df = examples.with_nested_pixels(df, header["shape"][1:])
        temp_dir = new_temp_path(self.spark, "converted")
        df.write.options(**wide_row_options(math.prod(header["shape"][1:]))).parquet(
            table_path(temp_dir, name)
        )
        return read_table(self.spark, temp_dir, name)
