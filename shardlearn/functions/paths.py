"""Build and parse image store paths, and extract hosts from URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

_IMAGE_PATH = r"\A(train|test)/(0|[1-9][0-9]{0,17})/([^/]+)\.jpg\z"


def image_path(split: str) -> Column:
    """Build the path ``<split>/<landmark_id>/<id>.jpg``, or null if ``landmark_id`` or ``id`` is null."""
    folder = F.concat(
        F.lit(f"{split}/"), F.col("landmark_id").cast("string"), F.lit("/")
    )
    return F.concat(folder, F.col("id"), F.lit(".jpg"))


def with_path_parts(df: DataFrame) -> DataFrame:
    """Parse ``path`` into ``split``, ``landmark_id`` and ``id`` columns; all three are null for an invalid path."""

    def extract(group: int) -> Column:
        return F.nullif(F.regexp_extract("path", _IMAGE_PATH, group), F.lit(""))

    return df.withColumns(
        {
            "split": extract(1),
            "landmark_id": extract(2).cast("bigint"),
            "id": extract(3),
        }
    )


def filter_image_paths(df: DataFrame, split: str | None = None) -> DataFrame:
    """Keep rows with a valid image path, optionally for a single split, and add the parsed path columns."""
    if split is not None:
        df = df.filter(F.col("path").startswith(f"{split}/"))
    return with_path_parts(df.filter(F.col("path").rlike(_IMAGE_PATH)))


def url_host(url_col: str) -> Column:
    """Extract the lower-cased text between the first ``://`` and the next slash; empty if there is no ``://``."""
    return F.lower(F.regexp_extract(url_col, "://([^/]*)", 1))
