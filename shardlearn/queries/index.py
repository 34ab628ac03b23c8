"""Queries on the photo index: ingestion, class size statistics and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardlearn.functions.paths import TRAIN, image_path
from shardlearn.operators import sampling
from shardlearn.operators.sampling import PHOTO_KEY, TEST_QUOTAS, TRAIN_QUOTAS
from shardlearn.plans.ingest import import_index
from shardlearn.runtime import new_temp_path
from shardlearn.sources.index_csv import parse_lines
from shardlearn.sources.tables import read_table


def read_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw CSV index and return every record with its parse status: ok, malformed or bad_class."""
    lines = read_table(spark, data_dir, "index_lines")
    import_index(lines, new_temp_path(spark, "index-import"))
    return parse_lines(lines).drop("line")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count index lines and distinct photos per class, and flag classes that can fill the maximum training quota."""
    class_sizes = sampling.compute_class_sizes(
        read_table(spark, data_dir, "image_index")
    )
    return class_sizes.withColumn("eligible", F.col("n_images") >= TRAIN_QUOTAS.high)


def approx_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and approximate distinct photo counts per class, to profile a very large index cheaply."""
    return sampling.estimate_class_sizes(read_table(spark, data_dir, "image_index"))


def approx_class_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate class size percentiles, for choosing the quota bounds."""
    class_sizes = sampling.compute_class_sizes(
        read_table(spark, data_dir, "image_index")
    )
    return sampling.class_size_percentiles(class_sizes, (10, 25, 50, 75, 90, 99))


def class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index lines of the largest class, numbered in file order, with their target storage paths."""
    index = read_table(spark, data_dir, "image_index")
    lines = sampling.get_class_lines(index, sampling.find_largest_class(index))
    return lines.select(
        "line_no",
        "landmark_id",
        "position",
        "id",
        "url",
        image_path(TRAIN).alias("path"),
    )


def sample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,066 classes a build would sample, with their sampling rank and training and test quotas."""
    classes = sampling.sample_eligible_classes(
        read_table(spark, data_dir, "image_index"), TRAIN_QUOTAS
    )
    # The sample size is bounded, so a single-partition window is safe.
    rank_window = Window.orderBy(*sampling.class_sampling_order(TRAIN_QUOTAS.seed))
    return classes.select(
        "landmark_id",
        "n_images",
        F.row_number().over(rank_window).alias("draw_rank"),
        "quota",
        TEST_QUOTAS.per_class().alias("test_quota"),
    )


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample photos without replacement to fill each eligible class's quota exactly."""
    sampled = sampling.sample_photos_by_quota(
        _load_eligible_photos(spark, data_dir), TRAIN_QUOTAS
    )
    return sampled.select(*PHOTO_KEY, "line_no", "url", "quota", "draw_rank")


def backup_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsampled photos of each eligible class, with their fallback order for failed downloads."""
    queue = sampling.build_download_queue(
        _load_eligible_photos(spark, data_dir), TRAIN_QUOTAS
    )
    backups = queue.select(
        *PHOTO_KEY,
        "line_no",
        "url",
        (F.col("attempt_order") - F.col("quota")).alias("backup_order"),
    )
    return backups.filter(F.col("backup_order") > 0)


def _load_eligible_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    index = read_table(spark, data_dir, "image_index")
    return sampling.get_candidate_photos(
        index, sampling.get_eligible_classes(index, TRAIN_QUOTAS)
    )
