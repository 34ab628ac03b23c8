"""Queries on the image files in ``image_store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.images import channel_means, pixel_value
from shardlearn.functions.paths import SPLITS, TEST, TRAIN, filter_image_paths
from shardlearn.functions.tensors import flatten_image, mean
from shardlearn.operators import store_checks
from shardlearn.operators.resizing import TEST_TARGET, TRAIN_TARGET, ImageTarget
from shardlearn.operators.sampling import PHOTO_KEY
from shardlearn.plans.stores import resize_store, verify_store, write_tensors
from shardlearn.runtime import new_temp_path, ensure_min_partitions
from shardlearn.sources.image_store import ImageStore
from shardlearn.sources.tables import PICTURE_SHAPE, read_table

MODEL_INPUT = ImageTarget(
    width=PICTURE_SHAPE[1], height=PICTURE_SHAPE[0], image_format="png"
)
_GREEN = 1


def list_store_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes in the training split, parsed from directory names, with their file counts."""
    return store_checks.count_files_per_class(_files(spark, data_dir))


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all indexed photos whose training image is missing or corrupt."""
    index = read_table(spark, data_dir, "image_index")
    return store_checks.find_pending_photos(
        index, ensure_min_partitions(_files(spark, data_dir))
    ).select(*PHOTO_KEY, "url", "path", "reason")


def exclude_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set candidates: photos from the training classes that are not stored in the training split."""
    return store_checks.find_unused_photos(
        read_table(spark, data_dir, "image_index"), _files(spark, data_dir)
    )


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every file for an invalid path, train/test leakage, an unknown class or a missing index entry."""
    return store_checks.audit_files(
        _files(spark, data_dir), read_table(spark, data_dir, "image_index")
    )


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid image to RGB and return its format, dimensions and channel means."""
    images = store_checks.filter_valid_images(
        ensure_min_partitions(_files(spark, data_dir))
    )
    with_means = images.withColumn("means", channel_means(F.col("image")))
    return with_means.select(
        "path", "image.format", "image.width", "image.height", "means.*"
    )


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file, quarantine invalid images and return all validation results."""
    return verify_store(
        ensure_min_partitions(_files(spark, data_dir)),
        new_temp_path(spark, "verified-store"),
    )


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize training images to 224x224 and test images to 800x800 (nearest neighbour) and write a new store.

    Returns each resized image's channel means and the mean of its top-left quadrant. For PNG sources, which
    decode identically across platforms, also returns the SHA-256 of the pixels.
    """
    image = F.col("image")
    half_width = (image["width"] / 2).cast("int")
    metrics = {
        "side": image["width"],
        "means": channel_means(image),
        "corner": channel_means(image, half_width, half_width),
        "sha256": F.when(image["format"] == "png", F.sha2(image["pixels"], 256)),
    }
    targets = {TRAIN: TRAIN_TARGET, TEST: TEST_TARGET}
    resized = resize_store(
        ensure_min_partitions(_files(spark, data_dir)),
        targets,
        new_temp_path(spark, "resized-store"),
        metrics,
    )
    top_left_mean = (
        F.col("corner.mean_r") + F.col("corner.mean_g") + F.col("corner.mean_b")
    ) / 3
    return resized.select(
        "path", "side", "means.*", top_left_mean.alias("mean_top_left"), "sha256"
    )


def resize_images_bicubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize all images to 224x224 with bicubic interpolation and write a new store.

    Returns each resized image's channel means and the green value of every 16th pixel along its diagonal.
    """
    image = F.col("image")
    target = ImageTarget(224, 224, "bicubic")
    metrics = {
        "means": channel_means(image),
        "diagonal": F.array(
            *[
                pixel_value(image, offset, offset, _GREEN)
                for offset in range(0, target.width, 16)
            ]
        ),
    }
    output_path = new_temp_path(spark, "smooth-store")
    resized = resize_store(
        ensure_min_partitions(_files(spark, data_dir)),
        dict.fromkeys(SPLITS, target),
        output_path,
        metrics,
    )
    return resized.select("path", "means.*", "diagonal")


def write_store_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the files as a table grouped by class, then read it back and return per-class counts and checksums."""
    store = ImageStore(spark, new_temp_path(spark, "store-by-class"))
    store.replace(
        filter_image_paths(_files(spark, data_dir)).filter(F.col("content").isNotNull())
    )
    files_by_class = store.read().groupBy("split", "landmark_id")
    return files_by_class.agg(
        F.count("*").alias("n_files"),
        F.sum(F.length("content")).alias("n_bytes"),
        F.sum(F.crc32("content")).alias("crc_sum"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def images_to_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored images to 4x4 tensors and one-hot labels, and return each example's label and pixel mean."""
    dataset = write_tensors(
        ensure_min_partitions(_files(spark, data_dir)),
        MODEL_INPUT,
        new_temp_path(spark, "tensors"),
    )
    return dataset.examples.select(
        "split",
        "row_id",
        *PHOTO_KEY,
        "label",
        F.lit(dataset.n_classes).alias("n_classes"),
        mean(flatten_image("pixels")).alias("pixel_mean"),
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_store").select("path", "content")
