"""Inventory, completeness and integrity checks for an image store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.images import has_image_signature, with_image
from shardlearn.functions.paths import (
    TEST,
    TRAIN,
    filter_image_paths,
    image_path,
    with_path_parts,
)
from shardlearn.operators.sampling import PHOTO_KEY, deduplicate_photos
from shardlearn.operators.skew import skew_aware_join

STATUS_VALID = "ok"


def with_validation_status(files: DataFrame) -> DataFrame:
    """Add each file's decoded ``image`` and validation status, based on its content rather than its name.

    The status column, ``verdict``, is ``unreadable``, ``empty``, ``not_image``, ``damaged`` or ``ok``.
    """
    content = F.col("content")
    status = (
        F.when(content.isNull(), "unreadable")
        .when(F.length(content) == 0, "empty")
        .when(~has_image_signature(content), "not_image")
        .when(F.col("image").isNull(), "damaged")
        .otherwise(STATUS_VALID)
    )
    return with_image(files).withColumn("verdict", status)


def filter_valid_images(files: DataFrame) -> DataFrame:
    """Return the complete, decodable files, each with its decoded ``image``."""
    return with_image(files).filter(F.col("image").isNotNull())


def get_training_photos(files: DataFrame) -> DataFrame:
    """Return the class and id of every file in the training split, without validating its content."""
    return filter_image_paths(files, TRAIN).select(*PHOTO_KEY)


def get_training_classes(files: DataFrame) -> DataFrame:
    """Return the distinct classes in the training split."""
    return get_training_photos(files).select("landmark_id").distinct()


def count_files_per_class(files: DataFrame) -> DataFrame:
    """Count the training and test files of each class in the training split."""
    counts = [
        F.count_if(F.col("split") == split).alias(f"n_{split}_files")
        for split in (TRAIN, TEST)
    ]
    return (
        filter_image_paths(files)
        .groupBy("landmark_id")
        .agg(*counts)
        .filter(F.col("n_train_files") > 0)
    )


def find_pending_photos(index: DataFrame, files: DataFrame) -> DataFrame:
    """Return photos without a valid training image, with their ``path`` and a ``reason``: missing or damaged."""
    validated_df = with_image(files.filter(F.col("path").startswith(f"{TRAIN}/")))
    validated_df = validated_df.select(
        "path", F.col("image").isNotNull().alias("intact")
    )
    reason = F.when(F.col("intact").isNull(), "missing").when(
        ~F.col("intact"), "damaged"
    )
    joined_df = (
        deduplicate_photos(index)
        .withColumn("path", image_path(TRAIN))
        .join(validated_df, "path", "left")
    )
    return (
        joined_df.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("intact")
    )


def find_unused_photos(index: DataFrame, files: DataFrame) -> DataFrame:
    """Return test candidates: photos of the training classes that are not in the training split."""
    candidates = skew_aware_join(
        index,
        get_training_classes(files),
        ["landmark_id"],
        salt_by="line_no",
        how="left_semi",
    )
    return deduplicate_photos(candidates).join(
        get_training_photos(files), PHOTO_KEY, "left_anti"
    )


def audit_files(files: DataFrame, index: DataFrame) -> DataFrame:
    """Return each file's path components and its first failed check as ``finding``.

    Findings are ``stray`` (unrecognized path), ``in_train`` (test photo also in the training split),
    ``unknown_class`` (test class with no training files), ``not_indexed`` (photo not in the index) or ``ok``.
    """
    paths = files.select("path")
    match_flag = F.lit(True)
    known_classes = get_training_classes(paths).withColumn("known_class", match_flag)
    images = (
        skew_aware_join(
            filter_image_paths(paths),
            known_classes,
            ["landmark_id"],
            salt_by="id",
            how="left",
        )
        .join(
            get_training_photos(paths).withColumn("trained_on", match_flag),
            PHOTO_KEY,
            "left",
        )
        .join(
            index.select(*PHOTO_KEY).distinct().withColumn("indexed", match_flag),
            PHOTO_KEY,
            "left",
        )
    )
    in_test = F.col("split") == TEST
    finding = (
        F.when(in_test & F.col("trained_on"), "in_train")
        .when(in_test & F.col("known_class").isNull(), "unknown_class")
        .when(F.col("indexed").isNull(), "not_indexed")
        .otherwise("ok")
    )
    invalid_paths = (
        with_path_parts(paths)
        .filter(F.col("split").isNull())
        .withColumn("finding", F.lit("stray"))
    )
    return images.select(
        "path", "split", *PHOTO_KEY, finding.alias("finding")
    ).unionByName(invalid_paths)
