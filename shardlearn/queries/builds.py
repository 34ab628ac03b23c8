"""Queries that download photos and build image datasets. The ``url_responses`` table simulates HTTP responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlearn.operators.backfill import counts_towards_quota, with_waves
from shardlearn.operators.downloads import download, count_outcomes_by_host
from shardlearn.operators.sampling import PHOTO_KEY, TRAIN_QUOTAS, get_eligible_classes
from shardlearn.plans import curation
from shardlearn.plans.ingest import fetch_index
from shardlearn.queries.inputs import load_index_and_fetcher
from shardlearn.runtime import materialize, new_temp_path
from shardlearn.sources.image_store import ImageStore
from shardlearn.sources.tables import read_table


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every URL in the index and return each line's outcome, with the size and SHA-256 of valid images."""
    return fetch_index(
        *load_index_and_fetcher(spark, data_dir), new_temp_path(spark, "downloads")
    )


def fetch_failures_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count download outcomes per host to locate broken links in the index."""
    return count_outcomes_by_host(download(*load_index_and_fetcher(spark, data_dir)))


def backfill_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the quota of every eligible class, and return each attempt with its backfill ``wave`` and success flag."""
    index, fetcher = load_index_and_fetcher(spark, data_dir)
    classes = materialize(get_eligible_classes(index, TRAIN_QUOTAS))
    attempts = curation.fetch_classes(
        index, classes, TRAIN_QUOTAS, fetcher, new_temp_path(spark, "backfill")
    )
    return with_waves(attempts).select(
        *PHOTO_KEY, "wave", counts_towards_quota().alias("ok")
    )


def curation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quotas, image counts and backfill counts per sampled class for fresh training and test builds."""
    return curation.forecast_builds(
        *load_index_and_fetcher(spark, data_dir), new_temp_path(spark, "forecast")
    )


def build_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store of 30 to 50 training images for each of 1,066 classes, and return the manifest."""
    manifest = curation.build_train_set(
        *load_index_and_fetcher(spark, data_dir), new_temp_path(spark, "train-set")
    )
    return manifest.drop("origin")


def build_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store of 3 to 5 unseen images for each class in ``image_store``, and return the manifest."""
    index, fetcher = load_index_and_fetcher(spark, data_dir)
    training_store = read_table(spark, data_dir, "image_store")
    manifest = curation.build_test_set(
        index, training_store, fetcher, new_temp_path(spark, "test-set")
    )
    return manifest.select(*PHOTO_KEY, "url", "quota", "role", "path")


def resume_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the training set build from a copy of ``image_store``, marking each image as stored or fetched."""
    output = new_temp_path(spark, "resumed-train-set")
    ImageStore(spark, curation.store_folder(output)).replace(
        read_table(spark, data_dir, "image_store")
    )
    manifest = curation.build_train_set(
        *load_index_and_fetcher(spark, data_dir), output
    )
    return manifest.select(*PHOTO_KEY, "role", "origin", "path")
