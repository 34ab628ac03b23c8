"""Build class-balanced, disjoint training and test sets from an index of photo URLs.

Both builds write to a single output folder:

* ``store``: the resized images of both splits, as an ``ImageStore``;
* ``<split>_attempts``: a log of all download attempts, including failures;
* ``<split>_classes``: each class's quota and shortfall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.paths import TEST, TRAIN, image_path
from shardlearn.operators import sampling, store_checks
from shardlearn.operators.backfill import (
    EXCLUDED,
    STORED,
    fill_quotas,
    counts_towards_quota,
    plan_attempts,
    with_shortfalls,
)
from shardlearn.operators.downloads import OK
from shardlearn.operators.resizing import (
    TEST_TARGET,
    TRAIN_TARGET,
    ImageTarget,
    resize_files,
)
from shardlearn.operators.sampling import (
    DEFAULT_CLASS_COUNT,
    PHOTO_KEY,
    TEST_QUOTAS,
    TRAIN_QUOTAS,
    Quotas,
)
from shardlearn.operators.skew import skew_aware_join, broadcast_if_small
from shardlearn.runtime import materialize, ensure_min_partitions
from shardlearn.sources.fetchers import Fetcher
from shardlearn.sources.files import subpath
from shardlearn.sources.image_store import ImageStore
from shardlearn.sources.versioned import publish


def store_folder(output: str) -> str:
    """Return the image store path under a build's output folder."""
    return subpath(output, "store")


def build_train_set(
    index: DataFrame,
    fetcher: Fetcher,
    output: str,
    quotas: Quotas = TRAIN_QUOTAS,
    n_classes: int = DEFAULT_CLASS_COUNT,
    target: ImageTarget = TRAIN_TARGET,
) -> DataFrame:
    """Sample classes and photos, download them, backfill failed downloads and store the resized images.

    The store may be partially populated: valid images count towards the quotas and are not fetched again, corrupt
    ones are replaced and all other files are preserved. Rerunning a completed build is idempotent.

    Returns a manifest with one row per image: its ``url``, ``quota``, ``role``, ``path``, ``origin``
    (``stored`` or ``fetched``) and, for downloads, ``source_width`` and ``source_height``.
    """
    store = ImageStore(index.sparkSession, store_folder(output))
    classes = sampling.sample_eligible_classes(index, quotas, n_classes)
    stored_photos = _get_valid_stored_photos(store, classes) if store.exists() else None
    attempts = fetch_classes(
        index, classes, quotas, fetcher, output, TRAIN, stored_photos
    )
    downloads = ensure_min_partitions(attempts.filter(F.col("outcome") == OK))
    if stored_photos is not None:
        downloads = downloads.join(stored_photos, PHOTO_KEY, "left_anti")
    _store_downloads(downloads, store, TRAIN, target)
    return _build_manifest(attempts, TRAIN)


def build_test_set(
    index: DataFrame,
    training_store: DataFrame,
    fetcher: Fetcher,
    output: str,
    quotas: Quotas = TEST_QUOTAS,
    target: ImageTarget = TEST_TARGET,
) -> DataFrame:
    """Build a test set for the classes in a training store, excluding the training photos.

    Only the ``path`` of the training files is used. Existing test images at the same paths are overwritten, and
    those that have since been added to the training set are removed to prevent leakage.

    Returns the same columns as ``build_train_set``.
    """
    training_photos = materialize(store_checks.get_training_photos(training_store))
    classes = materialize(
        training_photos.select("landmark_id")
        .distinct()
        .withColumn("quota", quotas.per_class())
    )
    excluded_photos = training_photos.withColumn("settled", F.lit(EXCLUDED))
    attempts = fetch_classes(
        index, classes, quotas, fetcher, output, TEST, excluded_photos
    )
    downloads = ensure_min_partitions(attempts.filter(F.col("outcome") == OK))
    store = ImageStore(index.sparkSession, store_folder(output))
    if store.exists():
        _remove_leaked_images(store, training_photos)
    _store_downloads(downloads, store, TEST, target)
    return _build_manifest(attempts, TEST)


def fetch_classes(
    index: DataFrame,
    classes: DataFrame,
    quotas: Quotas,
    fetcher: Fetcher,
    output: str,
    split: str = TRAIN,
    known_outcomes: DataFrame | None = None,
) -> DataFrame:
    """Download photos to fill each class's ``quota``, publish the shortfalls and return all attempts."""
    queue = plan_attempts(
        sampling.get_candidate_photos(index, classes), quotas, known_outcomes
    )
    attempts = fill_quotas(queue, fetcher, subpath(output, f"{split}_attempts"))
    publish(with_shortfalls(classes, attempts), subpath(output, f"{split}_classes"))
    return attempts


def forecast_builds(
    index: DataFrame,
    fetcher: Fetcher,
    output: str,
    quotas: Quotas = TRAIN_QUOTAS,
    test_quotas: Quotas = TEST_QUOTAS,
    n_classes: int = DEFAULT_CLASS_COUNT,
) -> DataFrame:
    """Forecast image counts per sampled class for fresh builds of both sets, without resizing or storing images.

    The test set uses the downloadable photos left over from training, so a single pass over each class's queue
    with the combined quota gives both counts.
    """
    classes = sampling.sample_eligible_classes(index, quotas, n_classes)
    queue = plan_attempts(sampling.get_candidate_photos(index, classes), quotas)
    combined_queue = queue.withColumn("quota", F.col("quota") + test_quotas.per_class())
    attempts = fill_quotas(
        combined_queue, fetcher, subpath(output, "forecast_attempts")
    )
    in_initial_sample = F.col("attempt_order") <= quotas.per_class()
    successes = attempts.filter(counts_towards_quota()).groupBy("landmark_id")
    successes = successes.agg(
        F.count("*").alias("n_working"), F.count_if(in_initial_sample).alias("n_drawn")
    )
    n_train = F.least("quota", "n_working")
    return (
        classes.join(successes, "landmark_id", "left")
        .fillna(0, ["n_working", "n_drawn"])
        .select(
            *classes.columns,
            n_train.cast("int").alias("n_train"),
            (n_train - F.col("n_drawn")).cast("int").alias("n_backfilled"),
            test_quotas.per_class().alias("test_quota"),
            (F.col("n_working") - n_train).cast("int").alias("n_test"),
        )
    )


def _get_valid_stored_photos(store: ImageStore, classes: DataFrame) -> DataFrame:
    training_files = store.read_spread(F.col("split") == TRAIN)
    class_files = skew_aware_join(
        training_files, classes, ["landmark_id"], salt_by="id", how="left_semi"
    )
    return materialize(
        store_checks.filter_valid_images(class_files).select(
            *PHOTO_KEY, F.lit(STORED).alias("settled")
        )
    )


def _remove_leaked_images(store: ImageStore, training_photos: DataFrame) -> None:
    leaked_paths = materialize(
        store.read(F.col("split") == TEST)
        .join(training_photos, PHOTO_KEY, "left_semi")
        .select("path")
    )
    if not leaked_paths.isEmpty():
        store.replace(
            store.read().join(broadcast_if_small(leaked_paths), "path", "left_anti")
        )


def _store_downloads(
    downloads: DataFrame, store: ImageStore, split: str, target: ImageTarget
) -> None:
    if not (store.exists() and downloads.isEmpty()):
        images = downloads.select(
            image_path(split).alias("path"), F.col("body").alias("content")
        )
        store.append(resize_files(images, target))


def _build_manifest(attempts: DataFrame, split: str) -> DataFrame:
    return attempts.filter(counts_towards_quota()).select(
        *PHOTO_KEY,
        "url",
        "quota",
        sampling.queue_role().alias("role"),
        F.when(F.col("outcome") == STORED, "stored")
        .otherwise("fetched")
        .alias("origin"),
        image_path(split).alias("path"),
        F.col("width").alias("source_width"),
        F.col("height").alias("source_height"),
    )
