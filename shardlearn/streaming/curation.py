"""Incrementally update class counts and the image store from streams of index lines and image files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardlearn.functions.paths import TRAIN, filter_image_paths, image_path
from shardlearn.operators.downloads import OK, download, has_url
from shardlearn.operators.resizing import TRAIN_TARGET, ImageTarget, resize_files
from shardlearn.operators.sampling import PHOTO_KEY, TRAIN_QUOTAS, has_photo_key
from shardlearn.operators.skew import skew_aware_join, prefilter_by_keys
from shardlearn.operators.store_checks import STATUS_VALID
from shardlearn.plans.curation import store_folder
from shardlearn.runtime import materialize, run_concurrently, ship_package
from shardlearn.sources.fetchers import Fetcher
from shardlearn.sources.files import subpath
from shardlearn.sources.image_store import ImageStore
from shardlearn.sources.versioned import VersionedTable
from shardlearn.streaming.runner import MAX_COMMITS, for_each_batch


def class_counts_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table with each class's current image count and eligibility."""
    schema = "landmark_id bigint, n_images bigint, eligible boolean"
    return VersionedTable(
        spark, subpath(output, "class_counts"), schema, ["landmark_id"]
    )


def count_classes(
    lines: DataFrame, output: str, min_images: int = TRAIN_QUOTAS.high
) -> DataStreamWriter:
    """Maintain an exact distinct photo count per class, and upsert the counts that change in each micro-batch."""
    ship_package(lines.sparkSession)
    photo_keys = lines.filter(F.col("landmark_id").isNotNull()).select(*PHOTO_KEY)
    distinct_photos = photo_keys.mapInArrow(
        _deduplicate_locally, photo_keys.schema
    ).dropDuplicates()
    counts = distinct_photos.groupBy("landmark_id").agg(F.count("id").alias("n_images"))

    def upsert_counts(updated_counts: DataFrame, batch_id: int) -> None:
        # A replayed batch is not written again, but must still be computed so that its state is saved.
        updated_counts = materialize(updated_counts).withColumn(
            "eligible", F.col("n_images") >= min_images
        )
        class_counts_table(updated_counts.sparkSession, output).append(
            updated_counts, batch_id
        )

    return for_each_batch(counts, output, upsert_counts).outputMode("update")


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate photo keys within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so every duplicate of a photo would be shuffled to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(PHOTO_KEY, use_threads=False).aggregate(
            []
        ).to_batches()


def fetch_manifest_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table that tracks how many index lines reference each photo, and whether it is stored."""
    schema = (
        "landmark_id bigint, id string, path string, n_lines bigint, stored boolean"
    )
    return VersionedTable(spark, subpath(output, "manifest"), schema, PHOTO_KEY)


def fetch_to_store(lines: DataFrame, fetcher: Fetcher, output: str) -> DataStreamWriter:
    """Download photos from incoming index lines into the training split, skipping those already stored."""
    return for_each_batch(
        lines.filter(has_photo_key()), output, partial(_fetch_batch, fetcher, output)
    )


def _fetch_batch(
    fetcher: Fetcher, output: str, lines: DataFrame, batch_id: int
) -> None:
    spark = lines.sparkSession
    manifest = fetch_manifest_table(spark, output)
    store = ImageStore(spark, store_folder(output))
    if manifest.has_batch(batch_id):
        return
    photo_urls = lines.groupBy(*PHOTO_KEY, "url").agg(
        F.count("*").alias("new_lines"), F.min("line_no").alias("line_no")
    )
    existing_entries = prefilter_by_keys(
        manifest.read(), lines, PHOTO_KEY, or_bloom=True
    ).select(*PHOTO_KEY, "n_lines", "stored")
    photo_urls = materialize(
        photo_urls.join(existing_entries, PHOTO_KEY, "left").fillna(
            {"n_lines": 0, "stored": False}
        )
    )
    photo_urls = photo_urls.withColumn("path", image_path(TRAIN))

    if not store.has_batch(batch_id):
        pending_urls = photo_urls.filter(has_url() & ~F.col("stored"))
        downloaded = materialize(
            download(pending_urls, fetcher)
            .filter(F.col("outcome") == OK)
            .select("url", "body")
        )
        # Select each photo's first successful URL on narrow rows to keep response bodies out of the aggregation.
        urls_by_photo = skew_aware_join(
            pending_urls, downloaded.select("url"), ["url"], salt_by="line_no"
        ).groupBy("path")
        selected_urls = materialize(
            urls_by_photo.agg(F.min_by("url", "line_no").alias("url"))
        )
        store.append(
            skew_aware_join(
                selected_urls, downloaded, ["url"], salt_by="path"
            ).withColumnRenamed("body", "content"),
            batch_id,
        )

    # Derive the manifest from what the store committed, so they stay consistent if the job fails between the writes.
    added_paths = store.read_batch(batch_id).select("path", F.lit(True).alias("added"))
    photos = photo_urls.groupBy(*PHOTO_KEY, "path", "stored").agg(
        (F.max("n_lines") + F.sum("new_lines")).alias("n_lines")
    )
    manifest.append(
        photos.join(added_paths, "path", "left").withColumn(
            "stored", F.coalesce("added", "stored")
        ),
        batch_id,
    )
    manifest.compact(MAX_COMMITS)


def resize_log_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table that logs whether each training file was resized, with its source and output dimensions."""
    schema = "path string, resized boolean, source_width int, source_height int, width int, height int"
    return VersionedTable(spark, subpath(output, "resize_log"), schema, ["path"])


def quarantine_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of files that could not be resized."""
    return VersionedTable(
        spark,
        subpath(output, "quarantine"),
        "path string, verdict string, content binary",
        ["path"],
    )


def resize_to_store(
    stored_files: DataFrame, output: str, target: ImageTarget = TRAIN_TARGET
) -> DataStreamWriter:
    """Validate incoming training files, resize and store the valid ones, and quarantine the rest."""
    resize_results = resize_files(
        filter_image_paths(stored_files, TRAIN), target
    ).select(
        "path",
        "verdict",
        "content",
        (F.col("verdict") == STATUS_VALID).alias("resized"),
        "source_width",
        "source_height",
        "image.width",
        "image.height",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = materialize(batch_df)
        writes = [
            partial(
                ImageStore(spark, store_folder(output)).append,
                batch_df.filter("resized"),
                batch_id,
            ),
            partial(
                quarantine_table(spark, output).append,
                batch_df.filter(~F.col("resized")),
                batch_id,
            ),
            partial(resize_log_table(spark, output).append, batch_df, batch_id),
        ]
        run_concurrently(spark, writes)

    return for_each_batch(resize_results, output, write_batch)
