"""Sample classes and photos from the index: class sizes, quotas, stratified sampling and backup ordering."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.hashing import DEFAULT_SEED, seeded_hash, seeded_integer
from shardlearn.operators.skew import skew_aware_join, number_rows, top_k_per_group
from shardlearn.runtime import materialize

log = logging.getLogger(__name__)

PHOTO_KEY = ["landmark_id", "id"]
DEFAULT_CLASS_COUNT = 1066


@dataclass(frozen=True)
class Quotas:
    """Per-class photo quotas, each sampled between ``low`` and ``high`` inclusive.

    ``purpose`` salts the hash so datasets get independent quotas. ``seed`` also controls class and photo sampling.
    """

    low: int
    high: int
    purpose: str = "quota"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 1 <= self.low <= self.high:
            raise ValueError(
                f"Quota bounds must satisfy 1 <= low <= high, not {self.low} and {self.high}"
            )

    def per_class(self) -> Column:
        """Return the quota for the row's ``landmark_id``."""
        return seeded_integer(
            self.purpose, "landmark_id", self.low, self.high, self.seed
        )


TRAIN_QUOTAS = Quotas(30, 50)
TEST_QUOTAS = Quotas(3, 5, "test_quota")


def has_photo_key() -> Column:
    """Return whether both ``landmark_id`` and ``id`` are non-null."""
    return F.col("landmark_id").isNotNull() & F.col("id").isNotNull()


def deduplicate_photos(index: DataFrame, class_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate photos by class and id, keeping the ``line_no`` and ``url`` of the first occurrence.

    ``class_cols`` lists additional columns to keep, which must be constant within a class.
    """
    return (
        index.filter(has_photo_key())
        .groupBy(*PHOTO_KEY, *class_cols)
        .agg(F.min("line_no").alias("line_no"), F.min_by("url", "line_no").alias("url"))
    )


def compute_class_sizes(index: DataFrame) -> DataFrame:
    """Count index lines and distinct photos per class."""
    return (
        index.filter(F.col("landmark_id").isNotNull())
        .groupBy("landmark_id")
        .agg(F.count("*").alias("n_lines"), F.count_distinct("id").alias("n_images"))
    )


def estimate_class_sizes(index: DataFrame) -> DataFrame:
    """Approximate ``compute_class_sizes`` by shuffling a HyperLogLog sketch per class instead of every id.

    The standard error is about 1%, and counts for small classes are effectively exact.
    """
    # Hash the id first, because the sketch ignores empty strings.
    hashed_id = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed_id, 13))
    return (
        index.filter(F.col("landmark_id").isNotNull())
        .groupBy("landmark_id")
        .agg(F.count("*").alias("n_lines"), estimate.alias("n_images"))
    )


def class_size_percentiles(
    class_sizes: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate ``class_size`` at each ``percentile``, with the exact number of classes."""
    summary = class_sizes.agg(
        F.count("*").alias("n_classes"),
        F.percentile_approx(
            "n_images", [percentile / 100 for percentile in percentiles]
        ).alias("sizes"),
    )
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
    )
    return exploded.select(
        "percentile", "n_classes", F.get("sizes", "place").alias("class_size")
    )


def find_largest_class(index: DataFrame) -> int | None:
    """Return the class with the most lines, breaking ties by lowest id, or None if no line has a class."""
    counts = (
        index.filter(F.col("landmark_id").isNotNull()).groupBy("landmark_id").count()
    )
    largest = counts.orderBy(F.desc("count"), "landmark_id").first()
    return None if largest is None else largest["landmark_id"]


def get_class_lines(index: DataFrame, landmark_id: int | None) -> DataFrame:
    """Return the index lines for one class, with their ``position`` in file order."""
    return number_rows(
        index.filter(F.col("landmark_id") == landmark_id), ["line_no"]
    ).drop("group_size")


def get_eligible_classes(index: DataFrame, quotas: Quotas) -> DataFrame:
    """Return classes large enough for the maximum quota, with ``n_images`` and their assigned ``quota``."""
    eligible = compute_class_sizes(index).filter(F.col("n_images") >= quotas.high)
    return eligible.select("landmark_id", "n_images", quotas.per_class().alias("quota"))


def class_sampling_order(seed: int) -> list[Column]:
    """Return the sort keys that define the seeded random order for class sampling."""
    return [seeded_hash("class", "landmark_id", seed), F.col("landmark_id")]


def sample_eligible_classes(
    index: DataFrame, quotas: Quotas, n_classes: int = DEFAULT_CLASS_COUNT
) -> DataFrame:
    """Sample eligible classes deterministically. If there are too few, return them all and log a warning."""
    sampled = (
        get_eligible_classes(index, quotas)
        .orderBy(*class_sampling_order(quotas.seed))
        .limit(n_classes)
    )
    classes = materialize(sampled)
    if (n_found := classes.count()) < n_classes:
        log.warning(
            "%d classes were asked for, but only %d have at least %d photos",
            n_classes,
            n_found,
            quotas.high,
        )
    return classes


def get_candidate_photos(index: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the given classes' deduplicated photos with their class ``quota``. Other classes are not shuffled."""
    lines = skew_aware_join(
        index,
        classes.select("landmark_id", "quota"),
        ["landmark_id"],
        salt_by="line_no",
    )
    return deduplicate_photos(lines, ["quota"])


def sample_photos_by_quota(photos: DataFrame, quotas: Quotas) -> DataFrame:
    """Sample exactly ``quota`` photos per class, or all if it has fewer, and add a 1-based ``draw_rank``."""
    sort_keys = [seeded_hash("row", "id", quotas.seed), "id"]
    ranked = top_k_per_group(photos, ["landmark_id"], sort_keys, quotas.high)
    return ranked.filter(F.col("rank") <= F.col("quota")).withColumnRenamed(
        "rank", "draw_rank"
    )


def build_download_queue(
    photos: DataFrame, quotas: Quotas, exclude_from_backups: Column | None = None
) -> DataFrame:
    """Add a 1-based ``attempt_order`` within each class: sampled photos first, then the rest in file order.

    Photos matching ``exclude_from_backups`` are eligible for sampling, but are dropped if not sampled.
    """
    photos = materialize(photos)
    ranked = photos.join(
        sample_photos_by_quota(photos, quotas).select(*PHOTO_KEY, "draw_rank"),
        PHOTO_KEY,
        "left",
    )
    if exclude_from_backups is not None:
        ranked = ranked.filter(F.col("draw_rank").isNotNull() | ~exclude_from_backups)
    queue = number_rows(
        ranked,
        [F.coalesce("draw_rank", F.lit(quotas.high + 1)), "line_no"],
        within=["landmark_id"],
    )
    return queue.select(*photos.columns, (F.col("position") + 1).alias("attempt_order"))


def queue_role() -> Column:
    """Return ``selected`` for sampled queue rows and ``backup`` otherwise."""
    return F.when(F.col("attempt_order") <= F.col("quota"), "selected").otherwise(
        "backup"
    )
