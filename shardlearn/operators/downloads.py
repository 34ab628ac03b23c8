"""Download URLs, validate the responses and classify failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.images import with_image
from shardlearn.functions.paths import url_host
from shardlearn.runtime import materialize, parallelism
from shardlearn.sources.fetchers import Fetcher

NO_URL = "no_url"
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_IMAGE = "bad_image"
OK = "ok"


def has_url() -> Column:
    """Return whether the row's ``url`` is neither null nor empty."""
    return F.coalesce(F.col("url") != "", F.lit(False))


def verify_responses(responses: DataFrame) -> DataFrame:
    """Validate HTTP responses, given as rows of ``url``, ``status`` and ``body``.

    Adds ``outcome`` and the image's ``width`` and ``height``, and sets ``body`` to null unless it is a valid image.
    """
    decoded = with_image(responses, F.when(F.col("status") == 200, F.col("body")))
    outcome = (
        F.when(F.col("status").isNull(), NO_ANSWER)
        .when(F.col("status") != 200, HTTP_ERROR)
        .when(F.col("image").isNull(), BAD_IMAGE)
        .otherwise(OK)
    )
    columns = {
        "outcome": outcome,
        "width": F.col("image.width"),
        "height": F.col("image.height"),
        "body": F.when(F.col("image").isNotNull(), F.col("body")),
    }
    return decoded.withColumns(columns).drop("image")


def download(df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each distinct ``url`` once and return it with its validated response."""
    urls = materialize(df.filter(F.col("url").isNotNull()).select("url").distinct())
    # Repartition explicitly: URL rows are small but expensive to process, so Spark would create too few tasks.
    return verify_responses(
        fetcher.fetch(urls.repartition(parallelism(df.sparkSession), F.xxhash64("url")))
    )


def count_outcomes_by_host(downloads: DataFrame) -> DataFrame:
    """Count URLs per host, in total and by outcome."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in (NO_ANSWER, HTTP_ERROR, BAD_IMAGE, OK)
    ]
    return downloads.groupBy(url_host("url").alias("host")).agg(
        F.count("*").alias("n_urls"), *counts
    )
