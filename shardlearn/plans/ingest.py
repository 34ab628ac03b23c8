"""Jobs that ingest raw inputs into typed tables and quarantine invalid records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.operators import examples
from shardlearn.operators.downloads import NO_URL, download, has_url
from shardlearn.operators.skew import skew_aware_join
from shardlearn.runtime import run_concurrently
from shardlearn.sources import index_csv, npy
from shardlearn.sources.fetchers import Fetcher
from shardlearn.sources.files import subpath
from shardlearn.sources.tables import SCHEMAS
from shardlearn.sources.tensors import TensorFolder, union_splits
from shardlearn.sources.versioned import publish


def import_index(lines: DataFrame, output: str) -> DataFrame:
    """Write valid CSV lines to ``index`` and invalid ones to ``rejected_lines``, and return the typed index."""
    parsed_df = index_csv.parse_lines(lines)
    is_valid = F.col("status") == "ok"
    rejected_df = parsed_df.filter(~is_valid).select(
        "line_no", "line", F.col("status").alias("reason")
    )
    publish(rejected_df, subpath(output, "rejected_lines"))
    return publish(
        parsed_df.filter(is_valid).select(*index_csv.INDEX_COLUMNS),
        subpath(output, "index"),
    )


def load_index(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load the index from a ``.parquet`` table, or import it into ``output`` from a CSV file or folder."""
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["image_index"]).parquet(str(path))
    return import_index(index_csv.read_lines(spark, str(path)), output)


def fetch_index(index: DataFrame, fetcher: Fetcher, output: str) -> DataFrame:
    """Download every URL in the index and return the outcome for each index line.

    Writes one row per distinct URL to ``downloads``, including the body if it is a valid image. The returned
    rows are written to ``outcomes``.
    """
    metadata_cols = {
        "n_bytes": F.length("body").cast("bigint"),
        "sha256": F.sha2("body", 256),
    }
    downloads = download(index.filter(has_url()), fetcher).withColumns(metadata_cols)
    downloads = publish(downloads, subpath(output, "downloads"))
    outcomes = downloads.select("url", "outcome", "status", *metadata_cols)
    attempted_df = skew_aware_join(
        index.select("line_no", "url"), outcomes, ["url"], salt_by="line_no"
    ).drop("url")
    missing_url_df = index.filter(~has_url()).select(
        "line_no", F.lit(NO_URL).alias("outcome")
    )
    return publish(
        attempted_df.unionByName(missing_url_df, allowMissingColumns=True),
        subpath(output, "outcomes"),
    )


def import_examples(tensors: TensorFolder, output: str) -> DataFrame:
    """Write both splits' examples to ``examples`` and invalid rows to ``rejected_rows``; return the examples."""
    jobs = [
        partial(publish, union_splits(tensors.examples), subpath(output, "examples")),
        partial(
            publish,
            union_splits(tensors.unusable_rows),
            subpath(output, "rejected_rows"),
        ),
    ]
    return run_concurrently(tensors.spark, jobs)[0]


def import_tensor_files(tensor_files: DataFrame, output: str) -> DataFrame:
    """List invalid NPY files in ``rejected_files`` and return the slices of the valid ones."""
    rejected_df = (
        npy.read_headers(tensor_files)
        .select("path", F.col("problem").alias("reason"))
        .dropna()
    )
    publish(rejected_df, subpath(output, "rejected_files"))
    return npy.read_slices(tensor_files)


def import_exports(tensor_files: DataFrame, output: str) -> DataFrame:
    """Join each folder's ``x.npy`` and ``y.npy``, write the result to ``examples`` and return it.

    Folders with a missing or unreadable file, or with mismatched array lengths, are listed in ``problems``.
    """
    publish(
        examples.find_export_problems(npy.read_headers(tensor_files)),
        subpath(output, "problems"),
    )
    images, labels = (
        npy.read_slices(examples.filter_export_files(tensor_files, stem))
        for stem in "xy"
    )
    return publish(examples.join_exports(images, labels), subpath(output, "examples"))
