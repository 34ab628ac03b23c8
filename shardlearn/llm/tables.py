"""Schemas and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlearn.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS`` from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
