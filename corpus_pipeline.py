"""Corpus pipeline from raw documents to token ids: quality filter, line and SimHash dedup, source mix, tokenisation.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including extra ones, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm.line_dedup import LineIndex
from shardlearn.llm.mixing import (
    cyclic_weights,
    document_sizes,
    mix_sources,
    mixed_documents,
)
from shardlearn.llm.quality import filter_quality_documents
from shardlearn.llm.queries import SOURCE_WEIGHTS, token_report
from shardlearn.llm.simhash import deduplicate_by_group, simhash_groups
from shardlearn.llm.tables import read_corpus_table
from shardlearn.runtime import new_temp_path
from shardlearn.sources.files import subpath


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return filter_quality_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that occur in five or more documents from all but the last one. No rows are dropped.

    Null text becomes empty, duplicate rows count as one document, and rows with a null id keep all their lines.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("row")).withColumn(
        "row", _with_text(F.lit(""))
    )
    deduplicated = LineIndex.build(docs).dedup(packed)
    return _with_char_count(
        deduplicated.select(_with_text(F.col("text")).alias("row")).select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash group.

    Null texts and texts without words form one group. Rows with a null id are not grouped and are kept.
    """
    return deduplicate_by_group(
        docs, simhash_groups(docs, shingle_words=3, max_distance=2)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. Each document appears zero to two times, truncated after the last sampled word.

    Null is a separate source. Duplicate rows count as one document, and rows with a null id or no words are dropped.
    """
    sizes = document_sizes(docs)
    return _with_char_count(
        mixed_documents(docs, mix_sources(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and their decoded bytes. Null text yields no tokens."""
    return token_report(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(subpath(staging_dir, name))
        docs = spark.read.schema(result.schema).parquet(subpath(staging_dir, name))
    return docs


def _with_text(text: Column) -> Column:
    return F.col("row").withField("text", text)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
