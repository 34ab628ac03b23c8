"""Reports that run each corpus operator on a full table with production settings, returning one row per input."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm.bpe import Vocabulary, round_trip
from shardlearn.llm.embedding_dedup import embedding_groups
from shardlearn.llm.licenses import with_licenses
from shardlearn.llm.line_dedup import LineIndex
from shardlearn.llm.mixing import (
    cyclic_weights,
    document_sizes,
    mix_sources,
    with_words_taken,
)
from shardlearn.llm.quality import with_quality
from shardlearn.llm.simhash import simhash_groups
from shardlearn.llm.suffix_dedup import remove_repeated_passages
from shardlearn.llm.tables import read_corpus_table
from shardlearn.llm.toxic_lexicon import learn_lexicon
from shardlearn.llm.toxicity import with_toxicity
from shardlearn.llm.warc import describe_pages, read_archives, write_archives
from shardlearn.runtime import new_temp_path
from shardlearn.sources.files import subpath

SOURCE_WEIGHTS = (3, 1, 2)
TOXIC_FROM = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality rules."""
    metrics = with_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return metrics.select(
        "doc_id", *base_cols, "kept", "n_covered_words", "longest_repeat"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back, and summarize each page."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_temp_path(spark, "archives")
    )
    return describe_pages(read_archives(archives))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from 75% of the labels, holding out the rest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    lexicon = learn_lexicon(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_toxicity(documents, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxicity.n_clauses",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, their most restrictive category and the matched sentences."""
    return with_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licensing.licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licensing.licenses", ",").alias("licenses"),
        "licensing.category",
        F.array_join("licensing.sentences", ",").alias("sentences"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with cyclic source weights 3, 1, 2 and a budget of 150% of the corpus."""
    sizes = document_sizes(read_corpus_table(spark, data_dir, "documents"))
    report = with_words_taken(
        sizes, mix_sources(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))
    )
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines dropped per document. A long line in five or more documents is kept only in the highest id."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = LineIndex.build(documents).dedup(documents)
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count at a cosine similarity threshold of 0.95, its group and its keep flag."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, and the digests of its token ids and decoded bytes."""
    return token_report(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def token_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode documents with the vocabulary in ``tokenizer_dir`` (default: local ``$TOKENIZER_DIR``)."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    vocabulary = Vocabulary.read(
        documents.sparkSession, subpath(vocabulary_dir, VOCABULARY_FILE)
    )
    return round_trip(documents, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
