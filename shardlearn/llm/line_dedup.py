"""Incremental, reversible deduplication of lines shared by many documents.

Exact tables store the line-to-document references and the document count per line. Sharded cuckoo filters contain
only the frequent lines, so other lines can skip the join. The counts determine when a line is added to or removed
from the filters, which makes deletion safe. They also verify every hit, so a false positive never drops a line.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm.cuckoo import ShardedFilter
from shardlearn.llm.texts import Columns, select_id_and_bytes, map_batches
from shardlearn.operators.skew import skew_aware_join, broadcast_if_small
from shardlearn.runtime import materialize
from shardlearn.sources import files
from shardlearn.sources.versioned import latest_commit, new_commit

# The two halves of the 128-bit BLAKE2 digest of a line's key.
_KEY_COLUMNS = ["high", "low"]
_TABLES = ("references", "counts", "filters")
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for a frequent key: at least ``min_chars`` code points, in at least ``min_documents`` documents.

    A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
    """

    min_chars: int = 40
    min_documents: int = 5


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a set of documents. Updates return a new index and leave this one valid.

    ``references`` has one row per key and document. ``counts`` has one row per key, with ``n_docs`` and the largest
    document id as ``keeper``. Duplicate rows count once, and rows with a null id are not indexed.
    """

    rules: LineRules
    references: DataFrame
    counts: DataFrame
    filters: ShardedFilter

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        rules: LineRules = LineRules(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> LineIndex:
        """Build an index from ``documents``, which may be empty."""
        references = materialize(_build_references(documents, rules, id_col, text_col))
        counts = materialize(_count_documents_per_key(references))
        return cls(
            rules,
            references,
            counts,
            ShardedFilter.of(_filter_frequent_keys(counts, rules)),
        )

    def insert(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> LineIndex:
        """Add documents idempotently. To replace a document's text, delete the document first."""
        incoming_refs = _build_references(documents, self.rules, id_col, text_col)
        existing_refs = self.references.join(
            broadcast_if_small(incoming_refs.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        new_refs = materialize(
            incoming_refs.join(
                existing_refs.hint("merge"), incoming_refs.columns, "left_anti"
            )
        )
        added_counts = materialize(_count_documents_per_key(new_refs))
        old_counts = materialize(
            self.counts.join(
                broadcast_if_small(added_counts), _KEY_COLUMNS, "left_semi"
            )
        )
        agg_exprs = F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        new_counts = (
            old_counts.unionByName(added_counts).groupBy(*_KEY_COLUMNS).agg(*agg_exprs)
        )
        return self._with_counts(
            self.references.unionByName(new_refs), old_counts, new_counts
        )

    def delete(self, doc_ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
        """Remove documents by id, as if they had never been indexed. Unknown ids are ignored."""
        ids = broadcast_if_small(
            doc_ids.select(F.col(id_col).cast("bigint").alias("doc_id")).distinct()
        )
        affected_keys = materialize(
            self.references.join(ids, "doc_id", "left_semi")
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        remaining_refs = materialize(self.references.join(ids, "doc_id", "left_anti"))
        old_counts = materialize(
            self.counts.join(
                broadcast_if_small(affected_keys), _KEY_COLUMNS, "left_semi"
            )
        )
        new_counts = _count_documents_per_key(
            skew_aware_join(
                remaining_refs,
                affected_keys,
                _KEY_COLUMNS,
                salt_by="doc_id",
                how="left_semi",
            )
        )
        return self._with_counts(remaining_refs, old_counts, new_counts)

    def dedup(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop lines with a frequent key from all documents but the key's ``keeper``, which retains every occurrence.

        Returns each input row with its text replaced by the remaining lines, plus ``n_lines`` (the original line
        count) and ``dropped`` (the removed lines with zero-based line numbers). ``restored_text`` uses these two
        columns to rebuild the original. They overwrite columns of the same name; all others are unchanged.

        Texts of any length are split on line feeds. A null or empty text counts as one empty line and is returned
        empty, as is a text whose lines are all dropped. No lines are dropped from rows with a null id.
        """
        candidates = materialize(
            self.filters.probe(
                _hash_long_lines(documents, self.rules, id_col, text_col),
                salt_by="doc_id",
            )
        )
        confirmed = skew_aware_join(
            candidates,
            _filter_frequent_keys(self.counts, self.rules),
            _KEY_COLUMNS,
            salt_by="doc_id",
        )
        lines_to_drop = (
            confirmed.filter("doc_id != keeper")
            .groupBy("doc_id")
            .agg(F.collect_set("line_no").alias("lost"))
        )
        packed = documents.select(
            F.col(id_col).cast("bigint").alias("doc_id"), F.struct("*").alias("row")
        )
        with_lines = packed.join(
            broadcast_if_small(lines_to_drop), "doc_id", "left"
        ).select(
            "row",
            _split_lines(F.col("row")[text_col]).alias("lines"),
            F.coalesce("lost", F.array()).alias("lost"),
        )
        kept_lines = F.transform(
            _remaining_line_numbers(F.size("lines"), F.col("lost")),
            lambda number: F.get("lines", number),
        )
        dropped_lines = F.transform(
            F.sort_array("lost"),
            lambda number: _numbered(number, F.get("lines", number)),
        )
        output_cols = {
            text_col: F.array_join(kept_lines, "\n"),
            "n_lines": F.size("lines").cast("bigint"),
            "dropped": dropped_lines,
        }
        with_outputs = with_lines.select(
            "row",
            F.struct(*[expr.alias(name) for name, expr in output_cols.items()]).alias(
                "made"
            ),
        )
        struct_by_column = dict.fromkeys(documents.columns, "row") | dict.fromkeys(
            output_cols, "made"
        )
        return with_outputs.select(
            *[
                with_outputs[struct_col][name].alias(name)
                for name, struct_col in struct_by_column.items()
            ]
        )

    def save(self, folder: str) -> None:
        """Commit the index as a new version in ``folder``."""
        spark = self.counts.sparkSession
        settings = {"rules": asdict(self.rules), "n_shards": self.filters.n_shards}
        with new_commit(spark, folder) as path:
            for name, table in zip(
                _TABLES, (self.references, self.counts, self.filters.shards)
            ):
                table.write.parquet(files.subpath(path, name))
            files.write_bytes(
                spark,
                files.subpath(path, _SETTINGS_FILE),
                json.dumps(settings).encode(),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load the latest version of the index from ``folder``."""
        path = latest_commit(spark, folder)
        if path is None:
            raise FileNotFoundError(f"No line index has been saved to {folder}")
        settings = json.loads(
            files.read_bytes(spark, files.subpath(path, _SETTINGS_FILE))
        )
        references, counts, shards = (
            spark.read.parquet(files.subpath(path, name)) for name in _TABLES
        )
        return cls(
            LineRules(**settings["rules"]),
            references,
            counts,
            ShardedFilter(shards, settings["n_shards"]),
        )

    def _with_counts(
        self, references: DataFrame, old_counts: DataFrame, new_counts: DataFrame
    ) -> LineIndex:
        """Replace the counts of the affected keys, and update the filters for keys that crossed the threshold."""
        new_counts = materialize(new_counts)
        counts = materialize(
            self.counts.join(
                broadcast_if_small(old_counts), _KEY_COLUMNS, "left_anti"
            ).unionByName(new_counts)
        )
        old_frequent, new_frequent = (
            _filter_frequent_keys(df, self.rules).select(*_KEY_COLUMNS)
            for df in (old_counts, new_counts)
        )
        added_keys = new_frequent.subtract(old_frequent)
        removed_keys = old_frequent.subtract(new_frequent)
        changes = added_keys.withColumn("added", F.lit(True)).union(
            removed_keys.withColumn("added", F.lit(False))
        )
        filters = self.filters.changed(changes) or ShardedFilter.of(
            _filter_frequent_keys(counts, self.rules)
        )
        return LineIndex(self.rules, references, counts, filters)


def restored_text(text_col: str = "text") -> Column:
    """Reconstruct the original text from the output of ``LineIndex.dedup``. A null text is restored as empty."""
    line_numbers = _remaining_line_numbers(
        F.col("n_lines").cast("int"), F.col("dropped.line_no")
    )
    kept_lines = F.zip_with(
        line_numbers,
        F.slice(_split_lines(F.col(text_col)), 1, F.size(line_numbers)),
        _numbered,
    )
    return F.array_join(F.sort_array(F.concat(kept_lines, "dropped"))["line"], "\n")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _numbered(number: Column, line: Column) -> Column:
    return F.struct(number.alias("line_no"), line.alias("line"))


def _remaining_line_numbers(n_lines: Column, dropped_numbers: Column) -> Column:
    return F.array_except(F.sequence(F.lit(0), n_lines - 1), dropped_numbers)


def _build_references(
    documents: DataFrame, rules: LineRules, id_col: str, text_col: str
) -> DataFrame:
    return (
        _hash_long_lines(documents, rules, id_col, text_col)
        .select("doc_id", *_KEY_COLUMNS)
        .distinct()
    )


def _count_documents_per_key(references: DataFrame) -> DataFrame:
    return references.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _filter_frequent_keys(counts: DataFrame, rules: LineRules) -> DataFrame:
    return counts.filter(F.col("n_docs") >= rules.min_documents)


def _hash_long_lines(
    documents: DataFrame, rules: LineRules, id_col: str, text_col: str
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        row_indices = []
        line_numbers = []
        digests = bytearray()
        for row_index, text in enumerate(batch["text"]):
            for number, line in enumerate(text.as_py().lower().split(b"\n")):
                key = line.strip()
                if len(key.decode(errors="replace")) >= rules.min_chars:
                    row_indices.append(row_index)
                    line_numbers.append(number)
                    digests += blake2b(key, digest_size=16).digest()
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        yield {
            "doc_id": batch["doc_id"].to_numpy()[row_indices],
            "line_no": line_numbers,
            "high": high,
            "low": low,
        }

    texts = select_id_and_bytes(documents, id_col, text_col).filter(
        F.col("doc_id").isNotNull()
    )
    return map_batches(
        texts, hash_batch, "doc_id bigint, line_no int, high bigint, low bigint"
    )
