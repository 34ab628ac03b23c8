"""Quality rules based on length and repetition. Documents are evaluated independently, so no shuffle is needed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.arrays import sizes_to_bounds, segment_sums, merge_spans
from shardlearn.llm.repeats import maximal_repeats
from shardlearn.llm.texts import (
    Columns,
    split_bytes,
    flatten_bytes,
    measure_texts,
    span_lists,
)

# Characters that are frequent in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "longest_repeat bigint, n_covered_words bigint, covered array<struct<start int, end int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, all based on word counts.

    The base rules require at least ``min_words``, with at most ``max_repeat_percent`` of them in a repeated phrase
    of ``phrase_words``. The repetition rules limit the fraction covered by maximal repeats of at least
    ``passage_words``, and the length of the longest repeat.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 100


def with_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    output: str = "quality",
) -> DataFrame:
    """Add a struct of quality metrics and flags, overwriting any column of the same name.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols`` and ``n_dup_lines``: the number of symbols, and of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeated phrases, including the first occurrence.
    - ``covered`` and ``n_covered_words``: the union of repeated passages, as half-open word offsets, and its size.
    - ``longest_repeat``: the length of the longest repeated word sequence. Occurrences may overlap.
    - ``base_failed`` and ``kept``: whether the text fails the base rules, and whether it passes all rules.

    A null or empty text has no words and fails. Texts are evaluated in full regardless of length, thresholds are
    inclusive, and duplicate rows get the same result. Only ``text_col`` is read.
    """
    metrics = measure_texts(
        documents.sparkSession,
        text_col,
        partial(_compute_metrics, rules=rules),
        _METRICS_SCHEMA,
    )
    return documents.withColumn(output, metrics).withColumn(
        output, _with_quality_flags(F.col(output), rules)
    )


def filter_quality_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``with_quality`` flags as ``kept``, with all columns unchanged."""
    packed = documents.select(F.struct("*").alias("row"))
    return (
        with_quality(packed, rules, f"row.{text_col}")
        .filter("quality.kept")
        .select("row.*")
    )


def _with_quality_flags(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    coverage_too_high = (
        metrics["n_covered_words"] / F.greatest(n_words, F.lit(1))
        > rules.max_covered_fraction
    )
    repeat_too_long = metrics["longest_repeat"] > rules.max_repeat_words
    return metrics.withField("base_failed", base_failed).withField(
        "kept", ~(base_failed | coverage_too_high | repeat_too_long)
    )


def _compute_metrics(texts: pa.BinaryArray, rules: QualityRules) -> Columns:
    words, word_bounds = _split_words(texts)
    word_bytes, byte_bounds = flatten_bytes(words)
    byte_bounds = byte_bounds[word_bounds]
    continuation_bounds = np.searchsorted(
        np.flatnonzero(word_bytes & 0xC0 == 0x80), byte_bounds
    )
    raw_texts = texts.to_pylist()
    return {
        "n_words": np.diff(word_bounds),
        "word_chars": np.diff(byte_bounds - continuation_bounds),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        **_compute_repetition_metrics(words, word_bounds, rules),
    }


def _split_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    data, bounds = flatten_bytes(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    first_offsets = np.flatnonzero(in_word & ~continues_word[:-1])
    last_offsets = np.flatnonzero(in_word & ~continues_word[1:])
    return split_bytes(
        data.compress(in_word), sizes_to_bounds(last_offsets + 1 - first_offsets)
    ), np.searchsorted(first_offsets, bounds)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_repetition_metrics(
    words: pa.BinaryArray, word_bounds: np.ndarray, rules: QualityRules
) -> Columns:
    # Give each text a disjoint token range and a unique end token, so the whole batch can share one suffix array.
    end_tokens = np.arange(len(word_bounds) - 1) << 32
    tokens = (
        np.repeat(end_tokens, np.diff(word_bounds))
        + 1
        + words.dictionary_encode().indices.to_numpy()
    )
    text_offsets = word_bounds + np.arange(len(word_bounds))
    starts, lengths = maximal_repeats(np.insert(tokens, word_bounds[1:], end_tokens))

    def compute_coverage(min_length: int) -> tuple[np.ndarray, pa.ListArray]:
        long_enough = lengths >= min_length
        span_starts, span_ends = merge_spans(
            starts[long_enough], (starts + lengths)[long_enough]
        )
        bounds = np.searchsorted(span_starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        return segment_sums(span_ends - span_starts, bounds), span_lists(
            span_starts - base_offsets, span_ends - base_offsets, bounds
        )

    longest_repeat = np.zeros(len(end_tokens), np.int64)
    np.maximum.at(
        longest_repeat, np.searchsorted(text_offsets, starts, "right") - 1, lengths
    )
    n_repeat_words, _ = compute_coverage(rules.phrase_words)
    n_covered_words, covered = compute_coverage(rules.passage_words)
    return {
        "n_repeat_words": n_repeat_words,
        "longest_repeat": longest_repeat,
        "n_covered_words": n_covered_words,
        "covered": covered,
    }
