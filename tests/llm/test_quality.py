"""Tests that quality metrics match a reference implementation and each rule rejects documents independently."""

import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shardlearn.llm.quality import filter_quality_documents, with_quality
from shardlearn.llm.queries import quality_rules
from shardlearn.llm.repeats import maximal_repeats, suffix_array
from tests.llm.support import make_documents_df, in_order, random_text, read_stored_rows
from tests.support import physical_plan, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "n_covered_words",
)


def count_words_in_repeated_ngrams(words, size):
    ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(size)
        }
    )


def reference_quality_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    n_repeated = count_words_in_repeated_ngrams(words, 3)
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, base_failed, count_words_in_repeated_ngrams(words, 10)


@given(st.lists(st.integers(1, 3), max_size=25))
def test_suffix_array_and_maximal_repeats(tokens):
    tokens = [*tokens, 0]
    order, _ = suffix_array(np.array(tokens))
    assert order.tolist() == sorted(range(len(tokens)), key=lambda i: tokens[i:])
    spans = [(i, j) for j in range(len(tokens)) for i in range(j)]
    counts = Counter(tuple(tokens[i:j]) for i, j in spans)
    repeated = {(i, j) for i, j in spans if counts[tuple(tokens[i:j])] > 1}
    maximal = {
        (i, j - i)
        for i, j in repeated
        if (i - 1, j) not in repeated and (i, j + 1) not in repeated
    }
    assert set(zip(*maximal_repeats(np.array(tokens)))) == maximal


def test_metrics_match_reference_on_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a",
        "a a a a",
        "x y \x1c<é>\v語\n\n \n \nq\nq\nq\r",
        "la " * 400_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "b c d"),
        (20, "b c d"),
        (20, "b c d"),
        (21, random_text(1, 900, vocabulary=4)),
    ]
    result_df = with_quality(make_documents_df(spark, rows)).select(
        "doc_id", "quality.*"
    )
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == in_order(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_rules_reject_independently_and_pass_at_threshold(spark):
    def make_repeated_text(n_repeated, n_unique):
        passage = [f"p{i}" for i in range(n_repeated)]
        return " ".join(passage + [f"o{i}" for i in range(n_unique)] + passage)

    texts = [
        make_repeated_text(0, 50),
        make_repeated_text(0, 49),
        make_repeated_text(20, 60),
        make_repeated_text(20, 59),
        make_repeated_text(100, 900),
        make_repeated_text(101, 900),
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    quality_df = with_quality(documents_df)
    metrics = collect_sorted_rows(
        quality_df,
        "doc_id",
        "quality.base_failed",
        "quality.longest_repeat",
        "quality.covered",
    )
    assert [row[1] for row in metrics] == [False, True, False, False, False, False]
    assert metrics[2][2:] == (20, [(0, 20), (80, 100)])
    filtered_df = filter_quality_documents(documents_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(documents_df)[::2]
    assert physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)


def test_empty_input_returns_no_rows(spark):
    assert with_quality(make_documents_df(spark, [])).collect() == []


def test_quality_report_matches_reference_and_keeps_clean_documents(
    spark, medium_tables
):
    report = collect_sorted_rows(
        quality_rules(spark, medium_tables), "doc_id", *METRIC_COLUMNS, "kept"
    )
    texts = read_stored_rows(medium_tables, "documents", "doc_id", "text")
    assert [row[:-1] for row in report] == in_order(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in texts
    )
    clean_ids = {
        doc_id
        for doc_id, quality in read_stored_rows(
            medium_tables, "labels", "doc_id", "quality"
        )
        if quality
    }
    assert all(
        is_kept
        for doc_id, n_words, *_, is_kept in report
        if doc_id in clean_ids and n_words >= 50
    )
