"""Tests for the corpus pipeline: stage chaining, edge-case rows and empty input."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from shardlearn.sources.tables import table_path
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_sorted_rows

FOOTER = "a made-up footer that is long enough to count as a line"
LONG_TEXT = random_text(1, 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (3, LONG_TEXT),
    (4, LONG_TEXT + " more"),
    (None, random_text(2, 60)),
]
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [None, 3, 3, 4],
    "line_dedup": [None, 1, 2, 3, 3, 4],
    "simhash_dedup": [None, 1, 3],
    "bpe_tokens": [None, 1, 2, 3, 3, 4],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, name, stage):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, documents_df, "")
    ids = [row[0] for row in collect_sorted_rows(result_df)]
    assert ids in (
        [[3, 3, 4], [3, 4, 4], [3, 3, 4, 4]]
        if name == "source_mix"
        else [EXPECTED_IDS_BY_STAGE[name]]
    )
    assert name == "bpe_tokens" or result_df.dtypes == documents_df.dtypes


def test_pipeline_end_to_end(spark, output):
    bodies = {i: random_text(i, 100) for i in range(6)}
    rows = [(i, f"{body}\n{FOOTER}", "a") for i, body in bodies.items()]
    rows += [
        (6, bodies[0].replace("w", "W"), "a"),
        (7, FOOTER, "a"),
        (8, "spam " * 99, "a"),
        (9, random_text(9, 1000), "b"),
    ]
    make_documents_df(spark, rows).write.parquet(table_path(output, "documents"))
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, output), "doc_id", "decoded_sha256"
    )

    # Source a (612 words) is capped at two epochs, leaving 1.5 * 1612 - 1224 = 1194 words for source b (1000 words).
    expected_texts = [*(bodies | {5: rows[5][1]}).items()] * 2 + [
        (9, random_text(9, 1000)),
        (9, random_text(9, 194)),
    ]
    assert Counter(result) == Counter(
        (i, sha256(text.encode()).hexdigest()) for i, text in expected_texts
    )


def test_empty_input_returns_no_rows(spark, output):
    make_documents_df(spark, []).write.parquet(table_path(output, "documents"))
    assert corpus_pipeline.run(spark, output).collect() == []
