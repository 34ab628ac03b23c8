"""Tests that passage deduplication matches a sliding-window reference regardless of suffix bucketing."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardlearn.llm.multikey import multikey_quicksort
from shardlearn.llm.queries import suffix_array_dedup
from shardlearn.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import make_documents_df, in_order, random_text, read_stored_rows
from tests.support import collect_sorted_rows


def reference_suffix_dedup(rows, length=50):
    """Yield the ``doc_id``, original byte length, removed spans and retained bytes of each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for i in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[i : i + length], doc_id)
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[i : i + length]] < doc_id
            ):
                removed_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), list(
            zip(boundaries[::2], boundaries[1::2])
        ), np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


@given(
    st.lists(
        st.tuples(*[st.sampled_from([b"\0" * 7, b"\xff" * 7, b"abcdefg"])] * 3).map(
            b"".join
        )
    )
)
def test_multikey_quicksort_is_stable(rows):
    order, is_new_key = multikey_quicksort(
        np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 21)
    )
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert [rows[i] for i in order[is_new_key]] == sorted(set(rows))


@pytest.mark.parametrize(("length", "bucket_size"), [(50, 1500), (9, 1 << 18)])
def test_dedup_handles_edge_case_rows_and_passages_spanning_buckets(
    spark, length, bucket_size
):
    passage = random_text(1, 40)
    long_text = random_text(2, 12_000)
    rows = [
        (i, f"{random_text(100 + i, 6)} {passage[i:]} {random_text(200 + i, 3)}")
        for i in range(10, 40)
    ] + [
        (1, None),
        (2, ""),
        (None, passage),
        (-(2**62), "\0" * 2500),
        (50, "x" + "\0" * 2500),
        (51, "ab" * 400),
        (52, "ba" * 26),
        (53, "é" * 25),
        (54, "é" * 24),
        (55, "é" * 25 + "ê"),
        (60, long_text),
        (61, long_text[50_000:65_000] + "|" + long_text[:49] + "|" + long_text[-50:]),
        (62, passage),
        (62, passage),
        (63, random_text(3, 20) * 3),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, bucket_size
    )
    assert collect_sorted_rows(result_df) == in_order(
        reference_suffix_dedup(rows, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_rejects_out_of_range_min_bytes(spark):
    with pytest.raises(ValueError, match="8 to 500"):
        remove_repeated_passages(make_documents_df(spark, []), min_bytes=4)


def test_suffix_dedup_report_matches_reference(spark, small_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_suffix_dedup(
            read_stored_rows(small_tables, "documents", "doc_id", "text")
        )
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(suffix_array_dedup(spark, small_tables)) == in_order(
        expected
    )
