"""Test that pre-tokenization matches the split regex, token IDs match tiktoken, and decoding restores the text."""

import base64
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shardlearn.llm.bpe import Vocabulary, encode, round_trip, with_decoded
from shardlearn.llm.pretokenize import piece_starts
from shardlearn.llm.queries import VOCABULARY_FILE, bpe_round_trip
from shardlearn.llm.texts import flatten_bytes
from tests.llm.support import make_documents_df, in_order, random_text, read_stored_rows
from tests.support import create_df, physical_plan, collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokens():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE).read_bytes().splitlines()
    )
    return [base64.b64decode(line.split()[0]) for line in lines]


@pytest.fixture(scope="module")
def expected_ids(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("''  \n\t\x1c\x85 stmdrevlS1½.é語😀", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenization_matches_regex(texts):
    data, bounds = flatten_bytes(pa.array(texts).cast(pa.binary()))
    offsets = [*piece_starts(data, bounds), len(data)]
    pieces = [
        data[start:end].tobytes().decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_round_trips_edge_case_rows(spark, tokens, expected_ids):
    mixed_script_text = "".join(
        f"a{chr(codepoint)}'s 1"
        for codepoint in range(0, 0x33000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [
        None,
        "",
        " ",
        "it'",
        "s <|endoftext|> we'll  \n\n",
        "a" * 20_001,
        mixed_script_text,
        random_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (None, "again"), (None, "again")]
    vocabulary = Vocabulary(tokens)
    result = collect_sorted_rows(
        with_decoded(encode(make_documents_df(spark, rows), vocabulary), vocabulary)
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert [(doc_id, ids, decoded) for doc_id, ids, _, decoded in result] == in_order(
        expected
    )
    assert collect_sorted_rows(
        round_trip(make_documents_df(spark, rows), vocabulary)
    ) == in_order(expected)
    for _, ids, offsets, decoded in result:
        assert all(
            decoded.startswith(tokens[i], offset)
            for i, offset in zip(ids, offsets, strict=True)
        )


def test_decoding_validates_offsets_when_provided(spark, tokens):
    df = create_df(
        spark, [([0, 1], [0, 5]), (None, None)], "ids array<int>, offsets array<int>"
    )
    assert collect_sorted_rows(
        with_decoded(df, Vocabulary(tokens), offsets_col=None), "decoded"
    ) == [(b"",), (b'!"',)]
    with pytest.raises(Exception, match="another vocabulary"):
        with_decoded(df, Vocabulary(tokens)).collect()


def test_handles_empty_input(spark, tokens):
    assert (
        with_decoded(
            encode(make_documents_df(spark, []), Vocabulary(tokens)), Vocabulary(tokens)
        ).collect()
        == []
    )
    assert round_trip(make_documents_df(spark, []), Vocabulary(tokens)).collect() == []


def test_report_matches_tiktoken_without_shuffle(spark, small_tables, expected_ids):
    expected = []
    for doc_id, text in read_stored_rows(small_tables, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    report_df = bpe_round_trip(spark, small_tables)
    assert collect_sorted_rows(report_df) == sorted(expected)
    assert "Exchange" not in physical_plan(report_df)
    assert physical_plan(report_df).count("Arrow") == 1
