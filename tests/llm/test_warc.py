"""Tests for WARC archives: record validity, payload round trips, and reporting and recovering from corruption."""

import base64
import gzip
import io
import random
from hashlib import sha1, sha256

import pytest

from shardlearn.llm.tables import SCHEMAS
from shardlearn.llm.warc import (
    describe_pages,
    list_archives,
    read_archives,
    write_archives,
)
from shardlearn.llm.warc_records import encode_record, read_records
from shardlearn.operators import skew
from tests.llm.support import in_order, random_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"intact", 6)


def build_raw_record(block, length=None, digest=None):
    """Build a gzipped WARC record as a third-party tool would write it."""
    encoded_digest = base64.b32encode(sha1(digest or block).digest()).decode()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest:\r\n sha1:{encoded_digest}\r\nContent-Length: "
    return gzip.compress(
        f"{header}{length or len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_blocks_are_framed_by_length_and_may_exceed_buffer_sizes():
    blocks = [
        b"",
        b"\r\n\r\n" + gzip.decompress(VALID_RECORD),
        random.Random(1).randbytes(300_000),
        b"a" * 5_000_000,
    ]
    members = [build_raw_record(block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", block) for block in blocks
    ]
    assert records[2].offset == len(members[0]) + len(members[1])


# The corrupt records are synthetic.
@pytest.mark.parametrize(
    ("member", "status"),
    [
        (build_raw_record(b"changed", digest=b"original"), "bad_digest"),
        (build_raw_record(b"short", length=9), "bad_framing"),
        (build_raw_record(b"too long", length=3), "bad_framing"),
        (gzip.compress(b"no record"), "bad_framing"),
        (VALID_RECORD[:-8] + b"\0" * 8, "bad_gzip"),
        (b"junk\x1f\x8b\x08junk" * 9000, "bad_gzip"),
    ],
    ids=range(6),
)
def test_reader_reports_corruption_once_and_continues(member, status):
    assert [
        record.status
        for record in read_records(io.BytesIO(VALID_RECORD + member + VALID_RECORD))
    ] == ["ok", status, "ok"]


def test_reads_third_party_archive_with_truncated_record(spark, tmp_path):
    (tmp_path / "a b.warc.gz").write_bytes(
        build_raw_record(b"first") + VALID_RECORD[:-20]
    )
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(records_df, "status", "payload") == [
        ("ok", b"first"),
        ("truncated", None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_edge_case_pages_round_trip(spark, output, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    shared_html, small_html = "é" * 50, "x" * 99
    pages = [
        (7, "http://example.com/a", shared_html, 3),
        (7, "http://example.com/a", shared_html, 3),
        (3, "http://example.com/é b\r\nWARC-Type: x", shared_html, None),
        (3, "http://example.com/é b\r\nWARC-Type: x", shared_html, None),
        (None, "", shared_html, None),
        (8, None, None, None),
        (9, None, "", None),
        (10, None, small_html, None),
        (11, None, small_html, None),
        (12, None, "\r\n\r\n" + random_text(1, 200_000), None),
    ]
    pages_df = with_clashing_columns(
        create_df(spark, [page[:3] for page in pages], SCHEMAS["pages"]).coalesce(1)
    )
    archives_df = write_archives(pages_df, output, archive_bytes=1000)
    assert archives_df.count() > 1
    records_df = read_archives(archives_df)
    assert (
        collect_sorted_rows(records_df.filter("page_id = 7"), "url", "payload")
        == [("http://example.com/a", b"")] * 2
    )
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in pages
    ]
    assert collect_sorted_rows(describe_pages(records_df)) == in_order(
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, payload, refers_to in payloads
    )


def test_empty_input_returns_no_rows(spark, output):
    archives_df = write_archives(create_df(spark, [], SCHEMAS["pages"]), output)
    assert describe_pages(read_archives(archives_df)).collect() == []
