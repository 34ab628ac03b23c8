"""Tests for downloading indexed images and building image datasets, using fake HTTP responses."""

import io
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from shardlearn.plans import curation
from shardlearn.plans.ingest import fetch_index
from shardlearn.sources.fetchers import http_get
from shardlearn.sources.image_store import ImageStore, read_store
from shardlearn.sources.versioned import read_published
from tests.pixels import decode_all
from tests.support import create_df, collect_sorted_rows
from tests.web import PHOTO_BYTES, FakeWeb


@pytest.fixture
def web(tmp_path):
    return FakeWeb(tmp_path)


def make_url(photo_id, kind="good"):
    return f"https://photos.example/{photo_id}/{kind}"


def create_index_df(spark, rows):
    return create_df(
        spark,
        [(row_number, *row) for row_number, row in enumerate(rows)],
        "image_index",
    )


def test_each_distinct_url_is_requested_once(spark, web, output):
    urls = [
        make_url("a"),
        make_url("a"),
        make_url("b", "placeholder"),
        make_url("c", "garbled"),
        make_url("d", "timeout"),
        "",
        None,
    ]
    outcomes_df = fetch_index(
        create_index_df(spark, [(None, url, None) for url in urls]), web.fetcher, output
    )
    assert [row[1:4] for row in collect_sorted_rows(outcomes_df)] == [
        *[("ok", 200, len(PHOTO_BYTES))] * 2,
        ("http_error", 404, None),
        ("bad_image", 200, None),
        ("no_answer", None, None),
        *[("no_url", None, None)] * 2,
    ]
    assert web.requests() == urls[1:5]
    bodies = collect_sorted_rows(
        read_published(spark, f"{output}/downloads"), "url", "body"
    )
    assert [body for _, body in bodies] == [PHOTO_BYTES, None, None, None]


def test_train_set_is_empty_without_eligible_classes(spark, web, output):
    assert (
        curation.build_train_set(
            create_index_df(spark, [("a", make_url("a"), 1)]), web.fetcher, output
        ).collect()
        == []
    )
    assert web.requests() == []


class FakeResponse(io.BytesIO):
    status = 200


def test_http_get_percent_encodes_unsafe_characters(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: FakeResponse(url.encode())
    )
    assert http_get("https://photos.example/ü %28x%29.jpg") == (
        200,
        b"https://photos.example/%C3%BC%20%28x%29.jpg",
    )


def test_http_get_reads_large_body_in_full_and_forwards_timeout(monkeypatch):
    body, timeouts = bytes(300 << 20), []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda url, timeout: timeouts.append(timeout) or FakeResponse(body),
    )
    response = http_get(make_url("a"), timeout=600)
    assert (response.status, len(response.body), timeouts) == (200, len(body), [600])


def test_http_get_returns_status_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "Too Many Requests", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(make_url("a")) == (429, None)


def test_local_files_cannot_be_fetched():
    with pytest.raises(ValueError):
        http_get(Path(__file__).as_uri())
