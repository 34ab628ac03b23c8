"""Tests that quota backfill makes exactly the same requests as fetching photos sequentially."""

import random
from itertools import zip_longest

import pytest
from pyspark.sql import functions as F

from shardlearn.operators import backfill, skew
from shardlearn.sources.fetchers import RecordedFetcher
from tests.support import create_df, collect_sorted_rows
from tests.web import RESPONSES, FakeWeb

QUEUE_SCHEMA = "landmark_id bigint, id string, url string, quota int, attempt_order bigint, settled string"
FAILURE_KINDS = ["placeholder", "page", "cut", "timeout", None]


@pytest.fixture
def web(tmp_path):
    return FakeWeb(tmp_path)


def make_queue_rows(landmark_id, quota, response_kinds, known_outcomes=()):
    return [
        (
            landmark_id,
            f"p{position}",
            kind and f"https://photos.example/{landmark_id}/{position}/{kind}",
            quota,
            position,
            outcome,
        )
        for position, (kind, outcome) in enumerate(
            zip_longest(response_kinds, known_outcomes), start=1
        )
    ]


def generate_queues_with_failures():
    rng = random.Random(5)
    for landmark_id, success_rate in enumerate([1, 0.9, 0.6, 0.3, 0.1, 0.03, 0] * 3):
        response_kinds = [
            "good" if rng.random() < success_rate else rng.choice(FAILURE_KINDS)
            for _ in range(rng.randint(1, 150))
        ]
        yield make_queue_rows(landmark_id, rng.randint(1, 9), response_kinds)
    yield make_queue_rows(99, 2, ["garbled", "good", "garbled", "page", "good", "good"])


def reference_backfill_attempts(rows):
    """Yield the expected attempts for one class as (landmark_id, photo_id, url, wave, succeeded)."""
    remaining_quota, wave = rows[0][3], 0
    while remaining_quota and rows:
        batch = rows[:remaining_quota]
        rows = rows[remaining_quota:]
        for landmark_id, photo_id, url, *_ in batch:
            succeeded = url is not None and url.endswith("good")
            remaining_quota -= succeeded
            yield landmark_id, photo_id, url, wave, succeeded
        wave += 1


def collect_attempt_log(attempts_df):
    return collect_sorted_rows(
        backfill.with_waves(attempts_df),
        "landmark_id",
        "id",
        "url",
        "wave",
        backfill.counts_towards_quota(),
    )


def test_backfill_makes_no_duplicate_or_unnecessary_requests(
    spark, monkeypatch, web, output
):
    monkeypatch.setattr(backfill, "FIRST_SPARES", 2)
    monkeypatch.setattr(backfill, "MAX_SPARES", 60)
    queue_df = create_df(
        spark,
        [row for rows in generate_queues_with_failures() for row in rows],
        QUEUE_SCHEMA,
    )
    expected = sorted(
        attempt
        for rows in generate_queues_with_failures()
        for attempt in reference_backfill_attempts(rows)
    )
    assert (
        collect_attempt_log(backfill.fill_quotas(queue_df, web.fetcher, output))
        == expected
    )
    assert web.requests() == sorted(url for _, _, url, _, _ in expected if url)


def test_recorded_fetcher_attempts_match_reference(spark, output):
    rows = [row for rows in generate_queues_with_failures() for row in rows]
    urls = [url for _, _, url, *_ in rows if url and not url.endswith("timeout")]
    recorded_responses = [(url, *RESPONSES[url.rpartition("/")[2]]) for url in urls]
    fetcher = RecordedFetcher(
        create_df(spark, recorded_responses, "url string, status int, body binary")
    )
    expected = sorted(
        attempt
        for rows in generate_queues_with_failures()
        for attempt in reference_backfill_attempts(rows)
    )
    assert (
        collect_attempt_log(
            backfill.fill_quotas(create_df(spark, rows, QUEUE_SCHEMA), fetcher, output)
        )
        == expected
    )


def test_restart_does_not_repeat_committed_requests(spark, monkeypatch, web, output):
    rows = make_queue_rows(1, 2, ["good", *["page"] * 9, "good", "good"])
    queue_df = create_df(spark, rows, QUEUE_SCHEMA)
    original_run_pass = backfill._run_pass

    def interrupt_second_pass(batch_df, fetcher):
        if web.requests():
            raise InterruptedError
        return original_run_pass(batch_df, fetcher)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "FIRST_SPARES", 2)
        patch.setattr(backfill, "_run_pass", interrupt_second_pass)
        backfill.fill_quotas(queue_df, web.fetcher, output)
    assert len(web.requests()) == 4
    assert collect_attempt_log(
        backfill.fill_quotas(queue_df, web.fetcher, output)
    ) == sorted(reference_backfill_attempts(rows))
    assert web.requests() == sorted(row[2] for row in rows[:11])


def test_skips_stored_and_excluded_photos_and_counts_shortfalls(spark, web, output):
    rows = make_queue_rows(
        1, 2, ["page", "good", "good", "good"], [backfill.STORED, backfill.EXCLUDED]
    )
    rows += make_queue_rows(2, 3, ["good", "cut"])
    attempts_df = backfill.fill_quotas(
        create_df(spark, rows, QUEUE_SCHEMA), web.fetcher, output
    )
    outcomes = [
        outcome
        for _, _, outcome in collect_sorted_rows(
            attempts_df, "landmark_id", "id", "outcome"
        )
    ]
    assert outcomes == ["stored", "excluded", "ok", "ok", "bad_image"]
    assert web.requests() == [rows[2][2], rows[4][2], rows[5][2]]
    classes_df = create_df(
        spark, [(1, 2), (2, 3), (3, 4)], "landmark_id bigint, quota int"
    )
    assert collect_sorted_rows(
        backfill.with_shortfalls(classes_df, attempts_df), "landmark_id", "lacking"
    ) == [(1, 0), (2, 2), (3, 4)]


def test_batch_too_large_to_broadcast_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows = make_queue_rows(1, 2, ["good", "page", "good", "good"])
    udf_calls = spark.sparkContext.accumulator(0)
    recorded_responses = [
        (url, *RESPONSES[url.rpartition("/")[2]]) for _, _, url, *_ in rows
    ]
    fetcher = RecordedFetcher(
        create_df(spark, recorded_responses, "url string, status int, body binary")
    )
    instrumented_url = F.udf(lambda url: udf_calls.add(1) or url)("url")
    batch_df = create_df(spark, rows, QUEUE_SCHEMA).withColumns(
        {"url": instrumented_url, "lacking": F.lit(2), "is_held": F.lit(False)}
    )
    assert collect_sorted_rows(fetcher.fetch_until_enough(batch_df), "id") == [
        ("p1",),
        ("p2",),
        ("p3",),
    ]
    assert udf_calls.value == len(rows)
