"""Tests for streaming jobs. Jobs stop after each input batch and replay it to simulate crash recovery."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from shardlearn.models.layers import Dense
from shardlearn.models.learner import Model
from shardlearn.models.network import Network
from shardlearn.plans.curation import store_folder
from shardlearn.sources.image_store import read_store
from shardlearn.streaming import curation, merging, scoring
from shardlearn.streaming.runner import (
    run_available_now,
    replay_as_stream,
    start,
    read_file_stream,
)
from tests.pixels import decode_all
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tests.web import PHOTO_BYTES, FakeWeb

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
BRIGHTEST_CHANNEL_MODEL = Model(
    Network((3,), (Dense("out", (3, 3), use_bias=False),)),
    np.log(2) * np.eye(3).reshape(-1),
)


class LandingZone:
    """Input directories for file streams, one per table."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, table, rows):
        create_df(self.spark, rows, table).write.mode("append").parquet(
            str(self.folder / table)
        )

    def stream(self, table):
        return read_file_stream(self.spark, self.folder / table, table)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def run_and_replay_last_batch(spark, output, writer):
    """Process all available input, then delete the last checkpoint commit and rerun to replay that micro-batch."""
    run_available_now(spark, writer)
    commits_dir = Path(output) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)
    run_available_now(spark, writer)


def make_image_row(row_id, channel):
    return row_id, [[np.eye(3)[channel].tolist()]]


def make_onehot_row(row_id, label):
    return row_id, np.eye(4)[label, :3].tolist()


def test_replay_as_stream_emits_all_rows_in_multiple_batches(
    spark, small_tables, output
):
    writer = curation.count_classes(
        replay_as_stream(spark, small_tables, "image_index"), output
    )
    query = start(spark, writer.trigger(availableNow=True))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes)
        == spark.read.parquet(f"{small_tables}/image_index.parquet").count()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_class_counts(spark, landing, output):
    batches = [
        [(1, "a", "u", 1), (2, "a", "u", 1), (3, None, "u", 2), (4, "a", "u", None)],
        [(5, "a", "v", 1), (6, "b", "u", 1), (7, "a", "u", 3)],
    ]
    for rows in batches:
        landing.deliver("image_index", rows)
        run_and_replay_last_batch(
            spark,
            output,
            curation.count_classes(landing.stream("image_index"), output, 2),
        )
    assert collect_sorted_rows(curation.class_counts_table(spark, output).read()) == [
        (1, 2, True),
        (2, 0, False),
        (3, 1, False),
    ]


def test_partially_deduplicates_photos_before_shuffle(spark, landing, output):
    landing.deliver("image_index", [(line_no, "a", "u", 1) for line_no in range(5000)])
    query = start(
        spark,
        curation.count_classes(landing.stream("image_index"), output).trigger(
            availableNow=True
        ),
    )
    query.awaitTermination()
    (state,) = (
        state
        for state in query.recentProgress[0].stateOperators
        if state.operatorName == "dedupe"
    )
    assert state.customMetrics["numDroppedDuplicateRows"] < 500
    assert collect_sorted_rows(curation.class_counts_table(spark, output).read()) == [
        (1, 1, False)
    ]


def test_does_not_refetch_stored_photos(spark, landing, tmp_path, output):
    web = FakeWeb(tmp_path)
    batches = [
        [
            (1, "a", "a1/good", 1),
            (2, "b", "b1/cut", 1),
            (3, "c", None, 1),
            (4, "a", "a1/good", 1),
        ],
        [(5, None, "d/good", 1), (6, "a", "a2/page", 1), (7, "b", "b2/good", 1)],
        [(8, "b", "b2/good", 1)],
    ]
    for rows in batches:
        landing.deliver("image_index", rows)
        stream_df = landing.stream("image_index")
        run_and_replay_last_batch(
            spark, output, curation.fetch_to_store(stream_df, web.fetcher, output)
        )
    manifest_df = curation.fetch_manifest_table(spark, output).read()
    assert collect_sorted_rows(manifest_df, "id", "n_lines", "stored") == [
        ("a", 3, True),
        ("b", 3, True),
        ("c", 1, False),
    ]
    assert web.requests() == ["a1/good", "b1/cut", "b2/good"]
    raw_store_df = spark.read.parquet(store_folder(output))
    assert collect_sorted_rows(raw_store_df, "id", "content") == [
        ("a", PHOTO_BYTES),
        ("b", PHOTO_BYTES),
    ]


def test_predictions(spark, landing, output):
    for image_rows in (
        [make_image_row(1, 2), make_image_row(2, 0)],
        [make_image_row(3, 2)],
    ):
        landing.deliver("x_test", image_rows)
        run_and_replay_last_batch(
            spark,
            output,
            scoring.predict(landing.stream("x_test"), BRIGHTEST_CHANNEL_MODEL, output),
        )
    assert_same_rows(
        scoring.read_predictions(spark, output), [(1, 2, 0.5), (2, 0, 0.5), (3, 2, 0.5)]
    )


def test_joins_images_and_labels_in_either_arrival_order(
    spark, monkeypatch, landing, output
):
    monkeypatch.setattr(scoring, "MAX_COMMITS", 1)
    missing_label = 3
    batches = [
        (
            [make_image_row(1, 0), make_image_row(2, 1), make_image_row(5, 1)],
            [make_onehot_row(1, 0), make_onehot_row(3, 2)],
        ),
        (
            [make_image_row(3, 2), make_image_row(4, 0)],
            [
                make_onehot_row(2, 0),
                make_onehot_row(4, missing_label),
                make_onehot_row(6, 1),
            ],
        ),
    ]
    for image_rows, label_rows in batches:
        landing.deliver("x_test", image_rows)
        landing.deliver("y_test", label_rows)
        streams = landing.stream("x_test"), landing.stream("y_test")
        run_and_replay_last_batch(
            spark, output, scoring.evaluate(*streams, BRIGHTEST_CHANNEL_MODEL, output)
        )
    assert_same_rows(
        scoring.label_metrics_table(spark, output).read(),
        [(0, 2, 1, 1.5 * np.log(2)), (2, 1, 1, np.log(2))],
    )


def test_merge_handles_late_duplicate_and_superseding_updates(spark, landing, output):
    runs_df = create_df(
        spark, [(1, "m", None, None, None, None, [0.0, 1.0])], "run_settings"
    )

    def deliver_and_merge(*updates):
        """Write (ID, round, shard, accuracy, size, scalar delta) updates, run the merge and return the merged rows."""
        rows = [
            (update_id, 1, *round_and_shard, NOON, accuracy, n, [[delta]])
            for update_id, *round_and_shard, accuracy, n, delta in updates
        ]
        landing.deliver("shard_updates", rows)
        run_and_replay_last_batch(
            spark,
            output,
            merging.merge_updates(landing.stream("shard_updates"), runs_df, output),
        )
        return collect_sorted_rows(
            merging.read_merged(spark, output), "round_no", "n_shards", "values"
        )

    rerun = (5, 1, 0, 0.5, 10, 4.0)
    second_round = (6, 2, 0, 0.5, 10, 1.0)
    third_round = (8, 3, 0, 0.5, 10, 2.0)
    assert deliver_and_merge(rerun, second_round, third_round) == [
        (1, 1, [4.0]),
        (2, 1, [1.0]),
        (3, 1, [2.0]),
    ]
    stale = (1, 1, 0, 0.5, 10, 99.0)
    late = (2, 1, 1, 0.5, 30, 8.0)
    retraction = (7, 2, 0, None, 10, 0.0)
    assert deliver_and_merge(stale, rerun, late, retraction) == [
        (1, 2, [7.0]),
        (3, 1, [2.0]),
    ]
