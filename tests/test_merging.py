"""Tests for merging logged updates and validating run settings, using cases small enough to verify by hand."""

from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardlearn.operators import merging, run_settings
from shardlearn.plans.replay import replay_runs
from shardlearn.sources.versioned import read_published
from shardlearn.training.exchange import compute_merge_weights
from shardlearn.training.settings import TrainingSettings
from tests.support import assert_same_rows, create_df, collect_sorted_rows

SHARD_UPDATES = [
    (0.5, 100, [1.0, 2.0]),
    (0.3, 300, [3.0, -2.0]),
    (0.2, 600, [-1.0, 4.0]),
]
EQUAL_WEIGHTS = [1 / 3] * 3
WEIGHT_CASES = [
    ([1.0, 0.0], [0.5, 0.3, 0.2]),
    ([0.0, 1.0], [0.1, 0.3, 0.6]),
    ([1.0, 1.0], [0.3, 0.3, 0.4]),
    ([6.0, 2.0], [0.4, 0.3, 0.3]),
    *(
        (invalid, EQUAL_WEIGHTS)
        for invalid in (
            None,
            [],
            [1.0],
            [0.0, 0.0],
            [-1.0, 2.0],
            [1.0, None],
            [1.0, 1.0, 1.0],
        )
    ),
]


def create_updates_df(spark, rows):
    """Create a shard updates DataFrame from (update ID, run, round, shard, accuracy, size, tensors) rows."""
    received_at = datetime(2024, 1, 1, tzinfo=UTC)
    return create_df(
        spark, [(*row[:4], received_at, *row[4:]) for row in rows], "shard_updates"
    )


def create_run_settings_df(spark, run_weightages, model="m"):
    return create_df(
        spark,
        [
            (run_id, model, *[None] * 4, weightages)
            for run_id, weightages in enumerate(run_weightages)
        ],
        "run_settings",
    )


def make_round_updates(run_id, round_no=1):
    first_id = 100 * run_id + 10 * round_no
    return [
        (first_id + shard, run_id, round_no, shard, accuracy, n, [delta])
        for shard, (accuracy, n, delta) in enumerate(SHARD_UPDATES)
    ]


def test_computes_merge_weights_and_weighted_deltas(spark):
    run_without_settings = len(WEIGHT_CASES)
    updates_df = create_updates_df(
        spark,
        [
            row
            for run_id in range(run_without_settings + 1)
            for row in make_round_updates(run_id)
        ],
    )
    runs_df = create_run_settings_df(
        spark, [weightages for weightages, _ in WEIGHT_CASES]
    )
    weighted_df = merging.with_merge_weights(
        merging.get_latest_updates(updates_df), runs_df
    )
    expected = np.array([*(weights for _, weights in WEIGHT_CASES), EQUAL_WEIGHTS])
    assert [
        row[2] for row in collect_sorted_rows(weighted_df, "run_id", "shard", "weight")
    ] == pytest.approx(expected.reshape(-1))
    deltas = [
        row[-1] for row in collect_sorted_rows(merging.weighted_deltas(weighted_df))
    ]
    assert deltas == pytest.approx(
        (expected @ [delta for _, _, delta in SHARD_UPDATES]).reshape(-1)
    )


@pytest.mark.parametrize(("blend", "expected"), WEIGHT_CASES[:5])
def test_live_training_computes_same_merge_weights(blend, expected):
    accuracies, sizes, _ = zip(*SHARD_UPDATES)
    assert compute_merge_weights(
        accuracies, sizes, TrainingSettings(weightages=blend)
    ) == pytest.approx(expected)


@settings(database=None)
@given(
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 10**12)), min_size=1),
    st.floats(0, 9),
    st.floats(0.1, 9),
)
def test_merge_weights_sum_to_one(shard_stats, size_weight, accuracy_weight):
    weights = compute_merge_weights(
        *zip(*shard_stats), TrainingSettings(weightages=(accuracy_weight, size_weight))
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)


def test_handles_duplicates_reruns_and_null_accuracies(spark):
    duplicate = (1, 0, 1, 0, 0.0, 0, [[1.0]])
    superseded = (2, 0, 1, 1, 0.9, 5, [[10.0]])
    rerun = (3, 0, 1, 1, 0.0, 0, [[3.0]])
    retracted = (4, 0, 1, 2, 0.9, 5, [[100.0]])
    retraction = (5, 0, 1, 2, None, 5, [[1000.0]])
    updates_df = create_updates_df(
        spark, [duplicate, duplicate, rerun, superseded, retracted, retraction]
    )
    latest_df = merging.get_latest_updates(updates_df)
    assert collect_sorted_rows(
        merging.with_merge_weights(
            latest_df, create_run_settings_df(spark, [[1.0, 3.0]])
        ),
        "update_id",
        "weight",
    ) == [
        (1, 0.5),
        (3, 0.5),
    ]
    assert collect_sorted_rows(merging.mean_deltas(latest_df)) == [(0, 1, 0, 0, 2, 2.0)]
    assert collect_sorted_rows(merging.summed_deltas(updates_df)) == [
        (0, 0, 0, 5, 1114.0)
    ]


def test_chunked_aggregation_preserves_means_and_drift(spark, monkeypatch):
    monkeypatch.setattr(merging, "BLOCK_VALUES", 4)
    vectors = (
        np.random.default_rng(0).normal(size=(600, 11)).astype(np.float32).astype(float)
    )
    vectors[0] = 0
    rows = [
        (shard, 0, 1, shard, 0.5, 1, [list(v[:9]), [], list(v[9:])])
        for shard, v in enumerate(vectors)
    ]
    latest_df = merging.get_latest_updates(create_updates_df(spark, rows))
    mean, norm = vectors.mean(axis=0), np.linalg.norm
    assert [
        row[-1] for row in collect_sorted_rows(merging.mean_deltas(latest_df))
    ] == pytest.approx(mean)
    expected = [
        (
            0,
            1,
            shard,
            norm(v),
            norm(v - mean),
            v @ mean / norm(v) / norm(mean) if shard else None,
        )
        for shard, v in enumerate(vectors)
    ]
    assert_same_rows(merging.compute_drift(latest_df), expected)


def test_replay_applies_each_round_once(spark, output):
    model_df = create_df(
        spark, [("m", 0, "out/bias", [2], True, [10.0, 10.0])], "model_weights"
    )
    runs_df = create_run_settings_df(spark, [[1.0, 1.0], None])
    replay_runs(
        create_updates_df(spark, make_round_updates(0) + make_round_updates(1)),
        runs_df,
        model_df,
        output,
    )
    master_weights_df = replay_runs(
        create_updates_df(
            spark,
            make_round_updates(0) + make_round_updates(0, 2) + make_round_updates(7),
        ),
        runs_df,
        model_df,
        output,
    )
    assert_same_rows(
        master_weights_df,
        [
            (0, 0, 0, 2, 8.4),
            (0, 0, 1, 2, 6.8),
            (1, 0, 0, 1, 9.0),
            (1, 0, 1, 1, 10 - 4 / 3),
        ],
    )
    assert collect_sorted_rows(
        read_published(spark, f"{output}/runs_without_model")
    ) == [(7, None)]


@pytest.mark.parametrize("shapes", [[[2, 1]], [[1, 2], [2]]])
def test_subtract_model_weights_rejects_shape_mismatch(spark, shapes):
    def create_model_df(tensor_shapes):
        rows = [
            ("m", tensor_index, "t", shape, True, [0.0, 0.0])
            for tensor_index, shape in enumerate(tensor_shapes)
        ]
        return create_df(spark, rows, "model_weights")

    with pytest.raises(ValueError, match="shape"):
        merging.subtract_model_weights(
            create_model_df([[1, 2]]), create_model_df(shapes)
        )


def test_parses_saved_configs(spark):
    # All of these configs, including the malformed ones, are synthetic.
    malformed_configs = [
        '{"config": {"mode": "x"}',
        '{"config": {}} etc',
        '{"config": "{}"}',
        '{"config": null}',
        "[]",
        "",
    ]
    parseable_configs = [
        '{"config": {"mode": null}}',
        '{"class_name": "C", "config": {"b": [1], "Z": null, "mode": " Odd", "num_workers": -2}}',
    ]
    rows = [
        (run_id, None, config_json, None, 999, None, None)
        for run_id, config_json in enumerate(
            [None, *malformed_configs, *parseable_configs]
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            run_settings.parse_saved_configs(create_df(spark, rows, "run_settings"))
        )
    ] == [
        ("missing", *[None] * 6),
        *[("unreadable", *[None] * 6)] * len(malformed_configs),
        ("ok", None, "asynchronous", "epoch", 32, None, ""),
        ("ok", "C", " Odd", "epoch", 32, -2, "Z,b"),
    ]


def test_run_request_validation_reports_all_errors(spark):
    rows = [
        (0, "m", None, None, None, None, None),
        (
            1,
            None,
            '{"config": {"mode": "Hogwild", "frequency": "round"}}',
            0,
            -1,
            float("nan"),
            [0.0, 0.0],
        ),
        (2, "M", '{"config": {"mode": "synchronous"}}', 1, 1, 0.0, [1.0]),
    ]
    models_df = create_df(spark, [("m",), ("m",)], "model string")
    validated_df = run_settings.validate_run_requests(
        create_df(spark, rows, "run_settings"), models_df
    )
    assert collect_sorted_rows(validated_df, "run_id", "problems", "merge_rule") == [
        (0, "", "sum"),
        (1, "model,mode,frequency,epochs,batch_size,validation_split,weightages", None),
        (2, "model,weightages", "mean"),
    ]
