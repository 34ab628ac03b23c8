"""Tests that training on large shards avoids unnecessary data movement and memory use."""

import tracemalloc
from bisect import bisect_right
from dataclasses import replace
from hashlib import md5
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shardlearn.functions.arrow import pack_rows, unpack_rows
from shardlearn.models.dense_descent import DenseDescent
from shardlearn.models.layers import MaxPool
from shardlearn.models.learner import Learner
from shardlearn.models.network import Network, build_dense_head, set_trainable
from shardlearn.models.optimizers import Adam
from shardlearn.operators import sharding
from shardlearn.sources import files, npy
from shardlearn.training import batches, legs, placement, small_batches
from shardlearn.training.experiment import Experiment
from shardlearn.training.feature_files import read_features, stored_features
from shardlearn.training.settings import TrainingSettings
from shardlearn.training.tallies import MetricAggregator
from tests.support import create_df, physical_plan, collect_sorted_rows

MODEL = build_dense_head(n_features=3, hidden=[5], n_classes=2, seed=0)
BASE_SETTINGS = TrainingSettings(
    epochs=2, batch_size=8, n_shards=2, optimizer=Adam(0.01)
)
CHUNKED_SETTINGS = replace(BASE_SETTINGS, values_per_task=3 * 24)

LABELS = np.random.default_rng(1).permutation(np.repeat(range(2), [70, 20]))
FEATURES = np.random.default_rng(2).normal(size=(len(LABELS), 3)).astype(np.float32)


@pytest.fixture
def examples(spark):
    return create_df(
        spark,
        zip(range(len(LABELS)), LABELS, FEATURES),
        "row_id bigint, label int, features array<float>",
    )


def record_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_epoch_with_few_segments_runs_as_one_job_without_shuffling_features(
    monkeypatch, examples
):
    jobs = record_calls(monkeypatch, small_batches.SmallBatchTrainer, "_run")
    Experiment(MODEL, examples).fit(replace(CHUNKED_SETTINGS, reshuffle=True))
    assert ["features" in job[3].columns for job in jobs] == [
        False
    ] * CHUNKED_SETTINGS.epochs


@pytest.mark.parametrize("reshuffle", [False, True])
def test_small_segment_groups_and_spark_only_storage_do_not_affect_weights(
    monkeypatch, examples, reshuffle
):
    def fit_weights(settings):
        return (
            Experiment(MODEL, examples)
            .fit(replace(settings, epochs=1, reshuffle=reshuffle))
            .model.weights
        )

    expected = fit_weights(BASE_SETTINGS)
    monkeypatch.setattr(legs, "LEGS_PER_STINT", 2)
    np.testing.assert_allclose(fit_weights(CHUNKED_SETTINGS), expected, atol=1e-12)
    assert not files.opens_in_python("unknown://store/shared")
    monkeypatch.setattr(files, "opens_in_python", lambda _: False)
    np.testing.assert_allclose(fit_weights(CHUNKED_SETTINGS), expected, atol=1e-12)


@pytest.mark.parametrize(("width", "applied_last"), [(6, True), (1, False)])
def test_shuffle_uses_lower_dimensional_features(
    monkeypatch, examples, width, applied_last
):
    model = set_trainable(
        build_dense_head(3, [width], 2, seed=0), ["dense1"], trainable=False
    )
    settings = replace(BASE_SETTINGS, epochs=1, layout="contiguous")
    staging_calls = record_calls(monkeypatch, legs, "staged_folder")
    run = Experiment(model, examples).fit(replace(settings, values_per_task=width * 24))
    post_shuffle_plan = physical_plan(staging_calls[0][0]).partition("Exchange")[0]
    assert ("ArrowEvalPython" in post_shuffle_plan) == applied_last
    np.testing.assert_allclose(
        run.model.weights,
        Experiment(model, examples).fit(settings).model.weights,
        atol=1e-12,
    )


def test_single_precision_stores_four_bytes_per_feature(examples):
    model = set_trainable(MODEL, ["dense1"], trainable=False)
    settings = replace(BASE_SETTINGS, precision="float32")
    with Experiment(model, examples).place(
        settings
    ) as shard_placement, shard_placement.legs(epoch=1) as (segment_df,):
        assert {len(row.features) for row in segment_df.collect()} == {4 * 5}
    assert settings.placement_key != BASE_SETTINGS.placement_key


def test_few_large_batches_are_split_exactly_without_per_epoch_ranking(
    monkeypatch, examples
):
    ranking_calls = record_calls(monkeypatch, placement, "number_rows")
    settings = replace(
        BASE_SETTINGS,
        batch_size=18,
        validation_split=0.0,
        reshuffle=True,
        data_parallel=True,
    )
    with Experiment(MODEL, examples).place(settings) as shard_placement:
        for epoch in (1, 2):
            shuffled_ids = sorted(
                range(len(LABELS)),
                key=lambda row_id: md5(f"1234:{epoch}:{row_id}".encode()).digest(),
            )
            shards = [
                [row_id for row_id in shuffled_ids if LABELS[row_id] == label]
                for label in (0, 1)
            ]
            with shard_placement.batches(epoch) as get_batch:
                for batch in range(shard_placement.n_batches):
                    expected = [
                        (row_id,)
                        for shard in shards
                        for row_id in shard[18 * batch : 18 * (batch + 1)]
                    ]
                    assert collect_sorted_rows(get_batch(batch), "row_id") == sorted(
                        expected
                    )
    assert ranking_calls == []


def test_hogwild_trains_large_batches_within_tasks_across_segments(monkeypatch, spark):
    df = spark.range(10_000).selectExpr(
        "id AS row_id", "id % 2 AS label", "array(sin(id), id % 2, 1) AS features"
    )
    settings = replace(
        BASE_SETTINGS,
        mode="hogwild",
        epochs=1,
        n_shards=1,
        batch_size=4096,
        values_per_task=3 * 3000,
    )
    monkeypatch.setattr(legs, "LEGS_PER_STINT", 2)
    jobs = record_calls(monkeypatch, small_batches.SmallBatchTrainer, "_run")
    hogwild_run = Experiment(MODEL, df).fit(settings)
    assert len(jobs) == 2
    async_run = Experiment(MODEL, df).fit(replace(settings, mode="asynchronous"))
    np.testing.assert_allclose(
        hogwild_run.model.weights, async_run.model.weights, atol=1e-10
    )
    assert hogwild_run.shard_rounds == [
        pytest.approx(report) for report in async_run.shard_rounds
    ]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_segment_is_sorted_with_a_single_copy():
    features = np.random.default_rng(0).random((20_000, 100))
    n = 20_000
    columns = {
        "held_out": np.zeros(n, bool),
        "position": -np.arange(n),
        "label": np.zeros(n, int),
    }
    segment = pa.table(columns | {"features": pack_rows(features)})
    aggregator = MetricAggregator(build_dense_head(100, [], 2, seed=0).learner)
    task = small_batches._SegmentTask(
        aggregator,
        replace(BASE_SETTINGS, precision="float32"),
        np.array([n]),
        1,
        True,
        True,
        False,
    )
    (sorted_features, _, _), peak_bytes = measure_peak_memory(
        lambda: task._in_order(segment)
    )
    np.testing.assert_array_equal(sorted_features, features[::-1].astype(np.float32))
    assert peak_bytes < 1.5 * sorted_features.nbytes


def test_tensor_files_are_copied_one_at_a_time():
    batch = pa.record_batch({"content": [bytes(100_000)] * 100})
    total_bytes, peak_bytes = measure_peak_memory(
        lambda: sum(len(file["content"]) for file in npy._iter_rows([batch]))
    )
    assert total_bytes == 100 * 100_000 and peak_bytes < total_bytes / 10


def test_adam_updates_every_block_and_flushes_subnormal_moments():
    gradient = np.random.default_rng(0).choice([-1.0, 0.0, 1.0], 50_000)
    weights = np.zeros(50_000)
    state = np.full(100_000, 1e-320)
    Adam(0.1).step(weights, gradient.copy(), state, step_no=100)
    step_size = 0.1 * np.sqrt(1 - 0.999**100) / (1 - 0.9**100)
    np.testing.assert_allclose(
        weights, -step_size * 0.1 * gradient / (np.sqrt(0.001) + 1e-8), atol=1e-15
    )
    np.testing.assert_array_equal(state, np.concatenate([gradient, gradient**2]))


def test_small_batch_metrics_are_aggregated_in_one_call(monkeypatch):
    n = len(LABELS)
    columns = {
        "slot": np.zeros(n, int),
        "held_out": np.zeros(n, bool),
        "position": np.arange(n),
        "label": LABELS,
    }
    task = small_batches._SegmentTask(
        MetricAggregator(MODEL.learner),
        BASE_SETTINGS,
        np.array([n]),
        1,
        True,
        True,
        False,
    )
    aggregation_calls = record_calls(monkeypatch, MetricAggregator, "sums")
    (row,) = task.run(
        MODEL.weights, pa.table(columns | {"features": pack_rows(FEATURES)}), None
    ).to_pylist()
    assert (row["steps"], row["trained"][0], len(aggregation_calls)) == (12, n, 1)


@pytest.mark.parametrize("mounted", [True, False])
def test_reshuffle_does_not_rewrite_features_on_mounted_storage(
    monkeypatch, examples, mounted
):
    expected = Experiment(MODEL, examples).fit(replace(BASE_SETTINGS, reshuffle=True))
    monkeypatch.setattr(files, "is_mounted", lambda _: mounted)
    staging_calls = record_calls(monkeypatch, legs, "staged_folder")
    run = Experiment(MODEL, examples).fit(replace(CHUNKED_SETTINGS, reshuffle=True))
    assert {"features" in df.columns for df, *_ in staging_calls} == {not mounted}
    np.testing.assert_allclose(run.model.weights, expected.model.weights, atol=1e-12)
    assert run.shard_rounds == [
        pytest.approx(report) for report in expected.shard_rounds
    ]


def test_stored_features_support_random_access_and_are_cleaned_up(spark):
    features = np.random.default_rng(0).random((25_000, 2))
    df = spark.createDataFrame(
        pa.table({"row_id": range(len(features)), "features": pack_rows(features)})
    )
    with stored_features(
        df.repartitionById(3, (df.row_id % 2).cast("int")), width=2
    ) as (keys_df, folder):
        shuffled_keys = keys_df.toArrow().take(
            np.random.default_rng(1).permutation(len(features))
        )
        actual = read_features(folder, shuffled_keys["address"].to_numpy())
    np.testing.assert_array_equal(actual, features[shuffled_keys["row_id"].to_numpy()])
    assert not Path(files.resolve_arrow_path(folder)[1]).exists()


def test_max_pool_splits_gradient_between_tied_maxima():
    image = np.array([[1.0, 3, 5, 0], [3, 2, 0, 4]]).reshape(1, 2, 4, 1)
    gradient = MaxPool().backward([], image, np.array([8.0, 6]).reshape(1, 1, 2, 1))
    assert gradient.reshape(2, 4).tolist() == [[0, 4, 6, 0], [4, 0, 0, 0]]


def test_gradient_at_reuses_buffer_and_reflects_weight_updates():
    model = set_trainable(
        build_dense_head(3, [5, 4], 2, seed=0), ["dense2"], trainable=False
    )
    weights = model.weights.copy()
    gradient_fn = model.learner.gradient_at(weights)
    first, _ = gradient_fn(FEATURES[:8], LABELS[:8])
    weights -= first
    first.fill(np.nan)
    second, _ = gradient_fn(FEATURES[8:13], LABELS[8:13])
    assert second is first
    np.testing.assert_array_equal(
        second, model.learner.gradient(weights, FEATURES[8:13], LABELS[8:13])[0]
    )


def test_gradient_at_uses_subclass_gradient_override():
    class WeightDecayNetwork(Network):
        def gradient(self, weights, features, labels):
            gradient, scores = super().gradient(weights, features, labels)
            return gradient + weights, scores

    actual, _ = WeightDecayNetwork((3,), MODEL.learner.layers).gradient_at(
        MODEL.weights
    )(FEATURES, LABELS)
    np.testing.assert_array_equal(
        actual,
        MODEL.learner.gradient(MODEL.weights, FEATURES, LABELS)[0] + MODEL.weights,
    )


@pytest.mark.parametrize("shift", [-1000, -250, 250, 1000])
def test_gradient_is_invariant_to_constant_logit_shift(shift):
    shifted_weights = MODEL.weights.copy()
    MODEL.learner.tensors(shifted_weights)["out/bias"] += shift
    results = (
        MODEL.learner.gradient(weights, FEATURES, LABELS)
        for weights in (shifted_weights, MODEL.weights)
    )
    for actual, expected in zip(*results):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_large_batches_are_shuffled_before_frozen_layers_expand_features(
    monkeypatch, examples
):
    model = set_trainable(MODEL, ["dense1"], trainable=False)
    settings = replace(
        BASE_SETTINGS,
        epochs=1,
        batch_size=18,
        validation_split=0.0,
        reshuffle=True,
        data_parallel=True,
    )
    plans, original_cached = [], batches.cached
    monkeypatch.setattr(
        batches,
        "cached",
        lambda df: plans.append(physical_plan(df.select("*"))) or original_cached(df),
    )
    with Experiment(model, examples).place(
        settings
    ) as shard_placement, shard_placement.batches(epoch=1):
        assert "ArrowEvalPython" in plans[0].partition("Exchange")[0]


def test_comparing_layouts_cleans_up_staged_examples(monkeypatch, spark, examples):
    checkpoint_calls = record_calls(monkeypatch, type(examples), "checkpoint")
    write_calls = record_calls(monkeypatch, type(examples.write), "parquet")
    Experiment(MODEL, examples).compare(
        {
            n_shards: replace(BASE_SETTINGS, epochs=1, n_shards=n_shards)
            for n_shards in (1, 2)
        }
    )
    assert checkpoint_calls == []
    assert [files.exists(spark, folder) for _, folder in write_calls] == [False]


@pytest.mark.parametrize(
    ("layout", "shuffle", "n_sorts"),
    [("shuffled", True, 1), ("unequal", False, 1), ("contiguous", True, 2)],
)
def test_sorts_once_when_sharding_order_matches_training_order(
    monkeypatch, examples, layout, shuffle, n_sorts
):
    sharded_df = sharding.assign_shards(examples, layout, 3)
    expected_df = sharding.with_validation_flag(
        sharded_df, BASE_SETTINGS.validation_split, sharding.example_order(shuffle)
    )
    ranking_calls = record_calls(monkeypatch, sharding, "number_rows")
    settings = replace(BASE_SETTINGS, layout=layout, n_shards=3, shuffle=shuffle)
    ranked_df = placement.ShardedExamples(examples, settings, 3, lambda df: df).ranked()
    columns = ["row_id", "shard", "position", "held_out"]
    assert collect_sorted_rows(ranked_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
    assert len(ranking_calls) == n_sorts


def test_range_partition_id_searches_only_the_given_partitions(spark):
    lower_bounds = [5, 2**40, -3, 0, 1, 4, 9, 2]
    keys_df = spark.range(-3, 12)
    actual_df = keys_df.withColumn(
        "run", sharding.range_partition_id(keys_df.id, lower_bounds, 2, F.lit(7))
    )
    assert collect_sorted_rows(actual_df) == [
        (key, bisect_right(lower_bounds, key, 2, 7) - 1) for key in range(-3, 12)
    ]


def assert_chunked_training_avoids_join(monkeypatch, examples, **changes):
    expected = Experiment(MODEL, examples).fit(
        replace(BASE_SETTINGS, epochs=1, **changes)
    )
    staging_calls = record_calls(monkeypatch, legs, "staged_folder")
    run = Experiment(MODEL, examples).fit(
        replace(CHUNKED_SETTINGS, epochs=1, **changes)
    )
    assert "Join" not in physical_plan(staging_calls[0][0])
    np.testing.assert_allclose(run.model.weights, expected.model.weights, atol=1e-12)
    assert run.shard_rounds == [
        pytest.approx(report) for report in expected.shard_rounds
    ]


@pytest.mark.parametrize(
    "changes", [{"validation_split": 0.0}, {"validation_split": 0.5, "shuffle": True}]
)
def test_segment_assignment_avoids_join(monkeypatch, examples, changes):
    assert_chunked_training_avoids_join(monkeypatch, examples, **changes)


def test_presorted_segment_is_trained_without_a_full_copy():
    features = np.random.default_rng(0).random((40_000, 50))
    n = 40_000
    model = build_dense_head(50, [], 2, seed=0)
    columns = {
        "slot": np.zeros(n, int),
        "held_out": np.arange(n) >= 36_050,
        "position": np.arange(n) % 36_050,
    }
    segment = pa.table(
        columns | {"label": np.arange(n) % 2, "features": pack_rows(features)}
    )
    settings = replace(BASE_SETTINGS, batch_size=100)
    task = small_batches._SegmentTask(
        MetricAggregator(model.learner),
        settings,
        np.array([36_050]),
        1,
        True,
        True,
        False,
    )
    (expected,) = task.run(model.weights, segment.sort_by("position"), None).to_pylist()
    (actual,), peak_bytes = measure_peak_memory(
        lambda: task.run(model.weights, segment, None).to_pylist()
    )
    assert actual == {
        name: pytest.approx(value, abs=1e-9) for name, value in expected.items()
    }
    assert peak_bytes < features.nbytes / 2


@pytest.mark.parametrize(("legs_per_stint", "n_jobs"), [(3, 1), (2, 4)])
def test_multi_epoch_round_runs_as_one_job_when_segments_fit_in_one_group(
    monkeypatch, examples, legs_per_stint, n_jobs
):
    expected = Experiment(MODEL, examples).fit(
        replace(BASE_SETTINGS, epochs_per_round=2)
    )
    monkeypatch.setattr(legs, "LEGS_PER_STINT", legs_per_stint)
    jobs = record_calls(monkeypatch, small_batches.SmallBatchTrainer, "_run")
    run = Experiment(MODEL, examples).fit(replace(CHUNKED_SETTINGS, epochs_per_round=2))
    assert len(jobs) == n_jobs
    np.testing.assert_allclose(run.model.weights, expected.model.weights, atol=1e-12)
    assert run.shard_rounds == [
        pytest.approx(report) for report in expected.shard_rounds
    ]


@pytest.mark.parametrize("layout", ["unequal", "shuffled"])
def test_range_sharding_avoids_join(monkeypatch, examples, layout):
    assert_chunked_training_avoids_join(
        monkeypatch, examples, layout=layout, n_shards=8 if layout == "unequal" else 3
    )


def test_segments_use_lz4_compression_for_fast_reads(examples):
    with Experiment(MODEL, examples).place(
        CHUNKED_SETTINGS
    ) as shard_placement, shard_placement.stints(epoch=1) as (group_df,):
        parquet_files = Path(
            files.resolve_arrow_path(group_df.first().folders[0])[1]
        ).glob("*/*.parquet")
        assert {
            pq.read_metadata(file).row_group(0).column(0).compression
            for file in parquet_files
        } == {"LZ4"}


def run_descent(descent_factory, model):
    weights = model.weights.copy()
    descent_fn = descent_factory(
        model.learner,
        weights,
        8,
        lambda gradient: np.subtract(weights, 0.1 * gradient, weights),
    )
    scores = [
        descent_fn(FEATURES[rows], LABELS[rows]).copy()
        for rows in (slice(5), slice(5, 69), slice(69, None))
    ]
    return descent_fn, np.concatenate([weights, *scores], axis=None)


@pytest.mark.parametrize("hidden", [[], [5], [5, 4]])
@pytest.mark.parametrize("shift", [0, -1000, -730, 250, 1000])
def test_in_place_dense_descent_matches_generic_descent(hidden, shift):
    model = build_dense_head(3, hidden, 2, seed=0)
    model.learner.tensors(model.weights)["out/bias"] += shift
    descent_fn, actual = run_descent(Network.descent, model)
    assert isinstance(descent_fn, DenseDescent)
    np.testing.assert_allclose(
        actual, run_descent(Learner.descent, model)[1], rtol=0, atol=1e-11
    )


def test_descent_does_not_update_frozen_dense_layer():
    model = set_trainable(
        build_dense_head(3, [5, 4], 2, seed=0), ["dense2"], trainable=False
    )
    np.testing.assert_array_equal(
        run_descent(Network.descent, model)[1], run_descent(Learner.descent, model)[1]
    )


@pytest.mark.parametrize(("cores", "n_ahead"), [(4, 1), (3, 0)])
def test_idle_cores_presort_next_epoch_and_staging_is_cleaned_up(
    monkeypatch, tmp_path, spark, examples, cores, n_ahead
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    monkeypatch.setattr("shardlearn.runtime.shared_folder", lambda _: str(tmp_path))
    sort_calls = record_calls(monkeypatch, legs.SegmentPlacement, "_in_digest_ranges")
    with Experiment(MODEL, examples).place(
        replace(CHUNKED_SETTINGS, epochs=3, reshuffle=True)
    ) as shard_placement:
        for epoch in (1, 2):
            with shard_placement.stints(epoch):
                assert [call[-1] for call in sort_calls] == list(
                    range(1, epoch + n_ahead + 1)
                )
                assert list(tmp_path.glob("staged*"))
    assert list(tmp_path.glob("staged*")) == []


@pytest.mark.parametrize(("few_epochs", "row_bytes"), [(2, 3 * 4), (1, 5 * 8)])
def test_short_run_stores_raw_features_when_frozen_layers_expand_them(
    monkeypatch, examples, few_epochs, row_bytes
):
    monkeypatch.setattr(legs, "FEW_EPOCHS", few_epochs)
    experiment = Experiment(set_trainable(MODEL, ["dense1"], trainable=False), examples)
    with experiment.place(CHUNKED_SETTINGS) as shard_placement, shard_placement.legs(
        epoch=1
    ) as segments:
        assert {len(row.features) for row in segments[0].collect()} == {row_bytes}
        *_, last_round = experiment.rounds(shard_placement, CHUNKED_SETTINGS)
    np.testing.assert_allclose(
        experiment.model_after(last_round).weights,
        experiment.fit(BASE_SETTINGS).model.weights,
        atol=1e-12,
    )


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_adam_stepper_matches_direct_step_calls(precision):
    adam, actual, expected = Adam(0.1), *np.zeros((2, 3 * 40_000), precision)
    step = adam.stepper(*np.split(actual, [40_000]))
    for step_no, gradient in enumerate(
        np.random.default_rng(0).normal(size=(3, 40_000)).astype(precision), start=99
    ):
        step(gradient.copy(), step_no)
        adam.step(expected[:40_000], gradient, expected[40_000:], step_no)
    np.testing.assert_array_equal(actual, expected)


def test_adam_stepper_uses_subclass_step_override():
    class WeightClippingAdam(Adam):
        def step(self, weights, gradient, state, step_no):
            super().step(weights, gradient, state, step_no)
            weights.clip(-0.01, 0.01, weights)

    weights = np.zeros(2)
    WeightClippingAdam(0.1).stepper(weights, np.zeros(4))(np.array([1.0, -1.0]), 1)
    assert weights.tolist() == [-0.01, 0.01]


@pytest.mark.parametrize(
    ("in_order", "n_files", "streams"),
    [(True, 1, True), (False, 1, False), (True, 2, False)],
)
def test_segment_is_streamed_only_from_a_single_sorted_file(
    tmp_path, in_order, n_files, streams
):
    folder, n = tmp_path / "leg=0" / "slot=0", 20_000
    folder.mkdir(parents=True)
    for index in range(n_files):
        pq.write_table(
            pa.table({"position": np.arange(n)}), folder / f"{index}.parquet"
        )
    segment_group = pa.table(
        {"slot": [0], "in_order": [in_order], "folders": [[f"file:{folder.parent}"]]}
    )
    tables = list(legs.read_segments(segment_group))
    assert pa.concat_tables(tables)["position"].to_pylist() == n_files * list(range(n))
    assert max(map(len, tables)) == (4096 if streams else n_files * n)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_unpack_rows_is_zero_copy(kind):
    packed = pack_rows(FEATURES).cast(kind)
    unpacked = unpack_rows(packed[5:20], 3)
    np.testing.assert_array_equal(unpacked, FEATURES[5:20])
    assert np.shares_memory(unpacked, np.frombuffer(packed.buffers()[2], np.uint8))
    with pytest.raises(ValueError, match="one length"):
        unpack_rows(pa.array([bytes(12), bytes(24)], kind), 3)


def test_metric_aggregator_computes_predictions_once(monkeypatch):
    scores = MODEL.learner.scores(MODEL.weights, FEATURES)
    metric_calls = record_calls(monkeypatch, Learner, "metric")
    _, n_correct, _, metric_sum = MetricAggregator(
        MODEL.learner, BASE_SETTINGS.metrics
    ).sums(scores, LABELS)
    assert n_correct == metric_sum == np.sum(scores.argmax(axis=1) == LABELS)
    assert len(metric_calls) == 1
