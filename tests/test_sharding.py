"""Edge case tests for shard layouts, validation splits and batching."""

import pytest
from pyspark.sql import functions as F

from shardlearn.operators import sharding
from shardlearn.operators.skew import number_rows
from tests.support import create_df, collect_sorted_rows


def examples(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id * 7 - 20 AS row_id", "CAST(id % 10 AS INT) AS label"
    )


def create_shards_df(spark, shard_sizes):
    rows = [
        (shard + 10 * i, shard)
        for shard, size in enumerate(shard_sizes)
        for i in range(size)
    ]
    return create_df(spark, rows, "row_id bigint, shard int")


def sizes(sharded_df):
    return [
        count for _, count in collect_sorted_rows(sharded_df.groupBy("shard").count())
    ]


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        ("label", [3, 3, 2, 2]),
        ("contiguous", [3, 2, 3, 2]),
        ("shuffled", [3, 2, 3, 2]),
        ("unequal", [5, 3, 1, 1]),
    ],
)
def test_assigns_shards_by_layout_regardless_of_partitioning(spark, layout, expected):
    sharded_df = sharding.assign_shards(examples(spark, 10), layout, 4)
    assert sizes(sharded_df) == expected
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        sharding.assign_shards(examples(spark, 10).repartition(3), layout, 4)
    )


def test_unequal_layout_does_not_overflow_at_one_trillion_examples(spark):
    positions_df = create_df(
        spark,
        [(10**12 // 2 - 1, 10**12), (10**12 // 2, 10**12)],
        "position bigint, group_size bigint",
    )
    assert collect_sorted_rows(positions_df, sharding._layout_key("unequal", 8)) == [
        (1,),
        (2,),
    ]


def test_shard_by_supports_udfs_and_negative_keys(spark):
    negate_udf = F.pandas_udf(lambda labels: -labels, "int")
    sharded_df = sharding.shard_by(examples(spark, 3), negate_udf("label"), 8)
    assert collect_sorted_rows(sharded_df, "label", "shard") == [(0, 0), (1, 7), (2, 6)]


def test_validation_split_has_no_rounding_errors(spark):
    flagged_df = sharding.with_validation_flag(
        create_shards_df(spark, [1, 10, 25, 129]), 0.1
    )
    assert collect_sorted_rows(
        flagged_df.groupBy("shard").agg(F.count_if(~F.col("held_out")))
    ) == [(0, 0), (1, 9), (2, 22), (3, 116)]
    assert [sharding.training_size(10, split) for split in (0, 0.1, 0.8, 0.9)] == [
        10,
        9,
        2,
        1,
    ]


def test_batches_only_shards_larger_than_batch_size(spark):
    batches_df = sharding.split_into_batches(create_shards_df(spark, [32, 33, 70]), 32)
    assert collect_sorted_rows(batches_df, "shard", "batch", "n") == [
        (1, 0, 32),
        (1, 1, 1),
        (2, 0, 32),
        (2, 1, 32),
        (2, 2, 6),
    ]


def test_shuffle_order_is_uncorrelated_with_data_and_depends_on_seed(spark):
    first_df, second_df = (
        number_rows(examples(spark, 2500), sharding.example_order(True, seed))
        for seed in (1, 2)
    )
    assert (
        abs(first_df.corr("position", "row_id")) < 0.1
        and abs(first_df.corr("position", "label")) < 0.1
    )
    assert collect_sorted_rows(first_df) != collect_sorted_rows(second_df)


def test_rebalance_distributes_rows_evenly(spark):
    assert sizes(sharding.rebalance(examples(spark, 10_000), 4)) == pytest.approx(
        [2500] * 4, abs=250
    )


def test_rejects_unknown_layout(spark):
    with pytest.raises(ValueError, match="layout"):
        sharding.assign_shards(examples(spark, 1), "Label", 8)
