"""Tests that ranking and joins return complete, exact results and keep partitions balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shardlearn.operators import skew
from tests.support import create_df, physical_plan, collect_sorted_rows


@pytest.fixture
def lopsided(spark):
    """Return 6,000 skewed rows with hashed 64-bit IDs: half share one hot key and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 10 != 1, F.col("id") % 97)
    return spark.range(6000, numPartitions=5).select(
        F.xxhash64("id").alias("id"), key.alias("key")
    )


@pytest.fixture
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_number_rows_matches_row_number_window(lopsided):
    window = Window.partitionBy("key")
    expected_df = lopsided.select(
        "*", F.row_number().over(window.orderBy("id")) - 1, F.count("*").over(window)
    )
    numbered_df = skew.number_rows(lopsided, ["id"], within=["key"])
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)
    assert max_partition_fraction(numbered_df) < 0.25


def test_number_rows_orders_globally_by_composite_key(spark):
    df = create_df(
        spark,
        [(2, "a"), (1, "é"), (1, "z"), (1, "Z"), (-5, "")],
        "number int, text string",
    )
    numbered_rows = collect_sorted_rows(
        skew.number_rows(df, ["number", "text"]), "position", "text", "group_size"
    )
    assert numbered_rows == [
        (0, "", 5),
        (1, "Z", 5),
        (2, "z", 5),
        (3, "é", 5),
        (4, "a", 5),
    ]


def test_number_rows_handles_empty_input(lopsided):
    assert skew.number_rows(lopsided.filter("key < 0"), ["id"]).collect() == []


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_matches_row_number_window(lopsided, k):
    ranked_df = lopsided.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        skew.top_k_per_group(lopsided, ["key"], ["id"], k)
    ) == collect_sorted_rows(ranked_df.filter(f"rank <= {k}"))


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    plan = physical_plan(skew.top_k_per_group(lopsided, ["key"], ["id"], 50))
    assert plan.index("Exchange") < plan.index("50, Partial")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_skew_aware_join_matches_plain_join(
    spark, monkeypatch, lopsided, how, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "SALTED_KEYS", 3)
    lookup_df = create_df(
        spark,
        [(None, "nobody"), *((key, f"name {key}") for key in range(60))],
        "key bigint, name string",
    )
    assert collect_sorted_rows(
        skew.skew_aware_join(lopsided, lookup_df, ["key"], "id", how)
    ) == collect_sorted_rows(lopsided.join(lookup_df, "key", how))


@pytest.mark.usefixtures("no_coalescing")
def test_broadcasts_lookup_table_only_within_size_threshold(
    spark, monkeypatch, lopsided
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    small_df, large_df = (
        create_df(spark, [(7, [text])], "key bigint, names array<string>")
        for text in ("x", "x" * 2000)
    )
    assert "SortMergeJoin" not in physical_plan(
        skew.skew_aware_join(lopsided, small_df, ["key"], "id", "left")
    )
    salted_df = skew.skew_aware_join(lopsided, large_df, ["key"], "id", "left")
    assert "SortMergeJoin" in physical_plan(salted_df)
    assert max_partition_fraction(salted_df) < 0.35


def test_prefilter_keeps_all_matching_rows(spark, monkeypatch, lopsided):
    keys_df = create_df(spark, [(3,), (3,), (5,)], "key bigint")
    assert collect_sorted_rows(
        skew.prefilter_by_keys(lopsided, keys_df, ["key"])
    ) == collect_sorted_rows(lopsided.filter("key IN (3, 5)"))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert skew.prefilter_by_keys(lopsided, keys_df, ["key"]) is lopsided


def test_prefilter_falls_back_to_bloom_filter_above_broadcast_threshold(
    monkeypatch, lopsided
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "FILTER_WORDS", 128)
    keys_df = lopsided.filter("key IS NULL")
    filtered_rows = set(
        collect_sorted_rows(
            skew.prefilter_by_keys(lopsided, keys_df, ["id", "key"], or_bloom=True)
        )
    )
    assert (
        filtered_rows >= set(collect_sorted_rows(keys_df)) and len(filtered_rows) < 1000
    )
