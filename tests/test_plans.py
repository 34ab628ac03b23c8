"""Tests that physical plans prune unused columns and avoid slow operators such as cross joins and single-partition shuffles."""

import pytest

from shardlearn.queries import builds, index, shards, stores, updates
from tests.support import physical_plan

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Exchange SinglePartition",
)


@pytest.mark.parametrize(
    "query",
    [
        *(
            index.class_counts,
            index.class_rows,
            index.sample_per_class,
            builds.fetch_failures_by_host,
        ),
        *(
            stores.audit_store,
            stores.pending_downloads,
            shards.shard_contiguous,
            shards.compare_shard_skew,
        ),
    ],
)
def test_plan_has_no_slow_operators(spark, small_tables, query):
    plan = physical_plan(query(spark, small_tables))
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.mark.parametrize(
    ("query", "wide_column"),
    [
        (index.class_counts, "url"),
        (stores.list_store_classes, "content"),
        (stores.audit_store, "content"),
        (stores.exclude_train, "content"),
        (shards.shard_profile, "pixels"),
        (updates.shard_weights, "deltas"),
    ],
)
def test_prunes_unused_wide_columns(spark, small_tables, query, wide_column):
    assert f"{wide_column}#" not in physical_plan(query(spark, small_tables))
