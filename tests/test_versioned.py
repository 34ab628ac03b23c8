"""Tests for versioned output folders: overwrites, upserts and interrupted writes."""

from pathlib import Path

import pytest

from shardlearn.sources.versioned import (
    VersionedTable,
    latest_commit,
    new_commit,
    publish,
    read_published,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, output):
    return VersionedTable(spark, output, SCHEMA, keys=["key"])


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    assert table.read().collect() == []


def test_upsert_keeps_latest_row_per_key_even_if_value_is_null(spark, table):
    table.append(create_df(spark, [(1, "first"), (2, "first"), (3, "first")], SCHEMA))
    table.append(create_df(spark, [(2, "second"), (3, "second")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (1, "first"),
        (2, "second"),
        (3, "second"),
    ]
    table.append(create_df(spark, [(3, None), (4, "third")], SCHEMA))
    expected = [(1, "first"), (2, "second"), (3, None), (4, "third")]
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert (
        collect_sorted_rows(spark.read.parquet(latest_commit(spark, table.folder)))
        == expected
    )


def test_republish_replaces_rows_without_deleting_files(spark, output):
    publish(create_df(spark, [(1, "old")], SCHEMA), output)
    paths_before = set(Path(output).rglob("*"))
    assert collect_sorted_rows(
        publish(create_df(spark, [(2, "new")], SCHEMA), output)
    ) == [(2, "new")]
    assert collect_sorted_rows(read_published(spark, output)) == [(2, "new")]
    assert paths_before < set(Path(output).rglob("*"))


def test_read_ignores_uncommitted_write(spark, table):
    table.append(create_df(spark, [(1, "kept")], SCHEMA))
    with pytest.raises(InterruptedError), new_commit(spark, table.folder) as path:
        create_df(spark, [(1, "half written")], SCHEMA).write.parquet(path)
        raise InterruptedError
    assert collect_sorted_rows(table.read()) == [(1, "kept")]
    table.append(create_df(spark, [(2, "later")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "later")]


def test_append_is_idempotent_per_batch_id(spark, output):
    log = VersionedTable(spark, output, SCHEMA)
    for batch_id in (1, 1, 11):
        log.append(create_df(spark, [(batch_id, "row")], SCHEMA), batch_id)
    assert collect_sorted_rows(log.read()) == [(1, "row"), (11, "row")]
    assert collect_sorted_rows(log.read_batch(1)) == [(1, "row")]


def test_read_published_raises_without_commits(spark, output):
    with pytest.raises(FileNotFoundError):
        read_published(spark, output)
