"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from shardlearn.queries import (
    builds,
    builds_sql,
    index,
    index_sql,
    shards,
    shards_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
    tensors,
    tensors_sql,
    updates,
    updates_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_MODULES = {
    builds: builds_sql,
    index: index_sql,
    shards: shards_sql,
    stores: stores_sql,
    streams: streams_sql,
    tensors: tensors_sql,
    updates: updates_sql,
}
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, medium_tables, query, sql):
    expected = run_sql(medium_tables, sql)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, medium_tables), expected)
