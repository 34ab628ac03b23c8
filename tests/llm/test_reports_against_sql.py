"""Tests that corpus reports match their reference SQL queries in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from shardlearn.llm import queries, queries_sql
from shardlearn.llm.tables import SCHEMAS
from shardlearn.sources.tables import table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["warc_round_trip", "line_dedup"])
def test_report_matches_reference_sql(spark, medium_tables, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(medium_tables, table)}'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, medium_tables), expected)
