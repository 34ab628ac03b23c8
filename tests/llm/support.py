"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shardlearn.llm.tables import SCHEMAS
from shardlearn.sources.tables import table_path
from tests.support import create_df

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "size",
    "node",
    "spans",
    "high",
    "fingerprint",
    "position",
    "ids",
    "lines",
    "digest",
    "_salt",
)


def random_text(seed, n_words, vocabulary=5000):
    """Generate random words, some with non-ASCII characters."""
    randrange = random.Random(seed).randrange
    return " ".join(
        f"{'wé語Ws'[word_id % 5]}{word_id}"
        for word_id in (randrange(vocabulary) for _ in range(n_words))
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``, plus clashing columns."""
    padded_rows = [
        (doc_id, text, None, source[0] if source else None, None)
        for doc_id, text, *source in rows
    ]
    return with_clashing_columns(
        create_df(spark, padded_rows, SCHEMAS["documents"]).coalesce(2)
    )


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def read_stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def in_order(rows):
    """Sort tuples with nulls first, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(nodes, has_edge):
    """Map each node to its connected component by checking all pairs."""
    components = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    other
                    for other in nodes
                    if other not in components and has_edge(node, other)
                ]
    return components
