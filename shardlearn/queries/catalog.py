"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shardlearn.queries import (
    builds,
    comparisons,
    index,
    scoring,
    shards,
    stores,
    streams,
    tensors,
    training,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and ordered by pipeline stage."""
    return {
        name: function
        for module in (
            index,
            builds,
            stores,
            tensors,
            shards,
            updates,
            training,
            comparisons,
            scoring,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
