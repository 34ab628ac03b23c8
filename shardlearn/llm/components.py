"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.operators.skew import skew_aware_join
from shardlearn.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges`` is an undirected edge list with integer columns ``a`` and ``b``; duplicates are allowed. Each pass
    contracts every node into its lowest-hash neighbour, which shrinks any graph by a constant factor, including
    long chains. To limit skew, high-degree nodes are pre-aggregated before each shuffle and salted in each join.
    """
    edges = _normalize_edges(edges)
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(leaders_by_pass))
        leaders_by_pass.append(leaders)
        for node_col, other_col in (("a", "b"), ("b", "a")):
            joined = skew_aware_join(
                edges.withColumnRenamed(node_col, "node"),
                leaders,
                ["node"],
                salt_by=other_col,
            )
            edges = joined.select(F.col("leader").alias(node_col), other_col)
        edges = _normalize_edges(edges)
    if not leaders_by_pass:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    roots = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        resolved = skew_aware_join(
            leaders.toDF("member", "node"),
            roots,
            ["node"],
            salt_by="member",
            how="left",
        )
        roots = materialize(
            resolved.select("member", F.coalesce("leader", "node")).toDF(
                "node", "leader"
            )
        )
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_aware_join(roots, component_ids, ["leader"], salt_by="node").select(
        "node", "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a_is_min = F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_is_min, F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.min_by("offer", F.xxhash64("offer", F.lit(seed))).alias("leader")
        )
    )
