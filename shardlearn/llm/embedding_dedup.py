"""Near-duplicate detection for embeddings using sorted random-projection LSH (based on Charikar, 2002).

Each pass sorts the distinct vectors by a key of concatenated random hyperplane hashes and compares them within a
bounded sliding window. Verified pairs from all passes are merged into connected components. Runs of vectors that
share a key prefix and exceed the window size are also compared exhaustively, so recall does not depend on the data
distribution. The edges within each component are then counted exactly, without materializing an edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shardlearn.functions.hashing import DEFAULT_SEED
from shardlearn.llm.arrays import sizes_to_bounds, segment_sums
from shardlearn.llm.components import connected_components
from shardlearn.llm.cosines import (
    KEY_BITS,
    projection_keys,
    union_pairs,
    unit_vectors,
    window_pairs,
)
from shardlearn.llm.texts import Columns, split_bytes, map_batches
from shardlearn.operators.skew import skew_aware_join, broadcast_if_small, number_rows
from shardlearn.runtime import materialize, materialize_and_release

_PASSES_PER_WAVE = 8
_WINDOWS_PER_BLOCK = 16
_MIN_ROWS_PER_WAVE = 1 << 18
_ROUNDING_MARGIN = 1e-9
_RUN_KEY = ["pass_no", "dims", "prefix"]


@dataclass(frozen=True)
class ProjectionSearch:
    """Parameters for the random-projection similarity search.

    ``threshold`` is the minimum cosine similarity for a match.
    ``window`` is the number of subsequent vectors that each vector is compared with in a pass.
    ``recall`` is the target probability of finding an isolated pair at the threshold; it is higher for closer pairs.
    ``tile`` is the approximate number of vectors on each side of an exhaustive comparison.
    """

    threshold: float = 0.95
    window: int = 128
    recall: float = 0.999
    tile: int = 1024
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold and the recall must lie strictly between 0 and 1"
            )

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the shared key prefix length that guarantees two vectors are compared.

        With uniformly distributed keys, each run fills at most half a window.
        """
        return 1 + math.ceil(math.log2(max(1, n_vectors / self.window)))

    def n_passes(self, n_vectors: int) -> int:
        """Return the number of passes needed for ``recall``, given the prefix collision rate at the threshold."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            n_vectors
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def embedding_groups(
    embeddings: DataFrame,
    search: ProjectionSearch = ProjectionSearch(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other vectors in the component whose similarity to this one meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that vector is marked as ``kept``.

    A vector has no matches if it is null, empty or zero, contains a null or non-finite value, or has a null id.
    Vectors of different dimensions never match. Duplicate rows count as one vector and get the same result; rows
    with the same id must have the same vector. No other column is read.
    """
    valid = materialize(_prepare_vectors(embeddings, id_col, vector_col))
    ids = materialize(valid.select("vec_id", "digest").distinct())
    copy_counts = materialize(
        ids.groupBy("digest").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    vectors = valid.select(F.col("vec_id").alias("node"), "dims", "vector")
    deduped = materialize(
        vectors.join(copy_counts.drop("digest").hint("merge"), "node").dropDuplicates(
            ["node"]
        )
    )

    n_vectors = deduped.count()
    passes = range(search.n_passes(n_vectors))
    waves = [
        passes[start : start + _PASSES_PER_WAVE] for start in passes[::_PASSES_PER_WAVE]
    ]
    edges = reduce(
        DataFrame.union,
        [
            materialize_and_release(_find_window_edges(deduped, wave, search))
            for wave in waves
        ],
    )
    components = broadcast_if_small(connected_components(edges))
    if cross_edges := _find_oversized_run_edges(deduped, n_vectors, components, search):
        components = broadcast_if_small(
            connected_components(
                reduce(DataFrame.union, cross_edges, components.toDF("a", "b"))
            )
        )
    members = materialize(deduped.join(components, "node"))
    groups = (
        copy_counts.join(
            broadcast_if_small(_count_neighbours(members, search)), "node", "left"
        )
        .select(
            "digest",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("n_close", "copies") - 1,
        )
        .toDF("digest", "component", "n_links")
        .filter("n_links > 0")
    )
    matched = skew_aware_join(ids, groups, ["digest"], salt_by="vec_id").drop("digest")
    joined = embeddings.select(F.col(id_col).cast("bigint").alias("vec_id")).join(
        broadcast_if_small(matched), "vec_id", "left"
    )
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def pack_valid_vectors(batch: pa.RecordBatch) -> Iterator[Columns]:
        dims = batch["values"].value_lengths().fill_null(0).to_numpy()
        values = batch["values"].flatten().to_numpy(zero_copy_only=False)
        bounds = sizes_to_bounds(dims)
        is_valid = (segment_sums(~np.isfinite(values), bounds) == 0) & (
            segment_sums(values != 0, bounds) > 0
        )
        packed = split_bytes(values.view(np.uint8), bounds * values.itemsize)
        yield {
            "vec_id": batch["vec_id"].filter(is_valid),
            "dims": dims[is_valid],
            "vector": packed.filter(is_valid),
        }

    precision = (
        "float"
        if embeddings.schema[vector_col].dataType.elementType == FloatType()
        else "double"
    )
    typed = embeddings.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast(f"array<{precision}>")
    )
    with_ids = typed.toDF("vec_id", "values").filter(F.col("vec_id").isNotNull())
    packed = map_batches(
        with_ids, pack_valid_vectors, "vec_id bigint, dims int, vector binary"
    )
    return packed.withColumn("digest", F.unhex(F.sha2("vector", 256)))


def _keys(deduped: DataFrame, passes: range, search: ProjectionSearch) -> DataFrame:
    def hash_vectors(batch: pa.RecordBatch) -> Iterator[Columns]:
        for dims, rows in _split_by_dimension(batch):
            unit_vecs = unit_vectors(rows["vector"], dims)
            for pass_no in passes:
                keys = projection_keys(unit_vecs, pass_no, search.seed)
                yield {
                    "pass_no": np.full(len(rows), pass_no),
                    "dims": rows["dims"],
                    "key": keys,
                    "node": rows["node"],
                }

    return map_batches(
        deduped, hash_vectors, "pass_no int, dims int, key bigint, node bigint"
    )


def _find_window_edges(
    deduped: DataFrame, passes: range, search: ProjectionSearch
) -> DataFrame:
    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        unit_vecs = unit_vectors(block["vector"], block["dims"][0].as_py())
        nodes = block["node"].to_numpy()
        roots = nodes[
            union_pairs(
                len(nodes), *window_pairs(unit_vecs, search.window, search.threshold)
            )
        ]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    keys = materialize(_keys(deduped, passes, search))
    ranked = number_rows(keys, ["key", "node"], within=["pass_no", "dims"])
    # Replicate each block's first window to the previous block so that pairs spanning a boundary are not missed.
    block_size = _WINDOWS_PER_BLOCK * search.window
    block_ids = F.sequence(
        *[
            ((F.col("position") - lag) / block_size).cast("bigint")
            for lag in (search.window, 0)
        ]
    )
    assignments = ranked.select(
        "node", "pass_no", "position", F.explode(block_ids).alias("block")
    )
    block_vectors = assignments.join(deduped.drop("copies").hint("merge"), "node")
    return block_vectors.groupBy("pass_no", "dims", "block").applyInArrow(
        find_block_edges, "a bigint, b bigint"
    )


def _find_oversized_run_edges(
    deduped: DataFrame, n_vectors: int, components: DataFrame, search: ProjectionSearch
) -> list[DataFrame]:
    """Return non-empty DataFrames of the cross-component edges found in runs that exceed the window size.

    All tiles in such a run are compared pairwise, except pairs entirely within one component. The cost is quadratic
    in the run length, so the work is split into waves that each shuffle about as many vectors as a wave of passes.
    """

    def find_tile_edges(tiles: pa.Table) -> pa.Table:
        lower_idx, upper_idx, is_match = _compare_tiles(tiles, search.threshold)
        component_ids, inverse = np.unique(
            tiles["component"].to_numpy(), return_inverse=True
        )
        left, right = np.nonzero(is_match)
        roots = component_ids[
            union_pairs(
                len(component_ids), inverse[lower_idx[left]], inverse[upper_idx[right]]
            )
        ]
        return pa.table(
            {
                "a": component_ids[component_ids != roots],
                "b": roots[component_ids != roots],
            }
        )

    prefix = F.shiftrightunsigned("key", KEY_BITS - search.prefix_bits(n_vectors))
    keys = (
        _keys(deduped, range(search.n_passes(n_vectors)), search)
        .withColumn("prefix", prefix)
        .drop("key")
    )
    long_runs = materialize(
        keys.groupBy(*_RUN_KEY)
        .count()
        .filter(F.col("count") > search.window)
        .select(*_RUN_KEY)
    )
    if long_runs.isEmpty():
        return []
    run_members = skew_aware_join(keys, long_runs, _RUN_KEY, salt_by="node").join(
        components, "node", "left"
    )
    run_members = materialize(
        run_members.withColumn("component", F.coalesce("component", "node"))
    )
    ranked = number_rows(run_members, ["component", "node"], within=_RUN_KEY)
    tiled = ranked.select(
        *_RUN_KEY,
        "node",
        "component",
        (F.col("position") / search.tile).cast("bigint").alias("tile"),
    )
    pairs = materialize(_tile_pairs(tiled))

    n_shuffle_rows = pairs.agg(F.sum("size")).first()[0] or 0
    n_waves = math.ceil(
        n_shuffle_rows / max(_PASSES_PER_WAVE * n_vectors, _MIN_ROWS_PER_WAVE)
    )
    pair_key = [*_RUN_KEY, "lower", "upper"]
    vectors = deduped.select("node", "vector").hint("merge")
    edge_dfs = []
    for wave in range(n_waves):
        wave_pairs = broadcast_if_small(
            pairs.filter(F.pmod(F.xxhash64(*pair_key), F.lit(n_waves)) == wave).drop(
                "size"
            )
        )
        joined = tiled.join(wave_pairs, [*_RUN_KEY, "tile"]).join(vectors, "node")
        edge_dfs.append(
            materialize_and_release(
                joined.groupBy(*pair_key).applyInArrow(
                    find_tile_edges, "a bigint, b bigint"
                )
            )
        )
    return [edges for edges in edge_dfs if not edges.isEmpty()]


def _tile_pairs(tiled: DataFrame) -> DataFrame:
    """Return the (``lower``, ``upper``) pairs to compare, with a row for each ``tile`` in a pair and its ``size``."""
    tiles = tiled.groupBy(*_RUN_KEY, "tile").agg(
        F.count("*").alias("size"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
    )
    tiles = materialize(tiles)
    tile_info = F.struct("tile", "size")
    pairs = tiles.select(*_RUN_KEY, tile_info.alias("a"), "first").join(
        tiles.select(*_RUN_KEY, tile_info.alias("b"), "last"), _RUN_KEY
    )
    # Runs are sorted by component, so first == last means both tiles are entirely within one component.
    return pairs.filter(
        (F.col("a.tile") <= F.col("b.tile")) & (F.col("first") != F.col("last"))
    ).select(
        *_RUN_KEY,
        F.col("a.tile").alias("lower"),
        F.col("b.tile").alias("upper"),
        F.inline(F.array_distinct(F.array("a", "b"))),
    )


def _compare_tiles(
    tiles: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the ``lower`` and ``upper`` tiles, and a mask of the pairs that meet the threshold."""
    unit_vecs = unit_vectors(tiles["vector"], tiles["dims"][0].as_py())
    tile_ids = tiles["tile"].to_numpy()
    lower_idx, upper_idx = (
        np.flatnonzero(tile_ids == tiles[side][0].as_py())
        for side in ("lower", "upper")
    )
    return (
        lower_idx,
        upper_idx,
        unit_vecs[lower_idx] @ unit_vecs[upper_idx].T >= threshold,
    )


def _count_neighbours(members: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return ``node``, ``component`` and ``n_close``, the node's match count within its component, including itself.

    Core vectors lie within half the threshold angle of the component's lowest-id vector. By the triangle inequality
    they all match each other, so those comparisons are skipped. Only non-core (rim) vectors are compared, with each
    other and with the core, one tile pair at a time.
    """

    def count_tile_matches(tiles: pa.Table) -> pa.Table:
        lower_idx, upper_idx, is_match = _compare_tiles(tiles, search.threshold)
        is_match |= lower_idx[:, np.newaxis] == upper_idx
        copy_counts = tiles["copies"].to_numpy()
        n_close = np.zeros(len(tiles), np.int64)
        n_close[lower_idx], n_close[upper_idx] = (
            is_match @ copy_counts[upper_idx],
            is_match.T @ copy_counts[lower_idx],
        )
        return pa.table(
            {"node": tiles["node"], "component": tiles["component"], "n_close": n_close}
        )

    members = materialize(_with_core_flag(members, search.threshold))
    in_core = F.col("in_core")
    component_sizes = members.groupBy("component").agg(
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(in_core) / search.tile).alias("core_tiles"),
        F.ceil(F.count_if(~in_core) / search.tile).alias("rim_tiles"),
    )
    members = skew_aware_join(members, component_sizes, ["component"], salt_by="node")
    core_tiles = F.col("core_tiles")
    rim_tiles = F.col("rim_tiles")
    node_hash = F.xxhash64("node")
    tiled = members.filter(rim_tiles > 0).withColumns(
        {
            "tile": F.when(
                in_core, rim_tiles + F.pmod(node_hash, core_tiles)
            ).otherwise(F.pmod(node_hash, rim_tiles)),
            "partners": F.sequence(
                F.lit(0),
                F.when(in_core, rim_tiles).otherwise(rim_tiles + core_tiles) - 1,
            ),
        }
    )
    paired = tiled.select(
        "component",
        "node",
        "copies",
        "dims",
        "vector",
        "tile",
        F.explode("partners").alias("other"),
    )
    tile_counts = (
        paired.withColumns(
            {"lower": F.least("tile", "other"), "upper": F.greatest("tile", "other")}
        )
        .groupBy("component", "lower", "upper")
        .applyInArrow(
            count_tile_matches, "node bigint, component bigint, n_close bigint"
        )
    )
    counts = tile_counts.union(
        members.filter(in_core).select("node", "component", "core_copies")
    )
    return counts.groupBy("node", "component").agg(F.sum("n_close").alias("n_close"))


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    core_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def flag_core_vectors(batch: pa.RecordBatch) -> Iterator[Columns]:
        for dims, rows in _split_by_dimension(batch):
            similarities = np.vecdot(
                unit_vectors(rows["vector"], dims), unit_vectors(rows["centre"], dims)
            )
            yield dict(
                zip(rows.column_names, rows.columns),
                in_core=similarities >= core_threshold,
            )

    centres = members.filter("node = component").select(
        "component", F.col("vector").alias("centre")
    )
    return map_batches(
        skew_aware_join(members, centres, ["component"], salt_by="node"),
        flag_core_vectors,
        "component bigint, node bigint, copies bigint, dims int, vector binary, in_core boolean",
    )


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch["dims"].to_numpy()
    for dims in np.unique(lengths).tolist():
        yield dims, batch.filter(lengths == dims)
