"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shardlearn.llm.components import connected_components
from shardlearn.llm.texts import (
    ASCII_WHITESPACE,
    Columns,
    select_id_and_bytes,
    map_batches,
)
from shardlearn.operators.skew import skew_aware_join, broadcast_if_small
from shardlearn.runtime import materialize

BITS = 64
HASH_SEED = 42

# Matches about 64 KB of text, extended to the next word boundary.
_CHUNK_PATTERN = re.compile(f"(?s).{{1,65536}}[^{ASCII_WHITESPACE}]*".encode())


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    n_segments: int = 2,
    bucket_limit: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` per input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. Exact duplicates share a fingerprint and are never compared pairwise. ``n_segments``
    and ``bucket_limit`` only affect performance; see ``find_hamming_edges``.

    Null or blank texts get fingerprint zero and are clustered like any other. Long texts are never truncated.
    Duplicate rows get the same result. Rows with a null id are not clustered and get a null ``component_id``.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words, id_col, text_col)
    )
    with_ids = fingerprints.filter(F.col("doc_id").isNotNull())
    nodes = materialize(
        with_ids.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
    )
    edges = find_hamming_edges(nodes.drop("n"), max_distance, n_segments, bucket_limit)
    groups = (
        nodes.join(broadcast_if_small(connected_components(edges)), "node", "left")
        .filter((F.col("n") > 1) | F.col("component").isNotNull())
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    grouped = skew_aware_join(
        fingerprints, groups, ["fingerprint"], salt_by="doc_id", how="left"
    )
    return grouped.select("doc_id", "fingerprint", component.alias("component_id"))


def deduplicate_by_group(
    documents: DataFrame, groups: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Keep one row for the smallest id in each component, plus all rows with a null id."""
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias(id_col)
    )
    deduplicated = documents.join(
        canonical_ids.hint("merge"), id_col, "left_semi"
    ).dropDuplicates([id_col])
    return documents.filter(F.col(id_col).isNull()).unionByName(deduplicated)


def compute_fingerprints(
    documents: DataFrame,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and a SimHash ``fingerprint``: the bits set in more than half of the XXH64 shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by single spaces. Repeated shingles count each time. A
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    return map_batches(
        select_id_and_bytes(documents, id_col, text_col),
        hash_batch,
        "doc_id bigint, fingerprint bigint",
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, n_segments: int = 2, bucket_limit: int = 32
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``nodes`` has one ``node`` per distinct ``fingerprint``. Two fingerprints within ``max_distance`` must be within
    a smaller radius in at least one segment. Each segment is therefore indexed as a hash table, every fingerprint
    probes the small Hamming ball around its segment value, and candidate pairs are verified on all bits.

    Buckets with more than ``bucket_limit`` entries would produce too many pairs and are excluded from the index.
    Their fingerprints still probe all other buckets, and ``_find_midpoint_edges`` connects them to each other
    without approximation.
    """
    segments = _plan_segment_probes(max_distance, n_segments)
    masks = F.array(*[_to_bigint_literal(mask) for mask, _ in segments])
    entries = nodes.select("*", F.posexplode(masks).alias("segment", "mask")).select(
        "node",
        "fingerprint",
        "segment",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
    )
    hot_buckets = (
        entries.groupBy("segment", "value")
        .count()
        .filter(F.col("count") > bucket_limit)
    )
    entries = skew_aware_join(
        entries, hot_buckets, ["segment", "value"], salt_by="node", how="left"
    )
    in_hot_bucket = F.col("count").isNotNull()

    flip_masks = F.array(
        *[F.array(*map(_to_bigint_literal, flips)) for _, flips in segments]
    )
    probe_key = F.col("value").bitwiseXOR(F.col("flip"))
    # When both buckets are indexed, probing in one direction is enough.
    probes = (
        entries.withColumn("flip", F.explode(flip_masks[F.col("segment")]))
        .filter(in_hot_bucket | (probe_key <= F.col("value")))
        .select(
            F.col("node").alias("a"),
            F.col("fingerprint").alias("probing"),
            "segment",
            probe_key.alias("value"),
        )
    )
    index = entries.filter(~in_hot_bucket).select(
        F.col("node").alias("b"), "fingerprint", "segment", "value"
    )
    distance = F.bit_count(F.col("probing").bitwiseXOR(F.col("fingerprint")))
    verified = probes.join(index.hint("merge"), ["segment", "value"]).filter(
        distance.between(1, max_distance)
    )
    hot_bucket_nodes = (
        entries.filter(in_hot_bucket).select("node", "fingerprint").distinct()
    )
    return verified.select("a", "b").union(
        _find_midpoint_edges(materialize(hot_bucket_nodes), max_distance)
    )


def _find_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints through shared Hamming midpoints, keeping the row count linear in the input size.

    Two fingerprints are within ``max_distance`` if some midpoint is within ``max_distance // 2`` of one and within
    the remaining distance of the other. All fingerprints that generate a midpoint can therefore be connected to a
    single hub within ``max_distance // 2`` of it.
    """
    hub_radius = max_distance // 2
    flip_masks = F.lit(
        np.array(
            _hamming_ball_masks(range(BITS), max_distance - hub_radius), np.uint64
        ).view(np.int64)
    )
    midpoints = nodes.withColumn("flip", F.explode(flip_masks)).select(
        F.col("node").alias("a"),
        "flip",
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"),
    )
    hub = F.min(F.when(F.bit_count("flip") <= hub_radius, F.col("a")))
    hubs = (
        midpoints.groupBy("midpoint")
        .agg(hub.alias("b"), F.count("*").alias("n"))
        .filter("n > 1 AND b IS NOT NULL")
    )
    return midpoints.join(hubs.hint("merge"), "midpoint").select("a", "b")


def _plan_segment_probes(
    max_distance: int, n_segments: int
) -> list[tuple[int, list[int]]]:
    """Return the bit mask of each segment to search, along with the XOR masks within its search radius."""
    radius, last_at_radius = divmod(max_distance, n_segments)
    segments = []
    for i in range(min(n_segments, max_distance + 1)):
        positions = range(i * BITS // n_segments, (i + 1) * BITS // n_segments)
        segments.append(
            (
                sum(1 << bit for bit in positions),
                _hamming_ball_masks(positions, radius - (i > last_at_radius)),
            )
        )
    return segments


def _hamming_ball_masks(positions: range, radius: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(positions, n)
    ]


def _to_bigint_literal(unsigned: int) -> Column:
    return F.lit(int.from_bytes(unsigned.to_bytes(8), signed=True)).cast("bigint")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text.lower(), shingle_words):
        hashes = np.array(
            [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _iter_shingle_chunks(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk at a time to avoid holding every word of a long text in memory."""
    words: list[bytes] = []
    n_words = 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].split()
        words = words[max(0, len(words) - size + 1) :] + chunk_words
        n_words += len(chunk_words)
        yield map(b" ".join, zip(*[words[i:] for i in range(size)]))
    if 0 < n_words < size:
        yield iter([b" ".join(words)])
