"""Tests that SimHash fingerprints and clusters match a brute-force pairwise reference implementation."""

import random
import re
import string

import pytest
from xxhash import xxh64_intdigest

from shardlearn.llm.components import connected_components
from shardlearn.llm.queries import simhash_dedup
from shardlearn.llm.simhash import find_hamming_edges, simhash_groups
from shardlearn.operators import skew
from tests.llm.support import (
    make_documents_df,
    in_order,
    random_text,
    brute_force_components,
    read_stored_rows,
)
from tests.support import create_df, collect_sorted_rows


def reference_simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def cluster_fingerprints(fingerprints, max_distance=2):
    return brute_force_components(
        set(fingerprints) - {None},
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_groups_match_reference_on_edge_case_rows(spark):
    long_text = random_text(1, 25_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É two",
        "é two",
        "a b c d",
        long_text,
        long_text + " more",
        " " * 70_000 + "one",
    ]
    rows = [*enumerate(texts), (None, "one"), (30, "a b\tc D"), (30, "a b\tc D")]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = cluster_fingerprints(fingerprints)
    assert (groups[2], groups[6], groups[9], groups[10]) == (0, 6, 8, 3)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), groups.get(doc_id))
        for doc_id, _ in rows
    ]
    assert collect_sorted_rows(
        simhash_groups(make_documents_df(spark, rows))
    ) == in_order(expected)


@pytest.mark.parametrize(
    ("distance", "n_segments", "bucket_limit"),
    [(2, 2, 1000), (2, 2, 2), (3, 3, 4), (1, 4, 0)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, n_segments, bucket_limit
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(8)]
    while len(values) < 200:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = dict(enumerate(set(values)))
    fingerprints_df = create_df(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node bigint, fingerprint bigint",
    )
    edges = set(
        collect_sorted_rows(
            find_hamming_edges(fingerprints_df, distance, n_segments, bucket_limit)
        )
    )
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance for a, b in edges
    )
    assert brute_force_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    ) == cluster_fingerprints(fingerprints, distance)


def test_connected_components_on_chain_and_star_graphs_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    edges = (
        [(i + 1, i) for i in range(12)]
        + [(500, i) for i in range(100, 400)]
        + [(7, 8), (900, 900)]
    )
    expected = [(i, 0) for i in range(13)] + [(i, 100) for i in [*range(100, 400), 500]]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(make_documents_df(spark, [])).collect() == []


def test_simhash_dedup_report_matches_reference(spark, small_tables):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_stored_rows(
            small_tables, "documents", "doc_id", "text"
        )
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in cluster_fingerprints(fingerprints).items()
    ]
    assert collect_sorted_rows(simhash_dedup(spark, small_tables)) == in_order(expected)
