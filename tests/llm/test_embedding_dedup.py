"""Test duplicate groups and link counts against an all-pairs comparison, including groups far larger than a window."""

import numpy as np

from shardlearn.llm.embedding_dedup import ProjectionSearch, embedding_groups
from shardlearn.llm.queries import embedding_dedup
from tests.llm.support import (
    brute_force_components,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def make_embeddings_df(spark, rows, element_type="float"):
    return with_clashing_columns(
        create_df(
            spark, rows, f"vec_id bigint, embedding array<{element_type}>"
        ).coalesce(2)
    )


def brute_force_dedup(vectors):
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    groups = brute_force_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a][b]
    )
    return [
        (i, sum(adjacency[i]) - 1, groups[i], groups[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_exact_and_near_duplicate_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(3, 32))
    groups = [
        centroid + noise * rng.normal(size=(120, 32))
        for centroid, noise in zip(centroids, (0.0, 0.03, 0.19))
    ]
    vectors = rng.permutation(
        np.vstack([*groups, groups[2][:9], rng.normal(size=(300, 32))])
    ).astype(np.float32)
    expected = brute_force_dedup(vectors)
    assert len({n_links for _, n_links, _, _ in expected}) > 20
    result_df = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        ProjectionSearch(window=16, tile=40),
    )
    assert collect_sorted_rows(result_df) == expected


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(3000, 64, 2)))[0]
    cosines = np.where(np.arange(3000) < 2000, 0.9501, 0.9499)[:, np.newaxis]
    neighbors = cosines * planes[:, :, 0] + np.sqrt(1 - cosines**2) * planes[:, :, 1]
    result = collect_sorted_rows(
        embedding_groups(
            make_embeddings_df(
                spark, enumerate(np.vstack([planes[:, :, 0], neighbors]).tolist())
            )
        )
    )
    is_matched = [
        component == vec_id - 3000 for vec_id, _, component, _ in result[3000:]
    ]
    assert np.mean(is_matched[:2000]) >= 0.99 and not any(is_matched[2000:])


def test_finds_isolated_pairs_in_dense_cluster_larger_than_window(spark):
    rng = np.random.default_rng(3)
    planes = np.linalg.qr(rng.normal(size=(600, 63, 2)))[0]
    # The shared first axis gives a baseline cosine similarity of about 0.85; residuals raise each pair to 0.955.
    residuals = np.vstack(
        [planes[:, :, 0], 0.7 * planes[:, :, 0] + np.sqrt(1 - 0.7**2) * planes[:, :, 1]]
    )
    cluster = np.column_stack(
        [np.full(len(residuals), np.sqrt(0.85)), np.sqrt(0.15) * residuals]
    )
    near_duplicates = cluster[0] + 0.001 * rng.normal(size=(300, 64))
    vectors = rng.permutation(
        np.vstack([cluster, near_duplicates, rng.normal(size=(300, 64))])
    ).astype(np.float32)
    result_df = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        ProjectionSearch(window=4, tile=100),
    )
    actual, expected = (
        {row for row in rows if not row[3]}
        for rows in (collect_sorted_rows(result_df), brute_force_dedup(vectors))
    )
    assert actual <= expected
    assert len(expected - actual) <= 0.005 * len(planes)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    result_df = embedding_groups(
        make_embeddings_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
            "double",
        )
    )
    expected_invalid = [(i, 0, i, True) for i in [None, *range(12)]]
    expected_valid = [
        (20, 1, 20, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]
    assert collect_sorted_rows(result_df) == expected_invalid + expected_valid


def test_handles_empty_input(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_tables):
    ids, vectors = zip(
        *sorted(read_stored_rows(small_tables, "embeddings", "vec_id", "embedding"))
    )
    expected = [
        (ids[i], n_links, ids[group], is_canonical)
        for i, n_links, group, is_canonical in brute_force_dedup(np.array(vectors))
    ]
    assert collect_sorted_rows(embedding_dedup(spark, small_tables)) == expected
