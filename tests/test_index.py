"""Tests for CSV index parsing, class size estimation and sampling. The malformed lines are synthetic."""

import csv
import io
import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardlearn.functions.hashing import seeded_hash
from shardlearn.operators import sampling
from shardlearn.operators.sampling import Quotas
from shardlearn.plans.ingest import load_index
from shardlearn.queries import index, index_sql
from shardlearn.sources.index_csv import parse_lines
from shardlearn.sources.versioned import read_published
from tests.support import create_df, collect_sorted_rows, run_sql

REJECTED_FIELDS = (None, None, None)
EXPECTED_ROWS_BY_LINE = {
    "00e1,http://a.example/x,7": ("00e1", "http://a.example/x", 7, "ok"),
    '"1e5","u,""v""","-3"\r': ("1e5", 'u,"v"', -3, "ok"),
    ',"",': (None, None, None, "ok"),
    "None, padded ,9223372036854775807": ("None", " padded ", 2**63 - 1, "ok"),
    'a,"' + '""' * 30_000 + '",1': ("a", '"' * 30_000, 1, "ok"),
    'a,http://a.example/"b".jpg,3': ("a", 'http://a.example/"b".jpg', 3, "ok"),
    "a,u,9223372036854775808": (*REJECTED_FIELDS, "bad_class"),
    "a,u, 7": (*REJECTED_FIELDS, "bad_class"),
    "a,u,7.0": (*REJECTED_FIELDS, "bad_class"),
    "a,u,7\r\r": (*REJECTED_FIELDS, "bad_class"),
    'a,"u,7': (*REJECTED_FIELDS, "malformed"),
    "a,u": (*REJECTED_FIELDS, "malformed"),
    "a,u,7,": (*REJECTED_FIELDS, "malformed"),
}


def test_parses_lines_strictly(spark):
    parsed_df = parse_lines(
        create_df(
            spark,
            enumerate([*EXPECTED_ROWS_BY_LINE, "", "\r", "id,url,landmark_id\r"]),
            "index_lines",
        )
    )
    assert [row[1:] for row in collect_sorted_rows(parsed_df.drop("line"))] == list(
        EXPECTED_ROWS_BY_LINE.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            *[st.text('ab,"\\ é', min_size=1)] * 2, st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=30,
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed_df = parse_lines(
        create_df(spark, enumerate(buffer.getvalue().split("\n")), "index_lines")
    )
    assert [row[1:4] for row in collect_sorted_rows(parsed_df)] == records


def test_load_index_preserves_line_order_across_files_and_splits(
    spark, tmp_path, output
):
    (tmp_path / "csv").mkdir()
    for filename, numbers in (("a.csv", range(50)), ("b.csv", range(50, 400))):
        lines = [
            "id,url,landmark_id",
            *(f"{number:04},u,1" for number in numbers),
            f"broken {filename}",
        ]
        (tmp_path / "csv" / filename).write_text("\r\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        index_df = load_index(spark, str(tmp_path / "csv"), output)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [
        photo_id for _, photo_id in collect_sorted_rows(index_df, "line_no", "id")
    ] == [f"{number:04}" for number in range(400)]
    rejected_rows = collect_sorted_rows(
        read_published(spark, f"{output}/rejected_lines")
    )
    assert rejected_rows == [
        (52, "broken a.csv", "malformed"),
        (404, "broken b.csv", "malformed"),
    ]


def test_seeded_hash_matches_known_value(spark):
    assert (
        spark.range(7, 8).select(seeded_hash("quota", "id")).first()[0]
        == 1004133397802660241
    )


def test_deduplication_keeps_first_line_even_with_null_url(spark):
    rows = [
        (9, "a", "late", 1),
        (2, "a", None, 1),
        (5, "a", "other", 2),
        (1, None, "u", 1),
        (3, "b", "u", None),
    ]
    assert collect_sorted_rows(
        sampling.deduplicate_photos(create_df(spark, rows, "image_index"))
    ) == [(1, "a", 2, None), (2, "a", 5, "other")]


def test_class_sampling_ignores_duplicates_and_warns_on_too_few_classes(spark, caplog):
    rows = [
        (n, "aabc"[n % 4] if n < 4 else "aab"[n % 3], "u", n // 4) for n in range(8)
    ]
    with caplog.at_level(logging.WARNING):
        sampled_df = sampling.sample_eligible_classes(
            create_df(spark, rows, "image_index"), Quotas(3, 3), n_classes=2
        )
    assert collect_sorted_rows(sampled_df) == [(0, 3, 3)]
    assert "only 1" in caplog.text


def test_sampling_depends_on_seed_not_partitioning(spark):
    photos_df = create_df(
        spark,
        [(n % 3, f"p{n}", 4) for n in range(90)],
        "landmark_id bigint, id string, quota int",
    )
    sampled_rows = collect_sorted_rows(
        sampling.sample_photos_by_quota(photos_df, Quotas(2, 5))
    )
    assert len(sampled_rows) == 12
    assert sampled_rows == collect_sorted_rows(
        sampling.sample_photos_by_quota(photos_df.repartition(7), Quotas(2, 5))
    )
    assert sampled_rows != collect_sorted_rows(
        sampling.sample_photos_by_quota(photos_df, Quotas(2, 5, seed=1))
    )


@pytest.mark.parametrize("bounds", [(0, 3), (5, 4)])
def test_rejects_invalid_quota_bounds(bounds):
    with pytest.raises(ValueError):
        Quotas(*bounds)


def test_approx_class_counts_are_within_tolerance(spark, medium_tables):
    exact_counts = {
        row["landmark_id"]: row
        for row in run_sql(medium_tables, index_sql.CLASS_COUNTS).to_pylist()
    }
    estimates = index.approx_class_counts(spark, medium_tables).collect()
    assert len(estimates) == len(exact_counts)
    for landmark_id, n_lines, n_images in estimates:
        assert n_lines == exact_counts[landmark_id]["n_lines"]
        assert n_images == pytest.approx(
            exact_counts[landmark_id]["n_images"], abs=2, rel=0.05
        )


def test_class_with_only_null_ids_has_zero_estimated_size(spark):
    index_df = create_df(
        spark, [(1, None, "u", 1), (2, "", "u", 2), (3, "", "u", 2)], "image_index"
    )
    assert collect_sorted_rows(sampling.estimate_class_sizes(index_df)) == [
        (1, 1, 0),
        (2, 2, 1),
    ]


def test_approx_class_size_quantiles_are_within_tolerance(spark, medium_tables):
    sizes = sorted(
        run_sql(medium_tables, index_sql.CLASS_COUNTS)["n_images"].to_pylist()
    )
    rows = collect_sorted_rows(index.approx_class_size_quantiles(spark, medium_tables))
    assert [row[:2] for row in rows] == [
        (percentile, len(sizes)) for percentile in (10, 25, 50, 75, 90, 99)
    ]
    for percentile, n_classes, class_size in rows:
        ranks = [rank for rank, size in enumerate(sizes, start=1) if size == class_size]
        assert (
            min(abs(rank - percentile * n_classes / 100) for rank in ranks)
            <= 1 + 0.01 * n_classes
        )
