"""Check report queries against hand-computed results on small synthetic tables."""

from hashlib import md5

import pytest

from shardlearn.queries import builds, index, shards, stores, updates
from shardlearn.sources.tables import N_LABELS, table_path
from tests.support import assert_same_rows, create_df, solid_png

PHOTO = solid_png((1, 2, 3))
BLACK_IMAGE = [[[0.0] * 3] * 4] * 4
GOOD = "http://a.example/1"
GONE = "http://A.example/2"
PAGE = "http://b.example/3"
SILENT = "http://b.example/4"


def onehot(label):
    return [float(position == label) for position in range(N_LABELS)]


INPUT_TABLES = {
    "image_index": [
        (10, "a", GOOD, 1),
        (20, "b", GONE, 1),
        (30, "a", PAGE, 1),
        (40, None, GOOD, 1),
        (50, "c", None, 1),
        (60, "a", SILENT, 2),
        (70, "d", "None", None),
    ],
    "url_responses": [
        (GOOD, "a.example", 200, "image/png", PHOTO),
        (GONE, "a.example", 404, "image/png", PHOTO),
        (PAGE, "b.example", 200, "image/jpeg", b"<html>"),
    ],
    "image_store": [
        ("train/1/a.jpg", None, PHOTO),
        ("train/1/b.jpg", None, PHOTO[:-5]),
        ("test/1/c.jpg", None, PHOTO),
        ("test/2/a.jpg", None, PHOTO),
        ("train/02/a.jpg", None, PHOTO),
        ("train/3/e.jpg", None, None),
    ],
    "x_train": [(row_id, BLACK_IMAGE) for row_id in (1, 2, 3, 4, 5, 7)],
    "y_train": [
        (row_id, onehot(label))
        for row_id, label in enumerate((0, 0, 8, 1, None, 1), start=1)
    ],
    "run_settings": [(1, "linear", None, None, None, None, [1.0, 0.0])],
    "shard_updates": [
        (1, 1, 1, 0, None, 0.9, 10, [[100.0, 100.0]]),
        (2, 1, 1, 0, None, 0.75, 10, [[4.0, 0.0]]),
        *[(3, 1, 1, 1, None, 0.25, 30, [[12.0, -16.0]])] * 2,
        (4, 1, 1, 2, None, None, 1, [[0.0, 0.0]]),
    ],
}
EXPECTED_ROWS_BY_QUERY = {
    index.class_rows: [
        (10, 1, 0, "a", GOOD, "train/1/a.jpg"),
        (20, 1, 1, "b", GONE, "train/1/b.jpg"),
        (30, 1, 2, "a", PAGE, "train/1/a.jpg"),
        (40, 1, 3, None, GOOD, None),
        (50, 1, 4, "c", None, "train/1/c.jpg"),
    ],
    builds.fetch_failures_by_host: [
        ("", 1, 1, 0, 0, 0),
        ("a.example", 2, 0, 1, 0, 1),
        ("b.example", 2, 1, 0, 1, 0),
    ],
    stores.pending_downloads: [
        (1, "b", GONE, "train/1/b.jpg", "damaged"),
        (1, "c", None, "train/1/c.jpg", "missing"),
        (2, "a", SILENT, "train/2/a.jpg", "missing"),
    ],
    stores.exclude_train: [(1, "c", 50, None)],
    stores.list_store_classes: [(1, 2, 1), (3, 1, 0)],
    shards.shard_profile: [
        (0, 0, 2, 3, 2 / 3, False),
        (0, 8, 1, 3, 1 / 3, False),
        (1, 1, 1, 1, 1.0, False),
    ],
    updates.scale_updates: [(1, 1, 0, 0, 2, 3.0, 3.0), (1, 1, 1, 0, 2, -1.0, 5.0)],
}


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        create_df(spark, rows, name).coalesce(1).write.parquet(table_path(folder, name))
    return str(folder)


@pytest.fixture(scope="module")
def tiny_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tiny"), INPUT_TABLES)


@pytest.mark.parametrize("query", EXPECTED_ROWS_BY_QUERY)
def test_report_returns_expected_rows(spark, tiny_tables, query):
    assert_same_rows(query(spark, tiny_tables), EXPECTED_ROWS_BY_QUERY[query])


def test_compare_shard_skew_with_two_shards(spark, tiny_tables):
    # Labels 0, 8 and 1 account for 50%, 25% and 25% of all examples, respectively.
    label_rows = [("label", 2, 0, 3, 2, 0.25), ("label", 2, 1, 1, 1, 0.75)]
    contiguous_rows = [("contiguous", 2, 0, 2, 1, 0.5), ("contiguous", 2, 1, 2, 2, 0.5)]
    report_df = shards.compare_shard_skew(spark, tiny_tables).filter(
        "n_shards = 2 AND layout != 'shuffled'"
    )
    assert_same_rows(report_df, label_rows + contiguous_rows)


def test_backup_pool_and_curation_report_when_most_sampled_photos_are_unavailable(
    spark, tmp_path
):
    def seeded_hash(salt, key):
        return int(md5(f"1234:{salt}:{key}".encode()).hexdigest()[:15], 16)

    quota = 30 + seeded_hash("quota", 7) % 21
    test_quota = 3 + seeded_hash("test_quota", 7) % 3
    rows = [(n, f"p{n}", f"http://a.example/{n}", 7) for n in range(2 * quota + 1)]
    sampled_rows = sorted(rows, key=lambda row: seeded_hash("row", row[1]))[:quota]
    backups = [row for row in rows if row not in sampled_rows]
    responses = [
        (url, "a.example", 200, None, PHOTO)
        for _, _, url, _ in [sampled_rows[0], *backups]
    ]
    data_dir = write_tables(
        spark, tmp_path, {"image_index": rows, "url_responses": responses}
    )
    expected_backups = [
        (7, photo_id, n, url, rank)
        for rank, (n, photo_id, url, _) in enumerate(backups, start=1)
    ]
    assert_same_rows(index.backup_pool(spark, data_dir), expected_backups)
    assert_same_rows(
        builds.curation_report(spark, data_dir),
        [(7, len(rows), quota, quota, quota - 1, test_quota, 2)],
    )
