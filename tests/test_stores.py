"""Tests for the results and output files of image store jobs."""

import hashlib
import re
import zlib
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from shardlearn.functions.paths import with_path_parts
from shardlearn.operators.store_checks import audit_files
from shardlearn.queries import stores, training
from shardlearn.sources.image_store import ImageStore, read_store, write_loose_files
from tests import pixels
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    solid_png,
    collect_sorted_rows,
    read_input_rows,
)

FILES_SCHEMA = "path string, content binary"
RED, GREEN, BLUE = (
    solid_png(colour) for colour in ((255, 0, 0), (0, 255, 0), (0, 0, 255))
)

# Synthetic store with a truncated file, an invalid path, a photo in both splits and a class with no valid training images.
SMALL_STORE = [
    ("train/5000/b.jpg", RED),
    ("train/5000/007.jpg", GREEN),
    ("train/30/a b%41é.jpg", BLUE),
    ("train/8/cut.jpg", RED[:-1]),
    ("test/5000/b.jpg", RED),
    ("test/8/c.jpg", GREEN),
    ("train/30/a.JPG", BLUE),
]


def parts(path):
    match = re.fullmatch(r"(train|test)/(0|[1-9][0-9]{0,17})/([^/]+)\.jpg", path)
    return match and (match[1], int(match[2]), match[3])


@pytest.fixture
def small_store(spark):
    return create_df(spark, SMALL_STORE, FILES_SCHEMA)


@pytest.fixture(scope="module")
def contents(small_tables):
    return {
        row["path"]: row["content"]
        for row in read_input_rows(small_tables, "image_store")
    }


@pytest.fixture(scope="module")
def images(spark, contents):
    decoded = zip(contents, pixels.decode_all(spark, contents.values()))
    return {path: image for path, image in decoded if image is not None}


def test_parses_only_valid_image_paths(spark):
    paths = [
        *(
            "train/0/a.jpg",
            "test/999999999999999999/x.jpg.jpg",
            "train/1/a\\b.jpg",
            "train/01/a.jpg",
            "Train/1/a.jpg",
        ),
        *(
            "train/1234567890123456789/a.jpg",
            "train/1/.jpg",
            "train/1/a.jpg\n",
            "train\\1\\a.jpg",
            "train/1/old/a.jpg",
        ),
    ]
    for path, *actual_parts in with_path_parts(
        create_df(spark, zip(paths), "path string")
    ).collect():
        assert tuple(actual_parts) == (parts(path) or (None, None, None))
    assert sum(parts(path) is not None for path in paths) == 3


def test_audit_reports_first_finding_per_file(spark):
    index_df = create_df(
        spark,
        [("b", 5000), ("b", 5000), ("cut", 8), ("007", 8)],
        "id string, landmark_id bigint",
    )
    paths = [*(path for path, _ in SMALL_STORE), "test/9/d.jpg"]
    findings = dict(
        collect_sorted_rows(
            audit_files(create_df(spark, zip(paths), "path string"), index_df),
            "path",
            "finding",
        )
    )
    expected = [
        "ok",
        "not_indexed",
        "not_indexed",
        "ok",
        "in_train",
        "not_indexed",
        "stray",
        "unknown_class",
    ]
    assert [findings[path] for path in paths] == expected


def test_read_class_prunes_partitions(spark, small_store, output):
    store = ImageStore(spark, output)
    store.replace(small_store)
    store.replace(small_store)
    assert collect_sorted_rows(store.read(), "path", "content") == sorted(SMALL_STORE)
    class_df = store.read_class("train", 5000)
    assert collect_sorted_rows(class_df, "id") == [("007",), ("b",)]
    assert re.search(r"PartitionFilters: \[[^]]*class_range", physical_plan(class_df))


def test_read_class_prunes_partitions_in_every_scan_after_multiple_appends(
    spark, output
):
    store = ImageStore(spark, output)
    for content in (RED, GREEN, RED, BLUE):
        store.append(
            create_df(
                spark,
                [("train/5000/b.jpg", content), ("train/1/a.jpg", content)],
                FILES_SCHEMA,
            )
        )
    class_df = store.read_class("train", 5000)
    partition_filters = re.findall(
        r"PartitionFilters: \[([^]]*)", physical_plan(class_df)
    )
    assert partition_filters and all(
        "split" in condition for condition in partition_filters
    )
    assert collect_sorted_rows(class_df, "id", "content") == [("b", BLUE)]


def test_read_store_includes_empty_and_hidden_files(spark, tmp_path):
    content_by_path = {
        "train/1/a.jpg": RED,
        "train/1/empty.jpg": b"",
        "train/.cache/b.jpg": GREEN,
        "_notes": b"to do",
    }
    for path, content in content_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    assert (
        dict(collect_sorted_rows(read_store(spark, str(tmp_path)))) == content_by_path
    )


def test_loose_files_round_trip(spark, small_store, tmp_path):
    root = write_loose_files(small_store, str(tmp_path / "loose files"))
    assert (
        Path(urlparse(root).path) / "train" / "5000" / "007.jpg"
    ).read_bytes() == GREEN
    assert collect_sorted_rows(read_store(spark, root)) == sorted(
        file for file in SMALL_STORE if parts(file[0])
    )
    assert collect_sorted_rows(read_store(spark, f"{root}/test", "test"), "path") == [
        ("test/5000/b.jpg",),
        ("test/8/c.jpg",),
    ]


def test_decoded_pixels_match_spark_image_source(spark, tmp_path, contents, images):
    for i, path in enumerate(images):
        (tmp_path / f"{i:05}").write_bytes(contents[path])
    spark_images = (
        spark.read.format("image")
        .load(str(tmp_path))
        .select("image.*")
        .orderBy("origin")
        .collect()
    )
    for spark_image, image in zip(spark_images, images.values(), strict=True):
        spark_pixels = np.frombuffer(spark_image.data, np.uint8).reshape(
            spark_image.height, spark_image.width, spark_image.nChannels
        )
        np.testing.assert_array_equal(
            image,
            spark_pixels[..., [2, 1, 0] if spark_image.nChannels > 1 else [0, 0, 0]],
        )


def test_read_images(spark, small_tables, contents, images):
    expected = [
        (
            path,
            "png" if contents[path][1:4] == b"PNG" else "jpeg",
            *image.shape[1::-1],
            *image.mean(axis=(0, 1)),
        )
        for path, image in images.items()
    ]
    assert_same_rows(stores.read_images(spark, small_tables), expected)


def test_resize_images(spark, small_tables, contents, images):
    expected = []
    for path in filter(parts, images):
        size = 224 if path.startswith("train") else 800
        resized = pixels.nearest(images[path], size, size)
        digest = (
            hashlib.sha256(resized.tobytes()).hexdigest()
            if contents[path][1:4] == b"PNG"
            else None
        )
        expected.append(
            (
                path,
                size,
                *resized.mean(axis=(0, 1)),
                resized[: size // 2, : size // 2].mean(),
                digest,
            )
        )
    assert_same_rows(stores.resize_images(spark, small_tables), expected)


def test_resize_images_bicubic(spark, small_tables, images):
    results = stores.resize_images_bicubic(spark, small_tables).collect()
    assert sorted(row.path for row in results) == sorted(filter(parts, images))
    for row in results:
        resized = pixels.bicubic(images[row.path], 224, 224)
        np.testing.assert_allclose(row[1:4], resized.mean(axis=(0, 1)), atol=0.05)
        np.testing.assert_allclose(
            row.diagonal, resized[::16, ::16, 1].diagonal(), atol=1
        )


def test_images_to_examples(spark, small_tables, images):
    photos = sorted((parts(path), path) for path in images if parts(path))
    classes = sorted(
        {landmark_id for (split, landmark_id, _), _ in photos if split == "train"}
    )
    known_class_photos = [photo for photo in photos if photo[0][1] in classes]
    means = {
        path: pixels.nearest(image, 4, 4).mean() / 255 for path, image in images.items()
    }
    expected = [
        (
            split,
            row_id,
            landmark_id,
            photo_id,
            classes.index(landmark_id),
            len(classes),
            means[path],
        )
        for split, split_photos in groupby(
            known_class_photos, lambda photo: photo[0][0]
        )
        for row_id, ((_, landmark_id, photo_id), path) in enumerate(split_photos)
    ]
    assert_same_rows(
        stores.images_to_examples(spark, small_tables), expected, tolerance=1e-6
    )


def test_write_store_by_class(spark, small_tables, contents):
    files = sorted(
        (*parts(path), content)
        for path, content in contents.items()
        if parts(path) and content is not None
    )
    expected = []
    for group_key, group_files in groupby(files, lambda file: file[:2]):
        _, _, ids, payloads = zip(*group_files)
        expected.append(
            (
                *group_key,
                len(ids),
                sum(map(len, payloads)),
                sum(map(zlib.crc32, payloads)),
                ids[0],
                ids[-1],
            )
        )
    assert_same_rows(stores.write_store_by_class(spark, small_tables), expected)


def test_recognize_stored_photos(spark, small_tables, images):
    photos = {path: parts(path) for path in images if parts(path)}
    train_labels = [
        landmark_id for split, landmark_id, _ in photos.values() if split == "train"
    ]
    test_labels_by_path = {
        path: landmark_id
        for path, (split, landmark_id, _) in photos.items()
        if split == "test"
    }
    expected = [
        (path, label, len(set(train_labels)), len(train_labels))
        for path, label in test_labels_by_path.items()
        if label in train_labels
    ]
    results = collect_sorted_rows(training.recognize_stored_photos(spark, small_tables))
    assert [row[:4] for row in results] == sorted(expected)
    assert all(
        predicted in train_labels and 1 / len(set(train_labels)) <= probability <= 1
        for *_, predicted, probability in results
    )
