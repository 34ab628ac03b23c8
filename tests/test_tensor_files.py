"""Tests for reading NPY files from tables and folders, checked against NumPy. Corrupt files are synthetic."""

import io
from itertools import product

import numpy as np
import pytest

from shardlearn.plans.ingest import import_examples, import_exports
from shardlearn.queries import tensors
from shardlearn.sources import npy
from shardlearn.sources.tensors import TensorFolder
from shardlearn.sources.versioned import read_published
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_input_rows,
)

VALUES = np.arange(7 * 2 * 3).reshape(7, 2, 3)


def encode_npy(array, version=None):
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, np.asanyarray(array), version)
    return buffer.getvalue()


def generate_npy_variants():
    for index, (dtype, order, version) in enumerate(
        product(("|u1", "<f4", ">f4", "<f8"), "CF", ((1, 0), (2, 0)))
    ):
        yield f"{index:02} tensor.npy", dtype, encode_npy(
            VALUES.astype(dtype, order=order), version
        )


@pytest.fixture(scope="module")
def arrays(medium_tables):
    arrays_by_path = {}
    for row in read_input_rows(medium_tables, "tensor_files"):
        try:
            arrays_by_path[row["path"]] = np.load(io.BytesIO(row["content"]))
        except (EOFError, ValueError):
            continue
    return {
        path: array for path, array in arrays_by_path.items() if path.endswith(".npy")
    }


@pytest.mark.parametrize("values_per_read", [npy.VALUES_PER_READ, 18])
@pytest.mark.parametrize("in_folder", [False, True])
def test_read_slices_is_consistent_across_dtypes_orders_and_versions(
    spark, tmp_path, in_folder, values_per_read
):
    for name, _, content in generate_npy_variants():
        (tmp_path / name).write_bytes(content)
    files_df = create_df(
        spark,
        [(name, content) for name, _, content in generate_npy_variants()],
        "tensor_files",
    )
    slices_df = npy.read_slices(
        npy.list_files(spark, tmp_path) if in_folder else files_df, values_per_read
    )
    expected = [
        (index, dtype, list(row.flat))
        for _, dtype, _ in generate_npy_variants()
        for index, row in enumerate(VALUES)
    ]
    assert [row[1:] for row in collect_sorted_rows(slices_df)] == expected


def test_invalid_files_report_a_problem_and_yield_no_rows(spark):
    valid_npy = encode_npy(VALUES)
    cases = {
        "a.npy.tmp": (valid_npy, "wrong_name"),
        "b.npy": (None, "unreadable"),
        "c.npy": (b"<html></html>", "not_npy"),
        "d.npy": (valid_npy[:30], "not_npy"),
        "e.npy": (valid_npy[:-1], "cut_off"),
        "f.npy": (encode_npy(np.array(["text"])), "unsupported"),
        "g.npy": (encode_npy(VALUES[:0]), None),
        "h.npy": (b"", "not_npy"),
    }
    files_df = create_df(
        spark, [(path, content) for path, (content, _) in cases.items()], "tensor_files"
    )
    assert collect_sorted_rows(npy.read_headers(files_df), "path", "problem") == [
        (path, case[1]) for path, case in cases.items()
    ]
    assert npy.read_slices(files_df).collect() == []


def test_import_exports_truncates_to_shorter_file_and_reports_problems(spark, output):
    x = encode_npy(np.full((3, 2), 51, np.uint8))
    y = encode_npy([[0, 1, 1], [0.5, 0, 0]])
    files = {
        "a/x.npy": x,
        "a/y.npy": y,
        "b/x.npy": x,
        "b/y.npy.tmp": y,
        "c/x.npy": x[:-1],
        "c/y.npy": y,
    }
    examples_df = import_exports(
        create_df(spark, files.items(), "tensor_files"), output
    )
    assert collect_sorted_rows(examples_df) == [
        ("a", 0, [0.2, 0.2], 1),
        ("a", 1, [0.2, 0.2], None),
    ]
    problems = collect_sorted_rows(
        read_published(spark, f"{output}/problems"), "folder", "problem"
    )
    assert problems == [
        ("a", "unequal_lengths"),
        ("b", "missing_file"),
        ("c", "unreadable_file"),
    ]


def test_import_examples_returns_valid_rows_and_publishes_rejected_rows(
    spark, tmp_path, output
):
    np.save(tmp_path / "x_train.npy", np.full((3, 1, 2, 3), 255, np.uint8))
    np.save(tmp_path / "y_train.npy", [[0.0, 1.0], [0.0, 0.0]])
    np.save(tmp_path / "x_test.npy", np.full((1, 1, 2, 3), 0.5))
    np.save(tmp_path / "y_test.npy", np.eye(2))
    folder = TensorFolder(spark, tmp_path)
    assert collect_sorted_rows(import_examples(folder, output)) == [
        ("test", 0, 0, [0.5] * 6),
        ("train", 0, 1, [1.0] * 6),
    ]
    rejected = collect_sorted_rows(read_published(spark, f"{output}/rejected_rows"))
    assert rejected == [
        ("test", 1, "no_picture"),
        ("train", 1, "no_label"),
        ("train", 2, "no_label_row"),
    ]
    assert collect_sorted_rows(folder.shapes("train"), "tensor", "shape") == [
        ("x_train", "3x1x2x3"),
        ("y_train", "2x2"),
    ]


def test_truncated_tensor_raises_instead_of_dropping_rows(spark, tmp_path):
    (tmp_path / "x_train.npy").write_bytes(encode_npy(VALUES)[:-1])
    with pytest.raises(ValueError, match="cut_off"):
        TensorFolder(spark, tmp_path).pictures("train")


def test_read_tensor_files(spark, medium_tables, arrays):
    expected = [
        (
            path,
            position,
            array.dtype.str,
            row.size,
            row.sum(),
            row.reshape(-1) @ np.arange(1, row.size + 1),
        )
        for path, array in arrays.items()
        for position, row in enumerate(array.astype(float))
    ]
    assert_same_rows(tensors.read_tensor_files(spark, medium_tables), expected)


def test_pair_tensor_files(spark, medium_tables, arrays):
    expected = []
    for folder in {path.rpartition("/")[0] for path in arrays}:
        for position, (x, y) in enumerate(
            zip(arrays.get(f"{folder}/x.npy", []), arrays.get(f"{folder}/y.npy", []))
        ):
            mean = x.astype(float).mean() / (255 if x.dtype == np.uint8 else 1)
            expected.append(
                (folder, position, list(y).index(1) if 1 in y else None, mean)
            )
    assert_same_rows(tensors.pair_tensor_files(spark, medium_tables), expected)
