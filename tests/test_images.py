"""Tests for decoding, validating and resizing individual images. The corrupt files are synthetic."""

import struct
import zlib

import numpy as np
import pytest

from shardlearn.functions.images import bytes_look_intact, resize
from shardlearn.operators.store_checks import (
    filter_valid_images,
    with_validation_status,
)
from tests import pixels
from tests.pixels import decode_all, encode_jpeg
from tests.support import create_df, physical_plan, solid_png, png_file


def random_pixels(*shape):
    return np.random.default_rng(sum(shape)).integers(0, 256, shape, np.uint8)


def test_all_colour_types_decode_to_rgb(spark):
    grey = random_pixels(3, 5, 1)
    grey_alpha = random_pixels(3, 5, 2)
    rgb = random_pixels(3, 5, 3)
    rgba = random_pixels(3, 5, 4)
    palette = random_pixels(7, 3)
    files = [*map(png_file, (grey, grey_alpha, rgb, rgba)), png_file(grey % 7, palette)]
    expected = [
        grey.repeat(3, 2),
        grey_alpha[..., :1].repeat(3, 2),
        rgb,
        rgba[..., :3],
        palette[grey[..., 0] % 7],
    ]
    np.testing.assert_array_equal(decode_all(spark, files), expected)


def test_jpeg_round_trip_preserves_channel_order(spark):
    original = np.full((16, 24, 3), (200, 90, 20))
    (decoded,) = decode_all(spark, [encode_jpeg(spark, original)])
    np.testing.assert_allclose(decoded, original, atol=3)


def test_decoding_ignores_icc_profile(spark):
    awt_color = spark._jvm.java.awt.color
    profile = (
        b"ICC_PROFILE\0\1\1"
        + awt_color.ICC_Profile.getInstance(
            awt_color.ColorSpace.CS_LINEAR_RGB
        ).getData()
    )
    jpeg = encode_jpeg(spark, random_pixels(16, 16, 3))
    jpeg_with_profile = (
        jpeg[:20]
        + b"\xff\xe2"
        + struct.pack(">H", len(profile) + 2)
        + profile
        + jpeg[20:]
    )
    np.testing.assert_array_equal(*decode_all(spark, [jpeg, jpeg_with_profile]))


def test_file_truncated_at_any_offset_is_rejected(spark):
    for content in (
        png_file(random_pixels(9, 9, 3)),
        encode_jpeg(spark, random_pixels(17, 17, 3)),
    ):
        *truncated, complete, padded = decode_all(
            spark, [*(content[:n] for n in range(len(content) + 1)), content + bytes(9)]
        )
        assert all(image is None for image in truncated)
        assert complete is not None and padded is not None
        assert (
            bytes_look_intact(content)
            and bytes_look_intact(content + bytes(9))
            and not bytes_look_intact(content[:-9])
        )


def test_validation_assigns_expected_status(spark):
    png = solid_png((1, 2, 3))
    jpeg = encode_jpeg(spark, random_pixels(64, 64, 3))
    huge_header = b"IHDR" + struct.pack(">IIBBBBB", 40_000, 40_000, 8, 2, 0, 0, 0)
    cases = [
        ("unreadable", None),
        ("empty", b""),
        ("not_image", b"<html>Gone</html>"),
        ("not_image", b"\xff"),
        ("damaged", b"\xff\xd8\xff\xd9"),
        ("damaged", jpeg[:-500] + b"\xff\xd9"),
        ("damaged", png[:45] + bytes([png[45] ^ 1]) + png[46:]),
        (
            "damaged",
            png[:12]
            + huge_header
            + struct.pack(">I", zlib.crc32(huge_header))
            + png[33:],
        ),
        ("ok", png),
        ("ok", jpeg),
    ]
    validated_rows = with_validation_status(
        create_df(spark, cases, "expected string, content binary")
    ).collect()
    assert [row.verdict for row in validated_rows] == [
        row.expected for row in validated_rows
    ]


@pytest.mark.parametrize(("method", "allowed_error"), [("nearest", 0), ("bicubic", 1)])
@pytest.mark.parametrize(("width", "height"), [(4, 4), (31, 10), (1, 1)])
def test_resize_matches_reference(spark, method, allowed_error, width, height):
    sources = [
        random_pixels(*size, 3) for size in ((1, 1), (2, 7), (10, 31), (97, 120))
    ]
    resized = decode_all(
        spark, map(png_file, sources), resize("image", width, height, method)
    )
    expected = [getattr(pixels, method)(source, width, height) for source in sources]
    np.testing.assert_allclose(resized, expected, atol=allowed_error)


def test_bicubic_resize_preserves_solid_colour(spark):
    (resized,) = decode_all(
        spark, [solid_png((255, 0, 77), 5, 300)], resize("image", 224, 224, "bicubic")
    )
    assert (resized == (255, 0, 77)).all()


def test_filter_valid_images_decodes_once(spark):
    files_df = spark.range(3).selectExpr(
        "CAST(CAST(id AS STRING) AS BINARY) AS content"
    )
    assert (
        physical_plan(
            filter_valid_images(files_df).select("image.width", "image.height")
        ).count("shardlearn_decode")
        == 1
    )
