"""NumPy reference implementations of image resizing, and helpers to encode and decode test images."""

import numpy as np

from shardlearn.functions.images import encode, with_image
from tests.support import create_df, png_file


def as_array(image):
    """Convert a collected image struct to a pixel array, or return None if it is null."""
    return (
        None
        if image is None
        else np.frombuffer(image.pixels, np.uint8).reshape(image.height, image.width, 3)
    )


def decode_all(spark, contents, expression="image"):
    """Decode each file, evaluate ``expression`` on its image, and return the pixel arrays in input order."""
    decoded_df = with_image(
        create_df(spark, enumerate(contents), "number int, content binary")
    )
    return [
        as_array(image)
        for _, image in sorted(decoded_df.select("number", expression).collect())
    ]


def encode_jpeg(spark, samples):
    """Encode the given pixels as a JPEG."""
    return (
        with_image(create_df(spark, [(png_file(samples),)], "content binary"))
        .select(encode("image", "jpeg"))
        .first()[0]
    )


def nearest(pixels, width, height):
    def compute_indexes(target_size, source_size):
        return ((np.arange(target_size) + 0.5) * source_size / target_size).astype(int)

    return pixels[compute_indexes(height, pixels.shape[0])][
        :, compute_indexes(width, pixels.shape[1])
    ]


def bicubic(pixels, width, height):
    def compute_weights(target_size, source_size):
        scale = source_size / target_size
        d = np.abs(
            np.arange(source_size)
            + 0.5
            - (np.arange(target_size)[:, None] + 0.5) * scale
        ) / max(1, scale)
        a = -0.5
        kernel = np.select(
            [d <= 1, d < 2],
            [(a + 2) * d**3 - (a + 3) * d**2 + 1, a * (d**3 - 5 * d**2 + 8 * d - 4)],
        )
        return kernel / kernel.sum(axis=1, keepdims=True)

    planes = (
        compute_weights(height, pixels.shape[0])
        @ pixels.transpose(2, 0, 1)
        @ compute_weights(width, pixels.shape[1]).T
    )
    return planes.transpose(1, 2, 0).round().clip(0, 255)
