"""Expressions on array columns that hold pixels, one-hot labels and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flatten_image(pixels: Column | str) -> Column:
    """Flatten a nested pixel array in row, column, channel order."""
    return F.flatten(F.flatten(pixels))


def onehot_to_label(onehot: Column | str) -> Column:
    """Return the zero-based index of the first 1, or null if there is none."""
    return (
        F.nullif(F.array_position(onehot, F.lit(1).cast("float")), F.lit(0)) - 1
    ).cast("int")


def label_to_onehot(label: Column, n_classes: Column) -> Column:
    """One-hot encode the label as an array of ``n_classes`` floats."""
    zero = F.lit(0).cast("float")
    one = F.lit(1).cast("float")
    return F.concat(
        F.array_repeat(zero, label),
        F.array(one),
        F.array_repeat(zero, n_classes - label - 1),
    )


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the largest value, breaking ties by lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def total(values: Column | str) -> Column:
    """Return the sum of the array in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def mean(values: Column | str) -> Column:
    """Return the mean of the array in double precision, or null if it is empty."""
    return F.try_divide(total(values), F.array_size(values))


def position_weighted_sum(values: Column | str) -> Column:
    """Return an order-sensitive checksum: the sum of each value times its one-based position."""
    return total(
        F.transform(values, lambda value, index: value.cast("double") * (index + 1))
    )


def squared_norm(values: Column | str) -> Column:
    """Return the sum of the squared values in double precision."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
