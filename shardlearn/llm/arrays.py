"""Vectorized NumPy helpers for runs, ranges and spans, which let a task process many texts as one array."""

from __future__ import annotations

import numpy as np


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of consecutive offsets. Empty segments sum to 0."""
    return np.diff(sizes_to_bounds(values)[offsets])


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result for every element of the run."""
    starts = np.flatnonzero(is_run_start)
    return np.repeat(
        ufunc.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
