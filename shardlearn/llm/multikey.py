"""Multikey quicksort (Bentley and Sedgewick, 1997) on rows of bytes, vectorized across all unsorted segments."""

from __future__ import annotations

import numpy as np

from shardlearn.llm.arrays import sizes_to_bounds, concat_ranges


def multikey_quicksort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of a byte matrix's rows, and a mask of sorted rows that differ from the previous.

    Each segment is partitioned three ways on an 8-byte key. Only rows equal to the pivot advance to the next
    key, so a common prefix is never compared twice.
    """
    n = len(rows)
    keys = _keys_by_depth(rows)
    order = np.arange(n)
    differs_from_prev = np.zeros(n, bool)
    rng = np.random.default_rng(0)
    # A cursor is depth * n + row. Each segment's cursors are contiguous; ``ranks`` holds its start in sorted order.
    cursors = np.arange(n)
    sizes = np.array([n])
    ranks = np.array([0])
    while len(cursors):
        starts = sizes_to_bounds(sizes)[:-1]
        values = keys.take(cursors)
        pivots = np.repeat(
            values.take(starts + (rng.random(len(sizes)) * sizes).astype(np.int64)),
            sizes,
        )
        below, above = values < pivots, values > pivots
        n_below, n_above = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in (below, above)
        )
        advanced_cursors = cursors.compress(~(below | above)) + n
        on_last_key = cursors.take(starts) + n >= len(keys)
        cursors = np.concatenate(
            [advanced_cursors, cursors.compress(below), cursors.compress(above)]
        )
        ranks = np.concatenate([ranks + n_below, ranks, ranks + sizes - n_above])
        sizes = np.concatenate([sizes - n_below - n_above, n_below, n_above])

        is_sorted = sizes == 1
        is_sorted[: len(on_last_key)] |= on_last_key
        if is_sorted.any():
            in_sorted_segment = np.repeat(is_sorted, sizes)
            first_ranks = ranks.compress(is_sorted)
            order[concat_ranges(first_ranks, sizes.compress(is_sorted))] = (
                cursors.compress(in_sorted_segment) % n
            )
            differs_from_prev[first_ranks] = True
            cursors = cursors.compress(~in_sorted_segment)
        is_active = (sizes > 0) & ~is_sorted
        sizes = sizes.compress(is_active)
        ranks = ranks.compress(is_active)
    return order, differs_from_prev


def _keys_by_depth(rows: np.ndarray) -> np.ndarray:
    n, width = rows.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    return padded.view(">u8").T.astype(np.uint64, order="C").ravel()
