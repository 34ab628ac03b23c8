"""Sparse suffix array entries and duplicate window detection within a sorted bucket.

A window is a substring of the minimum match length. Each window selects an anchor position inside itself based
only on its own bytes (a mod-minimizer: Groot Koerkamp and Pibiri, 2024). Identical windows select the same anchor,
as do most adjacent windows. It is therefore enough to sort the suffixes that start at anchors, about one in
fifteen for 50-byte windows: all occurrences of a window are found among suffixes with the same prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shardlearn.llm.arrays import reduce_over_runs, concat_ranges
from shardlearn.llm.multikey import multikey_quicksort
from shardlearn.llm.texts import split_bytes, flatten_bytes

MATCHES_SCHEMA = "doc_id bigint, start int, end int, undecided binary"

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_CHUNK_BYTES = 1 << 16
_EXPANDED_SUFFIXES = 1 << 13


@dataclass(frozen=True)
class SortKeyLayout:
    """Sort key layout: ``window`` bytes starting at the anchor, the ``reach`` bytes before it, and two metadata bytes.

    The metadata holds the distance from the anchor back to the start of its first window, and its window count.
    """

    window: int

    def __post_init__(self) -> None:
        if not _GRAM_BYTES <= self.window <= 500:
            raise ValueError(
                f"A repeat must be {_GRAM_BYTES} to 500 bytes long, not {self.window}"
            )

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return (self.window - _GRAM_BYTES) // 2

    @property
    def lead(self) -> int:
        """Length of the prefix of a suffix that lies inside every window sharing its anchor."""
        return self.window - self.reach

    @property
    def width(self) -> int:
        """Total key length in bytes."""
        return self.window + self.reach + 2


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes, stored as a matrix of sort keys with the document id and start offset of each."""

    layout: SortKeyLayout
    keys: np.ndarray
    doc_ids: np.ndarray
    anchors: np.ndarray

    def __len__(self) -> int:
        return len(self.doc_ids)

    def take(self, rows: np.ndarray) -> Suffixes:
        """Return the suffixes at the given row indices."""
        return Suffixes(
            self.layout,
            self.keys.take(rows, axis=0),
            self.doc_ids.take(rows),
            self.anchors.take(rows),
        )

    def place_hashes(self, resolution: int = 1) -> np.ndarray:
        """Return a 32-bit hash of ``(doc_id, anchor // resolution)`` for each suffix."""
        hashes = self.doc_ids.view(np.uint64) * _HASH_MULTIPLIER + (
            self.anchors // resolution
        ).astype(np.uint64)
        for _ in range(2):
            hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
        return (hashes >> 32).astype(np.uint32)

    def range_keys(self) -> np.ndarray:
        """Return the range partitioning keys: each prefix plus a salt that spreads hot prefixes across buckets."""
        salts = self.place_hashes(resolution=1024).view(np.uint8).reshape(-1, 4)
        return np.hstack([self.keys[:, : self.layout.lead], salts])

    def pack(self) -> bytes:
        """Serialize to one compressed block, which is much cheaper to shuffle than one row per suffix."""
        raw = b"".join(
            part.tobytes() for part in (self.doc_ids, self.anchors, self.keys)
        )
        return len(self).to_bytes(4) + pa.compress(raw, "zstd", asbytes=True)

    @classmethod
    def unpack(cls, block: bytes, layout: SortKeyLayout) -> Suffixes:
        """Deserialize a block produced by ``pack``."""
        n = int.from_bytes(block[:4])
        raw = pa.decompress(block[4:], n * (12 + layout.width), "zstd", asbytes=True)
        keys = np.frombuffer(raw, np.uint8, offset=12 * n).reshape(n, layout.width)
        return cls(
            layout,
            keys,
            np.frombuffer(raw, np.int64, n),
            np.frombuffer(raw, np.int32, n, 8 * n),
        )

    @classmethod
    def concatenate(cls, parts: Iterable[Suffixes]) -> Suffixes:
        """Concatenate batches of suffixes. ``parts`` must not be empty."""
        layouts, *columns = zip(
            *((part.layout, part.keys, part.doc_ids, part.anchors) for part in parts)
        )
        return cls(layouts[0], *map(np.concatenate, columns))


def anchored_suffixes(
    documents: pa.RecordBatch, layout: SortKeyLayout
) -> Iterator[Suffixes]:
    """Yield the anchored suffixes covering all windows in a batch of ``doc_id`` and ``text``, one chunk at a time."""
    data, bounds = flatten_bytes(documents["text"])
    doc_ids = documents["doc_id"].to_numpy()
    window, reach = layout.window, layout.reach
    padded = np.pad(data, (reach, window))
    contexts = sliding_window_view(padded, reach + window)
    ngrams = np.ndarray(len(data), "<u8", padded, reach, (1,))
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        window_anchors = _pick_anchors(
            ngrams[chunk_start : chunk_start + _CHUNK_BYTES + window - _GRAM_BYTES],
            layout,
        )
        run_bounds = np.flatnonzero(
            np.concatenate([[True], window_anchors[1:] != window_anchors[:-1], [True]])
        )
        anchors = window_anchors[run_bounds[:-1]] + chunk_start
        # Exclude windows that extend past either end of the anchor's document.
        rows = np.searchsorted(bounds, anchors, "right") - 1
        starts = np.maximum(run_bounds[:-1] + chunk_start, bounds[rows])
        n_windows = (
            np.minimum(run_bounds[1:] + chunk_start, bounds[rows + 1] - window + 1)
            - starts
        )
        anchors, rows, starts, n_windows = (
            column[n_windows > 0] for column in (anchors, rows, starts, n_windows)
        )
        anchor_contexts = contexts[anchors]
        metadata = np.column_stack([anchors - starts, n_windows]).astype(np.uint8)
        keys = np.hstack(
            [anchor_contexts[:, reach:], anchor_contexts[:, :reach], metadata]
        )
        yield Suffixes(
            layout, keys, doc_ids[rows], (anchors - bounds[rows]).astype(np.int32)
        )


def find_bucket_matches(suffixes: Suffixes) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and yield ``MATCHES_SCHEMA`` batches of spans that also occur in a document with a smaller id.

    The first and last runs of equal prefixes may continue in adjacent buckets. Windows from those runs that are not
    flagged as duplicates in this bucket are also yielded, with their bytes in ``undecided``.
    """
    layout = suffixes.layout
    order, is_duplicate = _sort_and_flag_duplicates(suffixes.keys, suffixes.doc_ids)
    duplicates = suffixes.take(order[is_duplicate])
    starts = duplicates.anchors - duplicates.keys[:, -2]
    yield _build_matches_batch(
        duplicates.doc_ids,
        starts,
        starts + duplicates.keys[:, -1] + (layout.window - 1),
    )

    originals = order[~is_duplicate]
    prefixes = as_strings(suffixes.keys[:, : layout.lead])[originals]
    is_run_start = np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
    run_ids = np.cumsum(is_run_start)
    doc_ids = suffixes.doc_ids[originals]
    is_multi_doc = reduce_over_runs(
        np.minimum, doc_ids, is_run_start
    ) != reduce_over_runs(np.maximum, doc_ids, is_run_start)
    candidates = np.flatnonzero(is_multi_doc | _is_boundary_run(run_ids))
    for chunk_start in range(0, len(candidates), _EXPANDED_SUFFIXES):
        chunk = candidates[chunk_start : chunk_start + _EXPANDED_SUFFIXES]
        yield from _compare_windows(
            suffixes.take(originals[chunk]), _is_boundary_run(run_ids[chunk])
        )


def as_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that NumPy can compare and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def as_binary(rows: np.ndarray) -> pa.BinaryArray:
    """Convert the rows of a byte matrix to an Arrow binary array."""
    return split_bytes(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _pick_anchors(ngrams: np.ndarray, layout: SortKeyLayout) -> np.ndarray:
    # Pack each n-gram's hash into the high 32 bits and its position into the low 32, so min also gives the argmin.
    minimizers = ngrams * _HASH_MULTIPLIER & ~_LOW_32_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    n_covered = 1
    ngrams_per_window = layout.window - _GRAM_BYTES + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    positions = minimizers.astype(np.int32)
    exceeds_reach = positions - np.arange(len(positions), dtype=np.int32) > layout.reach
    return positions - exceeds_reach * np.int32(layout.reach + 1)


def _compare_windows(
    suffixes: Suffixes, in_boundary_run: np.ndarray
) -> Iterator[pa.RecordBatch]:
    window = suffixes.layout.window
    reach = suffixes.layout.reach
    anchor_offsets, n_windows = suffixes.keys[:, -2:].astype(np.int64).T
    suffix_rows = np.repeat(np.arange(len(suffixes)), n_windows)
    window_offsets = concat_ranges(-anchor_offsets, n_windows)
    contexts = np.hstack([suffixes.keys[:, window:-2], suffixes.keys[:, :window]])
    windows = sliding_window_view(contexts, window, axis=1)[
        suffix_rows, window_offsets + reach
    ]
    doc_ids = suffixes.doc_ids[suffix_rows]
    starts = suffixes.anchors[suffix_rows] + window_offsets

    order, is_duplicate = _sort_and_flag_duplicates(windows, doc_ids)
    duplicates = np.sort(order[is_duplicate])
    is_gap = np.ones(len(duplicates) + 1, bool)
    is_gap[1:-1] = (np.diff(duplicates) > 1) | (np.diff(suffix_rows[duplicates]) > 0)
    yield _build_matches_batch(
        doc_ids[duplicates[is_gap[:-1]]],
        starts[duplicates[is_gap[:-1]]],
        starts[duplicates[is_gap[1:]]] + window,
    )

    undecided = order[~is_duplicate & in_boundary_run[suffix_rows[order]]]
    yield _build_matches_batch(
        doc_ids[undecided],
        starts[undecided],
        starts[undecided] + window,
        as_binary(windows[undecided]),
    )


def _sort_and_flag_duplicates(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order, is_run_start = multikey_quicksort(keys)
    return order, doc_ids[order] > reduce_over_runs(
        np.minimum, doc_ids[order], is_run_start
    )


def _is_boundary_run(run_ids: np.ndarray) -> np.ndarray:
    return (run_ids == run_ids[0]) | (run_ids == run_ids[-1])


def _build_matches_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    undecided: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "undecided": (
                pa.nulls(len(doc_ids), pa.binary()) if undecided is None else undecided
            ),
        }
    )
