"""Double-precision NumPy routines for deduplicating a bounded block of embeddings."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from shardlearn.functions.arrow import unpack_rows

KEY_BITS = 64


def unit_vectors(packed: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Unpack and L2-normalise vectors without overflow. Vectors must be finite and non-zero."""
    vectors = unpack_rows(packed, dims).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def projection_keys(unit_vecs: np.ndarray, pass_no: int, seed: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each vector, with one sign bit per random hyperplane."""
    sign_bits = unit_vecs @ _hyperplanes(unit_vecs.shape[1], pass_no, seed) > 0
    return np.packbits(sign_bits, axis=1).view(">i8").ravel().astype(np.int64)


def window_pairs(
    unit_vecs: np.ndarray, window: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs at most ``window`` rows apart with cosine similarity >= ``threshold``."""
    pairs = []
    for start in range(0, len(unit_vecs), window):
        left, right = np.nonzero(
            unit_vecs[start : start + window] @ unit_vecs[start : start + 2 * window].T
            >= threshold
        )
        in_window = (left < right) & (right <= left + window)
        pairs.append(start + np.stack([left[in_window], right[in_window]]))
    return tuple(np.hstack(pairs))


def union_pairs(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the pairs and return the lowest connected index for each of the ``n`` rows."""
    roots = np.arange(n)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


@lru_cache(maxsize=16)
def _hyperplanes(dims: int, pass_no: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, pass_no]).standard_normal((dims, KEY_BITS))
