"""Find maximal repeats in an integer sequence using its suffix array and longest common prefix (LCP) array."""

from __future__ import annotations

import numpy as np

from shardlearn.llm.arrays import reduce_over_runs


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each sorted suffix with its predecessor.

    The last token must be unique. Prefix doubling re-sorts only the suffixes that are still tied, and the ranks
    from each level are then used to compute the LCP lengths one bit at a time.
    """
    n = len(tokens)
    order, rank = np.arange(n), np.zeros(n, np.int32)
    ranks_by_level = []
    tied_positions, keys = np.arange(n), tokens
    while len(tied_positions):
        key_order = np.argsort(keys)
        suffixes = order[tied_positions][key_order]
        keys = keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied_positions] = suffixes
        rank = rank.copy()
        rank[suffixes] = reduce_over_runs(np.minimum, tied_positions, is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_positions = tied_positions[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes].astype(np.int64) * n
            + rank[suffixes + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank)
    return order, _compute_lcp_array(order, ranks_by_level)


def maximal_repeats(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeated substring occurrence that is not contained in a longer one.

    The deepest LCP interval containing a suffix gives the longest repeat starting at that position. The repeat is
    maximal unless the one at the previous position extends just as far. Occurrences may overlap.
    """
    order, lcp = suffix_array(tokens)
    lengths = np.zeros(len(tokens), np.int64)
    lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((lengths > 0) & (lengths >= np.roll(lengths, 1)))
    return starts, lengths[starts]


def _compute_lcp_array(
    order: np.ndarray, ranks_by_level: list[np.ndarray]
) -> np.ndarray:
    # Few adjacent suffixes share a long prefix, so each level checks only the pairs that match up to its length.
    pairs_by_level = []
    pairs = np.arange(1, len(order))
    for rank in ranks_by_level:
        pairs = pairs[rank[order[pairs]] == rank[order[pairs - 1]]]
        pairs_by_level.append(pairs)
    lcp = np.zeros(len(order), np.int64)
    for level in reversed(range(len(ranks_by_level))):
        rank = ranks_by_level[level]
        pairs = pairs_by_level[level]
        extends_match = (
            rank[order[pairs] + lcp[pairs]] == rank[order[pairs - 1] + lcp[pairs]]
        )
        lcp[pairs[extends_match]] += 1 << level
    return lcp
