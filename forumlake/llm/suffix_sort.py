"""Suffix sorting by mergesort, with logarithmic-time comparisons.

Two suffixes are compared by binary searching their polynomial prefix hashes for the first mismatch.
Hashes can collide, so the result is verified against the actual symbols, and the sort is retried
with a different base if verification fails.
"""

from __future__ import annotations

import random

import numpy as np

# Prime modulus for the powers of the base. Their weighted sums are allowed to wrap on overflow.
MODULUS = 2**61 - 1


def sort_suffixes(
    suffixes: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a symbol matrix within each group, where ``groups`` holds the row offsets.

    Returns the sorted row indices and, for each, the length of its longest common prefix (LCP) with
    the previous row, which is 0 for the first row of a group.
    """
    width = suffixes.shape[1]
    rng = random.Random(0)
    while True:
        base = rng.randrange(1, MODULUS)
        hashes = suffixes * np.array(
            [pow(base, i + 1, MODULUS) for i in range(width)], np.uint64
        )
        np.cumsum(hashes, axis=1, out=hashes)
        order = _mergesort(suffixes, hashes, groups)
        lcp = _compute_verified_lcp(suffixes[order], groups)
        if lcp is not None:
            return order, lcp


def _mergesort(
    suffixes: np.ndarray, hashes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized over all merges of the same run length."""
    indices = np.arange(len(suffixes))
    pos_in_group = indices - np.repeat(groups[:-1], np.diff(groups))
    order, run_length = indices, 1
    while len(right_idx := np.flatnonzero(pos_in_group & run_length)):
        # Binary search the left run for the insertion point of each row in the right run.
        pos_in_run = pos_in_group[right_idx] % run_length
        high = right_idx - pos_in_run
        low = high - run_length
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sorts_after = _is_ordered(
                suffixes, hashes, order[middle], order[right_idx[active]]
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        merged = np.full(len(order), -1)
        # The insertion points are already ascending unless a hash collision corrupted a search.
        merged[np.maximum.accumulate(low) + pos_in_run] = order[right_idx]
        merged[merged < 0] = np.delete(order, right_idx)
        order, run_length = merged, 2 * run_length
    return order


def _is_ordered(suffixes: np.ndarray, hashes: np.ndarray, left, right) -> np.ndarray:
    """Check ``left <= right`` for pairs of rows by comparing the symbol after their LCP."""
    width = suffixes.shape[1]
    left, right = left * width, right * width
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range((width - 1).bit_length())):
        candidate = np.minimum(lcp + (1 << bit), width - 1)
        hashes_match = hashes.take(left + candidate - 1) == hashes.take(
            right + candidate - 1
        )
        lcp = np.where(hashes_match, candidate, lcp)
    return suffixes.take(left + lcp) <= suffixes.take(right + lcp)


def _compute_verified_lcp(rows: np.ndarray, groups: np.ndarray) -> np.ndarray | None:
    """Compute the LCP of adjacent rows from their symbols, or return ``None`` if unsorted."""
    previous = np.roll(rows, 1, axis=0)
    differs = rows != previous
    idx = (np.arange(len(rows)), differs.argmax(axis=1))
    lcp = np.where(differs[idx], idx[1], rows.shape[1])
    out_of_order = rows[idx] < previous[idx]
    lcp[groups[:-1]], out_of_order[groups[:-1]] = 0, False
    return None if out_of_order.any() else lcp
