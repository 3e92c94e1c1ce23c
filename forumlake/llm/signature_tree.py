"""Signature trees for set similarity joins over a bounded number of sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from forumlake.llm import arrays

FAN_OUT = 4

# Maximum number of 64-bit bitmap words compared in one chunk.
_MAX_WORDS_PER_CHUNK = 1 << 20


class TreeLevel(NamedTuple):
    """One level of a tree: for each node, the OR of its sets' bitmaps and their size range."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def build_token_bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a bitmap for each set, with one bit per token that occurs in at least two sets.

    Tokens never share a bit, so the popcount of the AND of two bitmaps is their exact overlap.
    """
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids][is_shared[token_ids]]
    bitmaps = np.zeros((len(bounds) - 1, int(is_shared.sum()) // 64 + 1), np.uint64)
    word_idx = arrays.segment_ids(bounds)[is_shared[token_ids]] * bitmaps.shape[1] + (
        bit_idx >> 6
    )
    np.add.at(
        bitmaps.ravel(), word_idx, np.uint64(1) << (bit_idx & 63).astype(np.uint64)
    )
    return bitmaps


def find_similar_pairs(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Find pairs of ``left`` and ``right`` sets whose Jaccard similarity is at least ``percent``.

    Both are row indices into ``bitmaps`` and must be either equal or disjoint. Returns the left and
    right index of each pair. The two trees are traversed together, and a node pair is pruned as
    soon as no sets below it can overlap enough.
    """
    is_self_join = np.array_equal(left, right)
    left, right = (
        rows[np.argsort(sizes[rows], kind="stable")] for rows in (left, right)
    )
    levels = [
        [TreeLevel(bitmaps[rows], sizes[rows], sizes[rows]) for rows in (left, right)]
    ]
    while any(len(level.bitmaps) > 1 for level in levels[-1]):
        levels.append([level.parents() for level in levels[-1]])

    step = max(1, _MAX_WORDS_PER_CHUNK // max(bitmaps.shape[1], FAN_OUT**2))
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    matches = [np.zeros((2, 0), np.int64)]
    while stack:
        height, pairs = stack.pop()
        pairs = pairs[:, _may_match(*levels[height], *pairs, percent)]
        if height == 0:
            matches.append(np.stack([left[pairs[0]], right[pairs[1]]]))
            continue
        left_idx, right_idx = children = (
            FAN_OUT * pairs[:, :, None] + child_offsets
        ).reshape(2, -1)
        left_level, right_level = levels[height - 1]
        is_valid = (left_idx < len(left_level.bitmaps)) & (
            right_idx < len(right_level.bitmaps)
        )
        if is_self_join:
            is_valid &= left_idx < right_idx if height == 1 else left_idx <= right_idx
        children = children[:, is_valid]
        stack += [
            (height - 1, children[:, i : i + step])
            for i in range(0, len(children.T), step)
        ]
    return np.concatenate(matches, axis=1)


def _may_match(
    left: TreeLevel, right: TreeLevel, left_idx, right_idx, percent: int
) -> np.ndarray:
    """Check if each node pair's similarity upper bound reaches ``percent``. Exact for leaves."""
    common = np.bitwise_count(left.bitmaps[left_idx] & right.bitmaps[right_idx]).sum(
        1, dtype=np.int64
    )
    overlap = np.minimum(
        common, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    size_sum = np.maximum(left.smallest[left_idx], overlap) + np.maximum(
        right.smallest[right_idx], overlap
    )
    return 100 * overlap >= percent * (size_sum - overlap)
