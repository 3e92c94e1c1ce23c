"""An inverted index with product-quantised residuals (Jégou et al., 2011) for unit vectors.

The coarse quantiser is itself a product of two subspaces (an inverted multi-index; Babenko and
Lempitsky, 2012), so ``k`` centroids per subspace give ``k * k`` inverted lists. A bounded sample is
therefore enough to train an index whose lists stay short for billions of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np

NUM_SUBSPACES = 16
NUM_CODEWORDS = 256

# k-means has converged when an iteration reduces the cost by less than this fraction.
_TOLERANCE = 0.005
_NUM_CALIBRATION_PAIRS = 2000
_MAX_BATCH_CELLS = 1 << 21


def normalize_vectors(values: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """L2-normalise non-zero vectors and return them as matrix rows, zero-padded to ``width``."""
    rows = np.zeros((len(bounds) - 1, width))
    rows[np.arange(width) < np.diff(bounds)[:, None]] = values
    # Divide by the largest absolute value first so that squaring cannot overflow.
    rows /= np.maximum(rows.max(axis=1), -rows.min(axis=1))[:, None]
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows


@dataclass(frozen=True)
class Quantizer:
    """A trained index: coarse centroids per half, codewords per subspace and the probe count."""

    centres: np.ndarray
    codewords: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        bounds: np.ndarray,
        num_lists: int,
        min_cosine: float,
        recall: float,
        max_dim: int = 0,
    ) -> Quantizer:
        """Train an index with about ``num_lists`` inverted lists on a shuffled sample of vectors.

        The index supports vectors up to ``max_dim`` or the sample's largest dimension, whichever is
        greater, without truncation.

        The probe count is calibrated to reach ``recall`` on the hardest neighbours: those at
        exactly ``min_cosine``. How often such a neighbour falls in another list depends on its
        direction. Real embeddings have low intrinsic dimensionality, so a random direction tends to
        move away from all centroids equally. The target recall must therefore also be met in the
        direction of other sample vectors, both randomly chosen and nearest.
        """
        width = NUM_SUBSPACES * ceil(
            np.diff(bounds).max(initial=max_dim) / NUM_SUBSPACES
        )
        sample = normalize_vectors(values, bounds, width).astype(np.float32)
        # Centroids overfit their training points, so calibrate on held-out vectors.
        num_held_out = min(_NUM_CALIBRATION_PAIRS, len(sample) // 4)
        queries = np.resize(
            sample[: num_held_out or None], (_NUM_CALIBRATION_PAIRS, width)
        )
        sample = sample[num_held_out:]
        num_centroids = max(1, min(ceil(sqrt(num_lists)), len(sample) // 8))
        centroids = np.stack(
            [_k_means(half, num_centroids) for half in _split_subspaces(sample, 2)]
        )
        index = cls(centroids, np.zeros(0))
        residuals = sample - index.centre(index.nearest_lists(sample)[:, 0])
        codewords = [
            _k_means(subvectors, NUM_CODEWORDS)
            for subvectors in _split_subspaces(residuals, NUM_SUBSPACES)
        ]
        index = replace(index, codewords=np.stack(codewords))

        rng = np.random.default_rng(0)
        directions = (
            rng.standard_normal(queries.shape) * queries.any(axis=0),
            rng.choice(sample, len(queries)),
            sample[_nearest_centroids(queries, sample)],
        )
        neighbour_lists = [
            index.nearest_lists(_rotate_towards(queries, direction, min_cosine))
            for direction in directions
        ]
        while (index.nearest_lists(queries) == np.stack(neighbour_lists)).any(
            axis=2
        ).mean(1).min() < recall:
            index = replace(
                index, probes=min(ceil(index.probes * 1.25), num_centroids**2)
            )
        return index

    @property
    def width(self) -> int:
        return 2 * self.centres.shape[2]

    def centre(self, list_ids: np.ndarray) -> np.ndarray:
        first_idx, second_idx = np.divmod(list_ids, self.centres.shape[1])
        halves = np.stack(
            [self.centres[0, first_idx], self.centres[1, second_idx]], axis=-1
        )
        return halves.reshape(-1, self.width)

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list IDs to probe per vector, nearest first. The first is its assigned list."""
        num_centroids = self.centres.shape[1]
        # The list formed by the i-th and j-th nearest centroids is at best the (i * j)-th nearest.
        ranks = np.arange(1, min(self.probes, num_centroids) + 1)
        candidate_ranks = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        results = []
        for batch in _steps(vectors, max(num_centroids, len(candidate_ranks[0]))):
            list_ids, total_distances = 0, 0
            for half, centroids, half_ranks in zip(
                _split_subspaces(batch, 2), self.centres, candidate_ranks
            ):
                distances = _squared_distances(half, centroids)
                centroid_ids = np.argsort(distances, axis=1, kind="stable")[
                    :, half_ranks
                ]
                list_ids = list_ids * num_centroids + centroid_ids
                total_distances = total_distances + np.take_along_axis(
                    distances, centroid_ids, axis=1
                )
            nearest = np.argsort(total_distances, axis=1, kind="stable")[
                :, : self.probes
            ]
            results.append(np.take_along_axis(list_ids, nearest, axis=1))
        return np.concatenate(results)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and L2 reconstruction error."""
        codes, squared_error = [], 0
        for subvectors, codewords in zip(
            _split_subspaces(residuals, NUM_SUBSPACES), self.codewords
        ):
            codes.append(_nearest_centroids(subvectors, codewords))
            squared_error = squared_error + np.square(
                subvectors - codewords[codes[-1]]
            ).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_error)

    def squared_distances(self, codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Compute asymmetric squared distances from PQ codes (rows) to exact residuals (columns)."""
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        for subvectors, codewords, code in zip(
            _split_subspaces(residuals, NUM_SUBSPACES), self.codewords, codes.T
        ):
            distances += _squared_distances(codewords, subvectors)[code]
        return distances


def _split_subspaces(vectors: np.ndarray, count: int) -> list[np.ndarray]:
    """Assign dimensions to ``count`` subspaces round-robin, so that padding is spread evenly."""
    return [
        np.ascontiguousarray(vectors[:, offset::count], np.float32)
        for offset in range(count)
    ]


def _steps(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * cells_per_row // _MAX_BATCH_CELLS + 1)


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    # Append two dimensions so that a single matrix product also adds the squared norms.
    left = np.column_stack(
        [-2 * rows, np.square(rows).sum(axis=1), np.ones_like(rows[:, 0])]
    )
    right = np.column_stack(
        [columns, np.ones_like(columns[:, 0]), np.square(columns).sum(axis=1)]
    )
    return left @ right.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Omit each point's own squared norm, which does not affect the argmin.
    augmented = np.column_stack([-2 * centroids, np.square(centroids).sum(axis=1)]).T
    batches = _steps(
        np.column_stack([points, np.ones_like(points[:, 0])]), len(centroids)
    )
    return np.concatenate([(batch @ augmented).argmin(axis=1) for batch in batches])


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    centroids, cost = points[:count].copy(), np.inf
    while True:
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        prev_cost = cost
        cost = np.square(points - centroids[labels]).sum()
        if cost >= prev_cost * (1 - _TOLERANCE):
            return centroids


def _rotate_towards(
    vectors: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards its target until its similarity to the original is ``cosine``."""
    orthogonal = targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-3)
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal
