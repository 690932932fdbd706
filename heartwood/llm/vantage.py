"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of candidate vantage points evaluated per node.
CANDIDATES = 4


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


class _Node(NamedTuple):
    """Points within ``radius`` of ``vantage`` go to ``inside``, others to ``outside``. An int child is a leaf index."""

    vantage: np.uint64
    radius: int
    inside: "_Node | int"
    outside: "_Node | int"


class VantagePointTree:
    """An index of distinct fingerprints in bounded-size ``leaves``, tuned for searches within ``max_distance`` bits."""

    def __init__(self, points: np.ndarray, leaf_size: int, max_distance: int):
        self.leaves: list[np.ndarray] = []
        self._leaf_size = leaf_size
        self._reach = max_distance
        self._root = self._grow(np.sort(points))

    def _grow(self, points: np.ndarray) -> _Node | int:
        if len(points) <= self._leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        _, radius, vantage = min(
            self._best_cut(points, point)
            for point in points[:: -(-len(points) // CANDIDATES)]
        )
        is_inside = hamming_distances(points, vantage) <= radius
        return _Node(
            vantage,
            radius,
            self._grow(points[is_inside]),
            self._grow(points[~is_inside]),
        )

    def _best_cut(
        self, points: np.ndarray, vantage: np.uint64
    ) -> tuple[float, int, np.uint64]:
        """Return ``(cost, radius, vantage)`` for the split that minimises comparisons plus an imbalance penalty."""
        cdf = np.cumsum(np.bincount(hamming_distances(points, vantage))) / len(points)
        radii = np.arange(len(cdf) - 1)
        p_visit_inside = cdf[np.minimum(radii + self._reach, len(radii))]
        p_visit_outside = 1 - np.where(
            radii >= self._reach, cdf[np.maximum(radii - self._reach, 0)], 0
        )
        p_inside = cdf[:-1]
        costs = (
            p_inside * p_visit_inside
            + (1 - p_inside) * p_visit_outside
            + (p_inside - 0.5) ** 2
        )
        return costs.min(), int(costs.argmin()), vantage

    def visits(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf index, query indices)`` for each leaf to search, pruning with the triangle inequality."""
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if isinstance(node, int):
                yield node, query_indices
                continue
            dist = hamming_distances(queries[query_indices], node.vantage).astype(
                np.int16
            )
            sides = (node.inside, dist <= node.radius + max_distance), (
                node.outside,
                dist > node.radius - max_distance,
            )
            stack += (
                (child, query_indices[mask]) for child, mask in sides if mask.any()
            )
