"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Each node partitions its points by distance from a vantage point. By the triangle inequality, two points within
`radius` of each other differ by at most `radius` in that distance. Extending the inner branch `radius` past
the boundary therefore puts every close pair in a common branch, so no cross-branch comparisons are needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CANDIDATES = 6
_LEAF_POINTS = 256
_DISTANCES_PER_BATCH = 1 << 20


class Split(NamedTuple):
    vantage: np.uint64
    boundary: int
    radius: int

    def branches(
        self, points: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split `indices` into inner and outer branches. Points up to `radius` past the boundary go in both."""
        distances = np.bitwise_count(points[indices] ^ self.vantage)
        return (
            indices[distances <= self.boundary + self.radius],
            indices[distances > self.boundary],
        )


class ShardTree:
    """The upper levels of a tree, fitted on a sample, with one shard per leaf. Results are exact for any sample."""

    def __init__(self, sample: np.ndarray, radius: int, leaf_size: int):
        self._forks: dict[int, tuple[Split, int]] = {}
        stack = [(0, np.arange(len(sample)))]
        while stack:
            node, indices = stack.pop()
            if split := _find_best_split(sample[indices], radius, leaf_size):
                first_child = 2 * len(self._forks) + 1
                self._forks[node] = split, first_child
                stack += enumerate(split.branches(sample, indices), first_child)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to shards, yielding (shard id, point indices) pairs."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self._forks:
                yield node, indices
            elif len(indices):
                split, first_child = self._forks[node]
                stack += enumerate(split.branches(points, indices), first_child)


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within `radius` in bounded batches. The output may contain duplicate pairs."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        subset = points[indices]
        if split := _find_best_split(subset, radius, _LEAF_POINTS):
            stack += split.branches(points, indices)
            continue
        step = _DISTANCES_PER_BATCH // (len(subset) + 1) + 1
        for start in range(0, len(subset), step):
            a, b = np.nonzero(
                np.bitwise_count(subset[start : start + step, None] ^ subset[start:])
                <= radius
            )
            yield indices[start + a[a < b]], indices[start + b[a < b]]


def find_component_roots(points: np.ndarray, radius: int) -> np.ndarray:
    """Return the smallest index in each point's connected component, linking points within `radius`."""
    parent = np.arange(len(points))
    for a, b in find_pairs_within_radius(points, radius):
        while len(a):
            a = _find_roots(parent, a)
            b = _find_roots(parent, b)
            a, b = a[a != b], b[a != b]
            parent[np.maximum(a, b)] = np.minimum(a, b)
    return _find_roots(parent, np.arange(len(points)))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = ancestors
    return ancestors


def _find_best_split(points: np.ndarray, radius: int, leaf_size: int) -> Split | None:
    """Return the split that minimises comparisons, or None if the points fit in a leaf or no split saves enough."""
    if len(points) <= leaf_size:
        return None
    candidates = points[np.linspace(0, len(points) - 1, _CANDIDATES).astype(int)]
    counts = [
        np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + radius)
        for vantage in candidates
    ]
    cumulative_counts = np.cumsum(counts, axis=1)
    costs = (
        cumulative_counts[:, radius:] ** 2
        + (len(points) - cumulative_counts[:, :65]) ** 2
    )
    best, boundary = np.unravel_index(costs.argmin(), costs.shape)
    return (
        Split(candidates[best], int(boundary), radius)
        if costs.min() < 0.95 * len(points) ** 2
        else None
    )
