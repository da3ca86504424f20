"""Codebooks for an inverted multi-index, with multi-sequence traversal of their centroid pairs."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

KMEANS_ITERATIONS = 15


class Codebooks(NamedTuple):
    """Centroids for the `front` and `back` halves of unit vectors. A *cell* pairs one centroid from each codebook."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Fit up to `num_centroids` k-means centroids per half. `sample` must hold unit vectors in random order."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        """The total number of cells."""
        return len(self.front) * len(self.back)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each unit vector."""
        front_ids, back_ids = (
            distances.argmin(axis=1) for distances in self._distances(vectors)
        )
        return front_ids * len(self.back) + back_ids

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of their two centroids' summed squared distance to a unit vector.

        With each codebook sorted by distance, the sum is non-decreasing in both indices. The heap therefore only
        needs the next pair for each front centroid visited, regardless of the total number of cells.
        """
        distances = [half[0] for half in self._distances(query[None])]
        front_ids, back_ids = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        front_dists, back_dists = (np.sort(half).tolist() for half in distances)
        heap = [(front_dists[0] + back_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield front_ids[i] * len(back_ids) + back_ids[j]
            if j + 1 < len(back_ids):
                heapq.heappush(heap, (front_dists[i] + back_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(front_ids):
                heapq.heappush(heap, (front_dists[i + 1] + back_dists[0], i + 1, 0))

    def cells_before(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of each of `cells` in the traversal order for a unit vector."""
        front_dists, back_dists = self._distances(query[None])
        cell_dists = (front_dists.T + back_dists).ravel()
        return (cell_dists <= cell_dists[cells, None]).sum(axis=1) - 1

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _squared_distances(half, centroids)
            for half, centroids in zip(np.array_split(vectors, 2, 1), self)
        ]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances, omitting each point's squared norm since it does not affect centroid ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
