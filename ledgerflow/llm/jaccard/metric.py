"""Recursive, in-memory similarity join for the sets within a single task."""

from fractions import Fraction

import numpy as np

from ledgerflow.llm.arrays import concat_ranges

# Widen distance bounds to allow for floating-point error. Links use exact integer arithmetic.
TOLERANCE = 1e-9

_LEAF_SETS = 64
_PIVOTS = 8
_BLOCK_COLUMNS = 4096


class SetSpace:
    """A Jaccard metric space of non-empty sets, stored as a flat array delimited by ``offsets``."""

    def __init__(
        self, elements: np.ndarray, offsets: np.ndarray, similarity: Fraction
    ) -> None:
        universe, self._elements = np.unique(elements, return_inverse=True)
        self._universe = len(universe)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._similarity = similarity
        self._radius = float(1 - similarity) + TOLERANCE

    def _entries(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(set_ids)), self._sizes[set_ids])
        return (
            rows,
            self._elements[concat_ranges(self._starts[set_ids], self._sizes[set_ids])],
        )

    def _exact_links(self, set_ids: np.ndarray) -> np.ndarray:
        """Compare all pairs, using blockwise incidence matrix products over the shared elements."""
        rows, elements = self._entries(set_ids)
        is_shared = np.bincount(elements, minlength=self._universe) > 1
        shared_mask = is_shared[elements]
        rows = rows[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[elements[shared_mask]]
        intersection = np.zeros((len(set_ids), len(set_ids)), np.int64)
        for start in range(0, is_shared.sum(), _BLOCK_COLUMNS):
            in_block = (columns >= start) & (columns < start + _BLOCK_COLUMNS)
            block = np.zeros(
                (len(set_ids), columns[in_block].max() - start + 1), np.float32
            )
            block[rows[in_block], columns[in_block] - start] = 1
            intersection += (block @ block.T).astype(np.int64)
        union = np.add.outer(self._sizes[set_ids], self._sizes[set_ids]) - intersection
        return (
            intersection * self._similarity.denominator
            >= union * self._similarity.numerator
        )

    def _pivot_distances(self, set_ids: np.ndarray) -> np.ndarray:
        """Return one row of distances per pivot, choosing pivots by farthest-first traversal."""
        rows, elements = self._entries(set_ids)
        sizes = self._sizes[set_ids]
        distances = []
        pivot = 0
        for _ in range(_PIVOTS):
            in_pivot = np.zeros(self._universe, bool)
            in_pivot[elements[rows == pivot]] = True
            intersection = np.bincount(rows, in_pivot[elements])
            distances.append(1 - intersection / (sizes + sizes[pivot] - intersection))
            pivot = np.min(distances, axis=0).argmax()
        return np.array(distances)

    def _regions(self, set_ids: np.ndarray) -> list[np.ndarray]:
        """Partition sets into Voronoi regions, each extended with nearby sets of later regions."""
        distances = self._pivot_distances(set_ids)
        nearest_pivot = distances.argmin(axis=0)
        min_distance = distances.min(axis=0)
        regions = []
        for pivot in np.unique(nearest_pivot):
            extent = min_distance[nearest_pivot == pivot].max()
            distance_bound = np.minimum(
                min_distance + 2 * self._radius, extent + self._radius
            )
            regions.append(
                set_ids[(nearest_pivot >= pivot) & (distances[pivot] <= distance_bound)]
            )
        return regions

    def links(self) -> np.ndarray:
        """Return the symmetric adjacency matrix of similar sets, excluding self-links.

        Regions are split recursively while that saves comparisons, then joined by brute force.
        """
        adjacency = np.zeros((len(self._sizes),) * 2, bool)
        pending = [np.arange(len(self._sizes))]
        while pending:
            set_ids = pending.pop()
            regions = self._regions(set_ids) if len(set_ids) > _LEAF_SETS else [set_ids]
            if sum(len(region) ** 2 for region in regions) < len(set_ids) ** 2:
                pending += regions
            else:
                adjacency[np.ix_(set_ids, set_ids)] = self._exact_links(set_ids)
        np.fill_diagonal(adjacency, False)
        return adjacency


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        np.minimum.at(new_roots, roots, new_roots.copy())
        if np.array_equal(new_roots := new_roots[new_roots], roots):
            return roots
        roots = new_roots
