"""Cover trees over integer points, for nearest-centre assignment without a brute-force comparison with every centre.

Each node is represented by one of the points. Its children cover its points within a radius that shrinks by a fixed
factor, and are separated by more than that radius; the first child reuses the node's representative point. Points are
stored so that each subtree is a contiguous range, which lets prefix sums give any subtree's total in one subtraction.

Multiple trees, one per point set, are built and searched together, level by level.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tradequay.llm.batches import lengths_to_offsets, concat_ranges

LEAF_SIZE = 8

# Pruning compares floating-point square roots, so a centre is pruned only if it exceeds the bound by this factor.
_ROUNDING_TOLERANCE = 1 + 1e-9


class ClusterAssignment(NamedTuple):
    """Contiguous ranges of a forest's points, each with the centre that is nearest to every point in the range."""

    start: np.ndarray
    size: np.ndarray
    centre: np.ndarray
    """Global centre index across all trees: ``tree * centres_per_tree + index``."""
    comparisons: int
    """Number of point-to-centre distances computed."""


@dataclass(frozen=True)
class CoverForest:
    """Cover trees in flat arrays. Roots come first, siblings are contiguous, and a node's representative is at ``start``."""

    points: np.ndarray
    origin: np.ndarray
    """Original index of each stored point within its point set."""
    start: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    """Squared radius: the maximum squared distance from a node's representative to any point in its subtree."""
    child_count: np.ndarray

    @classmethod
    def build(cls, point_sets: np.ndarray, leaf_points: int = LEAF_SIZE) -> CoverForest:
        """Build one tree per point set. ``point_sets`` has shape (trees, points, dimensions), with at least one point."""
        n_trees, n_points, n_dims = point_sets.shape
        points = point_sets.reshape(n_trees * n_points, n_dims).astype(np.int64)
        origin = np.tile(np.arange(n_points), n_trees)
        start = np.arange(n_trees) * n_points
        size = np.full(n_trees, n_points)
        sq_dists = _squared_norms(points - np.repeat(points[start], size, axis=0))
        levels = []
        while len(start):
            sq_radius = np.maximum.reduceat(sq_dists, lengths_to_offsets(size)[:-1])
            split_mask = (size > leaf_points) & (sq_radius > 0)
            indices = concat_ranges(start[split_mask], size[split_mask])
            parent = np.repeat(np.flatnonzero(split_mask), size[split_mask])
            child_indices, sq_dists = _assign_to_children(
                points[indices],
                parent,
                sq_dists[np.repeat(split_mask, size)],
                sq_radius[parent] // 2,
            )
            order = np.argsort(child_indices, kind="stable")
            points[indices], origin[indices], sq_dists = (
                points[indices[order]],
                origin[indices[order]],
                sq_dists[order],
            )
            child_starts = _run_starts(child_indices[order])
            levels.append(
                (
                    start,
                    size,
                    sq_radius,
                    np.bincount(parent[child_starts], minlength=len(start)),
                )
            )
            start = indices[child_starts]
            size = np.diff(child_starts, append=len(indices))
        return cls(points, origin, *map(np.concatenate, zip(*levels)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        downcast = {
            name: array.astype(np.min_scalar_type(-1 - abs(array).max()))
            for name, array in vars(self).items()
        }
        np.savez(buffer, **downcast)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverForest:
        return cls(
            **{
                name: array.astype(np.int64)
                for name, array in np.load(io.BytesIO(data)).items()
            }
        )

    def assign(self, centres: np.ndarray) -> ClusterAssignment:
        """Assign each point to the nearest of its tree's ``centres``, breaking ties by lowest index.

        If a node's representative is closer to one centre than to another by more than twice the node's radius, then
        by the triangle inequality every point in its subtree is closer to that centre too. A node with one candidate
        centre left is assigned as a whole. Other nodes pass their remaining candidates to their children, so points
        are compared individually only in leaves.
        """
        n_trees, n_centres, n_dims = centres.shape
        centres = centres.reshape(n_trees * n_centres, n_dims)
        first_child = n_trees + lengths_to_offsets(self.child_count)[:-1]
        nodes = np.arange(n_trees)
        candidates = _CandidateCentres(
            np.arange(n_trees * n_centres), np.full(n_trees, n_centres)
        )
        assigned_ranges, comparisons = [], 0
        while len(nodes):
            start, size = self.start[nodes], self.size[nodes]
            sq_dists, min_sq_dists, nearest = candidates.compare(
                self.points[start], centres
            )
            prune_bound = (
                np.sqrt(min_sq_dists) + 2 * np.sqrt(self.reach[nodes])
            ) ** 2 * _ROUNDING_TOLERANCE
            candidates = candidates.keep(
                sq_dists <= np.repeat(prune_bound, candidates.counts)
            )
            is_resolved = (candidates.counts == 1) | (self.reach[nodes] == 0)
            assigned_ranges.append(
                (start[is_resolved], size[is_resolved], nearest[is_resolved])
            )

            child_counts = np.where(is_resolved, 0, self.child_count[nodes])
            leaf_sizes = np.where(is_resolved | (child_counts > 0), 0, size)
            indices = concat_ranges(start, leaf_sizes)
            leaf_candidates = candidates.repeat(leaf_sizes)
            assigned_ranges.append(
                (
                    indices,
                    np.ones_like(indices),
                    leaf_candidates.compare(self.points[indices], centres)[2],
                )
            )
            comparisons += len(sq_dists) + len(leaf_candidates.centres)
            nodes = concat_ranges(first_child[nodes], child_counts)
            candidates = candidates.repeat(child_counts)
        return ClusterAssignment(
            *map(np.concatenate, zip(*assigned_ranges)), comparisons
        )

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return, per tree and centre, the componentwise sum of the assigned points followed by their count."""
        n_trees, n_centres, n_dims = centres.shape
        prefix_sums = np.zeros((len(self.points) + 1, n_dims), np.int64)
        np.cumsum(self.points, axis=0, out=prefix_sums[1:])
        start, size, centre, _ = self.assign(centres)
        totals = np.zeros((n_trees * n_centres, n_dims + 1), np.int64)
        np.add.at(
            totals,
            centre,
            np.column_stack([prefix_sums[start + size] - prefix_sums[start], size]),
        )
        return totals.reshape(n_trees, n_centres, n_dims + 1)

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre index and squared distance to it, per tree and in the original point order."""
        n_trees, n_centres, n_dims = centres.shape
        start, size, centre, _ = self.assign(centres)
        indices, (tree, centre_index) = concat_ranges(start, size), np.divmod(
            np.repeat(centre, size), n_centres
        )
        result = np.empty((2, n_trees, len(self.points) // n_trees), np.int64)
        result[:, tree, self.origin[indices]] = centre_index, _squared_norms(
            self.points[indices] - centres[tree, centre_index]
        )
        return result[0], result[1]


class _CandidateCentres(NamedTuple):
    """The unpruned centres for a batch of nodes or points. Each has at least one, listed in ascending order."""

    centres: np.ndarray
    counts: np.ndarray

    def compare(
        self, points: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's squared distances to its candidates, their minimum, and the first centre at that minimum."""
        offsets = lengths_to_offsets(self.counts)[:-1]
        sq_dists = _squared_norms(
            np.repeat(points, self.counts, axis=0) - centres.take(self.centres, axis=0)
        )
        min_sq_dists = np.minimum.reduceat(sq_dists, offsets)
        nearest_centres = np.where(
            sq_dists == np.repeat(min_sq_dists, self.counts), self.centres, len(centres)
        )
        return sq_dists, min_sq_dists, np.minimum.reduceat(nearest_centres, offsets)

    def keep(self, mask: np.ndarray) -> _CandidateCentres:
        return _CandidateCentres(
            self.centres[mask],
            np.add.reduceat(mask, lengths_to_offsets(self.counts)[:-1], dtype=np.int64),
        )

    def repeat(self, repeats: np.ndarray) -> _CandidateCentres:
        offsets = np.repeat(lengths_to_offsets(self.counts)[:-1], repeats)
        counts = np.repeat(self.counts, repeats)
        return _CandidateCentres(self.centres[concat_ranges(offsets, counts)], counts)


def _assign_to_children(
    points: np.ndarray,
    parent: np.ndarray,
    sq_dists: np.ndarray,
    max_sq_dists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per point, the index of the child that covers it within ``max_sq_dists`` and the squared distance to it.

    ``sq_dists`` initially holds the squared distances to the parent's representative. Each iteration promotes every
    parent's first uncovered point to a child.
    """
    child_indices = _run_start_per_element(parent)
    uncovered = np.flatnonzero(sq_dists > max_sq_dists)
    while len(uncovered):
        child_indices[uncovered] = new_children = uncovered[
            _run_start_per_element(parent[uncovered])
        ]
        sq_dists[uncovered] = new_sq_dists = _squared_norms(
            points.take(uncovered, axis=0) - points.take(new_children, axis=0)
        )
        uncovered = uncovered[new_sq_dists > max_sq_dists[uncovered]]
    return child_indices, sq_dists


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _run_start_per_element(values: np.ndarray) -> np.ndarray:
    starts = _run_starts(values)
    return np.repeat(starts, np.diff(starts, append=len(values)))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
