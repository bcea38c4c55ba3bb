"""Kd-trees over low-dimensional points, for spatial partitioning and nearest-neighbour search within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillcast.llm.texts import sizes_to_bounds, run_starts

_LEAF_ROWS = 64
_FIRST_BATCH, _LARGEST_BATCH = 32, 1024


def _box_distances(
    lower: np.ndarray, upper: np.ndarray, point: np.ndarray
) -> np.ndarray:
    axis_distances = np.maximum(np.maximum(lower - point, point - upper), 0)
    return np.einsum("ij,ij->i", axis_distances, axis_distances)


class KdTree(NamedTuple):
    """A complete kd-tree, stored as internal node splits in heap order and leaf bounding boxes."""

    axes: np.ndarray
    cuts: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point. The leaves cover the entire space."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.cuts).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        return _box_distances(self.lower, self.upper, point)


def build_tree(points: np.ndarray, depth: int) -> KdTree:
    """Build a kd-tree by splitting each node at the median of the axis with the largest range."""
    n_internal = (1 << depth) - 1
    axes = np.zeros(n_internal, np.int64)
    splits = np.zeros(n_internal)
    lower, upper = (
        np.full((2 * n_internal + 1, points.shape[1]), bound)
        for bound in (-np.inf, np.inf)
    )
    points_by_node = {0: points}
    for node in range(n_internal):
        node_points = points_by_node.pop(node)
        left = 2 * node + 1
        right = 2 * node + 2
        if len(node_points):
            axes[node] = np.ptp(node_points, axis=0).argmax()
            splits[node] = np.median(node_points[:, axes[node]])
        lower[[left, right]], upper[[left, right]] = lower[node], upper[node]
        upper[left, axes[node]] = lower[right, axes[node]] = splits[node]
        goes_right = node_points[:, axes[node]] > splits[node]
        points_by_node[left], points_by_node[right] = (
            node_points[~goes_right],
            node_points[goes_right],
        )
    return KdTree(axes, splits, lower[n_internal:], upper[n_internal:])


class PointIndex:
    """A spatial index of points grouped by kd-tree leaf, with a minimum bounding box per leaf."""

    def __init__(self, points: np.ndarray) -> None:
        leaves = build_tree(points, (len(points) // _LEAF_ROWS).bit_length()).leaves_of(
            points
        )
        self.rows = np.argsort(leaves, kind="stable")
        self.points = points[self.rows]
        self.starts = run_starts(leaves[self.rows])
        self.sizes = np.diff(self.starts, append=len(points))
        self.lower = np.minimum.reduceat(self.points, self.starts)
        self.upper = np.maximum.reduceat(self.points, self.starts)

    def _open(
        self, leaves: np.ndarray, point: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in ``leaves`` and their squared distances from ``point``."""
        bounds = sizes_to_bounds(self.sizes[leaves])
        indices = np.arange(bounds[-1]) + np.repeat(
            self.starts[leaves] - bounds[:-1], self.sizes[leaves]
        )
        deltas = self.points.take(indices, axis=0) - point
        return self.rows[indices], np.einsum("ij,ij->i", deltas, deltas)

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield row batches by increasing distance, each with a lower bound on later rows' squared distances.

        Leaves are visited nearest first. A point is yielded once no unvisited leaf can contain a closer one.
        """
        leaf_distances = _box_distances(self.lower, self.upper, point)
        leaves = np.argsort(leaf_distances)
        n_visited = 0
        batch_size = _FIRST_BATCH
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while n_visited < len(leaves):
            new_rows, new_distances = self._open(
                leaves[n_visited : 4 * n_visited + 1], point
            )
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate([distances, new_distances])
            n_visited = 4 * n_visited + 1
            next_leaf_distance = (
                leaf_distances[leaves[n_visited]] if n_visited < len(leaves) else np.inf
            )
            ready = np.flatnonzero(distances <= next_leaf_distance)
            ready = ready[np.argsort(distances[ready])]
            while len(ready) > batch_size:
                yield rows[ready[:batch_size]], distances[ready[batch_size]]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, _LARGEST_BATCH)
            yield rows[ready], next_leaf_distance
            rows = rows[distances > next_leaf_distance]
            distances = distances[distances > next_leaf_distance]
