"""A balanced, array-backed kd-tree for low-dimensional points."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A kd-tree where node n routes a point to 2n + 1 if it exceeds ``cuts[n]`` on ``axes[n]``, otherwise to 2n.

    The root is node 1. ``low`` and ``high`` are the corners of the leaf bounding boxes, which cover the whole space.
    """

    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build a tree of the given ``depth``, splitting each node at the median of the axis with the widest range."""
        leaf_count = 1 << depth
        axes = np.zeros(leaf_count, np.intp)
        thresholds = np.zeros(leaf_count)
        low, high = (
            np.full((2 * leaf_count, points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        points_by_node = {1: points}
        for node in range(1, leaf_count):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = np.ptp(node_points, axis=0).argmax()
                thresholds[node] = np.median(node_points[:, axes[node]])
            axis = axes[node]
            left = 2 * node
            right = 2 * node + 1
            is_right = node_points[:, axis] > thresholds[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~is_right],
                node_points[is_right],
            )
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = min(high[node, axis], thresholds[node])
            low[right, axis] = max(low[node, axis], thresholds[node])
        return cls(axes, thresholds, low[leaf_count:], high[leaf_count:])

    @property
    def leaf_count(self) -> int:
        return len(self.axes)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.leaf_count.bit_length() - 1):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes - self.leaf_count

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        axis_distances = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.einsum("ij,ij->i", axis_distances, axis_distances)


class PointIndex:
    """An index of points grouped by kd-tree leaf, for incremental nearest-neighbour search."""

    def __init__(self, points: np.ndarray, leaf_rows: int = 128, first_batch: int = 64):
        self._tree = KdTree.build(points, (len(points) // leaf_rows).bit_length())
        self._first_batch = first_batch
        leaf_ids = self._tree.leaves_of(points)
        sort_order = np.argsort(leaf_ids, kind="stable")
        self._rows = np.split(
            sort_order,
            np.searchsorted(leaf_ids[sort_order], np.arange(1, self._tree.leaf_count)),
        )
        self._points = [points[row_indices] for row_indices in self._rows]

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield growing batches of (row indices, squared distances, lower bound on remaining squared distances).

        Leaves are visited in order of bounding box distance. A row is yielded only when no unvisited leaf can
        contain a closer one.
        """
        leaf_distances = self._tree.gaps(point)
        unvisited = np.argsort(leaf_distances).tolist()
        candidates = np.empty(0, np.intp)
        distances = np.empty(0)
        leaf_count, batch_size = 1, self._first_batch
        while unvisited or len(candidates):
            leaves, unvisited = unvisited[:leaf_count], unvisited[leaf_count:]
            if leaves:
                deltas = np.concatenate([self._points[leaf] for leaf in leaves]) - point
                candidates = np.concatenate(
                    [candidates, *(self._rows[leaf] for leaf in leaves)]
                )
                distances = np.concatenate(
                    [distances, np.einsum("ij,ij->i", deltas, deltas)]
                )
            distance_bound = leaf_distances[unvisited[0]] if unvisited else np.inf
            if np.count_nonzero(distances <= distance_bound) > batch_size:
                distance_bound = np.partition(distances, batch_size)[batch_size]
            within_bound = distances <= distance_bound
            yield candidates[within_bound], distances[within_bound], distance_bound
            candidates = candidates[~within_bound]
            distances = distances[~within_bound]
            leaf_count = 8 * leaf_count
            batch_size = 3 * batch_size
