"""Geometry for nearest-neighbour search: k-d tree partitioning and distances for small point sets.

All distances in this module are squared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF = -1


@dataclass(frozen=True)
class Boxes:
    """A k-d tree whose leaves partition space into boxes. Node ``n`` routes values up to ``cut[n]``
    on ``axis[n]`` to node ``low_child[n]`` and the rest to node ``low_child[n] + 1``.
    """

    axis: np.ndarray
    cut: np.ndarray
    low_child: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, size: int) -> "Boxes":
        """Build a tree with about ``size`` points per box, and at least a quarter of that."""
        groups, nodes = [points], []
        while len(nodes) < len(groups):
            group, groups[len(nodes)] = groups[len(nodes)], None
            split = _find_median_split(group, size // 4) if len(group) > size else None
            if split is None:
                nodes.append((0, 0.0, _LEAF))
            else:
                axis, threshold = split
                nodes.append((axis, threshold, len(groups)))
                is_left = group[:, axis] <= threshold
                groups += [group[is_left], group[~is_left]]
        return cls(*map(np.array, zip(*nodes)))

    def __len__(self) -> int:
        return int((self.low_child == _LEAF).sum())

    def near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, box) indices for each point's own box and all boxes within its radius."""
        point = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        matches = [(point[:0], node[:0])]
        while len(point):
            is_leaf = self.low_child[node] == _LEAF
            matches.append((point[is_leaf], node[is_leaf]))
            point, node = point[~is_leaf], node[~is_leaf]
            offset = points[point, self.axis[node]] - self.cut[node]
            left_child = self.low_child[node]
            is_right = offset > 0
            crosses_split = offset**2 < radii[point]
            point = np.concatenate([point, point[crosses_split]])
            node = np.concatenate(
                [left_child + is_right, (left_child + ~is_right)[crosses_split]]
            )
        point, leaf = map(np.concatenate, zip(*matches))
        return point, np.cumsum(self.low_child == _LEAF, dtype=np.int32)[leaf] - 1

    def home(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, box) indices pairing each point with the box that contains it."""
        return self.near(points, np.zeros(len(points)))


def _find_median_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Find a near-median split on the widest axis that leaves enough points on both sides."""
    for axis in np.argsort(-np.ptp(points, axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        for side in ("left", "right"):
            left_size = np.searchsorted(values, values[len(values) // 2], side)
            if min_leaf_size <= left_size <= len(values) - min_leaf_size:
                return axis, values[left_size - 1]
    return None


def group_by_box(
    point: np.ndarray, box: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group (point, box) pairs by box, returning each box ID with its point indices."""
    order = np.argsort(box, kind="stable")
    box_ids, starts = np.unique(box[order], return_index=True)
    return zip(box_ids, np.split(point[order], starts[1:]))


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``count`` nearest points, unordered."""
    distances = np.zeros((len(queries), len(points)))
    for axis in range(points.shape[1]):
        distances += np.subtract.outer(queries[:, axis], points[:, axis]) ** 2
    nearest_idx = np.argpartition(distances, min(count, len(points)) - 1, axis=1)[
        :, :count
    ]
    return nearest_idx, np.take_along_axis(distances, nearest_idx, axis=1)
