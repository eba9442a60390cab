"""A kd-tree over low-dimensional points, with leaves large enough to benefit from vectorised operations."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits at the median of the widest axis until a leaf has at most ``leaf_size`` points, or only identical ones.

    Node 0 is the root. A node's region is bounded by its ancestors' splits, so the leaves cover the whole space.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        unbounded = np.full(points.shape[1], np.inf)
        lows, highs = [-unbounded], [unbounded]
        self.members: dict[int, np.ndarray] = {}
        self._splits: dict[int, tuple[int, float, int]] = {}
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if (
                len(rows) <= leaf_size
                or not (widths := np.ptp(points[rows], axis=0)).any()
            ):
                self.members[node] = rows
                continue
            axis = int(widths.argmax())
            values = points[rows, axis]
            threshold = max(np.median(values), values[values > values.min()].min())
            left = len(lows)
            axis_mask = np.arange(len(widths)) == axis
            self._splits[node] = axis, threshold, left
            lows += [lows[node], np.where(axis_mask, threshold, lows[node])]
            highs += [np.where(axis_mask, threshold, highs[node]), highs[node]]
            stack += [
                (left, rows[values < threshold]),
                (left + 1, rows[values >= threshold]),
            ]
        self._lows = np.array(lows)
        self._highs = np.array(highs)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each point."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and node in self._splits:
                axis, threshold, left = self._splits[node]
                left_mask = points[rows, axis] < threshold
                stack += [(left, rows[left_mask]), (left + 1, rows[~left_mask])]
        return leaves

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """Lazily yield ``(squared distance, leaf)`` pairs in order of increasing distance from the point."""
        coordinates, frontier = point.tolist(), [(0.0, 0)]
        while frontier:
            distance, node = heapq.heappop(frontier)
            while node in self._splits:
                axis, threshold, left = self._splits[node]
                value = coordinates[axis]
                axis_distance = max(
                    self._lows[node, axis] - value, value - self._highs[node, axis], 0.0
                )
                node, far_child = (
                    (left, left + 1) if value < threshold else (left + 1, left)
                )
                heapq.heappush(
                    frontier,
                    (
                        float(distance - axis_distance**2 + (value - threshold) ** 2),
                        far_child,
                    ),
                )
            yield distance, node
