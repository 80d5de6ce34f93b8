"""An R-tree of count vectors that finds candidate pairs of similar sets (Zhang et al., 2017).

Tokens are hashed into buckets, and each set is represented as a point of token counts per bucket.
Two sets share at most the smaller of their counts in each bucket, so the sum of these minima is an
upper bound on their overlap. The upper corner of a node's bounding box gives a bound for all points
in that node.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_NODE_CAPACITY = 16


def count_vector(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Count a set's 64-bit token hashes per bucket."""
    buckets = (tokens >> np.uint64(8)) % np.uint64(n_buckets)
    return np.bincount(buckets.astype(np.intp), minlength=n_buckets).astype(np.int32)


def is_similar(
    overlap: np.ndarray, sizes: np.ndarray, min_size: int, threshold: Fraction
) -> np.ndarray:
    """Check if sets of these sizes can reach a Jaccard threshold with one of at least ``min_size``."""
    union = sizes + np.maximum(min_size - overlap, 0)
    return overlap * threshold.denominator >= union * threshold.numerator


class _Node(NamedTuple):
    members: np.ndarray
    corner: np.ndarray
    least_size: int
    children: list["_Node"]


class CountTree:
    """An R-tree bulk-loaded top-down by splitting points along the widest dimension."""

    def __init__(self, points: np.ndarray, threshold: Fraction) -> None:
        self._points = points
        self._sizes = points.sum(axis=1)
        self._threshold = threshold
        self._root = self._pack(np.arange(len(points)))

    def surviving_pairs(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each point with the higher-indexed, differently labelled points that pass the bound.

        All points traverse the tree as one batch. The caller may merge labels while iterating, in
        which case the newly connected pairs are skipped.
        """
        stack = [(self._root, self._root.members)]
        while stack:
            node, queries = stack.pop()
            node_labels = labels[node.members]
            if (node_labels == node_labels[0]).all():
                queries = queries[labels[queries] != node_labels[0]]
            queries = self._within_reach(queries, node.corner, node.least_size)
            if not len(queries):
                continue
            stack.extend((child, queries) for child in node.children)
            for point in [] if node.children else node.members.tolist():
                candidates = queries[
                    (queries > point) & (labels[queries] != labels[point])
                ]
                candidates = self._within_reach(
                    candidates, self._points[point], self._sizes[point]
                )
                if len(candidates):
                    yield point, candidates

    def _within_reach(
        self, queries: np.ndarray, corner: np.ndarray, min_size: int
    ) -> np.ndarray:
        if not len(queries):
            return queries
        overlap = np.minimum(self._points[queries], corner).sum(axis=1)
        return queries[
            is_similar(overlap, self._sizes[queries], min_size, self._threshold)
        ]

    def _pack(self, members: np.ndarray) -> _Node:
        points, children = self._points[members], []
        corner = points.max(axis=0)
        if len(members) > _NODE_CAPACITY:
            split_dim = (corner - points.min(axis=0)).argmax()
            sorted_members = members[np.argsort(points[:, split_dim], kind="stable")]
            n_children = min(-(-len(members) // _NODE_CAPACITY), _NODE_CAPACITY)
            children = [
                self._pack(part) for part in np.array_split(sorted_members, n_children)
            ]
        return _Node(members, corner, self._sizes[members].min(), children)
