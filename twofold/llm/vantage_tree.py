"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from twofold.llm.texts import sizes_to_offsets, concat_ranges, mix64

LEAF_SIZE = 32
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 20


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int16)


def required_depth(n_points: int, leaf_size: int) -> int:
    """Return the binary tree depth needed to split ``n_points`` into leaves of at most ``leaf_size``."""
    return (max(n_points - 1, 0) // leaf_size).bit_length()


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree stored by level. Points within a node's radius go to its left child."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> VantageTree:
        """Build a tree, picking each node's vantage point by hash and its radius to balance the split."""
        points = points[np.argsort(mix64(points.view(np.uint64)))]
        node, levels = np.zeros(len(points), np.int64), []
        for level in range(depth):
            vantage_points = np.zeros(1 << level, np.int64)
            nonempty_nodes, first_idx = np.unique(node, return_index=True)
            vantage_points[nonempty_nodes] = points[first_idx]
            distances = hamming_distance(points, vantage_points[node])
            counts = np.bincount(node * 65 + distances, minlength=65 << level).reshape(
                -1, 65
            )
            counts = counts.cumsum(axis=1)
            radii = np.abs(2 * counts - counts[:, -1:]).argmin(axis=1).astype(np.int16)
            levels.append((vantage_points, radii))
            node = 2 * node + (distances > radii[node])
            # Move used vantage points to the end: reusing one would give a shell too thin to prune.
            order = np.concatenate(
                [np.delete(np.arange(len(points)), first_idx), first_idx]
            )
            points, node = points[order], node[order]
        return cls(levels)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf each point belongs to."""
        return self.reach(points, 0)[1]

    def reach(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every leaf that the triangle inequality cannot prune."""
        index = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        for vantage_points, radii in self.levels:
            margin = hamming_distance(points[index], vantage_points[node]) - radii[node]
            child_mask = np.column_stack(
                [margin <= max_distance, margin > -max_distance]
            )
            row, child = np.nonzero(child_mask)
            index, node = index[row], 2 * node[row] + child
        return index, node


class HammingIndex:
    """Index of fingerprints grouped by vantage-point tree leaf, for exact range queries."""

    def __init__(self, points: np.ndarray) -> None:
        self.tree = VantageTree.fit(points, required_depth(len(points), LEAF_SIZE))
        leaf_ids = self.tree.homes(points)
        self.order = np.argsort(leaf_ids, kind="stable")
        self.points = points[self.order]
        self.bounds = sizes_to_offsets(
            np.bincount(leaf_ids, minlength=1 << len(self.tree.levels))
        )

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and point indices of all pairs within ``max_distance``, in bounded batches."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            rows, leaf_ids = self.tree.reach(batch, max_distance)
            sizes = self.bounds[leaf_ids + 1] - self.bounds[leaf_ids]
            split_indices = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIR_BATCH_SIZE)) + 1
            )
            for chunk in np.split(np.arange(len(leaf_ids)), split_indices):
                query_idx = np.repeat(rows[chunk], sizes[chunk])
                point_idx = concat_ranges(self.bounds[leaf_ids[chunk]], sizes[chunk])
                is_match = (
                    hamming_distance(batch[query_idx], self.points[point_idx])
                    <= max_distance
                )
                yield start + query_idx[is_match], self.order[point_idx[is_match]]
