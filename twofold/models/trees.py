"""Vectorized decision tree traversal and leaf lookup for batches of encoded rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# Node table schema. Rows go left if their feature value is <= threshold; leaves have feature -1.
NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int64(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "left_no": pa.int64(),
        "right_no": pa.int64(),
        "weight": pa.float64(),
        "impurity": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
NODE_LINKS = ("tree_no", "node_no", "feature_no", "threshold", "left_no", "right_no")

# Low bits of a 64-bit key reserved for the node number; the high bits hold the tree number.
NODE_BITS = 46

# (row, tree) pairs traversed per batch: large enough to vectorize, small enough to fit in cache.
TRAVERSAL_BATCH_SIZE = 1 << 15
LEVELS_PER_CHECK = 4

MAX_MASKS = 1 << 22

# Root indices and the leaf each row reaches from each root, with shape (n_roots, n_rows).
ReachedLeaves = tuple[np.ndarray, np.ndarray]


def gather(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return ``values.flat[index]`` without bounds checks (2x faster). Indices must be valid."""
    return values.take(index, mode="wrap")


@dataclass(frozen=True)
class Trees:
    """Trees as arrays indexed by node table row. A leaf has feature -1 and is its own child.

    If ``ceiling`` is set, only values in ``(threshold, ceiling]`` go right.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    ceiling: np.ndarray | None = None

    @classmethod
    def of(cls, nodes: pa.Table) -> Trees:
        """Build trees from nodes in any order, treating nodes with missing children as leaves."""
        tree_prefix = nodes["tree_no"].to_numpy().astype(np.int64) << NODE_BITS
        keys, *child_keys = (
            tree_prefix + nodes[col].to_numpy()
            for col in ("node_no", "left_no", "right_no")
        )
        order = np.argsort(keys, kind="stable")
        children = order.take(
            np.searchsorted(keys[order], np.column_stack(child_keys)), mode="clip"
        )
        feature = nodes["feature_no"].to_numpy().astype(np.intp)
        leaves = np.flatnonzero((feature < 0) | (keys[children[:, 0]] != child_keys[0]))
        feature[leaves] = -1
        children[leaves] = leaves[:, None]
        is_root = np.ones(len(keys), bool)
        is_root[children[feature >= 0]] = False
        return cls(
            order[is_root[order]], feature, nodes["threshold"].to_numpy(), children
        )

    def by_column(
        self, column_indices: np.ndarray, category_codes: np.ndarray
    ) -> Trees:
        """Return equivalent trees for rows with one value or category code per raw column."""
        code = category_codes[self.feature]
        return replace(
            self,
            feature=np.where(self.feature < 0, -1, column_indices[self.feature]),
            threshold=np.where(code < 0, self.threshold, code - 0.5),
            ceiling=np.where(code < 0, np.inf, code + 0.5),
        )

    def goes_right(self, node: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return whether each feature value takes the right branch at its ``node``."""
        above = values > gather(self.threshold, node)
        return (
            above
            if self.ceiling is None
            else above & (values <= gather(self.ceiling, node))
        )

    def descend(
        self, rows: np.ndarray, roots: np.ndarray | None = None
    ) -> Iterator[ReachedLeaves]:
        """Traverse from ``roots`` (default: all), yielding batches of roots and reached leaves."""
        roots = self.roots if roots is None else roots
        batch_size = max(1, TRAVERSAL_BATCH_SIZE // max(len(rows), 1))
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for root_batch in np.split(roots, range(batch_size, len(roots), batch_size)):
            node, offsets = np.repeat(root_batch, len(rows)), np.tile(
                row_offsets, len(root_batch)
            )
            leaves, pair_idx = node.copy(), np.arange(node.size)
            while node.size:
                for _ in range(LEVELS_PER_CHECK):
                    values = gather(flat_values, offsets + gather(self.feature, node))
                    node = gather(
                        self.children, node + node + self.goes_right(node, values)
                    )
                leaves[pair_idx] = node
                active = np.flatnonzero(gather(self.feature, node) >= 0)
                node, offsets, pair_idx = (
                    gather(state, active) for state in (node, offsets, pair_idx)
                )
            yield root_batch, leaves.reshape(len(root_batch), len(rows))

    def sum_of(self, leaf_values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum each row's scalar or vector leaf values across all trees."""
        totals = np.zeros((len(rows), *leaf_values.shape[1:]))
        for _, leaves_by_tree in self.descend(rows):
            for leaves in leaves_by_tree:
                totals += leaf_values.take(leaves, axis=0)
        return totals


class LeafMasks:
    """Bitmask leaf lookup for small trees without traversal, based on Lucchese et al. (2015).

    Each leaf is one bit in its tree's mask. One lookup per feature finds the leaves that remain
    reachable in all trees at once; combining all features gives exactly one leaf per tree.
    """

    @classmethod
    def if_small(cls, trees: Trees, tree_ids: np.ndarray) -> LeafMasks | None:
        if np.count_nonzero(trees.feature >= 0) * len(trees.roots) > MAX_MASKS:
            return None
        max_leaves = int(np.bincount(tree_ids[trees.feature < 0]).max())
        return cls(trees, max_leaves) if max_leaves <= 64 else None

    def __init__(self, trees: Trees, max_leaves: int):
        self.dtype = np.min_scalar_type((1 << max_leaves) - 1)
        self.cuts = {
            feature: np.unique(trees.threshold[trees.feature == feature])
            for feature in np.unique(trees.feature[trees.feature >= 0])
        }
        self.excluded = {
            feature: np.zeros((len(thresholds) + 1, len(trees.roots)), self.dtype)
            for feature, thresholds in self.cuts.items()
        }
        self.leaf = np.zeros((len(trees.roots), max_leaves), np.intp)
        for tree_idx, root in enumerate(trees.roots):
            self._mark(trees, tree_idx, root, first_bit=0)

    def _mark(self, trees: Trees, tree_idx: int, node: int, first_bit: int) -> int:
        """Build leaf exclusion masks for the subtree at ``node`` and return the next free bit."""
        if (feature := trees.feature[node]) < 0:
            self.leaf[tree_idx, first_bit] = node
            return first_bit + 1
        mid_bit = self._mark(trees, tree_idx, trees.children[node, 0], first_bit)
        end_bit = self._mark(trees, tree_idx, trees.children[node, 1], mid_bit)
        first_right_bin = np.searchsorted(self.cuts[feature], trees.threshold[node]) + 1
        self.excluded[feature][:first_right_bin, tree_idx] |= (1 << end_bit) - (
            1 << mid_bit
        )
        self.excluded[feature][first_right_bin:, tree_idx] |= (1 << mid_bit) - (
            1 << first_bit
        )
        return end_bit

    def sum_of(self, leaf_values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        values = leaf_values[self.leaf]
        tree_offsets = np.arange(0, self.leaf.size, self.leaf.shape[1])
        bins = {
            idx: np.searchsorted(thresholds, rows[:, idx])
            for idx, thresholds in self.cuts.items()
        }
        totals = np.empty(len(rows))
        batch_size = max(1, TRAVERSAL_BATCH_SIZE // len(self.leaf))
        for start in range(0, len(rows), batch_size):
            row_slice = slice(start, start + batch_size)
            excluded = np.zeros((len(totals[row_slice]), len(self.leaf)), self.dtype)
            for feature, masks in self.excluded.items():
                excluded |= masks.take(bins[feature][row_slice], axis=0)
            leaf_idx = np.bitwise_count(excluded & ~(excluded + 1))
            # Accumulate in tree order so the result is bitwise identical to tree traversal.
            totals[row_slice] = gather(values, tree_offsets + leaf_idx).cumsum(axis=1)[
                :, -1
            ]
        return totals
