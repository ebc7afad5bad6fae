"""Training state and histogram-based tree growth for a single gradient-boosted model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from twofold.errors import InputError
from twofold.learners.bins import Bins
from twofold.learners.training_data import TrainingSet
from twofold.models.trees import NODE_SCHEMA, gather

# A leaf's position must fit in one byte.
MAX_DEPTH = 8

# Indices of the statistics that a histogram accumulates per bin and leaf.
ROWS, RESIDUAL, CURVATURE = SUMS = range(3)

MIN_GAIN = 1e-18
MIN_HESSIAN = 1e-12

# Maximum number of leaf combinations for trees that share one lookup table.
MAX_JOINT_LEAF_VALUES = 1 << 12


class Split(NamedTuple):
    """Rows go right if their bin in ``column`` exceeds ``bin``, or equals it if categorical."""

    column: int
    bin: int
    is_category: bool


@dataclass
class LevelOrderTree:
    """A tree stored in level order, where position ``k`` has children ``2k`` and ``2k + 1``.

    At a position without a split, all rows go left. ``totals`` holds each leaf's histogram sums,
    and ``steps`` holds its contribution to the log-odds.
    """

    levels: list[dict[int, Split]] = field(default_factory=list)
    totals: np.ndarray | None = None
    steps: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def positions(self, binned: np.ndarray) -> np.ndarray:
        """Return each row's leaf position. ``binned`` has shape (raw columns, rows)."""
        position = np.zeros(binned.shape[1], np.uint8)
        for splits in self.levels:
            child_position = position + position
            for split_position, (column, split_bin, is_category) in splits.items():
                goes_right = (
                    binned[column] == split_bin
                    if is_category
                    else binned[column] > split_bin
                )
                if splits is not self.levels[0]:
                    goes_right &= position == split_position
                child_position += goes_right.view(np.uint8)
            position = child_position
        return position

    @property
    def smaller_leaves(self) -> np.ndarray:
        """The position of the leaf with fewer rows in each sibling pair."""
        left_counts, right_counts = self.totals[ROWS].reshape(-1, 2).T
        return 2 * np.arange(len(left_counts)) + (right_counts <= left_counts)


def add_leaf_values(
    margin: np.ndarray, trees: Sequence[LevelOrderTree], binned: np.ndarray
) -> np.ndarray:
    """Return ``margin`` plus the leaf values that ``trees`` predict for the rows of ``binned``."""
    pending_trees = list(trees)
    while pending_trees:
        joint_values = np.zeros(1)
        joint_index = np.zeros(len(margin), np.uint16)
        while (
            pending_trees
            and len(joint_values) * len(pending_trees[0].steps) <= MAX_JOINT_LEAF_VALUES
        ):
            tree = pending_trees.pop(0)
            joint_index += tree.positions(binned) * np.uint16(len(joint_values))
            joint_values = np.add.outer(tree.steps, joint_values).ravel()
        margin = margin + gather(joint_values, joint_index)
    return margin


class Booster:
    """Track the ``finished`` trees and the ``growing`` tree until ``n_trees`` are built."""

    def __init__(
        self, training_set: TrainingSet, learning_rate: float, depth: int, n_trees: int
    ):
        if min(learning_rate, depth, n_trees) <= 0 or depth > MAX_DEPTH:
            raise InputError(
                f"Boosting settings must be positive, and depth at most {MAX_DEPTH}."
            )
        self.training_set = training_set
        self.bins = Bins(training_set)
        self.learning_rate = learning_rate
        self.depth = depth
        self.n_trees = n_trees
        self.prior = math.log(training_set.class_rows[1] / training_set.class_rows[0])
        self.finished: list[LevelOrderTree] = []
        self.growing: LevelOrderTree | None = LevelOrderTree()
        self._parents: np.ndarray | None = None
        self._root_rows: np.ndarray | None = None

        # A histogram concatenates the bins of all columns.
        sizes = self.bins.sizes
        self._column = np.repeat(np.arange(len(sizes)), sizes)
        self._bin = np.concatenate([np.arange(size) for size in sizes])
        self._is_category = ~np.isin(self._column, list(self.bins.edges))

    @property
    def counts_rows(self) -> bool:
        """Whether the next histogram must count rows. Later roots reuse the first root's counts."""
        return not self.finished or bool(self.growing and self.growing.levels)

    def advance(self, sums: np.ndarray) -> None:
        """Add a level to the growing tree, given the histogram of its root or its smaller leaves.

        The larger leaves are derived by histogram subtraction: parent minus sibling.
        """
        tree = self.growing
        histogram = sums.reshape(len(SUMS), len(self._bin), -1)
        if tree.levels:
            siblings = np.repeat(self._parents - histogram, 2, axis=2)
            siblings[..., tree.smaller_leaves] = histogram
            histogram = siblings
        elif self.counts_rows:
            self._root_rows = histogram[ROWS]
        else:
            histogram[ROWS] = self._root_rows
        self._add_level(tree, histogram)
        self._parents = histogram
        if len(tree.levels) == self.depth:
            self.finished.append(tree)
            self.growing = (
                LevelOrderTree() if len(self.finished) < self.n_trees else None
            )

    def _add_level(self, tree: LevelOrderTree, histogram: np.ndarray) -> None:
        """Split each leaf at the bin that most reduces the squared error of the residuals."""
        leaf_totals = histogram[:, self._column == 0].sum(axis=1, keepdims=True)
        suffix_sums = leaf_totals * (self._column[:, None] + 1) - histogram.cumsum(
            axis=1
        )
        right = np.where(self._is_category[:, None], histogram, suffix_sums)
        left = leaf_totals - right
        count_product = left[ROWS] * right[ROWS]
        contrast = left[RESIDUAL] * right[ROWS] - right[RESIDUAL] * left[ROWS]
        gain = contrast**2 / np.where(
            count_product > 0, count_product * leaf_totals[ROWS] ** 2, np.inf
        )

        # Break ties by lowest index, with a tolerance so that summation order does not matter.
        best_bins = (gain >= gain.max(axis=0) * (1 - 1e-9)).argmax(axis=0)
        leaves = np.arange(len(best_bins))
        should_split = gain[best_bins, leaves] > MIN_GAIN
        tree.levels.append(
            {int(leaf): self._split(best_bins[leaf]) for leaf in leaves[should_split]}
        )

        right_totals = right[:, best_bins, leaves] * should_split
        tree.totals = np.stack(
            [leaf_totals[:, 0] - right_totals, right_totals], axis=2
        ).reshape(len(SUMS), -1)
        newton_step = tree.totals[RESIDUAL] / np.maximum(
            tree.totals[CURVATURE], MIN_HESSIAN
        )
        tree.steps = self.learning_rate * newton_step

    def _split(self, index: int) -> Split:
        return Split(
            *(
                values[index].item()
                for values in (self._column, self._bin, self._is_category)
            )
        )

    def nodes(self, n_trees: int) -> pa.Table:
        """Return the first ``n_trees`` trees as a node table."""
        nodes = [
            {"tree_no": tree_no, **node}
            for tree_no, tree in enumerate(self.finished[:n_trees])
            for node in self._subtree(tree, level=0, position=0, node_no=0)
        ]
        return pa.Table.from_pylist(nodes, NODE_SCHEMA)

    def _subtree(
        self, tree: LevelOrderTree, level: int, position: int, node_no: int
    ) -> Iterator[dict]:
        """Yield a node and its descendants. Impurity is the between-leaf variance of the residuals."""
        while level < self.depth and position not in tree.levels[level]:
            level, position = level + 1, 2 * position
        n_leaves = 1 << (self.depth - level)
        counts, residuals, _ = tree.totals[
            :, position * n_leaves : (position + 1) * n_leaves
        ]
        between_sum_sq = (
            residuals**2 @ (1 / np.maximum(counts, 1))
            - residuals.sum() ** 2 / counts.sum()
        )
        node = {
            "node_no": node_no,
            "weight": counts.sum(),
            "impurity": max(between_sum_sq, 0) / counts.sum(),
        }
        if level == self.depth:
            value = tree.steps[position] / self.learning_rate
            yield dict(
                node,
                feature_no=-1,
                threshold=0,
                left_no=-1,
                right_no=-1,
                leaf_value=value,
            )
            return
        column, split_bin, is_category = tree.levels[level][position]
        feature_indices = self.bins.encoding.members[self.bins.encoding.columns[column]]
        yield dict(
            node,
            feature_no=feature_indices[split_bin if is_category else 0],
            threshold=0.5 if is_category else self.bins.edges[column][split_bin],
            left_no=2 * node_no + 1,
            right_no=2 * node_no + 2,
            leaf_value=0,
        )
        for side in (0, 1):
            yield from self._subtree(
                tree, level + 1, 2 * position + side, 2 * node_no + 1 + side
            )
