"""Linear, kernel and tree ensemble predictors. Each maps encoded rows to one output per row.

Outputs are bitwise identical regardless of how rows are batched. Identical rows therefore tie
exactly, as ranking metrics require.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twofold.models.trees import LeafMasks, Trees

# Use a fixed block size because rounding in matrix multiplication can vary with matrix shape.
KERNEL_BLOCK_ROWS = 384


def radial_kernel(rows: np.ndarray, points: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel ``exp(-gamma * squared distance)`` for each (row, point) pair."""
    exponent = rows @ (2 * gamma * points.T)
    exponent -= gamma * np.einsum("ij,ij->i", rows, rows)[:, None]
    exponent -= gamma * np.einsum("ij,ij->i", points, points)
    return np.exp(exponent, out=exponent)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


@dataclass(frozen=True)
class Linear:
    coefficients: np.ndarray
    intercept: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.intercept + np.einsum("ij,j->i", rows, self.coefficients)


@dataclass(frozen=True)
class Kernel:
    points: np.ndarray
    weights: np.ndarray
    gamma: float
    intercept: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        n_blocks = len(rows) // KERNEL_BLOCK_ROWS + 1
        padded = np.resize(rows, (n_blocks, KERNEL_BLOCK_ROWS, rows.shape[1]))
        kernels = (radial_kernel(block, self.points, self.gamma) for block in padded)
        sums = np.concatenate(
            [np.einsum("ij,j->i", kernel, self.weights) for kernel in kernels]
        )
        return self.intercept + sums[: len(rows)]


class Ensemble:
    """A tree ensemble from a node table: boosted if ``learning_rate`` is set, else a forest."""

    def __init__(
        self,
        nodes: pa.Table,
        intercept: float = 0.0,
        learning_rate: float | None = None,
    ):
        self.intercept = intercept
        self.learning_rate = learning_rate
        self.trees = Trees.of(nodes)
        self.leaf_value = nodes["leaf_value"].to_numpy()
        self._finder = (
            LeafMasks.if_small(self.trees, nodes["tree_no"].to_numpy()) or self.trees
        )

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.intercept + self.scaled(self._finder.sum_of(self.leaf_value, rows))

    def scaled(self, leaf_values: np.ndarray) -> np.ndarray:
        """Scale leaf values by the learning rate, or by ``1 / n_trees`` for a forest."""
        if self.learning_rate is None:
            return leaf_values / len(self.trees.roots)
        return leaf_values * self.learning_rate
