"""Gradient boosting histograms, accumulated jointly over groups of columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Limit the size of a column group so that its joint histogram fits in the CPU cache.
MAX_JOINT_CELLS = 1 << 13


def group_columns(bin_counts: Sequence[int], n_leaves: int) -> list[list[int]]:
    """Group columns greedily by bin count: the largest, plus as many of the smallest as fit."""
    remaining = sorted(range(len(bin_counts)), key=bin_counts.__getitem__)
    groups = []
    while remaining:
        groups.append([remaining.pop()])
        n_cells = n_leaves * bin_counts[groups[-1][0]]
        while remaining and n_cells * bin_counts[remaining[0]] <= MAX_JOINT_CELLS:
            n_cells *= bin_counts[remaining[0]]
            groups[-1].append(remaining.pop(0))
    return groups


class JointHistograms:
    """Row counts, residual sums and curvature sums per leaf and joint bin of each column group.

    Residual and curvature are packed into one complex number and accumulated together. If
    ``counts_rows`` is false, the row counts stay at zero.
    """

    def __init__(
        self, bin_counts: Sequence[int], n_leaves: int, counts_rows: bool = True
    ):
        self.groups = group_columns(bin_counts, n_leaves)
        self.counts_rows = counts_rows
        self.shapes = [
            (*(bin_counts[col] for col in group), n_leaves) for group in self.groups
        ]
        self.rows = [np.zeros(math.prod(shape)) for shape in self.shapes]
        self.sums = [np.zeros(math.prod(shape), complex) for shape in self.shapes]

    def cells(self, binned: np.ndarray, leaf_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's flat cell index per group. ``binned`` has shape (raw columns, rows)."""
        for group, (*bin_counts, stride) in zip(self.groups, self.shapes):
            cell_ids = leaf_ids
            # Start with the columns that have the fewest bins, while indices still fit in a byte.
            for col, n_bins in zip(group[::-1], bin_counts[::-1]):
                cell_ids = cell_ids + binned[col] * np.min_scalar_type(
                    stride * n_bins
                ).type(stride)
                stride *= n_bins
            yield cell_ids

    def add(
        self, cells: Iterable[np.ndarray], residual: np.ndarray, curvature: np.ndarray
    ) -> None:
        packed = np.empty(len(residual), complex)
        packed.real, packed.imag = residual, curvature
        for counts, sums, cell_ids in zip(self.rows, self.sums, cells):
            indices = cell_ids.astype(np.intp)
            if self.counts_rows:
                np.add.at(counts, indices, 1.0)
            np.add.at(sums, indices, packed)

    def by_column(self) -> np.ndarray:
        """Return the concatenated per-column histograms, with shape (3, total bins, leaves)."""
        marginals = {}
        for group, shape, counts, sums in zip(
            self.groups, self.shapes, self.rows, self.sums
        ):
            joint = [
                stat.reshape(-1, shape[-1]).T for stat in (counts, sums.real, sums.imag)
            ]
            for col, n_bins in zip(group, shape):
                joint = np.ascontiguousarray(joint).reshape(
                    len(joint), shape[-1], n_bins, -1
                )
                marginals[col], joint = (
                    joint @ np.ones(joint.shape[3]),
                    np.ones(n_bins) @ joint,
                )
        return np.concatenate(
            [marginals[col] for col in sorted(marginals)], axis=2
        ).swapaxes(1, 2)
