"""Discretize features into small integer bin indices, which are sufficient for tree training."""

from __future__ import annotations

import numpy as np

from twofold.learners.training_data import TrainingSet
from twofold.operators.statistics import MAX_EDGES


class Bins:
    """Bin numeric values by the number of edges below them, and categories by their code.

    A split consists of an encoded feature and a split bin. Rows go right if their numeric bin
    exceeds the split bin, or if they match the feature's category, whose split bin is always 0.
    """

    def __init__(self, training_set: TrainingSet):
        self.encoding = encoding = training_set.encoding
        self.edges: dict[int, np.ndarray] = {}
        self.sizes = np.array(
            [len(encoding.members[column]) for column in encoding.columns]
        )
        for column_index, column in enumerate(encoding.columns):
            if column in training_set.edges:
                (feature,) = encoding.features_of(column)
                edges = (training_set.edges[column] - feature.center) / feature.spread
                self.edges[column_index], self.sizes[column_index] = (
                    edges,
                    len(edges) + 1,
                )
        self.dtype = np.min_scalar_type(max(MAX_EDGES, encoding.code_of.max() + 1))

    def of(self, compact_rows: np.ndarray) -> np.ndarray:
        """Return the bin indices of training rows, with shape (raw columns, rows)."""
        binned = np.empty(compact_rows.T.shape, self.dtype)
        for column_index, values in enumerate(compact_rows.T):
            edges = self.edges.get(column_index)
            binned[column_index] = (
                values if edges is None else np.searchsorted(edges, values)
            )
        return binned

    def thresholds(
        self, feature_indices: np.ndarray, split_bins: np.ndarray
    ) -> np.ndarray:
        """Return each split's threshold, the encoded value above which a row goes right."""
        lookup = np.full((len(self.sizes), MAX_EDGES + 1), 0.5)
        for column_index, edges in self.edges.items():
            lookup[column_index, : len(edges)] = edges
        return np.where(
            feature_indices < 0,
            0.0,
            lookup[self.encoding.column_of[feature_indices], split_bins],
        )
