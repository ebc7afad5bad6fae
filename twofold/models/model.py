"""A fitted model combining preprocessing, a classifier and sigmoid calibration."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twofold.errors import TooLargeError
from twofold.functions.columns import double_literal, sigmoid
from twofold.models.encoding import Encoding
from twofold.models.predictors import Ensemble, Kernel, Linear
from twofold.models.trees import NODE_LINKS

# Maximum number of tree nodes (40 bytes each) to send to every task.
MAX_SHIPPED_NODES = 4_000_000


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted model whose score and prediction derive from the raw output of ``predictor``.

    Tree models also store their ``nodes`` as a DataFrame. A full-depth forest scales with its
    training data; if it is too large for one process, only ``nodes`` is kept and ``predictor`` is
    ``None``. ``background`` holds training rows, as cells, used as the baseline for explanations.
    An uncalibrated model has no ``slope`` and returns null scores. ``node_folder`` is the
    directory where a forest's nodes were written during training.
    """

    name: str
    encoding: Encoding
    predictor: Linear | Kernel | Ensemble | None
    slope: float | None = 1.0
    shift: float = 0.0
    nodes: DataFrame | None = None
    background: np.ndarray | None = None
    node_folder: str | None = None

    @property
    def kind(self) -> str:
        if isinstance(self.predictor, Linear):
            return "linear"
        if isinstance(self.predictor, Kernel):
            return "kernel"
        is_boosted = (
            self.predictor is not None and self.predictor.learning_rate is not None
        )
        return "boosting" if is_boosted else "forest"

    @property
    def boundary(self) -> float:
        """The decision threshold: raw outputs above it predict class 1."""
        return 0.5 if self.kind == "forest" else 0

    def reading(self, columns: Iterable[str]) -> Model:
        """Return a copy of this model with its input columns renamed."""
        return replace(self, encoding=self.encoding.reading(columns))

    def score_of(self, output_expr: str) -> str:
        """Return a SQL expression for the probability of class 1."""
        if self.kind == "forest":
            return output_expr
        if self.slope is None:
            return "double(NULL)"
        return sigmoid(
            f"{double_literal(self.slope)} * {output_expr} + {double_literal(self.shift)}"
        )

    def prediction_of(self, output_expr: str) -> str:
        """Return a SQL expression for the predicted class.

        The prediction uses the raw output, so it may disagree with the calibrated score.
        """
        return f"int({output_expr} > {self.boundary})"


def predict_cells(
    encoding: Encoding, predictor: Linear | Kernel | Ensemble, cells: np.ndarray
) -> np.ndarray:
    """Compute predictor outputs from cells. Linear predictors skip the dense expansion."""
    if isinstance(predictor, Linear):
        return predictor.intercept + encoding.weighted_sum(
            predictor.coefficients, cells
        )
    return np.concatenate([predictor(rows) for rows in encoding.dense_chunks(cells)])


def predict_raw_batch(
    encoding: Encoding, predictor: Linear | Kernel | Ensemble, batch: pa.StructArray
) -> np.ndarray:
    """Compute predictor outputs for a batch of raw rows."""
    if isinstance(predictor, Linear):
        return predict_cells(encoding, predictor, encoding.cells(batch))
    return encoding.apply(predictor, batch)


def ensemble_if_small(
    nodes: DataFrame, intercept: float = 0.0, learning_rate: float | None = None
) -> Ensemble | None:
    """Collect nodes into an in-memory predictor, or return ``None`` for an oversized forest."""
    if nodes.count() <= MAX_SHIPPED_NODES:
        return Ensemble(
            nodes.select(*NODE_LINKS, "leaf_value").toArrow(), intercept, learning_rate
        )
    if learning_rate is not None:
        raise TooLargeError(
            f"A boosted model may have at most {MAX_SHIPPED_NODES:,} nodes."
        )
    return None
