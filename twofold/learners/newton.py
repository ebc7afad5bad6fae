"""Newton solver for regularised linear models, batching many fits into each Spark aggregation.

Each pass sums the gradient and Hessian of every active fit, and convergence takes about eight
Newton steps. A search over folds and hyperparameters therefore scans the data about eight times in
total, whereas first-order solvers would scan it a hundred times per fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twofold.errors import ConvergenceError
from twofold.learners.training_data import TrainingSet
from twofold.models.predictors import logistic
from twofold.operators.batch_sums import Summands, sum_over_batches

MAX_PASSES = 200

# Line search: each pass also sums the loss at these fractions of the last step in case it overshot.
STEP_FRACTIONS = np.array([1, 1 / 2, 1 / 4, 1 / 16, 1 / 64, 0])

# Small enough for a chunk's design matrix to stay in the CPU cache while every fit uses it.
CHUNK_ROWS = 2048


class LogLoss:
    """Logistic loss ``ln(1 + exp(-z))`` of the signed margin ``z``. Needs no smoothing."""

    tolerance = 1e-16

    @staticmethod
    def value(z: np.ndarray, smoothing: float) -> np.ndarray:
        return np.maximum(-z, 0) + np.log1p(np.exp(-np.abs(z)))

    @staticmethod
    def terms(z: np.ndarray, smoothing: float) -> tuple[np.ndarray, ...]:
        """Return each row's negative gradient, curvature and contribution to the duality gap."""
        neg_grad = logistic(-z)
        return neg_grad, neg_grad * logistic(z), np.zeros_like(z)


class HingeLoss:
    """Hinge loss ``max(0, 1 - z)``, with smoothing that decreases as the fit converges."""

    tolerance = 1e-3

    @staticmethod
    def value(z: np.ndarray, smoothing: float) -> np.ndarray:
        return (1 - z + np.sqrt((1 - z) ** 2 + smoothing**2)) / 2

    @staticmethod
    def terms(z: np.ndarray, smoothing: float) -> tuple[np.ndarray, ...]:
        """Return each row's negative gradient, curvature and contribution to the duality gap."""
        slack = 1 - z
        radius = np.sqrt(slack**2 + smoothing**2)
        neg_grad = (1 + slack / radius) / 2
        return (
            neg_grad,
            smoothing**2 / (2 * radius**3),
            np.maximum(slack, 0) - neg_grad * slack,
        )


@cache
def _lower_triangle_mask(size: int) -> np.ndarray:
    return np.tri(size, dtype=bool)


@dataclass(eq=False)
class LinearFit:
    """Solver state for minimising ``||w||^2 / 2`` plus ``c`` times the class-balanced loss.

    ``design`` maps a batch of features to ``width`` columns; fits that pass the same function
    share its result. The last entry of ``point`` is the intercept, which is not penalised.

    If ``basis`` is set, the features are the design matrix, including its intercept column, times
    ``basis``. The transform is applied to each pass's aggregates instead of to every row.
    """

    training_set: TrainingSet
    design: Callable[[pa.StructArray], np.ndarray]
    width: int
    loss: type[LogLoss] | type[HingeLoss]
    c: float
    basis: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.point = self.previous = np.zeros(self.width + 1)
        self.smoothing, self.objective, self.done = 1.0, np.inf, False

    @property
    def ends(self) -> np.ndarray:
        """The current and previous iterates, as weights on the design matrix columns."""
        iterates = np.array([self.point, self.previous])
        return iterates if self.basis is None else iterates @ self.basis.T

    def summarise(
        self, matrix: np.ndarray, label: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Compute the sums for :meth:`step` from a design matrix and margins at :attr:`ends`."""
        sign = 2.0 * label - 1
        weight = self.c * self.training_set.class_weights[label]
        z, z_prev = sign * margins
        step_losses = self.loss.value(
            z_prev + np.outer(STEP_FRACTIONS, z - z_prev), self.smoothing
        )
        neg_grad, curvature, gap = self.loss.terms(z, self.smoothing)
        scaled = matrix * np.sqrt(weight * curvature)[:, None]
        totals = np.vstack([self.loss.value(z, 0.0), gap, step_losses]) @ weight
        hessian_lower = (scaled.T @ scaled)[_lower_triangle_mask(matrix.shape[1])]
        return np.concatenate(
            [totals, -(weight * neg_grad * sign) @ matrix, hessian_lower]
        )

    def _derivatives(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the loss gradient and Hessian from ``sums``, applying ``basis`` if set."""
        size = self.width + 1 if self.basis is None else len(self.basis)
        gradient = sums[:size]
        hessian = np.zeros((size, size))
        hessian[_lower_triangle_mask(size)] = sums[size:]
        hessian += np.tril(hessian, -1).T
        if self.basis is None:
            return gradient, hessian
        return gradient @ self.basis, self.basis.T @ hessian @ self.basis

    def step(self, sums: np.ndarray) -> None:
        """Backtrack if the last step overshot; otherwise take a Newton step unless converged."""
        (loss, gap), step_losses, derivatives = np.split(
            sums, [2, 2 + len(STEP_FRACTIONS)]
        )
        penalty_mask = np.append(np.ones(self.width), 0)
        candidates = self.previous + np.outer(
            STEP_FRACTIONS, self.point - self.previous
        )
        smoothed_objectives = step_losses + candidates**2 @ penalty_mask / 2
        self.objective = float(loss + self.point**2 @ penalty_mask / 2)
        if smoothed_objectives[0] > smoothed_objectives[-1] * (1 + 1e-12):
            self.point = candidates[np.argmin(smoothed_objectives[:-1])]
            return
        gradient, hessian = self._derivatives(derivatives)
        gradient = gradient + penalty_mask * self.point
        newton_step = np.linalg.solve(
            hessian + np.diag(np.maximum(penalty_mask, 1e-12)), gradient
        )
        squared_decrement = gradient @ newton_step
        self.done = gap + squared_decrement <= self.loss.tolerance * max(
            self.objective, 1e-3
        )
        if not self.done:
            self.previous, self.point = self.point, self.point - newton_step
            if squared_decrement < gap:
                self.smoothing /= 2


def _iter_chunks(
    batch: pa.RecordBatch, masks: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows used by the same fits, along with the indices of those fits.

    ``masks`` has shape (fits, rows). A fit uses all of a chunk or none of it, so it never has to
    copy its rows out of a design matrix.
    """
    order = np.lexsort(masks)
    for row_group in np.split(
        order, 1 + np.flatnonzero(np.diff(masks[:, order]).any(axis=0))
    ):
        if len(fit_indices := np.flatnonzero(masks[:, row_group[:1]])):
            for row_indices in np.array_split(
                row_group, -(-len(row_group) // CHUNK_ROWS)
            ):
                yield batch.take(row_indices), fit_indices


def minimise(df: DataFrame, fits: Sequence[LinearFit]) -> None:
    """Run all ``fits`` to convergence on the index-encoded training rows."""

    def summarise_batch(batch: pa.RecordBatch) -> Summands:
        for design, (*group,) in groupby(
            enumerate(active_fits), lambda entry: entry[1].design
        ):
            masks = np.array([fit.training_set.holds(batch) for _, fit in group])
            iterates = np.array([fit.ends for _, fit in group])
            for chunk, fit_indices in _iter_chunks(batch, masks):
                label = chunk["label"].to_numpy()
                matrix = np.column_stack(
                    [design(chunk["features"]), np.ones(len(chunk))]
                )
                margins = np.vstack(iterates[fit_indices]) @ matrix.T
                for fit_idx, fit_margins in zip(
                    fit_indices, np.split(margins, len(fit_indices))
                ):
                    active_idx, fit = group[fit_idx]
                    yield active_idx, fit.summarise(matrix, label, fit_margins)

    active_fits = list(fits)
    for _ in range(MAX_PASSES):
        for active_idx, sums in sum_over_batches(df, summarise_batch).items():
            active_fits[active_idx].step(sums)
        active_fits = [fit for fit in active_fits if not fit.done]
        if not active_fits:
            return
    raise ConvergenceError(
        f"{len(active_fits)} fits did not converge in {MAX_PASSES} passes."
    )
