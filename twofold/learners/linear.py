"""Class-balanced logistic regression and support-vector classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from twofold.errors import InputError
from twofold.learners.newton import HingeLoss, LinearFit, LogLoss, minimise
from twofold.learners.training_data import TrainingData, TrainingSet
from twofold.learners.wide_linear import fit_with_mllib
from twofold.models.encoding import Encoding
from twofold.models.predictors import Kernel, Linear, radial_kernel
from twofold.runtime import run_concurrently
from twofold.sources.scratch import scratch_tables

# The Hessian is quadratic in the feature count, so wider fits use MLlib's sparse solvers.
MAX_NEWTON_WIDTH = 512

N_LANDMARKS = 256
MIN_EIGENVALUE = 1e-10

# Whitening after aggregation amplifies rounding error, so below this eigenvalue whiten each row.
MIN_EIGENVALUE_FOR_SUMS = 1e-3


class FitRequest(NamedTuple):
    """Settings for one fit. ``kernel`` is ``linear`` or ``rbf`` for an SVM, otherwise None.

    The RBF kernel is approximated from ``landmarks`` sampled rows.
    """

    training_set: TrainingSet
    c: float = 1.0
    kernel: str | None = None
    landmarks: int = N_LANDMARKS


class FitResult(NamedTuple):
    predictor: Linear | Kernel
    objective: float


def kernel_gamma(training_set: TrainingSet) -> float:
    """Compute ``1 / (n_features * X.var())`` for the encoded training matrix without a scan.

    A standardised numeric column has mean 0 and mean square 1 unless it is constant, and one-hot
    encoding gives every row a single 1 per categorical column.
    """
    n_features = training_set.encoding.width
    n_nonconstant = sum(len(edges) > 0 for edges in training_set.edges.values())
    n_categorical = len(training_set.encoding.roles.categorical)
    variance = (n_nonconstant + n_categorical) / n_features - (
        n_categorical / n_features
    ) ** 2
    return 1 / (n_features * variance) if variance > 0 else 1.0


@dataclass(frozen=True, eq=False)
class _EncodedFeatures:
    encoding: Encoding
    codes: dict[str, np.ndarray]
    basis: None = None

    @property
    def width(self) -> int:
        return self.encoding.width

    def __call__(self, features: pa.StructArray) -> np.ndarray:
        return self.encoding.dense(self.encoding.cells(features, self.codes))

    def predictor(self, weights: np.ndarray, intercept: float) -> Linear:
        return Linear(weights, intercept)


@dataclass(frozen=True, eq=False)
class _NystroemFeatures:
    """Nystroem feature map that approximates the RBF kernel (Williams and Seeger, 2001).

    The exact kernel compares all pairs of rows. This compares each row with a fixed number of
    sampled landmarks, and is exact when the training set has no more rows than that. If ``basis``
    is set, the solver applies the whitening through it instead of per row.
    """

    encoding: Encoding
    codes: dict[str, np.ndarray]
    landmarks: np.ndarray
    gamma: float
    whitening: np.ndarray
    basis: np.ndarray | None

    @property
    def width(self) -> int:
        return self.whitening.shape[1]

    def __call__(self, features: pa.StructArray) -> np.ndarray:
        chunks = self.encoding.dense_chunks(self.encoding.cells(features, self.codes))
        first, *rest = (
            radial_kernel(chunk, self.landmarks, self.gamma) for chunk in chunks
        )
        kernel = np.vstack([first, *rest]) if rest else first
        return kernel @ self.whitening if self.basis is None else kernel

    def predictor(self, weights: np.ndarray, intercept: float) -> Kernel:
        return Kernel(self.landmarks, self.whitening @ weights, self.gamma, intercept)


def _build_feature_map(
    data: TrainingData, training_set: TrainingSet, n_landmarks: int | None
):
    encoding = training_set.encoding
    codes = encoding.codes_for(data.whole.encoding)
    if n_landmarks is None:
        return _EncodedFeatures(encoding, codes)
    landmarks = encoding.dense(data.sampled_cells(training_set, n_landmarks))
    gamma = kernel_gamma(training_set)
    eigenvalues, eigenvectors = np.linalg.eigh(
        radial_kernel(landmarks, landmarks, gamma)
    )
    above_threshold = eigenvalues > MIN_EIGENVALUE
    whitening = eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])
    basis = None
    if eigenvalues[above_threshold].min() >= MIN_EIGENVALUE_FOR_SUMS:
        basis = np.pad(whitening, (0, 1))
        basis[-1, -1] = 1
    return _NystroemFeatures(encoding, codes, landmarks, gamma, whitening, basis)


def _fit_batch(data: TrainingData, requests: Sequence[FitRequest]) -> list[FitResult]:
    feature_maps, fits = {}, []
    for training_set, c, kernel, n_landmarks in requests:
        cache_key = (training_set.encoding, n_landmarks if kernel == "rbf" else None)
        if cache_key not in feature_maps:
            feature_maps[cache_key] = _build_feature_map(
                data, training_set, cache_key[1]
            )
        design = feature_maps[cache_key]
        loss = HingeLoss if kernel else LogLoss
        fits.append(
            LinearFit(training_set, design, design.width, loss, c, design.basis)
        )
    if fits:
        with scratch_tables(data.spark) as store:
            minimise(
                store(data.coded_rows()), sorted(fits, key=lambda fit: id(fit.design))
            )
    return [
        FitResult(
            fit.design.predictor(fit.point[:-1], float(fit.point[-1])), fit.objective
        )
        for fit in fits
    ]


def fit_linear(data: TrainingData, requests: Sequence[FitRequest]) -> list[FitResult]:
    """Fit a model for each request, sharing passes over the data."""
    for _, c, kernel, n_landmarks in requests:
        if n_landmarks < 1:
            raise InputError("The radial kernel needs at least one landmark.")
        if not c > 0 or kernel not in (None, "linear", "rbf"):
            raise InputError(
                f"C must be positive and the kernel linear or rbf, not {c}, {kernel}."
            )
    wide = [
        request
        for request in requests
        if request.kernel != "rbf"
        and request.training_set.encoding.width > MAX_NEWTON_WIDTH
    ]
    narrow = [request for request in requests if request not in wide]
    newton_fits, *mllib_fits = run_concurrently(
        data.spark,
        partial(_fit_batch, data, narrow),
        *(
            partial(fit_with_mllib, data, s, c, hinge=bool(kernel))
            for s, c, kernel, _ in wide
        ),
    )
    results = dict(
        zip([*narrow, *wide], [*newton_fits, *(FitResult(*fit) for fit in mllib_fits)])
    )
    return [results[request] for request in requests]
