"""A common interface to the four model families, with default parameters and search grids."""

from __future__ import annotations

import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.columns import element_of
from twofold.learners.boosting import Booster, fit_boosters, build_boosted_model
from twofold.learners.calibration import fit_sigmoids
from twofold.learners.forest import fit_forest, max_concurrent_forests, held_out_votes
from twofold.learners.gini import NodeSizeLimits
from twofold.learners.linear import N_LANDMARKS, FitRequest, fit_linear
from twofold.learners.training_data import BACKGROUND_ROWS, TrainingData, TrainingSet
from twofold.models.model import Model, predict_raw_batch
from twofold.models.predictors import logistic
from twofold.operators.splits import IDENTITY
from twofold.runtime import run_concurrently, materialize

Params = Mapping[str, Any]
ParamGrid = Mapping[str, Sequence[Any]]


class FitSpec(NamedTuple):
    """The training set and hyperparameters for one model fit."""

    training_set: TrainingSet
    params: Params


def score_held_out(
    data: TrainingData, fits: Sequence[FitSpec], models: Sequence[Model]
) -> DataFrame:
    """Score every model's held-out rows in one pass. The ``fit`` column is the model index."""
    scorers = [
        (fit.training_set, m.predictor, m.slope, m.shift)
        for fit, m in zip(fits, models)
    ]
    passthrough_cols = [*IDENTITY, "label"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit_idx, (training_set, predictor, slope, intercept) in enumerate(
                scorers
            ):
                held_out = batch.filter(training_set.leaves_out(batch))
                output = predict_raw_batch(
                    training_set.encoding, predictor, held_out["features"]
                )
                results = {
                    "fit": np.full(len(held_out), fit_idx, np.int32),
                    "output": output,
                    "score": logistic(slope * output + intercept),
                    "prediction": (output > 0).astype(np.int32),
                }
                yield pa.record_batch(
                    {**{name: held_out[name] for name in passthrough_cols}, **results}
                )

    template_df = data.rows.selectExpr(
        *passthrough_cols, "0 fit", "0D output", "0D score", "0 prediction"
    )
    return data.rows.mapInArrow(score_batches, template_df.schema.toNullable())


class ModelFamily(ABC):
    """Base class for a type of classifier bound to its training data.

    ``model_dir`` is the model's save location, if known, so that large artifacts can be written
    there directly.
    """

    defaults: ClassVar[Params]
    grid: ClassVar[ParamGrid]

    def __init__(self, data: TrainingData, name: str, model_dir: str | None = None):
        self.data = data
        self.name = name
        self.home = model_dir

    @classmethod
    def candidates(cls, grid: ParamGrid | None = None) -> list[Params]:
        """Expand a grid into all combinations, with names sorted and the last varying fastest."""
        grid = cls.grid if grid is None else grid
        cls.settings(grid)
        names = sorted(grid)
        return [
            dict(zip(names, values))
            for values in itertools.product(*map(grid.get, names))
        ]

    @classmethod
    def settings(cls, params: Params) -> dict[str, Any]:
        """Merge ``params`` over the defaults, rejecting unknown parameter names."""
        if unknown := sorted(set(params) - set(cls.defaults)):
            raise InputError(
                f"Unknown settings {unknown}; choose from {sorted(cls.defaults)}."
            )
        return {**cls.defaults, **params}

    def prefit(self, fits: Sequence[FitSpec]) -> None:
        """Declare fits that may be requested, so families that need many passes can batch them."""

    def fit(self, params: Params) -> Model:
        """Fit a probabilistic model on all rows and attach a background sample."""
        background = self.data.sampled_cells(self.data.whole, BACKGROUND_ROWS)
        return replace(self._fit_whole(params), background=background)

    @abstractmethod
    def _fit_whole(self, params: Params) -> Model: ...

    @abstractmethod
    def cross_score(
        self, fits: Sequence[FitSpec], calibrated: bool = False
    ) -> DataFrame:
        """Return held-out rows per ``fit`` with ``label``, ``output``, ``score``, ``prediction``.

        Unless ``calibrated`` is set, scores only need to be valid for ranking.
        """


class _LinearFamily(ModelFamily):
    """Base class for families that fit linear weights on fixed features."""

    def _models(self, fits: Sequence[FitSpec]) -> list[Model]:
        requests = []
        for training_set, params in fits:
            settings = self.settings(params)
            requests.append(FitRequest(training_set, settings.pop("C"), **settings))
        return [
            Model(self.name, fit.training_set.encoding, solution.predictor)
            for fit, solution in zip(fits, fit_linear(self.data, requests))
        ]


class LogisticFamily(_LinearFamily):
    """Class-balanced logistic regression with an L2 penalty."""

    defaults = {"C": 1.0}
    grid = {"C": [0.1, 1.0, 3.0]}

    def _fit_whole(self, params: Params) -> Model:
        return self._models([FitSpec(self.data.whole, params)])[0]

    def cross_score(
        self, fits: Sequence[FitSpec], calibrated: bool = False
    ) -> DataFrame:
        return score_held_out(self.data, fits, self._models(fits))


class SupportVectorFamily(_LinearFamily):
    """Class-balanced support-vector classifiers, calibrated on their held-out margins."""

    defaults = {"C": 1.0, "kernel": "rbf", "landmarks": N_LANDMARKS}
    grid = {"C": [0.5, 1.0, 2.0], "kernel": ["rbf", "linear"]}

    def _fit_whole(self, params: Params) -> Model:
        return self._calibrated([FitSpec(self.data.whole, params)])[0]

    def cross_score(
        self, fits: Sequence[FitSpec], calibrated: bool = False
    ) -> DataFrame:
        models = self._calibrated(fits) if calibrated else self._models(fits)
        return score_held_out(self.data, fits, models)

    def _calibrated(self, fits: Sequence[FitSpec]) -> list[Model]:
        inner_fits = [
            FitSpec(s, fit.params)
            for fit in fits
            for s in fit.training_set.calibration_sets()
        ]
        models = self._models([*fits, *inner_fits])
        margins_df = score_held_out(
            self.data, inner_fits, models[len(fits) :]
        ).selectExpr(
            f"fit div {len(inner_fits) // len(fits)} AS fit",
            "label",
            "output AS margin",
        )
        sigmoids = sorted(fit_sigmoids(materialize(margins_df), ["fit"]).collect())
        return [
            replace(m, slope=row.slope, shift=row.shift)
            for m, row in zip(models, sigmoids)
        ]


class ForestFamily(ModelFamily):
    """Random forests, class-balanced within each bootstrap sample."""

    defaults = {"n_estimators": 100, "max_depth": None, **NodeSizeLimits()._asdict()}
    grid = {"n_estimators": [150, 300], "max_depth": [None, 10, 20]}

    def _fit_whole(self, params: Params) -> Model:
        size_limits = self._node_sizes(params)
        return fit_forest(
            self.data, self.name, *self._shape(params), size_limits, self.home
        )

    def cross_score(
        self, fits: Sequence[FitSpec], calibrated: bool = False
    ) -> DataFrame:
        forest_keys = [(fit.training_set, self._node_sizes(fit.params)) for fit in fits]

        def score_forest(
            training_set: TrainingSet, size_limits: NodeSizeLimits
        ) -> DataFrame:
            fit_indices = [
                i
                for i, key in enumerate(forest_keys)
                if key == (training_set, size_limits)
            ]
            shapes = [self._shape(fits[i].params) for i in fit_indices]
            votes_df = held_out_votes(self.data, training_set, shapes, size_limits)
            return votes_df.selectExpr("*", "posexplode(votes) AS (no, output)").select(
                *IDENTITY,
                "label",
                element_of(fit_indices, "int", "no").alias("fit"),
                *map(
                    F.expr,
                    ("output", "output AS score", "int(output > 0.5) AS prediction"),
                ),
            )

        jobs = (partial(score_forest, *key) for key in dict.fromkeys(forest_keys))
        max_trees = max(self._shape(fit.params)[0] for fit in fits)
        concurrency = max_concurrent_forests(
            max(fit.training_set.n_rows for fit in fits), max_trees
        )
        return reduce(
            DataFrame.union,
            run_concurrently(self.data.spark, *jobs, at_once=concurrency),
        )

    def _node_sizes(self, params: Params) -> NodeSizeLimits:
        return NodeSizeLimits(*map(self.settings(params).get, NodeSizeLimits._fields))

    def _shape(self, params: Params) -> tuple[int, int | None]:
        settings = self.settings(params)
        return settings["n_estimators"], settings["max_depth"]


class BoostingFamily(ModelFamily):
    """Unweighted gradient-boosted trees. Fits that differ only in ``n_estimators`` share trees."""

    defaults = {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3}
    grid = {"n_estimators": [100, 200], "learning_rate": [0.05, 0.1]}

    def __init__(self, data: TrainingData, name: str, model_dir: str | None = None):
        super().__init__(data, name, model_dir)
        self._boosters: dict[tuple, Booster] = {}

    def _fit_whole(self, params: Params) -> Model:
        return self._models([FitSpec(self.data.whole, params)])[0]

    def cross_score(
        self, fits: Sequence[FitSpec], calibrated: bool = False
    ) -> DataFrame:
        return score_held_out(self.data, fits, self._models(fits))

    def prefit(self, fits: Sequence[FitSpec]) -> None:
        required_trees: dict[tuple, int] = {}
        for key, n_trees in map(self._booster_of, fits):
            if key not in self._boosters or self._boosters[key].n_trees < n_trees:
                required_trees[key] = max(n_trees, required_trees.get(key, 0))
        boosters = {
            key: Booster(*key, n_trees) for key, n_trees in required_trees.items()
        }
        if boosters:
            fit_boosters(self.data, list(boosters.values()))
            self._boosters.update(boosters)

    def _booster_of(self, fit: FitSpec) -> tuple[tuple, int]:
        settings = self.settings(fit.params)
        key_params = (settings[name] for name in ("learning_rate", "max_depth"))
        return (fit.training_set, *key_params), settings["n_estimators"]

    def _models(self, fits: Sequence[FitSpec]) -> list[Model]:
        self.prefit(fits)
        return [
            build_boosted_model(self.data, self._boosters[key], n_trees, self.name)
            for key, n_trees in map(self._booster_of, fits)
        ]


# Families searched during hyperparameter tuning, in tie-breaking order.
MODEL_FAMILIES: dict[str, type[ModelFamily]] = {
    "LogReg": LogisticFamily,
    "SVC": SupportVectorFamily,
    "RF": ForestFamily,
    "GB": BoostingFamily,
}

# Models compared in the baseline, in tie-breaking order.
BASELINE_MODELS: dict[str, tuple[type[ModelFamily], Params]] = {
    "logreg_l2": (LogisticFamily, {"C": 1.0}),
    "random_forest": (ForestFamily, {"n_estimators": 100, "max_depth": None}),
    "gradient_boosting": (BoostingFamily, {"n_estimators": 100, "learning_rate": 0.1}),
    "svc_rbf": (SupportVectorFamily, {"C": 2.0, "kernel": "rbf"}),
}


def resolve_selection(options: Mapping[str, Any], name: str) -> list[str]:
    """Validate ``name`` and return it in a list, or return every option name for ``all``."""
    if name != "all" and name not in options:
        raise InputError(
            f"Unknown model {name!r}; choose all or one of {', '.join(options)}."
        )
    return list(options) if name == "all" else [name]


def fit_baseline_model(
    data: TrainingData, name: str, model_dir: str | None = None
) -> Model:
    """Fit the named baseline model on all rows."""
    family, params = BASELINE_MODELS[name]
    return family(data, name, model_dir).fit(params)
