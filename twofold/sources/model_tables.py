"""Load models from the shared tables ``saved_models``, ``model_features`` and ``tree_nodes``."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.models.encoding import Encoding, Feature
from twofold.models.model import Model, ensemble_if_small
from twofold.models.predictors import Kernel, Linear
from twofold.runtime import collect_bounded, run_concurrently
from twofold.sources.tables import read_table

MAX_MODELS = 1000
TREE_KINDS = ("forest", "boosting")


def _feature_from_row(row: Row) -> Feature:
    if row.is_numeric:
        return Feature(
            row.feature, row.source_column, row.fill_number, row.center, row.spread
        )
    return Feature(
        row.feature, row.source_column, fill_text=row.fill_text, category=row.category
    )


def _build_model(
    head: Row, all_features: list[Row], all_nodes: DataFrame | None
) -> Model:
    features = [row for row in all_features if row.model_name == head.model_name]
    features.sort(key=lambda row: row.feature_no)
    encoding = Encoding(map(_feature_from_row, features))
    nodes = None
    if head.kind == "linear":
        predictor = Linear(
            np.array([row.coefficient for row in features]), head.intercept
        )
    elif head.kind == "kernel":
        support_vectors = np.reshape(
            [entry.point for entry in head.support], (-1, encoding.width)
        )
        weights = np.array([entry.weight for entry in head.support])
        predictor = Kernel(support_vectors, weights, head.gamma, head.intercept)
    elif head.kind in TREE_KINDS:
        nodes = all_nodes.filter(F.col("model_name") == head.model_name).drop(
            "model_name"
        )
        boosting_params = (
            (head.intercept, head.learning_rate) if head.kind == "boosting" else ()
        )
        predictor = ensemble_if_small(nodes, *boosting_params)
    else:
        raise InputError(
            f"Model {head.model_name!r} is of the unknown kind {head.kind!r}."
        )
    background = encoding.compact(np.reshape(head.background, (-1, encoding.width)))
    sigmoid = (head.sigmoid_slope, head.sigmoid_shift)
    return Model(head.model_name, encoding, predictor, *sigmoid, nodes, background)


def read_models(
    spark: SparkSession,
    data_dir: str,
    kinds: Collection[str] = (),
    name: str | None = None,
) -> list[Model]:
    """Load saved models sorted by ``model_order``, optionally filtered by kind and name."""
    models_df = read_table(spark, data_dir, "saved_models")
    if kinds:
        models_df = models_df.filter(F.col("kind").isin(*kinds))
    if name is not None:
        models_df = models_df.filter(F.col("model_name") == name)
    model_rows = sorted(
        collect_bounded(models_df, MAX_MODELS, "models"),
        key=lambda row: row.model_order,
    )
    model_filter = F.col("model_name").isin([row.model_name for row in model_rows])
    features = (
        read_table(spark, data_dir, "model_features").filter(model_filter).collect()
    )
    has_trees = any(row.kind in TREE_KINDS for row in model_rows)
    nodes = read_table(spark, data_dir, "tree_nodes") if has_trees else None
    return run_concurrently(
        spark, *(partial(_build_model, row, features, nodes) for row in model_rows)
    )


def read_model(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Load a saved model by name."""
    if models := read_models(spark, data_dir, name=name):
        return models[0]
    raise InputError(f"There is no saved model named {name!r} in {data_dir}.")
