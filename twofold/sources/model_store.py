"""Save and load a model with its schema and input examples as plain JSON and Parquet."""

from __future__ import annotations

import json
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.names import to_original_name
from twofold.models.encoding import Encoding, Feature
from twofold.models.model import Model, ensemble_if_small
from twofold.models.predictors import Kernel, Linear
from twofold.sources.folders import read_json_document, write_json_document
from twofold.sources.node_store import read_nodes, write_nodes
from twofold.sources.versions import VersionedDocumentStore, generate_version_name

OUTPUT_SCHEMA = {"output": "double", "score": "double", "prediction": "int"}

# Fields serialized for each predictor kind. Tree node tables are stored separately.
_PREDICTOR_FIELDS = {
    "linear": ("coefficients", "intercept"),
    "kernel": ("points", "weights", "gamma", "intercept"),
    "boosting": ("intercept", "learning_rate"),
    "forest": (),
}


def first_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` by ``row_id``, used as input examples in a model's metadata."""
    return df.orderBy("row_id").limit(n_rows)


def example_records(df: DataFrame, n_rows: int) -> list[dict[str, Any]]:
    """Collect :func:`first_rows` as JSON-serializable dicts."""
    json_df = first_rows(df, n_rows).select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    )
    return [json.loads(text) for (text,) in json_df.collect()]


def build_signature(model: Model, examples: list[dict[str, Any]]) -> dict[str, Any]:
    """Return a model's input and output schemas, with raw input examples."""
    columns = model.encoding.columns
    numeric_cols = model.encoding.roles.numeric
    return {
        "input_schema": {
            to_original_name(c): "double" if c in numeric_cols else "string"
            for c in columns
        },
        "output_schema": OUTPUT_SCHEMA,
        "input_examples": [
            {to_original_name(c): row.get(c) for c in columns} for row in examples
        ],
    }


def save_model(
    spark: SparkSession,
    model: Model,
    path: str,
    examples: list[dict[str, Any]] | None = None,
    **extra_metadata: Any,
) -> str:
    """Save ``model`` at ``path`` with ``extra_metadata`` (e.g. settings) and return the version.

    Each save atomically replaces the version that :func:`load_model` returns, so an interrupted
    save leaves the previous version active.
    """
    fields = _PREDICTOR_FIELDS[model.kind]
    encoding = model.encoding.reading(map(to_original_name, model.encoding.columns))
    metadata = {
        "name": model.name,
        "kind": model.kind,
        **extra_metadata,
        **build_signature(model, examples or []),
        "features": [feature._asdict() for feature in encoding.features],
        "sigmoid": {"slope": model.slope, "shift": model.shift},
        "predictor": {
            f: np.asarray(getattr(model.predictor, f)).tolist() for f in fields
        },
        "background": None if model.background is None else model.background.tolist(),
    }
    version = generate_version_name()
    if model.node_folder and model.node_folder.startswith(f"{path}/"):
        metadata["nodes"] = model.node_folder.removeprefix(f"{path}/")
    elif model.nodes is not None:
        metadata["nodes"] = f"{version}/nodes"
        write_nodes(model.nodes, f"{path}/{version}/nodes")
    write_json_document(spark, f"{path}/{version}/model.json", metadata)
    VersionedDocumentStore(spark, path).publish({"model": f"{version}/model.json"})
    return version


def describe_model(
    spark: SparkSession, path: str, version: str | None = None
) -> dict[str, Any]:
    """Return the metadata of the latest model at ``path``, or of a specific ``version``."""
    if version:
        return read_json_document(spark, f"{path}/{version}/model.json")
    if manifest := VersionedDocumentStore(spark, path).latest():
        return read_json_document(spark, f"{path}/{manifest['model']}")
    raise InputError(f"There is no saved model at {path}.")


def load_model(spark: SparkSession, path: str, version: str | None = None) -> Model:
    """Load the latest model at ``path``, or a specific ``version``, using only its saved files."""
    metadata = describe_model(spark, path, version)
    predictor_params = {
        field: np.array(value) if isinstance(value, list) else value
        for field, value in metadata["predictor"].items()
    }
    nodes = (
        read_nodes(spark, f"{path}/{metadata['nodes']}")
        if "nodes" in metadata
        else None
    )
    if nodes is None:
        predictor = {"linear": Linear, "kernel": Kernel}[metadata["kind"]](
            **predictor_params
        )
    else:
        predictor = ensemble_if_small(nodes, **predictor_params)
    return Model(
        metadata["name"],
        Encoding(Feature(**feature) for feature in metadata["features"]),
        predictor,
        **metadata["sigmoid"],
        nodes=nodes,
        background=(
            None if metadata["background"] is None else np.array(metadata["background"])
        ),
    )
