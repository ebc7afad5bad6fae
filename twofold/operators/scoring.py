"""Batch and streaming scoring of raw rows with fitted models."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.functions.columns import array_literal, double_literal, element_of
from twofold.functions.names import to_internal_names
from twofold.models.encoding import raw_features
from twofold.models.model import Model, predict_raw_batch
from twofold.operators.forest_votes import VoteSpec, forest_votes, iter_tree_batches
from twofold.operators.preparation import impute_categorical_column, scale_numeric_sql
from twofold.runtime import spread
from twofold.sources import scratch

# Column expressions search a category list linearly; wider models use Arrow's hash lookup.
MAX_EXPRESSION_WIDTH = 256

SCORING_COLUMNS = ("output", "score", "prediction")


def required_columns(models: Sequence[Model]) -> list[str]:
    """Return the distinct raw input columns required by ``models``."""
    return list(
        dict.fromkeys(column for model in models for column in model.encoding.columns)
    )


def _linear_output(model: Model) -> Column:
    """Build a linear model's output from native expressions to stay within whole-stage codegen."""
    encoding = model.encoding
    coefficients = model.predictor.coefficients
    numeric_terms = [double_literal(model.predictor.intercept)]
    categorical_terms = []
    for column in encoding.columns:
        first, *_ = features = encoding.features_of(column)
        weights = coefficients[encoding.members[column]].tolist()
        if first.category is None:
            value = scale_numeric_sql(
                column, first.fill_number, first.center, first.spread
            )
            numeric_terms.append(f"{double_literal(weights[0])} * {value}")
        else:
            categories = array_literal(
                (feature.category for feature in features), "string"
            )
            position = F.array_position(
                categories, impute_categorical_column(column, first.fill_text)
            )
            categorical_terms.append(
                element_of([0.0, *weights], "double", position.cast("int"))
            )
    return sum(categorical_terms, F.expr(" + ".join(numeric_terms)))


def output_column(model: Model) -> Column:
    """Build a column that computes an in-memory model's output from the raw input columns."""
    encoding = model.encoding
    predictor = model.predictor
    if model.kind == "linear" and encoding.width <= MAX_EXPRESSION_WIDTH:
        return _linear_output(model)

    @F.arrow_udf("double")
    def model_output(raw: pa.Array) -> pa.Array:
        return pa.array(predict_raw_batch(encoding, predictor, raw))

    return model_output(raw_features(encoding.roles))


def _with_large_forest_output(df: DataFrame, model: Model, name: str) -> DataFrame:
    """Score rows with a distributed forest and join the outputs back on a surrogate key."""
    keyed = scratch.stored(df.withColumn("_key", F.monotonically_increasing_id()))
    features = raw_features(model.encoding.roles)
    inputs = spread(keyed.select("_key", features).toDF("key", "features"))
    vote_spec = VoteSpec("leaf_value", model.nodes.agg(F.max("tree_no")).first()[0] + 1)
    votes = forest_votes(
        inputs,
        model.encoding,
        iter_tree_batches(model.nodes, model.encoding),
        [vote_spec],
    )
    return keyed.join(
        votes.selectExpr("key AS _key", f"votes[0] AS {name}"), "_key"
    ).drop("_key")


def with_outputs(df: DataFrame, models: Sequence[Model]) -> tuple[DataFrame, list[str]]:
    """Add one output column per model and return the DataFrame and the new column names.

    All models that fit in memory are applied in a single narrow transformation.
    """
    models_by_column = {f"_output_{i}": model for i, model in enumerate(models)}
    for model in models:
        model.encoding.check_input(df.schema)
    for name, model in models_by_column.items():
        if model.predictor is None:
            df = _with_large_forest_output(df, model, name)
    outputs = {
        name: output_column(m)
        for name, m in models_by_column.items()
        if m.predictor is not None
    }
    return df.withColumns(outputs), list(models_by_column)


def score_rows(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``output``, positive-class ``score`` and ``prediction`` columns.

    Existing columns are never overwritten: on a name collision, all three are prefixed ``model_``.
    """
    model.encoding.check_input(df.schema)
    internal_names = dict(zip(df.columns, to_internal_names(df.columns)))
    model = model.reading(map(internal_names.get, model.encoding.columns))
    scored, (output,) = with_outputs(df.toDF(*internal_names.values()), [model])
    new_columns = SCORING_COLUMNS
    while any(name.lower() in new_columns for name in df.columns):
        new_columns = [f"model_{name}" for name in new_columns]
    predictions = scored.selectExpr(
        "*", model.score_of(output), model.prediction_of(output)
    )
    return predictions.toDF(*df.columns, *new_columns)


def score_with_models(
    df: DataFrame, models: Sequence[Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns``, output, score and prediction for each input row and ``model``."""
    scored, outputs = with_outputs(df, models)
    result_structs = ", ".join(
        f"""struct({output} AS output, {model.score_of(output)} AS score,
                   {model.prediction_of(output)} AS prediction)"""
        for model, output in zip(models, outputs)
    )
    long_df = scored.selectExpr(
        *keep_columns, f"posexplode(array({result_structs})) AS (_no, _is)"
    )
    model_name = element_of((model.name for model in models), "string", "_no")
    return long_df.select(model_name.alias("model"), *keep_columns, "_is.*")
