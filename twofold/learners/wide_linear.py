"""High-dimensional linear models, fitted with MLlib's sparse first-order solvers."""

from __future__ import annotations

import math

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.columns import double_literal, element_of, quote_identifier
from twofold.learners.training_data import TrainingData, TrainingSet
from twofold.models.predictors import Linear
from twofold.operators.preparation import scale_numeric_sql
from twofold.operators.vectors import assemble_vector
from twofold.sources.scratch import scratch_tables

MAX_ITERATIONS = 1000

# Each task sends a full gradient on every iteration, so smaller partitions are not worth the cost.
MIN_ROWS_PER_TASK = 100_000


def _to_sparse_rows(data: TrainingData, training_set: TrainingSet) -> DataFrame:
    """Build ``label, weight, vector`` from index-encoded rows, so no stage holds the vocabulary."""
    encoding = training_set.encoding
    codes = encoding.codes_for(data.whole.encoding)
    exprs = {}
    cardinalities = {}
    for i, column in enumerate(encoding.columns):
        if column in codes:
            # Missing values are -1, which pmod maps to the last entry of the lookup array.
            index = F.expr(f"pmod({quote_identifier(column)}, {len(codes[column])})")
            exprs[f"value_{i}"] = element_of(codes[column].tolist(), "int", index)
            cardinalities[f"value_{i}"] = len(encoding.members[column])
        else:
            (f,) = encoding.features_of(column)
            exprs[f"value_{i}"] = F.expr(
                scale_numeric_sql(column, f.fill_number, f.center, f.spread)
            )
    negative_weight, positive_weight = map(double_literal, training_set.class_weights)
    df = data.coded_rows().filter(training_set.condition).select("label", "features.*")
    df = df.select("label", *(expr.alias(name) for name, expr in exprs.items()))
    return assemble_vector(df, list(exprs), cardinalities).select(
        "label",
        F.expr(f"if(label = 1, {positive_weight}, {negative_weight}) AS weight"),
        F.col("vector").alias(
            "vector", metadata={"ml_attr": {"num_attrs": encoding.width}}
        ),
    )


def fit_with_mllib(
    data: TrainingData, training_set: TrainingSet, c: float, hinge: bool
) -> tuple[Linear, float]:
    """Fit a linear model with MLlib and return the predictor and its objective value.

    MLlib averages the loss and by default penalises standardised coefficients, so its parameters
    are set to minimise ``||w||^2 / 2`` plus ``c`` times the summed loss instead.
    """
    estimator = LinearSVC(tol=1e-7) if hinge else LogisticRegression(tol=1e-12)
    z = "((2 * label - 1) * raw[1])"
    loss_sql = (
        f"greatest(1 - {z}, 0)"
        if hinge
        else f"greatest(-{z}, 0) + log1p(exp(-abs({z})))"
    )
    n_partitions = math.ceil(training_set.n_rows / MIN_ROWS_PER_TASK)
    with scratch_tables(data.spark) as store:
        train_df = store(_to_sparse_rows(data, training_set)).coalesce(n_partitions)
        model = estimator.setParams(
            featuresCol="vector",
            weightCol="weight",
            regParam=1 / (c * train_df.agg(F.sum("weight")).first()[0]),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(train_df)
        margins_df = model.transform(train_df).withColumn(
            "raw", vector_to_array("rawPrediction")
        )
        total_loss = margins_df.agg(F.expr(f"sum(weight * ({loss_sql}))")).first()[0]

    # A column's one-hot indicators are collinear with the intercept, and the penalty is too weak
    # for a first-order solver to resolve that. The optimal coefficients have mean 0, so centre them.
    encoding = training_set.encoding
    coefficients = model.coefficients.toArray().copy()
    intercept = model.intercept
    for column in encoding.roles.categorical:
        mean = coefficients[encoding.members[column]].mean()
        coefficients[encoding.members[column]] -= mean
        intercept += mean
    objective = coefficients @ coefficients / 2 + c * total_loss
    return Linear(coefficients, float(intercept)), float(objective)
