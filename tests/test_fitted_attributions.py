"""Compare attributions of freshly fitted models to exact Shapley values, using job settings."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import brute_force as plain
from twofold.explain.attributions import (
    column_attributions,
    output_attributions,
    summarise,
)
from twofold.learners.families import MODEL_FAMILIES
from twofold.learners.training_data import TrainingData
from twofold.operators.splits import Splits
from twofold.runtime import spread

MODEL_PARAMS = {
    "LogReg": {},
    "SVC": {},
    "RF": {"n_estimators": 3},
    "GB": {"n_estimators": 4},
}


@pytest.fixture(scope="module")
def data(spark):
    """Return synthetic training data with few enough features to enumerate every coalition."""
    rng = np.random.default_rng(2)
    rows = pd.DataFrame(rng.normal(size=(1200, 3)), columns=["a", "b", "c"])
    rows["d"] = rng.choice(["x", "y", "z"], len(rows), p=[0.6, 0.3, 0.1])
    log_odds = 2 * rows.a + rows.b * rows.c + 2 * (rows.d == "z")
    rows["target"] = (rng.random(len(rows)) < plain.sigmoid(log_odds)).astype(int)
    train_df = spark.createDataFrame(rows.assign(row_id=range(len(rows))))
    return TrainingData.prepare(Splits.of(train=train_df))


@pytest.fixture(scope="module")
def models(data):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("twofold.learners.forest.MIN_TASK_DRAWS", 1)
        return {
            name: MODEL_FAMILIES[name](data, name).fit(params)
            for name, params in MODEL_PARAMS.items()
        }


def first_rows(data, count):
    """Return the first ``count`` rows as a raw DataFrame and as an encoded feature matrix."""
    features = (
        data.stored.where(f"row_id < {count}").toArrow().sort_by("row_id")["features"]
    )
    encoding = data.whole.encoding
    encoded = encoding.dense(encoding.cells(features.combine_chunks()))
    return data.raw_rows().where(f"row_id < {count}"), encoded


def pivot_attributions(attributions_df):
    return attributions_df.toPandas().pivot(
        index="row_id", columns="feature_no", values="phi"
    )


def reference_shapley_values(model, predict_fn, x, feature_to_player):
    background = model.encoding.dense(model.background)

    def evaluate_coalition(players):
        return predict_fn(
            np.where(np.isin(feature_to_player, list(players)), x, background)
        ).mean()

    return list(
        plain.shapley_values(
            evaluate_coalition, range(max(feature_to_player) + 1)
        ).values()
    )


def test_gb_probability_and_svc_margin_attributions_match_exact_shapley(data, models):
    (raw_df, x), gb_model, svc_model = first_rows(data, 4), models["GB"], models["SVC"]

    def predict_proba(samples):
        return plain.sigmoid(gb_model.predictor(samples))

    expected = [
        reference_shapley_values(
            gb_model, predict_proba, r, gb_model.encoding.column_of
        )
        for r in x
    ]
    actual = pivot_attributions(column_attributions(raw_df, gb_model, ["row_id"]))
    np.testing.assert_allclose(actual, expected, atol=1e-11)

    expected = [
        reference_shapley_values(svc_model, svc_model.predictor, r, range(6)) for r in x
    ]
    actual = pivot_attributions(output_attributions(raw_df, svc_model, ["row_id"]))
    np.testing.assert_allclose(
        actual.abs().mean(), np.abs(expected).mean(axis=0), rtol=0.1, atol=0.001
    )
