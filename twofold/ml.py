"""Feature preprocessing as a ``pyspark.ml`` pipeline stage, usable with any MLlib model."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from twofold.models.encoding import Encoding, Feature
from twofold.operators.preparation import Preparation
from twofold.operators.splits import FeatureRoles
from twofold.operators.vectors import with_feature_vector


class PreprocessorModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the encoded features as a vector column."""

    features = Param(
        Params._dummy(), "features", "features as JSON", TypeConverters.toString
    )

    @property
    def encoding(self) -> Encoding:
        return Encoding(
            Feature(*fields) for fields in json.loads(self.getOrDefault("features"))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_feature_vector(dataset, self.encoding, self.getOutputCol())


class Preprocessor(
    Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Median-imputes and standardizes numeric columns; mode-imputes and one-hot encodes the rest.

    Unlike MLlib's imputer and scaler, it uses the exact median and population standard deviation.
    """

    def __init__(self, inputCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._set(inputCols=inputCols or [], outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        excluded_cols = set(dataset.columns) - set(self.getInputCols())
        features_df = Preparation.fit(
            dataset, FeatureRoles.of(dataset.schema, excluded_cols)
        ).features
        rows = sorted(features_df.collect())
        features_json = json.dumps([row[1:] for row in rows])
        return PreprocessorModel()._set(
            features=features_json, outputCol=self.getOutputCol()
        )
