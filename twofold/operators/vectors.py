"""Encoded rows as MLlib vectors."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.columns import quote_identifier
from twofold.models.encoding import Encoding
from twofold.operators.preparation import impute_categorical_column, scale_numeric_sql


def assemble_vector(
    rows: DataFrame, parts: list[str], n_codes: dict[str, int]
) -> DataFrame:
    """Add a ``vector`` of the columns ``parts``, of which those in ``n_codes`` are one-hot encoded.

    The code after a column's last stands for an unknown value and gives all zeros.
    """
    blocks = {part: f"{part}_block" for part in n_codes}
    for part, count in n_codes.items():
        rows = rows.withMetadata(
            part, {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
        )
    if blocks:
        encoder = OneHotEncoder(
            inputCols=list(blocks), outputCols=list(blocks.values())
        )
        rows = encoder.fit(rows).transform(rows)
    columns = [blocks.get(part, part) for part in parts]
    return VectorAssembler(inputCols=columns, outputCol="vector").transform(rows)


def with_feature_vector(rows: DataFrame, encoding: Encoding, name: str) -> DataFrame:
    """Add the encoded features as a vector column, sparse where that is smaller. No job runs."""
    encoding.check_input(rows.schema)
    if (encoding.column_of[1:] < encoding.column_of[:-1]).any():
        raise InputError("A vector needs each column's encoded features side by side.")
    values, categories = {}, {}
    for no, column in enumerate(encoding.columns):
        first, *_ = features = encoding.features_of(column)
        if first.category is None:
            value = F.expr(
                scale_numeric_sql(column, first.fill_number, first.center, first.spread)
            )
        else:
            value = impute_categorical_column(column, first.fill_text)
            categories[f"value_{no}"] = [feature.category for feature in features]
        values[f"value_{no}"] = value
    # MLlib's stages stumble over unusual column names, so the row travels in one struct.
    encoded = rows.select(
        F.struct(*map(quote_identifier, rows.columns)).alias("row"),
        *(value.alias(part) for part, value in values.items()),
    )
    codes = {part: f"{part}_code" for part in categories}
    if categories:
        encoded = StringIndexerModel.from_arrays_of_labels(
            list(categories.values()),
            list(codes),
            list(codes.values()),
            handleInvalid="keep",
        ).transform(encoded)
    n_codes = {codes[part]: len(known) for part, known in categories.items()}
    vectors = assemble_vector(
        encoded, [codes.get(part, part) for part in values], n_codes
    )
    return vectors.select("row.*", F.col("vector").alias(name))
