"""Margin-based scores in [0, 1] for models that do not output probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.columns import finite_or_null, is_finite
from twofold.operators.joins import skew_join
from twofold.runtime import materialize

# Added to the margin range so that constant margins scale to 0 instead of dividing by zero.
RANGE_PADDING = 1e-8

_NORMALIZED = f"(margin - lowest) / (highest - lowest + {RANGE_PADDING}D)"


def _margin_bounds(df: DataFrame, keys: list[str], *extra_aggregates: str) -> DataFrame:
    margin = finite_or_null("margin")
    aggregates = (
        f"min({margin}) AS lowest",
        f"max({margin}) AS highest",
        *extra_aggregates,
    )
    return df.groupBy(keys).agg(*map(F.expr, aggregates))


def normalize_group_margins(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows with a finite ``margin`` and min-max scale it per group into ``normalized``."""
    finite_df = df.filter(is_finite("margin"))
    with_bounds = skew_join(
        finite_df, materialize(_margin_bounds(finite_df, keys)), keys
    )
    return with_bounds.selectExpr("*", f"{_NORMALIZED} AS normalized").drop(
        "lowest", "highest"
    )


def fallback_scores(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return a fallback ``score`` and its ``basis`` for rows in groups whose scores are all null.

    The fallback is the min-max scaled margin, or 0 if the group has no finite margin either.
    """
    unscored = (
        _margin_bounds(df, keys, "count(score) AS scores")
        .filter("scores = 0")
        .drop("scores")
    )
    with_bounds = skew_join(df.filter("score IS NULL"), materialize(unscored), keys)
    return (
        with_bounds.filter(f"lowest IS NULL OR {is_finite('margin')}")
        .withColumn("basis", F.expr("if(lowest IS NULL, 'zeros', 'margin')"))
        .withColumn("score", F.expr(f"if(lowest IS NULL, 0D, {_NORMALIZED})"))
        .drop("lowest", "highest")
    )
