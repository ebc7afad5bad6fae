"""Per-group Platt scaling (Platt, 1999), which calibrates held-out margins into probabilities."""

from __future__ import annotations

from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import ConvergenceError
from twofold.functions.columns import element_of, is_finite, sigmoid
from twofold.functions.labels import HAS_LABEL
from twofold.operators.joins import skew_join
from twofold.runtime import create_local_dataframe, materialize

GROUPS_AT_ONCE = 100_000
MAX_PASSES = 200
TOLERANCE = 1e-10

# Per-group loss, gradient and Hessian, where z = slope * x + shift and p = sigmoid(z).
_NEWTON_SUMS_SQL = """array(sum(greatest(z, 0) + log1p(exp(-abs(z))) - target * z),
                 sum((p - target) * x), sum(p - target),
                 sum(p * (1 - p) * x * x), sum(p * (1 - p) * x), sum(p * (1 - p)))"""


def fit_sigmoids(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fit a ``slope`` and ``shift`` per group on rows with a valid ``label`` and finite ``margin``.

    Each pass is one aggregation that takes a damped Newton step for up to ``GROUPS_AT_ONCE`` groups.
    """
    valid_df = df.filter(f"{HAS_LABEL} AND {is_finite('margin')}")
    summary_df = valid_df.groupBy(keys).agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = 0) AS n_negative"),
        F.expr("avg(margin) AS center"),
        F.expr("max(margin) - min(margin) AS span"),
        F.expr("0 AS group_no"),
    )
    fitted_dfs = []
    for group_batch in batched(summary_df.toLocalIterator(), GROUPS_AT_ONCE):
        indexed_rows = (
            (*row[:-1], group_no) for group_no, row in enumerate(group_batch)
        )
        groups_df = create_local_dataframe(
            df.sparkSession, indexed_rows, summary_df.schema
        )
        fitted_dfs.append(_fit_groups(valid_df, keys, groups_df, len(group_batch)))
    if not fitted_dfs:
        return summary_df.selectExpr(
            *keys, "n_positive", "n_negative", "0D AS slope", "0D AS shift"
        )
    return reduce(DataFrame.union, fitted_dfs)


def _fit_groups(
    valid_df: DataFrame, keys: list[str], groups_df: DataFrame, n_groups: int
) -> DataFrame:
    points_df = skew_join(valid_df, groups_df, keys).selectExpr(
        "group_no",
        "coalesce(try_divide(margin - center, span), 0) AS x",
        "if(label = 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)) AS target",
    )
    coefficients = _fit_coefficients(materialize(points_df), n_groups)
    slope = "coalesce(try_divide(line[0], span), 0)"
    return _with_coefficients(groups_df, coefficients).selectExpr(
        *(*keys, "n_positive", "n_negative"),
        f"{slope} AS slope",
        f"line[1] - {slope} * center AS shift",
    )


def _with_coefficients(df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    return df.withColumn(
        "line", element_of(coefficients.tolist(), "array<double>", "group_no")
    )


def _fit_coefficients(points_df: DataFrame, n_groups: int) -> np.ndarray:
    """Fit each group's (slope, shift) on its rescaled margins ``x``."""
    coefficients = np.zeros((n_groups, 2))
    step = np.zeros((n_groups, 2))
    best_loss = np.full(n_groups, np.inf)
    for _ in range(MAX_PASSES):
        scored_df = _with_coefficients(points_df, coefficients + step).selectExpr(
            "*", "line[0] * x + line[1] AS z", f"{sigmoid('z')} AS p"
        )
        for group_no, sums in (
            scored_df.groupBy("group_no").agg(F.expr(_NEWTON_SUMS_SQL)).collect()
        ):
            loss, grad_slope, grad_shift, hess_slope, hess_cross, hess_shift = sums
            if loss > best_loss[group_no] * (1 + 1e-13):
                step[group_no] /= 2
                continue
            coefficients[group_no], best_loss[group_no] = (
                coefficients[group_no] + step[group_no],
                loss,
            )
            # If all margins are equal, the slope is unidentifiable and stays 0.
            hessian = [[hess_slope or 1.0, hess_cross], [hess_cross, hess_shift]]
            step[group_no] = -np.linalg.solve(hessian, [grad_slope, grad_shift])
        if (np.abs(step) <= TOLERANCE * (1 + np.abs(coefficients))).all():
            return coefficients + step
    raise ConvergenceError(f"Some sigmoids did not converge in {MAX_PASSES} passes.")
