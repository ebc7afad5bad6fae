"""Validation of logged labels, predictions and scores before evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.labels import HAS_LABEL, HAS_PREDICTION, HAS_PROBABILITY

# Maps each rejection reason to the condition a valid row must meet. The first failure is reported.
_VALIDATION_RULES = {
    "bad_label": HAS_LABEL,
    "bad_prediction": HAS_PREDICTION,
    "no_score": "score IS NOT NULL",
    "bad_score": HAS_PROBABILITY,
}


def filter_valid_predictions(df: DataFrame) -> DataFrame:
    """Keep rows with a valid label and prediction, regardless of score."""
    return df.filter(f"{HAS_LABEL} AND {HAS_PREDICTION}")


def filter_valid_probabilities(df: DataFrame) -> DataFrame:
    """Keep rows with a valid label and score, and drop the unvalidated ``prediction`` column."""
    return df.filter(f"{HAS_LABEL} AND {HAS_PROBABILITY}").drop("prediction")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a valid label, prediction and score."""
    return filter_valid_predictions(df).filter(HAS_PROBABILITY)


def with_rejection_reason(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows. If ``strict``, raise on any invalid row."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    validated_df = df.withColumn("reason", F.expr(f"CASE {when_clauses} END"))
    if strict and (row := validated_df.filter("reason IS NOT NULL").first()):
        raise InputError(f"A logged row is unusable: {row.asDict()}")
    return validated_df


def run_statuses(validated_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return row counts by rejection reason and a status for each registered or logged run."""
    count_exprs = {
        "n_rows": "count(*)",
        **{reason: f"count_if(reason = '{reason}')" for reason in _VALIDATION_RULES},
        "n_usable": "count_if(reason IS NULL)",
        "n_classes": "bit_count(bit_or(if(reason IS NULL, 1 << label, 0)))",
    }
    counts_df = validated_df.groupBy("run_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    all_runs_df = runs_df.selectExpr("run_id", "true AS registered").join(
        counts_df, "run_id", "full"
    )
    return all_runs_df.selectExpr(
        "run_id",
        "coalesce(registered, false) AS registered",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        """CASE WHEN n_rows IS NULL THEN 'no_rows'
                WHEN n_usable = 0 THEN 'no_usable_rows'
                WHEN n_classes = 1 THEN 'one_class'
                WHEN n_usable < n_rows THEN 'has_bad_rows'
                ELSE 'ok' END AS status""",
    )
