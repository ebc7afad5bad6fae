"""Validity rules for labels, predictions and probabilities."""

from __future__ import annotations

from collections.abc import Collection

from twofold.functions.columns import finite_or_null

# Accepted label column names, in order of precedence.
LABEL_COLUMN_NAMES = ("target", "condition")

HAS_LABEL = "label IN (0, 1)"
HAS_PREDICTION = "prediction IN (0, 1)"
HAS_PROBABILITY = "score >= 0 AND score <= 1"

# Rows are ranked by probability, falling back to the margin. Non-finite values become null.
RANKING_SCORE = finite_or_null("coalesce(score, margin)")


def find_label_column(names: Collection[str]) -> str | None:
    """Return the label column in ``names``, if any. Matching is case- and whitespace-sensitive."""
    return next((name for name in LABEL_COLUMN_NAMES if name in names), None)


def is_binary(target: str) -> str:
    """Return a SQL predicate for ``target`` truncating to 0 or 1 that allows Parquet pushdown."""
    return f"{target} > -1 AND {target} < 2"


def target_to_label(target: str) -> str:
    """Return SQL for ``target`` truncated toward zero, or null if the result is not 0 or 1."""
    return f"if({is_binary(target)}, int({target} >= 1), NULL)"


def invalid_label_reason(target: str) -> str:
    """Return SQL for the reason ``target`` is an invalid label, or null if it is valid."""
    return f"""CASE WHEN {target} IS NULL OR isnan({target}) THEN 'missing'
                    WHEN NOT ({is_binary(target)}) THEN 'out_of_range' END"""
