"""SQL expression helpers. Column names are treated as data and may contain any character."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a finite float as a SQL double literal without loss of precision."""
    return f"({float(value)!r}D)"


def is_finite(expr: str) -> str:
    """Return a SQL predicate for a finite double. Spark orders NaN above infinity, so NaN fails too."""
    return f"abs({expr}) < double('Infinity')"


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to double and replaces NaN and infinities with null."""
    value = f"double({expr})"
    return f"if({is_finite(value)}, {value}, NULL)"


def sigmoid(log_odds: str) -> str:
    """Return SQL for the logistic function."""
    return f"1 / (1 + exp(-({log_odds})))"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length. Catalyst constant-folds it, so the plan stays small."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def element_of(values: Iterable, element_type: str, index: str | Column) -> Column:
    """Look up the element of a constant list at the zero-based ``index``."""
    return F.get(array_literal(values, element_type), index)


def seeded_hash(salt: str, *key_cols: str | Column, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash of ``key_cols``, deterministic for a given salt and seed.

    Unlike ``rand``, it is stable across task retries and repartitioning.
    """
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
