"""Seeded sampling and fold assignment, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.columns import SEED, quote_identifier, seeded_hash
from twofold.operators.ordering import with_row_number, bucket_by_hash, over_clause
from twofold.operators.splits import IDENTITY


def draw_sample(
    df: DataFrame,
    size: int,
    salt: str,
    id_columns: Sequence[str] = IDENTITY,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``min(size, df.count())`` rows without replacement, numbered by ``draw_no``.

    Each task keeps only its ``size`` lowest hashes, which avoids a full sort or shuffle.
    """
    other_columns = [
        quote_identifier(name) for name in df.columns if name not in id_columns
    ]
    hashed = df.withColumn("_draw", seeded_hash(salt, *id_columns, seed=seed))
    sampled = hashed.orderBy("_draw", *id_columns).limit(size)
    draw_no = f"row_number() {over_clause([], ['_draw', *id_columns])} AS draw_no"
    return sampled.selectExpr(draw_no, *id_columns, *other_columns)


def validate_fold_count(n_folds: int) -> None:
    """Raise ``InputError`` unless there is at least one training fold and one held-out fold."""
    if n_folds < 2:
        raise InputError(f"Cross-validation needs at least two folds, not {n_folds}.")


def with_stratified_folds(
    df: DataFrame,
    n_folds: int = 5,
    id_columns: Sequence[str] = IDENTITY,
    seed: int = SEED,
) -> DataFrame:
    """Add a random stratified ``fold``. Fold sizes differ by at most 1, per class and overall.

    Rows are ordered by class and then by a seeded hash, and assigned to folds round-robin.
    """
    validate_fold_count(n_folds)
    hashed = df.withColumn("_draw", seeded_hash("fold", *id_columns, seed=seed))
    # Store the label in the sign bit so that one class sorts entirely before the other.
    stratified = hashed.withColumn(
        "_draw", F.expr("(_draw >>> 1) | (bigint(label) << 63)")
    )
    numbered = with_row_number(
        bucket_by_hash(stratified, "_draw"), [], ["_draw", *id_columns], "_turn"
    )
    return numbered.withColumn("fold", F.expr(f"int(_turn % {n_folds})")).drop(
        "_draw", "_turn"
    )
