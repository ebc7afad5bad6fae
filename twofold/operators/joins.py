"""Lookup joins with size-based broadcasting and hot-key skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from twofold.functions.columns import SEED, quote_identifier
from twofold.runtime import materialize

BROADCAST_BYTES = 32 << 20
HOT_KEYS = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01


def _row_size_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of a row of ``df`` in bytes."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    return " + ".join(size_exprs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes with a single scan."""
    return df.selectExpr(f"sum({_row_size_sql(df)})").collect()[0][0] or 0


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is within the size limit. For joins without key skew."""
    return (
        F.broadcast(lookup)
        if estimate_size_bytes(lookup) <= BROADCAST_BYTES
        else lookup
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with one or a few rows per join key.

    A small lookup is broadcast. For a large lookup, only the hot-key entries are broadcast and
    the rows with other keys are shuffled. If the hot-key entries are also too large to broadcast,
    Spark's skew join optimization splits the matching rows. All strategies give the same result.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), keys, how)
    key_counts = (
        df.select(keys).sample(HOT_KEY_SAMPLE_FRACTION, SEED).groupBy(keys).count()
    )
    hot_keys = F.broadcast(
        materialize(key_counts.orderBy(F.desc("count")).limit(HOT_KEYS))
    )
    hot_lookup = broadcast_if_small(lookup.join(hot_keys, keys, "semi"))
    hot_joined = df.join(hot_keys, keys, "semi").join(hot_lookup, keys, how)
    return hot_joined.unionByName(
        df.join(hot_keys, keys, "anti").join(lookup, keys, how)
    )
