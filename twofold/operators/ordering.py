"""Running totals, row numbers and lead values over groups of any size.

A standard window processes each group in a single task. These operators split the rows into
ordered buckets, apply the window within each bucket, and add one boundary row per bucket to carry
state from the other buckets. Even a heavily skewed group is distributed across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.runtime import materialize, parallelism

BUCKET_COLUMN = "_slice"
BUCKETS_PER_TASK = 4

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _bucket_count(frame: DataFrame) -> int:
    return BUCKETS_PER_TASK * parallelism(frame.sparkSession)


def bucket_by_value(
    frame: DataFrame, column: str, descending: bool = False
) -> DataFrame:
    """Bucket a materialized DataFrame by the quantiles of a double column.

    Tied values share a bucket, so aggregate them first.
    """
    n_buckets = _bucket_count(frame)
    quantiles = frame.approxQuantile(
        column, [i / n_buckets for i in range(1, n_buckets)], 0.5 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET_COLUMN, handleInvalid="keep"
    )
    bucket_expr = f"int(-{BUCKET_COLUMN})" if descending else f"int({BUCKET_COLUMN})"
    return bucketizer.transform(frame).withColumn(BUCKET_COLUMN, F.expr(bucket_expr))


def bucket_by_hash(frame: DataFrame, column: str) -> DataFrame:
    """Bucket by the leading bits of a uniformly distributed 64-bit column, without a scan."""
    n_bits = math.ceil(math.log2(_bucket_count(frame)))
    return frame.withColumn(BUCKET_COLUMN, F.shiftright(column, 64 - n_bits))


def bucket_by_range(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    """Bucket a materialized DataFrame by range partitioning on any sortable columns.

    The result is checkpointed to keep the sampled range boundaries stable.
    """
    partitioned = frame.repartitionByRange(parallelism(frame.sparkSession), *order)
    return materialize(partitioned.withColumn(BUCKET_COLUMN, F.spark_partition_id()))


def over_clause(
    partition: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(partition)}" if partition else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def with_running_totals(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add each column's per-group cumulative sum ``<column>_running`` and total ``<column>_total``."""
    preceding_window = over_clause(
        keys, [BUCKET_COLUMN], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    boundary_rows = (
        bucketed.groupBy(*keys, BUCKET_COLUMN)
        .agg(*(F.expr(f"sum({column}) AS {column}") for column in columns))
        .selectExpr(
            *keys,
            BUCKET_COLUMN,
            "true AS _opening",
            *(
                f"sum({column}) {over_clause(keys)} AS {column}_total"
                for column in columns
            ),
            *(f"sum({column}) {preceding_window} AS {column}" for column in columns),
        )
    )
    running_window = over_clause(
        [*keys, BUCKET_COLUMN], ["_opening NULLS LAST", *order], CUMULATIVE_FRAME
    )
    sums = {}
    for column in columns:
        sums[f"{column}_running"] = F.expr(f"sum({column}) {running_window}")
        sums[f"{column}_total"] = F.expr(f"first({column}_total) {running_window}")
    combined = bucketed.unionByName(boundary_rows, allowMissingColumns=True)
    return combined.withColumns(sums).filter("_opening IS NULL").drop("_opening")


def with_row_number(
    bucketed: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group as the column ``name``."""
    running_counts = with_running_totals(
        bucketed.withColumn("_one", F.lit(1)), keys, order, ["_one"]
    )
    numbered = running_counts.withColumn(name, F.expr("_one_running - 1"))
    return numbered.drop("_one", "_one_running", "_one_total", BUCKET_COLUMN)


def with_next_value(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    wrap: bool = False,
) -> DataFrame:
    """Add ``following``, the value of ``column`` in the group's next row by ascending ``order``.

    The last row gets null, or the first row's value if ``wrap`` is set. ``is_first`` flags the
    first row of each group.
    """
    group_window = over_clause(keys, [BUCKET_COLUMN])
    lead_expr = f"lead({column}) {group_window}"
    if wrap:
        lead_expr = f"coalesce({lead_expr}, first({column}) {group_window})"
    boundary_rows = (
        bucketed.groupBy(*keys, BUCKET_COLUMN)
        .agg(F.expr(f"min_by({column}, struct({', '.join(order)})) AS {column}"))
        .selectExpr(
            *keys,
            BUCKET_COLUMN,
            f"row_number() {group_window} AS _closing",
            f"{lead_expr} AS {column}",
        )
    )
    over_bucket = partial(
        over_clause, [*keys, BUCKET_COLUMN], ["_closing NULLS FIRST", *order]
    )
    with_lead = bucketed.unionByName(
        boundary_rows, allowMissingColumns=True
    ).selectExpr(
        "*",
        f"lead({column}) {over_bucket()} AS following",
        f"row_number() {over_bucket()} = 1 AND last(_closing) {over_bucket(_UNBOUNDED_FRAME)} = 1 AS is_first",
    )
    return with_lead.filter("_closing IS NULL").drop("_closing")


def with_rank(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a one-based rank, ``place``, within small groups such as a model's features."""
    return frame.withColumn("place", F.expr(f"row_number() {over_clause(keys, order)}"))
