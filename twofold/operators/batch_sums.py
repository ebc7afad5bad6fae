"""Array-valued aggregation for jobs that process Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

# Maximum number of partial sums per key that a task merges or the driver collects.
FAN_IN = 16

Summands = Iterable[tuple[int, np.ndarray]]

_SUMS_SCHEMA = (
    StructType()
    .add("key", LongType())
    .add("source", LongType())
    .add("sum", BinaryType())
)


def _sum_by_key(summands: Summands) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, array in summands:
        if key in totals:
            totals[key] += array
        else:
            totals[key] = np.array(array, np.float64)
    return totals


def _totals_to_table(totals: dict[int, np.ndarray], source_id: int) -> pa.Table:
    return pa.table(
        {
            "key": pa.array(list(totals), pa.int64()),
            "source": pa.array([source_id] * len(totals), pa.int64()),
            "sum": pa.array(
                [total.tobytes() for total in totals.values()], pa.binary()
            ),
        }
    )


def _table_to_summands(table: pa.Table) -> Summands:
    ordered = table.sort_by("source")
    return zip(
        ordered["key"].to_pylist(),
        (np.frombuffer(s.as_buffer()) for s in ordered["sum"]),
    )


def sum_over_batches(
    df: DataFrame, summarize_batch: Callable[[pa.RecordBatch], Summands]
) -> dict[int, np.ndarray]:
    """Sum the model-sized arrays yielded by ``summarize_batch`` by key, in a single pass.

    Each task sums its own batches, then a tree aggregation shuffles and merges the partial sums
    ``FAN_IN`` at a time. The returned arrays are flattened.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_key(
            summand for batch in batches for summand in summarize_batch(batch)
        )
        yield from _totals_to_table(
            totals, TaskContext.get().partitionId()
        ).to_batches()

    def merge_sums(sums: pa.Table) -> pa.Table:
        return _totals_to_table(
            _sum_by_key(_table_to_summands(sums)), sums["source"][0].as_py() // FAN_IN
        )

    sums_df = df.mapInArrow(sum_partition, _SUMS_SCHEMA)
    n_sources = df.rdd.getNumPartitions()
    while n_sources > FAN_IN:
        sums_df = sums_df.groupBy("key", F.expr(f"source div {FAN_IN}")).applyInArrow(
            merge_sums, _SUMS_SCHEMA
        )
        n_sources = -(-n_sources // FAN_IN)
    return _sum_by_key(_table_to_summands(sums_df.toArrow()))
