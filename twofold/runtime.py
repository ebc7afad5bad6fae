"""Checkpointing, size limit and parallelism helpers for running jobs safely on a cluster."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.errors import InputError, TooLargeError

MAX_CONCURRENT_JOBS = 8
MAX_SUMMARY_ROWS = 100_000
PORTION_ROWS = 200_000
SMALL_BATCH_BYTES = 2 << 20


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    If none is configured, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="twofold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run under the shared root."""
    return out_dir or f"{shared_root(spark)}/twofold/{job_name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger driver garbage collection to clean up the shuffle files of finished jobs.

    Spark removes them on driver GC, which runs only every 30 minutes on an idle driver.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` within a block, keeping its lineage to recompute lost partitions."""
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def with_small_arrow_batches(frame: DataFrame) -> DataFrame:
    """Return ``frame`` in an isolated session that sends small Arrow batches to Python workers.

    Spark builds and sends a batch of a few megabytes much faster than a default 64 MB batch. The
    caller's session config is unchanged, so concurrent jobs are unaffected.
    """
    session = frame.sparkSession.newSession()
    view = f"twofold_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SMALL_BATCH_BYTES)
    session.conf.set("spark.sql.shuffle.partitions", parallelism(frame.sparkSession))
    frame.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use all cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(frame: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive per-row work.

    Inputs that already have enough partitions are not shuffled.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= n_cores:
        return frame
    return frame.repartition(n_cores)


def repartition_by_size(frame: DataFrame) -> DataFrame:
    """Repartition like :func:`spread`, but scale the partition count with the row count."""
    n_partitions = math.ceil(frame.count() / PORTION_ROWS)
    if n_partitions > frame.sparkSession.sparkContext.defaultParallelism:
        return frame.repartition(n_partitions)
    return spread(frame)


def materialize_repartitioned(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` with at least one partition per core, even after a small shuffle."""
    checkpointed_df = materialize(frame)
    repartitioned_df = spread(checkpointed_df)
    return (
        checkpointed_df
        if repartitioned_df is checkpointed_df
        else materialize(repartitioned_df)
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"There are more than {limit:,} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_locally(summary: DataFrame, description: str) -> DataFrame:
    """Collect a summary with one row per model or candidate into a driver-local DataFrame."""
    rows = collect_bounded(summary, MAX_SUMMARY_ROWS, description)
    return create_local_dataframe(summary.sparkSession, rows, summary.schema)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
