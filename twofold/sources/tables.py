"""Batch and streaming readers for Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.sources.folders import is_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_stream_session(
    spark: SparkSession, state_partitions: int = 8
) -> SparkSession:
    """Clone the session and configure it for small streaming state without affecting other jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up new files."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
