"""Intermediate tables written to shared storage as compressed Parquet to survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from twofold.runtime import output_folder
from twofold.sources.folders import resolve_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]


def write_parquet_v2(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet v2, which supports delta encoding of integers, and read it back."""
    options = {"parquet.block.size": 32 << 20, "parquet.writer.version": "v2"}
    df.write.options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table, retained so that lazy results can read it."""
    return _write_and_read(df, output_folder(df.sparkSession, None, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the context exits.

    Tables are written to a dedicated temporary directory, and only that directory is deleted.
    """
    scratch_dir = output_folder(spark, None, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield lambda df: _write_and_read(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def rolling_scratch_table(spark: SparkSession) -> Iterator[Materializer]:
    """Like :func:`scratch_tables`, but delete each table once the next one has been written."""
    with ExitStack() as stack:

        def materialize_next(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(scratch_tables(spark))(df)

        yield materialize_next
