"""Helpers for loading a table in micro-batches, either from a stream or through a backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from twofold.sources.versions import generate_version_name

BatchHandler = Callable[[DataFrame, object], None]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    folder: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID, checkpointing under ``folder``.

    By default, the query processes all available data and stops. If ``every`` sets a trigger
    interval (such as ``"1 minute"``), it keeps running. On restart, an interrupted batch is
    replayed with the same ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{folder}/progress").start()


def backfill(
    df: DataFrame, time_column: str, handler: BatchHandler, n_batches: int
) -> None:
    """Split ``df`` into equal-length time windows and pass them to ``handler`` in order.

    A window's rows can change between calls, so every batch gets a unique ID. Either pass only
    new rows or use an idempotent handler.
    """
    min_expr = f"min({time_column})"
    max_expr = f"max({time_column})"
    window_end_exprs = (
        f"string({max_expr} - ({max_expr} - {min_expr}) / {n_batches} * {i})"
        for i in range(n_batches)
    )
    time_type = df.schema[time_column].dataType.simpleString()
    previous_predicate = "false"
    for window_end in dict.fromkeys(
        filter(None, reversed(df.selectExpr(*window_end_exprs).first()))
    ):
        cutoff_predicate = f"{time_column} <= cast('{window_end}' AS {time_type})"
        handler(
            df.filter(f"{cutoff_predicate} AND NOT {previous_predicate}"),
            generate_version_name(),
        )
        previous_predicate = cutoff_predicate
