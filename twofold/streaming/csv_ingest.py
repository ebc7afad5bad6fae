"""Streaming ingestion of CSV lines into a typed table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twofold.operators.csv_records import (
    judge_lines,
    line_counts,
    loaded_records,
    rejected_lines,
)
from twofold.runtime import cached, run_concurrently, create_local_dataframe, spread
from twofold.sources.committed import CommittedTable
from twofold.sources.deliveries import Delivery
from twofold.streaming.batches import start


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(column).alias(column) for column in new.columns if column != "file_id"
    )
    return stored.unionByName(new).groupBy("file_id").agg(*sum_exprs)


class CsvIngest:
    """Ingests a streaming delivery into the ``records``, ``quarantine`` and ``counts`` tables.

    Each batch is parsed once and committed to each table exactly once, even across restarts.
    """

    def __init__(
        self, delivery: Delivery, column_types: Mapping[str, str], folder: str
    ):
        self.delivery = delivery
        self.types = column_types
        self.folder = folder
        spark = delivery.files.sparkSession
        empty_df = self._judged(
            create_local_dataframe(spark, [], delivery.lines.schema)
        )
        self.records, self.quarantine, self.counts = (
            CommittedTable(spark, f"{folder}/{name}", transform(empty_df).schema)
            for name, transform in (
                ("records", loaded_records),
                ("quarantine", rejected_lines),
                ("counts", line_counts),
            )
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        return start(self.delivery.lines, self.apply, self.folder, every=every)

    def apply(self, lines_df: DataFrame, batch_id: object) -> None:
        """Parse and validate a batch of lines, then update all three tables."""
        with cached(self._judged(spread(lines_df))) as validated_df:
            run_concurrently(
                lines_df.sparkSession,
                partial(self.records.append, loaded_records(validated_df), batch_id),
                partial(self.quarantine.append, rejected_lines(validated_df), batch_id),
                partial(
                    self.counts.merge,
                    line_counts(validated_df),
                    batch_id,
                    _merge_counts,
                ),
            )

    def _judged(self, lines_df: DataFrame) -> DataFrame:
        return judge_lines(Delivery(self.delivery.files, lines_df), self.types)
