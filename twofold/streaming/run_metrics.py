"""Per-run metric tables, updated incrementally as scored rows arrive.

Streaming state holds per-run counts or sketches, never raw rows. No watermark is set, so
late-arriving rows are always included.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twofold.functions.rates import CONFUSION_COUNTS
from twofold.operators import metrics
from twofold.operators.estimates import class_quantiles, roc_auc_from_quantiles
from twofold.operators.selection import DECLARED_ORDER, rank_by_f1
from twofold.operators.validation import (
    filter_valid_rows,
    filter_valid_predictions,
    filter_valid_probabilities,
)
from twofold.runtime import cached, materialize
from twofold.sources.committed import CommittedTable, upsert_rows
from twofold.streaming.batches import backfill, start

RUN_KEY = ["run_id"]
METRICS_BY_FLOW = {
    "baseline": metrics.BASELINE_METRICS,
    "tuning": metrics.TUNING_METRICS,
}


class StreamingAggregateTable(ABC):
    """Base class that maintains ``table`` from a streaming aggregation in update mode."""

    def __init__(
        self, aggregation_df: DataFrame, folder: str, schema: str, part_by: str = "0"
    ):
        self.aggregation = aggregation_df
        self.folder = folder
        self.table = CommittedTable(
            aggregation_df.sparkSession, f"{folder}/table", schema, part_by
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query. State is small, so use ``create_stream_session`` to read the source."""
        return start(self.aggregation, self._apply, self.folder, "update", every)

    def _apply(self, updates_df: DataFrame, batch_id: object) -> None:
        # Streaming state only advances if the batch is computed, so compute it even on a replay.
        with cached(updates_df):
            self.store(updates_df, batch_id)

    @abstractmethod
    def store(self, updates_df: DataFrame, batch_id: object) -> None:
        """Apply the aggregation's updated rows to the table."""


class SessionLeaderboard(StreamingAggregateTable):
    """Tracks each registered run's confusion counts, accuracy, F1 and rank within its session."""

    def __init__(self, scores_df: DataFrame, runs_df: DataFrame, folder: str):
        super().__init__(
            metrics.evaluate(
                filter_valid_predictions(scores_df),
                RUN_KEY,
                [*CONFUSION_COUNTS, "accuracy", "f1"],
            ),
            folder,
            """session_id long, run_id long, model string, tn long, fp long, fn long, tp long,
               accuracy double, f1 double, place int""",
        )
        self.runs = runs_df

    def store(self, updates_df: DataFrame, batch_id: object) -> None:
        def upsert_and_rank(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            merged_df = upsert_rows(
                existing_df.select(new_df.columns), new_df, RUN_KEY
            ).join(self.runs, "run_id")
            return rank_by_f1(merged_df, ["session_id"], DECLARED_ORDER).select(
                existing_df.columns
            )

        self.table.merge(updates_df, batch_id, upsert_and_rank)


class DailyMetrics(StreamingAggregateTable):
    """Tracks metrics by run and scoring date. A late row rewrites only its monthly partition."""

    KEYS = ["run_id", "scored_on"]

    def __init__(self, scores_df: DataFrame, folder: str):
        dated_scores_df = filter_valid_rows(scores_df).withColumn(
            "scored_on", F.to_date("scored_at")
        )
        super().__init__(
            metrics.evaluate(
                dated_scores_df,
                self.KEYS,
                ["n", "n_positive", "accuracy", "f1", "brier"],
            ),
            folder,
            """run_id long, scored_on date, n long, n_positive long,
               accuracy double, f1 double, brier double""",
            part_by="year(scored_on) * 100 + month(scored_on)",
        )

    def store(self, updates_df: DataFrame, batch_id: object) -> None:
        self.table.upsert(updates_df, batch_id, self.KEYS)


class RunningRocAuc(StreamingAggregateTable):
    """Estimates each run's ROC AUC to within 0.0014, using one quantile sketch per class."""

    def __init__(self, scores_df: DataFrame, folder: str):
        super().__init__(
            class_quantiles(filter_valid_probabilities(scores_df), RUN_KEY),
            folder,
            "run_id long, n_positive long, n_negative long, roc_auc double",
        )

    def store(self, updates_df: DataFrame, batch_id: object) -> None:
        self.table.upsert(
            roc_auc_from_quantiles(updates_df, RUN_KEY), batch_id, RUN_KEY
        )


class RecordedMetrics:
    """Maintains a ``table`` of each run's exact test metrics, using its flow's metric names.

    Ranking metrics are not additive across batches, but per-score counts are. The count and metric
    tables are both partitioned by run, so runs without new rows are neither read nor rewritten.
    """

    def __init__(self, runs_df: DataFrame, folder: str):
        spark, self.runs = runs_df.sparkSession, runs_df
        counts_schema = "run_id long, score double, tn long, fp long, fn long, tp long"
        metrics_schema = "run_id long, model string, metric string, value double"
        self.tallies = CommittedTable(
            spark, f"{folder}/tallies", counts_schema, "run_id"
        )
        self.table = CommittedTable(
            spark, f"{folder}/metrics", metrics_schema, "run_id"
        )

    def apply(self, scores_df: DataFrame, batch_id: object) -> None:
        """Add a batch of scored rows. If interrupted, retry with the same ``batch_id``."""
        self._add(
            metrics.count_by_score(filter_valid_rows(scores_df), RUN_KEY), batch_id
        )

    def catch_up(self, log_df: DataFrame, n_batches: int) -> None:
        """Backfill the delta between the full score log and the stored counts, by time window.

        Rows are never double-counted, even if the log has grown or an earlier call was interrupted.
        """
        keys = [*RUN_KEY, "score"]
        counts_by_time_df = metrics.count_by_score(
            filter_valid_rows(log_df), [*RUN_KEY, "scored_at"]
        )
        log_counts_df = counts_by_time_df.groupBy(keys).agg(
            F.max("scored_at").alias("at"), *metrics.sum_confusion_counts()
        )
        existing_df = self.tallies.read().select(
            *keys, F.struct(*CONFUSION_COUNTS).alias("had")
        )
        delta_df = log_counts_df.join(existing_df, keys, "left").selectExpr(
            *keys,
            "at",
            *(
                f"greatest({column} - zeroifnull(had.{column}), 0) AS {column}"
                for column in CONFUSION_COUNTS
            ),
        )
        backfill(
            materialize(delta_df.filter(f"{' + '.join(CONFUSION_COUNTS)} > 0")),
            "at",
            self._add,
            n_batches,
        )

    def _add(self, counts_df: DataFrame, batch_id: object) -> None:
        """Merge counts and recompute metrics. Counts are committed last, so retries are safe."""
        if self.tallies.has_batch(batch_id):
            return
        new_df = materialize(counts_df.select(*RUN_KEY, "score", *CONFUSION_COUNTS))
        combined_df = self.tallies.read(self.tallies.parts_of(new_df)).unionByName(
            new_df
        )
        total_counts_df = materialize(
            combined_df.groupBy(*RUN_KEY, "score").agg(*metrics.sum_confusion_counts())
        )
        metrics_df = metrics.evaluate_score_counts(
            total_counts_df, RUN_KEY, metrics.ALL_METRICS
        )
        when_clauses = " ".join(
            f"WHEN '{flow}' THEN map({', '.join(f'{name!r}, {column}' for name, column in flow_metrics.items())})"
            for flow, flow_metrics in METRICS_BY_FLOW.items()
        )
        unpivoted_df = metrics_df.join(self.runs, "run_id").selectExpr(
            "run_id",
            "model",
            f"explode(CASE flow {when_clauses} END) AS (metric, value)",
        )
        self.table.replace(unpivoted_df, None)
        self.tallies.replace(total_counts_df, batch_id)
