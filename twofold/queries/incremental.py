"""Incremental batch and streaming jobs. Each job returns the contents of its target table.

Rerunning a job with the same ``out_dir`` resumes where it stopped and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.queries.exams import EXAM_TYPES
from twofold.runtime import output_folder
from twofold.sources.deliveries import Delivery
from twofold.sources.model_tables import read_model
from twofold.sources.tables import read_table, create_stream_session, read_table_stream
from twofold.streaming.batches import backfill
from twofold.streaming.csv_ingest import CsvIngest
from twofold.streaming.feed_scores import CurrentScores, ScoreLog
from twofold.streaming.run_metrics import (
    DailyMetrics,
    StreamingAggregateTable,
    RecordedMetrics,
    RunningRocAuc,
    SessionLeaderboard,
)


def _read_live_table(aggregate: StreamingAggregateTable) -> DataFrame:
    aggregate.start().awaitTermination()
    return aggregate.table.read()


def upsert_feed_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert each exam's latest score, processing the feed in time-based batches."""
    output_path = output_folder(spark, out_dir, "upsert_feed_scores")
    scores = CurrentScores(spark, read_model(spark, data_dir, "logreg_l2"), output_path)
    backfill(
        read_table(spark, data_dir, "exam_feed"), "sent_at", scores.apply, n_batches
    )
    return scores.read()


def upsert_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert each run's exact metrics, processing the logged scores in time-based batches."""
    output_path = output_folder(spark, out_dir, "upsert_run_metrics")
    metrics = RecordedMetrics(read_table(spark, data_dir, "model_runs"), output_path)
    metrics.catch_up(read_table(spark, data_dir, "logged_scores"), n_batches)
    return metrics.table.read()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest streamed CSV lines into a typed table and return line counts by file and outcome."""
    delivery = Delivery(
        read_table(spark, data_dir, "csv_files"),
        read_table_stream(spark, data_dir, "csv_lines"),
    )
    ingest = CsvIngest(
        delivery, EXAM_TYPES, output_folder(spark, out_dir, "stream_csv_ingest")
    )
    ingest.start().awaitTermination()
    return ingest.counts.read()


def stream_score_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each streamed exam message exactly once with the saved gradient boosting model."""
    output_path = output_folder(spark, out_dir, "stream_score_feed")
    score_log = ScoreLog(
        spark, read_model(spark, data_dir, "gradient_boosting"), output_path
    )
    score_log.start(read_table_stream(spark, data_dir, "exam_feed")).awaitTermination()
    return score_log.table.read()


def stream_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's confusion counts, F1 and rank within its session."""
    scores = read_table_stream(create_stream_session(spark), data_dir, "logged_scores")
    output_path = output_folder(spark, out_dir, "stream_run_metrics")
    return _read_live_table(
        SessionLeaderboard(
            scores, read_table(spark, data_dir, "model_runs"), output_path
        )
    )


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute metrics per run and scoring date, updating past dates as late data arrives."""
    scores = read_table_stream(create_stream_session(spark), data_dir, "logged_scores")
    return _read_live_table(
        DailyMetrics(scores, output_folder(spark, out_dir, "stream_daily_metrics"))
    )


def stream_roc_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's ROC AUC without storing individual rows."""
    scores = read_table_stream(create_stream_session(spark), data_dir, "logged_scores")
    return _read_live_table(
        RunningRocAuc(scores, output_folder(spark, out_dir, "stream_roc_auc"))
    )
