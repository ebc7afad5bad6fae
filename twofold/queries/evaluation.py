"""Evaluation of previous runs from their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.functions.rates import LABEL_METRICS
from twofold.operators import curves, metrics
from twofold.operators.estimates import estimate_ranking
from twofold.operators.joins import skew_join
from twofold.operators.margins import normalize_group_margins, fallback_scores
from twofold.operators.metrics import ALL_METRICS, PROBABILITY_METRICS, evaluate
from twofold.operators.validation import (
    filter_valid_rows,
    run_statuses,
    filter_valid_predictions,
    filter_valid_probabilities,
    with_rejection_reason,
)
from twofold.runtime import materialize
from twofold.sources.reports import ReportStore
from twofold.sources.tables import read_table

RUN_KEYS = ["run_id"]


def _read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logged_scores")


def _materialize_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        metrics.count_by_score(
            filter_valid_probabilities(_read_logged_scores(spark, data_dir)), RUN_KEYS
        )
    )


def validate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Return each run's validation status and quarantine invalid rows with their rejection reason."""
    validated_df = with_rejection_reason(_read_logged_scores(spark, data_dir), strict)
    reports = ReportStore.for_job(spark, out_dir, "validate_scores")
    reports.table("quarantine", validated_df.filter("reason IS NOT NULL"))
    return run_statuses(validated_df, read_table(spark, data_dir, "model_runs"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by true and predicted class, including zero-count cells."""
    counts_df = metrics.confusion_counts(
        filter_valid_predictions(_read_logged_scores(spark, data_dir)), RUN_KEYS
    )
    return metrics.confusion_cells(counts_df, RUN_KEYS)


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics on predicted labels, such as accuracy and Cohen's kappa."""
    return evaluate(
        filter_valid_predictions(_read_logged_scores(spark, data_dir)),
        RUN_KEYS,
        ["n", *LABEL_METRICS],
    )


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Brier score and log loss from its predicted probabilities."""
    return evaluate(
        filter_valid_probabilities(_read_logged_scores(spark, data_dir)),
        RUN_KEYS,
        ["n", "brier", "log_loss"],
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, counting tied positive-negative pairs as half."""
    valid_df = filter_valid_probabilities(_read_logged_scores(spark, data_dir))
    return evaluate(
        valid_df, RUN_KEYS, ["n_positive", "n_negative", "n_thresholds", "roc_auc"]
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision as a step sum without interpolation."""
    valid_df = filter_valid_probabilities(_read_logged_scores(spark, data_dir))
    return evaluate(valid_df, RUN_KEYS, ["n", "n_positive", "avg_precision"])


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each run's precision, recall, F1 and support per class, and write a text report."""
    counts_df = materialize(
        metrics.confusion_counts(
            filter_valid_predictions(_read_logged_scores(spark, data_dir)), RUN_KEYS
        )
    )
    reports = ReportStore.for_job(spark, out_dir, "classification_report")
    reports.lines(
        "class_report", metrics.class_report_text(counts_df, RUN_KEYS), by="run_id"
    )
    return metrics.class_report(counts_df, RUN_KEYS)


def evaluate_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute all eleven metrics for every run in one scan, write them as JSON and return them."""
    valid_df = filter_valid_rows(_read_logged_scores(spark, data_dir))
    metrics_df = materialize(evaluate(valid_df, RUN_KEYS, ["n", *ALL_METRICS]))
    ReportStore.for_job(spark, out_dir, "evaluate_runs").json("metrics", metrics_df)
    return metrics_df


def normalize_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the margins of rows without a probability to [0, 1] within each run."""
    normalized_df = normalize_group_margins(
        _read_logged_scores(spark, data_dir).filter("score IS NULL"), RUN_KEYS
    )
    return normalized_df.select("run_id", "row_id", "margin", "normalized")


def evaluate_margin_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate runs without probabilities on their normalized margins, falling back to zeros."""
    valid_df = filter_valid_probabilities(
        fallback_scores(_read_logged_scores(spark, data_dir), RUN_KEYS)
    )
    return evaluate(valid_df, [*RUN_KEYS, "basis"], ["n", *PROBABILITY_METRICS])


def evaluate_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run per clinic to find where it underperforms. Unknown clinics form one group."""
    clinics_df = read_table(spark, data_dir, "exams_test").select("row_id", "clinic")
    joined_df = skew_join(
        filter_valid_rows(_read_logged_scores(spark, data_dir)),
        clinics_df,
        ["row_id"],
        "left",
    )
    metric_names = ["n", "n_positive", "precision", "recall", "f1", "roc_auc", "brier"]
    return evaluate(joined_df, [*RUN_KEYS, "clinic"], metric_names)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant points."""
    return curves.roc_points(_materialize_score_counts(spark, data_dir), RUN_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve."""
    return curves.pr_points(_materialize_score_counts(spark, data_dir), RUN_KEYS)


def curve_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's ROC and precision-recall curves to 101 exact points for plotting."""
    return curves.plot_points(_materialize_score_counts(spark, data_dir), RUN_KEYS)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC within 0.005 and average precision within 0.01 from binned counts."""
    return estimate_ranking(
        filter_valid_probabilities(_read_logged_scores(spark, data_dir)), RUN_KEYS
    )
