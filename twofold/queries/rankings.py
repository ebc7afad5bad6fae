"""Model selection and rankings for logged sessions and hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.functions.labels import RANKING_SCORE
from twofold.operators.joins import skew_join
from twofold.operators.logged_searches import evaluate_folds, ranked_candidates
from twofold.operators.metrics import evaluate
from twofold.operators.selection import DECLARED_ORDER, rank_by_f1, rank_by_roc_auc
from twofold.operators.validation import filter_valid_predictions
from twofold.runtime import run_concurrently, materialize
from twofold.sources.reports import ReportStore
from twofold.sources.tables import read_table

COMPARED_SCORERS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "matthews_corrcoef",
    "balanced_accuracy",
    "roc_auc",
    "average_precision",
)


def _read_flow(
    spark: SparkSession, data_dir: str, flow: str
) -> tuple[DataFrame, DataFrame]:
    """Return a flow's runs and their logged scores that have a valid label and prediction."""
    runs = read_table(spark, data_dir, "model_runs").filter(F.col("flow") == flow)
    predictions = filter_valid_predictions(read_table(spark, data_dir, "logged_scores"))
    return runs, skew_join(predictions, runs.select("run_id"), ["run_id"], "semi")


def _read_searches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "model_runs")
    return read_table(spark, data_dir, "logged_cv_scores"), runs


def best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each baseline session's best model, and write its name and the session summary."""
    runs, predictions = _read_flow(spark, data_dir, "baseline")
    scored_df = predictions.withColumn("score", F.expr(RANKING_SCORE)).filter(
        "score IS NOT NULL"
    )
    metrics = evaluate(scored_df, ["run_id"], ["roc_auc", "f1"]).join(runs, "run_id")
    ranked_df = materialize(
        rank_by_roc_auc(metrics, ["session_id"], DECLARED_ORDER).selectExpr(
            "session_id",
            "int(count(*) OVER (PARTITION BY session_id)) AS n_models",
            *("run_id", "model", "roc_auc", "f1", "place"),
        )
    )
    best_df = ranked_df.filter("place = 1").drop("place")
    reports = ReportStore.for_job(spark, out_dir, "best_model")
    run_concurrently(
        spark,
        lambda: reports.json("summary", ranked_df.drop("n_models"), by="session_id"),
        lambda: reports.lines(
            "best_model", best_df.select("session_id", "model"), by="session_id"
        ),
    )
    return best_df


def leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each tuning session's model families by test F1 and write the ranking as JSON."""
    runs, predictions = _read_flow(spark, data_dir, "tuning")
    metrics = evaluate(
        predictions, ["run_id"], ["n", "precision", "recall", "f1"]
    ).join(runs, "run_id")
    ranked_df = materialize(
        rank_by_f1(metrics, ["session_id"], DECLARED_ORDER).selectExpr(
            *("session_id", "run_id", "model", "n"),
            *(f"{metric} AS test_{metric}" for metric in ("precision", "recall", "f1")),
            "place",
            "place = 1 AS is_best",
        )
    )
    ReportStore.for_job(spark, out_dir, "leaderboard").json(
        "ranking", ranked_df, by="session_id"
    )
    return ranked_df


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every logged search candidate on each held-out fold."""
    metric_names = [
        "n",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "balanced_acc",
        "mcc",
        "roc_auc",
    ]
    return evaluate_folds(read_table(spark, data_dir, "logged_cv_scores"), metric_names)


def cv_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each logged candidate's fold F1 mean, std and rank, and write CSV per model family."""
    ranked_df = materialize(
        ranked_candidates(*_read_searches(spark, data_dir), ["f1"]).selectExpr(
            *("run_id", "candidate", "params", "n_folds"),
            *("mean_score AS mean_f1", "std_score AS std_f1", "place", "is_best"),
            "coalesce(model, 'unregistered') AS model",
        )
    )
    ReportStore.for_job(spark, out_dir, "cv_results").csv(
        "cv_results", ranked_df, by="model"
    )
    return ranked_df.drop("model")


def best_params_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate for each logged search and scorer."""
    best_df = ranked_candidates(
        *_read_searches(spark, data_dir), COMPARED_SCORERS
    ).filter("is_best")
    return best_df.select("run_id", "scorer", "candidate", "params", "mean_score")
