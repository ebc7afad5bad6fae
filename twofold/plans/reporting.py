"""Model evaluation reports shared by all jobs."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold import __version__
from twofold.errors import InputError
from twofold.explain.attributions import TOP_FEATURES, summary_plot_points, summarise
from twofold.functions.columns import array_literal
from twofold.functions.rates import CONFUSION_COUNTS
from twofold.models.model import Model
from twofold.operators import curves, metrics
from twofold.operators.scoring import score_with_models
from twofold.runtime import run_concurrently, materialize_locally, materialize, spread
from twofold.sources.folders import read_json_document
from twofold.sources.reports import ReportStore
from twofold.sources.scratch import scratch_tables
from twofold.sources.versions import VersionedDocumentStore, generate_version_name

MODEL_KEYS = ["model"]


def write_evaluation(reports: ReportStore, scored_df: DataFrame) -> DataFrame:
    """Write each model's reports from one pass over its scored rows, and return its metrics."""
    spark = scored_df.sparkSession
    score_counts_df = materialize(metrics.count_by_score(scored_df, MODEL_KEYS))

    def write_summaries() -> DataFrame:
        metric_names = ["n", *CONFUSION_COUNTS, *metrics.ALL_METRICS]
        metrics_df = materialize_locally(
            metrics.evaluate_score_counts(score_counts_df, MODEL_KEYS, metric_names),
            "models",
        )
        confusion_df = metrics.confusion_cells(metrics_df, MODEL_KEYS)
        class_report_df = metrics.class_report_text(metrics_df, MODEL_KEYS)
        run_concurrently(
            spark,
            lambda: reports.json("metrics", metrics_df, by="model"),
            lambda: reports.csv("confusion_matrix", confusion_df, by="model"),
            lambda: reports.lines("class_report", class_report_df, by="model"),
        )
        return metrics_df

    metrics_df, *_ = run_concurrently(
        spark,
        write_summaries,
        lambda: reports.table(
            "roc_curve", curves.roc_points(score_counts_df, MODEL_KEYS), by="model"
        ),
        lambda: reports.table(
            "pr_curve", curves.pr_points(score_counts_df, MODEL_KEYS), by="model"
        ),
    )
    return metrics_df


def evaluate_on_test(
    reports: ReportStore, test_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Score labelled test rows, run :func:`write_evaluation` and add each model's ``model_order``."""
    metrics_df = write_evaluation(
        reports, score_with_models(spread(test_df), models, ["label"])
    )
    if metrics_df.isEmpty():
        raise InputError("The test split has no row with a usable label.")
    model_names = array_literal((model.name for model in models), "string")
    return metrics_df.withColumn(
        "model_order", F.array_position(model_names, F.col("model"))
    )


def write_explanations(
    reports: ReportStore, attributions: Iterable[DataFrame]
) -> DataFrame:
    """Write each model's top features and summary plot points; return the summary of all features."""
    with scratch_tables(reports.spark) as write_scratch_table:
        attributions_df = write_scratch_table(
            reduce(DataFrame.unionByName, attributions)
        )
        summary_df = materialize(summarise(attributions_df, top=None))
        top_features_df = summary_df.filter(f"place <= {TOP_FEATURES}")
        run_concurrently(
            reports.spark,
            lambda: reports.csv("shapley_summary", top_features_df, by="model"),
            lambda: reports.csv(
                "shapley_dots", summary_plot_points(attributions_df), by="model"
            ),
        )
    return summary_df


def run_timed(job: Callable[..., Any], *args: Any) -> tuple[Any, float]:
    """Run a job and return its result and the elapsed time in seconds."""
    start = time.monotonic()
    return job(*args), round(time.monotonic() - start, 3)


def record_run(reports: ReportStore, experiment: str, **metadata: Any) -> None:
    """Append this run's settings and results to the output folder's run history."""
    run_id = generate_version_name()
    software_versions = {"twofold": __version__, "spark": reports.spark.version}
    record = {
        "run_id": run_id,
        "experiment": experiment,
        "software": software_versions,
        **metadata,
    }
    reports.document(f"runs/{run_id}.json", record)
    VersionedDocumentStore(reports.spark, reports.path("runs")).publish(
        {"record": f"{run_id}.json"}
    )


def read_latest_run(spark: SparkSession, out_dir: str) -> dict[str, Any]:
    """Read the record of the most recently completed run in ``out_dir``."""
    if latest := VersionedDocumentStore(spark, f"{out_dir}/runs").latest():
        return read_json_document(spark, f"{out_dir}/runs/{latest['record']}")
    raise InputError(f"No run is recorded in {out_dir}.")
