"""Batch scoring and evaluation with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators.metrics import evaluate
from twofold.operators.ordering import with_rank
from twofold.operators.scoring import score_with_models
from twofold.operators.selection import rank_by_roc_auc
from twofold.plans.reporting import write_evaluation
from twofold.queries.exams import load_exam_splits
from twofold.runtime import run_concurrently, create_local_dataframe, spread
from twofold.sources.model_store import (
    example_records,
    first_rows,
    save_model,
    build_signature,
)
from twofold.sources.model_tables import TREE_KINDS, read_models
from twofold.sources.reports import ReportStore
from twofold.sources.tables import read_table
from twofold.streaming.feed_scores import (
    MESSAGE_KEY,
    deduplicate_messages,
    score_latest_revisions,
)

EXAMPLE_ROWS = 3


def _score_feed(
    spark: SparkSession, data_dir: str, output_col: str, *kinds: str
) -> DataFrame:
    models = read_models(spark, data_dir, kinds)
    messages = deduplicate_messages(read_table(spark, data_dir, "exam_feed"), models)
    scored_df = score_with_models(messages, models, MESSAGE_KEY)
    return scored_df.withColumnsRenamed({"model": "model_name", "output": output_col})


def score_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feed message with the saved logistic regression and linear SVM models."""
    return _score_feed(spark, data_dir, "margin", "linear")


def score_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feed message with the saved random forest and gradient boosting models."""
    return _score_feed(spark, data_dir, "raw_output", *TREE_KINDS)


def score_kernel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feed message with the saved RBF kernel model."""
    return _score_feed(spark, data_dir, "margin", "kernel")


def input_examples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each saved model's input columns and predictions for the first training rows.

    Also writes the model signatures as JSON.
    """
    models = read_models(spark, data_dir)
    train_df = read_table(spark, data_dir, "exams_train")
    reports = ReportStore.for_job(spark, out_dir, "input_examples")
    examples = example_records(train_df, EXAMPLE_ROWS)
    reports.document(
        "signatures.json", {m.name: build_signature(m, examples) for m in models}
    )
    model_inputs = create_local_dataframe(
        spark,
        ((model.name, ",".join(model.encoding.columns)) for model in models),
        "model string, input_columns string",
    )
    predictions = score_with_models(
        first_rows(train_df, EXAMPLE_ROWS), models, ["row_id"]
    )
    return with_rank(
        predictions.join(model_inputs, "model"), ["model"], ["row_id"]
    ).selectExpr(
        "model AS model_name",
        "place AS example_no",
        *("row_id", "input_columns", "score", "prediction"),
    )


def saved_model_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the test split with every saved model and write a full evaluation report for each."""
    splits = load_exam_splits(spark, data_dir, "test")
    reports = ReportStore.for_job(spark, out_dir, "saved_model_report")
    predictions = score_with_models(
        spread(splits.labelled()), read_models(spark, data_dir), ["row_id", "label"]
    )
    scored_df, _ = run_concurrently(
        spark,
        lambda: reports.table("scored", predictions),
        lambda: reports.table("quarantine", splits.rejected()),
    )
    return write_evaluation(reports, scored_df).withColumnRenamed("model", "model_name")


def score_with_winner(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the best saved model by test ROC AUC and score each exam's latest revision."""
    models = read_models(spark, data_dir)
    test_df = spread(load_exam_splits(spark, data_dir, "test").labelled())
    metrics = evaluate(
        score_with_models(test_df, models, ["label"]), ["model"], ["roc_auc", "f1"]
    )
    indexed_names = enumerate(model.name for model in models)
    model_order_df = create_local_dataframe(
        spark, indexed_names, "model_order int, model string"
    )
    best_row = (
        rank_by_roc_auc(model_order_df.join(metrics, "model", "left"))
        .filter("place = 1")
        .first()
    )
    best_model = models[best_row.model_order]
    reports = ReportStore.for_job(spark, out_dir, "score_with_winner")
    reports.text("best_model.txt", best_model.name)
    scored_df = score_latest_revisions(
        read_table(spark, data_dir, "exam_feed"), best_model
    )
    output_df = scored_df.select(
        *MESSAGE_KEY, F.lit(best_model.name).alias("model_name"), "score", "prediction"
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: reports.table("scored", output_df),
        lambda: save_model(spark, best_model, reports.path("best_model")),
    )
    return saved_df
