"""Jobs that validate, load, score and train on delivered CSV files.

Each job reads the delivery tables in ``data_dir``, or raw CSV files if ``folders`` are given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twofold.operators import csv_records
from twofold.plans.csv_jobs import (
    train_baseline_per_folder,
    load_delivery,
    score_delivery,
)
from twofold.queries.exams import EXAM_TYPES, load_exam_delivery
from twofold.runtime import output_folder
from twofold.sources.deliveries import read_csv_folders
from twofold.sources.model_tables import read_model
from twofold.sources.reports import ReportStore


def csv_check_folders(
    spark: SparkSession, data_dir: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Validate each folder's splits and label column before training."""
    delivery = load_exam_delivery(spark, data_dir, folders)
    records_df = csv_records.parse_lines(delivery).filter(csv_records.IS_RECORD)
    return csv_records.folder_statuses(delivery.files, records_df)


def csv_infer_schema(
    spark: SparkSession, data_dir: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Infer each file's label column and numeric columns from a full scan of its lines."""
    delivery = load_exam_delivery(spark, data_dir, folders)
    records_df = csv_records.parse_lines(delivery).filter(csv_records.IS_RECORD)
    return csv_records.column_profiles(delivery.files, records_df).drop(
        "folder", "file_name"
    )


def csv_load_exams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Load all files into one typed exam table, matching columns by name."""
    delivery = load_exam_delivery(spark, data_dir, folders)
    return load_delivery(
        delivery, EXAM_TYPES, output_folder(spark, out_dir, "csv_load_exams")
    )


def exam_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as typed exam records, each with its split and a nullable label."""
    column_types = {"row_id": "string"} | EXAM_TYPES
    lines_df = csv_records.judge_lines(read_csv_folders(spark, folder), column_types)
    return lines_df.filter(csv_records.IS_RECORD).selectExpr(
        "substring_index(file_name, '.', 1) AS split",
        "try_cast(record.row_id AS bigint) AS row_id",
        *(f"record.{name}" for name in EXAM_TYPES),
        "label",
    )


def csv_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Quarantine and return every line that is invalid for training, so it can be corrected."""
    delivery = load_exam_delivery(spark, data_dir, folders)
    lines_df = csv_records.with_labels(csv_records.parse_lines(delivery))
    reports = ReportStore.for_job(spark, out_dir, "csv_rejected_lines")
    return reports.table("quarantine", csv_records.rejected_lines(lines_df)).drop(
        "folder"
    )


def score_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Score raw lines with the saved logistic model, rejecting those that violate its input schema."""
    return score_delivery(
        load_exam_delivery(spark, data_dir, folders),
        read_model(spark, data_dir, "logreg_l2"),
        ReportStore.for_job(spark, out_dir, "score_csv_files"),
    )


def baseline_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Train and evaluate a logistic regression baseline for each folder, inferring its schema."""
    reports = ReportStore.for_job(spark, out_dir, "baseline_from_csv")
    return train_baseline_per_folder(
        load_exam_delivery(spark, data_dir, folders), reports
    )
