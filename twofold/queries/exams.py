"""Schema and loaders for a folder of exam tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from twofold.operators.splits import ROW_KEY_COLUMNS, Splits
from twofold.runtime import spread
from twofold.sources.deliveries import Delivery, read_csv_folders
from twofold.sources.tables import read_table

# Exam features in column order, mapped to the data types used when reading CSV.
EXAM_TYPES = {
    "age": "double",
    "rest_bp": "double",
    "cholesterol": "double",
    "bmi": "double",
    "ecg_leads": "double",
    "max_rate": "double",
    "st_depression": "double",
    "vessels": "double",
    "troponin": "double",
    "sex": "string",
    "chest_pain": "string",
    "rest_ecg": "string",
    "exercise_angina": "boolean",
    "clinic": "string",
}


def load_exam_splits(spark: SparkSession, data_dir: str, *split_names: str) -> Splits:
    """Load the named splits of the labelled exams, defaulting to all three."""
    tables = {
        name: read_table(spark, data_dir, f"exams_{name}")
        for name in split_names or ROW_KEY_COLUMNS
    }
    return Splits.of(**tables)


def load_exam_delivery(
    spark: SparkSession, data_dir: str, folders: Sequence[str] = ()
) -> Delivery:
    """Load the CSV files in ``folders`` if given, otherwise the delivery tables in ``data_dir``."""
    if folders:
        return read_csv_folders(spark, *folders)
    lines_df = spread(read_table(spark, data_dir, "csv_lines"))
    return Delivery(read_table(spark, data_dir, "csv_files"), lines_df)
