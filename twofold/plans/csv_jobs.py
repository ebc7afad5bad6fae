"""Jobs that load a CSV delivery, score it, or train a baseline for each of its folders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twofold.errors import InputError
from twofold.functions.columns import quote_identifier
from twofold.functions.names import to_original_name, to_internal_names
from twofold.learners.families import fit_baseline_model
from twofold.learners.training_data import TrainingData
from twofold.models.model import Model
from twofold.operators import csv_records
from twofold.operators.metrics import evaluate
from twofold.operators.scoring import score_rows
from twofold.plans.csv_splits import FolderData, typed_folders
from twofold.runtime import run_concurrently, create_local_dataframe, materialize
from twofold.sources.committed import CommittedTable
from twofold.sources.deliveries import Delivery
from twofold.sources.model_store import save_model
from twofold.sources.reports import ReportStore
from twofold.sources.versions import generate_version_name

MAX_CONCURRENT_FOLDERS = 64

_PREDICTION_COLUMNS = ("score", "prediction")
_FOLDER_METADATA_COLUMNS = (
    "folder",
    "label_column",
    "n_train",
    "n_numeric",
    "n_categorical",
)
_FOLDER_METRICS = ("f1", "roc_auc", "brier", "log_loss")
_FOLDER_SUMMARY_SCHEMA = """folder string, label_column string, n_train long, n_test long, n_numeric int,
    n_categorical int, f1 double, roc_auc double, brier double, log_loss double"""


def load_delivery(
    delivery: Delivery, column_types: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Load the labelled records into a typed table, quarantine the rest, and return the table.

    Reloading a folder overwrites its rows in both tables and leaves other folders unchanged.
    """
    spark = delivery.files.sparkSession
    lines_df = csv_records.judge_lines(delivery, column_types)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = CommittedTable(
            spark, f"{out_dir}/{name}", df.schema, "xxhash64(folder)"
        )
        table.replace(df, generate_version_name(), table.parts_of(delivery.files))
        return table.read()

    records_df, _ = run_concurrently(
        spark,
        partial(write_table, "records", csv_records.loaded_records(lines_df)),
        partial(write_table, "quarantine", csv_records.rejected_lines(lines_df)),
    )
    return records_df


def score_delivery(delivery: Delivery, model: Model, reports: ReportStore) -> DataFrame:
    """Score lines that match the model's input schema and give the rest a rejection ``status``.

    Columns whose only categories are true and false are case-insensitive. Blank lines are skipped.
    """
    headers = list(map(to_original_name, model.encoding.columns))
    model = model.reading(to_internal_names(headers))
    numeric_cols = model.encoding.roles.numeric
    column_types = {
        name: "double" if name in numeric_cols else "string"
        for name in model.encoding.columns
    }
    boolean_cols = (
        name
        for name in model.encoding.columns
        if all(
            feature.category in ("true", "false")
            for feature in model.encoding.features_of(name)
        )
    )
    lines_df = csv_records.parse_lines(delivery, headers)
    typed_df = csv_records.with_record(
        lines_df.filter("form NOT IN ('blank', 'unknown_file')"), column_types
    )
    status_expr = f"""CASE WHEN array_contains(positions, -1) THEN 'missing_column'
                      WHEN {csv_records.IS_BROKEN} THEN 'broken_line'
                      WHEN has_wrong_type THEN 'wrong_type'
                      ELSE 'scored' END"""
    validated_df = typed_df.selectExpr(
        "*", f"{status_expr} AS status", "status = 'scored' AS fits"
    )
    features_df = validated_df.selectExpr(
        "struct(file_id, line_no, status, fits, line) AS _line", "record.*"
    )
    features_df = features_df.withColumns(
        {name: F.lower(quote_identifier(name)) for name in boolean_cols}
    )
    results_df = materialize(
        score_rows(features_df, model).selectExpr(
            *(f"_line.{name}" for name in ("file_id", "line_no", "status")),
            *(
                f"if(_line.fits, {name}, NULL) AS {name}"
                for name in _PREDICTION_COLUMNS
            ),
            "if(_line.fits, NULL, _line.line) AS line",
        )
    )
    run_concurrently(
        reports.spark,
        lambda: reports.table(
            "scored", results_df.filter("status = 'scored'").drop("line")
        ),
        lambda: reports.table(
            "refused",
            results_df.filter("status <> 'scored'").drop(*_PREDICTION_COLUMNS),
        ),
    )
    return results_df.drop("line")


def _safe_output_subfolder(folder: str) -> str:
    """Return a folder's output subpath, URL-encoding its untrusted name to prevent path traversal."""
    return f"folders/folder={quote(folder, safe='')}"


def _train_folder(
    reports: ReportStore, folder: str, data: FolderData | str
) -> DataFrame | str:
    """Fit and save a folder's model. Return its scored test rows, or the reason it cannot be fitted."""
    if isinstance(data, str):
        return data
    splits, schema, label_column = data
    try:
        training_data = TrainingData.prepare(splits, "train", "val")
    except InputError as error:
        return str(error)
    model = fit_baseline_model(training_data, "logreg_l2")
    save_model(
        reports.spark,
        model,
        reports.path(f"{_safe_output_subfolder(folder)}/model"),
        training_data.sample["features"][:1].to_pylist(),
        label_column=label_column,
        inferred_schema=[
            {"name": column.name, "kind": column.kind} for column in schema
        ],
    )
    n_numeric = sum(column.kind == "numeric" for column in schema)
    metadata = (
        folder,
        label_column,
        training_data.whole.n_rows,
        n_numeric,
        len(schema) - n_numeric,
    )
    metadata_cols = (
        F.lit(value).alias(name)
        for name, value in zip(_FOLDER_METADATA_COLUMNS, metadata)
    )
    return score_rows(splits.labelled("test"), model).select(
        *metadata_cols, "label", *_PREDICTION_COLUMNS
    )


def train_baseline_per_folder(delivery: Delivery, reports: ReportStore) -> DataFrame:
    """Train, save and evaluate a logistic regression baseline for each valid folder.

    Rejected folders are listed with their reason in ``refused_folders.json``.
    """
    summary_schema, summaries, rejected_folders = (
        StructType.fromDDL(_FOLDER_SUMMARY_SCHEMA),
        [],
        {},
    )
    for batch in map(
        dict, batched(typed_folders(delivery, reports), MAX_CONCURRENT_FOLDERS)
    ):
        jobs = (partial(_train_folder, reports, *entry) for entry in batch.items())
        results = dict(zip(batch, run_concurrently(reports.spark, *jobs)))
        rejected_folders |= {
            name: reason for name, reason in results.items() if isinstance(reason, str)
        }
        if scored_dfs := [
            df for name, df in results.items() if name not in rejected_folders
        ]:
            combined_df = reduce(DataFrame.union, scored_dfs)
            metrics_df = evaluate(
                combined_df, _FOLDER_METADATA_COLUMNS, ["n", *_FOLDER_METRICS]
            )
            summaries += (
                metrics_df.withColumnRenamed("n", "n_test")
                .select(summary_schema.names)
                .collect()
            )
    reports.document("refused_folders.json", dict(sorted(rejected_folders.items())))
    for summary in summaries:
        reports.document(
            f"{_safe_output_subfolder(summary.folder)}/summary.json", summary.asDict()
        )
    return create_local_dataframe(reports.spark, sorted(summaries), summary_schema)
