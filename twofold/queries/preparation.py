"""Label casting, sampling, fold assignment and feature preprocessing for the exam splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from twofold.models.encoding import raw_features
from twofold.operators.preparation import (
    Preparation,
    impute_categorical,
    impute_numeric,
    fit_modes,
    fit_numeric_statistics,
    logged_fold_statistics,
)
from twofold.operators.sampling import draw_sample, with_stratified_folds
from twofold.operators.splits import IDENTITY, Splits, shapes, with_balanced_weights
from twofold.operators.statistics import approx_numeric_statistics, with_source_column
from twofold.queries.exams import load_exam_splits
from twofold.runtime import run_concurrently, materialize, spread
from twofold.sources.reports import ReportStore
from twofold.sources.tables import read_table

# Samples used for model explanations: name -> (sample size, source splits).
SAMPLES = {
    "background": (200, ("train", "val")),
    "explain": (200, ("test",)),
    "tuning": (80, ("train",)),
}


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and validation splits by column name, without cleaning the data."""
    return load_exam_splits(spark, data_dir, "train", "val").stacked()


def cast_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each row's integer label or rejection reason. ``strict`` fails on invalid labels."""
    return (
        load_exam_splits(spark, data_dir)
        .checked(strict=strict)
        .select(*IDENTITY, "label", "problem")
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows for preprocessing: numeric features as doubles, then string features."""
    splits = load_exam_splits(spark, data_dir)
    features = raw_features(splits.roles()).alias("features")
    typed_df = splits.labelled().select(*IDENTITY, "label", features)
    return typed_df.select(*IDENTITY, "label", "features.*")


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, feature and class counts for each split and the combined training set."""
    return shapes(load_exam_splits(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the seeded, fixed-size samples used for model explanations."""
    splits = load_exam_splits(spark, data_dir)
    columns = (*IDENTITY, "age", "clinic", "target")
    samples = (
        draw_sample(
            splits.stacked(*split_names).select(*columns), size, name
        ).selectExpr(f"'{name}' AS sample_name", "draw_no", *columns)
        for name, (size, split_names) in SAMPLES.items()
    )
    return reduce(DataFrame.unionByName, samples)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that both classes have the same total weight."""
    labelled_df = load_exam_splits(spark, data_dir, "train", "val").labelled()
    return with_balanced_weights(labelled_df.select(*IDENTITY, "label"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled folds, stratified by label."""
    labelled_df = load_exam_splits(spark, data_dir, "train").labelled()
    return with_stratified_folds(labelled_df).select("row_id", "label", "fold")


def _prepare_numeric_features(
    spark: SparkSession, data_dir: str, scale: bool
) -> DataFrame:
    splits = load_exam_splits(spark, data_dir, "train", "test")
    roles = splits.roles("train")
    df = splits.stacked().select(*IDENTITY, *roles.numeric)
    return impute_numeric(
        df, roles.numeric, fit_numeric_statistics(splits.tables["train"], roles), scale
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with each feature's exact training median."""
    return _prepare_numeric_features(spark, data_dir, scale=False)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric features using training statistics computed after imputation."""
    return _prepare_numeric_features(spark, data_dir, scale=True)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values with each feature's training mode."""
    splits = load_exam_splits(spark, data_dir, "train", "test")
    roles = splits.roles("train")
    df = splits.stacked().select(*IDENTITY, *roles.categorical)
    return impute_categorical(
        df, roles.categorical, fit_modes(splits.tables["train"], roles)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical value's one-hot index. Values unseen in training have no index."""
    splits = load_exam_splits(spark, data_dir, "train", "test")
    categorical_roles = splits.roles("train").only_categorical()
    features_df = materialize(
        Preparation.fit(splits.tables["train"], categorical_roles).features
    )
    encoded_df = Preparation(features_df).one_hot(splits.stacked(), IDENTITY)
    return encoded_df.withColumnRenamed("feature_no", "slot")


def _fit_and_save_preparation(splits: Splits, reports: ReportStore) -> Preparation:
    preprocessor = Preparation.fit(
        splits.stacked("train", "val"), splits.roles("train", "val")
    )
    return Preparation(reports.table("preparation", preprocessor.features))


def fit_preprocessor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the full preprocessor as an ordered list of encoded features."""
    reports = ReportStore.for_job(spark, out_dir, "fit_preprocessor")
    return _fit_and_save_preparation(
        load_exam_splits(spark, data_dir, "train", "val"), reports
    ).features


def design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode all splits as a sparse design matrix and write it with targets and feature names."""
    splits = load_exam_splits(spark, data_dir)
    reports = ReportStore.for_job(spark, out_dir, "design_matrix")
    preprocessor = _fit_and_save_preparation(splits, reports)
    feature_names = preprocessor.features.select("feature_no", "feature").orderBy(
        "feature_no"
    )
    entries = preprocessor.cells(
        spread(splits.stacked()), [*IDENTITY, splits.label_column]
    )
    matrix, _ = run_concurrently(
        spark,
        lambda: reports.table("prepared", entries, by="split"),
        lambda: reports.json("feature_names", feature_names),
    )
    return matrix.select(*IDENTITY, "feature_no", "value")


def fold_preprocessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing statistics for each logged search fold, excluding its held-out rows."""
    splits = load_exam_splits(spark, data_dir, "train")
    cv_scores = read_table(spark, data_dir, "logged_cv_scores")
    return logged_fold_statistics(
        splits.tables["train"], splits.roles(), cv_scores
    ).selectExpr(
        *("run_id", "fold", "source_column", "n_rows AS n_train"),
        *("fill_number", "center", "spread", "fill_text", "n_categories"),
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit numeric statistics in one scan, using approximate medians with bounded rank error."""
    splits = load_exam_splits(spark, data_dir, "train", "val")
    roles = splits.roles()
    statistics = approx_numeric_statistics(splits.stacked(), roles)
    return with_source_column(statistics, roles).selectExpr(
        *("source_column", "n_values", "n_rows - n_values AS n_missing"),
        *("fill_number AS median", "center", "spread"),
    )
