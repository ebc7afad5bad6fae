"""Test splits, sampling, fold assignment, feature preprocessing and model persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tests import brute_force as plain
from twofold.errors import InputError
from twofold.ml import Preprocessor
from twofold.operators.sampling import draw_sample, with_stratified_folds
from twofold.operators.scoring import score_with_models
from twofold.operators.splits import FeatureRoles, Splits, with_balanced_weights
from twofold.queries import preparation
from twofold.queries.exams import load_exam_splits
from twofold.runtime import create_local_dataframe
from twofold.sources.model_store import load_model, save_model
from twofold.sources.model_tables import read_models
from twofold.sources.reports import ReportStore
from twofold.sources.tables import read_table


def test_label_column_prefers_target_over_condition(spark):
    df = create_local_dataframe(
        spark, [], "row_id long, condition int, target int, flag boolean, day date"
    )
    assert Splits.of(train=df).roles() == FeatureRoles(("condition",), ("flag", "day"))
    assert Splits.of(train=df.drop("target")).label_column == "condition"
    with pytest.raises(InputError, match="nested"):
        Splits.of(train=df.withColumn("pair", F.array("flag"))).roles()


def test_splits_generate_row_ids_and_accept_custom_label_column(spark):
    df = create_local_dataframe(
        spark, [(1.0, True), (1.0, False), (2.0, None)], "x double, label boolean"
    )
    rows = Splits.of("label", train=df).checked().toPandas()
    assert rows.row_id.is_unique and list(rows.problem) == [None, None, "missing"]
    assert list(rows.label[:2]) == [1, 0]


def test_invalid_label_raises_in_strict_mode(spark, odd_tables):
    with pytest.raises(InputError, match="label of"):
        preparation.cast_labels(spark, odd_tables, strict=True)


def test_single_class_has_unit_weight(spark):
    weighted_df = with_balanced_weights(
        create_local_dataframe(spark, [[1], [1]], "label int")
    )
    assert [row.weight for row in weighted_df.collect()] == [1, 1]


def test_samples_have_exact_size_and_match_source_rows(spark, odd_tables):
    samples = preparation.sample_rows(spark, odd_tables).toPandas()
    source = plain.load_exams(odd_tables, "train", "val", "test", labelled=False)
    for name, (size, splits) in preparation.SAMPLES.items():
        rows = samples[samples.sample_name == name]
        assert sorted(rows.draw_no) == list(range(1, size + 1)) and set(
            rows.split
        ) == set(splits)
        matched = rows.merge(
            source, on=["split", "row_id", "age", "clinic"], validate="1:1"
        )
        assert len(matched) == size


def test_sampling_is_independent_of_partitioning_and_capped_at_table_size(
    spark, small_tables
):
    df = (
        load_exam_splits(spark, small_tables, "test")
        .stacked()
        .select("split", "row_id")
    )
    sample = draw_sample(df, 20, "any").collect()
    assert draw_sample(df.repartition(7), 20, "any").collect() == sample
    assert draw_sample(df, 20, "any", seed=1).collect() != sample
    assert (
        draw_sample(df, 5000, "any").select("row_id").distinct().count() == df.count()
    )


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(spark, odd_tables):
    folds = (
        preparation.stratified_folds(spark, odd_tables).toPandas().sort_values("row_id")
    )
    assert list(folds.row_id) == sorted(plain.load_exams(odd_tables, "train").row_id)
    sizes = pd.crosstab(folds.fold, folds.label)
    assert (
        len(sizes) == 5
        and np.ptp(sizes, axis=0).max() <= 1
        and np.ptp(sizes.sum(axis=1)) <= 1
    )
    assert (np.diff(folds.fold[folds.label == 0]) % 5 == 1).mean() < 0.3
    repartitioned = (
        load_exam_splits(spark, odd_tables, "train").labelled().repartition(3, "clinic")
    )
    recomputed = with_stratified_folds(repartitioned).toPandas().sort_values("row_id")
    assert list(recomputed.fold) == list(folds.fold)


def test_approx_medians_are_within_rank_error_bound(spark, odd_tables):
    rows = plain.load_exams(odd_tables, "train", "val", labelled=False)
    actual = preparation.approx_medians(spark, odd_tables).collect()
    assert {row.source_column for row in actual} == set(plain.NUMERIC_COLUMNS) - {
        "troponin"
    }
    for name, n_values, n_missing, median, center, spread in actual:
        values = rows[name].dropna()
        imputed = rows[name].fillna(median)
        assert (n_values, n_missing) == (len(values), len(rows) - len(values))
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.5001 * n_values + 1
        )
        assert (center, spread) == pytest.approx(
            (imputed.mean(), imputed.std(ddof=0) or 1)
        )


def test_preprocessor_encodes_features_after_save_and_load(spark, tmp_path):
    schema = "`x.1` double, c string, empty double"
    train = [
        (1.0, "b", None),
        (2.0, "", None),
        (4.0, "b", None),
        (9.0, "", None),
        (None,) * 3,
    ]
    stage = Preprocessor(["x.1", "c", "empty"])
    Pipeline(stages=[stage]).fit(create_local_dataframe(spark, train, schema)).save(
        f"{tmp_path}/model"
    )
    test_df = create_local_dataframe(
        spark, [train[0], train[4], (9.0, "unseen", 1.0)], schema
    )
    encoded = PipelineModel.load(f"{tmp_path}/model").transform(test_df).collect()
    expected = [[-1.005141, 0, 1], [-0.287183, 1, 0], [1.866691, 0, 0]]
    np.testing.assert_allclose(
        [row.features.toArray() for row in encoded], expected, atol=1e-6
    )


def test_each_model_type_round_trips_and_overwrites_previous_save(
    spark, small_tables, tmp_path
):
    models = read_models(spark, small_tables)
    loaded = []
    for model in models:
        save_model(spark, model, str(tmp_path))
        loaded.append(load_model(spark, str(tmp_path)))
    df = read_table(spark, small_tables, "exams_test")
    before, after = (
        score_with_models(df, group, ["row_id"]).collect() for group in (models, loaded)
    )
    assert after == before


def test_reports_round_trip(spark, tmp_path):
    names = ["", " padded ", 'a,"b"', "two\nlines", "back\\slash", "NA", "é"]
    rows = ((name, 1 / 3, "m") for name in names)
    df = create_local_dataframe(spark, rows, "name string, value double, model string")
    reports = ReportStore(spark, str(tmp_path))
    reports.csv("as_csv", df, by="model")
    reports.json("as_json", df, by="model")
    for file_format in ("csv", "json"):
        loaded_df = reports.read(f"as_{file_format}", file_format, df.schema)
        assert sorted(loaded_df.collect()) == sorted(df.collect())
