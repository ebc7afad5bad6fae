"""Test metrics and curves on small cases with known values, and the error bounds of estimates."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force as plain
from tests.compare import list_report_files
from twofold.errors import InputError
from twofold.functions.rates import LABEL_METRICS
from twofold.operators import estimates, metrics
from twofold.queries import evaluation
from twofold.runtime import create_local_dataframe


def make_scored_df(spark, labels, scores, predictions):
    rows = zip(labels, scores, predictions)
    return create_local_dataframe(
        spark, rows, "label int, score double, prediction int"
    )


@pytest.fixture(scope="module")
def ten_rows(spark):
    return make_scored_df(
        spark,
        [1, 0, 1, 1, 0, 1, 0, 0, 0, 0],
        [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.3, 0.1, 0.7],
        [1, 1, 1, 1, 0, 0, 0, 0, 0, 1],
    )


@pytest.fixture(scope="module")
def hard_runs():
    """Synthetic runs that break fixed binning: clustered scores, many ties and rare positives."""
    rng = np.random.default_rng(3)
    margin = rng.normal(size=6000)
    label = (margin + rng.normal(size=6000) > 0).astype(int)
    runs = {
        "smooth": (label, plain.sigmoid(margin)),
        "crowded": (label, 0.5 + 1e-12 * margin),
        "tiny": (label, 1e-200 * plain.sigmoid(margin)),
        "tied": (label, np.round(plain.sigmoid(margin))),
        "rare": (label * (rng.random(6000) < 0.002), plain.sigmoid(margin)),
    }
    return pd.concat(
        pd.DataFrame({"run": n, "label": y, "score": p}) for n, (y, p) in runs.items()
    )


def test_metrics_match_expected_values(ten_rows):
    expected = {
        "accuracy": 0.7,
        "precision": 0.6,
        "recall": 0.75,
        "f1": 0.666667,
        "balanced_acc": 0.708333,
        "mcc": 0.408248,
        "kappa": 0.4,
        "brier": 0.214,
        "log_loss": 0.608089,
        "roc_auc": 0.770833,
        "avg_precision": 0.709524,
        "f1_macro": 0.696970,
        "f1_weighted": 0.703030,
        "jaccard": 0.5,
    }
    actual = metrics.evaluate(ten_rows, [], list(expected)).first()
    assert actual.asDict() == pytest.approx(expected, abs=1e-6)


def test_classification_report_text(ten_rows):
    text = (
        metrics.class_report_text(metrics.confusion_counts(ten_rows, []), [])
        .first()
        .text
    )
    assert [line.split() for line in text.splitlines()] == [
        ["precision", "recall", "f1-score", "support"],
        ["0", "0.8000", "0.6667", "0.7273", "6"],
        ["1", "0.6000", "0.7500", "0.6667", "4"],
        ["accuracy", "0.7000", "10"],
        ["macro", "avg", "0.7000", "0.7083", "0.6970", "10"],
        ["weighted", "avg", "0.7200", "0.7000", "0.7030", "10"],
    ]


def test_undefined_metrics_for_single_class(spark):
    actual = metrics.evaluate(make_scored_df(spark, [1], [0.0], [1])).first()
    assert (actual.roc_auc, actual.kappa, actual.mcc, actual.balanced_acc) == (
        None,
        None,
        0,
        1,
    )
    assert actual.log_loss == pytest.approx(36.043653)


def test_large_counts_do_not_overflow(spark):
    large_counts = [n * 10**12 for n in (4, 2, 1, 3)]
    counts_df = create_local_dataframe(
        spark, [large_counts], "tn long, fp long, fn long, tp long"
    )
    actual = counts_df.selectExpr(LABEL_METRICS["mcc"], LABEL_METRICS["kappa"]).first()
    assert actual == pytest.approx((0.408248, 0.4), abs=1e-6)


def test_binned_estimates_are_within_error_bounds(spark, hard_runs):
    actual = estimates.estimate_ranking(
        spark.createDataFrame(hard_runs), ["run"]
    ).collect()
    assert len(actual) == hard_runs.run.nunique()
    for run, n_positive, _, roc_auc, avg_precision in actual:
        rows = hard_runs[hard_runs.run == run]
        assert n_positive == rows.label.sum()
        assert roc_auc == pytest.approx(
            plain.roc_auc(rows.label, rows.score), abs=0.005
        )
        exact = plain.average_precision(rows.label, rows.score)
        assert avg_precision == pytest.approx(exact, abs=0.01)


def test_approx_roc_auc_of_logged_runs_is_close_to_exact(spark, odd_tables):
    actual = (
        evaluation.approx_ranking_metrics(spark, odd_tables)
        .toPandas()
        .set_index("run_id")
    )
    exact = evaluation.roc_auc(spark, odd_tables).toPandas().set_index("run_id")
    np.testing.assert_allclose(actual.roc_auc[exact.index], exact.roc_auc, atol=0.005)


def test_quantile_sketch_roc_auc_is_within_error_bound(spark, hard_runs):
    quantiles = estimates.class_quantiles(spark.createDataFrame(hard_runs), ["run"])
    for actual in estimates.roc_auc_from_quantiles(quantiles, ["run"]).collect():
        rows = hard_runs[hard_runs.run == actual.run]
        assert actual.roc_auc == pytest.approx(
            plain.roc_auc(rows.label, rows.score), abs=0.0014
        )


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(
    spark, odd_tables, tmp_path
):
    statuses = evaluation.validate_scores(spark, odd_tables, str(tmp_path)).toPandas()
    reasons = pd.read_parquet(
        list_report_files(spark, tmp_path, "quarantine")
    ).reason.value_counts()
    assert (
        reasons.to_dict() == statuses[reasons.index].sum().to_dict()
        and len(reasons) == 4
    )
    with pytest.raises(InputError, match="unusable"):
        evaluation.validate_scores(spark, odd_tables, strict=True)
