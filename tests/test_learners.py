"""Test the learners against reference solvers, MLlib and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force as plain
from twofold.errors import ConvergenceError, InputError
from twofold.learners.calibration import fit_sigmoids
from twofold.learners.families import (
    BoostingFamily,
    FitSpec,
    ForestFamily,
    LogisticFamily,
    SupportVectorFamily,
)
from twofold.learners.forest import fit_forest
from twofold.learners.gini import NodeSizeLimits, bootstrap_counts
from twofold.learners.linear import FitRequest, fit_linear, kernel_gamma
from twofold.learners.training_data import TrainingData
from twofold.operators.scoring import score_rows
from twofold.operators.splits import Splits
from twofold.sources.model_store import load_model, save_model


def prepare_training_data(spark, pdf, **options):
    train_df = spark.createDataFrame(pdf.assign(row_id=range(len(pdf))))
    return TrainingData.prepare(Splits.of(train=train_df), **options)


def collect_outputs(data, model):
    return (
        score_rows(data.raw_rows(), model)
        .toPandas()
        .sort_values("row_id")
        .output.to_numpy()
    )


def load_training_matrix(data_dir):
    train = plain.load_exams(data_dir, "train").sort_values("row_id")
    return plain.fit_encoder(train)(train), train.label.to_numpy()


@pytest.fixture(scope="module")
def coarse_rows():
    """Synthetic rows with low-cardinality features, so binning preserves every candidate split."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(0, 30, (400, 2)).astype(float), columns=["a", "b"])
    pdf["c"] = rng.choice(["x", "y", "z"], len(pdf))
    log_odds = (pdf.a - 15) / 5 * np.where(pdf.c == "x", -1, 1) + (pdf.b > 20)
    return pdf.assign(
        target=(rng.random(len(pdf)) < plain.sigmoid(log_odds)).astype(int)
    )


@pytest.fixture(scope="module")
def coarse(spark, coarse_rows):
    return prepare_training_data(spark, coarse_rows)


def test_newton_solver_matches_mllib(folded_exams, monkeypatch):
    requests = [
        FitRequest(folded_exams.folds[0], 0.5, kernel) for kernel in (None, "linear")
    ]
    logistic, hinge = fit_linear(folded_exams, requests)
    monkeypatch.setattr("twofold.learners.linear.MAX_NEWTON_WIDTH", 0)
    mllib_logistic, mllib_hinge = fit_linear(folded_exams, requests)
    np.testing.assert_allclose(
        mllib_logistic.predictor.coefficients,
        logistic.predictor.coefficients,
        atol=1e-3,
    )
    assert mllib_logistic.objective == pytest.approx(logistic.objective, rel=1e-8)
    assert hinge.objective <= 1.001 * mllib_hinge.objective <= 1.01 * hinge.objective


def test_kernel_gamma_uses_feature_matrix_variance(folded_exams, odd_tables):
    x, _ = load_training_matrix(odd_tables)
    assert kernel_gamma(folded_exams.whole) == pytest.approx(
        1 / (x.shape[1] * x.to_numpy().var())
    )


def test_only_rbf_kernel_separates_concentric_circles(spark):
    angle = np.arange(400)
    radius = 1 + 2 * (angle % 2)
    circles = pd.DataFrame({"x": radius * np.cos(angle), "y": radius * np.sin(angle)})
    data = prepare_training_data(spark, circles.assign(target=angle % 2), n_folds=4)
    specs = [
        FitSpec(data.folds[0], {"C": 2.0, "kernel": kernel})
        for kernel in ("rbf", "linear")
    ]
    scored = SupportVectorFamily(data, "SVC").cross_score(specs).toPandas()
    rbf_accuracy, linear_accuracy = (
        (scored.label == scored.prediction).groupby(scored.fit).mean()
    )
    assert rbf_accuracy == 1 and linear_accuracy < 0.75


def test_boosting_matches_exact_greedy_reference(coarse, coarse_rows):
    x = plain.fit_encoder(coarse_rows, ["a", "b"], ["c"])(coarse_rows).to_numpy()
    label = coarse_rows.target.to_numpy()

    def grow_leaves(idx, residual, depth):
        masks = [
            x[idx, j] <= t for j in range(x.shape[1]) for t in np.unique(x[idx, j])[:-1]
        ]
        if not (depth and masks):
            return [idx]
        r = residual[idx]
        left = max(
            masks,
            key=lambda m: r[m].sum() ** 2 / m.sum() + r[~m].sum() ** 2 / (~m).sum(),
        )
        return grow_leaves(idx[left], residual, depth - 1) + grow_leaves(
            idx[~left], residual, depth - 1
        )

    margin = np.full(len(x), np.log(label.mean() / (1 - label.mean())))
    for _ in range(5):
        p = plain.sigmoid(margin)
        for idx in grow_leaves(np.arange(len(x)), label - p, depth=3):
            margin[idx] += 0.1 * (label - p)[idx].sum() / (p * (1 - p))[idx].sum()
    model = BoostingFamily(coarse, "GB").fit({"n_estimators": 5})
    np.testing.assert_allclose(collect_outputs(coarse, model), margin, atol=1e-9)


def test_checkpointed_boosting_matches_prefix_of_longer_run(
    coarse, coarse_rows, monkeypatch
):
    def log_loss(model):
        return np.logaddexp(
            0, (1 - 2 * coarse_rows.target) * collect_outputs(coarse, model)
        ).mean()

    family = BoostingFamily(coarse, "GB")
    family.prefit([FitSpec(coarse.whole, {"n_estimators": 12})])
    monkeypatch.setattr("twofold.learners.boosting.PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr("twofold.learners.boosting.MIN_ROWS_PER_TASK", 100)
    shorter = BoostingFamily(coarse, "GB").fit({"n_estimators": 6})
    assert log_loss(shorter) == pytest.approx(
        log_loss(family.fit({"n_estimators": 6})), rel=1e-12
    )


@pytest.mark.parametrize("sizes", [NodeSizeLimits(), NodeSizeLimits(25, 8)])
def test_forest_splits_use_best_threshold_for_chosen_feature(
    coarse, coarse_rows, sizes
):
    x = plain.fit_encoder(coarse_rows, ["a", "b"], ["c"])(coarse_rows).to_numpy()
    label = coarse_rows.target.to_numpy()
    draws = coarse.stored.toPandas().sort_values("row_id").draw.to_numpy()
    nodes = fit_forest(coarse, "RF", 3, None, sizes).nodes.toPandas()

    def weighted_gini(weight):
        return 2 * (weight @ label) * (weight @ (1 - label)) / weight.sum()

    def check_subtree(tree, node_no, weight):
        node = tree.loc[node_no]
        assert node.weight == pytest.approx(weight.sum())
        assert node.weight * node.impurity == pytest.approx(weighted_gini(weight))
        assert node.n_rows == np.count_nonzero(weight) >= sizes.min_samples_leaf
        assert node.positive_share == pytest.approx(weight @ label / weight.sum())

        def valid_thresholds(values):
            in_bag = values[weight > 0]
            min_child_rows = {
                t: min((in_bag <= t).sum(), (in_bag > t).sum()) for t in set(in_bag)
            }
            return [
                t
                for t, n_rows in min_child_rows.items()
                if n_rows >= sizes.min_samples_leaf
            ]

        splittable = node.n_rows >= sizes.min_samples_split and any(
            map(valid_thresholds, x.T)
        )
        assert (node.feature_no >= 0) == (splittable and node.impurity > 0)
        if node.feature_no < 0:
            assert node.leaf_value == pytest.approx(weight @ label / weight.sum())
            return
        values = x[:, node.feature_no]

        def cost(t):
            return weighted_gini(weight * (values <= t)) + weighted_gini(
                weight * (values > t)
            )

        threshold = node.threshold + 1e-9
        assert cost(threshold) == pytest.approx(
            min(map(cost, valid_thresholds(values)))
        )
        check_subtree(tree, node.left_no, weight * (values <= threshold))
        check_subtree(tree, node.right_no, weight * (values > threshold))

    for tree_no, sample_counts in enumerate(
        bootstrap_counts(draws, np.arange(3)[:, None])
    ):
        assert 0.55 < (sample_counts > 0).mean() < 0.71
        class_weights = sample_counts.sum() / (2 * np.bincount(label, sample_counts))
        tree = nodes[nodes.tree_no == tree_no].set_index("node_no")
        check_subtree(tree, 0, sample_counts * class_weights[label])


def test_distributed_forest_training_and_scoring_preserve_outputs(
    spark, folded_exams, monkeypatch, tmp_path
):
    expected = collect_outputs(folded_exams, fit_forest(folded_exams, "RF", 4, None))
    monkeypatch.setattr("twofold.learners.forest.TASK_CELLS", 3500)
    monkeypatch.setattr("twofold.learners.forest.MAX_SHIPPED_NODES", 150)
    monkeypatch.setattr("twofold.models.model.MAX_SHIPPED_NODES", 150)
    monkeypatch.setattr("twofold.operators.forest_votes.ROWS_PER_SHARD", 100)
    save_model(spark, fit_forest(folded_exams, "RF", 4, None), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    nodes = model.nodes.toPandas()
    assert model.predictor is None and nodes.wave.max() > 0 and (nodes.unit < 0).any()
    np.testing.assert_allclose(
        collect_outputs(folded_exams, model), expected, atol=1e-12
    )


def test_duplicate_rows_are_not_shuffled_to_a_single_task(spark, monkeypatch):
    pdf = pd.DataFrame({"a": [0.0] * 300 + list(range(1, 41)), "target": [0, 1] * 170})
    monkeypatch.setattr("twofold.learners.forest.TASK_CELLS", 100)
    data = prepare_training_data(spark, pdf.assign(a=np.sign(pdf.a)))
    nodes = fit_forest(data, "RF", 2, None).nodes.toPandas()
    assert len(nodes) == 6 and nodes.top.all()


def test_truncated_forest_matches_standalone_fit(folded_exams):
    family = ForestFamily(folded_exams, "RF")
    fold = folded_exams.folds[1]
    spec = FitSpec(fold, {"n_estimators": 3, "max_depth": 4})
    truncated = family.cross_score([spec, FitSpec(fold, {"n_estimators": 8})]).where(
        "fit = 0"
    )
    standalone = family.cross_score([spec])
    pd.testing.assert_frame_equal(
        *(df.sort("row_id").toPandas() for df in (truncated, standalone))
    )


def test_model_families_handle_high_cardinality_categoricals(spark):
    code = np.tile(np.arange(600), 4)
    pdf = pd.DataFrame({"code": [f"c{i:03d}" for i in code], "target": code // 597})
    data = prepare_training_data(spark, pdf)
    for family, params in (
        (LogisticFamily, {}),
        (ForestFamily, {"n_estimators": 9}),
        (BoostingFamily, {"n_estimators": 2}),
    ):
        assert (
            plain.roc_auc(
                pdf.target, collect_outputs(data, family(data, "any").fit(params))
            )
            == 1
        )


def test_sigmoid_calibration_matches_expected_values(spark, monkeypatch):
    monkeypatch.setattr("twofold.learners.calibration.GROUPS_AT_ONCE", 2)
    margins = [
        (-2.0, 0),
        (-1.0, 0),
        (-0.5, 1),
        (0.5, 0),
        (1.0, 1),
        (2.0, 1),
        (np.nan, 1),
        (1.0, 2),
    ]
    rows = [("known", *row) for row in margins] + [
        ("equal", 0.1, label) for label in (1, 1, 0)
    ]
    rows += [("shifted", 1e6 + 1e-3 * margin, label) for margin, label in margins]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["name", "margin", "label"]))
    equal, known, shifted = sorted(fit_sigmoids(df, ["name"]).collect())
    assert (known.slope, known.shift) == pytest.approx((0.630416, 0), abs=1e-6)
    assert shifted.slope == pytest.approx(1000 * known.slope)
    assert equal.slope == 0
    assert plain.sigmoid(equal.shift) == pytest.approx((0.75 + 0.75 + 1 / 3) / 3)


def test_training_requires_both_classes(spark):
    with pytest.raises(InputError, match="both classes"):
        prepare_training_data(
            spark, pd.DataFrame({"a": [1.0, 2.0, 3.0], "target": [1, 1, 7]})
        )


def test_bins_and_landmarks_are_configurable(spark, coarse_rows, monkeypatch):
    monkeypatch.setattr("twofold.learners.training_data.SAMPLE_ROWS", 10)
    data = prepare_training_data(spark, coarse_rows, max_bins=4)
    assert [len(edges) for edges in data.whole.edges.values()] == [3, 3]
    ((kernel, _),) = fit_linear(
        data, [FitRequest(data.whole, 1.0, "rbf", landmarks=40)]
    )
    assert len(kernel.points) == 40


def test_fit_raises_when_not_converged(coarse, monkeypatch):
    monkeypatch.setattr("twofold.learners.newton.MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        fit_linear(coarse, [FitRequest(coarse.whole)])
