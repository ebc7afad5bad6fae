"""Test the partitioning, batching and aggregation optimizations that avoid unnecessary work."""

import numpy as np
import pytest
from twofold.learners import boosting, linear
from twofold.learners.families import BoostingFamily, FitSpec
from twofold.learners.histograms import JointHistograms
from twofold.operators.batch_sums import sum_over_batches
from twofold.runtime import repartition_by_size
from twofold.sources.tables import read_table


def test_boosting_pass_uses_one_balanced_partition_per_core(
    spark, folded_exams, monkeypatch
):
    sizes_per_pass = []

    def record_partition_sizes(blocks, aggregate_batch):
        sizes = blocks.selectExpr(
            "spark_partition_id() AS task", "length(label) AS n"
        ).toPandas()
        sizes_per_pass.append(sizes.groupby("task").n.sum())
        return sum_over_batches(blocks, aggregate_batch)

    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(boosting, "sum_over_batches", record_partition_sizes)
    n_cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    specs = [
        FitSpec(fold, {"n_estimators": 1, "max_depth": 1})
        for fold in folded_exams.folds
    ]
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 5 * n_cores)
    try:
        BoostingFamily(folded_exams, "GB").prefit(specs)
    finally:
        spark.conf.set(conf_key, original_value)
    (row_counts,) = sizes_per_pass
    assert len(row_counts) == n_cores and np.ptp(
        row_counts
    ) <= 0.1 * row_counts.mean() + len(specs)
    assert row_counts.sum() == sum(fold.n_rows for fold in folded_exams.folds)


@pytest.mark.parametrize("n_leaves", [1, 2, 64])
def test_joint_histograms_match_per_column_histograms(n_leaves):
    rng = np.random.default_rng(0)
    sizes = [256, 2, 65, 1, 7, 256, 4]
    binned = np.array([rng.integers(size, size=2000) for size in sizes], np.uint8)
    leaf = rng.integers(n_leaves, size=2000)
    weights = rng.normal(size=(2, 2000))
    hist = JointHistograms(sizes, n_leaves)
    hist.add(hist.cells(binned, leaf), *weights)
    expected = [
        [
            np.bincount(bins * n_leaves + leaf, w, size * n_leaves)
            for w in (None, *weights)
        ]
        for bins, size in zip(binned.astype(int), sizes)
    ]
    assert len(hist.groups) < len(sizes)
    np.testing.assert_allclose(
        hist.by_column().ravel(), np.hstack(expected).ravel(), atol=1e-10
    )


def test_large_boosting_tasks_read_small_batches(spark, folded_exams, monkeypatch):
    def fit_trees():
        return (
            BoostingFamily(folded_exams, "GB").fit({"n_estimators": 2}).nodes.toPandas()
        )

    def record_batch_sizes(blocks, aggregate_batch):
        blocks_per_batch.update(
            sum_over_batches(blocks, lambda batch: [(len(batch), [1])])
        )
        return sum_over_batches(blocks, aggregate_batch)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    blocks_per_batch = set()
    expected = fit_trees()
    original_value = spark.conf.get(conf_key)
    monkeypatch.setattr("twofold.runtime.SMALL_BATCH_BYTES", 1)
    for limit_name in ("ONE_BATCH_ROWS", "BLOCK_ROWS", "MIN_ROWS_PER_TASK"):
        monkeypatch.setattr(boosting, limit_name, 1)
    monkeypatch.setattr(boosting, "sum_over_batches", record_batch_sizes)
    np.testing.assert_allclose(fit_trees(), expected, atol=1e-10)
    assert blocks_per_batch == {1} and spark.conf.get(conf_key) == original_value


def test_kernel_fit_with_whitened_sums_matches_whitened_rows(folded_exams, monkeypatch):
    fold = folded_exams.folds[0]
    assert linear._build_feature_map(folded_exams, fold, 64).basis is not None
    request = linear.FitRequest(fold, 1.0, "rbf", 64)
    (sums_fit,) = linear.fit_linear(folded_exams, [request])
    monkeypatch.setattr(linear, "MIN_EIGENVALUE_FOR_SUMS", np.inf)
    (rows_fit,) = linear.fit_linear(folded_exams, [request])
    np.testing.assert_allclose(
        sums_fit.predictor.weights, rows_fit.predictor.weights, atol=1e-8
    )
    np.testing.assert_allclose(sums_fit.objective, rows_fit.objective, rtol=1e-11)


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("twofold.runtime.PORTION_ROWS", 1000)
    n_cores = spark.sparkContext.defaultParallelism
    df = repartition_by_size(spark.range(0, 3000 * n_cores, 1, n_cores))
    sizes = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().toPandas()
    )
    assert len(sizes) == 3 * n_cores and sizes["count"].max() <= 1000 + n_cores
