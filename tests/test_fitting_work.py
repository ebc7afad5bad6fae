"""Test that linear model and forest training avoid unnecessary per-row work."""

from collections import Counter

import numpy as np

from twofold.learners import linear, newton
from twofold.learners.bins import Bins
from twofold.learners.gini import (
    TreeGrower,
    NodeSizeLimits,
    ForestSpec,
    bootstrap_counts,
)
from twofold.operators.batch_sums import _sum_by_key


def test_fits_sharing_a_scan_process_only_their_own_rows(made_up_rows, monkeypatch):
    rows_per_pass = []
    summarise = newton.LinearFit.summarise
    batches = made_up_rows.coded_rows().toArrow().to_batches()

    def spy_summarise(fit, rows, *args):
        rows_per_pass[-1][fit.training_set] += len(rows)
        return summarise(fit, rows, *args)

    def sum_batches_locally(_, batch_fn):
        rows_per_pass.append(Counter())
        return _sum_by_key(
            entry for batch in [*batches, batches[0][:0]] for entry in batch_fn(batch)
        )

    monkeypatch.setattr(newton.LinearFit, "summarise", spy_summarise)
    monkeypatch.setattr(newton, "sum_over_batches", sum_batches_locally)
    monkeypatch.setattr(newton, "CHUNK_ROWS", 50)
    training_sets = [made_up_rows.whole, *made_up_rows.whole.calibration_sets()]
    *_, shared_scan_model = linear.fit_linear(
        made_up_rows, list(map(linear.FitRequest, training_sets))
    )
    assert rows_per_pass[0] == {
        training_set: training_set.n_rows for training_set in training_sets
    }
    (standalone_model,) = linear.fit_linear(
        made_up_rows, [linear.FitRequest(training_sets[-1])]
    )
    np.testing.assert_allclose(
        shared_scan_model.predictor.coefficients,
        standalone_model.predictor.coefficients,
    )


def test_chunked_bootstrap_sample_lookup_grows_identical_trees(
    made_up_rows, monkeypatch
):
    rows = made_up_rows.stored.toArrow()
    bins = Bins(made_up_rows.whole)
    binned = bins.of(bins.encoding.cells(rows["features"].combine_chunks()))
    label = rows["label"].to_numpy().astype(np.uint8)
    sample_counts = bootstrap_counts(rows["draw"].to_numpy(), np.arange(3)[:, None])
    totals = np.array(
        [(*np.bincount(label, n), np.count_nonzero(n)) for n in sample_counts], int
    )
    spec = ForestSpec(bins, totals, [99], NodeSizeLimits(), seed=1)
    chunk_sizes = []
    marked_cells = spec._marked_cells

    def grow_trees():
        return TreeGrower(spec, spec.roots(np.arange(3)), 1).finish(
            binned, label, sample_counts
        )

    def spy_marked_cells(by_row, samples, candidates):
        chunk_sizes.append(len(samples.row))
        return marked_cells(by_row, samples, candidates)

    monkeypatch.setattr(spec, "_marked_cells", spy_marked_cells)
    monkeypatch.setattr("twofold.learners.gini.MARKED_DRAWS", 37)
    chunked_trees = grow_trees()
    monkeypatch.setattr("twofold.learners.gini.CROWD_ROWS", 1)
    assert max(chunk_sizes) == 37 and np.array_equal(chunked_trees, grow_trees())
