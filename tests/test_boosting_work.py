"""Test that boosting skips unnecessary row aggregation and feature attribution."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from twofold.explain.attributions import tree_attributions
from twofold.functions.batches import view_binary_value
from twofold.learners.booster import ROWS, SUMS, Booster, add_leaf_values
from twofold.learners.boosting import fit_boosters
from twofold.learners.families import BoostingFamily


def test_counts_rows_only_for_first_root_and_smaller_siblings(
    made_up_rows, monkeypatch
):
    booster = Booster(made_up_rows.whole, 0.1, 3, 5)
    row_counts = []
    advance = booster.advance
    n_rows = made_up_rows.whole.n_rows

    def spy_advance(sums):
        row_counts.append(
            sums.reshape(len(SUMS), -1)[ROWS].sum() / len(booster.bins.sizes)
        )
        advance(sums)

    monkeypatch.setattr(Booster, "advance", staticmethod(spy_advance))
    fit_boosters(made_up_rows, [booster])
    assert row_counts[::3] == [n_rows, 0, 0, 0, 0] and max(row_counts[1:]) <= n_rows / 2

    features = made_up_rows.stored.toArrow()["features"].combine_chunks()
    binned = booster.bins.of(booster.bins.encoding.cells(features))
    expected_margin = np.zeros(n_rows)
    for tree in booster.finished:
        assert np.array_equal(
            np.bincount(tree.positions(binned), minlength=8), tree.totals[ROWS]
        )
        expected_margin += tree.steps[tree.positions(binned)]
    actual_margin = add_leaf_values(np.zeros(n_rows), booster.finished, binned)
    np.testing.assert_allclose(actual_margin, expected_margin, rtol=0, atol=1e-14)


def test_tested_only_returns_same_attributions_for_split_features(made_up_rows):
    model = BoostingFamily(made_up_rows, "GB").fit({"n_estimators": 2})
    split_features = set(model.predictor.trees.feature.tolist()) - {-1}
    full, subset = (
        tree_attributions(
            made_up_rows.raw_rows(), model, ["row_id"], tested_only=tested_only
        )
        .toPandas()
        .sort_values(["row_id", "feature_no"], ignore_index=True)
        for tested_only in (False, True)
    )
    assert (
        0 < len(subset) < len(full)
        and not full.phi[~full.feature_no.isin(split_features)].any()
    )
    expected = full[full.feature_no.isin(split_features)].reset_index(drop=True)
    pd.testing.assert_frame_equal(subset, expected, rtol=0, atol=1e-14)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_view_binary_value_is_zero_copy(kind):
    blocks = pa.array([b"ab", b"cde", b"f"], kind)[1:]
    assert [view_binary_value(blocks, i, np.uint8).tobytes() for i in range(2)] == [
        b"cde",
        b"f",
    ]
    assert (
        view_binary_value(blocks, 0, np.uint8).ctypes.data
        == blocks.buffers()[2].address + 2
    )
