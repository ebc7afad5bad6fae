"""Test the optimizations that keep forest disk usage, memory and runtime scaling with row count."""

import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from twofold.learners.bins import Bins
from twofold.learners.families import FitSpec, ForestFamily
from twofold.learners.forest import fit_forest, held_out_votes
from twofold.learners.gini import (
    TreeGrower,
    NodeSizeLimits,
    ForestSpec,
    bootstrap_counts,
)
from twofold.operators.scoring import score_rows
from twofold.runtime import shared_root
from twofold.sources.model_store import load_model, save_model


def collect_outputs(data, model):
    return (
        score_rows(data.raw_rows(), model)
        .toPandas()
        .sort_values("row_id")
        .output.to_numpy()
    )


def test_large_forest_trains_and_scores_in_waves_with_compact_nodes(
    folded_exams, monkeypatch
):
    expected = collect_outputs(folded_exams, fit_forest(folded_exams, "RF", 30, None))
    monkeypatch.setattr(
        "twofold.learners.forest.WAVE_PAIRS", 10 * folded_exams.whole.n_rows
    )
    forest = replace(fit_forest(folded_exams, "RF", 30, None), predictor=None)
    nodes = forest.nodes.toPandas()
    assert list(nodes.groupby("wave").tree_no.nunique()) == [10, 10, 10]
    stored_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in forest.nodes.inputFiles()
    )
    assert 0 < stored_bytes < 60 * len(nodes)
    np.testing.assert_allclose(
        collect_outputs(folded_exams, forest), expected, atol=1e-12
    )


def test_saved_forest_stores_nodes_once_as_counts(spark, folded_exams, tmp_path):
    forest = ForestFamily(folded_exams, "RF", str(tmp_path)).fit({"n_estimators": 3})
    save_model(spark, forest, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    files = set(tmp_path.rglob("*.parquet"))
    assert files == {Path(urlparse(file).path) for file in forest.nodes.inputFiles()}
    assert not {"weight", "impurity", "leaf_value"} & set(
        pq.read_schema(files.pop()).names
    )
    assert sorted(loaded.nodes.collect()) == sorted(forest.nodes.collect())


def test_held_out_votes_accumulate_across_waves(folded_exams, monkeypatch):
    family = ForestFamily(folded_exams, "RF")
    fold = folded_exams.folds[0]
    fits = [
        FitSpec(fold, {"n_estimators": 3, "max_depth": 4}),
        FitSpec(fold, {"n_estimators": 6}),
    ]
    single_wave_scores = family.cross_score(fits).sort("fit", "row_id").toPandas()
    release_calls = []
    monkeypatch.setattr("twofold.learners.forest.WAVE_PAIRS", 2 * fold.n_rows)
    monkeypatch.setattr(
        "twofold.operators.forest_votes.release_shuffles", release_calls.append
    )
    multi_wave_scores = family.cross_score(fits).sort("fit", "row_id").toPandas()
    assert len(release_calls) == 2
    pd.testing.assert_frame_equal(
        multi_wave_scores, single_wave_scores, check_exact=True
    )


def test_large_folds_run_sequentially_with_one_scratch_vote_table(
    spark, folded_exams, monkeypatch
):
    active_calls, snapshots = [], []

    def list_scratch_tables():
        return set(Path(urlparse(shared_root(spark)).path).glob("twofold/scratch-*/*"))

    def spy_held_out_votes(*args):
        active_calls.append(args)
        votes = held_out_votes(*args)
        active_calls.pop()
        return votes

    def record_snapshot(_):
        snapshots.append(
            (len(active_calls), len(list_scratch_tables() - initial_tables))
        )

    initial_tables = list_scratch_tables()
    monkeypatch.setattr("twofold.learners.forest.WAVE_PAIRS", 1)
    monkeypatch.setattr("twofold.learners.families.held_out_votes", spy_held_out_votes)
    monkeypatch.setattr(
        "twofold.operators.forest_votes.release_shuffles", record_snapshot
    )
    fits = [FitSpec(fold, {"n_estimators": 3}) for fold in folded_exams.folds[:2]]
    ForestFamily(folded_exams, "RF").cross_score(fits)
    assert snapshots == [(1, 1)] * 4 and list_scratch_tables() == initial_tables


def test_counting_large_nodes_separately_grows_identical_trees(
    folded_exams, monkeypatch
):
    rows = folded_exams.stored.toArrow()
    bins = Bins(folded_exams.whole)
    binned = bins.of(bins.encoding.cells(rows["features"].combine_chunks()))
    draw = rows["draw"].to_numpy()
    label = rows["label"].to_numpy().astype(np.uint8)

    def grow_trees(row_threshold):
        monkeypatch.setattr("twofold.learners.gini.CROWD_ROWS", row_threshold)
        monkeypatch.setattr("twofold.learners.gini.HASHED_ROWS", row_threshold)
        sample_counts = bootstrap_counts(draw, np.arange(3)[:, None])
        totals = np.array(
            [(*np.bincount(label, n), np.count_nonzero(n)) for n in sample_counts], int
        )
        spec = ForestSpec(bins, totals, [99], NodeSizeLimits(), seed=1)
        return TreeGrower(spec, spec.roots(np.arange(3)), 1).finish(
            binned, label, sample_counts
        )

    sort_based_trees = grow_trees(len(rows) + 1)
    assert np.array_equal(grow_trees(1), sort_based_trees) and np.array_equal(
        grow_trees(40), sort_based_trees
    )
