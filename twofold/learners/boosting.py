"""Gradient-boosted trees with log loss (Friedman, 2001), grown from histograms aggregated in Spark.

Boosting starts from the prior log-odds and sets each leaf value with a Newton step. MLlib's
boosting does neither, so its probabilities differ. Each pass adds a level to every booster's
growing tree, and every split is chosen using the residuals after all earlier trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from twofold.functions.batches import view_binary_value
from twofold.learners.booster import Booster, LevelOrderTree, add_leaf_values
from twofold.learners.histograms import JointHistograms
from twofold.learners.training_data import TrainingData
from twofold.models.model import Model
from twofold.models.predictors import Ensemble, logistic
from twofold.operators.batch_sums import Summands, sum_over_batches
from twofold.runtime import cached, with_small_arrow_batches, materialize

# Refresh the cached margins with the finished trees after this many passes.
PASSES_PER_CHECKPOINT = 30

# Bounds on rows per task. Passes are short, so smaller tasks are not worth their overhead.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 5_000_000

# Tasks with more rows than this read them in small Arrow batches.
ONE_BATCH_ROWS = 200_000

# A block holds about this many training rows of one booster, each array packed as a binary value.
BLOCK_ROWS = 30_000
_BLOCK_SCHEMA = "fit int, binned binary, label binary"

# Blocks to concatenate: Spark transfers small blocks faster, but NumPy benefits from longer arrays.
BLOCKS_PER_BATCH = 4


class _BoosterState(NamedTuple):
    """Booster snapshot for one pass, holding only trees not yet included in the cached margins."""

    dtype: np.dtype
    sizes: list[int]
    prior: float
    finished: list[LevelOrderTree]
    growing: LevelOrderTree | None
    counts_rows: bool


def _task_count(data: TrainingData, boosters: Sequence[Booster]) -> int:
    """Target one task per core, as there are many short passes, subject to the task size bounds."""
    n_rows = sum(booster.training_set.n_rows for booster in boosters)
    n_cores = data.spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK))
    return min(n_cores * tasks_per_core, math.ceil(n_rows / MIN_ROWS_PER_TASK))


def _concat_pieces(
    fit: int, chunks: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    binned, label = ([np.hstack(arrays).tobytes()] for arrays in zip(*chunks))
    return pa.record_batch(
        {"fit": pa.array([fit], pa.int32()), "binned": binned, "label": label}
    )


def _decode_block(
    batch: pa.RecordBatch, index: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one block into its bin indices, with shape (raw columns, rows), and its labels."""
    label = view_binary_value(batch["label"], index, np.uint8)
    return (
        view_binary_value(batch["binned"], index, dtype).reshape(-1, len(label)),
        label,
    )


def _build_binned_blocks(data: TrainingData, boosters: Sequence[Booster]) -> DataFrame:
    """Materialize each booster's training rows as binned blocks in as few partitions as it needs."""
    n_tasks = _task_count(data, boosters)
    dtypes = [booster.bins.dtype for booster in boosters]

    def bin_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for offset, batch in enumerate(batches, TaskContext.get().partitionId()):
            for fit, booster in enumerate(boosters):
                rows = batch.filter(booster.training_set.holds(batch))
                binned = booster.bins.of(booster.bins.encoding.cells(rows["features"]))
                label = rows["label"].to_numpy().astype(np.uint8)
                shard_ids = (
                    np.arange(len(rows)) * n_tasks // max(len(rows), 1) + offset
                ) % n_tasks
                partition_ids = (fit * n_tasks + shard_ids) // len(boosters)
                for start, stop in pairwise(
                    np.flatnonzero(np.diff(partition_ids, prepend=-1, append=-1))
                ):
                    chunk = _concat_pieces(
                        fit, [(binned[:, start:stop], label[start:stop])]
                    )
                    yield chunk.append_column(
                        "task", pa.array([partition_ids[start]], pa.int32())
                    )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        n_rows = defaultdict(int)
        for batch in batches:
            for index, fit in enumerate(batch["fit"].to_pylist()):
                binned, label = _decode_block(batch, index, dtypes[fit])
                buffers[fit].append((binned, label))
                n_rows[fit] += len(label)
                if n_rows[fit] >= BLOCK_ROWS:
                    n_rows[fit] = 0
                    yield _concat_pieces(fit, buffers.pop(fit))
        yield from (_concat_pieces(fit, chunks) for fit, chunks in buffers.items())

    coalesced_df = data.rows.coalesce(math.ceil(data.whole.n_rows / MIN_ROWS_PER_TASK))
    chunks_df = coalesced_df.mapInArrow(bin_and_partition, f"{_BLOCK_SCHEMA}, task int")
    return materialize(
        chunks_df.repartitionById(n_tasks, "task").mapInArrow(
            merge_chunks, _BLOCK_SCHEMA
        )
    )


def _unpack_blocks(
    batch: pa.RecordBatch, states: Sequence[_BoosterState]
) -> Iterator[tuple]:
    """Yield each block's booster index, bins, labels and margins, which default to the prior."""
    for index, fit in enumerate(batch["fit"].to_pylist()):
        binned, label = _decode_block(batch, index, states[fit].dtype)
        if "margin" in batch.column_names:
            margin = view_binary_value(batch["margin"], index, np.float64)
        else:
            margin = np.full(len(label), states[fit].prior)
        yield fit, binned, label, margin


def _select_histogram_rows(
    tree: LevelOrderTree, binned: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the positions, bins and ``arrays`` for the rows in a tree's root or smaller leaves."""
    position = tree.positions(binned)
    if not tree.levels:
        return [position, binned, *arrays]
    row_indices = np.flatnonzero(
        reduce(or_, (position == leaf for leaf in tree.smaller_leaves.tolist()))
    )
    return [
        values.take(row_indices, axis=-1, mode="wrap")
        for values in (position, binned, *arrays)
    ]


def _compute_histograms(
    blocks_df: DataFrame, states: Sequence[_BoosterState]
) -> dict[int, np.ndarray]:
    """Sum counts, residuals and Hessians by bin for each growing tree's root or smaller leaves."""

    def aggregate_batch(batch: pa.RecordBatch) -> Summands:
        for fit, fit_blocks in groupby(_unpack_blocks(batch, states), itemgetter(0)):
            state = states[fit]
            if (tree := state.growing) is None:
                continue
            histograms = JointHistograms(
                state.sizes, max(1, len(tree.steps) // 2), state.counts_rows
            )
            for block_group in batched(
                (_select_histogram_rows(tree, *block) for _, *block in fit_blocks),
                BLOCKS_PER_BATCH,
            ):
                position, binned, label, margin = map(np.hstack, zip(*block_group))
                p = logistic(add_leaf_values(margin, state.finished, binned))
                histograms.add(
                    histograms.cells(binned, position >> 1), label - p, p * (1 - p)
                )
            yield fit, histograms.by_column().ravel()

    return sum_over_batches(blocks_df, aggregate_batch)


def _with_margins(blocks_df: DataFrame, states: Sequence[_BoosterState]) -> DataFrame:
    """Add margins, which can be recomputed from the bins and trees and need no durable storage."""

    def append_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (fit, binned, _, prior) in enumerate(
                _unpack_blocks(batch, states)
            ):
                margin = add_leaf_values(prior, states[fit].finished, binned)
                yield batch.slice(index, 1).append_column(
                    "margin", pa.array([margin.tobytes()])
                )

    return blocks_df.mapInArrow(append_margins, f"{_BLOCK_SCHEMA}, margin binary")


def _snapshot_boosters(
    boosters: Sequence[Booster], cached_tree_counts: Sequence[int]
) -> list[_BoosterState]:
    return [
        _BoosterState(
            b.bins.dtype,
            b.bins.sizes.tolist(),
            b.prior,
            b.finished[n:],
            b.growing,
            b.counts_rows,
        )
        for b, n in zip(boosters, cached_tree_counts)
    ]


def fit_boosters(data: TrainingData, boosters: Sequence[Booster]) -> None:
    """Train all ``boosters`` together, sharing each pass over the data."""
    binned = _build_binned_blocks(data, boosters)
    n_rows = sum(booster.training_set.n_rows for booster in boosters)
    if n_rows > ONE_BATCH_ROWS * _task_count(data, boosters):
        binned = with_small_arrow_batches(binned)
    while True:
        cached_tree_counts = [len(booster.finished) for booster in boosters]
        with cached(
            _with_margins(binned, _snapshot_boosters(boosters, [0] * len(boosters)))
        ) as blocks_df:
            for _ in range(PASSES_PER_CHECKPOINT):
                for fit, histograms in _compute_histograms(
                    blocks_df, _snapshot_boosters(boosters, cached_tree_counts)
                ).items():
                    boosters[fit].advance(histograms)
                if not any(booster.growing for booster in boosters):
                    return


def build_boosted_model(
    data: TrainingData, booster: Booster, n_trees: int, name: str
) -> Model:
    """Build a model from a booster's first ``n_trees`` trees, equivalent to stopping training there."""
    nodes = booster.nodes(n_trees)
    predictor = Ensemble(nodes, booster.prior, booster.learning_rate)
    return Model(
        name, booster.bins.encoding, predictor, nodes=data.spark.createDataFrame(nodes)
    )
