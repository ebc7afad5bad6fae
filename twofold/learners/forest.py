"""Distributed training of class-balanced random forests, stored as a node table.

A fully grown tree has about as many nodes as training rows, and MLlib keeps every node of a forest
in one process. Following PLANET (Panda et al., 2009), this module grows only the top levels of each
tree on the driver, from class counts aggregated by Spark. Once a node's rows fit in one task, they
are shuffled to that task, which grows and writes the subtree. Rows are binned once, to about one
byte per column, and every later pass reads only the binned data.

A row is shuffled once for every tree that samples it. Trees are therefore completed in batches, and
each batch's shuffle files are released before the next is written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.batches import (
    SHUFFLE_BLOCK_SCHEMA,
    concat_blocks,
    pack_rows,
    pack_groups,
    unpack_binary,
)
from twofold.learners.bins import Bins
from twofold.learners.gini import (
    N_BINS,
    SPLIT_DTYPE,
    TOTAL_FIELDS,
    CellCounts,
    LargeNodeSamples,
    TreeGrower,
    NodeSizeLimits,
    ForestSpec,
    bootstrap_counts,
    partition_by_node_size,
)
from twofold.learners.training_data import TrainingData, TrainingSet
from twofold.models.model import MAX_SHIPPED_NODES, Model, ensemble_if_small
from twofold.models.trees import Trees
from twofold.operators.batch_sums import Summands, sum_over_batches
from twofold.operators.forest_votes import (
    VoteSpec,
    SubtreeRouter,
    TreeBatch,
    forest_votes,
)
from twofold.runtime import materialize, output_folder, parallelism, release_shuffles
from twofold.sources.node_store import BOOTSTRAP_COLUMNS, read_nodes, write_nodes
from twofold.sources.versions import generate_version_name

UNLIMITED_DEPTH = 2**31 - 1

# Maximum size (bootstrap samples times candidate features) of a node completed in a single task.
TASK_CELLS = 1 << 22

# Cap each task at this fraction of a tree's samples, with MIN_TASK_DRAWS as a floor on the cap.
TASK_SHARE = 0.5
MIN_TASK_DRAWS = 1 << 14

# Small trees are grown together, up to this many rows in total, for efficient vectorisation.
BATCH_ROWS = 1 << 17

# Top-level nodes are numbered first, then each work unit gets a range of 2 ** UNIT_BITS node IDs.
UNIT_BITS = 23

# Conservative upper estimate of a tree's top-level nodes per task's worth of rows.
TOP_NODES_PER_TASK = 32

# Number of large nodes whose histograms are grouped together for split selection.
SLOTS_PER_GROUP = 64

# Target number of (row, tree) pairs per tree batch. Every batch scans all rows, so once
# MAX_TREE_BATCHES is reached, the batch size increases instead of the batch count.
WAVE_PAIRS = 1 << 24
MAX_TREE_BATCHES = 50

# Concurrently trained forests hold shuffle files for at most this many target-size batches.
MAX_CONCURRENT_BATCHES = 2

# Work unit sizes are skewed, so allow up to this multiple of the usual task count.
OVERSUBSCRIPTION = 16


def vote_column(depth: int) -> str:
    """Return the name of the column holding leaf votes for trees truncated at ``depth``."""
    return f"vote_{depth}"


def _build_node_table(
    spec: ForestSpec, nodes: np.ndarray, unit_id: np.ndarray | int, n_top: int
) -> pa.Table:
    is_leaf = nodes["feature"] < 0
    class_weights = spec.class_weights[nodes["tree_no"]].T
    votes = nodes["votes"].T * is_leaf
    columns = {
        "tree_no": nodes["tree_no"],
        "node_no": nodes["node_no"],
        "feature_no": nodes["feature"],
        "threshold": spec.bins.thresholds(nodes["feature"], nodes["cut"]),
        "left_no": np.where(is_leaf, -1, nodes["left_no"]),
        "right_no": np.where(is_leaf, -1, nodes["left_no"] + 1),
        "parent_feature_no": nodes["parent_feature"],
        "n_rows": nodes["n_rows"],
        **dict(zip(BOOTSTRAP_COLUMNS, (nodes["n_0"], nodes["n_1"], *class_weights))),
        **{vote_column(depth): vote for depth, vote in zip(spec.depths, votes)},
        "unit": np.full(len(nodes), unit_id, np.int32),
        "top": nodes["node_no"] < n_top,
    }
    return pa.table(
        {name: np.ascontiguousarray(values) for name, values in columns.items()}
    )


def _row_dtype(bins: Bins) -> np.dtype:
    return np.dtype(
        [("draw", "i8"), ("label", "u1"), ("binned", bins.dtype, (len(bins.sizes),))]
    )


def _build_binned_blocks(train_df: DataFrame, bins: Bins) -> DataFrame:
    """Bin the training rows and materialize them as binary blocks of packed records."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.empty(len(batch), _row_dtype(bins))
            block["draw"], block["label"] = batch["draw"], batch["label"]
            block["binned"] = bins.of(bins.encoding.cells(batch["features"])).T
            yield pa.record_batch({"block": [block.tobytes()]})

    return materialize(
        train_df.select("draw", "label", "features").mapInArrow(
            pack_batches, "block binary"
        )
    )


def _to_binned_trees(spec: ForestSpec, nodes: np.ndarray) -> Trees:
    """Convert nodes to trees that split on bin indices rather than raw values."""
    trees = replace(
        Trees.of(_build_node_table(spec, nodes, -1, 0)), threshold=nodes["cut"]
    )
    return trees.by_column(spec.bins.encoding.column_of, spec.bins.encoding.code_of)


def _bootstrap_totals(blocks_df: DataFrame, bins: Bins, n_trees: int) -> np.ndarray:
    """Count each tree's bootstrap samples per class and its distinct in-bag rows."""

    def count_samples(batch: pa.RecordBatch) -> Summands:
        for rows in concat_blocks([batch], _row_dtype(bins)):
            hashes_by_class, totals = [
                rows["draw"][rows["label"] == label] for label in (0, 1)
            ], []
            for tree_no in np.arange(n_trees)[:, None]:
                counts = [
                    bootstrap_counts(row_hashes, tree_no)
                    for row_hashes in hashes_by_class
                ]
                totals.append(
                    [*map(np.sum, counts), sum(map(np.count_nonzero, counts))]
                )
            yield 0, totals

    return (
        sum_over_batches(blocks_df, count_samples)[0]
        .reshape(n_trees, -1)
        .astype(np.int64)
    )


def _prune_to_open_nodes(trees: Trees, n_open: int) -> Trees:
    """Prune subtrees that contain none of the first ``n_open`` nodes."""
    reaches_open = np.arange(len(trees.feature)) < n_open
    while (
        new_ancestors := reaches_open[trees.children].any(axis=1) & ~reaches_open
    ).any():
        reaches_open |= new_ancestors
    return replace(trees, feature=np.where(reaches_open, trees.feature, -1))


def _split_large_nodes(blocks_df: DataFrame, top: TreeGrower) -> None:
    """Grow one level: build histograms per block, sum by cell and select splits per node group."""
    spec, large_nodes = top.recipe, top.open
    candidates = spec.candidates(large_nodes)
    # Put open nodes first so that each one's leaf index equals its slot.
    nodes = np.concatenate([large_nodes, *top.closed])
    nodes = nodes[np.isin(nodes["tree_no"], large_nodes["tree_no"])]
    router = SubtreeRouter(
        _prune_to_open_nodes(_to_binned_trees(spec, nodes), len(large_nodes)),
        np.arange(len(nodes)),
    )
    tree_by_node = nodes["tree_no"].copy()

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in concat_blocks(batches, _row_dtype(spec.bins)):
            binned = rows["binned"].T.copy()
            row_hashes = rows["draw"].copy()
            labels = rows["label"].copy()
            binned_by_row = rows["binned"].copy()
            for root in router.entries:
                weights = bootstrap_counts(row_hashes, tree_by_node[root, None])
                leaf_rows = router.visits(
                    binned, root, np.flatnonzero(weights > 0)
                ).items()
                weight_labels = 2 * weights + labels
                node_samples = [
                    LargeNodeSamples(row_idx, slot, weight_labels)
                    for slot, row_idx in leaf_rows
                    if slot < len(large_nodes)
                ]
                counts = spec.count(
                    binned,
                    binned_by_row,
                    *partition_by_node_size(node_samples),
                    candidates,
                )
                yield pa.record_batch(
                    [column.astype(int) for column in counts], CellCounts._fields
                )

    def find_best_splits(counts: pa.Table) -> pa.Table:
        sorted_counts = CellCounts(
            *(column.to_numpy() for column in counts.sort_by("cell").columns)
        )
        slots, splits = spec.choose(large_nodes, candidates, sorted_counts)
        return pa.table({"slot": slots, "split": pack_rows(splits[:, None])})

    best_splits = (
        blocks_df.mapInArrow(
            build_histograms, "cell long, n_0 long, n_1 long, n_rows long"
        )
        .groupBy("cell")
        .agg(*(F.sum(field).alias(field) for field in TOTAL_FIELDS))
        .groupBy(F.expr(f"cell div {SLOTS_PER_GROUP * spec.tried * N_BINS}"))
        .applyInArrow(find_best_splits, "slot long, split binary")
        .toArrow()
        .sort_by("slot")
    )
    top.split(
        best_splits["slot"].to_numpy(), unpack_binary(best_splits["split"], SPLIT_DTYPE)
    )


class _WorkUnits:
    """Assignment of the remaining subtrees to work units, each processed in a single task.

    ``tips`` holds the subtree roots, which are the leaves of the driver-grown top levels. When
    they are all roots of whole trees, they read the same rows, so each core's share forms one unit.
    Roots that cannot be split, such as those holding only duplicates of one row, need no rows.
    """

    def __init__(self, top: TreeGrower, tree_no: np.ndarray, n_cores: int):
        spec = top.recipe
        top_nodes = np.concatenate(top.closed)
        top_nodes = top_nodes[np.isin(top_nodes["tree_no"], tree_no)]
        is_leaf = top_nodes["feature"] < 0
        self.recipe = spec
        self.tips = top_nodes[is_leaf]
        self.tips_per_unit = 1
        if is_leaf.all():
            max_trees_per_unit = MAX_SHIPPED_NODES / max(
                spec.totals[:, :2].sum(axis=1).max(), 1
            )
            self.tips_per_unit = math.ceil(
                min(len(self.tips) / n_cores, max_trees_per_unit)
            )
        unit_ids = np.where(is_leaf, (np.cumsum(is_leaf) - 1) // self.tips_per_unit, -1)
        self.needs_rows = np.bincount(unit_ids[is_leaf], spec.can_split(self.tips)) > 0
        self.n_top = top.next_no
        self.tree_of = top_nodes["tree_no"].copy()
        self.top = _build_node_table(spec, top_nodes, unit_ids, self.n_top)
        self.router = SubtreeRouter(_to_binned_trees(spec, top_nodes), unit_ids)
        self.complete_nodes = self.top.filter(~is_leaf | ~self.needs_rows[unit_ids])

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack binned rows into shuffle blocks keyed by the work unit that needs them."""
        for rows in concat_blocks(batches, _row_dtype(self.recipe.bins)):
            binned = rows["binned"].T.copy()
            row_hashes = rows["draw"].copy()
            selected_idx = np.arange(len(rows))
            for root in self.router.entries:
                if self.tips_per_unit == 1:
                    selected_idx = np.flatnonzero(
                        bootstrap_counts(row_hashes, self.tree_of[root, None]) > 0
                    )
                rows_by_unit = self.router.visits(binned, root, selected_idx)
                if to_shuffle := {
                    unit_id: row_idx
                    for unit_id, row_idx in rows_by_unit.items()
                    if self.needs_rows[unit_id]
                }:
                    yield pack_groups(rows, to_shuffle)

    def grow(self, shuffle_blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        """Grow one work unit's subtrees from its shuffle blocks and yield their nodes."""
        unit_id = shuffle_blocks["address"][0].as_py()
        rows = unpack_binary(shuffle_blocks["parcel"], _row_dtype(self.recipe.bins))
        row_hashes = rows["draw"].copy()
        labels = rows["label"].copy()
        binned = rows["binned"].T.copy()
        unit_roots = self.tips[unit_id * self.tips_per_unit :][: self.tips_per_unit]
        chunk_size = max(1, BATCH_ROWS // len(rows))
        for roots in np.split(
            unit_roots, range(chunk_size, len(unit_roots), chunk_size)
        ):
            grower = TreeGrower(
                self.recipe, roots, first_no=self.n_top + (unit_id << UNIT_BITS)
            )
            nodes = grower.finish(
                binned, labels, bootstrap_counts(row_hashes, roots["tree_no"][:, None])
            )
            nodes = nodes.take(np.argsort(nodes["node_no"], kind="stable"))
            yield from _build_node_table(
                self.recipe, nodes, unit_id, self.n_top
            ).to_batches()


def _grow_subtrees(
    blocks_df: DataFrame, top: TreeGrower, tree_no: np.ndarray
) -> TreeBatch:
    """Repartition rows by work unit and grow the given trees' remaining subtrees on executors."""
    spark = blocks_df.sparkSession
    units = _WorkUnits(top, tree_no, spark.sparkContext.defaultParallelism)
    estimated_tasks = top.recipe.tried * int(units.tips["n_rows"].sum()) // TASK_CELLS
    n_tasks = min(
        max(estimated_tasks, parallelism(spark)), OVERSUBSCRIPTION * parallelism(spark)
    )
    complete_nodes_df = spark.createDataFrame(units.complete_nodes)

    def grow_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return units.grow(pa.Table.from_batches(batches))

    subtrees_df = (
        blocks_df.mapInArrow(units.route, SHUFFLE_BLOCK_SCHEMA)
        .selectExpr("int(address) AS address", "parcel")
        .repartitionById(min(n_tasks, len(units.needs_rows)), "address")
        .groupBy("address")
        .applyInArrow(grow_unit, complete_nodes_df.schema)
    )
    return TreeBatch(
        units.top, subtrees_df.union(complete_nodes_df), top.recipe.bins.edges
    )


def _trees_per_batch(n_rows: int, n_trees: int) -> int:
    return max(WAVE_PAIRS // n_rows, math.ceil(n_trees / MAX_TREE_BATCHES))


def max_concurrent_forests(n_rows: int, n_trees: int) -> int:
    """Return how many forests of this size can train concurrently within the shuffle budget."""
    pairs_per_batch = n_rows * min(_trees_per_batch(n_rows, n_trees), n_trees)
    return max(1, MAX_CONCURRENT_BATCHES * WAVE_PAIRS // max(pairs_per_batch, 1))


def grow_tree_batches(
    data: TrainingData,
    training_set: TrainingSet,
    n_trees: int,
    depths: Sequence[int],
    size_limits: NodeSizeLimits,
) -> Iterator[TreeBatch]:
    """Grow a forest and yield it in batches of trees.

    Top levels are grown for as many trees at once as roughly fit in ``MAX_SHIPPED_NODES``.
    """
    if min(n_trees, *depths, *size_limits) < 1:
        raise InputError(
            "A forest needs at least one tree, one level and one row per node."
        )
    bins = Bins(training_set)
    blocks_df = _build_binned_blocks(data.rows.filter(training_set.condition), bins)
    spec = ForestSpec(
        bins,
        _bootstrap_totals(blocks_df, bins, n_trees),
        depths,
        size_limits,
        data.seed,
    )
    sample_cap = max(MIN_TASK_DRAWS, int(TASK_SHARE * training_set.n_rows))
    samples_per_task = min(TASK_CELLS // spec.tried, sample_cap)
    top_nodes_per_tree = TOP_NODES_PER_TASK * math.ceil(
        training_set.n_rows / samples_per_task
    )
    trees_per_group = max(1, MAX_SHIPPED_NODES // top_nodes_per_tree)
    batch_size = _trees_per_batch(training_set.n_rows, n_trees)
    for tree_no in np.split(
        np.arange(n_trees), range(trees_per_group, n_trees, trees_per_group)
    ):
        top = TreeGrower(
            spec, spec.roots(tree_no), first_no=1, leave_below=samples_per_task
        )
        while len(top.open):
            _split_large_nodes(blocks_df, top)
        for batch_tree_no in np.array_split(
            tree_no, math.ceil(len(tree_no) / batch_size)
        ):
            yield _grow_subtrees(blocks_df, top, batch_tree_no)


def fit_forest(
    data: TrainingData,
    name: str,
    n_trees: int,
    max_depth: int | None,
    size_limits: NodeSizeLimits = NodeSizeLimits(),
    model_dir: str | None = None,
) -> Model:
    """Fit a forest on all rows, splitting until leaves are pure or reach a depth or size limit.

    If the save location ``model_dir`` is given, nodes are written there directly to avoid a copy.
    """
    spark = data.spark
    depth = UNLIMITED_DEPTH if max_depth is None else max_depth
    nodes_dir = (
        f"{output_folder(spark, model_dir, 'forest')}/{generate_version_name()}/nodes"
    )
    for batch_idx, tree_batch in enumerate(
        grow_tree_batches(data, data.whole, n_trees, [depth], size_limits)
    ):
        if batch_idx:
            release_shuffles(spark)
        write_nodes(
            tree_batch.nodes.drop(vote_column(depth)), f"{nodes_dir}/wave={batch_idx}"
        )
    nodes_df = read_nodes(spark, nodes_dir)
    predictor = ensemble_if_small(nodes_df)
    return Model(
        name, data.whole.encoding, predictor, nodes=nodes_df, node_folder=nodes_dir
    )


def held_out_votes(
    data: TrainingData,
    training_set: TrainingSet,
    shapes: Sequence[tuple[int, int | None]],
    size_limits: NodeSizeLimits,
) -> DataFrame:
    """Return held-out rows with ``votes`` for each ``(n_trees, max_depth)`` in ``shapes``.

    Only the largest forest is trained, since smaller and shallower forests are subsets of it.
    """
    depths = [UNLIMITED_DEPTH if depth is None else depth for _, depth in shapes]
    vote_specs = [
        VoteSpec(vote_column(depth), n_trees)
        for depth, (n_trees, _) in zip(depths, shapes)
    ]
    max_trees = max(vote_spec.n_trees for vote_spec in vote_specs)
    tree_batches = grow_tree_batches(
        data, training_set, max_trees, sorted(set(depths)), size_limits
    )
    held_out_df = data.rows.filter(f"NOT ({training_set.condition})")
    votes_df = forest_votes(
        held_out_df, training_set.encoding, tree_batches, vote_specs
    )
    return held_out_df.drop("features").join(votes_df, "key")
