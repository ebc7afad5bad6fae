"""Distributed scoring for forests that are too large to broadcast and are kept as a node table.

Nodes are partitioned into *units* that each fit in one task: either a subtree or a few whole
trees. The small *top* of the trees routes each row to its units, and rows and nodes are then
cogrouped by unit. Trees are processed in batches (the ``wave`` column) to limit the size of the
top nodes and shuffle files held at any one time.

Each row is serialized as its key plus one integer per column, usually a single byte: the category
code, or the numeric value's rank among that column's split thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.batches import (
    SHUFFLE_BLOCK_SCHEMA,
    concat_blocks,
    to_list_array,
    pack_by_key,
    pack_groups,
    unpack_binary,
)
from twofold.models.encoding import Encoding
from twofold.models.trees import NODE_LINKS, Trees, gather
from twofold.operators.batch_sums import Summands, sum_over_batches
from twofold.operators.joins import skew_join
from twofold.runtime import materialize, release_shuffles
from twofold.sources import scratch

# Units that receive more rows than this are replicated, and their rows are split across the shards.
ROWS_PER_SHARD = 500_000

# Votes are shuffled back to their rows in groups of this many consecutive keys.
KEYS_PER_GROUP = 4096

VOTE_SCALE = 2.0**42


class VoteSpec(NamedTuple):
    """A forest output, defined as the mean of a node ``column`` over the first ``n_trees`` trees."""

    column: str
    n_trees: int

    def values(self, nodes: pa.Table) -> np.ndarray:
        """Return votes quantized so that sums are exact and equal rows tie in any summation order."""
        votes = np.round(nodes[self.column].to_numpy() * VOTE_SCALE) / VOTE_SCALE
        return np.where(nodes["tree_no"].to_numpy() < self.n_trees, votes, 0.0)


@dataclass(frozen=True)
class SubtreeRouter:
    """Routes rows through the top nodes of a tree batch, where each leaf maps to a unit."""

    trees: Trees
    unit: np.ndarray

    @property
    def entries(self) -> np.ndarray:
        """The roots to route from, deduplicated for whole trees that share a unit."""
        roots = self.trees.roots
        dedup_keys = np.where(self.unit[roots] >= 0, self.unit[roots], -1 - roots)
        return roots[np.unique(dedup_keys, return_index=True)[1]]

    def visits(
        self, columns: np.ndarray, root: int, indices: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Group row ``indices`` into integer ``columns`` by the unit they reach from ``root``."""
        trees = self.trees
        indices_by_unit = {}
        stack = [(root, indices)]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if trees.feature[node] < 0:
                indices_by_unit[int(self.unit[node])] = indices
                continue
            values = gather(columns[trees.feature[node]], indices)
            ceiling = trees.ceiling[node]
            is_numeric = ceiling == np.inf
            right_mask = (
                values > int(trees.threshold[node])
                if is_numeric
                else values == int(ceiling)
            )
            stack += zip(
                trees.children[node],
                (indices.compress(~right_mask), indices.compress(right_mask)),
            )
        return indices_by_unit


class TreeBatch(NamedTuple):
    """A batch of trees. Its ``nodes`` have a ``unit`` column, which is -1 for nodes above all units.

    ``edges`` maps each numeric column's index to its candidate split thresholds in ascending
    order. The thresholds are the same for every batch of a forest.
    """

    top: pa.Table
    nodes: DataFrame
    edges: dict[int, np.ndarray]


def with_units(nodes: DataFrame) -> DataFrame:
    """Add ``wave``, ``unit`` and ``top`` columns if missing, treating each tree as one unit."""
    if "unit" in nodes.columns:
        return nodes
    return nodes.selectExpr("*", "0 AS wave", "tree_no AS unit", "node_no = 0 AS top")


def iter_tree_batches(nodes: DataFrame, encoding: Encoding) -> Iterator[TreeBatch]:
    """Yield the tree batches of a persisted forest."""
    nodes = with_units(nodes)
    splits = (
        nodes.filter("feature_no >= 0")
        .select("feature_no", "threshold")
        .distinct()
        .toArrow()
    )
    feature, threshold = (
        column.to_numpy() for column in splits.sort_by("threshold").columns
    )
    numeric_features = np.flatnonzero(encoding.code_of < 0)
    edges = {encoding.column_of[i]: threshold[feature == i] for i in numeric_features}
    for batch_no in range(nodes.agg(F.max("wave")).first()[0] + 1):
        batch_nodes = nodes.filter(f"wave = {batch_no}")
        yield TreeBatch(
            batch_nodes.filter("top").select(*NODE_LINKS, "unit").toArrow(),
            batch_nodes,
            edges,
        )


@dataclass(frozen=True)
class _RankEncoder:
    """Encodes rows and tree thresholds as small integers, preserving every split decision."""

    encoding: Encoding
    edges: dict[int, np.ndarray]

    @property
    def dtype(self) -> np.dtype:
        max_value = max(
            [self.encoding.code_of.max() + 1, *map(len, self.edges.values())]
        )
        return np.min_scalar_type(max_value)

    @property
    def visitor(self) -> np.dtype:
        return np.dtype(
            [("key", "i8"), ("ranks", self.dtype, (len(self.encoding.columns),))]
        )

    def of_rows(self, raw: pa.StructArray) -> np.ndarray:
        """Rank-encode raw rows. Unknown categories wrap around to an unused code."""
        values = self.encoding.cells(raw)
        for column, edges in self.edges.items():
            values[:, column] = np.searchsorted(edges, values[:, column])
        return values.astype(np.int64).astype(self.dtype, order="C")

    def of_trees(self, nodes: pa.Table) -> Trees:
        trees = Trees.of(nodes).by_column(
            self.encoding.column_of, self.encoding.code_of
        )
        ranks = trees.threshold.copy()
        for column, edges in self.edges.items():
            ranks[trees.feature == column] = np.searchsorted(
                edges, ranks[trees.feature == column]
            )
        return replace(trees, threshold=ranks)


def _materialize_row_blocks(df: DataFrame, encoder: _RankEncoder) -> DataFrame:
    """Pack the encoded rows into binary blocks and materialize them for reuse by every tree batch."""

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.empty(len(batch), encoder.visitor)
            rows["key"], rows["ranks"] = batch["key"], encoder.of_rows(
                batch["features"]
            )
            yield pa.record_batch({"block": [rows.tobytes()]})

    return materialize(
        df.select("key", "features").mapInArrow(pack_rows, "block binary")
    )


def _route_by_tree(
    router: SubtreeRouter, rows: np.ndarray
) -> Iterator[dict[int, np.ndarray]]:
    columns = rows["ranks"].T.copy()
    indices = np.arange(len(rows))
    return (router.visits(columns, root, indices) for root in router.entries)


def _shards_per_unit(
    row_blocks: DataFrame, encoder: _RankEncoder, router: SubtreeRouter
) -> np.ndarray:
    n_units = int(router.unit.max()) + 1

    def count_rows_per_unit(batch: pa.RecordBatch) -> Summands:
        counts = np.zeros(n_units)
        for rows in concat_blocks([batch], encoder.visitor):
            for indices_by_unit in _route_by_tree(router, rows):
                counts[list(indices_by_unit)] += list(
                    map(len, indices_by_unit.values())
                )
        yield 0, counts

    rows_per_unit = sum_over_batches(row_blocks, count_rows_per_unit).get(
        0, np.zeros(n_units)
    )
    return np.ceil(rows_per_unit / ROWS_PER_SHARD).astype(np.int64)


def _vote_dtype(vote_specs: Sequence[VoteSpec]) -> np.dtype:
    return np.dtype([("key", "i8"), ("votes", "f8", (len(vote_specs),))])


def _compute_batch_votes(
    row_blocks: DataFrame,
    encoder: _RankEncoder,
    tree_batch: TreeBatch,
    vote_specs: Sequence[VoteSpec],
) -> DataFrame:
    """Compute a tree batch's votes, packed by key group. Each shard has its own shuffle key."""
    router = SubtreeRouter(
        encoder.of_trees(tree_batch.top), tree_batch.top["unit"].to_numpy()
    )
    n_shards = _shards_per_unit(row_blocks, encoder, router)
    shard_offsets = np.cumsum(n_shards) - n_shards
    row_dtype = encoder.visitor
    vote_dtype = _vote_dtype(vote_specs)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in concat_blocks(batches, row_dtype):
            for indices_by_unit in _route_by_tree(router, rows):
                indices_by_shard = {
                    shard_offsets[unit] + shard: indices[shard :: n_shards[unit]]
                    for unit, indices in indices_by_unit.items()
                    for shard in range(min(n_shards[unit], len(indices)))
                }
                yield pack_groups(rows, indices_by_shard)

    def score_shard(blocks: pa.Table, nodes: pa.Table) -> pa.Table:
        rows = unpack_binary(blocks["parcel"], row_dtype)
        trees = encoder.of_trees(nodes)
        node_values = np.column_stack([spec.values(nodes) for spec in vote_specs])
        records = np.empty(len(rows), vote_dtype)
        records["key"], records["votes"] = rows["key"], trees.sum_of(
            node_values, rows["ranks"]
        )
        return pa.table(pack_by_key(records, records["key"] // KEYS_PER_GROUP))

    shards = pa.table({"unit": np.repeat(np.arange(len(n_shards)), n_shards)})
    shards = shards.append_column("address", [np.arange(len(shards))])
    replicas = skew_join(
        tree_batch.nodes, row_blocks.sparkSession.createDataFrame(shards), ["unit"]
    ).select("address", *NODE_LINKS, *sorted({spec.column for spec in vote_specs}))
    routed = row_blocks.mapInArrow(route_rows, SHUFFLE_BLOCK_SCHEMA)
    return (
        routed.groupBy("address")
        .cogroup(replicas.groupBy("address"))
        .applyInArrow(score_shard, SHUFFLE_BLOCK_SCHEMA)
    )


def forest_votes(
    df: DataFrame,
    encoding: Encoding,
    tree_batches: Iterator[TreeBatch],
    vote_specs: Sequence[VoteSpec],
) -> DataFrame:
    """Return a ``votes`` array for each ``key``, with one mean per vote spec.

    ``df`` must be materialized and have a unique ``key`` and raw ``features``.
    """
    vote_dtype = _vote_dtype(vote_specs)

    def sum_group_votes(blocks: pa.Table) -> pa.Table:
        records = unpack_binary(blocks["parcel"], vote_dtype)
        first_key = blocks["address"][0].as_py() * KEYS_PER_GROUP
        offsets = records["key"] - first_key
        unique_offsets = np.flatnonzero(np.bincount(offsets))
        sums = np.column_stack(
            [
                np.bincount(offsets, votes)[unique_offsets]
                for votes in records["votes"].T
            ]
        )
        return pa.table(
            {"key": first_key + unique_offsets, "votes": to_list_array(sums)}
        )

    def pack_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), vote_dtype)
            records["key"] = batch["key"]
            records["votes"] = (
                batch["votes"].flatten().to_numpy().reshape(-1, len(vote_specs))
            )
            yield pack_by_key(records, records["key"] // KEYS_PER_GROUP)

    def sum_votes(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("address").applyInArrow(
            sum_group_votes, "key long, votes array<double>"
        )

    first_batch = next(tree_batches)
    encoder = _RankEncoder(encoding, first_batch.edges)
    row_blocks = _materialize_row_blocks(df, encoder)
    totals = sum_votes(
        _compute_batch_votes(row_blocks, encoder, first_batch, vote_specs)
    )
    means = ", ".join(
        f"votes[{i}] / {spec.n_trees}" for i, spec in enumerate(vote_specs)
    )
    with scratch.rolling_scratch_table(df.sparkSession) as persist:
        for tree_batch in tree_batches:
            previous = persist(totals).mapInArrow(pack_totals, SHUFFLE_BLOCK_SCHEMA)
            release_shuffles(df.sparkSession)
            totals = sum_votes(
                _compute_batch_votes(row_blocks, encoder, tree_batch, vote_specs).union(
                    previous
                )
            )
        return scratch.stored(totals.selectExpr("key", f"array({means}) AS votes"))
