"""Approximate nearest neighbour search by Euclidean distance over a table of robust-pruned graphs.

Rows are hash-partitioned into shards by ID, so clustered or duplicate vectors do not cause skew.
Each query block searches every shard's graph. A task processes a *bundle* of shards and merges
their results locally, so queries and results are shuffled once per bundle instead of per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.functions.batches import to_list_array
from twofold.functions.columns import is_finite, seeded_hash
from twofold.llm.pruned_graph import PrunedGraph
from twofold.llm.texts import sizes_to_offsets, concat_ranges
from twofold.runtime import parallelism
from twofold.sources.scratch import stored

SHARD_SIZE = 4096
QUERY_BLOCK = 16_384
BUNDLE_COMPONENTS = 1 << 24
_QUERIES_PER_BATCH = 128
_NODE_SCHEMA = (
    "shard int, node int, vec_ids array<long>, vector array<double>, edges array<int>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, vector`` for rows with a non-null ID and a finite, non-zero vector."""
    return vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).filter(
        f"vec_id IS NOT NULL AND forall(vector, x -> {is_finite('x')} <=> true) "
        "AND exists(vector, x -> x <> 0)"
    )


def _hash_partition_id(salt: str, n_partitions: int) -> Column:
    return F.pmod(seeded_hash(salt, "vec_id"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _top_k_neighbours(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` distinct neighbours per query, excluding self-matches."""
    order = np.lexsort((vec_id, score, query_id))
    order = order[vec_id[order] != query_id[order]]
    equals_previous = [
        column[order[1:]] == column[order[:-1]] for column in (query_id, vec_id, score)
    ]
    order = np.delete(order, 1 + np.flatnonzero(np.all(equals_previous, axis=0)))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return pa.table([query_id[top_k], vec_id[top_k], score[top_k]], _RESULT_SCHEMA)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> Iterator[pa.Table]:
    """Search one shard's graph and yield the ``k`` nearest candidates per query."""
    entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
    graph = PrunedGraph(
        _to_matrix(nodes["vector"]), _to_matrix(nodes["edges"]), entry_points
    )
    members = nodes["vec_ids"].combine_chunks()
    member_ids = members.values.to_numpy()
    member_bounds = members.offsets.to_numpy()
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        query_vectors = _to_matrix(batch["vector"])
        query_ids = batch["vec_id"].to_numpy()
        candidates = graph.search(query_vectors, max(beam_width, k + 1))[0]
        query_idx = np.nonzero(candidates >= 0)[0]
        node_idx = candidates[candidates >= 0]
        # Sum sequentially so that identical vectors get exactly the same score in every shard.
        score = np.sqrt(
            np.square(graph.vectors[node_idx] - query_vectors[query_idx]).cumsum(
                axis=1
            )[:, -1]
        )
        # Ties are broken by smallest ID, so only k duplicates can rank. Allow one more for a self-match.
        n_members = np.minimum(np.diff(member_bounds)[node_idx], k + 1)
        vec_id = member_ids[concat_ranges(member_bounds[node_idx], n_members)]
        yield _top_k_neighbours(
            np.repeat(query_ids[query_idx], n_members),
            vec_id,
            np.repeat(score, n_members),
            k,
        )


def _search_shard_group(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Search several shards and merge the results into the top ``k`` neighbours per query."""
    top_k = _RESULT_SCHEMA.empty_table()
    if not len(nodes) or not len(queries):
        return top_k
    nodes = nodes.sort_by([("shard", "ascending"), ("node", "ascending")])
    _, starts, sizes = np.unique(
        nodes["shard"].to_numpy(), return_index=True, return_counts=True
    )
    for start, size in zip(starts, sizes):
        candidates = pa.concat_tables(
            [top_k, *_search_shard(nodes.slice(start, size), queries, k, beam_width)]
        )
        top_k = _top_k_neighbours(
            *(column.to_numpy() for column in candidates.columns), k
        )
    return top_k


@dataclass(frozen=True)
class GraphIndex:
    """A vector index with one row per graph node. Save ``nodes`` to reuse the index later.

    Indexing and search both skip null IDs, vectors that are null, empty or zero, and vectors with
    null or non-finite components. Only vectors of the same dimension are compared. Duplicate rows
    count once and other columns are ignored.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_degree: int = 32,
        beam_width: int = 48,
        alpha: float = 1.2,
        shard_size: int = SHARD_SIZE,
    ) -> GraphIndex:
        """Build an index from ``vec_id, embedding``. Identical vectors in a shard share a node.

        A beam search of width ``beam_width`` finds candidate neighbours for each node. These are
        pruned to at most ``max_degree``, using relaxation factor ``alpha``.
        """

        def build_shard(shard: pa.Table) -> pa.Table:
            unique_vectors, node_idx = np.unique(
                _to_matrix(shard["vector"]), axis=0, return_inverse=True
            )
            node_idx, vec_ids = np.unique(
                np.stack([node_idx, shard["vec_id"].to_numpy()]), axis=1
            )
            graph = PrunedGraph.build(unique_vectors, max_degree, beam_width, alpha)
            node_ids = np.arange(len(unique_vectors), dtype=np.int32)
            return pa.table(
                {
                    "shard": shard["shard"][: len(unique_vectors)],
                    "node": node_ids,
                    "vec_ids": pa.ListArray.from_arrays(
                        sizes_to_offsets(np.bincount(node_idx)), vec_ids
                    ),
                    "vector": to_list_array(unique_vectors),
                    "edges": to_list_array(graph.edges.astype(np.int32)),
                    "is_entry": np.isin(node_ids, graph.entries),
                }
            )

        valid_vectors = _filter_valid_vectors(vectors)
        n_shards = 1 + valid_vectors.count() // shard_size
        nodes = (
            valid_vectors.withColumns(
                {
                    "shard": _hash_partition_id("shard", n_shards),
                    "length": F.size("vector"),
                }
            )
            .repartition(parallelism(valid_vectors.sparkSession), "shard", "length")
            .groupBy("shard", "length")
            .applyInArrow(build_shard, f"{_NODE_SCHEMA}, is_entry boolean")
        )
        return cls(stored(nodes))

    def search(
        self, queries: DataFrame, k: int = 10, beam_width: int = 64
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours found per query.

        ``queries`` must have ``vec_id, embedding``. Rows with the query's own ID are excluded.
        ``score`` is the exact distance, and ties are broken by smallest ID. If there are fewer
        than ``k`` candidates, all are returned.
        """
        valid_queries = _filter_valid_vectors(queries)
        n_blocks = 1 + valid_queries.count() // QUERY_BLOCK
        n_shards, n_components = self.nodes.selectExpr(
            "1 + zeroifnull(max(shard))", "zeroifnull(sum(size(vector) + size(edges)))"
        ).first()
        bundles_for_parallelism = -(
            -parallelism(valid_queries.sparkSession) // n_blocks
        )
        n_bundles = min(
            n_shards,
            max(bundles_for_parallelism, 1 + n_components // BUNDLE_COMPONENTS),
        )

        def repartition_and_group(df: DataFrame):
            keys = "bundle", "block", "length"
            keyed_df = df.withColumn("length", F.size("vector"))
            return keyed_df.repartition(parallelism(df.sparkSession), *keys).groupBy(
                *keys
            )

        query_blocks = valid_queries.withColumn(
            "block", _hash_partition_id("block", n_blocks)
        )
        node_bundles = self.nodes.withColumn("bundle", F.col("shard") % n_bundles)
        candidates = (
            repartition_and_group(
                node_bundles.withColumn("block", _explode_partition_ids(n_blocks))
            )
            .cogroup(
                repartition_and_group(
                    query_blocks.withColumn("bundle", _explode_partition_ids(n_bundles))
                )
            )
            .applyInArrow(
                lambda nodes, block: _search_shard_group(nodes, block, k, beam_width),
                "query_id long, vec_id long, score double",
            )
        )
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k).distinct()
