"""Near-duplicate detection with SimHash (Charikar, 2002) and exact Hamming range search.

Fingerprints are deduplicated, then partitioned into shards by the top levels of a vantage-point
tree. A fingerprint near a boundary is also replicated to the shards on the other side. Each shard
indexes its local fingerprints in its own tree and queries it with both those and the replicas.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.columns import SEED, seeded_hash
from twofold.llm.components import connected_components, to_star_edges
from twofold.llm.texts import document_texts, slice_batches
from twofold.llm.vantage_tree import HammingIndex, VantageTree, required_depth
from twofold.operators.joins import skew_join
from twofold.runtime import materialize, parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Shards are split down to SHARD_SIZE as needed for parallelism, and always down to MAX_SHARD_SIZE.
SHARD_SIZE = 1 << 13
MAX_SHARD_SIZE = 1 << 21
_SHARDS_PER_TASK = 2
_SAMPLE_PER_SHARD = 32
_SHINGLE_BATCH_SIZE = 1 << 15
_ROUTING_BATCH_SIZE = 2048
_EDGE_BATCH_SIZE = 1 << 20


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise strict majority of the shingle hashes as eight little-endian bytes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
        )
        bits = np.unpackbits(
            np.fromiter(hashes, "<u8").view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, fingerprint``, the SimHash of the XXH64 shingle hashes as a signed long.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            fingerprints = np.frombuffer(
                b"".join(_compute_fingerprint(t, shingle_words) for t in texts), "<i8"
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return document_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _build_shard_tree(points: DataFrame) -> VantageTree:
    """Fit the tree that assigns points to shards. Sampling affects balance, but not the result.

    Each level replicates about a third more points across its boundaries, so the tree is only as
    deep as the cluster's parallelism and task memory require.
    """
    n_points = points.count()
    parallel_depth = required_depth(
        _SHARDS_PER_TASK * parallelism(points.sparkSession), 1
    )
    depth = max(
        min(required_depth(n_points, SHARD_SIZE), parallel_depth),
        required_depth(n_points, MAX_SHARD_SIZE),
    )
    if depth == 0:
        return VantageTree([])
    sample_modulus = max(2, n_points // (_SAMPLE_PER_SHARD << depth))
    sample = points.filter(
        F.pmod(seeded_hash("vantage", "fingerprint"), sample_modulus) == 0
    )
    return VantageTree.fit(sample.select("fingerprint").toArrow()[0].to_numpy(), depth)


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Split sorted batches by ``(shard, visitor)``, yielding each key and ``[fingerprints, nodes]``."""
    for batch in batches:
        columns = np.stack([column.to_numpy() for column in batch.columns])
        split_indices = np.flatnonzero(np.diff(columns[:2]).any(axis=0)) + 1
        for chunk in np.split(columns, split_indices, axis=1):
            yield tuple(chunk[:2, 0]), chunk[2:]


def find_near_duplicate_pairs(
    points: DataFrame, max_distance: int, spanning: bool = False
) -> DataFrame:
    """Return ``node, other`` for all pairs of ``fingerprint, node`` rows within ``max_distance`` bits.

    Fingerprints must be distinct. Each pair appears once, with the larger node first. With
    ``spanning``, tasks emit only enough edges to preserve connectivity, so a dense group costs
    one row per member.
    """
    tree = _build_shard_tree(points)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _ROUTING_BATCH_SIZE):
                batch = input_batch.slice(start, _ROUTING_BATCH_SIZE)
                fingerprints = batch["fingerprint"].to_numpy()
                row, shard = tree.reach(fingerprints, max_distance)
                primary_shard = tree.homes(fingerprints)[row]
                columns = {
                    "shard": shard,
                    "visitor": (shard != primary_shard).astype(np.int64),
                    "fingerprint": fingerprints[row],
                    "node": batch["node"].take(row),
                }
                # For a cross-shard pair, only the point in the higher shard needs to be replicated.
                yield pa.record_batch(columns).filter(shard <= primary_shard)

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        indexed_shard = None
        for (shard, is_replica), group in groupby(
            _group_by_shard(batches), key=lambda item: item[0]
        ):
            chunks = (chunk for _, chunk in group)
            if not is_replica:
                local_points = np.concatenate(list(chunks), axis=1)
                index = HammingIndex(local_points[0])
                indexed_shard = shard
                chunks = [local_points]
            for fingerprints, nodes in chunks if shard == indexed_shard else ():
                for query_idx, match_idx in index.search(fingerprints, max_distance):
                    edges = np.stack([nodes[query_idx], local_points[1][match_idx]])
                    yield (
                        np.sort(edges, axis=0)[::-1]
                        if is_replica
                        else edges[:, edges[0] > edges[1]]
                    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_edge_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
            edges = np.concatenate([np.empty((2, 0), np.int64), *chunks], axis=1)
            return pa.record_batch(
                list(to_star_edges(*edges) if spanning else edges), ["node", "other"]
            )

        buffer, n_buffered = [], 0
        for edges in find_pairs(batches):
            buffer.append(edges)
            n_buffered += edges.shape[1]
            if n_buffered > _EDGE_BATCH_SIZE:
                yield build_edge_batch(buffer)
                buffer, n_buffered = [], 0
        yield build_edge_batch(buffer)

    return (
        points.mapInArrow(
            route_to_shards, "shard long, visitor long, fingerprint long, node long"
        )
        .repartition(parallelism(points.sparkSession), "shard")
        .sortWithinPartitions("shard", "visitor")
        .mapInArrow(search_partition, "node long, other long")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id in the connected component of similar fingerprints. Null,
    empty and blank texts have fingerprint 0 and are matched like any other. Rows with a null
    ``doc_id`` are dropped, duplicate rows are preserved, and other columns are ignored. Empty
    input gives an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    agg_exprs = F.expr("min(doc_id) AS node"), F.expr(
        "min(doc_id) < max(doc_id) AS shared"
    )
    points = materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    roots = connected_components(
        find_near_duplicate_pairs(points.drop("shared"), max_distance, spanning=True)
    )
    # Most documents already have the smallest id in their group and need no lookup entry.
    groups = (
        points.join(roots, "node", "left")
        .filter("shared OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, node) AS smallest")
    )
    return skew_join(
        fingerprints, materialize(groups), ["fingerprint"], "left"
    ).selectExpr("doc_id", "fingerprint", "coalesce(smallest, doc_id) AS component_id")
