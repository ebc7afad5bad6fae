import math

import numpy as np
import pytest

from tests.llm.made_up import collect_sorted
from twofold.llm.neighbours import GraphIndex
from twofold.llm.pruned_graph import PrunedGraph
from twofold.llm.queries import nearest_neighbours
from twofold.runtime import create_local_dataframe
from twofold.sources.tables import read_table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result_df, points, query_ids):
    """Assert that ranks and scores are correct, then return recall@10 against exact search."""
    rows, hits = result_df.collect(), 0
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(
            (row.rank, row.score, row.vec_id)
            for row in rows
            if row.query_id == query_id
        )
        ranks, scores, ids = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[ids], rel=1e-14)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_recall_with_clustered_and_heavily_duplicated_vectors(spark, monkeypatch):
    monkeypatch.setattr("twofold.llm.neighbours.QUERY_BLOCK", 100)
    rng = np.random.default_rng(0)
    points = rng.standard_normal((6000, 48)).astype(np.float32)
    points[::3] = points[0]
    points[1::6] = points[1] + 0.01 * points[1::6]
    df = create_local_dataframe(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    result_df = GraphIndex.build(df, shard_size=2500).search(
        df.filter("vec_id % 20 = 0")
    )
    assert compute_recall(result_df, points, range(0, 6000, 20)) >= 0.97


def test_search_results_are_independent_of_shard_bundling(spark, monkeypatch):
    points = np.random.default_rng(1).integers(1, 4, (1500, 6)).astype(np.float32)
    df = create_local_dataframe(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = GraphIndex.build(df, shard_size=50)
    queries_df = df.filter("vec_id % 20 = 0")
    bundled_df = index.search(queries_df.union(queries_df))
    assert compute_recall(bundled_df, points, range(0, 1500, 20)) == 1
    monkeypatch.setattr("twofold.llm.neighbours.BUNDLE_COMPONENTS", 1)
    assert sorted(index.search(queries_df).collect()) == sorted(bundled_df.collect())


def test_pruning_drops_edges_occluded_by_closer_neighbours():
    points = np.array([[0.0, 0], [1, 0], [2, 0], [0, 3], [0.7, 1]])
    graph = PrunedGraph(points, None, None)
    candidates = np.array([[2, 3, 1, 4, -1]])
    assert graph.prune(np.array([0]), candidates, 4, 1.0).tolist() == [[1, 3, -1, -1]]
    assert graph.prune(np.array([0]), candidates, 4, 1.2).tolist() == [[1, 3, 4, -1]]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (3, [3e38, 0.0]),
        (3, [3e38, 0.0]),
    ]
    df = create_local_dataframe(
        spark,
        [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)],
        VECTOR_SCHEMA,
    )
    df = df.selectExpr("*", "0 AS shard", "0 AS score", "0 AS vector")
    neighbours = GraphIndex.build(df).search(df).collect()
    assert sorted(row.query_id for row in neighbours) == sorted([0, 1, 2, 3] * 3)
    assert sorted((r.rank, r.vec_id) for r in neighbours if r.query_id == 0) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    assert GraphIndex.build(df).search(df).count() == 0


def test_recall_on_embeddings_table(spark, small_tables):
    rows = collect_sorted(read_table(spark, small_tables, "embeddings"), "vec_id")
    points = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            nearest_neighbours(spark, small_tables), points, range(0, len(rows), 100)
        )
        >= 0.97
    )
