"""Directed nearest-neighbour graph over one vector shard, using RobustPrune (Subramanya et al., 2019).

Search and pruning are vectorised, with one array row per query or node and -1 as padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from twofold.functions.columns import SEED

_N_ENTRY_POINTS = 16
_ROWS_PER_BATCH = 128


@dataclass
class PrunedGraph:
    """Graph of distinct vectors, with an adjacency list per node and entry points for search."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
    ) -> PrunedGraph:
        """Build the graph in batches of increasing size. Every node is reachable from an entry point."""
        order = np.random.default_rng(SEED).permutation(len(vectors))
        medoid = np.square(vectors - vectors.mean(axis=0)).sum(axis=1).argmin()
        order = np.append(medoid, order[order != medoid])
        # Allow twice the maximum degree during construction so that nodes are pruned less often.
        graph = cls(vectors, np.full((len(vectors), 2 * max_degree), -1), order[:1])
        n_inserted = 1
        while n_inserted < len(order):
            nodes = order[
                n_inserted : n_inserted + min(1 + n_inserted // 4, _ROWS_PER_BATCH)
            ]
            candidates = graph.search(vectors[nodes], beam_width)[1]
            graph.edges[nodes, :max_degree] = graph.prune(
                nodes, candidates, max_degree, alpha
            )
            graph._link_back(nodes, max_degree, alpha)
            n_inserted += len(nodes)
            graph.entries = order[: min(n_inserted, _N_ENTRY_POINTS)]
        overfull_nodes = np.flatnonzero(graph.edges[:, max_degree] >= 0)
        graph.edges[overfull_nodes, :max_degree] = graph.prune(
            overfull_nodes, graph.edges[overfull_nodes], max_degree, alpha
        )
        graph.edges = graph.edges[:, :max_degree]
        graph.entries = np.append(graph.entries, graph._unreachable())
        return graph

    def squared_distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared L2 distances from each query to its row of nodes, with inf for padding."""
        row, column = np.nonzero(nodes >= 0)
        diffs = self.vectors[nodes[row, column]]
        diffs -= queries[row]
        distances = np.full(nodes.shape, np.inf)
        distances[row, column] = np.einsum("ij,ij->i", diffs, diffs)
        return distances

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run greedy beam search, returning each query's nearest visited nodes and all expanded nodes."""
        row = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        expanded = np.zeros_like(visited)
        visited[:, -1] = expanded[:, -1] = True
        beam = np.empty((len(queries), 0), int)
        distances = np.empty((len(queries), 0))
        candidates = np.tile(self.entries, (len(queries), 1))
        path = []
        while True:
            candidates = np.where(visited[row, candidates], -1, candidates)
            visited[row, candidates] = True
            distances = np.hstack(
                [distances, self.squared_distances(queries, candidates)]
            )
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = np.hstack([beam, candidates])[row, nearest]
            distances = distances[row, nearest]
            unexpanded = ~expanded[row, beam]
            if not unexpanded.any():
                return beam, np.hstack(path)
            next_idx = unexpanded.argmax(axis=1, keepdims=True)
            current = np.where(unexpanded[row, next_idx], beam[row, next_idx], -1)
            expanded[row, current] = True
            path.append(current)
            candidates = np.where(current >= 0, self.edges[current[:, 0]], -1)

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to ``max_degree`` diverse neighbours for each node from its candidates.

        Candidates must be distinct and exclude the node itself. They are considered nearest first,
        and one is skipped if a selected neighbour is ``alpha`` times closer to it than the node is.
        A strict pass (alpha = 1) runs first, so that edges leaving a dense cluster are selected
        before the relaxed pass fills the remaining slots with intra-cluster edges.
        """
        selected = np.full((len(nodes), max_degree), -1)
        batch_size = max(1, _ROWS_PER_BATCH * _ROWS_PER_BATCH // candidates.shape[1])
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            row = np.arange(len(nodes[batch]))
            dist_to_node = self.squared_distances(
                self.vectors[nodes[batch]], candidates[batch]
            )
            sort_idx = row[:, None], np.argsort(dist_to_node, axis=1, kind="stable")
            sorted_candidates = candidates[batch][sort_idx]
            dist_to_node = dist_to_node[sort_idx]
            offsets = self.vectors[sorted_candidates] - self.vectors[nodes[batch], None]
            dist_to_selected = np.where(sorted_candidates >= 0, np.inf, 0.0)
            n_selected = np.zeros(len(row), int)
            for factor in (1.0, alpha**2):
                while (
                    eligible := (factor * dist_to_selected > dist_to_node)
                    & (n_selected < max_degree)[:, None]
                ).any():
                    best_idx = eligible.argmax(axis=1)
                    active = eligible[row, best_idx]
                    selected[start + row[active], n_selected[active]] = (
                        sorted_candidates[row, best_idx][active]
                    )
                    n_selected += active
                    dot_products = (offsets @ offsets[row, best_idx, :, None])[..., 0]
                    dist_to_best = (
                        dist_to_node
                        + dist_to_node[row, best_idx, None]
                        - 2 * dot_products
                    )
                    dist_to_best[row, best_idx] = 0
                    np.minimum(
                        dist_to_selected,
                        dist_to_best,
                        out=dist_to_selected,
                        where=active[:, None],
                    )
        return selected

    def _link_back(self, nodes: np.ndarray, max_degree: int, alpha: float) -> None:
        """Add reverse edges for newly inserted nodes and prune any adjacency lists that overflow."""
        source, slot = np.nonzero(self.edges[nodes] >= 0)
        target = self.edges[nodes[source], slot]
        by_target = np.argsort(target, kind="stable")
        targets, first_idx, row = np.unique(
            target[by_target], return_index=True, return_inverse=True
        )
        insert_idx = (
            (self.edges[targets] >= 0).sum(axis=1)[row]
            + np.arange(len(row))
            - first_idx[row]
        )
        capacity = self.edges.shape[1]
        candidates = np.full(
            (len(targets), max(capacity, insert_idx.max(initial=0)) + 1), -1
        )
        candidates[:, :capacity] = self.edges[targets]
        candidates[row, insert_idx] = nodes[source[by_target]]
        is_overfull = candidates[:, capacity] >= 0
        candidates[is_overfull, :max_degree] = self.prune(
            targets[is_overfull], candidates[is_overfull], max_degree, alpha
        )
        candidates[is_overfull, max_degree:] = -1
        self.edges[targets] = candidates[:, :capacity]

    def _unreachable(self) -> np.ndarray:
        visited = np.append(np.zeros(len(self.vectors), bool), True)
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~visited[frontier]]
        return np.flatnonzero(~visited)
