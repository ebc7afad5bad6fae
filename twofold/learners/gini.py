"""Level-wise tree growth in three steps: build histograms, select splits and apply them.

Each step is vectorised over many nodes. The forest job runs the steps across the cluster for large
nodes and within a single task for small ones. All randomness comes from row and node hashes, so
trees are deterministic regardless of task placement or retries.

A node's *slot* is its index among the nodes currently being split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from twofold.learners.bins import Bins
from twofold.models.trees import gather

BIN_BITS = 8
N_BINS = 1 << BIN_BITS
WEIGHT_LABEL_BITS = 5

# Nodes with at least this many in-bag rows are processed individually, which avoids a sort.
CROWD_ROWS = 1500

# Rows hashed per chunk, sized to stay in the CPU cache.
HASHED_ROWS = 1 << 13

# Small-node samples looked up per chunk, also sized to stay in the CPU cache.
MARKED_DRAWS = 1 << 14

# Per-node counts: bootstrap samples of each class, and distinct in-bag rows.
TOTAL_FIELDS = ("n_0", "n_1", "n_rows")

# A selected split, with the totals of its right child.
SPLIT_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "i4"), *((field, "i8") for field in TOTAL_FIELDS)]
)

# Inverse CDF of the Poisson(1) distribution, indexed by a 16-bit random number.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]),
    np.arange(0.5, 2**16) / 2**16,
).astype(np.uint8)

# A row's contribution to each total, indexed by its packed bootstrap weight and label.
_WEIGHT_LABEL_TOTALS = np.array(
    [
        (packed // 2 * (1 - packed % 2), packed // 2 * (packed % 2), 1.0)
        for packed in range(1 << WEIGHT_LABEL_BITS)
    ]
)


class BootstrapSamples(NamedTuple):
    """In-bag rows of open nodes. ``mark`` is packed as ``2 * bootstrap_weight + label``."""

    row: np.ndarray
    slot: np.ndarray
    mark: np.ndarray


class LargeNodeSamples(NamedTuple):
    """In-bag rows of one open node.

    ``marks`` holds the packed weight and label of every row in the tree, not just this node.
    """

    row: np.ndarray
    slot: int
    marks: np.ndarray

    def draws(self) -> BootstrapSamples:
        return BootstrapSamples(
            self.row, np.full(len(self.row), self.slot), gather(self.marks, self.row)
        )


class CellCounts(NamedTuple):
    """Sparse histogram. ``cell`` encodes (slot, candidate, bin) and ascends within each slot."""

    cell: np.ndarray
    n_0: np.ndarray
    n_1: np.ndarray
    n_rows: np.ndarray


class NodeSizeLimits(NamedTuple):
    """Minimum numbers of distinct in-bag rows required to split a node and to form a leaf."""

    min_samples_split: int = 2
    min_samples_leaf: int = 1


def splitmix64(seeds: np.ndarray) -> np.ndarray:
    """Hash correlated seeds to well-mixed 64-bit values with the SplitMix64 finaliser."""
    mixed = seeds + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element of each run of equal values in a sorted array."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def _run_suffix_sums(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Compute inclusive suffix sums within each run."""
    prefix_sums = np.cumsum(values)
    run_ends = np.append(np.flatnonzero(is_start)[1:], len(values)) - 1
    return prefix_sums[run_ends[np.cumsum(is_start) - 1]] - prefix_sums + values


def _argmin_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each sorted group, skipping all-NaN groups."""
    is_start = _run_starts(group_ids)
    group_mins = np.fmin.reduceat(values, np.flatnonzero(is_start))
    min_idx = np.flatnonzero(values == group_mins[np.cumsum(is_start) - 1])
    return min_idx[_run_starts(group_ids[min_idx])]


def bootstrap_counts(row_hashes: np.ndarray, tree_no: np.ndarray) -> np.ndarray:
    """Return each row's bootstrap count for one tree number or a column vector of them.

    Independent Poisson(1) counts approximate sampling n of n rows with replacement, so tasks do
    not need to coordinate.
    """
    salt = splitmix64(tree_no.astype(np.uint64))
    chunks = np.split(
        row_hashes.view(np.uint64), range(HASHED_ROWS, len(row_hashes), HASHED_ROWS)
    )
    lookup_indices = (
        (splitmix64(chunk ^ salt) >> 48).view(np.int64) for chunk in chunks
    )
    return np.concatenate(
        [gather(_POISSON_LOOKUP, idx) for idx in lookup_indices], axis=-1
    )


def partition_by_node_size(
    nodes: Sequence[LargeNodeSamples], *samples: BootstrapSamples
) -> tuple[list[LargeNodeSamples], BootstrapSamples]:
    """Return nodes with at least ``CROWD_ROWS`` rows, and the rest merged with ``samples``."""
    empty = BootstrapSamples(
        np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.uint8)
    )
    small_node_samples = (node.draws() for node in nodes if len(node.row) < CROWD_ROWS)
    merged = BootstrapSamples(
        *map(np.concatenate, zip(empty, *samples, *small_node_samples))
    )
    return [node for node in nodes if len(node.row) >= CROWD_ROWS], merged


class ForestSpec:
    """Configuration and split-finding logic that determine a forest's trees.

    ``totals`` holds each tree's bootstrap totals, used to balance the classes within that tree.
    Each node records a vote for each of ``depths``, so one training run covers several depth limits.
    """

    def __init__(
        self,
        bins: Bins,
        totals: np.ndarray,
        depths: Sequence[int],
        size_limits: NodeSizeLimits,
        seed: int,
    ):
        self.bins = bins
        self.totals = totals
        self.depths = tuple(depths)
        self.sizes, self.seed = size_limits, seed
        class_counts = totals[:, :2]
        self.class_weights = class_counts.sum(axis=1)[:, None] / (
            2 * np.maximum(class_counts, 1)
        )
        self.width = bins.encoding.width
        self.tried = math.isqrt(self.width)
        self.number_code = np.iinfo(bins.dtype).max
        self.codes = bins.encoding.code_of.astype(bins.dtype)
        self.shuffle = np.argsort(splitmix64(np.arange(self.width, dtype=np.uint64)))
        self.strides = np.flatnonzero(np.gcd(np.arange(self.width), self.width) == 1)
        self.node_type = np.dtype(
            [
                ("tree_no", "i4"),
                ("node_no", "i8"),
                ("depth", "i4"),
                ("seed", "u8"),
                ("tries", "i4"),
                *((field, "i8") for field in TOTAL_FIELDS),
                ("votes", "f8", (len(depths),)),
                ("feature", "i4"),
                ("cut", "i4"),
                ("left_no", "i8"),
                ("parent_feature", "i4"),
            ],
            align=True,
        )

    def roots(self, tree_no: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(tree_no), self.node_type)
        nodes["tree_no"], nodes["feature"], nodes["parent_feature"] = tree_no, -1, -1
        nodes["seed"] = splitmix64(
            tree_no.astype(np.uint64) + np.uint64(self.seed % 2**32 << 32)
        )
        nodes["n_0"], nodes["n_1"], nodes["n_rows"] = self.totals[tree_no].T
        nodes["votes"] = self.positive_share(nodes)[:, None]
        return nodes

    def weights(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's class-weighted negative and positive counts."""
        weight_0, weight_1 = self.class_weights[nodes["tree_no"]].T
        return weight_0 * nodes["n_0"], weight_1 * nodes["n_1"]

    def positive_share(self, nodes: np.ndarray) -> np.ndarray:
        negative, positive = self.weights(nodes)
        return positive / np.maximum(negative + positive, 1e-300)

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of impure nodes within the size and depth limits with untried features."""
        is_impure = (nodes["n_0"] > 0) & (nodes["n_1"] > 0)
        has_untried_features = nodes["tries"] * self.tried < self.width
        min_samples_split, min_samples_leaf = self.sizes
        has_enough_rows = nodes["n_rows"] >= max(
            min_samples_split, 2 * min_samples_leaf
        )
        return (
            is_impure
            & has_untried_features
            & has_enough_rows
            & (nodes["depth"] < max(self.depths))
        )

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's next candidate features, with shape ``(n_nodes, self.tried)``.

        Each node has its own feature permutation, computed from two random strides through a fixed
        permutation so that it never needs to be stored.
        """
        order = nodes["tries"][:, None] * self.tried + np.arange(self.tried)
        seed = nodes["seed"]
        for _ in range(2):
            seed = splitmix64(seed)
            stride = self.strides[(seed >> 32).view(np.int64) % len(self.strides)]
            start = (seed & 0xFFFFFFFF).view(np.int64)
            order = self.shuffle[
                (order * stride[:, None] + start[:, None]) % self.width
            ]
        return order

    def feature_bins(
        self, binned_by_row: np.ndarray, samples: BootstrapSamples, features: np.ndarray
    ) -> np.ndarray:
        """Look up each sample's bins for its slot's features. Indicator features use bins 0 and 1.

        ``binned_by_row`` has shape (rows, raw columns), so one memory read fetches a sample's bins.
        """
        flat_idx = self.bins.encoding.column_of[features].take(
            samples.slot, axis=0, mode="wrap"
        )
        flat_idx += (samples.row * binned_by_row.shape[1])[:, None]
        raw_bin = gather(binned_by_row, flat_idx)
        code = self.codes[features].take(samples.slot, axis=0, mode="wrap")
        is_numeric = code == self.number_code
        return raw_bin * is_numeric + ((raw_bin == code) & ~is_numeric)

    def count(
        self,
        binned: np.ndarray,
        binned_by_row: np.ndarray,
        large_nodes: Sequence[LargeNodeSamples],
        samples: BootstrapSamples,
        candidates: np.ndarray,
    ) -> CellCounts:
        """Build histograms from ``binned``, with shape (raw columns, rows), and its transpose.

        Bin 0 is omitted: it holds most of an indicator's samples and can be derived from node totals.
        """
        large_node_counts = (
            self._count_crowd(binned, node, candidates[node.slot])
            for node in large_nodes
        )
        small_node_counts = self._count_draws(binned_by_row, samples, candidates)
        return CellCounts(
            *map(np.concatenate, zip(small_node_counts, *large_node_counts))
        )

    def _count_crowd(
        self, binned: np.ndarray, node: LargeNodeSamples, features: np.ndarray
    ) -> CellCounts:
        """Build a large node's histograms once per raw column, shared by its candidate features."""
        encoding = self.bins.encoding
        weight_labels = gather(node.marks, node.row).astype(np.intp)
        columns = encoding.column_of[features].tolist()
        codes = encoding.code_of[features].tolist()
        histograms = {}
        totals = np.zeros((self.tried * N_BINS, len(TOTAL_FIELDS)), np.int64)
        for column in set(columns):
            packed = gather(binned[column], node.row).astype(np.intp)
            packed <<= WEIGHT_LABEL_BITS
            packed += weight_labels
            packed_counts = np.bincount(
                packed, minlength=self.bins.sizes[column] << WEIGHT_LABEL_BITS
            )
            histograms[column] = (
                packed_counts.reshape(-1, len(_WEIGHT_LABEL_TOTALS))
                @ _WEIGHT_LABEL_TOTALS
            )
        for i, (column, code) in enumerate(zip(columns, codes)):
            bin_totals = (
                histograms[column][1:] if code < 0 else histograms[column][code, None]
            )
            totals[i * N_BINS + 1 :][: len(bin_totals)] = bin_totals
        (nonempty_idx,) = totals[:, -1].nonzero()
        return CellCounts(
            node.slot * len(totals) + nonempty_idx, *totals[nonempty_idx].T
        )

    def _marked_cells(
        self, binned_by_row: np.ndarray, samples: BootstrapSamples, features: np.ndarray
    ) -> np.ndarray:
        """Return cell IDs outside bin 0, with each sample's weight and label in the low bits."""
        is_start = _run_starts(samples.slot)
        slots = samples.slot[is_start]
        reindexed = samples._replace(slot=np.cumsum(is_start) - 1)
        bins = self.feature_bins(binned_by_row, reindexed, features.take(slots, axis=0))
        nonzero_idx = np.flatnonzero(bins != 0)
        offsets = (
            samples.slot - np.arange(len(bins))
        ) * self.tried << BIN_BITS + WEIGHT_LABEL_BITS
        cell = (nonzero_idx << BIN_BITS) + gather(bins, nonzero_idx)
        return (cell << WEIGHT_LABEL_BITS) + gather(
            offsets + samples.mark, nonzero_idx // self.tried
        )

    def _count_draws(
        self,
        binned_by_row: np.ndarray,
        samples: BootstrapSamples,
        candidates: np.ndarray,
    ) -> CellCounts:
        boundaries = range(MARKED_DRAWS, len(samples.row), MARKED_DRAWS)
        chunks = map(
            BootstrapSamples._make,
            zip(*(np.split(values, boundaries) for values in samples)),
        )
        packed_dtype = np.min_scalar_type(
            -candidates.size << BIN_BITS + WEIGHT_LABEL_BITS
        )
        packed = np.concatenate(
            [
                self._marked_cells(binned_by_row, chunk, candidates).astype(
                    packed_dtype
                )
                for chunk in chunks
            ]
        )
        packed.sort()
        cell = packed >> WEIGHT_LABEL_BITS
        weight_labels = packed & ((1 << WEIGHT_LABEL_BITS) - 1)
        weights = weight_labels >> 1
        starts = np.flatnonzero(_run_starts(cell))
        positives = np.add.reduceat(weights * (weight_labels & 1), starts)
        negatives = np.add.reduceat(weights, starts) - positives
        n_rows = np.diff(starts, append=len(cell))
        return CellCounts(cell[starts].astype(int), negatives, positives, n_rows)

    def choose(
        self, nodes: np.ndarray, candidates: np.ndarray, counts: CellCounts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots with a valid split and the split minimising Gini impurity for each."""
        candidate = counts.cell >> BIN_BITS
        bins = counts.cell & (N_BINS - 1)
        slot = candidate // self.tried
        is_lowest_bin = _run_starts(candidate)

        # Each cell represents the split that sends its bin and all higher bins to the right child.
        right_0, right_1, right_rows = (
            _run_suffix_sums(n, is_lowest_bin) for n in counts[1:]
        )
        left_0 = nodes["n_0"][slot] - right_0
        left_1 = nodes["n_1"][slot] - right_1
        weight_ratio = (self.class_weights[:, 1] / self.class_weights[:, 0])[
            nodes["tree_no"][slot]
        ]
        with np.errstate(invalid="ignore"):
            impurity = left_0 / (left_0 + weight_ratio * left_1) * left_1
        impurity += right_0 / (right_0 + weight_ratio * right_1) * right_1
        min_child_rows = np.minimum(right_rows, nodes["n_rows"][slot] - right_rows)
        impurity[min_child_rows < self.sizes.min_samples_leaf] = np.nan
        best = _argmin_by_group(impurity, slot)

        splits = np.empty(len(best), SPLIT_DTYPE)
        splits["feature"] = gather(candidates, candidate[best])
        # Put the threshold midway between the two non-empty bins to avoid bias on unseen rows.
        splits["cut"] = (
            np.where(is_lowest_bin[best], 0, bins[best - 1]) + bins[best] - 1
        ) // 2
        for field, right_totals in zip(TOTAL_FIELDS, (right_0, right_1, right_rows)):
            splits[field] = right_totals[best]
        return slot[best], splits


class TreeGrower:
    """Grows trees level by level from the given roots.

    ``open`` nodes are waiting to be split; ``closed`` nodes have been split or left as leaves.
    Nodes with at most ``leave_below`` samples are left unsplit for another grower to finish.
    """

    def __init__(
        self, spec: ForestSpec, roots: np.ndarray, first_no: int, leave_below: int = 0
    ):
        self.recipe = spec
        self.next_no = first_no
        self.leave_below = leave_below
        self.closed: list[np.ndarray] = []
        self.root_slots = self._open(roots)

    def _open(self, nodes: np.ndarray) -> np.ndarray:
        is_open = self.recipe.can_split(nodes) & (
            nodes["n_0"] + nodes["n_1"] > self.leave_below
        )
        self.open = nodes.compress(is_open)
        self.closed.append(nodes.compress(~is_open))
        return np.where(is_open, np.cumsum(is_open) - 1, -1)

    def split(self, slots: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Split the open nodes at ``slots``; the rest retry with their next candidate features.

        Returns the new (left, right) slots for each old slot, with -1 for closed nodes.
        """
        parents = self.open.take(slots)
        unsplit_slots = np.delete(np.arange(len(self.open)), slots)
        children = np.repeat(parents, 2)
        retry_nodes = self.open.take(unsplit_slots)
        side = np.arange(len(children), dtype=np.uint64) % 2
        children["node_no"] = self.next_no + np.arange(len(children))
        children["seed"] = splitmix64(children["seed"] * 3 + side + 1)
        children["depth"] += 1
        children["tries"] = 0
        children["parent_feature"] = np.repeat(splits["feature"], 2)
        for field in TOTAL_FIELDS:
            children[field][0::2] -= splits[field]
            children[field][1::2] = splits[field]
        positive_share = self.recipe.positive_share(children)[:, None]
        np.copyto(
            children["votes"],
            positive_share,
            where=children["depth"][:, None] <= self.recipe.depths,
        )
        parents["feature"], parents["cut"] = splits["feature"], splits["cut"]
        parents["left_no"] = children["node_no"][0::2]
        retry_nodes["tries"] += 1
        self.next_no += len(children)
        self.closed.append(parents)
        routes = np.empty((len(self.open), 2), np.intp)
        new_slots = self._open(np.concatenate([children, retry_nodes]))
        routes[slots] = new_slots[: len(children)].reshape(-1, 2)
        routes[unsplit_slots] = new_slots[len(children) :, None]
        return routes

    def _moved(
        self,
        binned: np.ndarray,
        large_nodes: Sequence[LargeNodeSamples],
        splits_by_slot: np.ndarray,
        routes: np.ndarray,
    ) -> Iterator[LargeNodeSamples]:
        """Route large nodes' samples to their new slots after a split, skipping closed nodes."""
        encoding = self.recipe.bins.encoding
        for row_idx, slot, weight_labels in large_nodes:
            (left, right), (feature, threshold, *_) = (
                routes[slot].tolist(),
                splits_by_slot[slot].item(),
            )
            if left == right:
                if left >= 0:
                    yield LargeNodeSamples(row_idx, left, weight_labels)
                continue
            bins = gather(binned[encoding.column_of[feature]], row_idx)
            code = encoding.code_of[feature]
            goes_right = bins > threshold if code < 0 else bins == int(code)
            for child, mask in ((left, ~goes_right), (right, goes_right)):
                if child >= 0:
                    yield LargeNodeSamples(row_idx.compress(mask), child, weight_labels)

    def finish(
        self, binned: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Grow the trees to completion in memory and return all nodes.

        ``weights`` holds the bootstrap counts, with shape (roots, rows).
        """
        roots = zip(self.root_slots.tolist(), weights)
        large_nodes, samples = partition_by_node_size(
            [
                LargeNodeSamples(np.flatnonzero(n > 0), slot, 2 * n + labels)
                for slot, n in roots
                if slot >= 0
            ]
        )
        binned_by_row = binned.T.copy()
        while len(self.open):
            candidates = self.recipe.candidates(self.open)
            counts = self.recipe.count(
                binned, binned_by_row, large_nodes, samples, candidates
            )
            slots, splits = self.recipe.choose(self.open, candidates, counts)
            splits_by_slot = np.zeros(len(self.open), SPLIT_DTYPE)
            splits_by_slot[slots] = splits
            slots.sort()
            routes = self.split(slots, splits_by_slot.take(slots))
            bins = self.recipe.feature_bins(
                binned_by_row, samples, splits_by_slot["feature"][:, None]
            ).ravel()
            goes_right = bins > gather(
                splits_by_slot["cut"].astype(bins.dtype), samples.slot
            )
            slot = gather(routes, 2 * samples.slot + goes_right)
            # Order left samples before right samples to keep each node's samples contiguous.
            idx_by_side = (
                np.flatnonzero((slot >= 0) & mask) for mask in (~goes_right, goes_right)
            )
            active_idx = np.concatenate(list(idx_by_side))
            samples = BootstrapSamples(
                *(gather(values, active_idx) for values in samples._replace(slot=slot))
            )
            if large_nodes:
                large_nodes, samples = partition_by_node_size(
                    list(self._moved(binned, large_nodes, splits_by_slot, routes)),
                    samples,
                )
        return np.concatenate(self.closed)
