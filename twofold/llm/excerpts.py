"""Find near-verbatim excerpts of query texts, regardless of the surrounding words.

An *excerpt* is any ``PASSAGE_WORDS`` consecutive words of a query, or the whole query if shorter.
A match missing at most ``k`` words must contain one of the excerpt's ``k + 1`` rarest words, its
*anchors*. Checking a roughly excerpt-sized window around each anchor therefore finds every match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from twofold.llm.latent import OOV_TERM_ID, PASSAGE_WORDS
from twofold.llm.texts import sizes_to_offsets

_CONTEXT_RADIUS = PASSAGE_WORDS - 1
_HITS_PER_BATCH = 1 << 12


def lcs_length(pattern: list[int], window: list[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel rows (Hyyrö, 2004)."""
    term_masks: dict[int, int] = {}
    for position, term in enumerate(pattern):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(term_masks.get, window)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(pattern) - row.bit_count()


def _context_windows(terms: np.ndarray, radius: int) -> np.ndarray:
    """Return a sliding window centred on each word, with ``radius`` terms on either side."""
    padded = np.pad(
        terms.astype(np.int32), (radius, radius + 1), constant_values=OOV_TERM_ID
    )
    return sliding_window_view(padded, 2 * radius + 1)


class ExcerptIndex:
    """An inverted index of excerpts by anchor term, for queries of at least ``min_words`` words.

    A match must contain at least ``min_word_share`` of the excerpt's words in order, and may be
    25% longer. It must also cover ``min_weight_share`` of the excerpt's squared ``idf``, because
    common words can align by chance.
    """

    def __init__(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        idf: np.ndarray,
        min_words: int,
        min_word_share: float,
        min_weight_share: float,
    ) -> None:
        self.terms, self.bounds = terms, bounds
        self.weights = idf**2
        self.weight_share = min_weight_share
        sizes = np.diff(bounds)
        self.lengths = np.minimum(sizes, PASSAGE_WORDS)
        self.needed = np.ceil((min_word_share * self.lengths).round(9)).astype(np.int64)
        max_missing = self.lengths - self.needed
        self.drifts = np.maximum(max_missing, self.lengths // 4)
        is_anchor = np.zeros(len(terms), bool)
        for query_idx in np.flatnonzero(sizes >= max(1, min_words)):
            query_idf = idf[terms[bounds[query_idx] : bounds[query_idx + 1]]]
            idf_order = np.argsort(
                sliding_window_view(-query_idf, self.lengths[query_idx]), kind="stable"
            )
            starts = bounds[query_idx] + np.arange(len(idf_order))
            is_anchor[starts[:, None] + idf_order[:, : max_missing[query_idx] + 1]] = (
                True
            )
        anchors = np.flatnonzero(is_anchor)
        self.anchors = anchors[np.argsort(terms[anchors], kind="stable")]
        self.anchor_bounds = sizes_to_offsets(
            np.bincount(terms[anchors], minlength=len(idf))
        )

    def copies(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Return matches as (document index, query index, document offset, query offset).

        Offsets are in words. Only the first excerpt is kept for each document, query and relative
        shift between them.
        """
        min_offsets: dict[tuple[int, int, int], int] = {}
        for doc_idx, query_idx, shift, offset in self._likely_copies(terms, bounds):
            if offset < min_offsets.get((doc_idx, query_idx, shift), offset + 1):
                doc_terms = terms[bounds[doc_idx] : bounds[doc_idx + 1]]
                if self._is_copy(doc_terms, shift + offset, query_idx, offset):
                    min_offsets[doc_idx, query_idx, shift] = offset
        return [
            (doc_idx, query_idx, shift + start, start)
            for (doc_idx, query_idx, shift), start in min_offsets.items()
        ]

    def _hits(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all word and anchor position pairs that share a term, in bounded batches."""
        bounds = sizes_to_offsets(np.diff(self.anchor_bounds)[terms])
        for start in range(0, bounds[-1], _HITS_PER_BATCH):
            hits = np.arange(start, min(start + _HITS_PER_BATCH, bounds[-1]))
            positions = np.searchsorted(bounds, hits, "right") - 1
            yield positions, self.anchors[
                self.anchor_bounds[terms[positions]] + hits - bounds[positions]
            ]

    def _likely_copies(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate excerpts around each hit with enough words near their expected offsets."""
        max_drift = self.drifts.max()
        query_windows = _context_windows(self.terms, _CONTEXT_RADIUS)
        doc_windows = _context_windows(terms, _CONTEXT_RADIUS + max_drift)
        steps = np.arange(PASSAGE_WORDS)[:, None]
        for positions, anchors in self._hits(terms):
            query_idx = np.searchsorted(self.bounds, anchors, "right") - 1
            expected = query_windows[anchors].T.copy()
            actual = doc_windows[positions].T.copy()
            is_match = np.zeros(expected.shape, bool)
            for drift in range(2 * max_drift + 1):
                is_match |= expected == actual[drift : drift + len(expected)]
            candidates = np.flatnonzero(
                is_match.sum(axis=0, dtype=np.uint8) >= self.needed[query_idx]
            )
            positions = positions[candidates]
            anchors = anchors[candidates]
            query_idx = query_idx[candidates]
            prefix_sums = np.pad(
                is_match[:, candidates].cumsum(axis=0, dtype=np.uint8), ((1, 0), (0, 0))
            )
            lengths = self.lengths[query_idx]
            starts = anchors - _CONTEXT_RADIUS + steps
            match_counts = (
                np.take_along_axis(prefix_sums, steps + lengths, 0)
                - prefix_sums[:PASSAGE_WORDS]
            )
            in_bounds = (starts >= self.bounds[query_idx]) & (
                starts + lengths <= self.bounds[query_idx + 1]
            )
            step, hit = np.nonzero(in_bounds & (match_counts >= self.needed[query_idx]))
            doc_idx = np.searchsorted(bounds, positions, "right") - 1
            shifts = positions - bounds[doc_idx] - (anchors - self.bounds[query_idx])
            offsets = starts[step, hit] - self.bounds[query_idx[hit]]
            yield from np.column_stack(
                [doc_idx[hit], query_idx[hit], shifts[hit], offsets]
            ).tolist()

    def _is_copy(
        self, doc_terms: np.ndarray, start: int, query_idx: int, offset: int
    ) -> bool:
        excerpt = self.terms[self.bounds[query_idx] + offset :][
            : self.lengths[query_idx]
        ].tolist()
        max_drift = self.drifts[query_idx]
        window = doc_terms[
            max(0, start - max_drift) : start + len(excerpt) + max_drift
        ].tolist()
        if lcs_length(excerpt, window) < self.needed[query_idx]:
            return False
        matched_terms = [term for term in excerpt if term in window]
        return (
            self.weights[matched_terms].sum()
            >= self.weight_share * self.weights[excerpt].sum()
        )
