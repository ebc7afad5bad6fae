"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefixes for one shard."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from twofold.llm.texts import sizes_to_offsets

_COMPARED_BYTES = 1 << 18
_BYTE_WEIGHTS = 256 ** np.arange(8, dtype=np.uint64)


def _prefix_view(content: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of each suffix's first ``depth`` bytes, padded with 0xFF past the end."""
    return sliding_window_view(
        np.concatenate([content, np.full(depth, 255, np.uint8)]), depth
    )


def _classify_s_type(content: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the next suffix at the first differing byte."""
    is_s_type = np.append(content[:-1] < content[1:], True)
    tied_idx = np.flatnonzero(content[:-1] == content[1:])
    run_ends = tied_idx[np.diff(tied_idx, append=-1) != 1] + 1
    is_s_type[tied_idx] = is_s_type[run_ends[np.searchsorted(run_ends, tied_idx)]]
    return is_s_type


def _with_inducing_suffixes(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend ``mask`` with the subsequent suffixes needed to induce the order of those selected."""
    position = np.arange(1, len(mask) + 1, dtype=np.int32)
    last_selected = np.maximum.accumulate(position * mask)
    last_s_type = np.maximum.accumulate(position * is_s_type)
    return last_selected > np.append(np.int32(0), last_s_type[:-1])


def _prefix_sort_keys(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Pack up to eight leading bytes of each suffix into an order-preserving integer key."""
    key_bytes = np.zeros((len(suffixes), 8), np.uint8)
    key_bytes[:, : prefixes.shape[1]] = prefixes[suffixes, :8]
    return key_bytes.view(">u8").ravel().astype(np.uint64)


def _sort_directly(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by their eight-byte keys, comparing full prefixes only to break ties."""
    sort_keys = _prefix_sort_keys(prefixes, suffixes)
    key_order = np.argsort(sort_keys)
    order = suffixes[key_order]
    ties = np.diff(sort_keys[key_order]) == 0
    tied_idx = np.flatnonzero(np.append(ties, False) | np.append(False, ties))
    full_keys = prefixes[order[tied_idx]].view(f"V{prefixes.shape[1]}").ravel()
    order[tied_idx] = order[tied_idx][np.argsort(full_keys, kind="stable")]
    return order


def sort_suffixes(content: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions selected by ``mask``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (smaller than their successors) are compared; they fill the tail of their
    first byte's bucket. L-type suffixes (larger than their successors) are induced: an ascending
    scan of the buckets reaches the successor first and puts the suffix in its bucket's next slot.
    """
    if not len(content):
        return np.empty(0, np.int64)
    is_s_type = _classify_s_type(content)
    included = _with_inducing_suffixes(mask, is_s_type)
    induced = np.append(included & ~is_s_type, False)
    bucket_offsets = sizes_to_offsets(np.bincount(content[included], minlength=256))
    order = np.empty(bucket_offsets[-1], np.int64)

    def append_to_buckets(suffixes: np.ndarray, next_slots: np.ndarray) -> None:
        """Append suffixes, already sorted by first byte, and advance ``next_slots`` in place."""
        counts = np.bincount(content[suffixes], minlength=256)
        shift = np.repeat(next_slots - (np.cumsum(counts) - counts), counts)
        order[shift + np.arange(len(suffixes))] = suffixes
        next_slots += counts

    s_type_suffixes = np.flatnonzero(included & is_s_type)
    s_type_slots = bucket_offsets[1:] - np.bincount(
        content[s_type_suffixes], minlength=256
    )
    append_to_buckets(
        _sort_directly(_prefix_view(content, depth), s_type_suffixes), s_type_slots
    )

    l_type_slots = bucket_offsets[:-1].copy()
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        start = bucket_offsets[byte]
        while start < bucket_offsets[byte + 1]:
            # Runs of this byte extend the bucket's L-type region while it is being scanned.
            stop = (
                l_type_slots[byte]
                if start < l_type_slots[byte]
                else bucket_offsets[byte + 1]
            )
            predecessors = order[start:stop] - 1
            predecessors = predecessors[induced[predecessors]]
            append_to_buckets(
                predecessors[np.argsort(content[predecessors], kind="stable")],
                l_type_slots,
            )
            start = stop
    return order[mask[order]]


def common_prefix_lengths(
    content: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix lengths of adjacent suffixes in ``order``, up to ``depth`` bytes."""
    prefixes = _prefix_view(content, depth)
    sort_keys = _prefix_sort_keys(prefixes, order)
    lcp = 8 - np.searchsorted(_BYTE_WEIGHTS, sort_keys[:-1] ^ sort_keys[1:], "right")
    tied_idx = np.flatnonzero(lcp == 8)
    for pairs in np.array_split(tied_idx, 1 + len(tied_idx) * depth // _COMPARED_BYTES):
        differs = prefixes[order[pairs]] != prefixes[order[pairs + 1]]
        first_diff = differs.argmax(axis=1)
        lcp[pairs] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return lcp
