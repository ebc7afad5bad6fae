"""Tokenize a batch of texts into lowercase words and hash them into flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twofold.llm.texts import (
    sizes_to_offsets,
    eight_byte_view,
    flatten_bytes,
    concat_ranges,
    mix64,
)

# Kana and Han are written without spaces, so each character is treated as a word.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def _fold_case(codepoint: int) -> int:
    """Return the lowercase code point of an alphanumeric character, or 0 for any other."""
    character = chr(codepoint)
    return ord(character.lower()[0]) if character.isalnum() else 0


_ASCII_CASE_FOLD_TABLE = np.array(
    [_fold_case(codepoint) for codepoint in range(128)], np.uint16
)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the texts' character offsets."""
    content, byte_offsets = flatten_bytes(texts)
    continuations = np.flatnonzero(content.view(np.int8) < -64)
    codepoints = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), np.uint32)
    return codepoints, byte_offsets - np.searchsorted(continuations, byte_offsets)


@dataclass
class Words:
    """Tokens as maximal alphanumeric runs. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    folded: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        codepoints, text_offsets = code_points(texts)
        folded = _ASCII_CASE_FOLD_TABLE.take(codepoints, mode="clip")
        non_ascii_idx = np.flatnonzero(codepoints >= 128)
        distinct, inverse = np.unique(codepoints[non_ascii_idx], return_inverse=True)
        lower = np.array(
            [_fold_case(codepoint) for codepoint in distinct.tolist()], np.int64
        )
        # Reduce code points to 16 bits; collisions are rare enough for hashing.
        folded[non_ascii_idx] = np.where(lower > 0xFFFF, lower % 0xFFFF + 1, lower)[
            inverse
        ]
        is_cjk = np.any(
            [(low <= distinct) & (distinct <= high) for low, high in _CJK_RANGES], 0
        )
        cjk_idx = non_ascii_idx[is_cjk[inverse]]
        in_word = folded != 0
        continues_word = np.zeros(len(codepoints) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = continues_word[cjk_idx] = continues_word[
            cjk_idx + 1
        ] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            folded,
            starts,
            stops,
            np.searchsorted(starts, text_offsets),
            text_offsets[:-1],
        )

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_starts)), np.diff(self.bounds))

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_len`` characters.

        Prefix hashes are salted to distinguish them from whole-word hashes.
        """
        view = eight_byte_view(self.folded.view(np.uint8))
        starts = 2 * self.starts
        sizes = 2 * (self.stops - self.starts).clip(max=prefix_len)
        hashes = mix64(view[starts] & _BYTE_MASKS.take(sizes, mode="clip"))
        long_word_idx = np.flatnonzero(sizes > 8)
        n_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_chunks)
        offset = 8 * concat_ranges(1, n_chunks)
        chunks = view[starts[word_idx] + offset] & _BYTE_MASKS.take(
            sizes[word_idx] - offset, mode="clip"
        )
        chunk_hashes = mix64(mix64(chunks) + offset.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(n_chunks)[:-1]
        )
        return (hashes + np.uint64(prefix_len or 0)).view(np.int64)
