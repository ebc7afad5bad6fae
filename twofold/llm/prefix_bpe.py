"""Count the BPE tokens in every prefix of a word using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
i.e. re-encodes to the same two tokens (Berglund and van der Merwe, 2023). Exactly one of the tokens
that end a prefix is therefore compatible with the encoding of the preceding text, and the prefix's
token count is the count for that text plus one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence

import ahocorasick

from twofold.errors import InputError

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
_N_SINGLE_BYTES = 512
_WORD_START = -1
_PAIR_CACHE_SIZE = 400_000


class BoundedCache(dict):
    """Memoization cache that is cleared when the total cost of its keys exceeds ``capacity``."""

    def __init__(
        self, compute: Callable, capacity: int, cost: Callable = lambda key: 1
    ) -> None:
        self.compute = compute
        self.capacity = capacity
        self.cost = cost
        self.used = 0

    def __missing__(self, key: Hashable):
        self.used += self.cost(key)
        if self.used > self.capacity:
            self.clear()
            self.used = self.cost(key)
        self[key] = result = self.compute(key)
        return result


class PrefixBpe:
    """Prefix token counter for byte-level BPE with end-of-word markers. IDs follow merge order."""

    def __init__(self, merges: Sequence[Sequence[str]], eow_suffix: str) -> None:
        def parse_token(name: str) -> tuple[str, bool]:
            return name.removesuffix(eow_suffix).translate(
                _CODEPOINT_TO_BYTE
            ), name.endswith(eow_suffix)

        vocab = {(chr(n % 256), n >= 256): n for n in range(_N_SINGLE_BYTES)}
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int]] = [(n, n) for n in range(_N_SINGLE_BYTES)]
        reachable = set(vocab.values())
        for left, right in merges:
            pair = vocab.get(parse_token(left)), vocab.get(parse_token(right))
            if None in pair or parse_token(left + right) in vocab:
                raise InputError(
                    "Each merge must make a new token out of earlier ones."
                )
            token_id = vocab[parse_token(left + right)] = len(self.parts)
            if reachable.issuperset(pair) and self._stay_apart(pair):
                reachable.add(token_id)
            self.merged[pair] = token_id
            self.parts.append(pair)

        reachable_vocab = {
            key: token_id for key, token_id in vocab.items() if token_id in reachable
        }
        self.endings = ahocorasick.Automaton()
        for text, _ in reachable_vocab:
            token_ids = reachable_vocab.get((text, False)), reachable_vocab.get(
                (text, True)
            )
            self.endings.add_word(text, (len(text), *token_ids))
        self.endings.make_automaton()
        self.fits = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens re-encode to the same pair.

        Undoes their merges in reverse order, checking for a lower-rank merge across the boundary.
        """
        (left, right), rank_limit = pair, math.inf
        while self.merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < _N_SINGLE_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                rank_limit = right + 1
                right = self.parts[right][0]
        return False

    def prefix_counts(self, word: bytes) -> list[int]:
        """Return token counts for ``word[:1]``, ``word[:2]``, etc., each encoded as a full word."""
        # Track each prefix's last token and token count when encoded without the end-of-word
        # marker. Index -1 represents the empty prefix.
        last_tokens: list[int | None] = [None] * len(word) + [_WORD_START]
        inner_counts = [0] * len(last_tokens)
        counts = [0] * len(word)
        compatible = self.fits
        for end, (size, inner_id, final_id) in self.endings.iter(
            word.decode("latin-1")
        ):
            if (
                last_tokens[end] is None
                and inner_id is not None
                and compatible[last_tokens[end - size], inner_id]
            ):
                last_tokens[end], inner_counts[end] = (
                    inner_id,
                    inner_counts[end - size] + 1,
                )
            if (
                not counts[end]
                and final_id is not None
                and compatible[last_tokens[end - size], final_id]
            ):
                counts[end] = inner_counts[end - size] + 1
        return counts
