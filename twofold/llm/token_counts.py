"""Exact token counts for every text prefix, with helpers for lookups and truncation.

Truncating mid-word changes how that word is tokenized, so token offsets do not give the token count
of truncated text. Prefix counts do: computed once, they support any limit or token budget in SQL.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from twofold.errors import InputError
from twofold.llm.prefix_bpe import BoundedCache, PrefixBpe
from twofold.llm.texts import sizes_to_offsets, document_texts, slice_batches

# The normalizer sequence and pre-tokenizer pattern that a supported tokenizer file must use.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A base character and any that may compose with it: combining marks, Hangul vowels and finals.
_CLUSTER = r"(?s).[\p{M}ᅡ-ᇂ]*"
_BASIC_PLANE = 0x10000
_PLANES_WITH_LETTERS = 0x40000
_CACHE_BYTES = 64 << 20


def _characters_below(stop: int) -> str:
    return "".join(map(chr, [*range(1, 0xD800), *range(0xE000, stop)]))


def _character_ranges(char_class: str, stop: int) -> list[str]:
    """Return the contiguous runs of a character class, per the ``tokenizers`` Unicode tables."""
    replacer = normalizers.Replace(Regex(f"[^{char_class}]+"), "\0")
    return [
        run
        for run in replacer.normalize_str(_characters_below(stop)).split("\0")
        if run
    ]


def _pretokenizer_pattern(stop: int) -> re.Pattern:
    """Compile a regex matching words with any leading whitespace, for code points below ``stop``."""
    pattern = rf"[\s]*+(?:{WORD_PATTERN})|[\s]+"
    for char_class in (r"\s", r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(
            char_class,
            "".join(
                f"{run[0]}-{run[-1]}" for run in _character_ranges(char_class, stop)
            ),
        )
    return re.compile(pattern)


class PrefixCounter:
    """Prefix token counter for a ``tokenizers`` file of lowercasing BPE with an end-of-word suffix.

    No special tokens are added. Those in the text count as one token each, the library's default.
    """

    def __init__(self, tokenizer_file: str) -> None:
        spec = json.loads(Path(tokenizer_file).read_bytes())
        normalizer_types = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        word_suffix = spec["model"].get("end_of_word_suffix")
        has_word_pattern = json.dumps(WORD_PATTERN) in json.dumps(spec["pre_tokenizer"])
        if normalizer_types != NORMALIZERS or not word_suffix or not has_word_pattern:
            raise InputError(
                "The tokenizer must be lower-casing byte-level BPE with word ends."
            )
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self.bpe = PrefixBpe(merges, word_suffix)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), reverse=True
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self.blanks = "".join(_character_ranges(r"\s", _BASIC_PLANE))
        # Character classes in the Basic Multilingual Plane match via a bitmap, several times faster.
        self.basic_pieces = _pretokenizer_pattern(_BASIC_PLANE)
        self.any_pieces = _pretokenizer_pattern(_PLANES_WITH_LETTERS)
        chars = _characters_below(2 * _BASIC_PLANE)
        lowercased = normalizers.Lowercase().normalize_str("\0".join(chars)).split("\0")
        case_exceptions = (
            c
            for c, low in zip(chars, lowercased)
            if len(low) > 1 or f"a{c}".lower() != f"a{low}"
        )
        self.lowers_oddly = list(case_exceptions)
        self.steps = BoundedCache(
            self._steps, _CACHE_BYTES, lambda piece: 150 + 6 * len(piece)
        )

    def _pieces(self, normalized: str) -> list[str]:
        is_bmp = len(normalized.encode("utf-16-le")) == 2 * len(normalized)
        return (self.basic_pieces if is_bmp else self.any_pieces).findall(normalized)

    def _steps(self, piece: str) -> bytes:
        """Return the token count delta for each character of a piece, as packed integers."""
        word = piece.lstrip(self.blanks)
        content = word.encode()
        counts = self.bpe.prefix_counts(content)
        if len(content) > len(word):
            counts = [
                n
                for n, next_byte in zip(counts, content[1:] + b" ")
                if next_byte & 0xC0 != 0x80
            ]
        if len(word) == 3 and word[0] == "'":
            # A truncated contraction splits into an apostrophe and a letter.
            counts[1] = self._running(self._pieces(word[:2]))[-1]
        counts = [0] * (1 + len(piece) - len(word)) + counts
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _running(self, pieces: list[str]) -> np.ndarray:
        deltas = bytes(4) + b"".join(map(self.steps.__getitem__, pieces))
        return np.frombuffer(deltas, np.int32).cumsum(dtype=np.int32)

    def _ordinary(self, text: str) -> np.ndarray:
        """Compute prefix token counts for text that contains no special tokens."""
        has_simple_casing = not any(map(text.__contains__, self.lowers_oddly))
        if has_simple_casing and unicodedata.is_normalized("NFC", text):
            return self._running(self._pieces(text.lower()))
        normalize = BoundedCache(
            self.normalizer.normalize_str, len(text), len
        ).__getitem__
        clusters = regex.findall(_CLUSTER, text)
        norm_clusters = list(map(normalize, clusters))
        pieces = self._pieces(normalized := "".join(norm_clusters))
        raw_offsets, norm_offsets, piece_offsets = (
            sizes_to_offsets([*map(len, x)]) for x in (clusters, norm_clusters, pieces)
        )
        norm_counts = self._running(pieces)
        counts = np.empty(len(text) + 1, np.int32)
        counts[raw_offsets] = norm_counts[norm_offsets]
        # A truncated cluster composes into different characters, which can change the last two
        # pieces; counts for earlier pieces are unaffected.
        for index in np.flatnonzero(np.diff(raw_offsets) > 1):
            tail_start = piece_offsets[
                max(0, np.searchsorted(piece_offsets, norm_offsets[index]) - 2)
            ]
            for length in range(1, len(clusters[index])):
                tail = normalized[tail_start : norm_offsets[index]] + normalize(
                    clusters[index][:length]
                )
                tail_count = self._running(self._pieces(tail))[-1]
                counts[raw_offsets[index] + length] = (
                    norm_counts[tail_start] + tail_count
                )
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:i]`` for each ``i`` from 0 through ``len(text)``."""
        parts, base_count, start = [], 0, 0
        for match in self.special.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            parts.append(base_count + self._ordinary(text[start : match.end() - 1]))
            base_count = parts[-1][match.start() - start] + 1
            start = match.end()
        return np.concatenate([*parts, base_count + self._ordinary(text[start:])])


def prefix_token_counts(docs: DataFrame, counter: PrefixCounter) -> DataFrame:
    """Return ``doc_id, text, prefix_tokens``, where entry ``i`` is the token count of ``text[:i]``.

    Null text is treated as empty and gives ``[0]``. Rows with a null ``doc_id`` are dropped,
    duplicate rows are preserved, and other columns are ignored. No shuffle is needed. Runtime is
    linear in text length, except that a word is rescanned for each decomposed accent it contains.
    """

    def add_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = [counter.prefix_counts(text) for text in batch["text"].to_pylist()]
            offsets = sizes_to_offsets([*map(len, counts)])
            column = pa.ListArray.from_arrays(offsets, np.concatenate(counts))
            yield batch.append_column("prefix_tokens", column)

    schema = "doc_id long, text string, prefix_tokens array<int>"
    return document_texts(docs).mapInArrow(add_prefix_counts, schema)


def token_count_at(n_chars: Column | int | None = None) -> Column:
    """Look up the token count of the first ``n_chars`` characters (default all) in ``prefix_tokens``."""
    total_tokens = F.element_at("prefix_tokens", -1)
    if n_chars is None:
        return total_tokens
    return F.coalesce(
        F.get("prefix_tokens", F.greatest(F.lit(n_chars), F.lit(0))), total_tokens
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, using ``prefix_tokens``.

    Adding a character can lower the count, so the search starts from the end. Returns null for a
    negative or null budget, which no prefix fits.
    """
    within_budget = F.reverse(
        F.transform("prefix_tokens", lambda count: count <= budget)
    )
    pos_from_end = F.when(token_count_at() <= budget, 1).otherwise(
        F.array_position(within_budget, True)
    )
    return F.size("prefix_tokens") - F.nullifzero(pos_from_end)


def truncate(docs_with_counts: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix within ``budget``; return ``doc_id, text, n_tokens``."""
    n_chars = F.col("kept_chars")
    return docs_with_counts.withColumn(
        "kept_chars", max_prefix_length(budget).cast("int")
    ).select(
        "doc_id",
        F.left("text", n_chars).alias("text"),
        F.get("prefix_tokens", n_chars).alias("n_tokens"),
    )
