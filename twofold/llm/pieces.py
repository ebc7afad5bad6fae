"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words in a batch are concatenated into one symbol array. Each round merges the leftmost
best-ranked pair in every word and compacts the array, until no merges remain. Token IDs exactly
match those of the ``sentencepiece`` library, which is used only to read the model file.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from twofold.errors import InputError
from twofold.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    document_texts,
    flatten_bytes,
    slice_batches,
)
from twofold.llm.words import code_points

SPACE_SYMBOL = "▁"
MAX_VECTORISED_WORD_LENGTH = 256
_NONE = -1
_NO_RANK = 1 << 30
_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 256
# Round-trip test string that detects normalisation, trimming or missing byte fallback.
_PROBE_TEXT = " A  ﬁ\té\U0010fffd "
# SentencePiece decodes each invalid UTF-8 byte as U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        if (
            processor.decode(processor.encode(_PROBE_TEXT)) != _PROBE_TEXT
            or processor.normalize("a") == "a"
        ):
            raise InputError(
                "The model must keep text as it is, add a space and have byte pieces."
            )
        ids = range(processor.get_piece_size())
        tokens = [processor.id_to_piece(i).replace(SPACE_SYMBOL, " ") for i in ids]
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        pieces = {
            tokens[i]: i
            for i in ids
            if not any(check(i) for check in special_token_checks)
        }
        if any(
            " " in piece.lstrip(" ") or not pieces.keys() >= set(piece)
            for piece in pieces
        ):
            raise InputError(
                "The model's pieces must be words made of its own characters."
            )

        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        char_ids = {ord(piece): i for piece, i in pieces.items() if len(piece) == 1}
        self.character_ids = np.full(max(char_ids) + 2, _NONE, np.int32)
        self.character_ids[list(char_ids)] = list(char_ids.values())
        merges = [
            (pieces[piece[:split]], pieces[piece[split:]], i)
            for piece, i in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        ]
        left, right, merged = np.array(merges, np.int32).T
        self.pairs = pd.Index(_pair_keys(left, right))
        self.merged = np.append(merged, _NONE)
        bigrams = {
            (pieces[a], pieces[b]) for piece in pieces for a, b in pairwise(piece)
        }
        self.joinable = pd.Index(_pair_keys(*np.array(sorted(bigrams)).T))
        ranks = np.unique([-processor.get_score(i) for i in ids], return_inverse=True)[
            1
        ]
        self.ranks = np.append(ranks, _NO_RANK)

        surfaces = [
            (token if token in pieces else processor.decode(i))
            for i, token in enumerate(tokens)
        ]
        surface_bytes = [surface.encode() for surface in surfaces]
        for byte, i in enumerate(self.byte_ids):
            surface_bytes[i] = bytes([byte])
        self.surfaces = pa.array(surface_bytes, pa.binary())
        self.opens_word = np.array([token.startswith(" ") for token in tokens])

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[self.pairs.get_indexer(_pair_keys(left, right))]

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to all words, returning each token at its first character's position."""
        result = np.full(len(symbols), _NONE, np.int32)
        positions = np.arange(len(symbols))
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        while len(word_lengths):
            bounds = sizes_to_offsets(word_lengths)
            merges[bounds[1:] - 1] = _NONE
            sort_keys = (self.ranks[merges] << 32) | np.arange(len(merges))
            min_keys = np.minimum.reduceat(sort_keys, bounds[:-1])
            has_merge = (min_keys >> 32) < _NO_RANK
            merge_idx = min_keys[has_merge] & 0xFFFFFFFF
            symbols[merge_idx] = merges[merge_idx]
            merges[merge_idx] = self._merge_of(
                symbols[merge_idx], symbols.take(merge_idx + 2, mode="wrap")
            )
            merges[merge_idx - 1] = self._merge_of(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            is_active = np.repeat(has_merge, word_lengths)
            result[positions[~is_active]] = symbols[~is_active]
            is_active[merge_idx + 1] = False
            symbols = symbols[is_active]
            merges = merges[is_active]
            positions = positions[is_active]
            word_lengths = word_lengths[has_merge] - 1
        return result

    def _merge_by_heap(
        self, word: np.ndarray, merge_table: dict[int, tuple[int, int]]
    ) -> list[int]:
        """Apply BPE merges to a long word using a heap, avoiding quadratic-time merge rounds."""
        symbols = [*word.tolist(), _NONE]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        heap: list[tuple[int, int, int]] = []

        def get_pair_key(pos: int) -> int:
            return (symbols[pos] << 32) + symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (key := get_pair_key(pos)) in merge_table:
                heapq.heappush(heap, (merge_table[key][0], pos, key))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, pos, key = heapq.heappop(heap)
            if key == get_pair_key(pos):
                symbols[pos], symbols[next_pos[pos]] = merge_table[key][1], _NONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:-1]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        char_codes, bounds = code_points(words)
        symbols = self.character_ids.take(char_codes, mode="clip")
        # Split between characters that are never adjacent in a piece, since no merge can span them.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.joinable.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        sizes = np.diff(segment_bounds)
        is_short = sizes <= MAX_VECTORISED_WORD_LENGTH
        in_short_segment = np.repeat(is_short, sizes)
        merged = symbols.copy()
        merged[in_short_segment] = self._merge_in_rounds(
            symbols[in_short_segment], sizes[is_short]
        )
        if not is_short.all():
            ranked_merges = zip(self.ranks[self.merged].tolist(), self.merged.tolist())
            merge_table = dict(zip(self.pairs.tolist(), ranked_merges))
            for start, stop in zip(
                segment_bounds[:-1][~is_short], segment_bounds[1:][~is_short]
            ):
                merged[start:stop] = self._merge_by_heap(
                    symbols[start:stop], merge_table
                )

        # Allocate one slot per byte so that unknown characters can fall back to byte tokens.
        data, byte_bounds = flatten_bytes(words)
        is_lead_byte = data.view(np.int8) >= -64
        char_idx = np.cumsum(is_lead_byte) - 1
        ids = np.where(is_lead_byte, merged[char_idx], _NONE)
        is_unknown = symbols[char_idx] == _NONE
        ids[is_unknown] = self.byte_ids[data[is_unknown]]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(ids != _NONE)[byte_bounds], ids[ids != _NONE]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without BOS or EOS tokens."""
        data, bounds = flatten_bytes(pc.replace_substring(texts, SPACE_SYMBOL, " "))
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
        bounds = bounds + sizes_to_offsets(is_nonempty)
        is_space = data == ord(" ")
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(np.searchsorted(word_bounds, bounds))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten().to_numpy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(
            self.surfaces
        ):
            raise InputError("An id lies outside the model's vocabulary.")
        data, piece_bounds = flatten_bytes(self.surfaces.take(flat_ids))
        bounds = piece_bounds[sizes_to_offsets(ids.value_lengths().to_numpy())]
        first_nonempty = np.searchsorted(piece_bounds, bounds[:-1], "right") - 1
        starts = (
            bounds[:-1] + np.append(self.opens_word[flat_ids], False)[first_nonempty]
        )
        return pa.array(
            [_decode_utf8(data[start:stop]) for start, stop in zip(starts, bounds[1:])],
            pa.string(),
        )


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode_documents(
    docs: DataFrame, model: PieceModel, decoded: bool = False
) -> DataFrame:
    """Tokenise full documents into ``doc_id, ids``, adding the round-trip text if ``decoded``.

    Null and empty texts produce no tokens. Rows with a null ``doc_id`` are dropped, duplicate rows
    are kept, and other columns are ignored. No shuffle is required.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_ENCODE_BATCH_BYTES):
            ids = model.encode(batch["text"])
            extra_columns = {"decoded": model.decode(ids)} if decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids} | extra_columns
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return document_texts(docs).mapInArrow(encode_partition, schema)


def decode_documents(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, text``.

    Null lists, null IDs and control tokens produce no text. Out-of-vocabulary IDs raise an error.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
                )

    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    cleaned_docs = encoded_docs.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return cleaned_docs.mapInArrow(decode_partition, "doc_id long, text string")
