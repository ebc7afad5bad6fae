"""Encode each word as a fixed-width code so byte-level searches can measure length in words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twofold.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    eight_byte_view,
    flatten_bytes,
    concat_ranges,
    mix64,
    slice_batches,
)

CODE_BYTES = 4


def _find_word_boundaries(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return word starts, stops and each text's first word index."""
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def _codes(content: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash over all bytes of each word."""
    n_chunks = (stops - starts + 7) // 8
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining_bytes = (np.repeat(stops, n_chunks) - chunk_starts).view(np.uint64)
    chunks = eight_byte_view(content)[chunk_starts] << 8 * (
        8 - remaining_bytes.clip(max=8)
    )
    hashes = mix64(mix64(mix64(chunks)) + remaining_bytes)
    return (
        mix64(np.add.reduceat(hashes, sizes_to_offsets(n_chunks)[:-1])) >> 32
    ).astype(np.uint32)


def encode_words(texts: DataFrame) -> DataFrame:
    """Replace each ``content`` value with its concatenated word codes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            content, offsets = flatten_bytes(batch["content"])
            starts, stops, first_word = _find_word_boundaries(content, offsets)
            encoded = to_binary_array(
                _codes(content, starts, stops).view(np.uint8), CODE_BYTES * first_word
            )
            yield batch.set_column(
                batch.column_names.index("content"), "content", encoded
            )

    return texts.mapInArrow(encode_batches, texts.schema)


def to_byte_ranges(texts: DataFrame) -> DataFrame:
    """Map ``coded`` ranges to ``key, start, stop`` byte ranges of whole words in ``content``."""

    def convert_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            content, offsets = flatten_bytes(batch["content"])
            starts, stops, first_word = _find_word_boundaries(content, offsets)
            row = np.repeat(np.arange(len(batch)), batch["coded"].value_lengths())
            start, stop = (
                field.to_numpy() for field in batch["coded"].flatten().flatten()
            )
            columns = {
                "key": batch["key"].take(row),
                "start": starts[
                    first_word[row] + (start + CODE_BYTES - 1) // CODE_BYTES
                ]
                - offsets[row],
                "stop": stops[first_word[row] + stop // CODE_BYTES - 1] - offsets[row],
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        convert_ranges, f"key {dict(texts.dtypes)['key']}, start long, stop long"
    )
