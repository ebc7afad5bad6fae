"""Latent semantic analysis of passages using a distributed randomised SVD of their TF-IDF matrix.

Texts are split into *blocks* of words. A *passage* is two consecutive blocks of the same text, so
passages overlap by half. The matrix has one row per document passage and is never materialised:
each task multiplies its partition by a tall-and-skinny matrix, and Spark sums the products (Halko,
Martinsson and Tropp, 2011). Columns are limited to the query vocabulary, since other terms cannot
contribute to a match. Model size therefore depends on the queries rather than the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.batches import to_list_array
from twofold.functions.columns import SEED
from twofold.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    document_texts,
    flatten_bytes,
    concat_ranges,
    slice_batches,
)
from twofold.llm.words import Words

BLOCK_WORDS = 12
PASSAGE_WORDS = 2 * BLOCK_WORDS
OOV_TERM_ID = 0
OVERSAMPLING = 8
POWER_ITERATIONS = 1
# Total weight of the query passages relative to all corpus passages.
QUERY_TERM_WEIGHT = 8.0
_BLOCKS_PER_BATCH = 512


def lookup_term_ids(words: Words, vocabulary: pd.Index) -> np.ndarray:
    """Return each word's 1-based vocabulary index, or ``OOV_TERM_ID`` for unknown words."""
    return (vocabulary.get_indexer(words.hashes()) + 1).astype(np.uint32)


def encode_document_terms(docs: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Return ``doc_id, terms``, with each word encoded as a term ID and packed into bytes."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            terms = lookup_term_ids(words, vocabulary).astype(
                np.min_scalar_type(len(vocabulary))
            )
            packed = to_binary_array(terms, words.bounds * terms.itemsize)
            yield pa.record_batch({"doc_id": batch["doc_id"], "terms": packed})

    return document_texts(docs).mapInArrow(
        encode_partition, "doc_id long, terms binary"
    )


class Passages:
    """A sparse passage-term matrix. Each term is counted once per block that contains it."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray) -> None:
        self.terms, self.bounds = terms, bounds
        sizes = np.diff(bounds)
        n_blocks = np.maximum(2, -(-sizes // BLOCK_WORDS))
        block_bounds = sizes_to_offsets(n_blocks)
        self.blocks = np.full((block_bounds[-1], BLOCK_WORDS), OOV_TERM_ID, np.int32)
        self.blocks.ravel()[
            concat_ranges(block_bounds[:-1] * BLOCK_WORDS, sizes)
        ] = terms
        self.blocks.sort(axis=1)
        self.blocks[:, 1:][self.blocks[:, 1:] == self.blocks[:, :-1]] = OOV_TERM_ID
        self.first_blocks = concat_ranges(block_bounds[:-1], n_blocks - 1)
        self.texts = np.repeat(np.arange(len(sizes)), n_blocks - 1)
        self.offsets = concat_ranges(0, n_blocks - 1) * BLOCK_WORDS

    @classmethod
    def unpack(cls, packed: pa.Array, n_terms: int) -> Passages:
        """Build passages from a ``terms`` column encoded with a vocabulary of size ``n_terms``."""
        data, bounds = flatten_bytes(packed)
        term_dtype = np.min_scalar_type(n_terms)
        return cls(data.view(term_dtype), bounds // term_dtype.itemsize)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by ``matrix``, which must have one row per term and zeros at ``OOV_TERM_ID``."""
        block_sums = np.zeros((len(self.blocks), matrix.shape[1]), matrix.dtype)
        for start in range(0, len(block_sums), _BLOCKS_PER_BATCH):
            for column in self.blocks[start : start + _BLOCKS_PER_BATCH].T:
                block_sums[start : start + _BLOCKS_PER_BATCH] += matrix.take(
                    column, axis=0
                )
        return (block_sums[:-1] + block_sums[1:])[self.first_blocks]

    def add_transposed_product(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Add ``A.T @ matrix`` to ``total`` in place, where ``A`` is this passage-term matrix."""
        block_sums = np.zeros((len(self.blocks) + 1, matrix.shape[1]), matrix.dtype)
        block_sums[self.first_blocks] = matrix
        block_sums[self.first_blocks + 1] += matrix
        positions = np.flatnonzero(self.blocks != OOV_TERM_ID)
        terms = self.blocks.ravel()[positions].astype(self.terms.dtype)
        block_idx = positions[np.argsort(terms, kind="stable")] // BLOCK_WORDS
        counts = np.bincount(terms)
        starts = sizes_to_offsets(counts)
        widths = 1 << np.frexp(counts)[1]
        # Sum terms in buckets of similar frequency, padding with the trailing row of zeros.
        for width in np.unique(widths[counts > 0]):
            bucket = np.flatnonzero((widths == width) & (counts > 0))
            for batch in np.array_split(
                bucket, min(len(bucket), 1 + len(bucket) * width // 2048)
            ):
                offsets = np.arange(counts[batch].max())[:, None]
                rows = block_idx.take(starts[batch] + offsets, mode="clip")
                rows[offsets >= counts[batch]] = -1
                total[batch] += block_sums.take(rows, axis=0).sum(axis=0)


def _sum_over_passages(
    encoded_docs: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[Passages, np.ndarray], None],
) -> np.ndarray:
    """Aggregate all passages into a matrix with one row per term, using ``accumulate``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, "terms", 1 << 18):
            accumulate(Passages.unpack(batch["terms"], shape[0] - 1), total)
        terms = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"term": terms, "row": to_list_array(total[terms].astype(np.float32))}
        )

    sum_exprs = ", ".join(f"sum(row[{column}])" for column in range(shape[1]))
    partial_sums = encoded_docs.mapInArrow(
        aggregate_partition, "term long, row array<float>"
    ).groupBy("term")
    table = partial_sums.agg(F.expr(f"array({sum_exprs}) AS row")).toArrow()
    total = np.zeros(shape)
    values = table["row"].combine_chunks().flatten().to_numpy()
    total[table["term"].to_numpy()] = values.reshape(-1, shape[1])
    return total


def _count_blocks(passages: Passages, total: np.ndarray) -> None:
    """Add each term's block count to ``total``. The ``OOV_TERM_ID`` row counts all blocks."""
    counts = np.bincount(passages.blocks.ravel(), minlength=len(total))
    counts[OOV_TERM_ID] = len(passages.blocks)
    total[:, 0] += counts


@dataclass(frozen=True)
class LatentSpace:
    """Per-term IDF and a projection matrix of IDF-weighted right singular vectors."""

    idf: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(
        cls, encoded_docs: DataFrame, queries: Passages, n_terms: int, rank: int
    ) -> LatentSpace:
        """Fit a truncated SVD to the combined document and query passages.

        Query passages are normalised and upweighted so that each is well represented in the space.
        """
        counts = _sum_over_passages(encoded_docs, (n_terms + 1, 1), _count_blocks)
        idf = np.log((counts[OOV_TERM_ID] + 2) / (counts + 1))
        idf[OOV_TERM_ID] = 0
        corpus_weight = 1 / (1 + 2 * (counts * idf**2).sum())
        query_weights = QUERY_TERM_WEIGHT / (len(queries.texts) * queries.times(idf**2))

        def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
            weighted_basis = (idf * basis).astype(np.float32)
            product = corpus_weight * _sum_over_passages(
                encoded_docs,
                basis.shape,
                lambda passages, total: passages.add_transposed_product(
                    passages.times(weighted_basis), total
                ),
            )
            queries.add_transposed_product(
                query_weights * queries.times(weighted_basis), product
            )
            return idf * product

        sketch_size = min(rank + OVERSAMPLING, n_terms)
        sketch = np.random.default_rng(SEED).standard_normal((n_terms + 1, sketch_size))
        for _ in range(1 + POWER_ITERATIONS):
            sketch = apply_gram_matrix(np.linalg.qr(sketch)[0])
        singular_vectors = np.linalg.svd(sketch, full_matrices=False)[0][:, :rank]
        return cls(idf[:, 0], (idf * singular_vectors).astype(np.float32))
