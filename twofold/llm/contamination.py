"""Detect verbatim or paraphrased benchmark contamination using latent semantic retrieval.

Each document passage is compared with the benchmark passages by cosine similarity in a latent
space. Similar passages are only candidates: the surrounding text must also contain most of the
item's words in order, or half of them in order plus the answer. Surrounding words dilute the
similarity of short items, especially for large benchmarks, so near-verbatim excerpts are matched
regardless of similarity. Such an excerpt always counts as a leak, even if it covers only a small
fraction of the item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.functions.columns import seeded_hash
from twofold.llm.excerpts import ExcerptIndex, lcs_length
from twofold.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    encode_document_terms,
    lookup_term_ids,
)
from twofold.llm.texts import (
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
    text_or_empty,
)
from twofold.llm.words import Words
from twofold.runtime import create_local_dataframe, materialize
from twofold.sources.scratch import scratch_tables

BENCHMARK_BYTES = 1 << 20
LEAK_SCHEMA = (
    "doc_id long, item_id long, word_offset long, "
    "cosine double, in_order double, answer_found double"
)
_ANSWER_PATTERN = re.compile(r"(?is).*\banswer\s*:(.*)")
_COSINES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Shares are fractions of the item's words or its answer's terms.

    ``verbatim_share`` also applies to any ``PASSAGE_WORDS`` consecutive words of a longer item.
    """

    rank: int = 128
    min_cosine: float = 0.45
    verbatim_share: float = 0.8
    paraphrase_share: float = 0.5
    answer_share: float = 0.5
    min_item_words: int = 5

    def accepts(self, in_order: float, answer_found: float) -> bool:
        is_paraphrase = (
            in_order >= self.paraphrase_share and answer_found >= self.answer_share
        )
        return is_paraphrase or in_order >= self.verbatim_share


class _BenchmarkItems:
    """A benchmark chunk encoded as term IDs, with passages that fully cover each item."""

    def __init__(self, table: pa.Table, min_words: int) -> None:
        texts = table["text"].combine_chunks()
        answer_matches = (_ANSWER_PATTERN.match(text) for text in texts.to_pylist())
        explicit_answers = table["answer"].to_pylist()
        answers = [
            answer or (match[1] if match else "")
            for answer, match in zip(explicit_answers, answer_matches)
        ]
        words = Words.of(pa.concat_arrays([texts, pa.array(answers, texts.type)]))
        self.ids = table["item_id"].to_pylist()
        self.vocabulary = pd.Index(np.unique(words.hashes()))
        self.terms = lookup_term_ids(words, self.vocabulary)
        self.bounds = words.bounds
        sizes = np.diff(self.bounds)[: len(texts)]
        n_passages = np.where(sizes >= min_words, -(-sizes // PASSAGE_WORDS), 0)
        self.owners = np.repeat(np.arange(len(texts)), n_passages)
        lengths = np.minimum(sizes[self.owners], PASSAGE_WORDS)
        max_offsets = sizes[self.owners] - lengths
        self.offsets = np.minimum(
            concat_ranges(0, n_passages) * PASSAGE_WORDS, max_offsets
        )
        positions = concat_ranges(self.bounds[self.owners] + self.offsets, lengths)
        self.passages = Passages(self.terms[positions], sizes_to_offsets(lengths))

    def words(self, item_idx: int) -> list[int]:
        return self.terms[self.bounds[item_idx] : self.bounds[item_idx + 1]].tolist()

    def answer(self, item_idx: int, idf: np.ndarray) -> set[int]:
        """Return the item's answer terms, falling back to the rarest third of the item's terms."""
        if answer_terms := self.words(len(self.ids) + item_idx):
            return set(answer_terms)
        terms_by_idf = sorted(
            set(self.words(item_idx)), key=lambda term: (-idf[term], term)
        )
        return set(terms_by_idf[: -(-len(terms_by_idf) // 3)])


def _find_candidates(
    vectors: np.ndarray, targets: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (vector index, target index, cosine) for pairs scoring at least ``min_cosine``.

    Each vector's norm is clamped to at least half the target's norm. Otherwise, a single rare word
    among out-of-vocabulary words would closely match the passage that contains it.
    """
    target_norms = np.linalg.norm(targets, axis=1).clip(min=1e-20)
    unit_targets = (targets / target_norms[:, None]).T
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(
        min=target_norms.min() / 2
    )
    batch_size = max(1, _COSINES_PER_BATCH // len(targets))
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        cosines = ((vectors[batch] / norms[batch, None]) @ unit_targets).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine)
        vector_idx, target_idx = np.divmod(
            candidates + start * len(targets), len(targets)
        )
        scores = cosines[candidates] * np.minimum(
            1, 2 * norms[vector_idx] / target_norms[target_idx]
        )
        is_match = scores >= min_cosine
        yield from zip(
            vector_idx[is_match].tolist(),
            target_idx[is_match].tolist(),
            scores[is_match].tolist(),
        )


def _find_nearest_passage(
    text_indices: np.ndarray, offsets: np.ndarray, text_idx: int, offset: int
) -> int:
    """Return the index of the passage in text ``text_idx`` that starts closest to ``offset``."""
    start, stop = np.searchsorted(text_indices, [text_idx, text_idx + 1])
    return start + np.abs(offsets[start:stop] - offset).argmin()


def _cosine_similarity(vector: np.ndarray, target: np.ndarray) -> float:
    """Compute one pair's cosine similarity, clamping norms as in :func:`_find_candidates`."""
    target_norm = max(float(np.linalg.norm(target)), 1e-20)
    norm = max(float(np.linalg.norm(vector)), target_norm / 2)
    return float(vector @ target) / (norm * target_norm)


def _search_leaks(
    encoded_docs: DataFrame, items: _BenchmarkItems, space: LatentSpace, rule: LeakRule
) -> DataFrame:
    targets = items.passages.times(space.projection)
    answers = [items.answer(item_idx, space.idf) for item_idx in range(len(items.ids))]
    bounds = items.bounds[: len(items.ids) + 1]
    excerpt_index = ExcerptIndex(
        items.terms,
        bounds,
        space.idf,
        rule.min_item_words,
        rule.verbatim_share,
        rule.min_cosine,
    )
    schema = to_arrow_schema(StructType.fromDDL(LEAK_SCHEMA))

    def generate_candidates(
        passages: Passages,
    ) -> Iterator[tuple[int, int, int, float, bool]]:
        """Yield (passage index, item index, item start in document, cosine, is excerpt match)."""
        vectors = passages.times(space.projection)
        for passage_idx, target_idx, cosine in _find_candidates(
            vectors, targets, rule.min_cosine
        ):
            start = passages.offsets[passage_idx] - items.offsets[target_idx]
            yield passage_idx, items.owners[target_idx], start, cosine, False
        for doc_idx, item_idx, doc_offset, item_offset in excerpt_index.copies(
            passages.terms, passages.bounds
        ):
            passage_idx = _find_nearest_passage(
                passages.texts, passages.offsets, doc_idx, doc_offset
            )
            target_idx = _find_nearest_passage(
                items.owners, items.offsets, item_idx, item_offset
            )
            yield passage_idx, item_idx, doc_offset - item_offset, _cosine_similarity(
                vectors[passage_idx], targets[target_idx]
            ), True

    def find_best_matches(passages: Passages) -> dict[tuple[int, int], tuple]:
        best_matches: dict[tuple[int, int], tuple] = {}
        for (
            passage_idx,
            item_idx,
            start,
            cosine,
            is_excerpt_match,
        ) in generate_candidates(passages):
            doc_idx = passages.texts[passage_idx]
            item_terms = items.words(item_idx)
            padding = PASSAGE_WORDS + len(item_terms) // 4
            doc_terms = passages.terms[
                passages.bounds[doc_idx] : passages.bounds[doc_idx + 1]
            ]
            window = doc_terms[
                max(0, start - padding) : start + len(item_terms) + padding
            ].tolist()
            in_order = lcs_length(item_terms, window) / len(item_terms)
            answer_found = len(answers[item_idx].intersection(window)) / len(
                answers[item_idx]
            )
            if is_excerpt_match or rule.accepts(in_order, answer_found):
                key = doc_idx, items.ids[item_idx]
                match = (
                    in_order,
                    answer_found,
                    round(cosine, 3),
                    -passages.offsets[passage_idx],
                )
                best_matches[key] = max(match, best_matches.get(key, match))
        return best_matches

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "terms", 1 << 18):
            doc_ids = batch["doc_id"].to_pylist()
            leaks = find_best_matches(
                Passages.unpack(batch["terms"], len(items.vocabulary))
            )
            rows = [
                (doc_ids[doc_idx], item_id, -neg_offset, cosine, in_order, answer_found)
                for (doc_idx, item_id), (
                    in_order,
                    answer_found,
                    cosine,
                    neg_offset,
                ) in leaks.items()
            ]
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return encoded_docs.mapInArrow(search_partition, LEAK_SCHEMA)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best match for each document and each benchmark item it contains.

    ``word_offset`` and ``cosine`` describe the candidate passage. ``in_order`` is the fraction of
    the item's words matched in order around it, and ``answer_found`` is the fraction of answer
    terms matched. ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which
    defaults to the text after the last "Answer:". Matching ignores case, punctuation and
    whitespace. A near-verbatim, in-order match of any ``PASSAGE_WORDS`` consecutive words of an
    item also counts as a leak.

    Null and empty texts never match. Items shorter than ``rule.min_item_words`` words are skipped
    because they can match by chance. Documents with a null ``doc_id`` are dropped, duplicate rows
    produce one result, and other columns are ignored. Documents are not shuffled. Benchmarks larger
    than about ``BENCHMARK_BYTES`` are split into chunks of that size, each with its own latent
    space.
    """
    answer = text_or_empty("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty("text").alias("text"),
        answer.alias("answer"),
    )
    n_bytes = items.selectExpr("sum(octet_length(text || answer) + 8)").first()[0] or 0
    n_chunks = 1 + n_bytes // BENCHMARK_BYTES
    leak_dfs = [create_local_dataframe(docs.sparkSession, [], LEAK_SCHEMA)]
    for chunk_id in range(n_chunks):
        chunk_df = items.where(
            F.pmod(seeded_hash("benchmark", "item_id", "text"), n_chunks) == chunk_id
        )
        chunk = _BenchmarkItems(
            chunk_df.distinct().toArrow().sort_by("item_id"), rule.min_item_words
        )
        if len(chunk.owners):
            with scratch_tables(docs.sparkSession) as store:
                encoded_docs = store(encode_document_terms(docs, chunk.vocabulary))
                space = LatentSpace.fit(
                    encoded_docs, chunk.passages, len(chunk.vocabulary), rule.rank
                )
                leak_dfs.append(
                    materialize(_search_leaks(encoded_docs, chunk, space, rule))
                )
    return reduce(DataFrame.union, leak_dfs).distinct()
