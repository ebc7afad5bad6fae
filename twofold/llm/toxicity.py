"""Toxic passage detection using maximal scoring segments of a text's words.

Each word is scored by its log-odds ratio in toxic versus clean labelled text, under a Dirichlet
prior (Monroe, Colaresi and Quinn, 2008). A linear-time scan finds all maximal segments (Ruzzo and
Tompa, 1999). In ``n`` clean words, about ``K n exp(-lambda s)`` segments reach a score ``s``
(Karlin and Altschul, 1990). This extreme-value distribution identifies significant segments at
any text length, and their combined evidence is calibrated into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.columns import double_literal, sigmoid
from twofold.llm.labelled import fit_platt_scaling, sample_labelled_documents
from twofold.llm.texts import document_texts, mix64, slice_batches
from twofold.llm.words import Words
from twofold.runtime import materialize
from twofold.sources.scratch import scratch_tables

# A word too rare to have its own score falls back to its longest prefix in the lexicon.
PREFIXES = (None, 6, 5, 4)
# Distinct words sharing a prefix each count as an occurrence of it, up to this many per document.
FORMS_PER_DOCUMENT = 5
CONTEXT_WORDS = 4
PRIOR_TOKENS = 1000.0
PRIOR_FLOOR = 0.1
_SCORE_UNIT = 1024
_SEGMENT_FIELDS = {"start": pa.int64(), "stop": pa.int64(), "score": pa.float64()}


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Find all maximal scoring segments in linear time, as ``(start, stop, score)`` left to right."""
    totals = np.cumsum(scores)
    positive = np.flatnonzero(scores > 0)
    # Per segment: start, stop, the cumulative scores before and after it, and the index of the
    # nearest earlier segment with a lower starting total. These links skip unmergeable segments.
    segments: list[tuple[int, int, int, int, int]] = []
    for pos, end_total, score in np.column_stack(
        [positive, totals[positive], scores[positive]]
    ).tolist():
        start, start_total, prev_idx = pos, end_total - score, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx][2] >= start_total:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= end_total:
                break
            prev_segment = segments[prev_idx]
            del segments[prev_idx:]
            start, start_total, prev_idx = (
                prev_segment[0],
                prev_segment[2],
                prev_segment[4],
            )
        segments.append((start, pos + 1, start_total, end_total, prev_idx))
    return [
        (start, stop, end_total - start_total)
        for start, stop, start_total, end_total, _ in segments
    ]


def _token_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and token hashes to count, for whole words and for each prefix length.

    Within a document, a word counts only at its first occurrence, and a prefix counts once per
    distinct word, up to ``FORMS_PER_DOCUMENT``.
    """
    rows = words.rows().view(np.uint64)

    def make_doc_token_keys(
        tokens: np.ndarray, positions: np.ndarray | slice
    ) -> pd.Series:
        return pd.Series(mix64(tokens.view(np.uint64)) + rows[positions])

    first_positions = np.flatnonzero(
        ~make_doc_token_keys(words.hashes(), slice(None)).duplicated()
    )
    for prefix in PREFIXES:
        tokens = words.hashes(prefix)[first_positions]
        keys = make_doc_token_keys(tokens, first_positions)
        within_limit = (
            keys.groupby(keys, sort=False).cumcount().to_numpy() < FORMS_PER_DOCUMENT
        )
        yield first_positions[within_limit], tokens[within_limit]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word and prefix in toxic and clean documents, pre-aggregated per batch slice."""
    for batch in slice_batches(batches, size=4 << 20):
        words = Words.of(batch["text"])
        labels = batch["label"].to_numpy()[words.rows()]
        for positions, token_hashes in _token_occurrences(words):
            codes, tokens = pd.factorize(token_hashes)
            counts = np.bincount(
                2 * codes + labels[positions], minlength=2 * len(tokens)
            )
            yield pa.record_batch(
                {"token": tokens, "clean": counts[::2], "toxic": counts[1::2]}
            )


def _count_contexts(sample: DataFrame, tokens: np.ndarray) -> DataFrame:
    """Count the distinct contexts in which each of ``tokens`` occurs, per class.

    Left and right contexts are counted separately and the minimum is used, since near-duplicates
    may all differ at one position. Toxic counts that come from a single document are dropped.
    """

    def hash_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(tokens)
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            rows = words.rows()
            word_hashes = words.hashes().view(np.uint64)
            positions, token_hashes = map(
                np.concatenate, zip(*_token_occurrences(words))
            )
            is_candidate = index.get_indexer(token_hashes) >= 0
            positions, row = positions[is_candidate], rows[positions[is_candidate]]
            columns = {name: batch[name].take(row) for name in ("doc_id", "label")}
            columns["token"] = token_hashes[is_candidate]
            for side, direction in (("before", -1), ("after", 1)):
                context = np.zeros(len(positions), np.uint64)
                for offset in direction * np.arange(1, CONTEXT_WORDS + 1):
                    neighbours = (positions + offset).clip(
                        words.bounds[row], words.bounds[row + 1] - 1
                    )
                    context = mix64(context + word_hashes[neighbours])
                columns[side] = context.view(np.int64)
            yield pa.record_batch(columns)

    n_contexts = F.least(F.count_distinct("before"), F.count_distinct("after"))
    return (
        sample.mapInArrow(
            hash_contexts, "doc_id long, label int, token long, before long, after long"
        )
        .groupBy("token", "label")
        .agg(n_contexts.alias("n"), F.expr("min(doc_id) < max(doc_id) AS widespread"))
        .where("widespread OR label = 0")
        .groupBy("token")
        .agg(F.expr("sum(n * (1 - label)) AS clean"), F.expr("sum(n * label) AS toxic"))
    )


def _select_significant_tokens(
    counts: DataFrame, toxic_share: float, n_tested: int, limit: int
) -> pa.Table:
    """Select the top tokens overrepresented in toxic documents, correcting for multiple testing."""
    total = F.col("toxic") + F.col("clean")
    log_likelihood_ratio = sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (total * expected))
        for name, expected in (("toxic", toxic_share), ("clean", 1 - toxic_share))
    )
    return (
        counts.withColumn("surprise", log_likelihood_ratio)
        .where(
            (F.col("toxic") > total * toxic_share)
            & (F.col("surprise") > math.log(n_tested))
        )
        .orderBy(F.desc("surprise"), "token")
        .limit(limit)
        .toArrow()
    )


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for tokens associated with toxic text, and pooled log-odds for all other tokens."""

    tokens: np.ndarray
    log_odds: np.ndarray
    others: float

    @classmethod
    def fit(cls, sample: DataFrame, max_tokens: int) -> Lexicon:
        """Select significant tokens, then confirm them on counts deduplicated by context.

        Otherwise one heavily duplicated toxic document would make all its rare words look toxic.
        """
        with scratch_tables(sample.sparkSession) as store:
            partial_counts = sample.mapInArrow(
                _count_tokens, "token long, clean long, toxic long"
            )
            counts = store(
                partial_counts.groupBy("token").agg(
                    *(F.sum(c).alias(c) for c in ("clean", "toxic"))
                )
            )
            totals = counts.selectExpr("count(*)", "sum(clean)", "sum(toxic)")
            n_tokens, n_clean, n_toxic = totals.first()
            if not n_clean or not n_toxic:
                return cls(np.empty(0, np.int64), np.empty(0), 0.0)
            toxic_share = n_toxic / (n_toxic + n_clean)
            candidates = _select_significant_tokens(
                counts, toxic_share, n_tokens, max_tokens
            )["token"].to_numpy()
        significant = _select_significant_tokens(
            _count_contexts(sample, candidates), toxic_share, n_tokens, max_tokens
        )
        toxic_counts = significant["toxic"].to_numpy()
        clean_counts = significant["clean"].to_numpy()
        # Shrink both classes toward the pooled frequencies, scaling the prior by class size.
        prior = PRIOR_FLOOR + PRIOR_TOKENS * (toxic_counts + clean_counts) / (
            n_toxic + n_clean
        )
        rates = [
            (class_counts + prior * share) / (total + prior.sum() * share + 1)
            for class_counts, total, share in (
                (toxic_counts, n_toxic, toxic_share),
                (clean_counts, n_clean, 1 - toxic_share),
            )
        ]
        log_odds = np.log(rates[0] / (1 - rates[0])) - np.log(rates[1] / (1 - rates[1]))
        default_log_odds = math.log((1 - rates[0].sum()) / (1 - rates[1].sum()))
        return cls(significant["token"].to_numpy(), log_odds, default_log_odds)

    def segments(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``n_words`` and the text's maximal scoring ``segments``."""
        passthrough_cols = [name for name in texts.columns if name != "text"]

        def find_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = pd.Index(self.tokens)
            # Use fixed-point scores so that ties do not depend on floating-point rounding.
            score_table = np.floor(
                np.append(self.log_odds, self.others) * _SCORE_UNIT
            ).astype(np.int64)
            for batch in slice_batches(batches):
                words = Words.of(batch["text"])
                token_idx = np.full(len(words.starts), -1)
                for prefix in PREFIXES:
                    token_idx = np.where(
                        token_idx < 0,
                        index.get_indexer(words.hashes(prefix)),
                        token_idx,
                    )
                scores = score_table[token_idx]
                doc_segments = [
                    [
                        (
                            words.starts[lo + i] - offset,
                            words.stops[lo + j - 1] - offset,
                            score / _SCORE_UNIT,
                        )
                        for i, j, score in maximal_segments(scores[lo:hi])
                    ]
                    for lo, hi, offset in zip(
                        words.bounds, words.bounds[1:], words.text_starts
                    )
                ]
                yield (
                    batch.select(passthrough_cols)
                    .append_column("n_words", pa.array(np.diff(words.bounds)))
                    .append_column(
                        "segments",
                        pa.array(doc_segments, pa.list_(pa.struct(_SEGMENT_FIELDS))),
                    )
                )

        added_schema = "n_words long, segments array<struct<start:bigint,stop:bigint,score:double>>"
        return texts.mapInArrow(
            find_segments, f"{texts.drop('text').schema.toDDL()}, {added_schema}"
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Classifier combining a lexicon, a null model of clean segment scores, and Platt scaling."""

    lexicon: Lexicon
    segments_per_word: float
    decay: float
    significance: float
    weak_slope: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "toxic",
        rows_per_class: int = 200_000,
        max_tokens: int = 500_000,
        significance: float = 0.01,
    ) -> ToxicityClassifier:
        """Train on the documents labelled 1 (toxic) or 0 (clean) in ``column`` of ``labels``.

        At most ``rows_per_class`` ids per class are sampled and read in full, and the lexicon keeps
        the ``max_tokens`` most significant tokens. A passage is significant if its p-value against
        clean text of the same length is below ``significance``. Other label values and ids with
        conflicting labels are ignored. With only one class, every score is biased toward that
        class; with no labels, every score is 0.5.
        """
        sample = sample_labelled_documents(docs, labels, column, rows_per_class)
        lexicon = Lexicon.fit(sample, max_tokens)
        segmented_docs = materialize(
            lexicon.segments(sample).dropDuplicates(["doc_id"])
        )
        n_words, n_segments, total_score = (
            segmented_docs.where("label = 0")
            .selectExpr(
                "zeroifnull(sum(n_words))",
                "zeroifnull(sum(size(segments)))",
                "zeroifnull(sum(aggregate(segments.score, 0D, (a, b) -> a + b)))",
            )
            .first()
        )
        # A pseudocount of one segment scoring 1 keeps both estimates finite; log-odds decay at rate 1.
        uncalibrated = cls(
            lexicon,
            (n_segments + 1) / (n_words + 1),
            (n_segments + 1) / (total_score + 1),
            significance,
        )
        rows = (
            uncalibrated._weighed(segmented_docs)
            .select("weak", "strong", "label")
            .toArrow()
        )
        rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
        features = np.column_stack([rows["weak"], rows["strong"]])
        targets = rows["label"].to_numpy()
        weights = fit_platt_scaling(features, targets)
        # More evidence must never lower the score, so zero out negative-weight features and refit.
        while (is_negative := weights[:-1] < 0).any():
            features[:, is_negative] = 0
            weights = fit_platt_scaling(features, targets)
        return replace(
            uncalibrated, weak_slope=weights[0], slope=weights[1], intercept=weights[2]
        )

    def _weighed(self, segmented_docs: DataFrame) -> DataFrame:
        """Add significant ``passages`` and their total ``evidence``, falling back to the best segment's.

        Log evidence is split into two features with separate slopes: ``weak`` up to the significance
        threshold and ``strong`` above it. With a single slope, a few mislabelled documents would
        make chance matches look toxic.
        """
        rate = double_literal(self.segments_per_word)
        decay = double_literal(self.decay)
        log_expected = f"(ln({rate} * n_words) - {decay} * s.score)"
        surprise = f"-if({log_expected} < -30, {log_expected}, ln(-expm1(-exp({log_expected}))))"
        scored_segments = f"transform(segments, s -> struct(s.start, s.stop, s.score, {surprise} surprise))"
        threshold = double_literal(-math.log(self.significance))
        total_surprise = "aggregate(passages.surprise, 0D, (a, b) -> a + b)"
        return (
            segmented_docs.withColumn("segments", F.expr(scored_segments))
            .withColumn(
                "passages", F.expr(f"filter(segments, s -> s.surprise > {threshold})")
            )
            .withColumn(
                "evidence",
                F.expr(f"greatest({total_surprise}, array_max(segments.surprise))"),
            )
            .withColumn("weak", F.expr(f"log1p(least(evidence, {threshold}))"))
            .withColumn("strong", F.expr("log1p(evidence) - weak"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, toxicity probability ``score`` and ``passages``.

        Every significant passage is listed with its half-open character offsets, ``score`` and
        ``surprise`` (negative log p-value). Null or empty text has no passages and scores like any
        text without evidence. Rows with a null ``doc_id`` are dropped, duplicate rows are
        preserved, and other columns are ignored. No shuffle is needed.
        """
        weak_slope, strong_slope, intercept = map(
            double_literal, (self.weak_slope, self.slope, self.intercept)
        )
        margin = f"{weak_slope} * weak + {strong_slope} * strong + {intercept}"
        return self._weighed(self.lexicon.segments(document_texts(docs))).selectExpr(
            "doc_id", f"{sigmoid(margin)} AS score", "passages"
        )
