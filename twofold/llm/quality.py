"""Compression-based text quality classifier using Zstandard dictionaries.

One dictionary is trained on text labelled good and another on text labelled bad. The difference in
compressed size, normalised by text size, is calibrated into a probability. Several dictionary pairs
are trained on disjoint folds: averaging them reduces variance, and calibration can use out-of-fold
features for each example.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.functions.columns import seeded_hash
from twofold.llm.labelled import (
    fit_platt_scaling,
    sample_labelled_documents,
    predict_probability,
)
from twofold.llm.texts import document_texts, slice_batches

N_FOLDS = 3
DICTIONARY_BYTES = 512 << 10
COMPRESSION_LEVEL = 3
CHUNK_BYTES = 2048
_MIN_TRAINER_SAMPLES = 8


def _pieces(text: bytes) -> list[bytes]:
    """Split text into evenly sized chunks.

    Compressed whole, a long text would mostly match its own content instead of the dictionary.
    """
    n_chunks = 1 + len(text) // CHUNK_BYTES
    boundaries = (len(text) * n // n_chunks for n in range(n_chunks + 1))
    return [text[start:stop] for start, stop in pairwise(boundaries)]


def _train_dictionary(texts: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    samples = [chunk for text in texts for chunk in _pieces(text) if chunk]
    if len(samples) < _MIN_TRAINER_SAMPLES or sum(map(len, samples)) < CHUNK_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=8, split_point=1.0, level=COMPRESSION_LEVEL
    ).as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compression_features(
    compressor_pairs: list[list[zstandard.ZstdCompressor]], texts: list[bytes]
) -> np.ndarray:
    """Compute three features for each compressor pair and text.

    The first two are the bytes saved by the good dictionary, normalised by raw and by compressed
    size. The third lets calibration add a bias of a few bytes, which dominates for very short texts.
    """
    chunked_texts = list(map(_pieces, texts))
    sizes = [
        [
            [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for chunks in chunked_texts
            ]
            for compressor in pair
        ]
        for pair in compressor_pairs
    ]
    bad, good = np.array(sizes, float).transpose(1, 0, 2)
    raw_sizes = np.array([len(text) + 1 for text in texts])
    return np.stack(
        [(bad - good) / raw_sizes, (bad - good) / (bad + good), 1 / (bad + good)],
        axis=-1,
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Quality model consisting of per-fold (bad, good) dictionaries and calibration weights."""

    dictionaries: list[tuple[bytes, bytes]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        rows_per_class: int = 10_000,
        sample_bytes: int = 24 << 20,
    ) -> QualityClassifier:
        """Train on the documents that ``labels`` marks 1 (good) or 0 (bad) in ``label_col``.

        The sample is capped at ``rows_per_class`` IDs per class and ``sample_bytes`` in total,
        without truncating texts. Other label values and IDs with conflicting labels are ignored,
        and texts are deduplicated. With only one class, all scores are biased towards that class;
        with no labels, every score is 0.5.
        """
        sample = sample_labelled_documents(docs, labels, label_col, rows_per_class)
        doc_sizes = sample.groupBy("doc_id").agg(
            F.sum(F.octet_length("text") + 1).alias("size")
        )
        sampling_window = Window.orderBy(seeded_hash("labelled", "doc_id"), "doc_id")
        within_budget = (
            doc_sizes.filter(F.col("size") <= sample_bytes // N_FOLDS)
            .select("doc_id", F.sum("size").over(sampling_window).alias("used"))
            .filter(F.col("used") <= sample_bytes)
        )
        training_docs = sample.join(F.broadcast(within_budget), "doc_id", "semi")
        examples = sorted(
            {(row.text.encode(), row.label) for row in training_docs.collect()}
        )
        return cls.from_examples(
            [text for text, _ in examples], [label for _, label in examples]
        )

    @classmethod
    def from_examples(cls, texts: list[bytes], labels: list[int]) -> QualityClassifier:
        """Train the dictionaries and fit the calibration weights on an in-memory sample."""
        classes = np.array(labels, int)
        # Near-duplicates usually share a suffix, so hashing it assigns them to the same fold.
        folds = np.array([zlib.crc32(text[-24:]) % N_FOLDS for text in texts], int)

        def train_on_fold(fold: int, label: int) -> bytes:
            indices = np.flatnonzero((folds == fold) & (classes == label))
            return _train_dictionary(
                sorted((texts[index] for index in indices), key=zlib.crc32)
            )

        dictionaries = [
            (train_on_fold(fold, 0), train_on_fold(fold, 1)) for fold in range(N_FOLDS)
        ]
        fold_features = _compression_features(
            [list(map(_make_compressor, pair)) for pair in dictionaries], texts
        )
        out_of_fold = folds != np.arange(N_FOLDS)[:, None]
        features = (fold_features * out_of_fold[..., None]).sum(axis=0) / (N_FOLDS - 1)
        return cls(dictionaries, fit_platt_scaling(features, classes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, returning ``doc_id``, ``score`` and ``saving``.

        ``score`` is the probability that the text as a whole is good. ``saving`` is the bytes saved
        by the good dictionaries relative to the bad ones, per byte of text. Null text is treated as
        empty. Rows with a null ``doc_id`` are dropped, duplicate rows are each scored, and other
        columns are ignored. Does not shuffle.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressor_pairs = [
                list(map(_make_compressor, pair)) for pair in self.dictionaries
            ]
            for batch in slice_batches(batches):
                texts = batch["text"].cast(pa.binary()).to_pylist()
                features = _compression_features(compressor_pairs, texts).mean(axis=0)
                scores = predict_probability(features, self.weights)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "saving": features[:, 0],
                    }
                )

        return document_texts(docs).mapInArrow(
            score_batches, "doc_id long, score double, saving double"
        )
