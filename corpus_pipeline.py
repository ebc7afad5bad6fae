"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, regardless of their names. Every stage treats null text as empty, drops rows with a null
``doc_id``, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twofold.llm.contamination import find_leaks
from twofold.llm.pieces import PieceModel, encode_documents
from twofold.llm.quality import QualityClassifier
from twofold.llm.queries import (
    QUALITY_THRESHOLD,
    PASSAGE_WORDS,
    PIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from twofold.llm.repeats import strip_repeats_from_text
from twofold.llm.simhash import near_duplicate_groups
from twofold.operators.joins import broadcast_if_small
from twofold.runtime import materialize, output_folder, spread
from twofold.sources.tables import read_table


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(materialize(excluded_docs.select("doc_id")))
    return docs.filter("doc_id IS NOT NULL").join(excluded_ids, "doc_id", "anti")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression classifier fitted on ``labels``.

    Documents scoring exactly 0.5 (e.g. when none are labelled) are kept. Rows with the same
    ``doc_id`` are kept or dropped together.
    """
    classifier = QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_documents(
        docs, classifier.score(spread(docs)).filter(F.col("score") < QUALITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash group, deduplicated to a single row."""
    duplicate_ids = materialize(
        near_duplicate_groups(spread(docs))
        .groupBy("doc_id")
        .agg(
            F.expr("any(doc_id = component_id) AS stays"),
            F.expr("count(*) > 1 AS repeated"),
        )
        .filter("repeated OR NOT stays")
    )
    unique_docs = _exclude_documents(docs, duplicate_ids)
    ids_to_deduplicate = duplicate_ids.filter("stays").select("doc_id")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(broadcast_if_small(ids_to_deduplicate), "doc_id", "semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked_docs = duplicate_docs.select(
        F.struct("*").alias("row"), row_number.alias("copy")
    )
    return unique_docs.union(ranked_docs.filter("copy = 1").select("row.*"))


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 400-byte substrings and passages of over 50 words that occur more than once.

    Documents left empty are dropped, and ``n_chars`` is recomputed if present. Duplicate rows
    also count as repeated occurrences.
    """
    stripped_docs = strip_repeats_from_text(spread(docs), min_words=PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return stripped_docs
    return stripped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a verbatim or paraphrased ``benchmark`` item."""
    return _exclude_documents(
        docs, find_leaks(spread(docs), read_table(spark, sf_dir, "benchmark"))
    )


def encode_sentencepiece(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize each row with SentencePiece and return its token ``ids`` and decoded ``text``."""
    encoded = encode_documents(
        spread(docs), PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE)), decoded=True
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded AS text"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_sentencepiece),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next to read."""
    output_path = output_folder(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
