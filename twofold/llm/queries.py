"""Queries that run the corpus operators on a directory of tables and return summary reports."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.llm.chat import format_conversations, extract_loss_texts, parse_turns
from twofold.llm.contamination import find_leaks
from twofold.llm.neighbours import GraphIndex
from twofold.llm.pieces import PieceModel, encode_documents
from twofold.llm.quality import QualityClassifier
from twofold.llm.repeats import remove_repeats
from twofold.llm.simhash import near_duplicate_groups
from twofold.llm.token_counts import (
    PrefixCounter,
    max_prefix_length,
    prefix_token_counts,
    token_count_at,
)
from twofold.llm.toxicity import ToxicityClassifier
from twofold.llm.warc import read_records, write_archive
from twofold.operators.joins import skew_join, broadcast_if_small
from twofold.runtime import materialize, output_folder, spread
from twofold.sources.tables import read_table

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 2048
TURNS_PER_PAGE = 1024
PASSAGE_WORDS = 51
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, first_id, NULL) AS refers_to
FROM payloads
"""


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, extra_col: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, extra_col
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and report removal statistics per document.

    The last two columns measure repeated passages of over 50 words, whether or not removed.
    """
    return remove_repeats(
        _read_documents(spark, data_dir), passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "bigint(size(passages)) AS n_passages",
        "aggregate(passages, 0L, (total, p) -> total + p.stop - p.start) AS n_passage_bytes",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC files, then read them back and return record metadata."""
    archive_dir = output_folder(spark, out_dir, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(
        read_records(spark, archive_dir).drop("payload", "url", "date")
    )
    referenced_ids = records.selectExpr("refers_to AS record_id").distinct()
    originals = records.join(referenced_ids, "record_id", "semi").selectExpr(
        "record_id AS target", "page_id AS refers_to"
    )
    output_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    revisits = records.filter("refers_to IS NOT NULL").withColumnRenamed(
        "refers_to", "target"
    )
    resolved = skew_join(
        revisits, materialize(originals.distinct()), ["target"], "left"
    )
    return resolved.select(*output_cols, "refers_to").unionByName(
        records.filter("refers_to IS NULL").select(output_cols),
        allowMissingColumns=True,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each ID divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compression-based quality score per document, holding out a third of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        classifier.score(docs), held_out, QUALITY_THRESHOLD, "saving"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxic passages, holding out a quarter of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = ToxicityClassifier.fit(docs, labels).score(docs)
    return _select_predictions(scored, held_out, TOXICITY_THRESHOLD, "passages")


def _round_trip_conversations(
    turns: DataFrame, turns_per_page: int | None = None
) -> DataFrame:
    """Format conversations, then parse each page back into its turns and loss-span text."""
    parseable_text = (
        F.concat("open_turn", "formatted") if turns_per_page else F.col("formatted")
    )
    pages = format_conversations(turns, turns_per_page=turns_per_page).select(
        "conv_id",
        "page",
        parse_turns(parseable_text).alias("turns"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    listing_expr = r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS listing"
    return pages.selectExpr(
        "* EXCEPT (turns)", "bigint(size(turns)) AS n_turns", listing_expr
    )


def _compute_digests(conversations: DataFrame) -> DataFrame:
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listing, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def chat_digests(turns: DataFrame, turns_per_page: int | None = None) -> DataFrame:
    """Format conversations, parse them back, and hash the resulting turns and loss-span text.

    Conversations with more than ``turns_per_page`` rows are split into pages that are sorted,
    formatted and parsed in parallel. Pages are only reassembled for SHA-256, which needs ordered
    input. The text of all other conversations is shuffled only once.
    """
    if not turns_per_page:
        return _compute_digests(_round_trip_conversations(turns))
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_page).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return chat_digests(turns)
    long_conv_ids = broadcast_if_small(long_conv_ids)
    pages = _round_trip_conversations(
        turns.join(long_conv_ids, "conv_id", "semi"), turns_per_page
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", "listing", "loss")))
    long_conversations = pages.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_pages[name], "").alias(name)
            for name in ("listing", "loss")
        ),
    )
    return chat_digests(turns.join(long_conv_ids, "conv_id", "anti")).union(
        _compute_digests(long_conversations)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a verbatim or paraphrased benchmark item, with match evidence."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash the IDs and decoded text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return encode_documents(
        _read_documents(spark, data_dir), model, decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 2."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit in a 2,048-token context window."""
    counter = PrefixCounter(resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir))
    return prefix_token_counts(_read_documents(spark, data_dir), counter).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count_at().cast("long").alias("n_tokens"),
        (token_count_at() > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )
