"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the smallest hash of
its fixed-width substrings, so identical windows have the same anchor regardless of position.
Consecutive windows usually share an anchor and are grouped into a *segment*. Partitioning segments
by anchor puts all identical windows in the same suffix array, and a segment with a unique anchor
need not have its content shuffled. Anchors only route data; the suffix array detects duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.llm.suffix_array import common_prefix_lengths, sort_suffixes
from twofold.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    eight_byte_view,
    flatten_bytes,
    concat_ranges,
    mix64,
    slice_batches,
    text_or_empty,
)
from twofold.llm.word_codes import CODE_BYTES, encode_words, to_byte_ranges
from twofold.operators.joins import skew_join, broadcast_if_small
from twofold.runtime import materialize, parallelism, release_shuffles
from twofold.sources.scratch import Materializer, scratch_tables

MIN_BYTES = 400
SHARD_BYTES = 256 << 10
_WINDOWS_PER_HASH_BLOCK = 1 << 16
_WINDOWS_PER_SEGMENT = 512
_MAX_BITMAP_WORDS = 1 << 20


def _substring_hashes(content: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes."""
    covered = min(width, 8)
    hashes = mix64(eight_byte_view(content) & np.uint64(256**covered - 1))
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes[: len(content) - width + 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _anchor_runs(content: np.ndarray, min_bytes: int, slack: int) -> Iterator[tuple]:
    """Yield each block's anchor-run start offsets, their anchors, and duplicated candidate hashes."""
    for block_start in range(0, len(content) - min_bytes + 1, _WINDOWS_PER_HASH_BLOCK):
        block = content[
            block_start : block_start + _WINDOWS_PER_HASH_BLOCK + min_bytes - 1
        ]
        hashes = _substring_hashes(block, min_bytes - slack)
        anchors = _sliding_minimum(hashes, slack + 1)
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        candidates = np.sort(hashes[hashes <= anchors[run_starts].max()])
        yield block_start + run_starts, anchors[run_starts], candidates[1:][
            candidates[1:] == candidates[:-1]
        ]


def _find_segments(texts: DataFrame, min_bytes: int, slack: int) -> DataFrame:
    """Locate the segments in each text, using anchors of width ``min_bytes - slack``.

    ``recurs`` flags anchors already known to be duplicated, which can happen within one segment.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content", 4 << 20):
            content, offsets = flatten_bytes(batch["content"])
            if len(content) < min_bytes:
                continue
            blocks = zip(*_anchor_runs(content, min_bytes, slack))
            run_starts, anchors, duplicate_hashes = map(np.concatenate, blocks)
            boundaries = np.sort(
                np.concatenate(
                    [run_starts, offsets, (offsets - min_bytes + 1).clip(min=0)]
                )
            )
            n_segments = -(-np.diff(boundaries) // _WINDOWS_PER_SEGMENT)
            start = np.repeat(
                boundaries[:-1], n_segments
            ) + _WINDOWS_PER_SEGMENT * concat_ranges(0, n_segments)
            size = np.diff(start, append=boundaries[-1]) + min_bytes - 1
            row = np.searchsorted(offsets, start, "right") - 1
            anchor = anchors[np.searchsorted(run_starts, start, "right") - 1]
            columns = {
                "anchor": anchor.view(np.int64),
                "key": batch["key"].take(row),
                "start": start - offsets[row],
                "size": size,
                "recurs": np.isin(anchor, duplicate_hashes)
                | (batch["copies"].to_numpy()[row] > 1),
            }
            yield pa.record_batch(columns).filter(start + size <= offsets[row + 1])

    key_type = dict(texts.dtypes)["key"]
    schema = f"anchor long, key {key_type}, start long, size long, recurs boolean"
    return texts.mapInArrow(segment_batches, schema)


def _prefilter_by_bitmap(texts: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Keep texts whose ``key`` may be in ``filter_keys``, without shuffling the texts.

    Keys are hashed into a bitmap of at most ``_MAX_BITMAP_WORDS`` rows to bound the broadcast size.
    The false positive rate increases as more bits are set.
    """
    bit_index = f"pmod(xxhash64(key), {64 * _MAX_BITMAP_WORDS})"
    word_index = f"{bit_index} DIV 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = filter_keys.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    return texts.join(
        F.broadcast(bitmap),
        F.expr(f"word = {word_index} AND bits & {bit_mask} <> 0"),
        "semi",
    )


def _find_shared_segments(
    texts: DataFrame, segments: DataFrame, store: Materializer
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their content and its digest."""
    anchor_flags = segments.groupBy("anchor").agg(
        F.expr("count(*) > 1 OR any(recurs) AS shared")
    )
    locations = store(
        skew_join(
            segments,
            store(anchor_flags.filter("shared").select("anchor")),
            ["anchor"],
            "semi",
        )
        .groupBy("key")
        .agg(F.expr("collect_set(struct(anchor, start, size)) AS places"))
    )
    extract_expr = "p -> struct(p.anchor, p.start, substring(content, p.start + 1, p.size) AS content)"
    return (
        _prefilter_by_bitmap(texts, locations)
        .join(locations, "key")
        .selectExpr("key", "copies", f"inline(transform(places, {extract_expr}))")
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, never splitting an anchor across batches."""
    pending = []
    for batch in slice_batches(batches, "content", SHARD_BYTES):
        combined = pa.concat_batches([*pending, batch])
        anchors = combined["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        if last_anchor_start:
            yield combined.slice(0, last_anchor_start)
        pending = [combined.slice(last_anchor_start)]
    yield from pending


def _find_repeated_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find runs of repeated windows and of unresolved (``open``) windows per segment ``digest``.

    Adjacent suffix array entries with a common prefix of ``min_bytes`` are the same window. It is
    repeated if its occurrence count, weighted by each segment's ``copies``, exceeds one. Windows in
    a skewed (``crowded``) segment may also occur in another shard, so each distinct one is emitted
    once for a cross-shard search.
    """

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_anchor(batches):
            content, offsets = flatten_bytes(shard["content"])
            byte_to_row = np.repeat(
                np.arange(len(shard), dtype=np.int32), np.diff(offsets)
            )
            is_window, is_repeated, is_unresolved = np.zeros((3, len(content)), bool)
            is_window[concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = (
                True
            )
            suffix_array = sort_suffixes(content, is_window, min_bytes)
            is_group_start = np.append(
                True,
                common_prefix_lengths(content, suffix_array, min_bytes) < min_bytes,
            )
            group_ids = np.cumsum(is_group_start)
            copies = shard["copies"].to_numpy()[byte_to_row[suffix_array]]
            is_repeated[suffix_array] = (np.bincount(group_ids, copies) > 1)[group_ids]
            first_positions = np.minimum.reduceat(
                suffix_array, np.flatnonzero(is_group_start)
            )
            is_unresolved[first_positions] = shard["crowded"].to_numpy(
                zero_copy_only=False
            )[byte_to_row[first_positions]]
            for mask in (is_repeated, is_unresolved):
                start, stop = (
                    np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
                )
                size = stop - start + min_bytes - 1
                unresolved_content = pa.nulls(len(start), pa.binary())
                if mask is is_unresolved:
                    unresolved_content = to_binary_array(
                        content[concat_ranges(start, size)], sizes_to_offsets(size)
                    )
                digest = shard["digest"].take(byte_to_row[start])
                run_offset = start - offsets[byte_to_row[start]]
                yield pa.record_batch(
                    {
                        "digest": digest,
                        "at": run_offset,
                        "size": size,
                        "open": unresolved_content,
                    }
                )

    partitioned = segments.repartition(parallelism(segments.sparkSession), "anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_shards, "digest binary, at long, size long, open binary"
    )


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, slack: int, store: Materializer
) -> DataFrame:
    """Return unmerged ``key, start, stop`` ranges of repeated windows in ``key, content, copies``.

    Identical segments are deduplicated before suffix sorting. An anchor whose distinct segments
    exceed one shard is skewed (``crowded``) and is salted across several shards. Their unresolved
    windows are searched recursively with wider anchors. At maximum width the anchor covers the
    whole window, so no further salting is needed.
    """
    segments = store(_find_segments(texts, min_bytes, slack))
    occurrences = store(_find_shared_segments(texts, segments, store))
    distinct_segments = store(
        occurrences.groupBy("anchor", "digest", "content").agg(
            F.sum("copies").alias("copies")
        )
    )
    n_shards = F.ceil(F.sum(F.length("content")) / SHARD_BYTES).alias("n_shards")
    skewed_anchors = materialize(
        distinct_segments.groupBy("anchor").agg(n_shards).filter("n_shards > 1")
    )
    if slack == 0 or skewed_anchors.isEmpty():
        repeats = _find_repeated_windows(
            distinct_segments.withColumn("crowded", F.lit(False)), min_bytes
        ).drop("open")
    else:
        salted = skew_join(
            distinct_segments, skewed_anchors, ["anchor"], "left"
        ).selectExpr(
            "xxhash64(anchor, pmod(xxhash64(digest), n_shards)) AS anchor",
            *("digest", "content", "copies", "n_shards IS NOT NULL AS crowded"),
        )
        runs = store(_find_repeated_windows(salted, min_bytes))
        unresolved = runs.filter("open IS NOT NULL").selectExpr(
            "struct(digest, at) AS key", "open AS content", "1 AS copies"
        )
        cross_shard_repeats = _find_repeated_ranges(
            unresolved, min_bytes, slack // 8, store
        ).selectExpr("key.digest", "key.at + start AS at", "stop - start AS size")
        repeats = (
            runs.filter("open IS NULL").drop("open").unionByName(cross_shard_repeats)
        )
    repeat_locations = skew_join(
        occurrences.select("digest", "key", "start"), store(repeats), ["digest"]
    )
    return repeat_locations.selectExpr(
        "key", "start + at AS start", "start + at + size AS stop"
    )


def _find_repeated_passages(
    texts: DataFrame, min_words: int, store: Materializer
) -> DataFrame:
    """Run :func:`_find_repeated_ranges` on windows of ``min_words`` words, ignoring spacing."""
    window_bytes = CODE_BYTES * min_words
    encoded_ranges = store(
        _find_repeated_ranges(
            encode_words(texts), window_bytes, window_bytes * 3 // 4, store
        )
        .groupBy("key")
        .agg(F.expr("collect_set(struct(start, stop)) AS coded"))
    )
    matched_texts = _prefilter_by_bitmap(texts, encoded_ranges).join(
        broadcast_if_small(encoded_ranges), "key"
    )
    return to_byte_ranges(matched_texts)


def _text_as_binary() -> Column:
    return text_or_empty("text").cast("binary")


def _document_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash, to distinguish texts that share an ID."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version")
    )


def _validate_sizes(**sizes: int | None) -> None:
    for name, size in sizes.items():
        if size is not None and size < 2:
            raise InputError(f"{name} must be at least 2.")


def _keyed_contents(docs: DataFrame) -> DataFrame:
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        _document_key().alias("key"),
        _text_as_binary().alias("content"),
        F.lit(1).alias("copies"),
    )


def _merge_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent ranges per ``key`` into a sorted array in ``output_col``."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.expr("struct(min(start) AS start, max(stop) AS stop) AS edges"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("edges")).alias(output_col))
    )


def _find_duplicate_spans(
    docs: DataFrame, min_bytes: int, min_words: int | None = None
) -> DataFrame:
    """Return ``key`` and the ``spans`` to remove for each document that contains duplicated text."""
    texts = _keyed_contents(docs)
    with scratch_tables(docs.sparkSession) as store:
        ranges = _find_repeated_ranges(texts, min_bytes, min_bytes * 3 // 4, store)
        if min_words is not None:
            ranges = ranges.union(_find_repeated_passages(texts, min_words, store))
        return materialize(_merge_ranges(ranges, "spans"))


def _with_passages(spans: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    """Find each document's repeated ``passages`` and full outer join them with ``spans``."""
    release_shuffles(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as store:
        passages = _merge_ranges(
            _find_repeated_passages(_keyed_contents(docs), min_words, store), "passages"
        )
        return materialize(spans.join(passages, "key", "full"))


def _attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each input ``row`` with its ``content``, span arrays, and the ``gaps`` between spans."""
    array_exprs = [
        f"coalesce({name}, array()) AS {name}" for name in spans.drop("key").columns
    ]
    gap_bounds = "array_prepend(spans.stop, 0L), array_append(spans.start, bigint(length(content)))"
    gaps_expr = f"zip_with({gap_bounds}, (a, b) -> substring(content, a + 1, b - a))"
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(_document_key().alias("key"), F.struct("*").alias("row"))
        .join(broadcast_if_small(spans), "key", "left")
        .selectExpr("row", "row.text", *array_exprs)
        .withColumn("content", _text_as_binary())
        .withColumn("gaps", F.expr(gaps_expr))
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, passage_words: int | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Returns one row per document: ``doc_id``, ``n_bytes``,
    the maximal removed ``spans`` as half-open UTF-8 byte offsets, and the ``kept`` bytes.

    Byte matching can miss duplicated passages with short words or different whitespace. If
    ``passage_words`` is set, an extra ``passages`` column holds the maximal input spans covered by
    duplicated sequences of that many words. This does not affect ``kept``; use
    :func:`strip_repeats_from_text` to remove them.

    Null text is treated as empty, and rows with a null ``doc_id`` are dropped. Duplicate rows each
    count as an occurrence of their text and are all returned. Other columns are ignored. Empty
    input produces an empty result.
    """
    _validate_sizes(min_bytes=min_bytes, passage_words=passage_words)
    docs = docs.select("doc_id", "text")
    spans = _find_duplicate_spans(docs, min_bytes)
    columns = [
        "bigint(row.doc_id) AS doc_id",
        "bigint(length(content)) AS n_bytes",
        "spans",
        "binary(array_join(CAST(gaps AS array<string>), '')) AS kept",
    ]
    if passage_words is not None:
        spans = _with_passages(spans, docs, passage_words)
        columns.append("passages")
    return _attach_spans(docs, spans).selectExpr(*columns)


def _trim_partial_characters(gap: Column) -> Column:
    """Decode a byte slice of valid UTF-8, dropping incomplete characters at either end."""
    hex_ends = F.hex(F.substring(gap, 1, 3)), F.hex(F.substring(gap, -3, 3))
    # Hex patterns for leading continuation bytes and an incomplete trailing multi-byte sequence.
    patterns = "^([89AB].)*", "([CD].|E.([89AB].)?|F.([89AB].){0,2})$"
    n_leading, n_trailing = (
        F.length(F.unhex(F.regexp_extract(*pair, 0)))
        for pair in zip(hex_ends, patterns)
    )
    return F.substring(gap, n_leading + 1, F.length(gap) - n_leading - n_trailing).cast(
        "string"
    )


def strip_repeats_from_text(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`remove_repeats` from ``text``, preserving all columns.

    Characters split by a span boundary are also removed, and documents whose entire text is removed
    are dropped. Texts without repeats, including nulls, are unchanged.

    If ``min_words`` is set, duplicated sequences of that many words are also removed, regardless of
    byte length. Words are split on ASCII whitespace and compared by 32-bit hash.
    """
    _validate_sizes(min_bytes=min_bytes, min_words=min_words)
    has_no_repeats = F.size("spans") == 0
    remaining_text = F.array_join(F.transform("gaps", _trim_partial_characters), "")
    return (
        _attach_spans(docs, _find_duplicate_spans(docs, min_bytes, min_words))
        .withColumn(
            "text", F.when(has_no_repeats, F.col("text")).otherwise(remaining_text)
        )
        .filter(has_no_repeats | (F.col("text") != ""))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
