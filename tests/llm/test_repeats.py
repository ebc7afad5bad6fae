import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    words,
)
from twofold.errors import InputError
from twofold.llm.queries import repeated_strings
from twofold.llm.repeats import remove_repeats, strip_repeats_from_text
from twofold.llm.suffix_array import common_prefix_lengths, sort_suffixes
from twofold.sources.tables import read_table


def brute_force_dedup(texts, size):
    """Yield each text's removed spans and remaining bytes by counting all ``size``-byte windows."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + size] for c in contents for i in range(len(c) - size + 1)
    )
    for content in contents:
        removed = np.zeros(len(content) + 1, bool)
        for i in range(len(content) - size + 1):
            if counts[content[i : i + size]] > 1:
                removed[i : i + size] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2).tolist()
        yield spans, np.frombuffer(content, np.uint8)[~removed[:-1]].tobytes()


def brute_force_passages(texts, size):
    """Yield each text's byte spans covered by duplicate n-grams of ``size`` words."""
    contents = [(text or "").encode() for text in texts]
    ngrams_by_doc = [list(zip(*(c.split()[i:] for i in range(size)))) for c in contents]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for content, ngrams in zip(contents, ngrams_by_doc):
        covered = np.zeros(len(content) + 1, bool)
        word_matches = list(re.finditer(rb"\S+", content))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                covered[word_matches[i].start() : word_matches[i + size - 1].end()] = (
                    True
                )
        yield np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()


def assert_matches_brute_force(spark, texts, size):
    rows = collect_sorted(remove_repeats(make_documents(spark, texts), size))
    actual = [
        ([list(span.values()) for span in row["spans"]], row["kept"]) for row in rows
    ]
    assert actual == list(brute_force_dedup(texts, size))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans())),
    st.integers(1, 9),
)
def test_suffix_array_is_sorted_and_lcp_lengths_are_exact(flagged_bytes, depth):
    content = np.array([byte for byte, _ in flagged_bytes], np.uint8)
    mask = np.array([flag for _, flag in flagged_bytes], bool)
    order = sort_suffixes(content, mask, depth)
    keys = [(content.tobytes() + b"\xff" * depth)[i : i + depth] for i in order]
    assert sorted(order) == np.flatnonzero(mask).tolist() and keys == sorted(keys)
    expected = [
        sum(a[:n] == b[:n] for n in range(1, depth + 1)) for a, b in zip(keys, keys[1:])
    ]
    assert common_prefix_lengths(content, order, depth).tolist() == expected


@pytest.mark.parametrize("size", [5, 400])
def test_dedup_matches_brute_force(spark, size):
    passage = generate_text("passage", 90)
    ascii_text = "".join(words(1, 300)).encode().hex()
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(n)} {passage} {generate_text(-n)}" for n in range(1, 4)],
        *[generate_text("copied")] * 3,
        f"{generate_text(7)} and again {generate_text(7)}",
        *[f"<{ascii_text[:399]}>", f"[{ascii_text[:399]}]"],
        *[f"<{ascii_text[500:900]}>", f"[{ascii_text[500:900]}]"],
        *[ascii_text[1000:1250], ascii_text[1250:1500], ascii_text[1000:1500]],
        *[
            "x" * 400,
            "y" * 401,
            "abc" * 30_000,
            generate_text("long", 30_000) + passage,
        ],
    ]
    assert_matches_brute_force(spark, texts, size)


def test_skewed_anchors_are_split_without_missing_duplicates(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("twofold.llm.repeats.SHARD_BYTES", 600)
    base = words("base", 40)
    texts = [
        " ".join([*base[: n % 40], str(n // 2), *base[n % 39 :]]) for n in range(200)
    ]
    assert_matches_brute_force(spark, texts, 10)


def test_finds_rare_duplicate_contexts_around_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr("twofold.llm.repeats.SHARD_BYTES", 8000)
    passage = generate_text("passage", 60)
    assert_matches_brute_force(
        spark,
        [
            f"{generate_text(n % 170, 50)} {passage} {generate_text(-n, 50)}"
            for n in range(200)
        ],
        400,
    )


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark):
    shared = "0123456789"
    texts = [
        f"aé{shared}€b",
        f"cĩ{shared}₭d",
        shared,
        None,
        "",
        "same row twice",
        "same row twice",
    ]
    docs_df = make_documents(spark, [*texts, "no id"], [0, 1, 2, 3, 4, 5, 5, None])
    stripped_df = strip_repeats_from_text(docs_df, 10)
    assert stripped_df.dtypes == docs_df.dtypes
    assert [
        (row["doc_id"], row["text"], row["row"]) for row in collect_sorted(stripped_df)
    ] == [
        (0, "ab", "other"),
        (1, "cd", "other"),
        (3, None, "other"),
        (4, "", "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_repeated_strings_report_matches_brute_force(spark, small_tables):
    texts = [
        row["text"]
        for row in collect_sorted(read_table(spark, small_tables, "documents"))
    ]
    rows = collect_sorted(repeated_strings(spark, small_tables))
    for row, text, (spans, kept_bytes) in zip(
        rows, texts, brute_force_dedup(texts, 400), strict=True
    ):
        assert (
            row["n_bytes"] == len(text.encode()) == row["n_removed"] + len(kept_bytes)
        )
        assert row["n_spans"] == len(spans)
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()


def test_report_counts_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    # Synthetic passages of 51 and 50 words, both well under 400 bytes.
    long, short = (
        " ".join(f"{c}{n}" for n in range(size)) for c, size in [("é", 51), ("w", 50)]
    )
    spaced = long.replace(" ", " \n")
    texts = [
        f"a {long} b",
        f"c {spaced} d {long}",
        f"e {short} f",
        f"g {short} h",
        "y" * 401,
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted(repeated_strings(spark, str(tmp_path)))
    assert [(row["n_passages"], row["n_passage_bytes"]) for row in rows] == [
        (1, len(long.encode())),
        (2, len((spaced + long).encode())),
        *[(0, 0)] * 4,
    ]
    assert [row["n_removed"] for row in rows] == [0, 0, 0, 0, 401, 0]
    assert rows[0]["kept_sha256"] == hashlib.sha256(texts[0].encode()).hexdigest()


def test_passages_match_brute_force_and_do_not_affect_dedup(spark, as_if_large):
    passage = words("passage", 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(n)} {sep.join(passage)} {generate_text(-n)}"
            for n, sep in enumerate(" \n\t", 1)
        ],
        *[" ".join(passage[:7]), " ".join(passage[7:]), "a " * 8, "b " * 9, "y" * 401],
        *[generate_text("same row twice")] * 2,
    ]
    ids = [*range(len(texts) - 1), len(texts) - 2]
    rows = collect_sorted(
        remove_repeats(make_documents(spark, texts, ids), passage_words=8)
    )
    passages = [[list(span.values()) for span in row["passages"]] for row in rows]
    dedup_results = [
        ([list(span.values()) for span in row["spans"]], row["kept"]) for row in rows
    ]
    assert passages == list(brute_force_passages(texts, 8))
    assert dedup_results == list(brute_force_dedup(texts, 400))


def test_rejects_passage_words_below_two(spark):
    with pytest.raises(InputError, match="passage_words"):
        remove_repeats(make_documents(spark, []), passage_words=1)
