import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    words,
)
from twofold.errors import InputError
from twofold.llm import queries
from twofold.llm.pieces import PieceModel, decode_documents, encode_documents
from twofold.llm.token_counts import (
    PrefixCounter,
    prefix_token_counts,
    token_count_at,
    truncate,
)
from twofold.runtime import create_local_dataframe
from twofold.sources.tables import read_table

LONG_TEXTS = [
    "a" * 100_001,
    " " * 5000,
    "=-" * 9000,
    "".join(words(0, 20_000)),
    generate_text(1, 50_000),
]
FRAGMENTS = [*"aetrslv' \n.-=▁İΣé1漢😀̣́가", "the", "ing", "<|endoftext|>"]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module")
def pieces():
    path = queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    return PieceModel(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def counters():
    path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    reference = Tokenizer.from_file(path)
    return PrefixCounter(path), lambda text: len(
        reference.encode(text, add_special_tokens=False)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_encode_matches_sentencepiece(pieces, texts):
    model, reference = pieces
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(reference.encode, texts)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 35, 259, 28705]) | st.integers(0, 31_999))
    )
)
def test_decode_matches_sentencepiece(pieces, ids):
    model, reference = pieces
    decoded = model.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(row) for row in ids]


def test_round_trip_matches_sentencepiece_on_edge_case_and_long_texts(spark, pieces):
    model, reference = pieces
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, LONG_TEXTS[-1]]
    docs_df = make_documents(
        spark, [*texts, "no id"], [*range(len(texts) - 1), len(texts) - 2, None]
    )
    encoded_df = encode_documents(docs_df, model)
    expected = [reference.encode(t or "") for t in texts]
    assert [row["ids"] for row in collect_sorted(encoded_df)] == expected
    decoded = collect_sorted(decode_documents(encoded_df, model))
    assert [row["text"] for row in decoded] == [
        reference.decode(ids) for ids in expected
    ]


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, pieces):
    model, reference = pieces
    ids_df = create_local_dataframe(
        spark, [(0, None), (1, [None, 272])], "doc_id long, ids array<int>"
    )
    decoded = collect_sorted(decode_documents(ids_df, model))
    assert [row["text"] for row in decoded] == ["", reference.decode(272)]
    with pytest.raises(InputError):
        model.decode(pa.array([[32_000]]))


@settings(max_examples=1000, deadline=None)
@given(TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_prefix_counts_match_reference_tokenizer(counters, text):
    counter, reference_count = counters
    assert counter.prefix_counts(text).tolist() == [
        reference_count(text[:n]) for n in range(len(text) + 1)
    ]


def test_counts_tokens_in_edge_case_and_long_texts(spark, counters):
    counter, reference_count = counters
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, " a".join(all_chars), "twice", "twice"]
    docs_df = make_documents(
        spark, [*texts, "no id"], [*range(len(texts) - 1), len(texts) - 2, None]
    )
    counts_df = prefix_token_counts(docs_df, counter)
    rows = collect_sorted(
        counts_df.select(
            "doc_id", token_count_at().alias("all"), token_count_at(9).alias("nine")
        )
    )
    expected = [
        (reference_count(text or ""), reference_count((text or "")[:9]))
        for text in texts
    ]
    assert [(row["all"], row["nine"]) for row in rows] == expected


@pytest.mark.parametrize("budget", [0, 1, 6])
def test_truncate_keeps_longest_prefix_within_token_budget(spark, counters, budget):
    counter, reference_count = counters
    texts = [*EDGE_CASE_TEXTS[1:], "international relations"]
    rows = collect_sorted(
        truncate(prefix_token_counts(make_documents(spark, texts), counter), budget)
    )
    for row, text in zip(rows, texts, strict=True):
        prefix_len = max(
            n for n in range(len(text) + 1) if reference_count(text[:n]) <= budget
        )
        assert (row["text"], row["n_tokens"]) == (
            text[:prefix_len],
            reference_count(text[:prefix_len]),
        )


def test_empty_input_returns_no_rows(spark, pieces, counters):
    assert encode_documents(make_documents(spark, []), pieces[0]).count() == 0
    assert prefix_token_counts(make_documents(spark, []), counters[0]).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(InputError):
        PrefixCounter(queries.resolve_tokenizer_path("byte_bpe_50k.json"))


def test_reports_match_reference_tokenizers(spark, medium_tables, pieces, counters):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_sorted(read_table(spark, medium_tables, "documents"))
    round_trip_rows = collect_sorted(queries.piece_round_trip(spark, medium_tables))
    count_rows = collect_sorted(queries.token_counts(spark, medium_tables))
    for doc, round_trip_row, count_row in zip(
        docs, round_trip_rows, count_rows, strict=True
    ):
        ids = pieces[1].encode(doc["text"])
        n_tokens = counters[1](doc["text"])
        digests = sha256_hex(",".join(map(str, ids))), sha256_hex(pieces[1].decode(ids))
        assert tuple(round_trip_row.values()) == (doc["doc_id"], len(ids), *digests)
        assert list(count_row.values())[1:4] == [
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 2048,
        ]
