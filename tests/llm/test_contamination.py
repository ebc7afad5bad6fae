import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, generate_text, words
from twofold.llm.contamination import lcs_length, find_leaks
from twofold.llm.queries import benchmark_leaks
from twofold.runtime import create_local_dataframe
from twofold.sources.tables import read_table

BENCHMARK_SCHEMA = "item_id long, text string"


def pairs(leaks):
    return sorted((row.doc_id, row.item_id) for row in leaks.collect())


def make_paraphrase(item, seed):
    """Build a synthetic paraphrase: replace a fifth of the words, drop one and swap two."""
    rng, result = random.Random(seed), list(item)
    for index in rng.sample(range(len(item)), len(item) // 5):
        result[index] = words(f"{seed}:{index}", 1)[0]
    del result[rng.randrange(len(result))]
    result[3], result[4] = result[4], result[3]
    return " ".join(result)


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_term in left:
        prev_row, row = row, [0]
        for j, right_term in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_term == right_term
                else max(row[j], prev_row[j + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_recall_of_copies_and_paraphrases_among_many_items(spark):
    items = [words(f"item {n}", 12 + n % 50) for n in range(1000)]
    passages = [", ".join(item).upper() for item in items[:200]]
    passages += [make_paraphrase(items[n], n) for n in range(200, 400)] + [""] * 400
    texts = [
        f"{generate_text(n, n % 97)} {passage} {generate_text(-n, n % 89)}"
        for n, passage in enumerate(passages)
    ]
    benchmark = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    matches = set(pairs(find_leaks(make_documents(spark, texts), benchmark)))
    assert {(n, n) for n in range(200)} <= matches <= {(n, n) for n in range(400)}
    assert len(matches) - 200 >= 0.9 * 200


def test_detects_short_items_in_large_benchmark(spark):
    short_items = [words(f"short {n}", 5 + n % 16) for n in range(640)]
    items = short_items + [words(f"item {n}", 40) for n in range(3600)]
    # The second half are synthetic near-duplicates with one word inserted.
    copies = short_items[:320] + [
        [*item[:3], "xylem", *item[3:]] for item in short_items[320:]
    ]
    texts = [
        " ".join([*words(f"before {n}", n % 47), *copy, *words(f"after {n}", n % 43)])
        for n, copy in enumerate(copies)
    ]
    benchmark = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    matches = pairs(
        find_leaks(make_documents(spark, texts), benchmark).filter("in_order = 1")
    )
    assert matches == [(n, n) for n in range(640)]


def test_detects_verbatim_passage_at_any_offset_in_long_item(spark):
    items = [words("medium", 59), words("long", 600)]
    passages = [(0, items[0][start : start + 25]) for start in range(35)]
    passages += [
        (1, items[1][start : start + size])
        for size in (24, 200)
        for start in range(0, 400, 19)
    ]
    # Synthetic near-duplicates with every sixth word replaced.
    for start in range(100, 124):
        copy = items[1][start : start + 24]
        passages.append(
            (1, ["xylem" if n % 6 == 2 else word for n, word in enumerate(copy)])
        )
    negatives = [items[1][300:312], sorted(items[1][300:324])]
    texts = [
        " ".join(
            [*words(f"before {n}", n % 29), *passage, *words(f"after {n}", n % 31)]
        )
        for n, passage in enumerate([passage for _, passage in passages] + negatives)
    ]
    benchmark = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    matches = pairs(find_leaks(make_documents(spark, texts), benchmark))
    assert matches == [(n, item_id) for n, (item_id, _) in enumerate(passages)]


def test_flags_paraphrased_question_only_when_answer_is_present(spark):
    question = words("question", 30)
    other_question = words("other", 30)
    rows = [
        (1, " ".join(question), "xylem"),
        (2, f"{' '.join(other_question)}\nAnswer: quartz", None),
    ]
    texts = [
        f"{make_paraphrase(item, 0)} {answer}"
        for item, correct_answer in ((question, "xylem"), (other_question, "quartz"))
        for answer in (correct_answer, "unknown")
    ]
    texts += [" ".join(question), " ".join(sorted(question)) + " xylem"]
    benchmark = create_local_dataframe(
        spark, rows, f"{BENCHMARK_SCHEMA}, answer string"
    )
    assert pairs(find_leaks(make_documents(spark, texts), benchmark)) == [
        (0, 1),
        (2, 2),
        (4, 1),
    ]


def test_handles_edge_case_rows_with_sharded_benchmark(spark, monkeypatch):
    monkeypatch.setattr("twofold.llm.contamination.BENCHMARK_BYTES", 3000)
    short = generate_text("short", 8)
    long = generate_text("long", 600)
    rows = [(0, None), (1, ""), (2, "a"), (3, short), (3, short), (4, short), (5, long)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 150_000)} {short}",
        long,
        long,
        short,
    ]
    docs = make_documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 51, 51, None]
    )
    assert pairs(
        find_leaks(docs, create_local_dataframe(spark, rows, BENCHMARK_SCHEMA))
    ) == [(50, 3), (50, 4), (51, 5)]


@pytest.mark.parametrize(
    "texts, items", [([], [(0, generate_text(0))]), ([generate_text(0)], [])]
)
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            make_documents(spark, texts),
            create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_benchmark_leaks_match_brute_force_substring_search(spark, medium_tables):
    def read_normalized_texts(table_name):
        rows = read_table(spark, medium_tables, table_name).collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower()))) for row in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item in items
        if item in text
    ]
    assert expected and pairs(benchmark_leaks(spark, medium_tables)) == sorted(expected)
