import os
import zlib

import numpy as np
import pyarrow as pa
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
from twofold.llm.quality import QualityClassifier
from twofold.llm.queries import quality_scores, toxicity_scores
from twofold.llm.toxicity import ToxicityClassifier, maximal_segments
from twofold.llm.words import Words
from twofold.runtime import create_local_dataframe
from twofold.sources.tables import read_table

# Synthetic placeholders for toxic words.
INSULT = "Blorx, you zzyrk"
CLASSIFIERS = [QualityClassifier, ToxicityClassifier]


def make_labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, mark int")


def best_segments(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    i, j = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[i:j]) <= 0:
        return []
    segment = (offset + i, offset + j, sum(scores[i:j]))
    return [
        *best_segments(scores[:i], offset),
        segment,
        *best_segments(scores[j:], offset + j),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, int)) == best_segments(scores)


def test_words_ignore_case_and_punctuation_and_respect_document_boundaries():
    tokens = Words.of(pa.array(["Éclair—ÉCLAIR, éclairs", "", "eclair", "漢字 ab"]))
    hashes = tokens.hashes().tolist()
    assert tokens.bounds.tolist() == [0, 3, 3, 4, 7]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 6
    assert len(set(tokens.hashes(4)[:3])) == 1


def test_detects_toxic_passages_anywhere_in_long_text(spark):
    texts = [
        f"{generate_text(n, 60)} {INSULT * (n % 4 == 0)} {generate_text(-n, 60)}"
        for n in range(400)
    ]
    texts += [f"{n} {generate_text('copied', 30)} {INSULT}" for n in range(40)]
    labels = make_labels(
        spark, [(n, int(INSULT in text)) for n, text in enumerate(texts)]
    )
    classifier = ToxicityClassifier.fit(make_documents(spark, texts), labels, "mark")
    clean = generate_text("long", 50_000)
    toxic = f"{clean} {INSULT} {clean} {INSULT.upper()}"
    rows = collect_sorted(
        classifier.score(
            make_documents(spark, [toxic, clean, "", generate_text("copied", 30)])
        )
    )
    assert [toxic[p["start"] : p["stop"]] for p in rows[0]["passages"]] == [
        INSULT,
        INSULT.upper(),
    ]
    assert rows[0]["score"] > 0.9
    assert rows[1]["score"] == rows[2]["score"] == rows[3]["score"] < 0.1


def test_learns_stem_only_when_variants_occur_in_multiple_documents(spark):
    def make_variant_text(stem, seed):
        return " ".join(
            f"{stem}{seed}{n} {generate_text(f'{stem}{seed}{n}', 9)}" for n in range(6)
        )

    toxic = [make_variant_text("zzyrkk", n) for n in range(3)]
    toxic[0] += " " + make_variant_text("serial", 0)
    texts = [*toxic, *(generate_text(n) for n in range(30))]
    labels = make_labels(spark, [(n, int(n < len(toxic))) for n in range(len(texts))])
    classifier = ToxicityClassifier.fit(make_documents(spark, texts), labels, "mark")
    test_docs = make_documents(
        spark,
        [
            make_variant_text("zzyrkk", 9),
            make_variant_text("serial", 9),
            generate_text("clean"),
        ],
    )
    assert [
        row["score"] >= 0.3 for row in collect_sorted(classifier.score(test_docs))
    ] == [True, False, False]


def test_label_noise_does_not_cause_false_positive_on_single_match(spark):
    def make_text(n, n_insults):
        return " blorx ".join(
            generate_text(f"{n} {part}", 10) for part in range(n_insults + 1)
        )

    def make_padded_text(n, n_insults):
        return f"{make_text(n, n_insults)} {generate_text(n, 90 - 10 * n_insults)}"

    insult_counts = [4 + n % 5 if n % 4 == 0 else int(n % 25 == 1) for n in range(600)]
    labels = make_labels(
        spark,
        [(n, int(count > 1 or n % 50 == 3)) for n, count in enumerate(insult_counts)],
    )
    docs = make_documents(
        spark, [make_padded_text(n, count) for n, count in enumerate(insult_counts)]
    )
    classifier = ToxicityClassifier.fit(docs, labels, "mark")
    test_docs = make_documents(
        spark, [make_padded_text(-1, count) for count in (0, 1, 5, 8)]
    )
    scores = [row["score"] for row in collect_sorted(classifier.score(test_docs))]
    assert scores == sorted(scores) and scores[1] < 0.15 and scores[2] > 0.9


def test_quality_score_uses_full_text(spark):
    def make_low_quality_text(seed, count=100):
        return "!!! ".join(words(seed, count)).upper()

    texts = [
        generate_text(n) if n % 3 else make_low_quality_text(n) for n in range(300)
    ]
    labels = make_labels(spark, [(n, int(n % 3 > 0)) for n in range(300)])
    classifier = QualityClassifier.fit(
        make_documents(spark, texts), labels, "mark", sample_bytes=150_000
    )
    test_texts = [
        generate_text("a"),
        make_low_quality_text("b"),
        generate_text("c", 9000),
        generate_text("d", 300) + make_low_quality_text("e", 9000),
    ]
    scores = [
        row["score"]
        for row in collect_sorted(classifier.score(make_documents(spark, test_texts)))
    ]
    assert [score > 0.5 for score in scores] == [True, False, True, False]


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_edge_case_rows_and_labels_produce_valid_scores(spark, kind):
    ids = [*range(len(EDGE_CASE_TEXTS)), 6, None]
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[6], "no id"], ids)
    labels = make_labels(
        spark, [(n, n % 2) for n in range(12)] + [(2, 1), (3, 1), (12, None), (13, 7)]
    )
    rows = collect_sorted(kind.fit(docs, labels, "mark").score(docs))
    assert [row["doc_id"] for row in rows] == sorted(ids[:-1])
    assert all(0 < row["score"] < 1 for row in rows)
    assert rows[0]["score"] == rows[1]["score"] and rows[6] == rows[7]
    single_class_scores = kind.fit(docs, labels.filter("mark = 1"), "mark").score(docs)
    assert all(row["score"] > 0.5 for row in collect_sorted(single_class_scores))


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_empty_tables(spark, kind):
    classifier = kind.fit(make_documents(spark, []), make_labels(spark, []), "mark")
    assert classifier.score(make_documents(spark, [])).count() == 0
    assert classifier.score(make_documents(spark, ["any text"])).first().score == 0.5


@pytest.mark.parametrize(
    "query, column, n_folds, fold",
    [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 4, 2)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, column, n_folds, fold
):
    # The smallest scale factor with more than a few labelled examples of each language's toxic words.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    true_labels = {row["doc_id"]: row[column] for row in collect_sorted(labels)}
    rows = collect_sorted(query(spark, data_dir))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % n_folds == fold)
        for r in rows
    )
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.97
    )

    flipped_label_expr = f"if(crc32(string(doc_id)) % {n_folds} = {fold}, 1 - {column}, {column}) AS {column}"
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_sorted(query(spark, str(tmp_path))) == rows
