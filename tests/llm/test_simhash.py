import re

import numpy as np
import pytest
import xxhash

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    words,
)
from twofold.llm.components import connected_components
from twofold.llm.queries import near_duplicates
from twofold.llm.simhash import find_near_duplicate_pairs, near_duplicate_groups
from twofold.runtime import create_local_dataframe
from twofold.sources.tables import read_table


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints):
    values = np.array(fingerprints, np.uint64)
    is_close = np.tril(np.bitwise_count(values[:, None] ^ values) <= 2, -1)
    return [tuple(pair) for pair in np.argwhere(is_close).tolist()]


def reference_component_roots(n_nodes, edges):
    roots = np.arange(n_nodes)
    for edge in edges:
        low, high = sorted(roots[list(edge)])
        roots[roots == high] = low
    return roots.tolist()


@pytest.mark.parametrize("bound", ["SHARD_SIZE", "MAX_SHARD_SIZE"])
def test_sharded_pair_search_matches_brute_force(spark, monkeypatch, bound):
    monkeypatch.setattr(f"twofold.llm.simhash.{bound}", 100)
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 1500, np.uint64).tolist()
    for n in range(2500):
        bits = rng.integers(0, 64 if n % 2 else 14, 3).tolist()
        flip_mask = sum(1 << bit for bit in set(bits[n % 3 :]))
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints)) if n % 2 else -2] ^ flip_mask
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, enumerate(signed), "node long, fingerprint long"
    )
    expected = brute_force_close_pairs(fingerprints)
    assert len(expected) > 3000
    assert (
        sorted(map(tuple, find_near_duplicate_pairs(fingerprints_df, 2).collect()))
        == expected
    )
    spanning_edges = find_near_duplicate_pairs(
        fingerprints_df, 2, spanning=True
    ).collect()
    assert reference_component_roots(
        len(fingerprints), spanning_edges
    ) == reference_component_roots(len(fingerprints), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = np.random.default_rng(1)
    chain = rng.permutation(200).tolist()
    edges = [*zip(chain, chain[1:]), *((399, n) for n in range(200, 400))]
    edges += rng.integers(400, 900, (300, 2)).tolist()
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert [roots.get(n, n) for n in range(900)] == reference_component_roots(
        900, edges
    )


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, as_if_large):
    base = words("base", 600)
    similar_texts = [" ".join(base[: 600 - 3 * n]) for n in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *similar_texts,
        "A b",
        "a\x0bB",
        "É",
        "é",
        generate_text("long", 70_000),
        *[similar_texts[0]] * 20,
    ]
    ids = [*range(len(texts)), len(texts) - 1, None]
    docs_df = make_documents(spark, [*texts, texts[-1], "no id"], ids)
    *rows, duplicate_row = collect_sorted(near_duplicate_groups(docs_df))
    fingerprints = [reference_simhash(text) for text in texts]
    assert (
        duplicate_row == rows[-1]
        and [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    )
    expected = reference_component_roots(
        len(texts), brute_force_close_pairs(fingerprints)
    )
    assert [row["component_id"] for row in rows] == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_near_duplicates_report_matches_brute_force(spark, small_tables):
    docs = collect_sorted(read_table(spark, small_tables, "documents"))
    fingerprints = [reference_simhash(row["text"]) for row in docs]
    roots = reference_component_roots(len(docs), brute_force_close_pairs(fingerprints))
    assert [
        tuple(row.values())
        for row in collect_sorted(near_duplicates(spark, small_tables))
    ] == [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
        for doc, fingerprint, root in zip(docs, fingerprints, roots)
    ]
