from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.made_up import collect_sorted, make_documents, generate_text, words
from twofold.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from twofold.runtime import create_local_dataframe

BENCHMARK_ITEM = generate_text("item", 30)


def run(spark, data_dir, docs, labels):
    """Run the pipeline and return each stage's output rows."""
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = create_local_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    *intermediate_dfs, _ = (
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    return [collect_sorted(df) for df in (*intermediate_dfs, result)]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = [
        generate_text(n) if n < 100 else "!!! ".join(words(n, 100)).upper()
        for n in range(140)
    ]
    texts[1], texts[2] = generate_text(0), generate_text(0).replace(" ", "\n", 1)
    texts[3:5] = (
        f"{generate_text(3)}.{generate_text('shared')}",
        f"{generate_text(4)},{generate_text('shared')}",
    )
    texts[5] += f" {BENCHMARK_ITEM}"
    labels = [(n, int(n < 100)) for n in range(10, 130)]
    stages = run(spark, tmp_path, make_documents(spark, texts), labels)
    dropped_ids = [
        sorted(set(range(100)) ^ {row["doc_id"] for row in rows}) for rows in stages
    ]
    assert dropped_ids == [[], [1, 2], [1, 2], [1, 2, 5], [1, 2, 5]]
    assert (stages[2][1]["text"], stages[2][1]["n_chars"]) == (
        f"{generate_text(3)}.",
        len(generate_text(3)) + 1,
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    assert [row["ids"] for row in stages[4]] == [
        reference_tokenizer.encode(row["text"]) for row in stages[3]
    ]


def test_all_stages_handle_edge_case_rows(spark, tmp_path, as_if_large):
    texts = [
        None,
        "",
        generate_text(0),
        generate_text(0),
        generate_text(1, 100_000),
        "no id",
    ]
    stages = run(
        spark, tmp_path, make_documents(spark, texts, [0, 1, 2, 2, 3, None]), []
    )
    ids = [[row["doc_id"] for row in rows] for rows in stages]
    assert ids == [[0, 1, 2, 2, 3], *[[0, 2, 3]] * 4]
    assert [row["text"] for row in stages[4]] == ["", texts[2], texts[4]]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, make_documents(spark, []), []) == [[]] * 5


def test_removes_repeated_passages_over_50_words_regardless_of_byte_length_or_whitespace(
    spark,
):
    long = [f"é{n}" for n in range(51)]
    short = [f"w{n}" for n in range(50)]
    texts = [
        f"{generate_text(0)} a {' '.join(long)} b",
        f"c\t{'\n'.join(long)}",
        "  ".join(long),
        f"d {' '.join(short)} extraordinarily",
        f"e {' '.join(short)} extraordinarile",
        " ".join(long[:25]),
        " ".join(long[25:]),
    ]
    stripped_docs = corpus_pipeline.remove_repeated_substrings(
        spark, make_documents(spark, texts), ""
    )
    assert [row["text"] for row in collect_sorted(stripped_docs)] == [
        f"{generate_text(0)} a  b",
        "c\t",
        *texts[3:],
    ]
