import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, generate_text
from twofold.llm.chat import format_conversations, extract_loss_texts, parse_turns
from twofold.llm.queries import chat_digests
from twofold.runtime import create_local_dataframe
from twofold.sources.tables import read_table


# All conversations built here are synthetic test data.
def make_conversations(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "0 AS rows", "0 AS page", "0 AS formatted")


def test_merges_consecutive_same_role_rows_into_one_turn(spark):
    rows = [
        (1, None, None, "last"),
        (1, 2, "assistant", r"é </turn> <\text>"),
        (1, 2, "assistant", None),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 0, "user", "a < b"),
        (None, 0, "user", "no conversation"),
    ]
    (result,) = format_conversations(make_conversations(spark, rows)).collect()
    assert result.formatted == (
        "<turn>user<text>a < b<text>b<text>b</turn>\n"
        "<turn>assistant<text><text>é <\\/turn> <\\\\text></turn>\n"
        "<turn><text>last</turn>\n"
    )
    loss_texts = [
        result.formatted.encode()[start:stop].decode()
        for start, stop in result.loss_spans
    ]
    assert loss_texts == ["", r"é <\/turn> <\\text>"]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        ">",
        "\\",
        "/",
        "turn",
        "text",
        "<turn>",
        "</turn>\n",
        "<text>",
        "$1",
        "😀",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(0, 100_000),
        "<" + "\\" * 50_000 + "turn>",
    ]
    texts += [generate_fuzz_text() for _ in range(3000)]
    roles = [rng.choice(["user", "assistant", generate_fuzz_text()]) for _ in texts]
    rows = [
        (min(n // 7, 300), n, role, text)
        for n, (role, text) in enumerate(zip(roles, texts))
    ]
    formatted_df = format_conversations(
        make_conversations(spark, rng.sample(rows, len(rows)))
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    actual = collect_sorted(parsed_df, "conv_id")
    assert [tuple(turn.values()) for row in actual for turn in row["turns"]] == [
        r[2:] for r in rows
    ]
    assert [t for row in actual for t in row["loss"]] == [
        r[3] for r in rows if r[2] == "assistant"
    ]


def test_concatenated_pages_match_unpaginated_output(spark):
    df = make_conversations(
        spark, [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(50)]
    )
    pages = collect_sorted(format_conversations(df, turns_per_page=8), "page")
    assert len(pages) == 7
    assert (
        "".join(page["formatted"] for page in pages)
        == format_conversations(df).first()[2]
    )


def test_preserves_turns_across_page_boundaries(spark):
    rng = random.Random(1)
    turns = [*range(60), None]
    roles = ["user", "assistant", "assistant", None]
    rows = [
        (n % 2, rng.choice(turns), rng.choice(roles), f"é{n}<text>") for n in range(90)
    ]

    def format_and_collect(**kwargs):
        loss = extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
        formatted_df = format_conversations(make_conversations(spark, rows), **kwargs)
        pages = (
            formatted_df.withColumn("loss", loss).orderBy("conv_id", "page").collect()
        )
        return "".join(page.formatted for page in pages), [
            t for page in pages for t in page.loss
        ]

    assert (
        format_and_collect(turns_per_page=1)
        == format_and_collect(turns_per_page=7)
        == format_and_collect()
    )


def test_long_conversation_is_not_truncated(spark):
    df = spark.range(200_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 4 = 0, 'user', 'assistant') AS role",
        "'é' AS text",
    )
    (digest,) = chat_digests(df).collect()
    assert (digest.n_turns, digest.loss_chars) == (200_000, 150_000)


def test_chat_digests_paginates_long_conversations(spark, monkeypatch):
    # Synthetic turns, with same-role runs and markers on both sides of page boundaries.
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "<turn>", None]
    rows = [
        (1, n, rng.choice(roles), rng.choice([f"é{n}</turn>", None]))
        for n in range(300)
    ]
    rows += [(1, None, "user", "last"), (2, 0, "user", "a"), (2, 99, "assistant", "b")]
    df = make_conversations(
        spark, rows + [(None, n, "user", "no conversation") for n in range(9)]
    )
    expected = collect_sorted(chat_digests(df), "conv_id")
    formatted_dfs = []

    def format_spy(*args, **kwargs):
        formatted_dfs.append(format_conversations(*args, **kwargs))
        return formatted_dfs[-1]

    monkeypatch.setattr("twofold.llm.queries.format_conversations", format_spy)
    assert collect_sorted(chat_digests(df, turns_per_page=7), "conv_id") == expected
    assert (
        max(
            p.formatted.count("<text>")
            for pages in formatted_dfs
            for p in pages.collect()
        )
        == 7
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_conversations(spark, [])).count() == 0


def test_digests_match_reference_without_python_udfs(spark, small_tables):
    df = read_table(spark, small_tables, "conversations")
    digests = chat_digests(df)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert plan.count("Exchange") == 1
    grouped = groupby(df.orderBy("conv_id", "turn").collect(), lambda row: row.conv_id)
    expected = [list(rows) for _, rows in grouped]
    for actual, rows in zip(collect_sorted(digests, "conv_id"), expected, strict=True):
        transcript = "".join(f"{row.role}\n{row.text}\n" for row in rows)
        loss_text = "".join(row.text for row in rows if row.role == "assistant")
        assert (actual["n_turns"], actual["loss_chars"]) == (len(rows), len(loss_text))
        assert actual["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
        assert actual["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()
