"""Synthetic text and DataFrame helpers for tests."""

import random

from twofold.runtime import create_local_dataframe

SYLLABLES = "ka lo mi ne ru sa ti vo ba de fu gi ha jo pé qü za we".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "  two  spaces   and trailing ",
    "I'm sure they're fine; we'll see ''s 'r 'l' IT'S",
    "naïve café é ạ̇́ Å ﬁ İstanbul ΟΔΟΣ ẞ ǅ",
    "한국어 한 漢字とかな が 豈 ไทย",
    "emoji 👩‍👩‍👧 𝔘𝔫𝔦 \U0010fffd \u0000 \u001c \u0085     ​ ﻿ �",
    "x = 3.14159e10; 2024-01-02 ½ ٣ ?!?!...",
    "▁already▁ ▁▁ marked <s> </s> <unk> <0x41>",
    "<|endoftext|>.<|startoftext|><|endoftext|≯ a<|ENDOFTEXT|> <|endoftext|",
    "'ré 'ĺl x'v'e",
    " " * 70 + "indented" + "-" * 90,
]


def words(seed, count):
    """Generate random synthetic words; shorter words recur more often."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count=100):
    return " ".join(words(seed, count))


def make_documents(spark, texts, ids=None):
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    colliding_columns = (
        "score label key row content spans fingerprint ids terms copy segments".split()
    )
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'other' AS {name}" for name in colliding_columns)
    ).coalesce(3)


def collect_sorted(df, key="doc_id"):
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[key])
