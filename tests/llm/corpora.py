"""Small synthetic document tables and related test helpers."""

import random
import re

from pyspark.sql.functions import col, lit

from termweave.llm.queries import SCHEMAS
from termweave.sources.literals import create_dataframe
from tests.support import run_sql

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit für".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉTÉ Größe İstanbul ΟΔΟΣ \N{KELVIN SIGN}elvin e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "no\N{NO-BREAK SPACE}break\x1cand\x85other\N{LINE SEPARATOR}spaces \x00 🙂 丠亁 ▁mark",
    "it's ~ a~b ~~ <|endoftext|> x<|startoftext|>y 'LL",
    "x" * 5000,
    "echo " * 400,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words=150, lang="en"):
    """Generate sentences of random pseudowords mixed with the function words of ``lang``."""
    rng = random.Random(seed)

    def sample_word():
        if rng.random() < 0.3:
            return rng.choices(
                FUNCTION_WORDS[lang], [1 / rank for rank in range(1, 11)]
            )[0]
        return "".join(
            rng.choices(
                "ka lo mi ne ru sta ve tor pha quin ble dy".split(), k=rng.randint(2, 4)
            )
        )

    lengths = [min(10, n_words - start) for start in range(0, n_words, 10)]
    sentences = (
        " ".join(sample_word() for _ in range(length)).capitalize()
        for length in lengths
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [
        (
            row[0],
            row[1],
            row[2] if len(row) > 2 else "en",
            None,
            row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return create_dataframe(spark, SCHEMAS["documents"], *zip(*records))


def make_edge_case_rows():
    """Odd texts, a very long one, ids at the limits, a repeated row, a reused id and null ids."""
    boundary_rows = [
        (-(2**63), generate_text(1)),
        (2**63 - 1, generate_text(2, 40_000)),
    ]
    duplicate_id_rows = [
        (50, generate_text(3)),
        (50, generate_text(3)),
        (50, generate_text(4, 120)),
        (None, generate_text(5)),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *boundary_rows, *duplicate_id_rows]


def make_invalid_utf8_df(spark):
    """Create a DataFrame with one synthetic document whose text is invalid UTF-8."""
    return spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a@b.c \xff").cast("string").alias("text")
    )


def with_passthrough_columns(df, *column_names):
    """Add literal columns whose values equal their names, so tests can check that they pass through unchanged."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def assert_columns_preserved(rows, *column_names):
    assert rows and all(row[name] == name for row in rows for name in column_names)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def load_sample_texts(data_dir):
    return run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir)[1]
