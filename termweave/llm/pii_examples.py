"""Synthetic labelled texts for training the PII model when no annotated data is available.

All values are randomly generated. In the format patterns, 9 stands for a digit, a for a letter, f for a
hexadecimal digit and x for a letter or digit; all other characters are literals.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termweave.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
PII_FORMATS = {
    "email": (
        "aaaa.aaaaa@aaaaaa.org",
        "aaéaa99@aaaa.de",
        "aaaaa [AT] aaaaaa [DOT] com",
        "aaa(AT)aaaaa.net",
    ),
    "ip": (
        "2001:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
        "2001:fff::ffff:fff",
        "2600:ffff:ff::9",
    ),
    "card": (
        *(sep.join(4 * ["9999"]) for sep in ("", " ", "-", ".")),
        "3799 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "09 99 99 99 99",
    ),
    "national_id": ("199-99-9999", "499-99-9999"),
    "iban": (
        "DE00 9999 9999 9999 9999 99",
        "ES0099999999999999999999",
        "FR00 9999 9999 9999 9999 9999 999",
    ),
    "secret": (
        "9" + 39 * "f",
        31 * "f" + "9",
        "key_9" + 30 * "x",
        12 * "x" + "-9" + 20 * "x",
    ),
}
# Non-PII in any context: dates, times, amounts, numeric tables, MAC addresses, URL slugs.
NON_PII_FORMATS = (
    "2099-09-19",
    "19.09.2099",
    "09/19/2099",
    "1999-2099",
    "19:59:59",
    "9.999.999",
    "999 999 999",
    "9.99999999",
    "99 999 9 99 9999 99",
    "1999 1999 2099 2099",
    "9999999",
    "999999999",
    "978-9-999-99999-9",
    "ff:ff:ff:ff:ff:f9",
    "aaaa-aaaaaa-aaa-aaaaa-2099",
    "aaaaaaa_aaaaaa_aaaaa_v9",
    "AB99 9999 9999",
)
# Distinguishable from PII only by the preceding keyword.
AMBIGUOUS_FORMATS = (
    "9999999999999999",
    "9999999999999",
    "999-999-9999",
    "999-99-9999",
    "9" + 39 * "f",
    31 * "f" + "9",
)
_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "f": string.digits + "abcdef",
    "x": string.digits + string.ascii_letters,
}


def _fill_pattern(pattern: str, rng: random.Random) -> str:
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in pattern)


def _generate_pii_value(kind: str, rng: random.Random) -> str:
    """Generate a value with valid check digits, except for some card numbers: a mistyped one is still PII."""
    value = _fill_pattern(rng.choice(PII_FORMATS[kind]), rng)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    if kind == "card" and rng.random() < 0.7:
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return value


def make_example(seed: int) -> tuple[str, list[Span]]:
    """Return random filler text with three embedded values, and the spans of those that are PII."""
    rng = random.Random(seed)
    text, spans = "", []
    for _ in range(3):
        text += "".join(
            f"{_fill_pattern('a' * rng.randint(2, 9), rng)} "
            for _ in range(rng.randint(0, 12))
        )
        kind = rng.choice(KINDS) if rng.random() < 0.55 else None
        if kind:
            value = _generate_pii_value(kind, rng)
            keywords = CONTEXT_KEYWORDS[kind] if rng.random() < 0.6 else ()
        elif rng.random() < 0.4:
            value = _fill_pattern(rng.choice(AMBIGUOUS_FORMATS), rng)
            keywords = NON_PII_KEYWORDS
        else:
            value = _fill_pattern(rng.choice(NON_PII_FORMATS), rng)
            keywords = ()
        if keywords:
            text += rng.choice(keywords) + rng.choice(
                (" ", ": ", " is ", " no. ", ' = "')
            )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", ", ", ". ", "\n", '" '))
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000, first_seed: int = 0
) -> DataFrame:
    """Return a deterministic DataFrame of synthetic examples with ``text`` and ``spans`` columns."""
    schema = StructType.fromDDL(f"text string, spans {SPANS_TYPE}")
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(zip(*map(make_example, batch["id"].to_pylist()))),
                schema=arrow_schema,
            )

    return spark.range(first_seed, first_seed + n_examples).mapInArrow(
        generate_batches, schema
    )
