"""Column expressions and naming helpers shared by the LLM operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from termweave.operators.joins import unique_column_name
from termweave.sources.files import spread_if_small

WHITE_SPACE = r"\x20\x09-\x0D"
# These operators are CPU-intensive, so a few megabytes are enough to keep a core busy.
BYTES_PER_CORE = 4 << 20


def repartition_if_small(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition documents across all cores if the input is too small to use them otherwise."""
    return spread_if_small(docs, key, bytes_per_core=BYTES_PER_CORE)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a composite key that identifies documents even with null or reused IDs. Only duplicates share a key."""
    # A fixed type avoids a cast when joining on stored keys, so the partitioning can be reused.
    return struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return an array of integers from 0 (inclusive) to ``stop`` (exclusive)."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster built-in ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(F.length(text) == octet_length(text), lower(text)).otherwise(translated)


def whitespace_tokens(text: Column) -> Column:
    """Split text on ASCII whitespace and drop empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]+"), "")


def normalized_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, so that matching ignores case and punctuation."""
    casefolded = replace(lower(text), lit("ß"), lit("ss"))
    return array_remove(split(casefolded, r"[^\p{L}\p{N}]+"), "")


def shingle_at(words: Column, position: Column, length: int) -> Column:
    """Return up to ``length`` words starting at ``position``, joined by spaces."""
    return concat_ws(
        " ",
        get(words, position),
        *(get(words, position + offset) for offset in range(1, length)),
    )


def shingles(words: Column, length: int) -> Column:
    """Return all shingles of ``length`` words. ``words`` is read repeatedly, so materialize or bind it first."""
    return transform(
        index_range(size(words) - length + 1),
        lambda position: shingle_at(words, position, length),
    )


def append_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name("fields", df)
    df = df.withColumn(temp_col, fields)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows for fitting a classifier."""
    row_hash = pmod(xxhash64(*key_cols), lit(1 << 40))
    # Prefilter so that each task does not send its own top ``max_rows`` rows.
    candidates_df = df.filter(
        row_hash < (1 << 40) * min(1.0, 2 * max_rows / max(df.count(), 1))
    )
    return candidates_df.orderBy(row_hash).limit(max_rows)
