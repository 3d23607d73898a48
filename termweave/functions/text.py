"""Tokenizers, stop-word removal and previews. Null text is treated as an empty string."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    collate,
    concat,
    expr,
    lit,
    lower,
    rtrim,
    size,
    split,
    substring,
    when,
)

# Token separators: any character except a-z, 0-9 and underscore, or any Unicode non-word character.
ASCII_SEPARATOR = r"\W"
UNICODE_SEPARATOR = r"(?U)\W"
# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode default rules. The collation makes this independent of the executor's locale."""
    return collate(lower(collate(null_to_empty(text), "UNICODE")), "UTF8_BINARY")


def split_words(text: Column | str, separator: str = ASCII_SEPARATOR) -> Column:
    """Lowercase text, split it on the ``separator`` regex and drop empty tokens."""
    return array_remove(split(lower_case(text), separator), "")


def split_on_whitespace(text: Column | str) -> Column:
    """Lowercase text and split it on each whitespace character, matching MLlib's ``Tokenizer``.

    Punctuation stays attached. Only trailing empty tokens are dropped, and empty text yields one empty token.
    """
    trimmed = rtrim(null_to_empty(text), lit(WHITE_SPACE))
    is_whitespace_only = null_to_empty(text).rlike(r"\A\s++\z")
    return when(is_whitespace_only, array()).otherwise(
        split(lower_case(trimmed), r"\s")
    )


def _sql_string(value: str) -> str:
    """Build a SQL string literal that does not depend on parser settings."""
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"


def remove_words(words: Column | str, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words`` from ``words``, preserving order and duplicates."""
    # Parsing one expression is much faster than building a literal per word; Spark optimizes it to a hash set.
    in_list = ", ".join(map(_sql_string, stop_words))
    predicate = (
        f"word -> (word IN ({in_list})) IS NOT TRUE" if stop_words else "word -> true"
    )
    return call_function("filter", words, expr(predicate))


def is_long_term(term: Column | str, min_length: int = 2) -> Column:
    """Check whether a term is long enough for vocabulary statistics. Shorter terms are still included in vectors."""
    return F.length(term) >= min_length


def token_count(tokens: Column | str) -> Column:
    return size(tokens).cast("long")


def text_preview(text: Column | str, length: int = 100) -> Column:
    """Return the first ``length`` code points for display, always followed by an ellipsis."""
    return concat(substring(null_to_empty(text), 1, length), lit("..."))


def token_preview(tokens: Column | str, length: int = 10) -> Column:
    """Return the first ``length`` tokens for display, comma-separated and always followed by an ellipsis."""
    return concat(array_join(F.slice(tokens, 1, length), ", "), lit("..."))


def length_label(text: Column | str, threshold: int = 500) -> Column:
    """Return 1 if the text has more than ``threshold`` code points, otherwise 0."""
    return (F.length(null_to_empty(text)) > threshold).cast("long")
