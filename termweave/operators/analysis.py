"""Text analysis: tokenization and stop-word removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, zeroifnull

from termweave.functions.text import (
    ASCII_SEPARATOR,
    is_long_term,
    split_on_whitespace,
    split_words,
    token_count,
    remove_words,
)

TOKENIZERS = ("regex", "whitespace")


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms. Words are lowercased, so stop words should be lowercase too.

    The ``'regex'`` tokenizer splits on ``separator``; ``'whitespace'`` leaves punctuation attached.
    """

    stop_words: tuple[str, ...] = ()
    tokenizer: str = "regex"
    separator: str = ASCII_SEPARATOR

    def __post_init__(self) -> None:
        if self.tokenizer not in TOKENIZERS:
            raise ValueError(
                f"unknown tokenizer {self.tokenizer!r}; choose one of {TOKENIZERS}"
            )
        object.__setattr__(self, "stop_words", tuple(self.stop_words))

    @classmethod
    def english(cls, **settings: str) -> Analyzer:
        """Create an analyzer with MLlib's English stop words. Requires an active SparkSession."""
        return cls(StopWordsRemover.loadDefaultStopWords("english"), **settings)

    def words(self, text: Column | str) -> Column:
        return (
            split_words(text, self.separator)
            if self.tokenizer == "regex"
            else split_on_whitespace(text)
        )

    def terms(self, text: Column | str) -> Column:
        return remove_words(self.words(text), self.stop_words)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``words``, ``terms``, ``n_words`` and ``n_terms`` to a DataFrame with a ``text`` column."""
        return (
            docs.withColumn("words", self.words("text"))
            .withColumn("terms", remove_words("words", self.stop_words))
            .withColumns(
                {"n_words": token_count("words"), "n_terms": token_count("terms")}
            )
        )


def explode_non_null(
    df: DataFrame, array_col: Column | str, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per non-null element of an array column, along with ``keep_cols``.

    For a plain ``explode``, Spark infers a filter on the array's size, which evaluates the array
    twice. ``explode_outer`` avoids this.
    """
    return df.select(*keep_cols, explode_outer(array_col).alias(output_col)).filter(
        col(output_col).isNotNull()
    )


def explode_terms(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one ``term`` row per occurrence in the ``terms`` column."""
    return explode_non_null(docs, "terms", "term", *keep_cols)


def explode_long_terms(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one ``term`` row per occurrence of a term long enough to count towards the vocabulary size."""
    return explode_terms(docs, *keep_cols).filter(is_long_term("term"))


def is_first_document_row() -> Column:
    """Return true for exactly one row per document, based on the ``position`` from ``posexplode_outer``."""
    return zeroifnull("position") == 0
