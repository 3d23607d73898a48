"""Queries for tokenization, term extraction, document ID assignment and raw shard validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.functions.text import UNICODE_SEPARATOR
from termweave.operators.analysis import Analyzer, explode_long_terms
from termweave.operators.numbering import number_rows
from termweave.operators.shard_checks import discover_schema, validate_shards
from termweave.queries.inputs import read_tokenized
from termweave.sources.scratch import new_output_folder
from termweave.sources.store import publish
from termweave.sources.tables import read_table


def _tokenize_documents(docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    return analyzer.apply(docs).select("doc_id", "words", "n_words")


def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each page into lowercase sequences of a-z, 0-9 and underscore."""
    return _tokenize_documents(read_table(spark, data_dir, "web_docs"), Analyzer())


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize a multilingual corpus, preserving accented and non-Latin words."""
    return _tokenize_documents(
        read_table(spark, data_dir, "documents"), Analyzer(separator=UNICODE_SEPARATOR)
    )


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page on whitespace into lowercase tokens, preserving punctuation."""
    return _tokenize_documents(
        read_table(spark, data_dir, "web_docs"), Analyzer(tokenizer="whitespace")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's terms and its token counts before and after stop-word removal."""
    return read_tokenized(spark, data_dir).select(
        "doc_id", "terms", "n_words", "n_terms"
    )


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a term longer than one character, as input for vocabulary statistics."""
    return explode_long_terms(read_tokenized(spark, data_dir), "doc_id")


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, sequential IDs from 0, ordered by text. Duplicates get consecutive IDs."""
    pages = read_table(spark, data_dir, "web_docs").withColumnRenamed(
        "doc_id", "source_id"
    )
    return number_rows(pages, ["text", "source_id"], "doc_id", keep=["source_id"])


def shard_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-shard counts of blank lines, malformed lines and records with missing or invalid fields."""
    report = validate_shards(read_table(spark, data_dir, "crawl_lines"))
    return publish(spark, new_output_folder(spark, "validation"), report=report).table(
        "report"
    )


def shard_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level fields of the raw records, with their observed JSON types and frequencies."""
    return discover_schema(read_table(spark, data_dir, "crawl_lines"))
