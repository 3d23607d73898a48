"""Queries for vocabulary statistics, term selection, hash collisions and keyword extraction."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    to_date,
    try_divide,
    when,
)

from termweave.operators import sketches, statistics
from termweave.operators.analysis import TOKENIZERS
from termweave.operators.changes import get_current_pages, get_superseded_documents
from termweave.operators.profiles import mean_weights
from termweave.operators.ranking import top_weighted_entries, top_rows_per_group
from termweave.operators.vectorizers import Hashing, VocabularyLimits
from termweave.queries.inputs import (
    COMPARED_HASH_WIDTHS,
    build_crawl_analyzer,
    fitted,
    read_tokenized,
)
from termweave.sources.scratch import new_output_folder
from termweave.sources.store import publish
from termweave.sources.tables import read_table

NUM_KEYWORDS = 10
UNKNOWN_HOST = "(unknown)"


def learned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent terms within the document frequency limits, with stable indexes."""
    return statistics.list_vocabulary(
        read_tokenized(spark, data_dir), VocabularyLimits()
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's frequencies and the reason it is included in or excluded from the vocabulary."""
    return statistics.explain_vocabulary(
        read_tokenized(spark, data_dir), VocabularyLimits()
    )


def vocabulary_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraction of distinct terms and term occurrences retained by a small and a large vocabulary."""
    candidate_limits = [VocabularyLimits(size) for size in COMPARED_HASH_WIDTHS]
    return statistics.measure_retention(
        read_tokenized(spark, data_dir), candidate_limits
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which terms would be added, removed or retained by refitting the vocabulary after applying the feed."""
    analyzer = build_crawl_analyzer(spark, data_dir)
    pages = read_table(spark, data_dir, "web_docs")
    feed = read_table(spark, data_dir, "doc_feed")
    corpora = (pages, get_superseded_documents(pages, feed), get_current_pages(feed))
    term_indexes = statistics.compare_vocabularies(
        *map(analyzer.apply, corpora), VocabularyLimits()
    )
    status = (
        when(isnull("old_index"), "entered")
        .when(isnull("new_index"), "left")
        .otherwise("stayed")
    )
    return term_indexes.withColumn("status", status)


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabularies that the regex and whitespace tokenizers produce from the same pages."""
    analyzer = build_crawl_analyzer(spark, data_dir)
    analyzers = [replace(analyzer, tokenizer=tokenizer) for tokenizer in TOKENIZERS]
    return statistics.compare_tokenizers(
        read_table(spark, data_dir, "web_docs"), analyzers
    )


def hash_width_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count colliding terms at 1,000 and 20,000 hash buckets."""
    return statistics.compare_hash_widths(
        read_tokenized(spark, data_dir), COMPARED_HASH_WIDTHS
    )


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of terms and the dominant term in each hash bucket."""
    return statistics.describe_buckets(read_tokenized(spark, data_dir), Hashing())


def host_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page and token counts, stop-word ratio, vocabulary size and density per host."""
    host = coalesce(nullif("host", lit("")), lit(UNKNOWN_HOST))
    host_stats = statistics.compute_vocabulary_stats(
        read_tokenized(spark, data_dir).withColumn("host", host), "host"
    )
    stop_word_ratio = (1 - try_divide("n_terms", "n_words")).alias("stop_share")
    return host_stats.select(
        "host",
        "n_docs",
        "n_words",
        "n_terms",
        stop_word_ratio,
        "vocabulary_size",
        "density",
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary size and density by day, to help choose the number of features."""
    return statistics.compute_vocabulary_growth(read_tokenized(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per crawl day and overall from stored daily sketches."""
    crawl_date = coalesce(to_date("crawled_at").cast("string"), lit("unknown"))
    daily_sketches = sketches.build_vocabulary_sketches(
        read_tokenized(spark, data_dir), crawl_date
    )
    return sketches.estimate_vocabulary_size(
        publish(
            spark, new_output_folder(spark, "sketches"), daily=daily_sketches
        ).table("daily")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find stop-word candidates: terms that account for at least 0.05% of all occurrences."""
    return sketches.find_frequent_terms(read_tokenized(spark, data_dir))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms by TF-IDF weight for each page."""
    model, features = fitted(spark, data_dir, VocabularyLimits())
    weights = model.space.with_term(
        top_weighted_entries(features, "weights", "raw_weight", NUM_KEYWORDS)
    )
    keywords = top_rows_per_group(weights, "doc_id", "raw_weight", "term", NUM_KEYWORDS)
    return keywords.select("doc_id", "rank", "term", "raw_weight")


def host_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms by mean weight across each host's pages."""
    model, features = fitted(spark, data_dir, VocabularyLimits(), keep=("host",))
    weights = model.space.with_term(
        mean_weights(features, "host").filter(col("mean_weight") > 0)
    )
    return top_rows_per_group(
        weights, "host", "mean_weight", "term", NUM_KEYWORDS
    ).select("host", "rank", "term", "mean_weight")
