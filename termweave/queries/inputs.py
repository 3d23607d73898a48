"""Input helpers shared by most queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from termweave.operators.analysis import Analyzer
from termweave.operators.search.tiles import to_sparse_points
from termweave.operators.tfidf import TfIdfModel, fit_transform
from termweave.operators.vectorizers import Hashing, VocabularyLimits
from termweave.sources.tables import read_ids, read_stop_words, read_table

# Feature space sizes used by the comparison queries: a small one and the default.
COMPARED_HASH_WIDTHS = (1000, 20_000)


def build_crawl_analyzer(
    spark: SparkSession, data_dir: str, tokenizer: str = "regex"
) -> Analyzer:
    """Build an analyzer that uses the crawl's stop words."""
    return Analyzer(read_stop_words(spark, data_dir), tokenizer)


def read_tokenized(
    spark: SparkSession, data_dir: str, table: str = "web_docs"
) -> DataFrame:
    return build_crawl_analyzer(spark, data_dir).apply(
        read_table(spark, data_dir, table)
    )


def fitted(
    spark: SparkSession,
    data_dir: str,
    space: Hashing | VocabularyLimits = Hashing(),
    keep: tuple[Column | str, ...] = (),
    table: str = "web_docs",
) -> tuple[TfIdfModel, DataFrame]:
    """Fit TF-IDF on a full document table and return the model and features."""
    return fit_transform(
        read_table(spark, data_dir, table),
        build_crawl_analyzer(spark, data_dir),
        space,
        keep,
    )


def load_page_points(
    spark: SparkSession, data_dir: str, space: Hashing | VocabularyLimits = Hashing()
) -> DataFrame:
    """Return the stored pages' unit vectors as sparse points for similarity search."""
    return to_sparse_points(fitted(spark, data_dir, space)[1])


def read_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``id`` of every stored page."""
    return read_ids(spark, data_dir, "web_docs").toDF("id")


def read_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct document ``id`` values referenced by similarity requests."""
    return (
        read_table(spark, data_dir, "similar_requests")
        .select(col("query_doc_id").alias("id"))
        .distinct()
    )
