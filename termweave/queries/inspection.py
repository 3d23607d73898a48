"""Queries for inspecting individual feature pipeline stages on the plain ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from termweave.functions.text import length_label, text_preview, token_preview
from termweave.functions.vectors import dimensions, l2_norm, nonzeros, storage_kind
from termweave.operators.analysis import explode_terms
from termweave.operators.numbering import id_at_position, limit_corpus
from termweave.operators.search.scoring import exclude_document, lookup_document
from termweave.operators.statistics import compute_vocabulary_stats
from termweave.operators.tfidf import fit, fit_from_counts, explode_vectors
from termweave.operators.vectorizers import Hashing
from termweave.plans.reports import SAMPLE_DOCUMENTS, build_similarity_report
from termweave.queries.inputs import build_crawl_analyzer, fitted, read_tokenized
from termweave.sources.scratch import cached, materialize, new_output_folder
from termweave.sources.store import publish
from termweave.sources.tables import read_table

TRIAL_DOC_LIMIT = 500


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stage's output column without materializing, so id filters are pushed down to the scan."""
    documents = _read_documents(spark, data_dir)
    return fit(documents, build_crawl_analyzer(spark, data_dir)).transform(documents)


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents, including duplicates and empty ones."""
    return _read_documents(spark, data_dir).agg(count("*").alias("n_docs"))


def trial_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the corpus to its first 500 documents, as in a trial run."""
    return limit_corpus(_read_documents(spark, data_dir), TRIAL_DOC_LIMIT).select(
        "doc_id", "n_chars"
    )


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search candidates for the first document: all other documents, including its duplicates."""
    documents = _read_documents(spark, data_dir)
    return exclude_document(documents, id_at_position(documents, 0)).select(
        "doc_id", "n_chars"
    )


def text_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text preview of each document."""
    return _read_documents(spark, data_dir).select(
        "doc_id", text_preview("text").alias("preview")
    )


def length_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's label for the length classifier."""
    return _read_documents(spark, data_dir).select(
        "doc_id", length_label("text").alias("label")
    )


def token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens before and after stop-word removal."""
    return read_tokenized(spark, data_dir, "documents").select(
        "doc_id", "words", "terms"
    )


def token_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previews of each document's tokens before and after stop-word removal."""
    previews = [
        token_preview(name).alias(f"{name}_preview") for name in ("words", "terms")
    ]
    return read_tokenized(spark, data_dir, "documents").select("doc_id", *previews)


def all_term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per term occurrence. Like the count vectors, this includes terms of any length."""
    return explode_terms(read_tokenized(spark, data_dir, "documents"), "doc_id")


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct terms longer than one character."""
    return compute_vocabulary_stats(
        read_tokenized(spark, data_dir, "documents")
    ).select("vocabulary_size")


def vocabulary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of vocabulary size to document count."""
    return compute_vocabulary_stats(
        read_tokenized(spark, data_dir, "documents")
    ).select("n_docs", "vocabulary_size", "density")


def vector_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and storage type (sparse or dense) of each document's count vector."""
    count_vectors = Hashing().count(read_tokenized(spark, data_dir, "documents"))
    return count_vectors.select(
        "doc_id",
        dimensions("counts").alias("dimensions"),
        storage_kind("counts").alias("kind"),
    )


def first_document_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first document's unit vector, one row per hash bucket."""
    features = _features(spark, data_dir)
    return explode_vectors(
        lookup_document(features, id_at_position(features, 0)),
        "doc_id",
        weight="vector",
    )


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts and L2 norms of the first 20 documents, with weights fitted on the full corpus."""
    sample = limit_corpus(_features(spark, data_dir), SAMPLE_DOCUMENTS)
    return sample.select("doc_id", "n_terms", l2_norm("weights").alias("raw_norm"))


def cached_feature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents, terms and non-zero weights, reusing cached count vectors for fit and transform."""
    analyzer = build_crawl_analyzer(spark, data_dir)
    with cached(
        Hashing()
        .count(analyzer.apply(_read_documents(spark, data_dir)))
        .select("n_terms", "counts")
    ) as count_vectors:
        features = fit_from_counts(count_vectors, analyzer, Hashing()).weigh(
            count_vectors
        )
        sums = {"n_terms": F.sum("n_terms"), "n_nonzeros": F.sum(nonzeros("weights"))}
        totals = [zeroifnull(total).alias(name) for name, total in sums.items()]
        return materialize(features.agg(count("*").alias("n_docs"), *totals))


def written_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the first document's ten nearest neighbors, with query and neighbor previews."""
    documents = _read_documents(spark, data_dir)
    report = build_similarity_report(
        documents,
        fitted(spark, data_dir, table="documents")[1],
        id_at_position(documents, 0),
    )
    return publish(spark, new_output_folder(spark, "similar"), report=report).table(
        "report"
    )
