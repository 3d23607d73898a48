"""Queries for count vectors, IDF weights, persisted feature tables and feature reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from termweave.functions.text import text_preview
from termweave.functions.vectors import (
    array_nonzeros,
    array_norm,
    normalize_values,
    zip_sparse_entries,
    is_finite,
    l2_norm,
    nonzeros,
)
from termweave.operators.numbering import limit_corpus
from termweave.operators.sketches import estimate_percentiles
from termweave.operators.statistics import union_by_name
from termweave.operators.tfidf import (
    fit,
    fit_from_counts,
    fit_transform,
    fit_vocabulary,
    explode_vectors,
    normalize,
)
from termweave.operators.vectorizers import Hashing, VocabularyLimits
from termweave.plans.feature_table import (
    build_feature_table,
    feature_table,
    stored_model,
)
from termweave.plans.reports import (
    build_sample_report,
    build_statistics_report,
    vector_summary_columns,
)
from termweave.queries.inputs import (
    COMPARED_HASH_WIDTHS,
    build_crawl_analyzer,
    fitted,
    read_requested_ids,
    read_tokenized,
)
from termweave.session import run_concurrently
from termweave.sources.scratch import materialize_table, new_output_folder
from termweave.sources.store import Store, publish
from termweave.sources.tables import read_table

TRIAL_DOC_LIMITS = (1000, 30_000)
REPORTED_PERCENTILES = (1, 25, 50, 75, 90, 99)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's term counts over 20,000 hash buckets. No fitting is required."""
    counts = explode_vectors(
        Hashing().count(read_tokenized(spark, data_dir)), "doc_id", term_count="counts"
    )
    return counts.withColumn("term_count", col("term_count").cast("long"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF weight of every hash bucket, including empty ones."""
    return fit(
        read_table(spark, data_dir, "web_docs"), build_crawl_analyzer(spark, data_dir)
    ).table(spark)


def vocabulary_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw and L2-normalized vocabulary term counts."""
    _, features = fitted(spark, data_dir, VocabularyLimits())
    counts = explode_vectors(
        normalize(features, "counts", "unit"),
        "doc_id",
        term_count="counts",
        unit_count="unit",
    )
    return counts.withColumn("term_count", col("term_count").cast("long"))


def _write_and_read_weights(
    spark: SparkSession, data_dir: str, space: Hashing | VocabularyLimits
) -> tuple[Store, DataFrame]:
    pages = read_table(spark, data_dir, "web_docs")
    store = build_feature_table(
        pages,
        new_output_folder(spark, "features"),
        build_crawl_analyzer(spark, data_dir),
        space,
    )
    weights = explode_vectors(
        feature_table(store).rows(),
        "doc_id",
        "raw_norm",
        term_count="counts",
        weight="vector",
    )
    return store, weights.withColumn("raw_weight", col("weight") * col("raw_norm"))


def hashed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a hashed TF-IDF model and all page vectors, then read the weights back."""
    _, weights = _write_and_read_weights(spark, data_dir, Hashing())
    return weights.select(
        "doc_id",
        "feature_index",
        col("term_count").cast("long"),
        "raw_weight",
        "weight",
    )


def vocabulary_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a learned-vocabulary TF-IDF model and all page vectors, then read the weights back."""
    store, weights = _write_and_read_weights(spark, data_dir, VocabularyLimits())
    term_weights = stored_model(store).space.with_term(weights)
    return term_weights.select(
        "doc_id", "feature_index", "term", "raw_weight", "weight"
    )


def vector_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimensions, non-zero count, sparsity and norms of each page's hashed and learned-vocabulary vectors."""
    analyzer = build_crawl_analyzer(spark, data_dir)
    tokenized = analyzer.apply(read_table(spark, data_dir, "web_docs")).select(
        "doc_id", "terms"
    )
    pages, stats = materialize_table(tokenized)
    model_builders = {
        "hashed": lambda: fit_from_counts(Hashing().count(pages), analyzer, Hashing()),
        "vocabulary": lambda: fit_vocabulary(
            pages, stats["n_rows"], analyzer, VocabularyLimits()
        ),
    }

    def summarize(vectorizer_name: str) -> DataFrame:
        model = model_builders[vectorizer_name]()
        features = model.weigh(model.space.count(pages))
        return features.select(
            "doc_id",
            lit(vectorizer_name).alias("vectorizer"),
            *vector_summary_columns(),
        )

    return union_by_name(run_concurrently(spark, summarize, model_builders))


def whitespace_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each page's hashed vector at both hash widths, using the whitespace tokenizer."""
    pages = read_table(spark, data_dir, "web_docs")
    analyzer = build_crawl_analyzer(spark, data_dir, "whitespace")

    def summarize(num_features: int) -> DataFrame:
        _, features = fit_transform(
            pages, analyzer, Hashing(num_features), keep=("n_terms",)
        )
        summary = features.select("doc_id", "n_terms", *vector_summary_columns())
        return summary.select(
            "doc_id",
            col("dimensions").alias("num_features"),
            "n_terms",
            "nonzeros",
            "raw_norm",
        )

    return union_by_name(run_concurrently(spark, summarize, COMPARED_HASH_WIDTHS))


def corpus_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of corpus size, vocabulary size and density, vector dimensions and the first page's norms."""
    report = build_statistics_report(*fitted(spark, data_dir, keep=("terms",)))
    return publish(spark, new_output_folder(spark, "statistics"), report=report).table(
        "report"
    )


def feature_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of each stage's output for the first 20 pages, with weights fitted on the full corpus."""
    pages = read_table(spark, data_dir, "web_docs")
    report = build_sample_report(
        fit(pages, build_crawl_analyzer(spark, data_dir)), pages
    ).drop("sparsity")
    return publish(spark, new_output_folder(spark, "samples"), report=report).table(
        "report"
    )


def capped_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary size and the first page's TF-IDF norm across trial-run document limits."""
    pages = read_table(spark, data_dir, "web_docs")
    analyzer = build_crawl_analyzer(spark, data_dir)

    def compute_stats(doc_limit: int) -> DataFrame:
        model, features = fit_transform(
            limit_corpus(pages, doc_limit), analyzer, keep=("terms",)
        )
        stats = union_by_name(
            [
                build_statistics_report(model, features),
                features.select(col("doc_id").alias("last_doc_id")),
            ]
        )
        return stats.agg(
            lit(doc_limit).cast("long").alias("doc_limit"),
            *(
                F.max(name).alias(name)
                for name in ("n_docs", "last_doc_id", "vocabulary_size", "raw_norm")
            ),
        )

    return union_by_name(run_concurrently(spark, compute_stats, TRIAL_DOC_LIMITS))


def document_vector_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preview and unit vector of each page referenced by a similarity request."""
    pages = read_table(spark, data_dir, "web_docs")
    requested_pages = pages.join(
        read_requested_ids(spark, data_dir).toDF("doc_id"), "doc_id", "semi"
    )
    return (
        fit(pages, build_crawl_analyzer(spark, data_dir))
        .transform(requested_pages)
        .withColumn(
            "nonzero",
            F.filter(
                zip_sparse_entries(weight="vector"), lambda entry: entry["weight"] != 0
            ),
        )
        .select(
            "doc_id",
            text_preview("text").alias("preview"),
            col("nonzero.feature_index").alias("feature_indexes"),
            col("nonzero.weight").alias("weights"),
        )
    )


def approx_vector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of per-page term count, non-zero count and L2 norm."""
    _, features = fitted(spark, data_dir, keep=("n_terms",))
    metrics = {
        "n_terms": col("n_terms"),
        "nonzeros": nonzeros("weights"),
        "raw_norm": l2_norm("weights"),
    }
    return estimate_percentiles(features, metrics, REPORTED_PERCENTILES)


def dense_vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize dense embeddings and add vector statistics. Null and non-finite elements are treated as zero."""
    raw_embedding = coalesce(col("embedding").cast("array<double>"), array())
    return (
        read_table(spark, data_dir, "embeddings")
        .withColumn(
            "values",
            transform(
                raw_embedding,
                lambda value: when(is_finite(value), value).otherwise(0.0),
            ),
        )
        .withColumns(
            {"nonzeros": array_nonzeros("values"), "raw_norm": array_norm("values")}
        )
        .select(
            "vec_id",
            size("values").cast("long").alias("dimensions"),
            "nonzeros",
            (1 - try_divide("nonzeros", size("values"))).alias("sparsity"),
            "raw_norm",
            normalize_values("values", "raw_norm").alias("unit_vector"),
        )
    )
