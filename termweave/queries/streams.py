"""Streaming queries that process all available records in the change feed and then stop."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termweave.operators.numbering import id_at_position
from termweave.operators.search.scoring import get_document_vector
from termweave.operators.tfidf import TfIdfModel, fit, explode_vectors
from termweave.plans.classifier_jobs import train_topic_classifier
from termweave.plans.corpus_table import get_corpus_table, store_corpus
from termweave.plans.feature_table import save_model, stored_model
from termweave.plans.frequencies import store_frequencies
from termweave.queries.inputs import build_crawl_analyzer
from termweave.sources.scratch import new_output_folder
from termweave.sources.store import open_store
from termweave.sources.tables import read_table, stream_table
from termweave.streaming.monitoring import monitor_hourly_vocabulary
from termweave.streaming.scoring import (
    alert_on_searches,
    classify_pages,
    vectorize_pages,
)
from termweave.streaming.tracking import (
    track_corpus,
    track_frequencies,
    track_most_similar,
)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "doc_feed")


def _fit_page_model(spark: SparkSession, data_dir: str) -> TfIdfModel:
    return fit(
        read_table(spark, data_dir, "web_docs"), build_crawl_analyzer(spark, data_dir)
    )


def _fit_and_save_page_model(spark: SparkSession, data_dir: str) -> str:
    return save_model(
        spark, _fit_page_model(spark, data_dir), new_output_folder(spark, "model")
    ).folder


def stream_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized vector of each incoming page, using a model fitted on the stored pages."""
    output_dir = new_output_folder(spark, "vectors")
    vectorize_pages(
        _read_feed_stream(spark, data_dir),
        _fit_and_save_page_model(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return explode_vectors(
        open_store(spark, output_dir).table("vectors"),
        "change_id",
        "doc_id",
        weight="vector",
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming page matches a saved search with a cosine similarity of at least 0.1."""
    output_dir = new_output_folder(spark, "alerts")
    searches = read_table(spark, data_dir, "saved_searches")
    alert_on_searches(
        _read_feed_stream(spark, data_dir),
        searches,
        _fit_and_save_page_model(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return open_store(spark, output_dir).table("alerts")


def stream_topic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the topic of each incoming page, using a classifier trained on all labeled pages."""
    pages, labels = (
        read_table(spark, data_dir, name) for name in ("web_docs", "topic_labels")
    )
    saved_classifier = train_topic_classifier(
        pages,
        labels,
        new_output_folder(spark, "classifier"),
        build_crawl_analyzer(spark, data_dir),
    )
    output_dir = new_output_folder(spark, "predictions")
    classify_pages(
        _read_feed_stream(spark, data_dir), saved_classifier.folder, output_dir
    ).awaitTermination()
    return open_store(spark, output_dir).table("predictions")


def stream_corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the tokenized corpus and return the result."""
    output_dir = new_output_folder(spark, "corpus")
    analyzer = build_crawl_analyzer(spark, data_dir)
    store_corpus(
        analyzer.apply(read_table(spark, data_dir, "web_docs")).select(
            "doc_id", "url", "terms"
        ),
        output_dir,
    )
    track_corpus(
        _read_feed_stream(spark, data_dir), output_dir, analyzer
    ).awaitTermination()
    return (
        get_corpus_table(open_store(spark, output_dir))
        .rows()
        .select("doc_id", "change_id", "url", "terms")
    )


def stream_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain document frequencies and IDF weights as pages are inserted, updated and deleted."""
    output_dir = new_output_folder(spark, "frequencies")
    store_frequencies(
        read_table(spark, data_dir, "web_docs"),
        output_dir,
        build_crawl_analyzer(spark, data_dir),
    )
    track_frequencies(_read_feed_stream(spark, data_dir), output_dir).awaitTermination()
    return (
        stored_model(open_store(spark, output_dir))
        .table(spark)
        .filter(col("doc_freq") > 0)
    )


def stream_similar_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 10 newly crawled pages most similar to the first stored page, applying updates and deletes."""
    output_dir = new_output_folder(spark, "similar")
    model = _fit_page_model(spark, data_dir)
    pages = read_table(spark, data_dir, "web_docs")
    query_id = id_at_position(pages, 0)
    query_vector = (
        Vectors.zeros(model.space.width)
        if query_id is None
        else get_document_vector(model.transform(pages), query_id)
    )
    track_most_similar(
        _read_feed_stream(spark, data_dir), output_dir, model, query_id, query_vector
    ).awaitTermination()
    return open_store(spark, output_dir).table("similar")


def stream_hourly_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's page count, term count, vocabulary size and density per hour of crawl time."""
    output_dir = new_output_folder(spark, "hours")
    monitor_hourly_vocabulary(
        _read_feed_stream(spark, data_dir),
        output_dir,
        build_crawl_analyzer(spark, data_dir),
    ).awaitTermination()
    return open_store(spark, output_dir).table("hours")
