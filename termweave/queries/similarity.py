"""Cosine similarity queries: single-query search, batch requests and corpus-wide comparisons."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from termweave.operators.changes import get_page_versions
from termweave.operators.joins import broadcast_if_small
from termweave.operators.learning.classification import known_topics
from termweave.operators.numbering import id_at_position
from termweave.operators.profiles import centroid_points
from termweave.operators.search import evaluation
from termweave.operators.search.approximate import (
    by_heavy_features,
    by_minhash_bands,
    quality_by_depth,
)
from termweave.operators.search.neighbors import (
    find_neighbors_for_requests,
    to_dense_points,
    nearest_across,
    nearest_within,
)
from termweave.operators.search.pairs import pairs_above
from termweave.operators.search.scoring import (
    find_most_similar,
    score_other_documents,
    score_pairs,
)
from termweave.operators.search.tiles import to_sparse_points
from termweave.operators.tfidf import explode_vectors
from termweave.operators.vectorizers import Hashing, VocabularyLimits
from termweave.plans.keyed_table import ID_BYTES
from termweave.plans.search_index import build_search_index, search_index
from termweave.queries.inputs import (
    COMPARED_HASH_WIDTHS,
    build_crawl_analyzer,
    fitted,
    read_page_ids,
    load_page_points,
    read_requested_ids,
)
from termweave.session import run_concurrently
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import (
    materialize,
    materialize_and_release,
    materialize_measured,
    new_output_folder,
)
from termweave.sources.tables import read_ids, read_table

# Position (ordered by ID) of the query document used in the learned-vocabulary search example.
VOCABULARY_QUERY_POSITION = 42
SIMILARITY_THRESHOLD = 0.8


def topk_similar_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 documents most similar to the first document, using hashed TF-IDF vectors."""
    _, features = fitted(spark, data_dir, table="documents")
    query_id = id_at_position(read_ids(spark, data_dir, "documents"), 0)
    return find_most_similar(features, query_id).select(
        "doc_id", "rank", "cosine_similarity"
    )


def topk_similar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 documents most similar to the one at position 42, using learned-vocabulary TF-IDF vectors."""
    _, features = fitted(spark, data_dir, VocabularyLimits(), table="documents")
    query_id = id_at_position(
        read_ids(spark, data_dir, "documents"), VOCABULARY_QUERY_POSITION
    )
    return find_most_similar(features, query_id).select(
        "doc_id", "rank", "cosine_similarity"
    )


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between the first page and every other page."""
    _, features = fitted(spark, data_dir)
    query_id = id_at_position(read_ids(spark, data_dir, "web_docs"), 0)
    return score_other_documents(features, query_id).select(
        "doc_id", "cosine_similarity"
    )


def neighbor_shared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shared term's contribution to the cosine similarity of the first page's 10 nearest neighbors."""
    model, features = fitted(spark, data_dir, VocabularyLimits())
    neighbors = find_most_similar(
        features, id_at_position(read_ids(spark, data_dir, "web_docs"), 0)
    )
    contributions = explode_vectors(
        neighbors, "doc_id", "rank", contribution="contributions"
    ).filter(col("contribution") > 0)
    return model.space.with_term(contributions).select(
        "doc_id", "rank", "term", "contribution"
    )


def pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each pair in ``doc_pairs``, or null if either page is missing."""
    pairs = read_table(spark, data_dir, "doc_pairs")
    return score_pairs(
        pairs, load_page_points(spark, data_dir), "left_doc_id", "right_doc_id"
    )


def batch_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k results for a batch of "more like this" requests, each with its own k."""
    return find_neighbors_for_requests(
        read_table(spark, data_dir, "similar_requests"),
        load_page_points(spark, data_dir),
    )


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages for each free-text query, vectorized with the corpus TF-IDF model."""
    model, features = fitted(spark, data_dir)
    searches = model.transform(
        read_table(spark, data_dir, "saved_searches").withColumnRenamed(
            "query_text", "text"
        )
    )
    neighbors = nearest_across(
        to_sparse_points(searches, "search_id"), to_sparse_points(features)
    )
    return neighbors.withColumnsRenamed({"id": "search_id", "neighbor_id": "doc_id"})


def feed_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar stored pages for each newly crawled page, excluding its own earlier version."""
    model, features = fitted(spark, data_dir)
    pages = model.transform(get_page_versions(read_table(spark, data_dir, "doc_feed")))
    neighbors = nearest_across(
        to_sparse_points(pages, "change_id", "doc_id"),
        to_sparse_points(features),
        own_id=col("doc_id"),
    )
    return neighbors.drop("doc_id").withColumnRenamed("id", "change_id")


def all_document_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest neighbors of each page."""
    return nearest_within(load_page_points(spark, data_dir)).withColumnRenamed(
        "id", "doc_id"
    )


def approx_document_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's approximate 10 nearest neighbors, among pages sharing one of its top-weighted features."""
    return nearest_within(
        load_page_points(spark, data_dir), route=by_heavy_features
    ).withColumnRenamed("id", "doc_id")


def search_depth_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of the exact top-10 similarity sum that approximate search recovers at each depth."""
    estimates = quality_by_depth(materialize(load_page_points(spark, data_dir)))
    cosine_shares = [share for share, _ in estimates.values()]
    return create_dataframe(
        spark, "depth bigint, cosine_share double", list(estimates), cosine_shares
    )


def approx_indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a search index and query it for the approximate 10 nearest neighbors of each requested page."""
    model, features = fitted(spark, data_dir)
    index = build_search_index(features, new_output_folder(spark, "index"), model=model)
    neighbors = search_index(read_requested_ids(spark, data_dir), index.folder)
    return neighbors.withColumnsRenamed({"id": "query_doc_id", "neighbor_id": "doc_id"})


def same_host_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's 10 nearest neighbors within the same host, skipping pages with a null host."""
    _, features = fitted(spark, data_dir, keep=("host",))
    points = to_sparse_points(
        features.filter(col("host").isNotNull()), "doc_id", col("host").alias("cell")
    )
    return nearest_within(points).select(
        col("cell").alias("host"),
        col("id").alias("doc_id"),
        "rank",
        "neighbor_id",
        "cosine_similarity",
    )


def similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar hosts for each host, comparing the centroids of their page vectors."""
    _, features = fitted(spark, data_dir, keep=("host",))
    neighbors = nearest_within(
        materialize_and_release(centroid_points(features, "host"))
    )
    return neighbors.withColumnsRenamed({"id": "host", "neighbor_id": "neighbor_host"})


def dense_vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest neighbors of each dense embedding, among those of the same dimension."""
    points = to_dense_points(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbors = nearest_within(
        points.withColumn("cell", size("values")), positive_only=False
    )
    return neighbors.drop("cell").withColumnRenamed("id", "vec_id")


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all page pairs with a cosine similarity of at least 0.8."""
    return pairs_above(load_page_points(spark, data_dir)).toDF(
        "left_doc_id", "right_doc_id", "cosine_similarity"
    )


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page pairs with a cosine similarity of at least 0.8, using MinHash LSH (may miss some pairs)."""
    pairs = pairs_above(
        load_page_points(spark, data_dir),
        SIMILARITY_THRESHOLD,
        partial(by_minhash_bands, threshold=SIMILARITY_THRESHOLD),
    )
    return pairs.toDF("left_doc_id", "right_doc_id", "cosine_similarity")


def hash_width_score_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the similarity error that hash collisions cause for ``doc_pairs`` at 1,000 and 20,000 buckets."""
    pages, pairs = (
        read_table(spark, data_dir, name) for name in ("web_docs", "doc_pairs")
    )
    return evaluation.hashing_error(
        pages, pairs, build_crawl_analyzer(spark, data_dir), COMPARED_HASH_WIDTHS
    )


def vectorizer_neighbor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the top-10 neighbor overlap between hashed and learned-vocabulary vectors for each requested page."""
    query_ids, metrics = materialize_measured(
        read_page_ids(spark, data_dir).join(
            read_requested_ids(spark, data_dir), "id", "semi"
        )
    )
    hinted_query_ids = broadcast_if_small(query_ids, ID_BYTES * metrics["n_rows"])

    def find_neighbors(feature_space: Hashing | VocabularyLimits) -> DataFrame:
        points = load_page_points(spark, data_dir, feature_space)
        return nearest_across(
            points.join(hinted_query_ids, "id", "semi"), points, own_id=col("id")
        )

    overlap = evaluation.list_overlap(
        query_ids,
        *run_concurrently(spark, find_neighbors, [Hashing(), VocabularyLimits()]),
    )
    return overlap.toDF("query_doc_id", "n_hashed", "n_vocabulary", "n_shared")


def neighbor_topic_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic precision: how often a labeled page's 10 nearest labeled neighbors share its topic."""
    _, features = fitted(spark, data_dir)
    topics = known_topics(read_table(spark, data_dir, "topic_labels"))
    return evaluation.topic_precision(features.join(topics, "doc_id"))
