"""ML queries over the crawl: classification, clustering, latent semantic analysis, topic models and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from termweave.operators.learning.classification import (
    confusion_matrix,
    known_topics,
    train,
)
from termweave.operators.learning.clustering import cluster_documents
from termweave.operators.profiles import centroid_points
from termweave.operators.search.neighbors import (
    find_neighbors_for_requests,
    to_dense_points,
    find_nearest_neighbor,
    nearest_within,
)
from termweave.operators.search.tiles import to_sparse_points
from termweave.operators.vectorizers import VocabularyLimits
from termweave.plans import classifier_jobs, embedding_jobs
from termweave.plans.text_model_tuning import tune_text_model
from termweave.queries.inputs import build_crawl_analyzer, fitted
from termweave.sources.scratch import new_output_folder
from termweave.sources.tables import read_table


def _build_job_inputs(spark: SparkSession, data_dir: str, label: str) -> dict:
    """Build the common job arguments: the stored pages, their analyzer and a new output folder."""
    return {
        "docs": read_table(spark, data_dir, "web_docs"),
        "analyzer": build_crawl_analyzer(spark, data_dir),
        "folder": new_output_folder(spark, label),
    }


def length_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression to identify pages longer than 500 characters, and score every page."""
    store = classifier_jobs.run_length_classifier(
        **_build_job_inputs(spark, data_dir, "length-classifier")
    )
    # With a single class there is no second probability, so fall back to the prediction (0 or 1).
    positive_prob = coalesce(get("probabilities", 1), col("prediction").cast("double"))
    return store.table("predictions").select(
        "doc_id", "label", positive_prob.alias("probability"), "prediction"
    )


def length_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length classifier's train and test accuracy alongside the majority-class baseline."""
    store = classifier_jobs.run_length_classifier(
        **_build_job_inputs(spark, data_dir, "length-classifier"), hold_out=True
    )
    positive_counts = (
        store.table("predictions")
        .groupBy("split")
        .agg(F.sum("label").alias("n_positive"))
    )
    report = store.table("accuracy").join(positive_counts, "split")
    return report.select(
        "split", "n_docs", "n_positive", "majority_share", "accuracy", "log_loss"
    )


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on 80% of the reader-labeled pages, and predict a topic for every page."""
    labels = read_table(spark, data_dir, "topic_labels")
    store = classifier_jobs.run_topic_classifier(
        topic_labels=labels, **_build_job_inputs(spark, data_dir, "classifier")
    )
    return store.table("predictions").select(
        "doc_id", "split", "topic", "prediction", "probability"
    )


def topic_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic classifier's confusion matrix on the test split."""
    return confusion_matrix(
        topic_classifier(spark, data_dir).filter(col("split") == "test"), "topic"
    )


def classifier_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation over the topic classifier's hash width and regularization strength."""
    labels = read_table(spark, data_dir, "topic_labels")
    store = classifier_jobs.select_topic_classifier(
        topic_labels=labels, **_build_job_inputs(spark, data_dir, "selection")
    )
    return store.table("trials")


def text_model_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation over two pairs of document frequency bounds, refitting the full pipeline."""
    return tune_text_model(
        spark, data_dir, new_output_folder(spark, "text-model")
    ).table("report")


def classifier_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier coefficient for each topic and vocabulary term."""
    model, features = fitted(spark, data_dir, VocabularyLimits())
    examples = features.join(
        known_topics(read_table(spark, data_dir, "topic_labels")), "doc_id"
    )
    classifier = train(examples, "topic", classifier_jobs.TOPIC_REG_PARAM)
    coefficients = classifier_jobs.get_term_coefficients(spark, classifier, model.space)
    return coefficients.select(col("label").alias("topic"), "term", "coefficient")


def nearest_centroid_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page the topic with the nearest centroid, as a baseline for trained classifiers."""
    _, features = fitted(spark, data_dir)
    pages = classifier_jobs.with_topics(
        features, read_table(spark, data_dir, "topic_labels")
    )
    centroids = centroid_points(pages.filter(col("split") == "train"), "topic")
    predictions = find_nearest_neighbor(to_sparse_points(features), centroids).toDF(
        "doc_id", "prediction", "cosine_similarity"
    )
    return pages.select("doc_id", "split", "topic").join(predictions, "doc_id", "left")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages into eight clusters by content, with each page's cosine similarity to its centroid."""
    return cluster_documents(fitted(spark, data_dir)[1])


def latent_semantic_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 latent semantic components of the page vectors and the share each explains."""
    return (
        embedding_jobs.run_latent_axes(**_build_job_inputs(spark, data_dir, "axes"))
        .table("axes")
        .drop("loadings")
    )


def latent_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbors for similarity requests in latent space, where related pages can match without shared terms."""
    store = embedding_jobs.run_latent_axes(**_build_job_inputs(spark, data_dir, "axes"))
    points = to_dense_points(store.table("coordinates"), "doc_id", "coordinates")
    return find_neighbors_for_requests(
        read_table(spark, data_dir, "similar_requests"), points
    )


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised eight-topic model and return each page's topic distribution with the topics' top terms."""
    store = embedding_jobs.run_topic_model(
        **_build_job_inputs(spark, data_dir, "topics")
    )
    ranked_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    # Safe to broadcast: one small row per topic.
    topics = broadcast(
        store.table("top_terms")
        .groupBy("topic_id")
        .agg(ranked_terms.alias("top_terms"))
    )
    topic_shares = store.table("mixtures").select(
        "doc_id", posexplode_outer("mixture").alias("topic_id", "topic_share")
    )
    return topic_shares.join(topics, "topic_id", "left").select(
        "doc_id", col("topic_id").cast("long"), "topic_share", "top_terms"
    )


def _embedding_columns() -> list[Column]:
    return [
        size("embedding").cast("long").alias("dimensions"),
        col("embedding").cast("array<double>"),
    ]


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-dimensional skip-gram embedding for each term."""
    store = embedding_jobs.run_word_vectors(
        **_build_job_inputs(spark, data_dir, "word-vectors")
    )
    return store.table("word_vectors").select(
        "term", "term_count", *_embedding_columns()
    )


def word_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each term's ten exact nearest neighbors by cosine similarity of word vectors."""
    store = embedding_jobs.run_word_vectors(
        **_build_job_inputs(spark, data_dir, "word-vectors")
    )
    neighbors = nearest_within(
        to_dense_points(store.table("word_vectors"), "term", "embedding"),
        positive_only=False,
    )
    return neighbors.withColumnsRenamed({"id": "term", "neighbor_id": "neighbor_term"})


def document_embedding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's dense embedding as the mean of its terms' learned word vectors."""
    store = embedding_jobs.run_document_embeddings(
        **_build_job_inputs(spark, data_dir, "embeddings")
    )
    return store.table("document_embeddings").select(
        "doc_id", "n_terms", *_embedding_columns()
    )


def embedding_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbors for similarity requests by embedding cosine similarity. Pages without terms are excluded."""
    store = embedding_jobs.run_document_embeddings(
        **_build_job_inputs(spark, data_dir, "embeddings")
    )
    points = to_dense_points(store.table("document_embeddings"), "doc_id", "embedding")
    return find_neighbors_for_requests(
        read_table(spark, data_dir, "similar_requests"), points
    )
