"""Unsupervised clustering and topic modelling: cosine k-means and latent Dirichlet allocation."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    least,
    lit,
    min_by,
    shiftleft,
    sqrt,
    when,
)

from termweave.functions.vectors import nonzeros, stored_indices, stored_values
from termweave.operators.joins import lookup_join
from termweave.operators.learning.classification import without_summary
from termweave.operators.learning.topics import (
    fit_topics,
    persist_batches,
    topic_mixtures,
)
from termweave.operators.profiles import centroid_points
from termweave.operators.search.neighbors import find_nearest_neighbor
from termweave.operators.search.scoring import get_document_vector, score_against
from termweave.operators.search.tiles import to_sparse_points
from termweave.operators.tfidf import explode_vectors
from termweave.operators.vectorizers import Vocabulary
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize, materialize_measured

MIN_CONVERGED_FRACTION = 0.98
_SAME_DIRECTION_COSINE = 1 - 1e-9


def _score_against_centroid(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``cluster_id`` and each document's ``cosine_similarity`` to its cluster centroid."""
    join_key = shiftleft("cluster_id", 32) + col("feature_index")
    weights = explode_vectors(docs, "doc_id", "cluster_id", weight="vector").withColumn(
        "slot", join_key
    )
    sums = weights.groupBy("cluster_id", "slot").agg(F.sum("weight").alias("total"))
    norm = sqrt(F.sum(F.pow("total", 2)).over(Window.partitionBy("cluster_id")))
    centroids, metrics = materialize_measured(
        sums.select("slot", (col("total") / norm).alias("mean"))
    )
    joined = lookup_join(
        weights, centroids, 32 * metrics["n_rows"], "slot", spread_by="doc_id"
    )
    cosine = least(F.sum(col("weight") * col("mean")), lit(1.0))
    return joined.groupBy("doc_id", "cluster_id").agg(cosine.alias("cosine_similarity"))


def _cluster_until_converged(
    docs: DataFrame, k: int, iterations: int, seed: int
) -> DataFrame:
    """Add ``cluster_id``, refitting with double the iterations if k-means hits the limit before assignments stabilize."""
    while True:
        kmeans = KMeans(
            featuresCol="vector",
            k=k,
            distanceMeasure="cosine",
            maxIter=iterations,
            seed=seed,
        )
        model = kmeans.setPredictionCol("cluster_id").fit(docs)
        has_converged = model.summary.numIter < iterations
        assigned = (
            without_summary(model)
            .transform(docs)
            .withColumn("cluster_id", col("cluster_id").cast("long"))
        )
        if has_converged:
            return assigned
        nearest = find_nearest_neighbor(
            to_sparse_points(assigned, "cluster_id"),
            centroid_points(assigned, "cluster_id"),
        )
        if (
            nearest.agg(avg((col("id") == col("neighbor_id")).cast("double"))).first()[
                0
            ]
            >= MIN_CONVERGED_FRACTION
        ):
            return assigned
        iterations *= 2


def cluster_documents(
    features: DataFrame, k: int = 8, iterations: int = 30, seed: int = 0
) -> DataFrame:
    """Return each ``doc_id`` with its ``cluster_id`` and ``cosine_similarity`` to the cluster centroid.

    Both are null for zero vectors. No cluster is left empty while another contains distinct vectors.
    """
    unassigned = features.select(
        "doc_id", lit(None).cast("long").alias("cluster_id"), lit(None).cast("double")
    )
    docs, metrics = materialize_measured(
        features.filter(nonzeros("vector") > 0).select("doc_id", "vector")
    )
    if not metrics["n_rows"]:
        return unassigned.toDF("doc_id", "cluster_id", "cosine_similarity")
    docs = _cluster_until_converged(docs, k, iterations, seed)
    while True:
        scored, fit_metrics = materialize_measured(
            _score_against_centroid(docs),
            used=collect_set("cluster_id"),
            worst_fit=F.min("cosine_similarity"),
            worst_id=min_by("doc_id", "cosine_similarity"),
        )
        empty_clusters = set(range(k)) - set(fit_metrics["used"])
        if not empty_clusters or fit_metrics["worst_fit"] >= _SAME_DIRECTION_COSINE:
            return features.select("doc_id").join(scored, "doc_id", "left")
        # Reseed an empty cluster with the document farthest from its centroid and any duplicates of its vector.
        similarities = score_against(
            docs, get_document_vector(docs, fit_metrics["worst_id"])
        )
        new_cluster_id = when(
            col("cosine_similarity") >= _SAME_DIRECTION_COSINE, min(empty_clusters)
        ).otherwise(col("cluster_id"))
        docs = materialize(
            similarities.select("doc_id", "vector", new_cluster_id.alias("cluster_id"))
        )


def learn_topics(
    features: DataFrame,
    vocabulary: Vocabulary,
    n_topics: int = 8,
    terms_per_topic: int = 10,
    passes: int = 30,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit an LDA topic model to ``counts`` using expectation-maximization.

    Each of the ``passes`` reads every document. MLlib's online optimizer does not, even at a sampling
    rate of 1: it samples with replacement and misses over a third of the documents per pass. MLlib's EM
    optimizer shuffles a graph with one edge per document-term pair.

    Returns each topic's top terms (``topic_id``, ``rank``, ``term``, ``term_weight``) and each
    document's topic ``mixture``, which is null for documents with no vocabulary terms.
    """
    spark = features.sparkSession
    schema = "topic_id long, rank long, term string, term_weight double"
    if features.filter(nonzeros("counts") > 0).isEmpty():
        null_mixture = lit(None).cast("array<double>").alias("mixture")
        return create_dataframe(spark, schema), features.select("doc_id", null_mixture)
    count_cols = stored_indices("counts").alias("indices"), stored_values(
        "counts"
    ).cast("array<float>").alias("values")
    batches = persist_batches(features.select("doc_id", *count_cols))
    term_counts = fit_topics(batches, vocabulary.width, n_topics, passes, seed)
    top_terms = [
        (topic, rank, vocabulary.terms[feature], weights[feature])
        for topic, weights in enumerate((term_counts / term_counts.sum(axis=0)).T)
        for rank, feature in enumerate(
            np.argsort(-weights, kind="stable")[:terms_per_topic], 1
        )
    ]
    mixtures = topic_mixtures(
        batches, term_counts, features.schema["doc_id"].dataType.simpleString()
    )
    return create_dataframe(spark, schema, *zip(*top_terms)), mixtures
