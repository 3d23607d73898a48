"""Test clustering, latent semantic analysis (LSA) and topic models against dense linear algebra and human labels."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, repeat

from termweave.operators.analysis import Analyzer
from termweave.operators.learning.clustering import cluster_documents, learn_topics
from termweave.operators.tfidf import fit_transform
from termweave.operators.vectorizers import VocabularyLimits
from termweave.queries import learning
from termweave.queries.features_sql import HASHED_WEIGHTS
from termweave.queries.sql_fragments import TOPICS
from termweave.sources.tables import read_table
from tests.support import load_dense_weights, run_sql, normalize_rows
from tests.test_growth import measure_shuffle


@pytest.mark.parametrize("crawl", ["sample_crawl", "awkward_crawl"])
def test_clustering_converges(spark, request, crawl):
    data_dir = request.getfixturevalue(crawl)
    ids, vectors, _ = load_dense_weights(HASHED_WEIGHTS, data_dir)
    rows = sorted(learning.document_clusters(spark, data_dir).collect())
    has_terms = vectors.any(axis=1)
    assert [(row.doc_id, row.cluster_id is not None) for row in rows] == list(
        zip(ids, has_terms)
    )
    clusters, scores = map(
        np.array, zip(*(row[1:] for row in rows if row.cluster_id is not None))
    )
    assert set(clusters) == set(range(8))
    members = vectors[has_terms]
    cosines = (
        members
        @ normalize_rows(
            np.array([members[clusters == cluster].sum(axis=0) for cluster in range(8)])
        ).T
    )
    assert scores == pytest.approx(cosines[np.arange(len(members)), clusters])
    assert (cosines.max(axis=1) <= scores + 1e-9).mean() >= 0.98


@pytest.mark.parametrize("n_distinct", [1, 3, 8])
def test_one_cluster_per_distinct_vector_up_to_k(spark, n_distinct):
    texts = [
        "",
        *(["first page"] * 400),
        *(f"page rare{i}" for i in range(n_distinct - 1)),
    ]
    _, features_df = fit_transform(
        spark.createDataFrame(enumerate(texts), "doc_id long, text string"), Analyzer()
    )
    rows = sorted(cluster_documents(features_df).collect())[1:]
    assert len({row.cluster_id for row in rows}) == n_distinct
    assert [row.cosine_similarity for row in rows] == pytest.approx([1] * len(rows))


def test_singular_values_match_dense_decomposition(spark, sample_crawl):
    _, vectors, _ = load_dense_weights(HASHED_WEIGHTS, sample_crawl)
    expected = np.sqrt(np.linalg.eigvalsh(vectors @ vectors.T)[::-1][:20])
    axes, singular_values, energy_ratios = zip(
        *sorted(learning.latent_semantic_axes(spark, sample_crawl).collect())
    )
    assert axes == tuple(range(1, 21))
    assert singular_values == pytest.approx(expected, rel=0.005)
    assert energy_ratios == pytest.approx(
        np.square(singular_values) / vectors.any(axis=1).sum()
    )


def test_lsa_search_matches_dense_decomposition(spark, awkward_crawl):
    ids, vectors, _ = load_dense_weights(HASHED_WEIGHTS, awkward_crawl)
    embeddings = normalize_rows(
        vectors @ np.linalg.svd(vectors, full_matrices=False)[2][:20].T
    )
    rows = (
        learning.latent_similar_documents(spark, awkward_crawl)
        .filter(f"query_doc_id = {ids[0]}")
        .collect()
    )
    assert len(rows) > 100 and all(row.doc_id != ids[0] for row in rows)
    expected = [
        embeddings[0] @ embeddings[ids.index(row.doc_id)]
        for row in rows
        if row.rank <= 60
    ]
    assert [row.cosine_similarity for row in rows if row.rank <= 60] == pytest.approx(
        expected, abs=0.02
    )


def test_learned_topics_align_with_human_labels(spark, sample_crawl):
    mixtures, top_terms = defaultdict(dict), set()
    for row in (
        learning.topic_model(spark, sample_crawl)
        .filter("topic_id IS NOT NULL")
        .collect()
    ):
        mixtures[row.doc_id][row.topic_id] = row.topic_share
        top_terms.add(tuple(row.top_terms))
    assert len(top_terms) == 8 and all(len(terms) == 10 for terms in top_terms)
    assert all(
        sum(mixture.values()) == pytest.approx(1) for mixture in mixtures.values()
    )
    labels_by_topic = defaultdict(Counter)
    for doc_id, label in run_sql(TOPICS, sample_crawl)[1]:
        if doc_id in mixtures:
            labels_by_topic[max(mixtures[doc_id], key=mixtures[doc_id].get)][label] += 1
    label_counts = sum(labels_by_topic.values(), Counter())
    n_majority_matches = sum(
        max(labels.values()) for labels in labels_by_topic.values()
    )
    assert (
        n_majority_matches - max(label_counts.values())
    ) / label_counts.total() >= 0.15


def test_single_topic_training_pass_reads_every_document(spark):
    docs_df = (
        spark.range(3000)
        .select("id", repeat(concat("id", lit(" ")), 50))
        .toDF("doc_id", "text")
    )
    model, features_df = fit_transform(
        docs_df, Analyzer(), VocabularyLimits(min_docs=1)
    )
    top_terms_df, _ = learn_topics(
        features_df, model.space, n_topics=2, terms_per_topic=3000, passes=1
    )
    # Each document has a unique term, so a skipped document would leave its term at a near-zero initial weight.
    weights = [
        weight
        for _, weight in top_terms_df.groupBy("term").sum("term_weight").collect()
    ]
    assert len(weights) == 3000 and min(weights) > 0.5 / 3000


def test_topic_training_shuffles_only_aggregates(spark):
    text = concat_ws(" ", col("id") % 7, col("id") % 11 + 7).alias("text")
    docs_df = spark.range(0, 3000, 1, 4).select(col("id").alias("doc_id"), text)
    model, features_df = fit_transform(docs_df, Analyzer(), VocabularyLimits())
    mixtures, n_shuffled = measure_shuffle(
        spark, lambda: learn_topics(features_df, model.space, passes=3)[1]
    )
    assert [sum(row.mixture) for row in mixtures] == pytest.approx([1] * 3000)
    assert n_shuffled < 100
