"""Test approximate queries and ML models on crawls that contain no terms."""

import pytest

from termweave.queries import features, learning, similarity, streams, vocabulary
from termweave.session import run_concurrently

# Expected row counts per query: (crawl of four pages with no tokens, empty crawl).
ROW_COUNTS = {
    features.approx_vector_quantiles: (18, 0),
    vocabulary.approx_vocabulary_size: (2, 1),
    vocabulary.approx_frequent_terms: (0, 0),
    similarity.approx_document_neighbors: (0, 0),
    similarity.approx_indexed_search: (0, 0),
    similarity.approx_similar_pairs: (0, 0),
    streams.stream_topic_scoring: (1, 0),
    learning.length_classifier_job: (4, 0),
    learning.length_classifier_accuracy: (2, 0),
    learning.topic_classifier: (4, 0),
    learning.classifier_model_selection: (4, 4),
    learning.classifier_term_weights: (2, 0),
    learning.document_clusters: (4, 0),
    learning.latent_semantic_axes: (0, 0),
    learning.latent_similar_documents: (0, 0),
    learning.topic_confusion: (0, 0),
    similarity.search_depth_quality: (17, 17),
    learning.topic_model: (4, 0),
    learning.word_vectors: (0, 0),
    learning.word_neighbors: (0, 0),
    learning.document_embedding_job: (4, 0),
    learning.embedding_similar_documents: (0, 0),
}


@pytest.mark.parametrize("query", ROW_COUNTS, ids=lambda query: query.__name__)
def test_query_returns_expected_row_counts(spark, wordless_crawl, empty_crawl, query):
    counts = run_concurrently(
        spark,
        lambda crawl: len(query(spark, crawl).collect()),
        [wordless_crawl, empty_crawl],
    )
    assert tuple(counts) == ROW_COUNTS[query]
