"""Tests that word vectors capture context and that document embeddings and similarity search are consistent with them."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from termweave.queries import learning
from termweave.queries.text_sql import TERM_LISTS
from termweave.session import run_concurrently
from tests.support import assert_same_rows, run_sql, normalize_rows


def load_term_lists(data_dir):
    return {doc_id: terms for doc_id, terms, *_ in run_sql(TERM_LISTS, data_dir)[1]}


def find_nearest_neighbors(keys, vectors, query_key, k):
    cosines = normalize_rows(vectors) @ normalize_rows(vectors)[keys.index(query_key)]
    ranked = sorted(
        (-round(cosine, 6), key, float(cosine))
        for key, cosine in zip(keys, cosines)
        if key != query_key
    )
    return [(rank, key, cosine) for rank, (_, key, cosine) in enumerate(ranked[:k], 1)]


@pytest.fixture(scope="module")
def learned(spark, awkward_crawl):
    """Collect the results of the four embedding queries. Training is deterministic, so all use the same vectors."""
    queries = [
        learning.word_vectors,
        learning.word_neighbors,
        learning.document_embedding_job,
        learning.embedding_similar_documents,
    ]
    return dict(
        zip(
            queries,
            run_concurrently(
                spark, lambda query: query(spark, awkward_crawl).collect(), queries
            ),
        )
    )


def test_frequently_adjacent_terms_have_higher_similarity(spark, sample_crawl):
    documents = load_term_lists(sample_crawl).values()
    counts = Counter(term for terms in documents for term in terms)
    table = learning.word_vectors(spark, sample_crawl).toArrow()
    terms = table["term"].to_pylist()
    vectors = np.stack(table["embedding"].to_numpy())
    assert dict(zip(terms, table["term_count"].to_pylist())) == counts
    assert (
        vectors.shape == (len(counts), 100)
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )

    frequent_vectors = {
        term: vector
        for term, vector in zip(terms, normalize_rows(vectors))
        if counts[term] >= 20
    }
    pair_counts = Counter(
        frozenset(pair) for terms in documents for pair in pairwise(terms)
    )
    frequent_pairs = [
        pair
        for pair, count in pair_counts.items()
        if count >= 5 and len(pair & frequent_vectors.keys()) == 2
    ]
    vector_sum = sum(frequent_vectors.values())
    mean_similarity = (vector_sum @ vector_sum - len(frequent_vectors)) / (
        len(frequent_vectors) * (len(frequent_vectors) - 1)
    )
    assert len(frequent_pairs) >= 100
    assert (
        np.mean(
            [
                frequent_vectors[first] @ frequent_vectors[second]
                for first, second in frequent_pairs
            ]
        )
        > mean_similarity + 0.02
    )


def test_words_from_same_topic_are_nearest_neighbors(learned):
    counts = {row.term: row.term_count for row in learned[learning.word_vectors]}
    neighbors = learned[learning.word_neighbors]
    music_neighbors = [
        row
        for row in neighbors
        if row.term.startswith("music") and counts[row.term] > 4
    ]
    assert (
        np.mean(
            [row.neighbor_term.startswith(("music", "word")) for row in music_neighbors]
        )
        > 0.9
    )


def test_word_neighbors_match_brute_force(learned):
    terms, _, _, vectors = zip(*learned[learning.word_vectors])
    vectors = np.array(vectors)
    expected = [
        (term, *neighbor)
        for term in terms
        for neighbor in find_nearest_neighbors(terms, vectors, term, 10)
    ]
    assert_same_rows(learned[learning.word_neighbors], expected)


def test_document_embedding_is_mean_of_word_vectors(learned, awkward_crawl):
    vector_by_term = {
        row.term: np.array(row.embedding) for row in learned[learning.word_vectors]
    }
    expected = [
        (
            doc_id,
            len(terms),
            100,
            (
                sum(map(vector_by_term.get, terms), np.zeros(100)) / max(len(terms), 1)
            ).tolist(),
        )
        for doc_id, terms in load_term_lists(awkward_crawl).items()
    ]
    assert_same_rows(learned[learning.document_embedding_job], expected)


def test_similar_documents_match_brute_force(learned, awkward_crawl):
    ids, _, _, vectors = zip(
        *(row for row in learned[learning.document_embedding_job] if row.n_terms)
    )
    requests = run_sql(
        "SELECT request_id, query_doc_id, coalesce(top_k, 10) FROM similar_requests",
        awkward_crawl,
    )[1]
    expected = [
        (request_id, doc_id, *neighbor)
        for request_id, doc_id, k in requests
        if doc_id in ids and k > 0
        for neighbor in find_nearest_neighbors(ids, np.array(vectors), doc_id, k)
    ]
    assert_same_rows(learned[learning.embedding_similar_documents], expected)
