"""Tests that compare approximate queries with exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from termweave.operators.search.approximate import Calibration
from termweave.plans.search_index import build_search_index, search_index
from termweave.queries import features, similarity, vocabulary
from termweave.queries.features_sql import HASHED_WEIGHTS
from termweave.queries.inputs import fitted, read_page_ids
from termweave.queries.similarity_sql import PAGE_NEIGHBORS
from termweave.queries.sql_fragments import HASHED_PAGES, PAGE_TOKENS, build_query
from tests.support import assert_same_rows, load_dense_weights, run_sql


@pytest.fixture(scope="module", params=["sample_crawl", "awkward_crawl"])
def crawl(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def cosines(crawl):
    """Return a map from document ID to row index and the cosine similarity matrix with its diagonal zeroed."""
    ids, vectors, _ = load_dense_weights(HASHED_WEIGHTS, crawl)
    matrix = vectors @ vectors.T
    np.fill_diagonal(matrix, 0)
    return {doc_id: index for index, doc_id in enumerate(ids)}, matrix


def assert_near_optimal_scores(rows, query_ids, cosines):
    index_by_id, matrix = cosines
    neighbors_by_query = defaultdict(list)
    for query_id, rank, neighbor_id, score in sorted(rows):
        assert (
            score
            == pytest.approx(matrix[index_by_id[query_id], index_by_id[neighbor_id]])
            and score > 0
        )
        neighbors_by_query[query_id].append((-round(score, 6), neighbor_id))
        assert rank == len(neighbors_by_query[query_id]) <= 10
    assert neighbors_by_query.keys() <= query_ids
    assert all(
        neighbors == sorted(set(neighbors)) for neighbors in neighbors_by_query.values()
    )
    optimal_sum = np.sort(
        matrix[[index_by_id[query_id] for query_id in query_ids]], axis=1
    )[:, -10:].sum()
    assert sum(row[-1] for row in rows) >= 0.9 * optimal_sum


def test_approximate_neighbor_scores_are_near_optimal(spark, crawl, cosines):
    assert_near_optimal_scores(
        similarity.approx_document_neighbors(spark, crawl).collect(),
        cosines[0].keys(),
        cosines,
    )


def test_estimated_search_depth_quality_is_close_to_exact(spark, sample_crawl):
    _, vectors, _ = load_dense_weights(HASHED_WEIGHTS, sample_crawl)
    matrix = vectors @ vectors.T
    np.fill_diagonal(matrix, 0)
    estimated = dict(similarity.search_depth_quality(spark, sample_crawl).collect())
    for depth in (8, 24):
        is_top_feature = (
            vectors > np.partition(vectors, -depth - 1)[:, [-depth - 1]]
        ).astype(np.float32)
        score_sum = np.sort(matrix * (is_top_feature @ is_top_feature.T > 0))[
            :, -10:
        ].sum()
        assert estimated[depth] == pytest.approx(
            score_sum / np.sort(matrix)[:, -10:].sum(), abs=0.05
        )


def test_indexed_search_scores_are_near_optimal(spark, crawl, cosines):
    query_ids = {
        doc_id
        for doc_id, in run_sql("SELECT query_doc_id FROM similar_requests", crawl)[1]
    }
    assert_near_optimal_scores(
        similarity.approx_indexed_search(spark, crawl).collect(),
        query_ids & cosines[0].keys(),
        cosines,
    )


def test_approximate_pairs_have_perfect_precision_and_high_recall(
    spark, crawl, cosines
):
    index_by_id, matrix = cosines
    rows = similarity.approx_similar_pairs(spark, crawl).collect()
    pair_scores = {
        (index_by_id[left], index_by_id[right]): score for left, right, score in rows
    }
    true_pairs = set(zip(*np.nonzero(np.triu(matrix >= 0.7999995))))
    duplicate_pairs = {pair for pair in true_pairs if matrix[pair] > 1 - 1e-12}
    assert len(pair_scores) == len(rows)
    assert pair_scores == pytest.approx({pair: matrix[pair] for pair in pair_scores})
    assert duplicate_pairs <= pair_scores.keys() <= true_pairs
    assert (
        len(pair_scores.keys() - duplicate_pairs)
        >= 0.9 * len(true_pairs - duplicate_pairs)
        > 0
    )


def test_vocabulary_estimates_are_within_five_percent(spark, crawl):
    exact_sql = """
        SELECT period, count(DISTINCT id), count(DISTINCT term) FILTER (length(term) > 1)
        FROM (SELECT id, unnest(['all', coalesce(crawled_at::DATE::VARCHAR, 'unknown')]) AS period FROM page_docs)
        LEFT JOIN page_terms USING (id) GROUP BY period"""
    exact = sorted(run_sql(build_query(PAGE_TOKENS, exact_sql), crawl)[1])
    estimated = sorted(vocabulary.approx_vocabulary_size(spark, crawl).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_all_frequent_terms_are_reported_within_error_bound(spark, crawl):
    exact = dict(
        run_sql(
            build_query(
                PAGE_TOKENS, "SELECT term, count(*) FROM page_terms GROUP BY term"
            ),
            crawl,
        )[1]
    )
    total = sum(exact.values())
    rows = vocabulary.approx_frequent_terms(spark, crawl).collect()
    assert {row.total_terms for row in rows} == {total}
    assert {term for term, count in exact.items() if count >= 0.0005 * total} <= {
        row.term for row in rows
    }
    for row in rows:
        assert (
            0.0003 * total
            <= exact[row.term]
            <= row.term_count
            <= exact[row.term] + 0.0001 * total
        )


def test_percentile_rank_error_is_within_half_a_percent(spark, crawl):
    measures_sql = "SELECT len(terms) AS n_terms, nonzeros, raw_norm FROM page_docs JOIN page_norms USING (id)"
    columns, exact = run_sql(build_query(HASHED_PAGES, measures_sql), crawl)
    sorted_values = {name: sorted(values) for name, values in zip(columns, zip(*exact))}
    rows = features.approx_vector_quantiles(spark, crawl).collect()
    assert len(rows) == 18
    for measure, percentile, estimate in rows:
        min_rank = max(math.floor((percentile - 0.5) * len(exact) / 100), 1)
        max_rank = math.ceil((percentile + 0.5) * len(exact) / 100)
        assert (
            sorted_values[measure][min_rank - 1] - 1e-9
            <= estimate
            <= sorted_values[measure][max_rank - 1] + 1e-9
        )


def test_unreachable_quality_target_raises_unless_exact_fallback_is_enabled(
    spark, awkward_crawl, tmp_path
):
    _, vectors = fitted(spark, awkward_crawl)
    with pytest.raises(ValueError, match="no depth"):
        build_search_index(vectors, str(tmp_path), calibration=Calibration(1.1))
    build_search_index(
        vectors, str(tmp_path), calibration=Calibration(1.1, exact_if_unreached=True)
    )
    actual = search_index(read_page_ids(spark, awkward_crawl), str(tmp_path))
    assert_same_rows(actual, run_sql(PAGE_NEIGHBORS, awkward_crawl)[1])


def test_term_count_index_is_smaller_and_returns_same_results(
    spark, sample_crawl, tmp_path
):
    model, vectors = fitted(spark, sample_crawl)
    sizes, results = [], []
    for index_dir, index_model in (
        (tmp_path / "vectors", None),
        (tmp_path / "counts", model),
    ):
        build_search_index(vectors, str(index_dir), model=index_model)
        sizes.append(sum(path.stat().st_size for path in index_dir.rglob("*.parquet")))
        results.append(
            search_index(
                read_page_ids(spark, sample_crawl).filter("id % 20 = 0"), str(index_dir)
            ).collect()
        )
    assert results[0] and sizes[1] < sizes[0] / 2
    assert_same_rows(*results)
