"""Tests for feature space comparison, which shuffles each document to its pairs only once."""

from termweave.operators import joins
from termweave.queries.similarity import hash_width_score_error
from termweave.queries.similarity_sql import HASHING_ERROR
from tests.support import assert_matches_sql


def test_hashing_errors_are_exact_with_partial_term_broadcast(
    spark, awkward_crawl, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    assert_matches_sql(
        hash_width_score_error(spark, awkward_crawl), HASHING_ERROR, awkward_crawl
    )
