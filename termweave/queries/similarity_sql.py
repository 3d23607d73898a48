"""Brute-force DuckDB reference SQL for the queries in :mod:`termweave.queries.similarity`."""

from termweave.queries.sql_fragments import (
    DOCUMENTS,
    HASHED_DOCUMENTS,
    HASHED_FEED,
    HASHED_PAGES,
    HASHED_SEARCHES,
    LEARNED_PAGES,
    PAGE_TOKENS,
    TOPICS,
    cosine_similarity_sql,
    hashed_feature_ctes,
    vocabulary_feature_ctes,
    vocabulary_vector_ctes,
    build_query,
    top_k_sql,
    single_query_scores_sql,
    weights,
)

_HASH_WIDTHS = (1000, 20_000)
_EXCLUDE_SELF_CONDITION = "q.id <> d.id"
_REQUESTED_CONDITION = (
    f"{_EXCLUDE_SELF_CONDITION} AND q.id IN (SELECT query_doc_id FROM similar_requests)"
)


def pair_cosines_sql(prefix: str) -> str:
    """Build a subquery of ``doc_pairs`` cosine similarities from ``{prefix}_weights``; null if a page is missing."""
    return f"""(
        SELECT pair_id, left_doc_id, right_doc_id,
            CASE WHEN left_doc_id IN (SELECT doc_id FROM web_docs) AND right_doc_id IN (SELECT doc_id FROM web_docs)
                THEN coalesce(total, 0) END AS cosine_similarity
        FROM doc_pairs LEFT JOIN (
            SELECT pair_id, sum(q.weight * d.weight) AS total
            FROM doc_pairs LEFT JOIN {prefix}_weights q ON q.id = left_doc_id
            LEFT JOIN {prefix}_weights d ON d.id = right_doc_id AND d.feature = q.feature GROUP BY pair_id
        ) USING (pair_id))"""


HASHED_TOP_TEN = build_query(
    HASHED_DOCUMENTS,
    f"SELECT id AS doc_id, rank, cosine_similarity FROM {top_k_sql(single_query_scores_sql('doc'), positive_only=False)}",
)

VOCABULARY_TOP_TEN = build_query(
    vocabulary_vector_ctes("doc", DOCUMENTS),
    f"SELECT id AS doc_id, rank, cosine_similarity FROM {top_k_sql(single_query_scores_sql('doc', 42), positive_only=False)}",
)

FIRST_PAGE_COSINES = build_query(
    HASHED_PAGES,
    f"SELECT id AS doc_id, cosine_similarity FROM {single_query_scores_sql('page')}",
)

SHARED_TERMS = build_query(
    LEARNED_PAGES,
    f"""SELECT best.id AS doc_id, rank, term, q.weight * d.weight AS contribution
    FROM {top_k_sql(single_query_scores_sql("page"), positive_only=False)} best
    JOIN page_weights q ON q.id = query_id
    JOIN page_weights d ON d.id = best.id AND d.feature = q.feature
    JOIN page_features ON page_features.feature = q.feature""",
)

PAIR_COSINES = build_query(HASHED_PAGES, f"SELECT * FROM {pair_cosines_sql('page')}")

REQUEST_NEIGHBORS = build_query(
    HASHED_PAGES,
    f"""scores AS (
        SELECT request_id AS query_id, query_doc_id, top_k, other.id,
            coalesce(cosine_similarity, 0) AS cosine_similarity
        FROM similar_requests JOIN page_docs other ON other.id <> query_doc_id
        LEFT JOIN {cosine_similarity_sql("page", "page", _REQUESTED_CONDITION)} found ON found.query_id = query_doc_id AND found.id = other.id
        WHERE query_doc_id IN (SELECT id FROM page_docs))""",
    f"""SELECT query_id AS request_id, query_doc_id, rank, id AS doc_id, cosine_similarity
    FROM {top_k_sql("scores", positive_only=False, k="coalesce(top_k, 10)")}""",
)

SEARCH_RESULTS = build_query(
    HASHED_PAGES,
    HASHED_SEARCHES,
    f"SELECT query_id AS search_id, rank, id AS doc_id, cosine_similarity FROM {top_k_sql(cosine_similarity_sql('search', 'page'))}",
)

FEED_NEIGHBORS = build_query(
    HASHED_PAGES,
    HASHED_FEED,
    f"""scores AS (
        SELECT found.* FROM {cosine_similarity_sql("feed", "page")} found
        JOIN feed_docs ON feed_docs.id = query_id AND doc_id <> found.id)""",
    f"SELECT query_id AS change_id, rank, id AS neighbor_id, cosine_similarity FROM {top_k_sql('scores')}",
)

PAGE_NEIGHBORS = build_query(
    HASHED_PAGES,
    f"""SELECT query_id AS doc_id, rank, id AS neighbor_id, cosine_similarity
    FROM {top_k_sql(cosine_similarity_sql("page", "page", _EXCLUDE_SELF_CONDITION))}""",
)

SAME_HOST_NEIGHBORS = build_query(
    HASHED_PAGES,
    """hosted_weights AS (
        SELECT id, (host, feature) AS feature, weight FROM page_weights JOIN page_docs USING (id)
        WHERE host IS NOT NULL)""",
    f"""SELECT host, doc_id, rank, id AS neighbor_id, cosine_similarity
    FROM {top_k_sql(cosine_similarity_sql("hosted", "hosted", _EXCLUDE_SELF_CONDITION))} JOIN web_docs ON doc_id = query_id""",
)

HOST_NEIGHBORS = build_query(
    HASHED_PAGES,
    """host_weights AS (
        SELECT host AS id, feature, total / nullif(sqrt(sum(total * total) OVER (PARTITION BY host)), 0) AS weight
        FROM (SELECT host, feature, sum(weight) AS total FROM page_weights JOIN page_docs USING (id) GROUP BY ALL))""",
    f"""SELECT query_id AS host, rank, id AS neighbor_host, cosine_similarity
    FROM {top_k_sql(cosine_similarity_sql("host", "host", _EXCLUDE_SELF_CONDITION))}""",
)

EMBEDDING_NEIGHBORS = build_query(
    """usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0)""",
    """scores AS (
        SELECT q.vec_id AS query_id, d.vec_id AS id, list_cosine_similarity(q.v, d.v) AS cosine_similarity
        FROM usable q JOIN usable d ON len(q.v) = len(d.v) AND q.vec_id <> d.vec_id)""",
    f"""SELECT query_id AS vec_id, rank, id AS neighbor_id, cosine_similarity
    FROM {top_k_sql("scores", positive_only=False)}""",
)

SIMILAR_PAIRS = build_query(
    HASHED_PAGES,
    f"""SELECT query_id AS left_doc_id, id AS right_doc_id, cosine_similarity
    FROM {cosine_similarity_sql("page", "page", "q.id < d.id")} WHERE round(cosine_similarity, 6) >= 0.8""",
)

HASHING_ERROR = build_query(
    PAGE_TOKENS,
    "unhashed_counts AS (SELECT id, term AS feature, count(*) AS n FROM page_terms GROUP BY ALL)",
    weights("unhashed", "page"),
    *(hashed_feature_ctes(f"in_{width}", "page", width) for width in _HASH_WIDTHS),
    *(weights(f"in_{width}", "page") for width in _HASH_WIDTHS),
    " UNION ALL ".join(
        f"""SELECT {width}::BIGINT AS num_features, count(gap) AS n_pairs, avg(gap) AS mean_error, max(gap) AS max_error
        FROM (
            SELECT abs(hashed.cosine_similarity - unhashed.cosine_similarity) AS gap
            FROM {pair_cosines_sql(f"in_{width}")} hashed
            JOIN {pair_cosines_sql("unhashed")} unhashed USING (pair_id)
        )"""
        for width in _HASH_WIDTHS
    ),
)

NEIGHBOR_OVERLAP = build_query(
    HASHED_PAGES,
    vocabulary_feature_ctes("learned", "page"),
    weights("learned", "page"),
    *(
        f"{prefix}_lists AS {top_k_sql(cosine_similarity_sql(prefix, prefix, _REQUESTED_CONDITION))}"
        for prefix in ("page", "learned")
    ),
    """lists AS (
        SELECT query_id, page_lists.rank AS hashed_rank, learned_lists.rank AS learned_rank
        FROM page_lists FULL JOIN learned_lists USING (query_id, id))""",
    """SELECT doc_id AS query_doc_id, count(hashed_rank) AS n_hashed, count(learned_rank) AS n_vocabulary,
        count(hashed_rank + learned_rank) AS n_shared
    FROM web_docs LEFT JOIN lists ON query_id = doc_id
    WHERE doc_id IN (SELECT query_doc_id FROM similar_requests) GROUP BY doc_id""",
)

TOPIC_PRECISION = build_query(
    HASHED_PAGES,
    f"topics AS (SELECT * FROM ({TOPICS}) SEMI JOIN page_docs USING (id))",
    "labelled_weights AS (SELECT * FROM page_weights SEMI JOIN topics USING (id))",
    f"""SELECT own.topic, count(DISTINCT own.id) AS n_docs, count(best.id) AS n_neighbors,
        count(*) FILTER (other.topic = own.topic) AS n_same, n_same / nullif(n_neighbors, 0) AS same_share
    FROM topics own LEFT JOIN {top_k_sql(cosine_similarity_sql("labelled", "labelled", _EXCLUDE_SELF_CONDITION))} best ON query_id = own.id
    LEFT JOIN topics other ON other.id = best.id GROUP BY own.topic""",
)
