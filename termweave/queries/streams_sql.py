"""DuckDB batch reference SQL for the final results of the queries in :mod:`termweave.queries.streams`."""

from termweave.queries.sql_fragments import (
    UPDATED_CORPUS,
    FEED_PAGES,
    HASHED_FEED,
    HASHED_PAGES,
    HASHED_SEARCHES,
    LATEST_CHANGES,
    cosine_similarity_sql,
    hashed_vector_ctes,
    idf,
    build_query,
    top_k_sql,
    single_query_scores_sql,
    token_ctes,
)

FEED_WEIGHTS = build_query(
    HASHED_PAGES,
    HASHED_FEED,
    "SELECT change_id, doc_id, feature AS feature_index, weight FROM feed_docs JOIN feed_weights USING (id)",
)

SEARCH_ALERTS = build_query(
    HASHED_PAGES,
    HASHED_FEED,
    HASHED_SEARCHES,
    f"""SELECT query_id AS search_id, change_id, doc_id, cosine_similarity
    FROM {cosine_similarity_sql("search", "feed")} JOIN feed_docs USING (id) WHERE round(cosine_similarity, 6) >= 0.1""",
)

CURRENT_TERMS = build_query(
    token_ctes("changed", UPDATED_CORPUS),
    "SELECT id AS doc_id, change_id, url, terms FROM changed_docs",
)

CURRENT_FREQUENCIES = build_query(
    hashed_vector_ctes("changed", UPDATED_CORPUS),
    f"SELECT feature AS feature_index, doc_freq, {idf('changed')} AS idf FROM changed_df",
)

CURRENT_TOP_TEN = build_query(
    HASHED_PAGES,
    hashed_vector_ctes(
        "latest",
        f"SELECT * FROM ({LATEST_CHANGES}) WHERE NOT is_deleted",
        fitted_on="page",
    ),
    f"""SELECT doc_id, change_id, rank, cosine_similarity
    FROM {top_k_sql(single_query_scores_sql("page", corpus="latest"), positive_only=False)} JOIN latest_docs USING (id)""",
)

HOURLY_VOCABULARY = build_query(
    token_ctes("feed", FEED_PAGES),
    """SELECT date_trunc('hour', crawled_at) AS hour_start, count(DISTINCT id) AS n_pages, count(term) AS n_terms,
        count(DISTINCT term) FILTER (length(term) > 1) AS vocabulary_size, vocabulary_size / n_pages AS density
    FROM feed_docs LEFT JOIN feed_terms USING (id) GROUP BY 1""",
)
