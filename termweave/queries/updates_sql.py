"""DuckDB reference SQL that fully recomputes the results of the queries in :mod:`termweave.queries.updates`."""

from termweave.queries.sql_fragments import (
    UPDATED_CORPUS,
    FEED_PAGES,
    HASHED_PAGES,
    LEARNED_PAGES,
    cosine_similarity_sql,
    counts,
    hashed_vector_ctes,
    idf,
    build_query,
    top_k_sql,
    token_ctes,
    weights,
)

MERGED_CORPUS = f"""
    SELECT id AS doc_id, host, url, crawled_at, text,
        CASE WHEN change_id IS NULL THEN 'kept' WHEN id IN (SELECT doc_id FROM web_docs) THEN 'updated'
            ELSE 'inserted' END AS status
    FROM ({UPDATED_CORPUS})"""

MERGED_FEATURES = build_query(
    HASHED_PAGES,
    hashed_vector_ctes("changed", UPDATED_CORPUS, fitted_on="page"),
    "SELECT id AS doc_id, change_id, nonzeros, raw_norm FROM changed_docs JOIN changed_norms USING (id)",
)

IDF_CHANGES = build_query(
    HASHED_PAGES,
    hashed_vector_ctes("changed", UPDATED_CORPUS),
    f"""SELECT feature AS feature_index, coalesce(earlier.doc_freq, 0) AS old_df, coalesce(later.doc_freq, 0) AS new_df,
        {idf("page", "earlier.doc_freq")} AS old_idf, {idf("changed", "later.doc_freq")} AS new_idf
    FROM page_df earlier FULL JOIN changed_df later USING (feature)""",
)

REFRESHED_NEIGHBORS = build_query(
    HASHED_PAGES,
    hashed_vector_ctes("changed", UPDATED_CORPUS, fitted_on="page"),
    f"""SELECT query_id AS doc_id, rank, id AS neighbor_id, cosine_similarity
    FROM {top_k_sql(cosine_similarity_sql("changed", "changed", "q.id <> d.id"))}""",
)

FEED_VECTOR_SUMMARIES = build_query(
    LEARNED_PAGES,
    token_ctes("feed", FEED_PAGES),
    counts("feed", "feed", "page"),
    weights("feed", "feed", fitted_on="page"),
    """SELECT change_id, doc_id, len(terms) AS n_terms, len(terms) - coalesce(n_known, 0) AS n_unknown,
        nonzeros, raw_norm
    FROM feed_docs JOIN feed_norms USING (id)
    LEFT JOIN (SELECT id, sum(n)::BIGINT AS n_known FROM feed_counts GROUP BY id) USING (id)""",
)

REVISION_COSINES = build_query(
    HASHED_PAGES,
    hashed_vector_ctes(
        "changed",
        f"SELECT * FROM ({UPDATED_CORPUS}) WHERE change_id IS NOT NULL",
        fitted_on="page",
    ),
    f"""SELECT id AS doc_id, change_id, coalesce(cosine_similarity, 0) AS cosine_similarity
    FROM changed_docs SEMI JOIN page_docs USING (id)
    LEFT JOIN {cosine_similarity_sql("changed", "page", "q.id = d.id")} USING (id)""",
)
