"""DuckDB reference SQL for the queries in :mod:`termweave.queries.features`."""

from termweave.queries.sql_fragments import (
    HASHED_PAGES,
    LEARNED_PAGES,
    PAGES,
    TEXT,
    WHITESPACE_WORDS,
    hashed_feature_ctes,
    hashed_vector_ctes,
    idf,
    vocabulary_feature_ctes,
    build_query,
    token_ctes,
    weights,
)

_HASH_WIDTHS = (1000, 20_000)
_TRIAL_DOC_LIMITS = (1000, 30_000)

HASHED_COUNTS = build_query(
    HASHED_PAGES,
    "SELECT id AS doc_id, feature AS feature_index, n AS term_count FROM page_counts",
)

IDF_WEIGHTS = build_query(
    HASHED_PAGES,
    f"""SELECT feature AS feature_index, coalesce(doc_freq, 0) AS doc_freq, {idf("page")} AS idf
    FROM range(20000) buckets(feature) LEFT JOIN page_df USING (feature)""",
)

VOCABULARY_COUNTS = build_query(
    LEARNED_PAGES,
    """SELECT id AS doc_id, feature AS feature_index, n AS term_count,
        n / sqrt(sum(n * n) OVER (PARTITION BY id)) AS unit_count
    FROM page_counts""",
)

HASHED_WEIGHTS = build_query(
    HASHED_PAGES,
    "SELECT id AS doc_id, feature AS feature_index, n AS term_count, raw AS raw_weight, weight FROM page_weights",
)

VOCABULARY_WEIGHTS = build_query(
    LEARNED_PAGES,
    """SELECT id AS doc_id, feature AS feature_index, term, raw AS raw_weight, weight
    FROM page_weights JOIN page_features USING (feature)""",
)

VECTOR_SUMMARIES = build_query(
    HASHED_PAGES,
    vocabulary_feature_ctes("learned", "page"),
    weights("learned", "page"),
    """SELECT id AS doc_id, vectorizer, dimensions, nonzeros, 1 - nonzeros / nullif(dimensions, 0) AS sparsity,
        raw_norm, unit_norm
    FROM (
        SELECT *, 'hashed' AS vectorizer, 20000 AS dimensions FROM page_norms
        UNION ALL SELECT *, 'vocabulary', (SELECT count(*) FROM learned_features) FROM learned_norms
    )""",
)

WHITESPACE_SUMMARIES = build_query(
    token_ctes("page", PAGES, WHITESPACE_WORDS),
    *(
        hashed_feature_ctes(f"in_{num_features}", "page", num_features)
        for num_features in _HASH_WIDTHS
    ),
    *(weights(f"in_{num_features}", "page") for num_features in _HASH_WIDTHS),
    " UNION ALL ".join(
        f"""SELECT doc_id, {num_features}::BIGINT AS num_features, len(terms) AS n_terms, nonzeros, raw_norm
        FROM page_docs JOIN in_{num_features}_norms USING (id)"""
        for num_features in _HASH_WIDTHS
    ),
)

CORPUS_STATISTICS = build_query(
    HASHED_PAGES,
    """SELECT n_docs, vocabulary_size, vocabulary_size / nullif(n_docs, 0) AS density, 20000::BIGINT AS dimensions,
        raw_norm, unit_norm
    FROM (
        SELECT count(*) AS n_docs, arg_min(raw_norm, id) AS raw_norm, arg_min(unit_norm, id) AS unit_norm,
            (SELECT count(DISTINCT term) FROM page_terms WHERE length(term) > 1) AS vocabulary_size
        FROM page_norms
    )""",
)

FEATURE_SAMPLES = build_query(
    HASHED_PAGES,
    f"""SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS record_no, left({TEXT}, 100) || '...' AS preview,
        len(words) AS n_words, len(terms) AS n_terms,
        concat(array_to_string(words[:10], ', '), '...') AS words_preview,
        concat(array_to_string(terms[:10], ', '), '...') AS terms_preview,
        20000::BIGINT AS dimensions, nonzeros, raw_norm, unit_norm
    FROM page_docs JOIN page_norms USING (id) QUALIFY record_no <= 20""",
)

CAPPED_STATISTICS = build_query(
    *(
        hashed_vector_ctes(
            f"first_{doc_limit}", f"{PAGES} ORDER BY doc_id LIMIT {doc_limit}"
        )
        for doc_limit in _TRIAL_DOC_LIMITS
    ),
    " UNION ALL ".join(
        f"""SELECT {doc_limit}::BIGINT AS doc_limit, count(*) AS n_docs, max(id) AS last_doc_id,
            (SELECT count(DISTINCT term) FROM first_{doc_limit}_terms WHERE length(term) > 1) AS vocabulary_size,
            arg_min(raw_norm, id) AS raw_norm
        FROM first_{doc_limit}_norms"""
        for doc_limit in _TRIAL_DOC_LIMITS
    ),
)

REQUESTED_VECTORS = build_query(
    HASHED_PAGES,
    f"""SELECT doc_id, left({TEXT}, 100) || '...' AS preview,
        coalesce(list(feature ORDER BY feature) FILTER (weight <> 0), []) AS feature_indexes,
        coalesce(list(weight ORDER BY feature) FILTER (weight <> 0), []) AS weights
    FROM page_docs LEFT JOIN page_weights USING (id)
    WHERE doc_id IN (SELECT query_doc_id FROM similar_requests) GROUP BY 1, 2""",
)

UNIT_EMBEDDINGS = build_query(
    """cleaned AS (
        SELECT vec_id,
            list_transform(coalesce(embedding, []), lambda x: CASE WHEN isfinite(x) THEN x::DOUBLE ELSE 0 END) AS v
        FROM embeddings)""",
    """measured AS (
        SELECT *, len(v) AS dimensions, len(list_filter(v, lambda x: x <> 0)) AS nonzeros,
            sqrt(coalesce(list_sum(list_transform(v, lambda x: x * x)), 0)) AS raw_norm
        FROM cleaned)""",
    """SELECT vec_id, dimensions, nonzeros, 1 - nonzeros / nullif(dimensions, 0) AS sparsity, raw_norm,
        list_transform(v, lambda x: coalesce(x / nullif(raw_norm, 0), 0)) AS unit_vector
    FROM measured""",
)
