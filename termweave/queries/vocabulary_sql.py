"""DuckDB SQL equivalents of the queries in :mod:`termweave.queries.vocabulary`."""

from termweave.queries.sql_fragments import (
    UPDATED_CORPUS,
    HASHED_PAGES,
    LEARNED_PAGES,
    PAGE_TOKENS,
    PAGES,
    WHITESPACE_WORDS,
    hashed_feature_ctes,
    idf,
    vocabulary_feature_ctes,
    vocabulary_vector_ctes,
    build_query,
    token_ctes,
)

_VOCABULARY_SIZES = (1000, 20_000)

LEARNED_VOCABULARY = build_query(
    LEARNED_PAGES,
    f"SELECT term, feature AS feature_index, term_count, doc_freq, {idf('page')} AS idf FROM page_features",
)

TERM_STATUSES = build_query(
    LEARNED_PAGES,
    """SELECT term, term_count, doc_freq,
        CASE WHEN doc_freq < 2 THEN 'too_rare'
            WHEN doc_freq > 0.95 * (SELECT count(*) FROM page_docs) THEN 'too_common'
            WHEN term IN (SELECT term FROM page_features) THEN 'kept'
            ELSE 'over_cap' END AS status
    FROM page_frequencies""",
)

VOCABULARY_RETENTION = build_query(
    PAGE_TOKENS,
    *(
        vocabulary_feature_ctes(f"top_{size}", "page", size)
        for size in _VOCABULARY_SIZES
    ),
    "corpus AS (SELECT count(DISTINCT term) FILTER (length(term) > 1) AS size, count(*) AS total FROM page_terms)",
    " UNION ALL ".join(
        f"""SELECT {size}::BIGINT AS max_terms, count(*) AS kept_terms, (SELECT size FROM corpus) AS vocabulary_size,
            count(*) / (SELECT nullif(size, 0) FROM corpus) AS retention,
            coalesce(sum(term_count), 0) / (SELECT nullif(total, 0) FROM corpus) AS coverage
        FROM top_{size}_features"""
        for size in _VOCABULARY_SIZES
    ),
)

VOCABULARY_DRIFT = build_query(
    LEARNED_PAGES,
    vocabulary_vector_ctes("changed", UPDATED_CORPUS),
    """SELECT term, earlier.feature AS old_index, later.feature AS new_index,
        CASE WHEN old_index IS NULL THEN 'entered' WHEN new_index IS NULL THEN 'left' ELSE 'stayed' END AS status
    FROM page_features earlier FULL JOIN changed_features later USING (term)""",
)

TOKENIZER_COMPARISON = build_query(
    token_ctes("regex", PAGES),
    token_ctes("whitespace", PAGES, WHITESPACE_WORDS),
    " UNION ALL ".join(
        f"""SELECT '{name}' AS tokenizer, count(DISTINCT term) AS vocabulary_size, count(*) AS n_occurrences
        FROM {name}_terms WHERE length(term) > 1"""
        for name in ("regex", "whitespace")
    ),
)

WIDTH_COMPARISON = build_query(
    PAGE_TOKENS,
    *(hashed_feature_ctes(f"in_{width}", "page", width) for width in _VOCABULARY_SIZES),
    " UNION ALL ".join(
        f"""SELECT {width}::BIGINT AS num_features, count(*) AS distinct_terms,
            count(DISTINCT feature) AS occupied_buckets, distinct_terms - occupied_buckets AS collisions,
            (SELECT count(*) FROM in_{width}_counts) / (SELECT nullif(count(*), 0) FROM page_docs) AS mean_doc_buckets
        FROM in_{width}_features""" for width in _VOCABULARY_SIZES
    ),
)

BUCKET_COLLISIONS = build_query(
    HASHED_PAGES,
    """SELECT feature AS feature_index, count(*) AS distinct_terms, sum(n)::BIGINT AS term_count,
        first(term ORDER BY n DESC, term) AS top_term, max(n) / sum(n) AS top_share
    FROM (SELECT term, count(*) AS n FROM page_terms GROUP BY term) JOIN page_features USING (term)
    GROUP BY feature""",
)

HOST_STATISTICS = build_query(
    PAGE_TOKENS,
    """SELECT coalesce(nullif(host, ''), '(unknown)') AS host, count(*) AS n_docs,
        sum(len(words))::BIGINT AS n_words, sum(len(terms))::BIGINT AS n_terms,
        1 - n_terms / nullif(n_words, 0) AS stop_share,
        len(list_distinct(flatten(list(long_terms)))) AS vocabulary_size, vocabulary_size / n_docs AS density
    FROM (SELECT *, list_filter(terms, lambda term: length(term) > 1) AS long_terms FROM page_docs) GROUP BY 1""",
)

VOCABULARY_GROWTH = build_query(
    token_ctes(
        "page",
        f"SELECT *, crawled_at::DATE AS crawl_day FROM ({PAGES}) WHERE crawled_at IS NOT NULL",
    ),
    """first_seen AS (
        SELECT min(crawl_day) AS crawl_day FROM page_terms JOIN page_docs USING (id)
        WHERE length(term) > 1 GROUP BY term)""",
    """daily AS (
        SELECT crawl_day, count(*) AS n_docs,
            (SELECT count(*) FROM first_seen WHERE first_seen.crawl_day = page_docs.crawl_day) AS new_terms
        FROM page_docs GROUP BY crawl_day)""",
    """SELECT *, (sum(n_docs) OVER so_far)::BIGINT AS total_docs,
        (sum(new_terms) OVER so_far)::BIGINT AS vocabulary_size, vocabulary_size / total_docs AS density
    FROM daily WINDOW so_far AS (ORDER BY crawl_day)""",
)

DOCUMENT_KEYWORDS = build_query(
    LEARNED_PAGES,
    """SELECT id AS doc_id, row_number() OVER (PARTITION BY id ORDER BY round(raw, 6) DESC, term) AS rank, term,
        raw AS raw_weight
    FROM page_weights JOIN page_features USING (feature) QUALIFY rank <= 10""",
)

HOST_KEYWORDS = build_query(
    LEARNED_PAGES,
    "sized AS (SELECT id, host, count(*) OVER (PARTITION BY host) AS n_docs FROM page_docs WHERE host IS NOT NULL)",
    """profiles AS (
        SELECT host, term, sum(weight / n_docs) AS mean_weight
        FROM sized JOIN page_weights USING (id) JOIN page_features USING (feature) GROUP BY ALL)""",
    """SELECT host, row_number() OVER (PARTITION BY host ORDER BY round(mean_weight, 6) DESC, term) AS rank, term,
        mean_weight
    FROM profiles WHERE mean_weight > 0 QUALIFY rank <= 10""",
)
