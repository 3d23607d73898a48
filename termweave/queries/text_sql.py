"""DuckDB reference SQL for the queries in :mod:`termweave.queries.text`."""

from termweave.queries.sql_fragments import (
    PAGE_TOKENS,
    RECORDS,
    REGEX_WORDS,
    TEXT,
    WHITESPACE_WORDS,
    build_query,
)

_UNICODE_TOKEN_PATTERN = r"[\pL\pM\p{Nl}\p{Nd}\p{Pc}\x{200C}\x{200D}]+"

REGEX_TOKENS = (
    f"SELECT doc_id, {REGEX_WORDS} AS words, len(words) AS n_words FROM web_docs"
)

UNICODE_TOKENS = f"""
    SELECT doc_id, regexp_extract_all(lower({TEXT}), '{_UNICODE_TOKEN_PATTERN}') AS words, len(words) AS n_words FROM documents"""

WHITESPACE_TOKENS = (
    f"SELECT doc_id, {WHITESPACE_WORDS} AS words, len(words) AS n_words FROM web_docs"
)

TERM_LISTS = build_query(
    PAGE_TOKENS,
    "SELECT doc_id, terms, len(words) AS n_words, len(terms) AS n_terms FROM page_docs",
)

TERM_OCCURRENCES = build_query(
    PAGE_TOKENS, "SELECT id AS doc_id, term FROM page_terms WHERE length(term) > 1"
)

DENSE_IDS = """
    SELECT source_id, row_number() OVER (ORDER BY text NULLS FIRST, source_id) - 1 AS doc_id
    FROM (SELECT doc_id AS source_id, text FROM web_docs)"""

SHARD_VALIDATION = rf"""
    SELECT shard, count(*) AS n_lines,
        count(*) FILTER (regexp_full_match(raw_line, '[ \t]*')) AS n_blank,
        count(id) AS n_docs,
        n_lines - n_blank - n_docs AS n_malformed,
        count(id) FILTER ({TEXT} = '') AS n_no_text,
        count(id) FILTER (coalesce(url, '') = '') AS n_no_url,
        count(id) FILTER (crawled_at IS NULL) AS n_bad_time
    FROM crawl_lines LEFT JOIN ({RECORDS}) USING (shard, line_no) GROUP BY shard"""

SHARD_FIELDS = build_query(
    f"records AS ({RECORDS})",
    """fields AS (
        SELECT records.id, field.key AS field_name, arg_max(field.type, field.id) AS kind
        FROM records, json_each(record) field GROUP BY ALL)""",
    """SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS n_docs, count(*) / (SELECT count(*) FROM records) AS doc_share
    FROM fields GROUP BY 1, 2""",
)
