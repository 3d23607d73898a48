"""DuckDB common table expressions (CTEs) for tokenization, TF-IDF and cosine similarity.

They share no code with the Spark implementation, so they can validate it independently. CTE builders
prepend ``prefix`` to the name of each CTE they define.
"""

from __future__ import annotations

TEXT = "coalesce(text, '')"
REGEX_WORDS = f"regexp_extract_all(lower({TEXT}), '[a-z0-9_]+')"
_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
WHITESPACE_WORDS = f"""CASE WHEN regexp_full_match({TEXT}, '{_WHITESPACE_PATTERN}+') THEN []
    ELSE regexp_split_to_array(regexp_replace(lower({TEXT}), '{_WHITESPACE_PATTERN}+$', ''), '{_WHITESPACE_PATTERN}') END"""

PAGES = "SELECT doc_id AS id, * FROM web_docs"
DOCUMENTS = "SELECT doc_id AS id, * FROM documents"
SEARCHES = "SELECT search_id AS id, query_text AS text FROM saved_searches"
FEED_PAGES = "SELECT DISTINCT change_id AS id, * FROM doc_feed WHERE NOT is_deleted"
TOPICS = "SELECT DISTINCT doc_id AS id, topic FROM topic_labels WHERE topic IS NOT NULL"
LATEST_CHANGES = """SELECT doc_id AS id, * FROM doc_feed
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY crawled_at DESC, change_id DESC) = 1"""
UPDATED_CORPUS = f"""
    SELECT doc_id AS id, NULL::BIGINT AS change_id, host, url, crawled_at, text
    FROM web_docs ANTI JOIN doc_feed USING (doc_id)
    UNION ALL
    SELECT id, change_id, host, url, crawled_at, text FROM ({LATEST_CHANGES}) WHERE NOT is_deleted"""

IS_JSON_OBJECT = (
    "CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' ELSE false END"
)
RECORDS = rf"""
    SELECT row_number() OVER (ORDER BY shard, line_no) - 1 AS id, shard, line_no, record,
        record ->> 'text' AS text, record ->> 'url' AS url,
        CASE WHEN regexp_full_match(record ->> 'timestamp', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(record ->> 'timestamp', '%Y-%m-%dT%H:%M:%SZ') END AS crawled_at
    FROM (SELECT *, CASE WHEN {IS_JSON_OBJECT} THEN raw_line END AS record FROM crawl_lines)
    WHERE record IS NOT NULL"""


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final ``SELECT``."""
    return "WITH RECURSIVE\n" + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def token_ctes(prefix: str, docs_sql: str, words_expr: str = REGEX_WORDS) -> str:
    """Build the ``_docs`` (``words`` and ``terms`` arrays) and ``_terms`` (one row per occurrence) CTEs."""
    return f"""
    {prefix}_docs AS MATERIALIZED (
        SELECT * EXCLUDE (stop_list), list_filter(words, lambda word: NOT list_contains(stop_list, word)) AS terms
        FROM (SELECT *, {words_expr} AS words, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM ({docs_sql}))
    ),
    {prefix}_terms AS MATERIALIZED (SELECT id, unnest(terms) AS term FROM {prefix}_docs)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | (({value}) >> {32 - bits}))"


def _murmur3_mix_k1(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def hashed_feature_ctes(prefix: str, source: str, width: int = 20_000) -> str:
    """Build the ``_features`` (term buckets from MurmurHash3 x86-32, seed 42) and per-document ``_counts`` CTEs."""
    little_endian = " || ".join(
        f"substr(bytes, 8 * block + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    mix_h1_expr = _multiply_uint32(
        f"{_rotate_left('xor(state, block)', 13)} * 5 + {0xE6546B64}::UBIGINT", 1
    )
    return f"""
    {prefix}_features AS MATERIALIZED (
        WITH encoded AS (
            SELECT DISTINCT term, strlen(term) AS size, hex(term) || '00000000' AS bytes FROM {source}_terms
        ), split AS (
            SELECT *, list_transform(range(size // 4 + 1), lambda block: ('0x' || {little_endian})::UBIGINT) AS plain
            FROM encoded
        ), scrambled AS (
            SELECT *, list_transform(plain, lambda block: {_murmur3_mix_k1("block")}) AS blocks FROM split
        ), absorbed AS (
            SELECT term, xor(xor(blocks[-1], size::UBIGINT),
                list_reduce([42::UBIGINT] || blocks[:size // 4], lambda state, block: {mix_h1_expr})) AS h
            FROM scrambled
        ), mixed_once AS (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM absorbed
        ), mixed_twice AS (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed_once
        ), finished AS (SELECT term, xor(h, h >> 16)::BIGINT AS h FROM mixed_twice)
        SELECT term, ((h - (h >> 31) * 4294967296) % {width} + {width}) % {width} AS feature FROM finished
    ), {counts(prefix, source, prefix)}"""


def vocabulary_feature_ctes(prefix: str, source: str, vocab_size: int = 20_000) -> str:
    """Build the ``_frequencies`` (all terms), ``_features`` (vocabulary) and per-document ``_counts`` CTEs."""
    return f"""
    {prefix}_frequencies AS (
        SELECT term, count(*) AS term_count, count(DISTINCT id) AS doc_freq FROM {source}_terms GROUP BY term
    ),
    {prefix}_features AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS feature
        FROM {prefix}_frequencies
        WHERE doc_freq BETWEEN 2 AND 0.95 * (SELECT count(*) FROM {source}_docs)
        QUALIFY feature < {vocab_size}
    ), {counts(prefix, source, prefix)}"""


def counts(prefix: str, source: str, features_prefix: str) -> str:
    return f"""
    {prefix}_counts AS MATERIALIZED (
        SELECT id, feature, count(*) AS n FROM {source}_terms JOIN {features_prefix}_features USING (term) GROUP BY ALL
    )"""


def idf(source: str, doc_freq: str = "doc_freq") -> str:
    return f"ln(((SELECT count(*) FROM {source}_docs) + 1) / (coalesce({doc_freq}, 0) + 1))"


def weights(prefix: str, source: str, fitted_on: str | None = None) -> str:
    """Build the ``_df`` (document frequency), ``_weights`` (raw and L2-normalized TF-IDF) and ``_norms`` CTEs."""
    return f"""
    {prefix}_df AS (SELECT feature, count(*) AS doc_freq, sum(n)::BIGINT AS term_count FROM {prefix}_counts GROUP BY ALL),
    {prefix}_weights AS MATERIALIZED (
        SELECT *, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY id)), 0), 0) AS weight
        FROM (
            SELECT id, feature, n, n * {idf(fitted_on or source)} AS raw
            FROM {prefix}_counts LEFT JOIN {fitted_on or prefix}_df USING (feature)
        )
    ),
    {prefix}_norms AS (
        SELECT id, count(nullif(raw, 0)) AS nonzeros, sqrt(coalesce(sum(raw * raw), 0)) AS raw_norm,
            sqrt(coalesce(sum(weight * weight), 0)) AS unit_norm
        FROM {source}_docs LEFT JOIN {prefix}_weights USING (id) GROUP BY id
    )"""


def hashed_vector_ctes(prefix: str, docs_sql: str, fitted_on: str | None = None) -> str:
    """Build the hashed TF-IDF CTEs for ``docs_sql``, reusing the IDF of the ``fitted_on`` prefix if given."""
    return ",".join(
        [
            token_ctes(prefix, docs_sql),
            hashed_feature_ctes(prefix, prefix),
            weights(prefix, prefix, fitted_on),
        ]
    )


def vocabulary_vector_ctes(prefix: str, docs_sql: str) -> str:
    """Build the learned-vocabulary TF-IDF CTEs for ``docs_sql``."""
    return ",".join(
        [
            token_ctes(prefix, docs_sql),
            vocabulary_feature_ctes(prefix, prefix),
            weights(prefix, prefix),
        ]
    )


def cosine_similarity_sql(
    query_prefix: str, corpus: str, condition: str = "true"
) -> str:
    """Build a subquery of cosine similarities for each query ``q`` and document ``d`` that share a feature."""
    return f"""(
        SELECT q.id AS query_id, d.id, sum(q.weight * d.weight) AS cosine_similarity
        FROM {query_prefix}_weights q JOIN {corpus}_weights d USING (feature) WHERE {condition} GROUP BY ALL)"""


def top_k_sql(scores: str, positive_only: bool = True, k: str = "10") -> str:
    """Build a subquery of the top ``k`` rows of ``scores`` per ``query_id``, with a ``rank`` column."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(cosine_similarity, 6) DESC, id) AS rank
        FROM {scores} WHERE {"round(cosine_similarity, 6) > 0" if positive_only else "true"} QUALIFY rank <= {k})"""


def id_at_position_sql(prefix: str, position: int = 0) -> str:
    return f"(SELECT id FROM {prefix}_docs ORDER BY id LIMIT 1 OFFSET {position})"


def single_query_scores_sql(
    prefix: str, position: int = 0, corpus: str | None = None
) -> str:
    """Build a subquery of every other document's cosine similarity to the one at ``position``, including zeros."""
    query_id = id_at_position_sql(prefix, position)
    return f"""(
        SELECT {query_id} AS query_id, id, coalesce(cosine_similarity, 0) AS cosine_similarity
        FROM {corpus or prefix}_docs LEFT JOIN {cosine_similarity_sql(prefix, corpus or prefix, f"q.id = {query_id}")} USING (id)
        WHERE id <> {query_id})"""


def similarity_report_sql(prefix: str, position: int = 0) -> str:
    return f"""
    SELECT query_id, left(coalesce(q.text, ''), 200) || '...' AS query_preview, rank, best.id AS doc_id,
        cosine_similarity, left(coalesce(d.text, ''), 300) || '...' AS preview
    FROM {top_k_sql(single_query_scores_sql(prefix, position), positive_only=False)} best
    JOIN {prefix}_docs q ON q.id = query_id JOIN {prefix}_docs d ON d.id = best.id"""


PAGE_TOKENS = token_ctes("page", PAGES)
HASHED_PAGES = hashed_vector_ctes("page", PAGES)
LEARNED_PAGES = vocabulary_vector_ctes("page", PAGES)
HASHED_DOCUMENTS = hashed_vector_ctes("doc", DOCUMENTS)
HASHED_FEED = hashed_vector_ctes("feed", FEED_PAGES, fitted_on="page")
HASHED_SEARCHES = hashed_vector_ctes("search", SEARCHES, fitted_on="page")
