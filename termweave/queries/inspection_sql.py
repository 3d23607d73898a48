"""DuckDB reference SQL for the queries in :mod:`termweave.queries.inspection`."""

from termweave.queries.sql_fragments import (
    DOCUMENTS,
    HASHED_DOCUMENTS,
    TEXT,
    id_at_position_sql,
    build_query,
    similarity_report_sql,
    token_ctes,
)

_TOKENS = token_ctes("doc", DOCUMENTS)
_VOCABULARY_SIZE_SELECT = "SELECT count(DISTINCT term) AS vocabulary_size FROM doc_terms WHERE length(term) > 1"

DOCUMENT_COUNT = "SELECT count(*) AS n_docs FROM documents"

TRIAL_CORPUS = "SELECT doc_id, n_chars FROM documents ORDER BY doc_id LIMIT 500"

SEARCH_CANDIDATES = "SELECT doc_id, n_chars FROM documents WHERE doc_id > (SELECT min(doc_id) FROM documents)"

TEXT_PREVIEWS = f"SELECT doc_id, left({TEXT}, 100) || '...' AS preview FROM documents"

LENGTH_LABELS = f"SELECT doc_id, (length({TEXT}) > 500)::BIGINT AS label FROM documents"

TOKEN_LISTS = build_query(_TOKENS, "SELECT doc_id, words, terms FROM doc_docs")

TOKEN_PREVIEWS = build_query(
    _TOKENS,
    """SELECT doc_id, concat(array_to_string(words[:10], ', '), '...') AS words_preview,
        concat(array_to_string(terms[:10], ', '), '...') AS terms_preview
    FROM doc_docs""",
)

ALL_TERM_OCCURRENCES = build_query(_TOKENS, "SELECT id AS doc_id, term FROM doc_terms")

VOCABULARY_SIZE = build_query(_TOKENS, _VOCABULARY_SIZE_SELECT)

VOCABULARY_DENSITY = build_query(
    _TOKENS,
    f"""SELECT *, vocabulary_size / nullif(n_docs, 0) AS density
    FROM (SELECT count(*) AS n_docs, ({_VOCABULARY_SIZE_SELECT}) AS vocabulary_size FROM documents)""",
)

VECTOR_SHAPES = (
    "SELECT doc_id, 20000::BIGINT AS dimensions, 'sparse' AS kind FROM documents"
)

FIRST_DOCUMENT_VECTOR = build_query(
    HASHED_DOCUMENTS,
    f"SELECT id AS doc_id, feature AS feature_index, weight FROM doc_weights WHERE id = {id_at_position_sql('doc')}",
)

FEATURE_SAMPLE = build_query(
    HASHED_DOCUMENTS,
    "SELECT doc_id, len(terms) AS n_terms, raw_norm FROM doc_docs JOIN doc_norms USING (id) ORDER BY id LIMIT 20",
)

FEATURE_TOTALS = build_query(
    HASHED_DOCUMENTS,
    """SELECT count(*) AS n_docs, coalesce(sum(len(terms)), 0)::BIGINT AS n_terms,
        coalesce(sum(nonzeros), 0)::BIGINT AS n_nonzeros
    FROM doc_docs JOIN doc_norms USING (id)""",
)

SIMILARITY_REPORT = build_query(HASHED_DOCUMENTS, similarity_report_sql("doc"))
