"""DuckDB reference SQL for the queries in :mod:`termweave.queries.graphs`."""

from termweave.queries.similarity_sql import SIMILAR_PAIRS, pair_cosines_sql
from termweave.queries.sql_fragments import HASHED_PAGES, TOPICS, build_query

_EDGES = f"""
    edges AS MATERIALIZED (
        SELECT source, target, max(cosine_similarity) AS cosine
        FROM (
            SELECT unnest([left_doc_id, right_doc_id]) AS source, unnest([right_doc_id, left_doc_id]) AS target, *
            FROM {pair_cosines_sql("page")}
        )
        WHERE source <> target AND cosine_similarity > 0 GROUP BY ALL)"""

SIMILARITY_GROUPS = build_query(
    f"""links AS MATERIALIZED (
        SELECT unnest([left_doc_id, right_doc_id]) AS source, unnest([right_doc_id, left_doc_id]) AS target
        FROM ({SIMILAR_PAIRS}))""",
    """reachable(doc_id, source) AS (
        SELECT doc_id, doc_id FROM web_docs UNION SELECT doc_id, target FROM reachable JOIN links USING (source))""",
    """SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT doc_id, min(source) AS group_id FROM reachable GROUP BY doc_id)""",
)

PAGE_RANKS = build_query(
    HASHED_PAGES,
    _EDGES,
    "shares AS MATERIALIZED (SELECT *, cosine / sum(cosine) OVER (PARTITION BY source) AS share FROM edges)",
    """ranks(step, doc_id, score) AS (
        SELECT 0, doc_id, 1 / count(*) OVER () FROM web_docs
        UNION ALL
        SELECT step + 1, doc_id, 0.85 * coalesce(received, 0)
            + (0.15 + 0.85 * sum(CASE WHEN received IS NULL THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
        FROM ranks LEFT JOIN (
            SELECT target AS doc_id, sum(score * share) AS received FROM ranks JOIN shares ON source = doc_id GROUP BY 1
        ) USING (doc_id)
        WHERE step < 20)""",
    "SELECT doc_id, score FROM ranks WHERE step = 20",
)

PROPAGATED_TOPICS = build_query(
    HASHED_PAGES,
    _EDGES,
    f"""reached(id, topic, hops) USING KEY (id) AS (
        SELECT id, topic, 0::BIGINT FROM ({TOPICS})
        UNION ALL
        SELECT target, first(topic ORDER BY round(cosine, 6) DESC, source), max(hops) + 1
        FROM reached JOIN edges ON source = id
        WHERE round(cosine, 6) >= 0.1 AND target NOT IN (SELECT id FROM recurring.reached) GROUP BY target)""",
    "SELECT doc_id, topic, hops FROM web_docs LEFT JOIN reached ON id = doc_id",
)
