"""DuckDB reference SQL for the only query in :mod:`termweave.queries.learning` with an exact expected result."""

from termweave.queries.sql_fragments import (
    HASHED_PAGES,
    TOPICS,
    cosine_similarity_sql,
    build_query,
    top_k_sql,
)

CENTROID_TOPICS = build_query(
    HASHED_PAGES,
    f"""splits AS (
        SELECT id, topic, CASE WHEN topic IS NULL THEN 'unlabeled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split
        FROM page_docs LEFT JOIN ({TOPICS}) USING (id))""",
    """centroid_weights AS (
        SELECT topic AS id, feature, total / nullif(sqrt(sum(total * total) OVER (PARTITION BY topic)), 0) AS weight
        FROM (
            SELECT topic, feature, sum(weight) AS total FROM page_weights JOIN splits USING (id)
            WHERE split = 'train' GROUP BY ALL
        ))""",
    f"""scores AS (
        SELECT query_id, id, coalesce(cosine_similarity, 0) AS cosine_similarity
        FROM (
            SELECT doc_id AS query_id, unnest((SELECT list(DISTINCT topic) FROM splits WHERE split = 'train')) AS id
            FROM web_docs
        ) LEFT JOIN {cosine_similarity_sql("page", "centroid")} USING (query_id, id))""",
    f"""SELECT splits.id AS doc_id, split, topic, best.id AS prediction, cosine_similarity
    FROM splits LEFT JOIN {top_k_sql("scores", positive_only=False, k="1")} best ON query_id = splits.id""",
)
