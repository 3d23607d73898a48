"""Readers for a crawl's Parquet tables. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.sources.files import spread_if_small

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "web_docs": "doc_id bigint, host string, url string, crawled_at timestamp_ntz, text string",
    "crawl_lines": "shard string, line_no bigint, raw_line string",
    "doc_feed": (
        "change_id bigint, doc_id bigint, is_deleted boolean, host string, url string,"
        " crawled_at timestamp_ntz, queued_at timestamp_ntz, text string"
    ),
    "topic_labels": "doc_id bigint, topic string, labeled_at timestamp_ntz",
    "doc_pairs": "pair_id bigint, left_doc_id bigint, right_doc_id bigint",
    "similar_requests": "request_id bigint, query_doc_id bigint, top_k int, requested_at timestamp_ntz",
    "saved_searches": "search_id bigint, query_text string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Evenly distributed repartition keys for tables whose rows are expensive to process.
_REPARTITION_KEYS = {
    "web_docs": ["doc_id"],
    "documents": ["doc_id"],
    "crawl_lines": ["shard", "line_no"],
}
MAX_STOP_WORDS = 50_000


def read_ids(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read only the ``doc_id`` column of a document table."""
    return spark.read.schema("doc_id bigint").parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Small text tables are repartitioned across all cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        spread_if_small(df, *_REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream, starting with existing files and picking up new ones as they arrive."""
    # The braces make the path a glob, which lets the file source accept a single file as well as a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the sorted stop words. The list is serialized with every task, so a size limit is enforced."""
    rows = (
        read_table(spark, data_dir, "stop_words")
        .orderBy("word")
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"the stop list has more than {MAX_STOP_WORDS} words")
    return tuple(row.word for row in rows if row.word is not None)
