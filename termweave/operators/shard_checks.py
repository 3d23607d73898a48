"""Data quality checks and schema discovery for input shards, given a table of ``shard`` and ``raw_line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    try_divide,
)

from termweave.functions.json_lines import (
    BLANK,
    DOCUMENT,
    MALFORMED,
    field_types,
    classify_line,
    parse_object,
    parse_utc_timestamp,
)
from termweave.functions.text import null_to_empty
from termweave.operators.analysis import is_first_document_row
from termweave.sources.scratch import materialize_measured


def validate_shards(lines: DataFrame) -> DataFrame:
    """Count each shard's blank, malformed and document lines, and its documents with missing or invalid fields."""
    parsed = lines.withColumn("record", parse_object("raw_line")).withColumn(
        "kind", classify_line("raw_line", "record")
    )
    is_document = col("kind") == DOCUMENT
    return parsed.groupBy("shard").agg(
        count("*").alias("n_lines"),
        count_if(col("kind") == BLANK).alias("n_blank"),
        count_if(is_document).alias("n_docs"),
        count_if(col("kind") == MALFORMED).alias("n_malformed"),
        count_if(is_document & (null_to_empty("record.text") == "")).alias("n_no_text"),
        count_if(is_document & (null_to_empty("record.url") == "")).alias("n_no_url"),
        count_if(is_document & parse_utc_timestamp("record.timestamp").isNull()).alias(
            "n_bad_time"
        ),
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """Return each top-level ``field_name`` and ``json_type`` with the count and fraction of documents that have it."""
    fields = lines.select(field_types("raw_line").alias("fields")).select(
        col("fields").isNotNull().alias("is_document"),
        posexplode_outer("fields").alias("position", "field"),
    )
    field_counts, metrics = materialize_measured(
        fields.groupBy("field.field_name", "field.json_type").agg(
            count("*").alias("n_docs"),
            count_if(col("is_document") & is_first_document_row()).alias("n_opened"),
        ),
        n_documents=F.sum("n_opened"),
    )
    doc_share = try_divide("n_docs", lit(metrics["n_documents"] or 0)).alias(
        "doc_share"
    )
    return field_counts.filter(col("json_type").isNotNull()).select(
        "field_name", "json_type", "n_docs", doc_share
    )
