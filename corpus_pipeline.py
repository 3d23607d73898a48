"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables.
All stages process text without truncation, accept nulls in any column, and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from termweave.llm.decontamination import flag_contaminated
from termweave.llm.packing import pack_documents
from termweave.llm.pii import detect_pii
from termweave.llm.pii_examples import generate_synthetic_examples
from termweave.llm.pii_model import train_span_model
from termweave.llm.quality import fit_language_profiles, evaluate_quality
from termweave.llm.queries import read_table, word_encoding
from termweave.llm.simhash import drop_near_duplicates
from termweave.sources.scratch import (
    IterationCheckpointer,
    create_scratch_path,
    scratch_scope,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or a poor match for its language profile.

    Rows are evaluated individually, so duplicates and nulls in other columns are kept. Extra columns are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return (
        evaluate_quality(docs, fit_language_profiles(docs))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates.

    Null and empty texts form one cluster, and identical rows are deduplicated. Extra columns are dropped.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item.

    Null and empty texts never match. Duplicate rows are all kept or all dropped. Extra columns are dropped.
    """
    flagged_df = flag_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for redacted rows.

    All rows are kept. Rows without PII, including those with null text, are unchanged. Extra columns are dropped.
    """
    pii_df = detect_pii(
        docs.select(DOCUMENT_COLUMNS),
        train_span_model(generate_synthetic_examples(spark)),
    )
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    return pii_df.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its token IDs and position.

    Null or empty text yields only the EOS token. Duplicate rows are packed separately. Extra columns are ignored.
    """
    return pack_documents(docs, word_encoding(), capacity=4096)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces empty output at every stage.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor recomputes at most part of one stage. Intermediate data is deleted once it is no longer needed.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for name, stage in STAGES:
        with checkpointer.next():
            checkpoint_path = create_scratch_path(spark, name)
            with scratch_scope():
                result_df = stage(spark, docs, sf_dir)
                result_df.write.parquet(checkpoint_path)
            docs = spark.read.schema(result_df.schema).parquet(checkpoint_path)
    return docs
