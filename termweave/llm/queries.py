"""Queries that run each operator on a full table with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from termweave.llm import licenses
from termweave.llm.decontamination import flag_contaminated
from termweave.llm.lm_scoring import PieceModel, score_documents
from termweave.llm.packing import pack_documents
from termweave.llm.pii import detect_pii
from termweave.llm.pii_candidates import BASE_KINDS
from termweave.llm.pii_examples import generate_synthetic_examples
from termweave.llm.pii_model import train_span_model
from termweave.llm.quality import fit_language_profiles, evaluate_quality
from termweave.llm.sharding import write_shards
from termweave.llm.simhash import near_duplicate_groups
from termweave.llm.token_files import read_token_files, write_token_files
from termweave.llm.tokens import Encoding, vocabulary_path
from termweave.llm.url_filter import apply_url_rules
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import new_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SHARD_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def word_encoding() -> Encoding:
    return Encoding.load(vocabulary_path("word_bpe_49k.json"), end_id=1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        word_encoding(),
        capacity=4096,
        with_ids=False,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language profile, and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = create_dataframe(
        spark, "host string, path string, verdict string", *zip(*URL_RULES)
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report which item matched."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and return their shard assignments."""
    assignments = write_shards(
        read_table(spark, data_dir, "documents"),
        new_output_folder(spark, "shards"),
        SHARD_BYTES,
    )
    return assignments.select("doc_id", "shard_id", "depth", "page", "n_bytes")


def _format_spans(spans_col: str) -> Column:
    formatted = transform(
        spans_col, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the strict-format matches, and all spans to redact."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = detect_pii(docs, train_span_model(generate_synthetic_examples(spark)))
    kinds = col("base_spans.kind")
    return detections.select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families whose notices appear in each document."""
    docs = read_table(spark, data_dir, "documents")
    templates = licenses.standard_templates(spark)
    model = licenses.train_license_model(
        licenses.bootstrap_examples(templates, docs), templates
    )
    return licenses.scan_documents(docs, model).withColumn(
        "families", array_join("families", ",")
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with 10% of the documents held out."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    model = PieceModel.load(vocabulary_path("piece_bpe_32k.model"))
    return score_documents(read_table(spark, data_dir, "documents"), model, held_out)


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, read them back, and return each document's offset and checksum."""
    output_dir = new_output_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, word_encoding()
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
