"""Ingesting input shards into a typed document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators.json_schema import infer_schema, parse_rows
from termweave.sources.scratch import scratch_scope
from termweave.sources.shards import ParsedShards, parse_shards, read_shards, scan_lines
from termweave.sources.store import Store, create_empty_draft


def _validate_and_publish(
    documents: DataFrame, shards: ParsedShards, output_folder: str
) -> Store:
    draft = create_empty_draft(documents.sparkSession, output_folder).replace(
        documents=documents, quarantine=shards.quarantine
    )
    n_processed = (
        draft.row_count("documents") + draft.row_count("quarantine") + shards.n_blank
    )
    if n_processed != shards.n_lines:
        raise RuntimeError(
            f"read {shards.n_lines} lines but wrote or skipped {n_processed}"
        )
    return draft.note(n_lines=shards.n_lines, n_blank=shards.n_blank).commit()


@scratch_scope()
def ingest_shards(spark: SparkSession, shard_folder: str, output_folder: str) -> Store:
    """Publish ``documents`` with stable ids and a ``quarantine`` of invalid lines, after reconciling row counts."""
    shards = read_shards(spark, shard_folder)
    return _validate_and_publish(shards.documents, shards, output_folder)


@scratch_scope()
def ingest_all_fields(
    spark: SparkSession, shard_folder: str, output_folder: str
) -> Store:
    """Like :func:`ingest_shards`, but infer the schema and output ``shard``, ``line_no`` and one column per field."""
    shards = parse_shards(
        scan_lines(spark, shard_folder), shard_folder, keep_lines=True
    )
    lines = shards.documents.drop("doc_id")
    documents = parse_rows(lines, infer_schema(lines, reserved=("shard", "line_no")))
    return _validate_and_publish(documents, shards, output_folder)
