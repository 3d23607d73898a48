"""Streaming ingestion that parses and tokenizes shards as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.analysis import Analyzer
from termweave.sources.shards import parse_shards, stream_lines
from termweave.sources.store import Store
from termweave.streaming.batches import start_batches


def ingest_arriving_shards(
    spark: SparkSession,
    shard_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Append tokenized documents to ``documents`` and malformed lines to ``quarantine``, exactly once."""

    def append_lines(store: Store, lines: DataFrame) -> Store:
        shards = parse_shards(lines, shard_folder)
        documents = analyzer.apply(shards.documents).select(
            "shard", "line_no", "url", "n_words", "terms"
        )
        return store.append(documents=documents, quarantine=shards.quarantine)

    return start_batches(
        stream_lines(spark, shard_folder, files_per_batch),
        output_folder,
        append_lines,
        every,
    )
