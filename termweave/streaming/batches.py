"""Exactly-once processing of a stream into an output folder.

Each micro-batch's results and batch id are committed atomically. On restart, Spark replays the
in-flight batch, which is skipped if its id has already been committed.

Long-lived state, such as the ids of processed changes, is read from the stored tables rather than
kept in the streaming state store. Memory usage therefore stays bounded without a watermark that
would drop late rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.changes import get_page_versions
from termweave.sources.scratch import materialize_measured, scratch_scope
from termweave.sources.store import Store, open_store


def start_batches(
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[Store, DataFrame], Store],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits the draft returned by ``apply_batch`` for each micro-batch.

    With a ``trigger_interval`` such as ``'1 minute'``, the query runs until stopped; otherwise it
    processes all available data and terminates. A restarted query resumes from its checkpoint.
    """
    store = open_store(stream.sparkSession, folder)
    if "progress" not in store.notes:
        # Keep the checkpoint location in the manifest so the stream resets when a batch job replaces the outputs.
        store = store.note(
            progress=f"progress/{uuid.uuid4().hex[:8]}", last_batch=-1
        ).commit()

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_store = open_store(batch_df.sparkSession, folder)
        if batch_id > current_store.notes["last_batch"]:
            apply_batch(current_store, batch_df).note(last_batch=batch_id).commit()

    writer = stream.writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{folder}/{store.notes['progress']}"
    ).start()


def filter_new_pages(store: Store, table: str, changes: DataFrame) -> DataFrame:
    """Return the batch's deduplicated pages whose ``change_id`` is not already in the stored table.

    Ids are assigned in increasing order, so the lookup skips all files outside the batch's id range.
    """
    if table not in store:
        return get_page_versions(changes)
    pages, id_range = materialize_measured(
        get_page_versions(changes), low=F.min("change_id"), high=F.max("change_id")
    )
    existing_ids = (
        store.table(table)
        .filter(col("change_id").between(id_range["low"], id_range["high"]))
        .select("change_id")
    )
    return pages.join(existing_ids, "change_id", "anti")
