"""Storing the corpus table and merging changes into it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termweave.plans.keyed_table import KeyedTable, base_rows
from termweave.sources.store import Store, open_store, publish


def get_corpus_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "corpus")


def store_corpus(docs: DataFrame, folder: str) -> Store:
    """Publish ``docs`` as the initial snapshot of a corpus that supports incremental updates."""
    return publish(docs.sparkSession, folder, corpus=base_rows(docs))


def merge_into_corpus(changes: DataFrame, folder: str) -> Store:
    """Merge upserts and deletes into the corpus. Superseded changes are not written."""
    table = get_corpus_table(open_store(changes.sparkSession, folder))
    return table.merge(table.winning(changes)).commit()
