"""Incremental updates to document frequencies, without refitting the model.

Each document's bucket counts are stored with the model. A change subtracts the document's old
counts and adds its new ones, so only changed documents are tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termweave.operators.analysis import Analyzer
from termweave.operators.joins import broadcast_if_small
from termweave.operators.tfidf import TfIdfModel, fit_transform
from termweave.operators.vectorizers import Hashing
from termweave.plans.feature_table import stored_model
from termweave.plans.keyed_table import ID_BYTES, KeyedTable, base_rows
from termweave.sources.ranges import within_ranges_of
from termweave.sources.scratch import materialize_measured, scratch_scope
from termweave.sources.store import Store, open_store, publish


@scratch_scope()
def store_frequencies(
    docs: DataFrame, folder: str, analyzer: Analyzer, hashing: Hashing = Hashing()
) -> Store:
    """Fit on ``docs`` and publish the ``model`` with the ``counts`` it was fitted on."""
    model, features = fit_transform(docs, analyzer, hashing)
    counts = base_rows(features.select("doc_id", "counts")).orderBy("doc_id")
    return publish(docs.sparkSession, folder, model=model.to_dict(), counts=counts)


def with_changes_counted(store: Store, changes: DataFrame) -> Store:
    """Return a draft with the ``previous_model`` and an updated ``model`` equivalent to a full refit.

    Idempotent: replaying changes that were already applied leaves the store unchanged.
    """
    model = stored_model(store)
    table = KeyedTable(store, "counts")
    count_vectors = model.count(table.winning(changes)).select(
        "doc_id", "change_id", "crawled_at", "is_deleted", "counts"
    )
    latest_changes, metrics = materialize_measured(count_vectors)
    if not metrics["n_rows"]:
        return store
    changed_ids = broadcast_if_small(
        latest_changes.select("doc_id"), ID_BYTES * metrics["n_rows"]
    )
    replaced_rows = table.rows(within_ranges_of(latest_changes, "doc_id")).join(
        changed_ids, "doc_id", "semi"
    )
    updated_model = model.adjusted(
        latest_changes.filter(~col("is_deleted")), replaced_rows
    )
    return table.merge(latest_changes).replace(
        model=updated_model.to_dict(), previous_model=model.to_dict()
    )


@scratch_scope()
def refresh_frequencies(changes: DataFrame, folder: str) -> Store:
    """Apply a batch of changes to the document frequencies stored in ``folder``."""
    return with_changes_counted(
        open_store(changes.sparkSession, folder), changes
    ).commit()


def get_idf_changes(store: Store) -> DataFrame:
    """Return each occupied bucket's document frequency and IDF before and after the last non-empty refresh."""
    previous_model = TfIdfModel.from_dict(
        store.document("previous_model" if "previous_model" in store else "model")
    )
    old_stats = previous_model.table(store.spark).toDF(
        "feature_index", "old_df", "old_idf"
    )
    new_stats = (
        stored_model(store)
        .table(store.spark)
        .toDF("feature_index", "new_df", "new_idf")
    )
    occupied_buckets = old_stats.join(new_stats, "feature_index").filter(
        col("old_df") + col("new_df") > 0
    )
    return occupied_buckets.select(
        "feature_index", "old_df", "new_df", "old_idf", "new_idf"
    )
