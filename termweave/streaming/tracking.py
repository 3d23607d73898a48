"""Streaming queries that incrementally update stored results from a change feed of page inserts, updates and deletes."""

from __future__ import annotations

from pyspark.ml.linalg import Vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.analysis import Analyzer
from termweave.operators.changes import get_latest_changes
from termweave.operators.ranking import top_rows
from termweave.operators.search.scoring import exclude_document, score_against
from termweave.operators.tfidf import TfIdfModel
from termweave.plans.corpus_table import get_corpus_table
from termweave.plans.frequencies import with_changes_counted
from termweave.plans.keyed_table import KeyedTable
from termweave.sources.scratch import materialize
from termweave.sources.store import Store
from termweave.streaming.batches import start_batches


def track_corpus(
    feed: DataFrame, folder: str, analyzer: Analyzer, every: str | None = None
) -> StreamingQuery:
    """Merge the change feed into the corpus that ``store_corpus`` wrote to ``folder``.

    The corpus may include any feed column or analyzer output column, such as ``terms``.
    """

    def merge_batch(store: Store, changes: DataFrame) -> Store:
        table = get_corpus_table(store)
        return table.merge(analyzer.apply(table.winning(changes)))

    return start_batches(feed, folder, merge_batch, every)


def track_frequencies(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """After each micro-batch, publish the updated ``model`` to the folder initialized by ``store_frequencies``."""
    return start_batches(feed, folder, with_changes_counted, every)


def track_most_similar(
    feed: DataFrame,
    folder: str,
    model: TfIdfModel,
    query_id: int | None,
    query_vector: Vector,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, publish the feed's top ``k`` current pages by similarity to the query as ``similar``.

    Scores are stored for all pages, because any page can enter the top ``k`` when a ranked page is updated or deleted.
    Only those batches rescan the stored scores; other batches are ranked against the current top ``k`` alone.
    """

    def score_changes(changes: DataFrame) -> DataFrame:
        scored = score_against(
            model.transform(exclude_document(changes, query_id)), query_vector
        )
        return scored.select(
            "doc_id", "change_id", "crawled_at", "is_deleted", "cosine_similarity"
        )

    def update_top_k(store: Store, changes: DataFrame) -> Store:
        if "scores" not in store:
            staged = store.replace(
                scores=materialize(score_changes(get_latest_changes(changes))).orderBy(
                    "doc_id"
                )
            )
            candidates = KeyedTable(staged, "scores").rows()
        else:
            table = KeyedTable(store, "scores")
            previous_top_k = store.table("similar").drop("rank")
            updates = materialize(score_changes(table.winning(changes)))
            staged = table.merge(updates)
            if updates.join(previous_top_k, "doc_id", "semi").isEmpty():
                candidates = previous_top_k.union(
                    updates.filter(~col("is_deleted")).select(*previous_top_k.columns)
                )
            else:
                candidates = KeyedTable(staged, "scores").rows()
        top_k = top_rows(candidates, "cosine_similarity", "doc_id", k)
        return staged.replace(
            similar=top_k.select("doc_id", "change_id", "rank", "cosine_similarity")
        )

    return start_batches(feed, folder, update_top_k, every)
