"""Score change feed pages with saved models. Each page version is processed once, even if it is redelivered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.learning.classification import Classifier
from termweave.operators.search.pairs import matches_above
from termweave.operators.search.tiles import to_sparse_points, total_load
from termweave.plans.feature_table import page_vectors, stored_model
from termweave.sources.scratch import materialize, materialize_measured
from termweave.sources.store import Store, open_store
from termweave.streaming.batches import start_batches, filter_new_pages


def _start_append_query(
    feed: DataFrame,
    folder: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def append_batch(store: Store, changes: DataFrame) -> Store:
        return store.append(
            **{table: transform(filter_new_pages(store, table, changes))}
        )

    return start_batches(feed, folder, append_batch, every)


def vectorize_pages(
    feed: DataFrame, model_folder: str, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the unit vector of every page version to ``vectors``."""
    model = stored_model(open_store(feed.sparkSession, model_folder))
    return _start_append_query(
        feed, output_folder, "vectors", lambda pages: page_vectors(model, pages), every
    )


def classify_pages(
    feed: DataFrame,
    classifier_folder: str,
    output_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each page version's predicted class and its probability to ``predictions``."""
    model_store = open_store(feed.sparkSession, classifier_folder)
    model = stored_model(model_store)
    classifier = Classifier.load(model_store)

    def predict_batch(pages: DataFrame) -> DataFrame:
        return classifier.predict(model.transform(pages)).select(
            "change_id", "doc_id", "prediction", "probability"
        )

    return _start_append_query(feed, output_folder, "predictions", predict_batch, every)


def alert_on_searches(
    feed: DataFrame,
    searches: DataFrame,
    model_folder: str,
    output_folder: str,
    threshold: float = 0.1,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` when a page's cosine similarity to a saved search's ``query_text`` reaches ``threshold``."""
    model = stored_model(open_store(feed.sparkSession, model_folder))
    query_points = to_sparse_points(
        model.transform(searches.withColumnRenamed("query_text", "text")), "search_id"
    )
    query_points, metrics = materialize_measured(query_points, load=total_load())

    def build_alerts(pages: DataFrame) -> DataFrame:
        page_points = materialize(
            to_sparse_points(model.transform(pages), "change_id", "doc_id")
        )
        matches = matches_above(
            query_points, metrics["load"], page_points.drop("doc_id"), threshold
        )
        return (
            matches.toDF("search_id", "change_id", "cosine_similarity")
            .join(
                page_points.select(col("id").alias("change_id"), "doc_id"), "change_id"
            )
            .select("search_id", "change_id", "doc_id", "cosine_similarity")
        )

    return _start_append_query(feed, output_folder, "alerts", build_alerts, every)
