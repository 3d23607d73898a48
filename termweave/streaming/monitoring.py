"""Vocabulary statistics of an incoming crawl, per hour of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, timestamp_add, to_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.analysis import Analyzer, explode_long_terms
from termweave.operators.statistics import union_by_name
from termweave.sources.scratch import materialize, materialize_measured
from termweave.sources.store import Store
from termweave.streaming.batches import start_batches, filter_new_pages

_ADDITIVE_METRICS = ("n_pages", "n_terms", "vocabulary_size")


def monitor_hourly_vocabulary(
    feed: DataFrame, folder: str, analyzer: Analyzer, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly page counts, term counts, exact vocabulary size and density in the ``hours`` table.

    Late-arriving pages are always counted. Each hour's distinct terms are stored, so a batch only
    adds previously unseen terms to the affected hours.
    """
    hour_start = timestamp_add(
        "HOUR", hour("crawled_at"), to_date("crawled_at").cast("timestamp_ntz")
    )

    def update_hourly_stats(store: Store, changes: DataFrame) -> Store:
        tokenized = analyzer.apply(
            filter_new_pages(store, "pages", changes)
        ).withColumn("hour_start", hour_start)
        pages, metrics = materialize_measured(
            tokenized.select("change_id", "hour_start", "n_terms", "terms"),
            first=F.min("hour_start").cast("string"),
        )
        new_terms = explode_long_terms(pages, "hour_start").distinct()
        if "hour_terms" in store:
            existing_terms = store.table("hour_terms").filter(
                col("hour_start") >= lit(metrics["first"]).cast("timestamp_ntz")
            )
            new_terms = new_terms.join(existing_terms, ["hour_start", "term"], "anti")
        new_terms = materialize(new_terms)
        partial_counts = [
            pages.select("hour_start", lit(1).alias("n_pages"), "n_terms"),
            new_terms.select("hour_start", lit(1).alias("vocabulary_size")),
            *([store.table("hours")] if "hours" in store else []),
        ]
        totals = (
            union_by_name(partial_counts)
            .groupBy("hour_start")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _ADDITIVE_METRICS))
        )
        totals = totals.withColumn("density", col("vocabulary_size") / col("n_pages"))
        return store.append(
            pages=pages.select("change_id"), hour_terms=new_terms
        ).replace(hours=totals)

    return start_batches(feed, folder, update_hourly_stats, every)
