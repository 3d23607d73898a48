"""Resumable fitting of hashed IDF weights, for inputs too large to process reliably in one run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, lit, posexplode_outer

from termweave.functions.json_lines import parse_object
from termweave.functions.vectors import zip_sparse_entries
from termweave.operators.analysis import (
    Analyzer,
    explode_non_null,
    is_first_document_row,
)
from termweave.operators.tfidf import TfIdfModel
from termweave.operators.vectorizers import Hashing
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize, scratch_scope
from termweave.sources.shards import list_files, scan_lines
from termweave.sources.store import Store, open_store

_CHUNK_KEY_COLUMNS = ["shard", "first_line"]
_SUM_COLUMNS = ("term_count", "doc_freq", "n_opened")


def _sum_by_feature(df: DataFrame) -> DataFrame:
    return df.groupBy("feature_index").agg(
        *(F.sum(name).cast("long").alias(name) for name in _SUM_COLUMNS)
    )


def _aggregate_bucket_counts(lines: DataFrame, model: TfIdfModel) -> DataFrame:
    """Compute term counts and document frequencies per bucket. ``n_opened`` counts only each document's first row."""
    docs = explode_non_null(lines, array(parse_object("raw_line")), "record").select(
        "record.text"
    )
    counts = model.count(docs).select(
        posexplode_outer(zip_sparse_entries(term_count="counts")).alias(
            "position", "entry"
        )
    )
    first_row_flag = is_first_document_row().cast("int").alias("n_opened")
    return _sum_by_feature(
        counts.select("entry.*", lit(1).alias("doc_freq"), first_row_flag)
    )


def _build_model_from_counts(
    bucket_counts: DataFrame, unfitted_model: TfIdfModel
) -> TfIdfModel:
    bucket_counts = bucket_counts.select(
        "feature_index", "doc_freq", "n_opened"
    ).toArrow()
    occupied_buckets = bucket_counts.drop_null()
    doc_freq = np.zeros(unfitted_model.space.width, np.int64)
    doc_freq[occupied_buckets["feature_index"].to_numpy()] = occupied_buckets[
        "doc_freq"
    ].to_numpy()
    return TfIdfModel(
        unfitted_model.analyzer,
        unfitted_model.space,
        int(bucket_counts["n_opened"].to_numpy().sum()),
        doc_freq,
    )


@scratch_scope()
def fit_shards(
    spark: SparkSession,
    shard_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    hashing: Hashing = Hashing(),
    shards_per_step: int = 10_000,
    max_steps: int | None = None,
) -> Store:
    """Process the shards not yet marked ``finished`` in ``output_folder``, then publish the ``model``.

    Each step checkpoints the running ``sums`` together with the name and first line of its shards or
    shard chunks. A resumed run therefore counts each exactly once, including any that arrived since
    the previous run. ``max_steps`` stops a run early, in which case no model is published yet.
    """
    unfitted_model = TfIdfModel(analyzer, hashing, 0, np.zeros(0, np.int64))
    store = open_store(spark, output_folder)
    if "settings" not in store:
        store = store.replace(settings=unfitted_model.to_dict())
    saved_settings = TfIdfModel.from_dict(store.document("settings"))
    if (saved_settings.analyzer, saved_settings.space) != (analyzer, hashing):
        raise ValueError(f"the fit in {output_folder} was begun with other settings")

    input_chunks = materialize(
        list_files(spark, shard_folder)
        .groupBy(_CHUNK_KEY_COLUMNS)
        .agg(collect_list("path").alias("paths"))
    )
    n_steps = 0
    while True:
        pending = (
            input_chunks.join(store.table("finished"), _CHUNK_KEY_COLUMNS, "anti")
            if "finished" in store
            else input_chunks
        )
        chunks = pending.orderBy(_CHUNK_KEY_COLUMNS).limit(shards_per_step).collect()
        if not chunks:
            break
        if n_steps == max_steps:
            return store
        bucket_counts = _aggregate_bucket_counts(
            scan_lines(spark, [path for chunk in chunks for path in chunk.paths]),
            unfitted_model,
        )
        if "sums" in store:
            bucket_counts = _sum_by_feature(
                bucket_counts.unionByName(store.table("sums"))
            )
        finished = create_dataframe(
            spark,
            "shard string, first_line long",
            *zip(*(chunk[:2] for chunk in chunks)),
        )
        store = (
            store.without("model")
            .replace(sums=bucket_counts)
            .append(finished=finished)
            .commit()
        )
        n_steps += 1
    if "sums" not in store:
        store = store.replace(
            sums=_aggregate_bucket_counts(
                create_dataframe(spark, "raw_line string", []), unfitted_model
            )
        )
    if "model" not in store:
        store = store.replace(
            model=_build_model_from_counts(
                store.table("sums"), unfitted_model
            ).to_dict()
        ).commit()
    return store


def get_fitted_bucket_stats(store: Store) -> DataFrame:
    """Return ``term_count``, ``doc_freq`` and ``idf`` for every occupied bucket of a completed fit."""
    weights = TfIdfModel.from_dict(store.document("model")).table(store.spark)
    return (
        store.table("sums")
        .select("feature_index", "term_count")
        .join(weights, "feature_index")
    )
