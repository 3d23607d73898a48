"""A persisted inverted index that serves "more like this" queries without scoring the whole corpus.

Each document is indexed under its few highest-weighted features, and the index is sorted by feature.
A query probes only the cells of its own highest-weighted features and scores those candidates exactly.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from termweave.operators.search import tiles
from termweave.operators.search.approximate import (
    Calibration,
    calibrate_depth,
    in_heavy_cells,
)
from termweave.operators.search.neighbors import nearest_across
from termweave.operators.tfidf import TfIdfModel
from termweave.sources.ranges import within_ranges_of
from termweave.sources.scratch import materialize, scratch_scope
from termweave.sources.store import Store, open_store, publish

# Probing more cells per query is cheap, whereas indexing more features per document grows the whole index.
PROBE_FACTOR = 4


def _with_vectors(entries: DataFrame, model: TfIdfModel | None) -> DataFrame:
    """Return index entries as sparse points, computing their vectors from ``counts`` if a model is given."""
    return (
        tiles.to_sparse_points(model.weigh(entries), "id", *entries.drop("id").columns)
        if model
        else entries
    )


@scratch_scope()
def build_search_index(
    features: DataFrame,
    folder: str,
    k: int = 10,
    calibration: Calibration = Calibration(quality=0.95),
    model: TfIdfModel | None = None,
) -> Store:
    """Publish an index for up to ``k`` nearest neighbors, with the indexing depth determined by ``calibration``.

    If the ``model`` that produced the features is given, the index stores ``counts`` instead of vectors.
    Counts reproduce the same vectors and need far less space to sort and store.
    """
    entries = (
        features.select(col("doc_id").alias("id"), "counts")
        if model
        else tiles.to_sparse_points(features)
    )
    keyed_points = tiles.with_dedup_key(_with_vectors(entries, model))
    indexed_points = _with_vectors(
        materialize(
            tiles.limit_duplicates(keyed_points, k + 1).select(*entries.columns)
        ),
        model,
    )
    depth = calibrate_depth(indexed_points, k, calibration, PROBE_FACTOR)
    return publish(
        features.sparkSession,
        folder,
        cells=in_heavy_cells(indexed_points, depth)
        .select(*entries.columns, "cell")
        .orderBy("cell", "id"),
        vectors=entries.orderBy("id"),
        settings={"k": k, "probe_depth": depth * PROBE_FACTOR},
        **({"model": model.to_dict()} if model else {}),
    )


def filter_probed_cells(index: Store, cells: DataFrame) -> DataFrame:
    """Return the index entries for any number of ``cell`` values, using range filters to skip the data in between."""
    # Safe to broadcast: like the model size, the number of cells is bounded by the number of features.
    probed_cells = materialize(cells.select("cell").distinct())
    return (
        index.table("cells")
        .filter(within_ranges_of(probed_cells, "cell"))
        .join(broadcast(probed_cells), "cell", "semi")
    )


def search_index(query_ids: DataFrame, folder: str) -> DataFrame:
    """Return the approximate nearest neighbors of each distinct query ``id``, with exact cosine similarities.

    Unknown ids are ignored and self-matches are excluded.
    """
    index = open_store(query_ids.sparkSession, folder)
    settings = index.document("settings")
    distinct_ids = materialize(query_ids.select("id").distinct())
    model = TfIdfModel.from_dict(index.document("model")) if "model" in index else None
    query_entries = (
        index.table("vectors")
        .filter(within_ranges_of(distinct_ids, "id"))
        .join(distinct_ids, "id", "semi")
    )
    queries = materialize(_with_vectors(query_entries, model).drop("counts"))
    assign_probe_cells = partial(in_heavy_cells, depth=settings["probe_depth"])
    candidates = _with_vectors(
        filter_probed_cells(index, assign_probe_cells(queries)), model
    ).drop("counts")
    return nearest_across(
        queries, candidates, settings["k"], own_id=col("id"), route=assign_probe_cells
    )
