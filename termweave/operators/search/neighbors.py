"""Batch k-nearest-neighbour search by cosine similarity.

Query vectors are deduplicated, and only the first ``k + 1`` duplicates of a corpus vector can be
neighbours, since ties go to the smaller id. Neither optimization changes the results.

Results have ``id``, ``rank``, ``neighbor_id`` and ``cosine_similarity``. Sparse points must have
unit norm; dense points must be finite, non-zero, and of equal dimension within a cell. Points are
read more than once, so materialize them first if they are expensive to compute or non-deterministic.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    exists,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from termweave.functions.vectors import SCORE_SCALE, fingerprint, is_finite
from termweave.operators.joins import HotKeys, salted_join
from termweave.operators.ranking import ranking_order
from termweave.operators.search import tiles
from termweave.operators.search.neighbor_kernel import (
    COSINE_SENTINEL,
    best_matches,
    best_over_tiles,
)
from termweave.sources.scratch import (
    materialize,
    materialize_and_release,
    materialize_measured,
)

# Spark applies rank limits of up to 1,000 before a shuffle, and such lists fit in a row. Larger k is ranked separately.
MAX_LIST_LENGTH = 1000
LARGE_K_SALT_BUCKETS = 64
# Approximate number of points per corpus scan batch, which also caps the matches held in memory per query.
SCAN_BATCH_SIZE = 10_000
_MAX_K = 2**31 - 2
_POINT_COLUMNS = ("indices", "values", "key", "own_id", "k")


def to_dense_points(rows: DataFrame, id_column: str, array_column: str) -> DataFrame:
    """Convert rows to dense points, keeping only arrays whose elements are all finite and not all zero."""
    is_valid = forall(array_column, is_finite) & exists(
        array_column, lambda value: value != 0
    )
    return rows.filter(is_valid).select(
        col(id_column).alias("id"), col(array_column).alias("values")
    )


def _get_min_score(positive_only: bool) -> float:
    return 0.5 / SCORE_SCALE if positive_only else COSINE_SENTINEL


def _get_id_type(points: DataFrame) -> str:
    return points.schema["id"].dataType.simpleString()


def _build_match_schema(corpus: DataFrame, key_type: str = "binary") -> str:
    return (
        f"key {key_type}, neighbor_id {_get_id_type(corpus)}, cosine_similarity double"
    )


def _merge_top_matches(matches: DataFrame, wanted: int) -> DataFrame:
    """Merge matches from all tiles into one sorted list of the top ``wanted`` matches per key."""
    # A neighbour found in several cells gets a single dense rank, so its matches can be deduplicated after ranking.
    rank = dense_rank().over(
        Window.partitionBy("key").orderBy(
            *ranking_order("cosine_similarity", "neighbor_id")
        )
    )
    top_matches = (
        matches.withColumn("rank", rank)
        .filter(col("rank") <= wanted)
        .groupBy("key", "neighbor_id")
        .agg(
            F.min("rank").alias("rank"),
            F.max("cosine_similarity").alias("cosine_similarity"),
        )
    )
    match = struct("rank", "neighbor_id", "cosine_similarity")
    return top_matches.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches")
    )


def _join_neighbors_to_queries(
    queries: DataFrame,
    match_lists: DataFrame,
    own_id: Column,
    k: Column,
    n_queries: int | None,
) -> DataFrame:
    """Join each query to its vector's match list and return the top ``k`` neighbours, excluding ``own_id``."""
    query_columns = [name for name in queries.columns if name not in _POINT_COLUMNS]
    queries = queries.drop("indices", "values")
    joined = HotKeys.of(queries, "key", n_rows=n_queries).join(
        queries, match_lists, spread_by="id"
    )
    neighbors = F.filter(
        "matches", lambda match: ~match["neighbor_id"].eqNullSafe(own_id)
    )
    ranked = joined.select(
        *query_columns,
        posexplode(F.slice(neighbors, lit(1), k)).alias("position", "match"),
    )
    rank = (col("position") + 1).cast("long").alias("rank")
    return ranked.select(
        *query_columns, rank, "match.neighbor_id", "match.cosine_similarity"
    )


def _rank_large_k_matches(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge and join matches for any k without collecting lists, taking the top k per salt bucket, then per query."""
    query_columns = [name for name in queries.columns if name not in _POINT_COLUMNS]
    score = F.max("cosine_similarity").alias("cosine_similarity")
    matches = materialize(matches.groupBy("key", "neighbor_id").agg(score))
    neighbors = salted_join(
        matches, queries.drop("indices", "values"), "key", spread_by="neighbor_id"
    )
    neighbors = neighbors.filter(~col("neighbor_id").eqNullSafe(col("own_id")))
    for keys in (["id", pmod(xxhash64("neighbor_id"), LARGE_K_SALT_BUCKETS)], ["id"]):
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(
                *ranking_order("cosine_similarity", "neighbor_id")
            )
        )
        neighbors = neighbors.withColumn("rank", rank.cast("long")).filter(
            col("rank") <= col("k")
        )
    return neighbors.select(*query_columns, "rank", "neighbor_id", "cosine_similarity")


def nearest_within(
    points: DataFrame,
    k: int = 10,
    positive_only: bool = True,
    route: tiles.Router | None = None,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, excluding itself, within its ``cell`` if that column exists.

    ``positive_only`` drops scores that round to zero or less. The search is exact unless ``route``
    restricts the candidates. Additional columns of ``points`` are passed through to the result.
    """
    keyed = tiles.with_dedup_key(points)
    match_limit = when(col("is_first"), k + 1).otherwise(0).alias("wanted")
    search_columns = [
        name
        for name in ("id", "key", "cell", "indices", "values")
        if name in keyed.columns
    ]
    capped_points = tiles.limit_duplicates_by_id(keyed.select(*search_columns), k + 1)
    members = materialize_and_release(
        capped_points.select(*search_columns, match_limit)
    )
    kernel = partial(best_matches, lowest=_get_min_score(positive_only), both_ways=True)
    reducer = partial(best_over_tiles, lowest=_get_min_score(positive_only))
    matches = tiles.compare_within(
        route(members) if route else members,
        kernel,
        _build_match_schema(points),
        reducer,
    )
    if k >= MAX_LIST_LENGTH:
        return _rank_large_k_matches(
            keyed.withColumns({"k": lit(k), "own_id": col("id")}), matches
        )
    return _join_neighbors_to_queries(
        keyed, _merge_top_matches(matches, k + 1), col("id"), lit(k), None
    )


def nearest_across(
    queries: DataFrame,
    corpus: DataFrame,
    k: int | Column = 10,
    own_id: Column | None = None,
    positive_only: bool = True,
    route: tiles.Router | None = None,
) -> DataFrame:
    """Find the ``k`` nearest corpus points for each query, excluding the point whose id is ``own_id``.

    ``k`` may vary per query. A small query set is broadcast, so the corpus is only scanned; a large
    one is tiled. With ``route``, queries probe selected cells of a corpus already assigned to cells.
    """
    own_id = lit(None).cast(_get_id_type(corpus)) if own_id is None else own_id
    query_params = {"k": least(lit(k), lit(_MAX_K)).cast("int"), "own_id": own_id}
    is_small_k = col("k") < MAX_LIST_LENGTH
    keyed, metrics = materialize_measured(
        tiles.with_dedup_key(queries).withColumns(query_params).filter(col("k") > 0),
        load=zeroifnull(
            F.sum(greatest(tiles.load(), least("k", lit(SCAN_BATCH_SIZE))))
        ),
        k=F.max(when(is_small_k, col("k"))),
        n_long=count_if(~is_small_k),
    )
    max_matches = (metrics["k"] or 0) + 1
    vector_columns = tiles.get_vector_columns(keyed)
    kernel = partial(best_matches, lowest=_get_min_score(positive_only))
    schema = _build_match_schema(corpus)
    reducer = partial(best_over_tiles, lowest=_get_min_score(positive_only))

    def search(query_subset: DataFrame, max_duplicates: int | None) -> DataFrame:
        distinct = tiles.limit_duplicates(query_subset, 1, desc("k")).select(
            F.hash("key").cast(_get_id_type(corpus)).alias("id"),
            "key",
            *vector_columns,
            (col("k") + 1).alias("wanted"),
        )
        if route:
            return tiles.compare_across(
                route(distinct), corpus, kernel, schema, reducer
            )
        points = corpus.select("id", *vector_columns)
        if tiles.can_broadcast(metrics["load"]):
            return tiles.compare_with_broadcast(distinct, points, kernel, schema)
        if max_duplicates:
            capped = tiles.limit_duplicates_by_id(
                points.withColumn("key", fingerprint(*vector_columns)), max_duplicates
            )
            points = capped.select("id", *vector_columns)
        return tiles.compare_across(
            *map(materialize_and_release, (distinct, points)), kernel, schema, reducer
        )

    small_k_df = keyed.filter(is_small_k)
    large_k_df = keyed.filter(~is_small_k)
    match_lists = _merge_top_matches(search(small_k_df, max_matches), max_matches)
    neighbors = _join_neighbors_to_queries(
        small_k_df, match_lists, col("own_id"), col("k"), metrics["n_rows"]
    )
    return (
        neighbors.union(_rank_large_k_matches(large_k_df, search(large_k_df, None)))
        if metrics["n_long"]
        else neighbors
    )


def find_nearest_neighbor(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each query's ``neighbor_id`` and ``cosine_similarity`` (even if zero) in a typically small candidate set."""
    candidates, metrics = materialize_measured(candidates, load=tiles.total_load())
    if not tiles.can_broadcast(metrics["load"]):
        return nearest_across(queries, candidates, 1, positive_only=False).drop("rank")
    keyed_queries = queries.withColumnRenamed("id", "key").withColumn("wanted", lit(1))
    schema = _build_match_schema(candidates, _get_id_type(queries))
    matches = tiles.compare_with_broadcast(
        candidates,
        keyed_queries,
        lambda corpus, batch: best_matches(batch, corpus, COSINE_SENTINEL),
        schema,
    )
    return matches.withColumnRenamed("key", "id")


def find_neighbors_for_requests(
    requests: DataFrame, points: DataFrame, default_k: int = 10
) -> DataFrame:
    """For each ``request_id``, find the ``top_k`` other points (``doc_id``) nearest to its ``query_doc_id``.

    Each query document is searched once, using the largest k requested for it. No minimum score
    is applied. Requests with a k below 1 or an unknown document return no rows.
    """
    k = coalesce("top_k", lit(default_k))
    valid_requests = requests.select(
        "request_id", col("query_doc_id").alias("id"), k.alias("top_k")
    ).dropna()
    queries = points.join(
        valid_requests.groupBy("id").agg(F.max("top_k").alias("k")), "id"
    )
    matches = nearest_across(
        queries, points, col("k"), own_id=col("id"), positive_only=False
    )
    results = salted_join(valid_requests, matches, "id", spread_by="request_id").filter(
        col("rank") <= col("top_k")
    )
    return results.select(
        "request_id",
        col("id").alias("query_doc_id"),
        "rank",
        col("neighbor_id").alias("doc_id"),
        "cosine_similarity",
    )
