"""Tests that disk and memory usage scale at most linearly and that large-input plans return the same rows."""

import tracemalloc
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import array, array_repeat, col, least, lit, when

from termweave.operators.search import tiles
from termweave.operators.search.neighbor_kernel import DenseCosineScorer, best_matches
from termweave.operators.search.neighbors import nearest_across, nearest_within
from termweave.queries import similarity
from termweave.sources.scratch import materialize
from tests.support import assert_same_rows, normalize_rows

# Shuffle budget per point: two lists of 11 matches, plus a few replicas of the point itself.
ROWS_PER_LIST = 30


def make_synthetic_points(spark, n_points, n_features=40, n_nonzeros=4):
    """Generate sparse unit vectors with few distinct weights, so that many scores tie."""
    rng = np.random.default_rng(n_points)
    indices = np.sort(
        rng.random((n_points, n_features)).argsort(axis=1)[:, :n_nonzeros]
    ).astype(np.int32)
    values = normalize_rows(rng.integers(1, 3, indices.shape))
    columns = {
        "id": np.arange(n_points),
        "indices": list(indices),
        "values": list(values),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def measure_shuffle(spark, query_fn, unit="Records"):
    """Collect ``query_fn()`` and return its rows and total shuffle write, in ``Records`` or ``Bytes``."""
    scala_context = spark.sparkContext._jsc.sc()

    def iter_stages():
        scala_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            scala_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).collect()
    baseline_stage_id = iter_stages().next().stageId()
    rows = query_fn().collect()
    total = 0
    stages_desc = iter_stages()
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > baseline_stage_id
    ):
        total += getattr(stage, f"shuffleWrite{unit}")()
    return rows, total


def assert_bounded_shuffle_with_small_blocks(spark, monkeypatch, query_fn, max_rows):
    """Assert that blocks of at most 30 points give the same result and shuffle at most ``max_rows`` rows."""
    expected = query_fn().collect()
    monkeypatch.setattr(tiles, "BLOCK_LOAD", 600)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    actual, n_shuffled = measure_shuffle(spark, query_fn)
    assert expected
    assert_same_rows(actual, expected)
    assert 0 < n_shuffled <= max_rows


@pytest.mark.parametrize("in_cells", [False, True])
def test_neighbors_are_not_shuffled_once_per_block(spark, monkeypatch, in_cells):
    points = make_synthetic_points(spark, 600)
    if in_cells:
        points = points.withColumn(
            "cell", when(col("id") < 560, col("id") % 2).otherwise(col("id") % 5 + 2)
        )
    assert_bounded_shuffle_with_small_blocks(
        spark, monkeypatch, lambda: nearest_within(points), 600 * ROWS_PER_LIST
    )


def test_many_queries_are_not_shuffled_once_per_corpus_block(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BROADCAST_LOAD", 0)
    queries = make_synthetic_points(spark, 200)
    corpus = make_synthetic_points(spark, 600)
    search_fn = partial(nearest_across, queries, corpus, own_id=col("id"))
    assert_bounded_shuffle_with_small_blocks(
        spark, monkeypatch, search_fn, 200 * ROWS_PER_LIST + 600 * 2
    )


@pytest.mark.parametrize("across", [False, True])
def test_block_bytes_are_bounded(spark, monkeypatch, across):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    points = spark.range(3900).select("id", array_repeat(lit(1.0), 984).alias("values"))

    def measure_block_bytes(left, right):
        return pa.table({"size": [max(left.nbytes, right.nbytes)]})

    compare = (
        partial(tiles.compare_across, points.limit(10))
        if across
        else tiles.compare_within
    )
    assert (
        max(
            tile.size
            for tile in compare(points, measure_block_bytes, "size long").collect()
        )
        < 10_000_000
    )


def test_unmatched_cells_produce_no_tiles(spark):
    points = spark.range(3).select(
        "id", col("id").alias("cell"), array(lit(1.0)).alias("values")
    )

    def count_rows(left, right):
        return pa.table({"lefts": [len(left)], "rights": [len(right)]})

    actual = tiles.compare_across(
        points.filter("id < 2"),
        points.filter("id > 0"),
        count_rows,
        "lefts long, rights long",
    )
    assert_same_rows(actual, [(1, 1)])


def measure_shuffle_amplification(spark, monkeypatch, search_fn):
    """Return the ratio of shuffle bytes to input bytes for a stored-block search of 200 wide random vectors."""
    monkeypatch.setattr(tiles, "BLOCK_LOAD", 50_000)
    monkeypatch.setattr(tiles, "BROADCAST_LOAD", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    values = np.random.default_rng(0).random((200, 2000))
    corpus = materialize(
        spark.createDataFrame(pa.table({"id": np.arange(200), "values": list(values)}))
    )
    rows, shuffle_bytes = measure_shuffle(spark, lambda: search_fn(corpus), "Bytes")
    nearest_ids = np.argsort(-normalize_rows(values) @ normalize_rows(values).T)[:, 1]
    assert rows and all(row.neighbor_id == nearest_ids[row.id] for row in rows)
    return shuffle_bytes / values.nbytes


def search_for_few(corpus):
    return nearest_across(corpus.filter("id < 4"), corpus, 1, own_id=col("id"))


def test_deduplication_does_not_shuffle_corpus(spark, monkeypatch):
    assert measure_shuffle_amplification(spark, monkeypatch, search_for_few) < 1.5


def test_limit_duplicates_keeps_lowest_ids(spark):
    keyed_df = spark.range(8).withColumn("key", least("id", lit(2)))
    expected = [(0, 0, True), (1, 1, True), (2, 2, True), (3, 2, False), (4, 2, False)]
    assert_same_rows(tiles.limit_duplicates_by_id(keyed_df, 3), expected)


def test_all_pairs_search_shuffles_vectors_once(spark, monkeypatch):
    assert (
        measure_shuffle_amplification(spark, monkeypatch, partial(nearest_within, k=1))
        < 1.5
    )


def test_large_k_queries_use_smaller_blocks(spark):
    points = spark.range(1000).select("id", array(lit(1.0)).alias("values"))

    def sum_top_k(left, right):
        return pa.table({"matches": [sum(left["wanted"].to_pylist())]})

    tile_stats = tiles.compare_across(
        points.withColumn("wanted", lit(5000)), points, sum_top_k, "matches long"
    )
    match_counts = [tile.matches for tile in tile_stats.collect()]
    assert (
        sum(match_counts) == 1000 * 5000 and max(match_counts) < 1.3 * tiles.BLOCK_LOAD
    )


def test_block_bytes_are_bounded_for_skewed_cells(spark):
    cell = when(col("id") < 7000, -1).otherwise(col("id") % 100).alias("cell")
    points = spark.range(8000).select(
        "id", cell, array_repeat(lit(1.0), 984).alias("values")
    )

    def measure_block_bytes(left, right):
        return pa.table({"size": [max(left.nbytes, right.nbytes)]})

    assert (
        max(
            tile.size
            for tile in tiles.compare_within(
                points, measure_block_bytes, "size long"
            ).collect()
        )
        < 10_000_000
    )


def test_block_row_count_is_bounded_for_large_cell_of_short_vectors(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    points = spark.range(60_000).select(
        "id", lit(0).alias("cell"), array(lit(1.0)).alias("values")
    )

    def count_pairs(left, right):
        n_pairs = (
            len(left) * (len(left) - 1) // 2
            if left is right
            else len(left) * len(right)
        )
        return pa.table({"meetings": [n_pairs], "points": [max(len(left), len(right))]})

    tile_stats = tiles.compare_within(
        points, count_pairs, "meetings long, points long"
    ).collect()
    assert sum(tile.meetings for tile in tile_stats) == 60_000 * 59_999 // 2
    assert max(tile.points for tile in tile_stats) < 17_000


def test_task_streams_stored_blocks_in_bounded_memory(spark):
    points = spark.range(0, 16_000, 1, 1).select(
        "id", array_repeat(col("id") / 1, 984).alias("values")
    )

    def trace_memory(tile_iter):
        tracemalloc.start()
        total = sum(
            pc.sum(pc.list_flatten(right["values"])).as_py()
            for _, _, right in tile_iter
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield pa.table({"total": [total], "peak": [peak_bytes]})

    (task,) = tiles.compare_across(
        points.filter("id < 1000"),
        points,
        None,
        "total double, peak long",
        trace_memory,
    ).collect()
    assert task.total == 984 * sum(range(16_000))
    assert task.peak < 64_000_000


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_stored_blocks_stay_intact_across_arrow_batch_boundaries(
    spark, monkeypatch, batch_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    expected = nearest_within(make_synthetic_points(spark, 220)).collect()
    monkeypatch.setattr(tiles, "BLOCK_LOAD", 600)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert_same_rows(nearest_within(make_synthetic_points(session, 220)), expected)


def test_tied_near_duplicates_are_ranked_in_bounded_memory():
    def make_near_duplicates(ids):
        vectors = {
            "indices": [[0, point_id + 1] for point_id in ids],
            "values": [[0.8, 0.6]] * len(ids),
        }
        return pa.table({"id": ids, "key": ids, "wanted": [3] * len(ids), **vectors})

    right_ids = range(10_000)
    left_ids = range(10_000, 10_200)
    left = make_near_duplicates(left_ids)
    right = make_near_duplicates(right_ids)
    tracemalloc.start()
    actual = best_matches(left, right, 0.1, both_ways=True)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = [
        (key, neighbor_id, 0.64)
        for key in [*right_ids, *left_ids]
        for neighbor_id in (left_ids if key in right_ids else right_ids)[:3]
    ]
    assert_same_rows(zip(*actual.to_pydict().values()), expected)
    assert peak_bytes < 50_000_000


def test_corpus_is_split_into_blocks_without_shuffling(spark, monkeypatch):
    assert measure_shuffle_amplification(spark, monkeypatch, search_for_few) < 0.2


def test_dense_scorer_filters_many_short_vectors_in_bounded_memory():
    values = np.random.default_rng(0).standard_normal((30_000, 20))
    scorer = DenseCosineScorer(
        pa.table({"values": list(values[::100])}), pa.table({"values": list(values)})
    )
    tracemalloc.start()
    pairs = [
        pair
        for rows, columns, _ in scorer.above(np.full(300, 0.999))
        for pair in zip(rows, columns)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(pairs) == [(row, 100 * row) for row in range(300)]
    assert peak_bytes < 8_000_000


def test_host_centroid_shuffle_files_are_deleted_before_search(
    spark, awkward_crawl, monkeypatch
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    snapshots = []

    def record_shuffle_files(func):
        def wrapper(*args):
            snapshots.append(
                {
                    path
                    for local_dir in local_dirs
                    for path in Path(local_dir).glob("*/shuffle_*.data")
                }
            )
            return func(*args)

        return wrapper

    for name in ("centroid_points", "nearest_within"):
        monkeypatch.setattr(
            similarity, name, record_shuffle_files(getattr(similarity, name))
        )
    similarity.similar_hosts(spark, awkward_crawl)
    assert snapshots[1] <= snapshots[0]
