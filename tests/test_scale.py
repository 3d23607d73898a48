"""Scalability tests for large and skewed data: physical plans, task sizes and iteration counts."""

import random
import re

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, lit, sin, spark_partition_id, when

from termweave.operators import graph
from termweave.operators.joins import salted_join
from termweave.operators.numbering import number_rows
from termweave.operators.search import neighbors
from termweave.operators.search.neighbors import (
    find_neighbors_for_requests,
    nearest_across,
)
from termweave.operators.sketches import find_frequent_terms
from termweave.plans.search_index import filter_probed_cells
from termweave.queries import inspection, similarity, text
from termweave.queries.similarity_sql import SIMILAR_PAIRS, PAGE_NEIGHBORS
from termweave.sources import scratch
from termweave.sources.literals import create_dataframe
from termweave.sources.store import publish
from tests.support import assert_matches_sql, assert_same_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        elif name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_single_query_search_uses_jvm_top_k_scan(spark, awkward_crawl):
    plan = get_physical_plan(similarity.topk_similar_hashed(spark, awkward_crawl))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Python|Arrow|Exchange|Join|Cartesian", plan)


def test_lookup_uses_predicate_pushdown_and_column_pruning(spark, awkward_crawl):
    plan = get_physical_plan(inspection.first_document_vector(spark, awkward_crawl))
    assert (
        "EqualTo(doc_id" in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_neighbor_search_applies_limit_before_shuffle_and_avoids_cross_joins(
    spark, sample_crawl
):
    plan = get_physical_plan(similarity.all_document_neighbors(spark, sample_crawl))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


def test_large_k_request_is_not_truncated_and_others_keep_window_group_limit(spark):
    angle = col("id") / 2000
    points = spark.range(6000).select(
        "id", array(cos(angle), sin(angle)).alias("values")
    )
    requests = create_dataframe(
        spark,
        "request_id long, query_doc_id long, top_k int",
        [1, 2],
        [0, 9],
        [5000, 3],
    )
    results_df = find_neighbors_for_requests(requests, points)
    neighbors_df = nearest_across(
        points.filter("id < 2"), points, when(col("id") == 0, 5000).otherwise(3)
    )
    assert re.search("WindowGroupLimit.*, 4, Partial", get_physical_plan(neighbors_df))
    assert_same_rows(
        results_df.filter("request_id = 1").select("rank", "doc_id"),
        [(n, n) for n in range(1, 5001)],
    )


def test_separately_ranked_long_neighbor_lists_match_reference_sql(
    spark, awkward_crawl, monkeypatch
):
    monkeypatch.setattr(neighbors, "MAX_LIST_LENGTH", 10)
    assert_matches_sql(
        similarity.all_document_neighbors(spark, awkward_crawl),
        PAGE_NEIGHBORS,
        awkward_crawl,
    )


def test_noncontiguous_key_lookup_uses_data_skipping_on_sorted_table(spark, tmp_path):
    cells = spark.range(0, 400_000, 1, 40).select(
        (col("id") / 20).cast("int").alias("cell")
    )
    index = publish(spark, str(tmp_path), cells=cells)
    probed_df = filter_probed_cells(
        index, spark.range(20_000).filter("id % 4000 < 500").toDF("cell")
    )
    assert count_scanned_rows(probed_df) == 2500 * 20 == probed_df.count()


def test_row_numbering_distributes_duplicate_texts_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = number_rows(
        session.range(4000).withColumn("text", lit("same")), ["text", "id"], "position"
    )
    assert numbered_df.filter("id != position").isEmpty()
    assert max_partition_rows(numbered_df) < 1000


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = create_dataframe(
        spark,
        "left_id long, right_id long",
        [*chain[1:], 2, 3, 9],
        [*chain[:-1], 1, 2, 9],
    )
    assert_same_rows(
        graph.connected_components(edges),
        [(2, 1), (3, 1), *((node, 100) for node in range(101, 400))],
    )


def test_label_propagation_reaches_distant_nodes_and_breaks_ties_by_lowest_id(spark):
    schema = "left_id long, right_id long, cosine_similarity double"
    edges = create_dataframe(
        spark, schema, range(14), range(1, 15), [0.5] * 7 + [0.5000001] * 7
    )
    seeds = create_dataframe(spark, "id long, label string", [0, 14], ["west", "east"])
    expected = [
        (node, "west" if node <= 7 else "east", min(node, 14 - node))
        for node in range(15)
    ]
    assert_same_rows(graph.propagate_labels(seeds, edges), expected)


def test_frequent_term_sketch_stays_within_error_bound_on_overflow(spark):
    term = (
        when(col("id") % 10 < 3, col("id") % 10)
        .otherwise(col("id") + 10)
        .cast("string")
    )
    tokenized_df = spark.range(0, 50_000, 1, 12).select(array(term).alias("terms"))
    term_counts = {
        row.term: row.term_count
        for row in find_frequent_terms(tokenized_df, 0.1, 0.02).collect()
    }
    assert term_counts.keys() == {"0", "1", "2"}
    assert all(5000 <= count <= 6000 for count in term_counts.values())


def test_metrics_are_not_double_counted_on_task_retry(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up executor loss")

    flaky_df = spark.range(0, 100, 1, 4).mapInArrow(fail_first_attempt, "id long")
    df, metrics = scratch.materialize_measured(flaky_df, total=F.sum("id"))
    assert (df.count(), metrics) == (100, {"n_rows": 100, "total": 4950})
