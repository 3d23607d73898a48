"""Iterative graph algorithms on document links, with checkpointing and salted joins for high-degree nodes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from termweave.functions.vectors import quantize_score
from termweave.operators.joins import HotKeys
from termweave.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_measured,
    write_measured,
)

STEPS_PER_CHECKPOINT = 5


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and ``cosine_similarity`` for both directions of each undirected link."""
    directions = [("left_id", "right_id"), ("right_id", "left_id")]
    edges = array(
        *(
            struct(col(src).alias("source"), col(dst).alias("target"))
            for src, dst in directions
        )
    )
    return links.select(inline(edges), "cosine_similarity")


def _with_min_neighbor(
    edges: DataFrame, join_key: str, spread_by: str, n_edges: int
) -> DataFrame:
    """Add ``least`` to each ``(high, low)`` edge: the minimum lower-id neighbour of its ``join_key`` node, or null."""
    min_neighbors = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return HotKeys.of(edges, join_key, n_rows=n_edges).join(
        edges, min_neighbors, spread_by, "left"
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, flagging changed edges as ``moved``."""
    joined = _with_min_neighbor(edges, "low", "high", n_edges)
    relinked = joined.groupBy("high", coalesce("least", "low").alias("low"))
    return relinked.agg(bool_or(isnotnull("least")).alias("moved"))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbor(edges, "high", "low", n_edges)
        .select(high, "least")
        .toDF("high", "low")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked, non-root ``id`` to its ``root``, the smallest id in its connected component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. The edge count never grows, and few iterations are needed even on long chains.
    """
    edges = links.select(
        greatest("left_id", "right_id").alias("high"),
        least("left_id", "right_id").alias("low"),
    )
    checkpointer = IterationCheckpointer()
    with checkpointer.next():
        edges, metrics = materialize_measured(
            edges.filter(col("high") != col("low")).distinct()
        )
    while True:
        with checkpointer.next():
            edges, metrics = write_measured(
                _large_star(edges, metrics["n_rows"]),
                moved=bool_or("moved"),
                n_linked=count_distinct("high"),
            )
        edges = edges.drop("moved")
        if not metrics["moved"] and metrics["n_linked"] == metrics["n_rows"]:
            return edges.toDF("id", "root")
        with checkpointer.next():
            edges, metrics = materialize_measured(_small_star(edges, metrics["n_rows"]))


def weighted_pagerank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each ``id`` after ``iterations`` iterations over distinct undirected links.

    A node distributes its score in proportion to its links' ``cosine_similarity``, or uniformly to all
    nodes if it is isolated. Isolated nodes all have the same score, so their contribution is a scalar and
    each iteration needs only one join and one aggregation over the linked nodes.
    """
    edges, edge_metrics = materialize_measured(symmetrize_edges(links))
    hot_sources = HotKeys.of(edges, "source", n_rows=edge_metrics["n_rows"])
    scores, node_metrics = materialize_measured(
        edges.groupBy("source").agg(F.sum("cosine_similarity").alias("strength"))
    )
    n_nodes = max(nodes.count(), 1)
    isolated_score = 1 / n_nodes
    scores = scores.withColumn("score", lit(isolated_score))
    for step in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * (n_nodes - node_metrics["n_rows"]) * isolated_score
        ) / n_nodes
        contribs = scores.select(
            "source", (col("score") / col("strength")).alias("offer")
        ).hint("shuffle_hash")
        scores = (
            hot_sources.join(edges, contribs, spread_by="target")
            .groupBy(col("target").alias("source"))
            .agg(
                F.sum("cosine_similarity").alias("strength"),
                (
                    isolated_score
                    + damping * F.sum(col("offer") * col("cosine_similarity"))
                ).alias("score"),
            )
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    scored = nodes.join(scores.withColumnRenamed("source", "id"), "id", "left")
    return scored.select("id", coalesce("score", lit(isolated_score)).alias("score"))


def propagate_labels(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate seed labels over the links, returning ``id``, ``label`` and ``hops`` for each reachable node.

    In each iteration, unlabelled nodes take the label of their most similar labelled neighbour,
    with ties broken by smallest id. Only frontier nodes can have unlabelled neighbours, and edges
    into labelled nodes are pruned, so the edge set shrinks with every iteration.
    """
    edges, metrics = materialize_measured(symmetrize_edges(links))
    hot_sources = HotKeys.of(edges, "source", n_rows=metrics["n_rows"])
    hot_targets = HotKeys("target", hot_sources.salts, hot_sources.tasks)
    visited = frontier = materialize(
        seeds.select("id", "label", lit(0).cast("long").alias("hops"))
    )
    for hops in count(1):
        edges = materialize(
            hot_targets.join(
                edges, frontier.select(col("id").alias("target")), "source", "anti"
            )
        )
        nearest_label = F.min(
            struct(-quantize_score("cosine_similarity"), "source", "label")
        )["label"]
        frontier, metrics = materialize_measured(
            hot_sources.join(
                edges,
                frontier.select(col("id").alias("source"), "label"),
                spread_by="target",
            )
            .groupBy(col("target").alias("id"))
            .agg(nearest_label.alias("label"), lit(hops).cast("long").alias("hops"))
        )
        if not metrics["n_rows"]:
            return visited
        visited = visited.union(frontier)
        if hops % STEPS_PER_CHECKPOINT == 0:
            visited = materialize(visited.repartition("id"))
