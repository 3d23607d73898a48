"""Approximate aggregations using mergeable sketches, for when shuffling every distinct term is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    zeroifnull,
)

from termweave.functions.text import is_long_term
from termweave.operators.analysis import explode_terms, is_first_document_row

# 2^15 HyperLogLog registers give a standard error of 0.6%.
LOG_REGISTERS = 15
# A frequent-items sketch that tracks m items has a count error of at most this factor * total / m.
FREQUENT_ITEMS_ERROR = 3.5 * 0.75
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def build_vocabulary_sketches(tokenized: DataFrame, period: Column) -> DataFrame:
    """Compute the exact ``n_docs`` and a HyperLogLog vocabulary ``sketch`` for each ``period``."""
    occurrences = tokenized.select(
        period.alias("period"), posexplode_outer("terms").alias("position", "term")
    )
    partial_sketches = (
        _with_merge_group(occurrences)
        .groupBy("period", "merge_group")
        .agg(
            count_if(is_first_document_row()).alias("n_docs"),
            hll_sketch_agg(
                when(is_long_term("term"), col("term")), LOG_REGISTERS
            ).alias("sketch"),
        )
    )
    return partial_sketches.groupBy("period").agg(
        F.sum("n_docs").alias("n_docs"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_vocabulary_size(
    sketches: DataFrame, total_label: str = "all"
) -> DataFrame:
    """Estimate ``vocabulary_size`` per period, plus an overall total from the merged sketches."""
    merged = sketches.agg(
        lit(total_label), zeroifnull(F.sum("n_docs")), hll_union_agg("sketch")
    )
    with_total = sketches.select("period", "n_docs", "sketch").union(merged)
    return with_total.select(
        "period", "n_docs", hll_sketch_estimate("sketch").alias("vocabulary_size")
    )


def find_frequent_terms(
    tokenized: DataFrame, min_support: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Return every ``term`` making up at least ``min_support`` of ``total_terms``, and possibly some just below.

    ``term_count`` never underestimates, and overestimates by at most ``max_error * total_terms``.
    """
    top_k = math.ceil(1 / (min_support - max_error))
    max_items_tracked = lit(max(math.ceil(FREQUENT_ITEMS_ERROR / max_error), top_k))
    partial_sketches = (
        _with_merge_group(explode_terms(tokenized))
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "term", max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("n_terms"),
        )
    )
    # Grouping by a constant skips tasks without rows, whose empty sketches Spark cannot serialize.
    merged = partial_sketches.groupBy(lit("corpus")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n_terms").alias("total_terms"),
    )
    estimates = inline(call_function("approx_top_k_estimate", "sketch", lit(top_k)))
    top_terms = merged.select(estimates.alias("term", "term_count"), "total_terms")
    return top_terms.filter(
        col("term_count") >= col("total_terms") * (min_support - 1e-12)
    )


def estimate_percentiles(
    df: DataFrame, measures: dict[str, Column], percentiles: Sequence[int]
) -> DataFrame:
    """Compute an ``estimate`` for each ``measure`` and ``percentile`` using KLL sketches."""
    values = df.select(
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    merged = (
        _with_merge_group(values.unpivot([], list(measures), "measure", "value"))
        .groupBy("measure", "merge_group")
        .agg(kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("measure")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    labels = lit(list(percentiles)).cast("array<bigint>")
    return merged.select(
        "measure",
        inline(arrays_zip(labels.alias("percentile"), estimates.alias("estimate"))),
    )
