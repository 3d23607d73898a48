"""Deterministic top-k selection, ordered by descending score (to six decimals) and then a tie-break column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    sort_array,
    try_element_at,
    zeroifnull,
)

from termweave.functions.vectors import (
    SCORE_SCALE,
    zip_sparse_entries,
    quantize_score,
    stored_values,
)


def ranking_order(score_col: str, tie_break_col: str) -> list[Column]:
    return [quantize_score(score_col).desc(), col(tie_break_col).asc()]


def first_rows(
    df: DataFrame, order_by: list[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Each task emits at most ``limit`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).withColumn(output_col, row_number)


def top_rows(df: DataFrame, score_col: str, tie_break_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by score, with their ``rank``."""
    return first_rows(df, ranking_order(score_col, tie_break_col), k, "rank")


def top_rows_per_group(
    df: DataFrame, group_col: str, score_col: str, tie_break_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ``rank``.

    Spark also applies a literal rank limit before the shuffle, so even a skewed group shuffles at
    most ``k`` rows per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*ranking_order(score_col, tie_break_col))
    )
    return (
        df.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .withColumn("rank", col("rank").cast("long"))
    )


def top_weighted_entries(
    features: DataFrame, vector_col: str, output_col: str, k: int
) -> DataFrame:
    """Return ``doc_id``, ``feature_index`` and the weight (as ``output_col``) for each vector's top-k candidates."""
    kth_weight = zeroifnull(
        try_element_at(sort_array(stored_values(vector_col)), lit(-k))
    )
    with_threshold = features.select(
        "doc_id", vector_col, (kth_weight - 1 / SCORE_SCALE).alias("bar")
    )
    entries = with_threshold.select(
        "doc_id", "bar", inline(zip_sparse_entries(**{output_col: vector_col}))
    )
    return entries.filter(col(output_col) >= col("bar")).drop("bar")
