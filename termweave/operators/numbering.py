"""Row numbering, prefix sums and corpus limits that avoid moving a large table into a single partition."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from termweave.sources.files import estimate_input_bytes
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize

# Maximum number of narrow rows to sort in a single task.
MAX_ROWS_IN_ONE_TASK = 1_000_000
BYTES_PER_TASK = 128 << 20


def _range_partition(
    df: DataFrame, order_by: list[str], keep: list[str], value: Column
) -> DataFrame:
    """Range-partition and sort ``df``.

    Adds the partition id (``range``), the row index within the partition (``place``) and the sum of
    ``value`` over all preceding partitions (``before``).
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so both uses below must read the same materialized partitions.
    partitioned = materialize(
        partitioned.select(
            *keep,
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    stats = sorted(
        partitioned.groupBy("range")
        .agg(F.min("serial").alias("low"), F.sum(value).alias("amount"))
        .collect()
    )
    offsets = create_dataframe(
        df.sparkSession,
        "range int, low bigint, before bigint",
        [row.range for row in stats],
        [row.low for row in stats],
        list(accumulate((row.amount for row in stats), initial=0))[:-1],
    )
    return partitioned.join(broadcast(offsets), "range").withColumn(
        "place", col("serial") - col("low")
    )


def number_rows(
    df: DataFrame, order_by: list[str], output_col: str, keep: list[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) with a zero-based row number ordered by ``order_by``.

    ``order_by`` must define a total order, so its last column also splits skewed values across partitions.
    """
    keep = df.columns if keep is None else keep
    return _range_partition(df, order_by, keep, lit(1)).select(
        *keep, (col("before") + col("place")).alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[str], value_col: str, output_col: str, max_rows: int
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows in the total order ``order_by``.

    ``max_rows`` is an upper bound on the row count, used to decide whether a single task is enough.
    """
    if max_rows <= MAX_ROWS_IN_ONE_TASK:
        return df.withColumn(
            output_col,
            F.sum(value_col).over(Window.orderBy(*order_by)) - col(value_col),
        )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy("range").orderBy("place")
    ) - col(value_col)
    partitioned = _range_partition(df, order_by, df.columns, col(value_col))
    return partitioned.select(
        *df.columns, (col("before") + local_prefix_sum).alias(output_col)
    )


def id_at_position(docs: DataFrame, position: int) -> int | None:
    """Return the ``doc_id`` at a zero-based position in id order, or None if there are too few documents."""
    ids = docs.select("doc_id")
    # An offset/limit query collects ``position`` ids from every task, so use it only when that total is small.
    if (
        position * math.ceil(estimate_input_bytes(docs) / BYTES_PER_TASK)
        < MAX_ROWS_IN_ONE_TASK
    ):
        matches = ids.orderBy("doc_id").offset(position).limit(1).collect()
    else:
        matches = (
            number_rows(ids, ["doc_id"], "position")
            .filter(col("position") == position)
            .collect()
        )
    return matches[0].doc_id if matches else None


def limit_corpus(docs: DataFrame, max_docs: int) -> DataFrame:
    """Return the ``max_docs`` documents with the smallest ids.

    The limit is applied as an id filter, so it is pushed down to the scan and preserves partitioning.
    """
    if max_docs < 0:
        raise ValueError("the document cap cannot be negative")
    cutoff_id = id_at_position(docs, max_docs)
    return docs if cutoff_id is None else docs.filter(col("doc_id") < cutoff_id)
