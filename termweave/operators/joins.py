"""Salted joins for skewed keys, and size-checked broadcast joins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from termweave.sources.scratch import materialize_measured

BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 20_000
# Rows per task are increased until the hot keys fit in this many tasks, which also bounds the number of hot keys.
MAX_HOT_TASKS = 1_000_000


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the size threshold; otherwise the join shuffles."""
    return broadcast(rows) if size_in_bytes <= BROADCAST_BYTES else rows


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of join column ``key``: those with too many rows for one task.

    ``salts`` maps each hot key's hash (``hot_hash``) to its number of salt buckets (``salts``), and
    is None if there are no hot keys. ``tasks`` is the number of tasks needed for the hot keys' rows.
    """

    key: str
    salts: DataFrame | None = None
    tasks: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        rows_per_task: int | None = None,
        n_rows: int | None = None,
    ) -> HotKeys:
        """Detect hot keys in ``rows``, skipping the scan if ``n_rows`` is known and too small for any to be hot."""
        rows_per_task = rows_per_task or ROWS_PER_TASK
        if n_rows is not None and n_rows <= rows_per_task:
            return cls(key)
        hot_counts = (
            rows.groupBy(xxhash64(key).alias("hot_hash"))
            .count()
            .filter(col("count") > rows_per_task)
        )
        hot_counts, metrics = materialize_measured(hot_counts, hot_rows=F.sum("count"))
        if not metrics["n_rows"]:
            return cls(key)
        bucket_size = max(rows_per_task, math.ceil(metrics["hot_rows"] / MAX_HOT_TASKS))
        salts = hot_counts.filter(col("count") > bucket_size).select(
            "hot_hash", ceil(col("count") / bucket_size).alias("salts")
        )
        return cls(key, salts, math.ceil(metrics["hot_rows"] / bucket_size))

    def join(
        self, rows: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join on the key, salting hot keys by a hash of ``spread_by`` and replicating their lookup rows per salt."""
        if self.salts is None:
            return rows.join(lookup, self.key, how)
        hash_col, n_salts_col, salt_col = (
            unique_column_name(name, rows, lookup)
            for name in ("hot_hash", "salts", "salt")
        )
        hot_keys = broadcast(self.salts.toDF(hash_col, n_salts_col))
        is_hot = xxhash64(col(self.key).cast(rows.schema[self.key].dataType)) == col(
            hash_col
        )
        n_salts = coalesce(n_salts_col, lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys, is_hot, "left")
                .withColumn(salt_col, salt)
                .drop(hash_col, n_salts_col)
            )

        salted = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
        replicated = add_salt(
            lookup, explode(sequence(lit(0).cast("long"), n_salts - 1))
        )
        # An explicit partition count stops Spark from coalescing partitions whose join output is large.
        n_partitions = max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), self.tasks
        )
        # Repartition both sides: if Spark broadcasts either one, the other determines the parallelism.
        salted, replicated = (
            df.repartition(n_partitions, self.key, salt_col)
            for df in (salted, replicated)
        )
        return salted.join(replicated, [self.key, salt_col], how).drop(salt_col)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``rows`` and join with salting. Supports inner, left, semi and anti joins."""
    return HotKeys.of(rows, key).join(rows, lookup, spread_by, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup`` if it is within the size threshold; otherwise fall back to a salted join."""
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how)
