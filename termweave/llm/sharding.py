"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only built-in expressions.

A bucket holds the documents whose hash starts with its prefix. Only oversized buckets are split on the
next bit, so as a corpus grows, each shard either keeps its documents or splits into its own children.
A ``shard_id`` is a 1 bit followed by the prefix bits: the children of shard n are 2n and 2n + 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from termweave.llm.columns import text_or_empty
from termweave.operators.joins import unique_column_name, lookup_join
from termweave.operators.numbering import number_rows
from termweave.sources.scratch import materialize, materialize_measured

HASH_BITS = 60
# Number of split levels resolved per aggregation pass.
BITS_PER_PASS = 12


def _document_hash() -> Column:
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("long"), text_or_empty()), 64 - HASH_BITS
    )


def _document_bytes() -> Column:
    """Return the UTF-8 size plus one terminator byte, so empty documents also count towards shard size."""
    return octet_length(text_or_empty()).cast("long") + 1


def _hash_prefix(hashed: Column, depth: Column) -> Column:
    return call_function("shiftright", hashed, HASH_BITS - depth)


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def _bucket_id(hashed: Column, depth: Column) -> Column:
    return _power_of_two(depth) + _hash_prefix(hashed, depth)


def _expand_buckets(sizes: DataFrame, start_depth: int, max_bytes: int) -> DataFrame:
    """Return the reachable buckets for one pass from ``start_depth``, with ``splits`` flagging those to split."""
    sums = [F.sum("n_bytes").alias("n_bytes"), F.sum("n_docs").alias("n_docs")]
    aggs = [*sums, F.min("low").alias("low"), F.max("high").alias("high")]
    deepest_buckets = sizes.groupBy(
        _hash_prefix(col("low"), lit(start_depth + BITS_PER_PASS))
    ).agg(*aggs)
    exploded = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(start_depth), lit(start_depth + BITS_PER_PASS)))
    )
    buckets = exploded.groupBy(
        _bucket_id(col("low"), col("depth")).alias("shard_id"), "depth"
    ).agg(*aggs)

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    siblings = Window.partitionBy(shiftright("shard_id", 1))
    parent_splits = should_split(
        F.sum("n_bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    reachable = (
        buckets.withColumn("reached", parent_splits | (col("depth") == 0))
        .filter("reached")
        .drop("reached")
    )
    return reachable.withColumn(
        "splits", should_split(col("n_bytes"), col("low"), col("high"))
    )


def plan_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty buckets: ``shard_id``, ``depth``, ``n_docs``, ``n_bytes`` and the minimum hash ``low``.

    The text is scanned once. Each pass after the first processes only the buckets that are still oversized.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    sizes = materialize(
        docs.select(_document_hash().alias("low"), _document_bytes().alias("n_bytes"))
    )
    sizes = sizes.withColumns({"high": col("low"), "n_docs": lit(1)})
    leaf_buckets = []
    for start_depth in range(0, HASH_BITS, BITS_PER_PASS):
        is_pending = col("splits") & (col("depth") == start_depth + BITS_PER_PASS)
        buckets, metrics = materialize_measured(
            _expand_buckets(sizes, start_depth, max_bytes), n_open=count_if(is_pending)
        )
        leaf_buckets.append(buckets.filter(~col("splits")))
        if not metrics["n_open"]:
            break
        sizes = sizes.withColumn(
            "shard_id", _bucket_id(col("low"), lit(start_depth + BITS_PER_PASS))
        )
        oversized = buckets.filter(is_pending).select("shard_id")
        sizes = lookup_join(
            sizes, oversized, 16 * metrics["n_open"], "shard_id", "low", "semi"
        )
    return reduce(DataFrame.union, leaf_buckets).select(
        "shard_id", "depth", "n_docs", "n_bytes", "low"
    )


def _build_directory(shards: DataFrame, global_depth: int) -> DataFrame:
    """Map each ``slot`` (a prefix of ``global_depth`` bits) to its bucket, or the few deeper buckets sharing it."""
    suffix_bits = greatest(global_depth - col("depth"), lit(0))
    first_slot = _hash_prefix(col("low"), global_depth - suffix_bits) * _power_of_two(
        suffix_bits
    )
    slots = shards.withColumn(
        "slot",
        explode(sequence(first_slot, first_slot + _power_of_two(suffix_bits) - 1)),
    )
    return slots.groupBy("slot").agg(
        collect_list(struct("shard_id", "depth", "n_docs", "n_bytes"))
    )


def _overflows(bucket: Column | DataFrame, max_bytes: int) -> Column:
    return (bucket["n_bytes"] > max_bytes) & (bucket["n_docs"] > 1)


def _assign_overflow_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Assign duplicate rows in overflowing buckets to pages. Numbering is distributed to handle any row count."""
    packed = rows.select(
        struct("*").alias("row"),
        "shard_id",
        monotonically_increasing_id().alias("tie_break"),
    )
    numbered = number_rows(materialize(packed), ["shard_id", "tie_break"], "position")
    rows_per_page = greatest(floor(max_bytes / col("row.n_bytes")), lit(1))
    paged = numbered.withColumn(
        "row", col("row").withField("page", floor(col("position") / rows_per_page))
    )
    return paged.select("row.*")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add each document's ``n_bytes``, ``shard_id``, shard ``depth`` in bits, and ``page``.

    Each (shard, page) holds at most ``max_bytes``; a single larger document gets its own shard.
    ``page`` is 0 unless a shard overflows with duplicate rows, which cannot be split by hash.
    The hash covers both id and text, so duplicate texts, hot sources and null ids do not cause skew.
    Null text is treated as empty. A shard exactly at the limit is not split. Empty input returns no
    rows. Other columns are preserved unless they share a name with an output column.
    """
    shards = plan_shards(docs, max_bytes)
    summary = shards.agg(
        count("*"), F.max("depth"), bool_or(_overflows(shards, max_bytes))
    )
    n_shards, max_depth, has_overflow = summary.first()
    # Cap the directory at four slots per shard; a few very deep buckets would otherwise grow it exponentially.
    global_depth = min(max_depth or 0, n_shards.bit_length() + 1)
    slot_col = unique_column_name("slot", docs)
    buckets_col = unique_column_name("buckets", docs)
    with_slot = docs.withColumn(
        slot_col, _hash_prefix(_document_hash(), lit(global_depth))
    )
    directory = _build_directory(shards, global_depth).toDF(slot_col, buckets_col)
    joined = lookup_join(
        with_slot, directory, 100 * (n_shards + (1 << global_depth)), slot_col, "doc_id"
    )

    matching_buckets = F.filter(
        buckets_col,
        lambda entry: entry["shard_id"] == _bucket_id(_document_hash(), entry["depth"]),
    )
    joined = joined.withColumn(buckets_col, matching_buckets)
    bucket = col(buckets_col)[0]
    page = when(~_overflows(bucket, max_bytes), lit(0).cast("long"))
    shard_cols = {
        "n_bytes": _document_bytes(),
        "shard_id": bucket["shard_id"],
        "depth": bucket["depth"],
        "page": page,
    }
    sharded = joined.withColumns(shard_cols).drop(slot_col, buckets_col)
    if not has_overflow:
        return sharded
    return sharded.filter(isnotnull("page")).union(
        _assign_overflow_pages(sharded.filter(isnull("page")), max_bytes)
    )


def write_shards(docs: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per shard and page from :func:`assign_shards`, and read the result back.

    The folder must not already exist. Spark's commit protocol excludes output from failed tasks.
    """
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard_id", "page").write.partitionBy(
        "shard_id", "page"
    ).parquet(folder)
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)
