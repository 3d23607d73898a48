"""Input size estimation and small-file I/O on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES_PER_CORE = 64 << 20
# Spark reports a size above this threshold when the input size is unknown.
_UNKNOWN_SIZE_BYTES = 1 << 44


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and materialized results that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a partition count from the input size, with at least one partition per core.

    Falls back to ``spark.sql.shuffle.partitions`` if the size is unknown.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= _UNKNOWN_SIZE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, -(-input_bytes // bytes_per_task))


def spread_if_small(
    df: DataFrame, *partition_cols: str, bytes_per_core: int | None = None
) -> DataFrame:
    """Repartition a small input so that few or skewed files do not leave cores idle. Large inputs are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_input_bytes(df) < n_cores * (
        bytes_per_core or SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(n_cores, *partition_cols) if is_small else df


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        )
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another job in the meantime")
