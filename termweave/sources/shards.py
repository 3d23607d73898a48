"""Read and write plain or gzipped JSON Lines shards, assigning line numbers and stable ids on read.

A shard is a single file, named by its path relative to the input folder. Because gzip files are not
splittable, a large shard may instead be a ``shard=<name>`` folder of ``first_line=<n>`` parts,
as written by :func:`write_shards`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    split,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from termweave.functions.json_lines import (
    BLANK,
    DOCUMENT,
    MALFORMED,
    classify_line,
    parse_object,
    parse_utc_timestamp,
)
from termweave.operators.joins import broadcast_if_small
from termweave.operators.numbering import with_exclusive_prefix_sum
from termweave.sources.files import qualify_path, spread_if_small
from termweave.sources.scratch import materialize_measured, materialize_table

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_PART_PATH_PATTERN = r"/shard=([^/]*)/first_line=(-?\d+)/[^/]+\z"
_GLOB_CHARS_PATTERN = r"[*?\[\]{}\\]"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPLIT_KEYS = ["file", "split_start"]


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines with arbitrary fields. If ``schema`` is omitted, inferring it costs an extra pass."""
    return spark.read.json(path, schema=schema)


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as gzipped JSON Lines."""
    df.write.json(folder, compression="gzip")


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        col("value").alias("raw_line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``paths`` recursively, returning each ``raw_line`` with its source ``file`` and ``split_start``."""
    return _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(paths))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, with the same schema as :func:`scan_lines`."""
    reader = spark.readStream.schema("value string").options(
        maxFilesPerTrigger=files_per_batch, **_TEXT_OPTIONS
    )
    return _with_file_metadata(reader.text(folder))


def _percent_decode(text: Column) -> Column:
    return url_decode(F.replace(text, lit("+"), lit("%2B")))


def _extract_shard_name(spark: SparkSession, folder: str, path: Column) -> Column:
    """Derive the shard name from a file's path relative to ``folder``, or to its base folder if it is a glob."""
    base_segments = takewhile(
        lambda name: not re.search(_GLOB_CHARS_PATTERN, name),
        re.split("/+", qualify_path(spark, folder)),
    )
    relative_path = array_join(
        F.slice(split(path, "/+"), sum(map(bool, base_segments)) + 1, length(path)), "/"
    )
    partition_value = nullif(
        regexp_extract(path, _PART_PATH_PATTERN, 1), lit(_HIVE_DEFAULT_PARTITION)
    )
    multipart_name = concat_ws(
        "",
        regexp_extract(relative_path, r"(.*/)shard=[^/]*/[^/]*/[^/]*\z", 1),
        _percent_decode(partition_value),
    )
    single_file_name = coalesce(
        nullif(relative_path, lit("")), substring_index(path, "/", -1)
    )
    return when(path.rlike(_PART_PATH_PATTERN), multipart_name).otherwise(
        single_file_name
    )


def _extract_first_line_number(path: Column) -> Column:
    return zeroifnull(regexp_extract(path, _PART_PATH_PATTERN, 2).try_cast("long"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``shard``, ``first_line`` and glob-escaped ``path`` of every file under ``folder``."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    path = col("path")
    return listing.select(
        _extract_shard_name(spark, folder, path).alias("shard"),
        _extract_first_line_number(path).alias("first_line"),
        regexp_replace(path, _GLOB_CHARS_PATTERN, r"\\$0").alias("path"),
    )


@dataclass(frozen=True)
class ParsedShards:
    """Parsed shard lines, split into valid documents and quarantined records.

    ``documents`` has ``doc_id`` (zero-based, ordered by shard and line), ``shard``, ``line_no``, ``text``,
    ``url`` and ``crawled_at``. ``quarantine`` has the ``shard``, ``line_no`` and ``raw_line`` of
    malformed lines, i.e. those that are neither a JSON object nor blank.
    """

    documents: DataFrame
    quarantine: DataFrame
    n_lines: int
    n_blank: int


def _compute_split_offsets(parsed: DataFrame, folder: str, n_lines: int) -> DataFrame:
    """Return each file split's ``shard`` and the offsets from its serial numbers to line numbers and document ids."""
    path = _percent_decode(col("file"))
    splits = parsed.groupBy(*_SPLIT_KEYS).agg(
        count("line_serial").alias("n_lines"),
        count("doc_serial").alias("n_docs"),
        F.min("line_serial").alias("line_serial"),
        F.min("doc_serial").alias("doc_serial"),
    )
    shard = _extract_shard_name(parsed.sparkSession, folder, path)
    shard_splits = splits.withColumns(
        {"shard": shard, "first_line": _extract_first_line_number(path)}
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - col("n_lines")
    return with_exclusive_prefix_sum(
        shard_splits,
        ["shard", "first_line", *_SPLIT_KEYS],
        "n_docs",
        "docs_before",
        max_rows=n_lines,
    ).select(
        *_SPLIT_KEYS,
        "shard",
        (col("docs_before") - col("doc_serial")).alias("doc_shift"),
        (col("first_line") + lines_before - col("line_serial")).alias("line_shift"),
    )


def parse_shards(
    lines: DataFrame, folder: str, keep_lines: bool = False
) -> ParsedShards:
    """Parse and number lines read from ``folder`` by :func:`scan_lines` or a :func:`stream_lines` micro-batch.

    If ``keep_lines`` is set, documents contain ``raw_line`` instead of the parsed fields.

    Each file split is read in order by one task, which assigns consecutive serial numbers. Prefix sums
    over a table with one row per split then convert these to line numbers and document ids, so the
    text of a large input is never shuffled.
    """
    is_document = col("kind") == DOCUMENT
    parsed = (
        lines.withColumn("record", parse_object("raw_line"))
        .withColumn("kind", classify_line("raw_line", "record"))
        .withColumn(
            "raw_line",
            when((col("kind") == MALFORMED) | lit(keep_lines), col("raw_line")),
        )
        .withColumn("record", when(~lit(keep_lines), col("record")))
        .withColumn("line_serial", monotonically_increasing_id())
        .withColumn("doc_serial", when(is_document, monotonically_increasing_id()))
    )
    n_blank = count(when(col("kind") == BLANK, 1))
    parsed, line_metrics = materialize_table(
        spread_if_small(parsed, "line_serial"), n_blank=n_blank
    )
    splits, split_metrics = materialize_measured(
        _compute_split_offsets(parsed, folder, line_metrics["n_rows"]),
        size_in_bytes=F.sum(2 * octet_length("file") + 64),
    )
    numbered = parsed.join(
        broadcast_if_small(splits, split_metrics["size_in_bytes"] or 0), _SPLIT_KEYS
    ).withColumns(
        {
            "doc_id": col("doc_serial") + col("doc_shift"),
            "line_no": col("line_serial") + col("line_shift"),
        }
    )
    fields = [
        "record.text",
        "record.url",
        parse_utc_timestamp("record.timestamp").alias("crawled_at"),
    ]
    content_cols = ["raw_line"] if keep_lines else fields
    documents = numbered.filter(is_document).select(
        "doc_id", "shard", "line_no", *content_cols
    )
    quarantine = numbered.filter(col("kind") == MALFORMED).select(
        "shard", "line_no", "raw_line"
    )
    return ParsedShards(
        documents, quarantine, line_metrics["n_rows"], line_metrics["n_blank"]
    )


def _iter_files_up_to_limit(
    spark: SparkSession, folder: str, n_docs: int
) -> Iterator[str]:
    """Yield file paths in read order until they cover ``n_docs`` documents, without opening any later files."""
    for file in (
        list_files(spark, folder)
        .orderBy("shard", "first_line", "path")
        .toLocalIterator()
    ):
        yield file.path
        n_docs -= (
            scan_lines(spark, file.path)
            .filter(parse_object("raw_line").isNotNull())
            .count()
        )
        if n_docs <= 0:
            return


def read_shards(
    spark: SparkSession, folder: str, max_docs: int | None = None
) -> ParsedShards:
    """Recursively read shards with ``text``, ``timestamp`` and ``url`` fields from ``folder``, which may be a glob.

    For trial runs, ``max_docs`` limits the result to the first documents and reads only the files containing them.
    """
    if max_docs is None:
        return parse_shards(scan_lines(spark, folder), folder)
    shards = parse_shards(
        scan_lines(
            spark, list(_iter_files_up_to_limit(spark, folder, max_docs)) or folder
        ),
        folder,
    )
    return replace(shards, documents=shards.documents.filter(col("doc_id") < max_docs))


def write_shards(lines: DataFrame, folder: str, lines_per_piece: int = 20_000) -> None:
    """Write ``(shard, line_no, raw_line)`` rows to a new folder as gzip parts of up to ``lines_per_piece`` lines.

    Shard names and line numbers are preserved; gaps within a part are filled with blank lines.
    """
    part_window = Window.partitionBy("shard", "piece").orderBy("line_no")
    n_missing = zeroifnull(col("line_no") - lag("line_no").over(part_window) - 1).cast(
        "int"
    )
    (
        lines.withColumn("piece", col("line_no") - pmod("line_no", lines_per_piece))
        .select(
            "shard",
            "line_no",
            first("line_no").over(part_window).alias("first_line"),
            concat(repeat(lit("\n"), n_missing), "raw_line").alias("value"),
        )
        .sortWithinPartitions("shard", "first_line", "line_no")
        .drop("line_no")
        .write.partitionBy("shard", "first_line")
        .option("maxRecordsPerFile", 0)
        .text(folder, compression="gzip")
    )
