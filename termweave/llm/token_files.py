"""Read and write a tokenized corpus as range-coded blocks, in ascending document order.

Each block holds whole documents and resets the model, so it can be validated and decoded independently.
All numbers are little-endian::

    header    "TWRC", version (u16), then as u32: vocabulary size, document count, token count,
              CRC-32 of the token ids, index size in bytes
    index     deflated: delta-encoded document ids, token counts, null-id flags (i64 each, per document)
    payload   the output of :func:`termweave.llm.range_coder.encode`
    trailer   CRC-32 of everything above (u32)

Blocks are stored as rows in uncompressed Parquet files. This provides Spark's commit protocol on any
file system, and lets readers skip blocks by ``first_doc_id`` and ``last_doc_id``.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from termweave.llm import range_coder
from termweave.llm.batches import serialize_token_ids, lengths_to_offsets
from termweave.llm.tokens import EncodedBatch, Encoding, select_tokenizer_input
from termweave.operators.joins import broadcast_if_small
from termweave.operators.numbering import with_exclusive_prefix_sum
from termweave.sources.files import estimate_input_bytes
from termweave.sources.scratch import materialize_measured

MAGIC, VERSION = b"TWRC", 1
HEADER_FORMAT = "<4sHIIIII"
BLOCK_SCHEMA = (
    "first_token long, n_tokens long, first_doc_id long, last_doc_id long, block binary"
)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def pack_block(block: EncodedBatch, vocab_size: int) -> bytes:
    deltas = np.diff(block.doc_ids.fill_null(0).to_numpy(), prepend=0)
    index = zlib.compress(
        np.array(
            [deltas, block.lengths, block.doc_ids.is_null().to_numpy(False)], "<i8"
        ).tobytes()
    )
    header_fields = (
        vocab_size,
        len(block.lengths),
        len(block.ids),
        _checksum(block.ids),
        len(index),
    )
    body = (
        struct.pack(HEADER_FORMAT, MAGIC, VERSION, *header_fields)
        + index
        + range_coder.encode(block.ids, vocab_size)
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def unpack_block(data: bytes) -> EncodedBatch:
    """Decode a block. Raise ``ValueError`` if the stored bytes or the decoded token ids are corrupt."""
    body = memoryview(data)[:-4]
    index_offset = struct.calcsize(HEADER_FORMAT)
    if len(body) < index_offset or zlib.crc32(body) != int.from_bytes(
        data[-4:], "little"
    ):
        raise ValueError("a token block is damaged: its checksum does not match")
    magic, version, vocab_size, n_docs, n_tokens, checksum, index_bytes = (
        struct.unpack_from(HEADER_FORMAT, body)
    )
    if (magic, version) != (MAGIC, VERSION):
        raise ValueError("this is not a token block of a known version")
    index = zlib.decompress(body[index_offset : index_offset + index_bytes])
    deltas, lengths, is_null = np.frombuffer(index, "<i8").reshape(3, n_docs)
    ids = range_coder.decode(body[index_offset + index_bytes :], n_tokens, vocab_size)
    if _checksum(ids) != checksum:
        raise ValueError(
            "a token block is damaged: the checksum of its ids does not match"
        )
    return EncodedBatch(pa.array(np.cumsum(deltas), mask=is_null == 1), ids, lengths)


def _group_into_blocks(
    batches: Iterable[EncodedBatch], block_ids: int
) -> Iterator[EncodedBatch]:
    """Regroup whole documents into blocks, flushing each block once it has at least ``block_ids`` tokens."""
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, np.int32)
    lengths = np.empty(0, np.int64)
    for batch in batches:
        doc_ids = pa.concat_arrays([doc_ids, batch.doc_ids])
        ids = np.concatenate([ids, batch.ids])
        lengths = np.concatenate([lengths, batch.lengths])
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(lengths)
            n_docs = np.searchsorted(offsets, block_ids)
            yield EncodedBatch(
                doc_ids[:n_docs], ids[: offsets[n_docs]], lengths[:n_docs]
            )
            doc_ids = doc_ids[n_docs:]
            ids = ids[offsets[n_docs] :]
            lengths = lengths[n_docs:]
    if len(ids):
        yield EncodedBatch(doc_ids, ids, lengths)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    block_ids: int = 1 << 21,
    bytes_per_file: int = 96 << 20,
) -> None:
    """Tokenize documents and write them to a new folder, one file per ``bytes_per_file`` of input.

    Files and their blocks are sorted by ascending ``doc_id``, nulls first, with ties broken by text
    hash. Duplicate rows are preserved. Null or empty text encodes to just the end-of-document token,
    and a document longer than ``block_ids`` extends its block. Other columns are ignored. Empty input
    produces a folder with no blocks.
    """
    if block_ids < 1:
        raise ValueError("a block must hold at least one id")
    encode = encoding.for_tasks(docs.sparkSession)
    vocab_size = encoding.n_ids

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_token = 0
        for block in _group_into_blocks(encode(batches), block_ids):
            token_range = {"first_token": [first_token], "n_tokens": [len(block.ids)]}
            doc_id_range = {
                "first_doc_id": block.doc_ids[:1],
                "last_doc_id": block.doc_ids[-1:],
            }
            yield pa.record_batch(
                token_range | doc_id_range | {"block": [pack_block(block, vocab_size)]}
            )
            first_token += len(block.ids)

    # Spark reports a huge estimate for tables of unknown size, so also cap the file count at the row count.
    estimated_files = min(
        math.ceil(estimate_input_bytes(docs) / bytes_per_file), docs.count()
    )
    n_files = max(estimated_files, docs.sparkSession.sparkContext.defaultParallelism)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_tokenizer_input(docs)
        .repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = sorted_docs.mapInArrow(encode_partition, BLOCK_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    # Limit row groups to a few blocks to keep writer and reader buffers small.
    parquet_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    blocks.write.options(compression="none", **parquet_options).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Blocks are decoded in the task that reads them,
    and a corrupt block fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_token, data in zip(
                batch["first_token"].to_pylist(), batch["block"]
            ):
                doc_ids, ids, lengths = unpack_block(data.as_py())
                columns = [
                    doc_ids,
                    first_token + lengths_to_offsets(lengths)[:-1],
                    lengths,
                    serialize_token_ids(ids, lengths),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(f"{BLOCK_SCHEMA}, part int").parquet(folder)
    partitions, metrics = materialize_measured(
        blocks.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    )
    partitions = with_exclusive_prefix_sum(
        partitions, ["part"], "in_part", "earlier", metrics["n_rows"]
    )
    with_offsets = blocks.join(
        broadcast_if_small(partitions, 32 * metrics["n_rows"]), "part"
    )
    with_offsets = with_offsets.select(
        (col("earlier") + col("first_token")).alias("first_token"), "block"
    )
    return with_offsets.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
