"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from termweave.llm.batches import (
    serialize_token_ids,
    lengths_to_offsets,
    positions_in_runs,
)
from termweave.llm.bin_search import best_fit_decreasing, improve_packing
from termweave.llm.columns import repartition_if_small
from termweave.llm.tokens import Encoding, select_tokenizer_input

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Used only to estimate the number of pieces before tokenization.
BYTES_PER_TOKEN = 3


def chunk_documents(docs: DataFrame, encoding: Encoding, capacity: int) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens; the last piece may be shorter."""
    encode = encoding.for_tasks(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, n_tokens in encode(batches):
            n_pieces = -(-n_tokens // capacity)
            doc_index = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece = positions_in_runs(n_pieces)
            length = np.minimum(n_tokens[doc_index] - piece * capacity, capacity)
            columns = (
                doc_ids.take(doc_index),
                piece.astype(np.int32),
                piece * capacity,
                length,
                serialize_token_ids(ids, length),
            )
            yield pa.record_batch(
                list(columns), ["doc_id", "piece", "start", "length", "ids"]
            )

    return repartition_if_small(select_tokenizer_input(docs)).mapInArrow(
        chunk_batches, PIECE_SCHEMA
    )


def assign_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the pieces and return each one's zero-based sequence index and offset within that sequence."""
    sizes = lengths.tolist()
    bins = improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)
    packed_order = np.concatenate(bins)
    counts = np.array([len(items) for items in bins])
    global_offsets = lengths_to_offsets(lengths[packed_order])
    sequence, offset = np.empty((2, len(sizes)), np.int64)
    sequence[packed_order] = np.repeat(np.arange(len(bins)), counts)
    offset[packed_order] = global_offsets[:-1] - np.repeat(
        global_offsets[lengths_to_offsets(counts)[:-1]], counts
    )
    return sequence, offset


def _rebatch_to_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = 4096,
    group_pieces: int = 10_000,
    with_ids: bool = True,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (contiguous from 0) and ``ids`` (little-endian
    uint32). ``with_ids=False`` returns only the layout and avoids shuffling the token ids.

    Pieces are hash-partitioned into groups of about ``group_pieces``. Each group is a random sample of the
    length distribution, and is packed with best-fit decreasing and swap-based local search. This costs about
    half a sequence per group compared with a global search. The result does not depend on input partitioning.

    Null or empty text yields a piece with only the end token. Only documents longer than ``capacity`` are
    split. Every row is packed, including duplicates and rows with null ids. Ties in length are broken by
    id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    estimated_pieces = F.sum(
        floor(octet_length("text") / (BYTES_PER_TOKEN * capacity)) + 1
    )
    n_groups = math.ceil(
        (select_tokenizer_input(docs).agg(estimated_pieces).first()[0] or 1)
        / group_pieces
    )

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_id = key[0].as_py() << 32
        for table in _rebatch_to_tables(batches, 2 * group_pieces):
            order = pc.sort_indices(
                table,
                [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")],
            )
            sequence, offset = assign_sequences(
                table["length"].take(order).to_numpy(), capacity
            )
            rank = np.argsort(order)
            table = table.drop_columns("group").append_column(
                "sequence_id", [first_id + sequence[rank]]
            )
            yield from table.append_column("offset", [offset[rank]]).to_batches(1000)
            first_id += int(sequence.max()) + 1

    layout = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ids = ["ids"] if with_ids else []
    pieces = (
        chunk_documents(docs, encoding, capacity)
        .withColumn("ids_crc32", crc32("ids"))
        .select(*layout, *ids)
    )
    keyed = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(n_groups))
    )
    # Packing is CPU-bound, so fix the partition count to stop Spark from coalescing small partitions.
    grouped = keyed.repartition(n_groups, "group").groupBy("group")
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return grouped.applyInArrow(pack_group, schema).select(
        *layout, "sequence_id", "offset", *ids
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` per ``sequence_id``, with the piece ``lengths`` for building attention masks."""
    pieces = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids")))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.toDF("sequence_id", "pieces").select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.length").alias("lengths"),
    )
