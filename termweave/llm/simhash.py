"""SimHash near-duplicate detection: link documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from termweave.llm.batches import slice_batches
from termweave.llm.columns import (
    ascii_lower,
    bind,
    index_range,
    row_key,
    shingle_at,
    whitespace_tokens,
    repartition_if_small,
    text_or_empty,
)
from termweave.llm.pigeonring import find_similar_fingerprints
from termweave.operators.graph import connected_components
from termweave.operators.joins import unique_column_name, salted_join
from termweave.sources.scratch import materialize

HASH_BATCH_SIZE = 1 << 17


def majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of 64-bit hashes, return the bits that are set in more than half of them."""
    lengths = hashes.value_lengths().to_numpy()
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(256 * np.arange(len(lengths), dtype=np.int32), lengths)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    majority_bytes = np.empty((len(lengths), 8), np.uint8)
    for i in range(8):
        # Counting byte values takes 8 passes instead of the 64 needed to count individual bits.
        counts = np.bincount(
            bin_offsets + hash_bytes[:, i], minlength=256 * len(lengths)
        ).reshape(-1, 256)
        majority_bytes[:, i] = np.packbits(
            2 * (counts @ byte_to_bits) > lengths[:, None], axis=1
        )[:, 0]
    return pa.array(majority_bytes.view(np.int64)[:, 0])


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    """Hash every shingle, including duplicates. A non-empty text shorter than a shingle counts as one shingle."""
    n_shingles = greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
    return transform(
        index_range(n_shingles), lambda i: xxhash64(shingle_at(words, i, shingle_words))
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key`` and the ``fingerprint`` of its ASCII-lowercased text."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "hashes", HASH_BATCH_SIZE):
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": majority_bits(batch["hashes"])}
            )

    hashes = bind(
        whitespace_tokens(ascii_lower(text_or_empty())),
        lambda words: _shingle_hashes(words, shingle_words),
    )
    hashed = repartition_if_small(docs).select(
        row_key().alias("key"), hashes.alias("hashes")
    )
    return materialize(
        hashed.mapInArrow(
            fingerprint_batches,
            "key struct<doc_id: long, text_hash: long>, fingerprint long",
        )
    )


def _find_components(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its connected component's ``root``.

    Fingerprints are deduplicated before the similarity search, so any number of exact duplicates count as one.
    """
    first_doc = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    distinct = materialize(fingerprinted.groupBy("fingerprint").agg(first_doc))
    roots = connected_components(
        find_similar_fingerprints(distinct, max_distance)
    ).withColumnRenamed("id", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first")["key"].alias("leader"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    All fingerprints within Hamming distance ``max_distance`` (inclusive) are linked. Null and empty
    texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with null
    ids are also linked; ``component_id`` is null only if every id in the component is null. All shingles
    contribute, even in very long texts, and tied bits resolve to 0. Other columns are ignored, and empty
    input returns no rows.
    """
    fingerprinted = _compute_fingerprints(docs, shingle_words)
    components = materialize(_find_components(fingerprinted, max_distance))
    labels = salted_join(
        components, _select_representatives(components), "root", spread_by="fingerprint"
    )
    labels = labels.select("fingerprint", col("leader.doc_id").alias("component_id"))
    members = fingerprinted.select("key.doc_id", "fingerprint")
    return salted_join(members, labels, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Identical rows are also deduplicated.
    """
    key_col = unique_column_name("key", docs)
    representatives = _select_representatives(
        _find_components(_compute_fingerprints(docs, shingle_words), max_distance)
    )
    retained_docs = docs.withColumn(key_col, row_key()).join(
        representatives.select(col("leader").alias(key_col)), key_col, "semi"
    )
    return retained_docs.dropDuplicates([key_col]).drop(key_col)
