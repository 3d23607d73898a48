"""Tests for sharding with extendible hashing, compared with a reference that splits one bucket at a time."""

import re
from collections import defaultdict

import pytest
import xxhash

from termweave.llm import sharding
from termweave.llm.queries import hash_shards
from termweave.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, run_sql

# A third of the documents have duplicate text.
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 40) if doc_id % 3 else "a much copied text")
    for doc_id in range(600)
]


def size_in_bytes(text):
    return len((text or "").encode()) + 1


def reference_split_shard(rows, max_bytes, shard_id=1):
    if sum(size_in_bytes(text) for _, text in rows) <= max_bytes or len(rows) == 1:
        return [(doc_id, shard_id, shard_id.bit_length() - 1) for doc_id, _ in rows]
    buckets = [], []
    for doc_id, text in rows:
        row_hash = xxhash.xxh64_intdigest(
            text.encode(), xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        buckets[row_hash >> 64 - shard_id.bit_length() & 1].append((doc_id, text))
    return [
        row
        for bit, bucket in enumerate(buckets)
        for row in reference_split_shard(bucket, max_bytes, 2 * shard_id + bit)
    ]


@pytest.mark.parametrize(("max_bytes", "bits_per_pass"), [(3000, 12), (200, 6)])
def test_only_oversized_buckets_are_split(spark, monkeypatch, max_bytes, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    sharded_df = assign_shards(documents(spark, ROWS), max_bytes)
    assert not re.search("Python|Arrow|SortMerge", get_physical_plan(sharded_df))
    assert_same_rows(
        sharded_df.select("doc_id", "shard_id", "depth"),
        reference_split_shard(ROWS, max_bytes),
    )


def test_shard_at_exact_size_limit_is_not_split(spark):
    assert {
        row.shard_id
        for row in assign_shards(documents(spark, enumerate(["abc", "é"])), 7).collect()
    } == {1}


def test_edge_case_rows_are_written_within_shard_size_limit(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *[(7, "a repeated row")] * 300,
        *[(None, None)] * 1200,
    ]
    extra_columns = ["slot", "buckets", "row", "position"]
    docs = with_passthrough_columns(
        documents(spark, rows), *extra_columns, "shard_id", "Depth"
    )
    written_rows = write_shards(docs, f"{tmp_path}/shards", 1000).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], rows)
    assert_columns_preserved(written_rows, *extra_columns)
    sizes_by_partition = defaultdict(list)
    for row in written_rows:
        sizes_by_partition[row.shard_id, row.page].append(size_in_bytes(row.text))
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_partition.values()
    )
    assert len(list(tmp_path.glob("shards/shard_id=*/page=*/*.parquet"))) == len(
        sizes_by_partition
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), f"{tmp_path}/shards", 1000).collect() == []
    )


def test_sample_round_trip_preserves_all_documents(spark, sample_crawl):
    expected = run_sql("SELECT doc_id, strlen(text) + 1 FROM documents", sample_crawl)[
        1
    ]
    assert_same_rows(
        hash_shards(spark, sample_crawl).select("doc_id", "n_bytes"), expected
    )
