"""Tests for the range coder and range-coded token files. Block corruption is simulated."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.llm.queries import range_coded_tokens
from termweave.llm.range_coder import MAX_VOCABULARY_SIZE, Mixture, decode, encode
from termweave.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from termweave.llm.tokens import EncodedBatch
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    load_sample_texts,
    with_passthrough_columns,
)
from tests.support import assert_same_rows


def bits_per_id(ids, vocab_size):
    encoded = encode(ids, vocab_size)
    assert np.array_equal(decode(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / len(ids)


@settings(deadline=None, derandomize=True, database=None, max_examples=30)
@given(
    st.lists(st.integers(0, 4), max_size=60),
    st.integers(1, 30),
    st.sampled_from([5, 50_000, MAX_VOCABULARY_SIZE]),
)
def test_encode_decode_round_trip(ids, repeats, vocab_size):
    ids = np.array(ids * repeats, np.int32) * ((vocab_size - 1) // 4)
    assert np.array_equal(decode(encode(ids, vocab_size), len(ids), vocab_size), ids)


def test_model_learns_each_context_order():
    rng, n_tokens = np.random.default_rng(0), 300_000
    # Lanes learn from each other's earlier steps, so use periods that share no large factor with the lane length.
    order1_ids = np.resize(rng.permutation(509), n_tokens)
    order2_ids = np.resize(
        [
            token_id
            for first in range(31)
            for second in range(31, 60)
            for token_id in (first, second)
        ],
        n_tokens,
    )
    assert 15.6 < bits_per_id(rng.integers(50_000, size=n_tokens), 50_000) < 17
    assert 6 < bits_per_id(700 * rng.integers(64, size=n_tokens), 50_000) < 6.5
    assert bits_per_id(order1_ids, 50_000) < 0.6
    assert bits_per_id(order2_ids, 50_000) < 0.8


def test_mixture_assigns_disjoint_intervals_to_all_token_ids():
    def make_primed_model():
        model = Mixture(9, 9)
        for token_id in [1, 2, 3, 1, 2, 3, 5, 2, 4, 5, 2, 4, 5, 2, 4, 1, 2]:
            model.predict()
            model.observe(np.full(9, token_id, np.int32))
        model.predict()
        return model

    starts, sizes = (
        values.astype(np.int32)
        for values in make_primed_model().observe(np.arange(9, dtype=np.int32))
    )
    assert (
        starts.tolist() == [0, *np.cumsum(sizes[:-1])]
        and sizes.min() > 0
        and sizes.sum() <= 1 << 30
    )
    for targets in (starts, starts + sizes - 1):
        assert make_primed_model().find(targets).tolist() == list(range(9))


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        encode(np.array([5]), 5)


def test_detects_block_corruption_at_any_offset():
    block = pack_block(
        EncodedBatch(
            pa.array([None, 7]), np.arange(20, dtype=np.int32), np.array([5, 15])
        ),
        100,
    )
    assert unpack_block(block).doc_ids.to_pylist() == [None, 7]
    for corrupted in [
        b"",
        block[:-1],
        *(
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :]
            for i in range(len(block))
        ),
    ]:
        with pytest.raises(ValueError, match="damaged"):
            unpack_block(corrupted)


def test_sample_round_trip_preserves_order(spark, sample_crawl, ids_of):
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in load_sample_texts(sample_crawl)
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert_same_rows(range_coded_tokens(spark, sample_crawl), expected)


def test_edge_case_rows_are_sorted_into_independently_decodable_blocks(
    spark, encoding, ids_of, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"number {doc_id}") for doc_id in range(300, 100, -1)),
    ]
    docs = with_passthrough_columns(documents(spark, rows), "part", "block", "ids")
    write_token_files(docs, f"{tmp_path}/out", encoding, block_ids=60)
    decoded_rows = sorted(
        read_token_files(spark, f"{tmp_path}/out").collect(), key=lambda row: row.start
    )
    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in decoded_rows],
        expected,
    )
    assert [row.start for row in decoded_rows] == [
        0,
        *accumulate(row.n_tokens for row in decoded_rows[:-1]),
    ]

    tables = map(pq.read_table, sorted(tmp_path.glob("out/*.parquet")))
    blocks = [block for table in tables for block in table["block"].to_pylist()]
    stored_doc_ids = [
        doc_id for block in blocks for doc_id in unpack_block(block).doc_ids.to_pylist()
    ]
    assert len(blocks) > 20
    assert (
        stored_doc_ids
        == [row.doc_id for row in decoded_rows]
        == [None, None, *sorted(doc_id for doc_id, _ in rows if doc_id is not None)]
    )


def test_empty_input_produces_no_blocks(spark, encoding, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/out", encoding)
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
