"""Tests for tokenization, bin packing and sequence assembly."""

import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.llm import tokens
from termweave.llm.bin_search import best_fit_decreasing, improve_packing
from termweave.llm.packing import assemble_sequences, pack_documents
from termweave.llm.queries import packed_sequences
from termweave.llm.tokens import Encoding, Tokenizer, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    make_invalid_utf8_df,
    with_passthrough_columns,
)
from tests.support import assert_same_rows


def encode_texts(encoding, texts):
    batches = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    ).to_batches(3)
    encoded_batches = tokens.encode_documents(
        batches, encoding.tokenizer, encoding.end_id
    )
    split_batches = (
        np.split(ids, lengths.cumsum()[:-1]) for _, ids, lengths in encoded_batches
    )
    return [token_ids.tolist() for batch in split_batches for token_ids in batch]


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    encoding, ids_of, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(tokens, "TEXT_BYTES_AT_ONCE", 100)
    rng = random.Random(0)
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS[1:8]) + "12.,"))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(0, 2000),
        *("".join(rng.choices(alphabet, k=40)) for _ in range(300)),
    ]
    assert tokens.drops_whitespace(encoding.tokenizer)
    assert encode_texts(encoding, texts) == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    expected = [
        [*encoded.ids, 50256]
        for encoded in Tokenizer.from_file(path).encode_batch(
            EDGE_CASE_TEXTS[1:], False, False
        )
    ]
    assert encode_texts(Encoding.load(path, 50256), EDGE_CASE_TEXTS[1:]) == expected


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [5, 5, 4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(sizes, 10)) == 4
    assert len(improve_packing(best_fit_decreasing(sizes, 10), sizes, 10)) == 3


def test_local_search_reduces_gap_to_lower_bound_for_medium_items():
    sizes = random.Random(1).choices(range(1024, 2048), k=600)
    initial_bins = best_fit_decreasing(sizes, 4096)
    lower_bound = sum(sizes) / 4096
    assert len(improve_packing(initial_bins, sizes, 4096)) - lower_bound < 0.6 * (
        len(initial_bins) - lower_bound
    )


def bundle_sizes(sizes):
    return {sum(subset) for count in range(3) for subset in combinations(sizes, count)}


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(7, 30), min_size=1, max_size=25))
def test_local_search_preserves_items_and_reaches_local_optimum(sizes):
    bins = improve_packing(best_fit_decreasing(sizes, 30), sizes, 30)
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert (
        sorted(sum(bins, [])) == list(range(len(sizes)))
        and max(map(sum, sizes_by_bin)) <= 30
    )
    if len(bins) > max(-(-sum(sizes) // 30), sum(size > 15 for size in sizes)):
        for source, target in permutations(sizes_by_bin, 2):
            source_sums, target_sums = bundle_sizes(source), bundle_sizes(target)
            deltas = [
                src - tgt
                for src in source_sums
                for tgt in target_sums
                if 0 < src - tgt <= 30 - sum(target)
            ]
            assert all(sum(target) + delta <= sum(source) for delta in deltas)


def assert_valid_packing(pieces, rows, encode, capacity):
    """Assert that all pieces are present and packed contiguously within capacity, and return the sequence count."""
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(piece := ids[start : start + capacity]),
            zlib.crc32(piece),
        )
        for doc_id, ids in (
            (doc_id, np.array(encode(text), "<u4")) for doc_id, text in rows
        )
        for start in range(0, len(ids), capacity)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packs_sample_into_minimum_number_of_sequences(spark, sample_crawl, ids_of):
    pieces = packed_sequences(spark, sample_crawl).collect()
    n_sequences = assert_valid_packing(
        pieces, load_sample_texts(sample_crawl), ids_of, 4096
    )
    assert n_sequences == -(-sum(piece.length for piece in pieces) // 4096)


def test_packs_and_assembles_edge_case_rows_across_groups(spark, encoding, ids_of):
    rows = [
        *make_edge_case_rows(),
        (60, "a " * 255),
        (61, "a " * 256),
        *[(62, "hot row")] * 700,
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    docs = with_passthrough_columns(
        documents(session, rows), "length", "group", "ids", "offset"
    )
    packed = pack_documents(docs, encoding, capacity=256, group_pieces=150).cache()
    pieces = packed.collect()
    assert_valid_packing(pieces, rows, ids_of, 256)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_tie_breaking_is_independent_of_partitioning(spark, encoding):
    rows = [(doc_id, generate_text(doc_id % 7, 20)) for doc_id in range(200)]
    first, second = (
        pack_documents(documents(spark, input_rows), encoding, 256, 70)
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(first, second)


def test_replaces_invalid_utf8_bytes(spark, encoding, ids_of):
    pieces = pack_documents(make_invalid_utf8_df(spark), encoding).collect()
    assert_valid_packing(pieces, [(0, "a@b.c \N{REPLACEMENT CHARACTER}")], ids_of, 4096)


def test_empty_input_returns_no_pieces(spark, encoding):
    assert pack_documents(documents(spark, []), encoding).collect() == []
