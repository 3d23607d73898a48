"""Tests for SimHash grouping and the pigeonring search, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from termweave.llm.pigeonring import chain_masks, find_similar_fingerprints
from termweave.llm.queries import simhash_groups
from termweave.llm.simhash import drop_near_duplicates, near_duplicate_groups
from termweave.sources.literals import create_dataframe
from tests.llm.corpora import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_passthrough_columns,
    split_words,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    adjacency, labels = np.bitwise_count(
        fingerprints[:, None] ^ fingerprints
    ) <= 2, np.arange(len(rows))
    while not np.array_equal(
        labels, labels := np.where(adjacency, labels, len(rows)).min(axis=1)
    ):
        pass
    doc_labels = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_id_by_label = {
        label: doc_id for doc_id, label in sorted(doc_labels, reverse=True)
    }
    return [
        (doc_id, int(value), min_id_by_label.get(label))
        for (doc_id, _), value, label in zip(rows, fingerprints, labels)
    ]


@pytest.mark.parametrize(
    ("agreed", "distance"),
    [(0, 1), (0, 2), (0xFFFF00FF00, 2), (2**64 - 8, 2), (2**40 - 1, 3)],
)
def test_pairs_within_distance_pass_all_chain_filters_for_some_start(agreed, distance):
    masks_by_start = chain_masks(agreed, distance, 2 * distance + 1)
    for flipped_bits in combinations(
        [1 << bit for bit in range(64) if not agreed >> bit & 1], distance
    ):
        distances_by_start = (
            [(sum(flipped_bits) & mask).bit_count() for mask in masks]
            for masks in masks_by_start
        )
        assert any(
            all(n_bits <= threshold for threshold, n_bits in enumerate(distances))
            for distances in distances_by_start
        )


def test_chain_mask_extends_single_segment_filter():
    key_mask, chain_mask = (mask % 2**64 for mask in chain_masks(0, 2, 5)[0])
    assert (key_mask, chain_mask) == (2**25 - 1, 2**51 - 1)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 512), (1, 4), (2, 512), (2, 20), (3, 512)]
)
def test_splitting_skewed_buckets_preserves_all_pairs(spark, distance, max_bucket):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    variable_bits = [1 << bit for bit in rng.sample(range(64), 14)]
    cluster = {
        centre ^ sum(rng.sample(variable_bits, rng.randrange(5))) for _ in range(900)
    }
    fingerprints = (
        np.array([*cluster, *(rng.getrandbits(64) for _ in range(300))], np.uint64)
        .view(np.int64)
        .tolist()
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]
    actual = find_similar_fingerprints(
        create_dataframe(spark, "fingerprint long", fingerprints), distance, max_bucket
    )
    assert_same_rows(actual.distinct(), expected)


def test_sample_matches_brute_force(spark, sample_crawl):
    expected = reference_duplicate_groups(load_sample_texts(sample_crawl))
    expected = [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected]
    assert_same_rows(simhash_groups(spark, sample_crawl), expected)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows, a chain of near-duplicates one word apart, and exact duplicates (a third of all rows)."""
    words = generate_text(9, 1500).split()
    near_duplicates = [(300 - offset, " ".join(words[offset:])) for offset in range(60)]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        *((1000 + i, generate_text(10).upper()) for i in range(40)),
        (None, generate_text(10)),
    ]


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated_rows = drop_near_duplicates(
        with_passthrough_columns(documents(spark, rows), "key", "leader")
    ).collect()
    expected = {
        row
        for row, (doc_id, _, min_id) in zip(rows, reference_duplicate_groups(rows))
        if doc_id == min_id
    }
    assert_same_rows([(row.doc_id, row.text) for row in deduplicated_rows], expected)
    assert_columns_preserved(deduplicated_rows, "key", "leader")


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
