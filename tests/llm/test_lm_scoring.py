"""Tests for subword lattice scoring against brute-force enumeration of all segmentations."""

import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from termweave.llm import lm_scoring
from termweave.llm.lattice import Lattice, PieceTrie
from termweave.llm.lm_scoring import PieceModel, score_documents
from termweave.llm.queries import lattice_scores, read_table
from termweave.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    load_sample_texts,
    with_passthrough_columns,
    split_words,
)
from tests.support import assert_same_rows

PIECES = [
    *(bytes([value]) for value in range(256)),
    *map(str.encode, [" a", "ab", "ba", " aba", "bab", "é", " éa"]),
]
WEIGHTS = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
SMALL_MODEL = PieceModel(PIECES, np.log(WEIGHTS))
HELD_OUT_PREDICATE = "crc32(string(doc_id)) % 10 = 0"


def segmentations(suffix):
    if not suffix:
        return [[]]
    prefix_matches = [
        (piece_id, len(piece))
        for piece_id, piece in enumerate(PIECES)
        if suffix.startswith(piece)
    ]
    return [
        [piece_id, *tail]
        for piece_id, length in prefix_matches
        for tail in segmentations(suffix[length:])
    ]


def likelihood(word, weights):
    return sum(weights[path].prod() for path in segmentations(f" {word}".encode()))


def expected_counts(words, weights):
    counts = np.zeros(len(PIECES))
    for word in words:
        for path in segmentations(f" {word}".encode()):
            np.add.at(counts, path, weights[path].prod() / likelihood(word, weights))
    return counts


def reference_base_scores(rows):
    tokens_by_row = {row: [*split_words(ascii_lower(row[1])), None] for row in rows}
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    }
    counts = Counter(
        token for row in rows if not held_out[row[0]] for token in tokens_by_row[row]
    )
    n_training = counts.total()
    return [
        (
            doc_id,
            held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            n_training,
            sum(
                math.log10(
                    (counts[token] + 0.1) / (n_training + 0.1 * (len(counts) + 1))
                )
                for token in doc_tokens
            ),
        )
        for (doc_id, _), doc_tokens in tokens_by_row.items()
    ]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path("piece_bpe_32k.model"))


def test_forward_backward_sums_over_all_segmentations():
    words = ["a", "abababa", "éaéb", "", "xyz", "babab"]
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    expected = [math.log(likelihood(word, WEIGHTS)) for word in words]
    assert lattice.log_likelihoods(np.log(WEIGHTS)) == pytest.approx(
        expected, rel=1e-12
    )
    assert lattice.expected_counts(np.log(WEIGHTS), np.full(6, 2)) == pytest.approx(
        expected_counts(2 * words, WEIGHTS)
    )


def test_long_word_does_not_underflow():
    actual = Lattice(pa.array(["x" * 20_000]), PieceTrie(PIECES)).log_likelihoods(
        np.log(WEIGHTS)
    )
    assert actual == pytest.approx(
        [math.log(WEIGHTS[ord(" ")]) + 20_000 * math.log(WEIGHTS[ord("x")])]
    )


def test_scores_match_expectation_maximization_on_training_split_only(spark):
    texts = ["ABA bab\téa", "aba aba x", None, "babab held out"]
    training_words = split_words(ascii_lower(" ".join(texts[:2])))
    weights = WEIGHTS
    for _ in range(2):
        counts = expected_counts(training_words, weights)
        weights = (counts + 5 * WEIGHTS) / (counts.sum() + 5)
    eos_prob = (3 + 1) / (counts.sum() + 3 + 2)
    piece_probs = weights * (1 - eos_prob)
    expected = [
        (
            doc_id,
            math.log10(
                eos_prob
                * math.prod(
                    likelihood(word, piece_probs)
                    for word in split_words(ascii_lower(text))
                )
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    scored = score_documents(
        documents(spark, enumerate(texts)),
        SMALL_MODEL,
        col("doc_id") == 3,
        prior_weight=5,
    )
    assert_same_rows(scored.select("doc_id", "score"), expected)


def test_loaded_vocabulary_is_normalized_and_covers_every_byte(model):
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    assert {*PIECES[:256], b" the"} <= set(model.pieces) and len(model.pieces) > 31_000


def test_loads_unigram_scores_as_log_probabilities(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        """Serialize one piece in the SentencePiece protobuf wire format."""
        fields = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(fields)]) + fields

    (tmp_path / "tiny.model").write_bytes(
        serialize_piece("<unk>", 0, piece_type=2)
        + serialize_piece("▁a", -0.5)
        + serialize_piece("ab", -2.25)
    )
    loaded = PieceModel.load(f"{tmp_path}/tiny.model")
    scores = dict(zip(loaded.pieces, loaded.log_probabilities))
    assert len(scores) == 258 and scores[b" a"] - scores[b"ab"] == pytest.approx(1.75)


def test_sample_base_scores_match_reference_and_training_improves_held_out_scores(
    spark, sample_crawl, model
):
    rows = lattice_scores(spark, sample_crawl).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        reference_base_scores(load_sample_texts(sample_crawl)),
    )
    docs = read_table(spark, sample_crawl, "documents")
    untrained_rows = score_documents(
        docs, model, expr(HELD_OUT_PREDICATE), passes=0
    ).collect()
    after, before = (
        sum(row.score for row in scored if row.held_out)
        for scored in (rows, untrained_rows)
    )
    assert 0 > after > 0.7 * before


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_handles_edge_case_rows_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lm_scoring, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = with_passthrough_columns(
        documents(spark, make_edge_case_rows()),
        "word",
        "score",
        "count",
        "key",
        "held_out",
    )
    rows = score_documents(
        docs, SMALL_MODEL, expr(HELD_OUT_PREDICATE), passes=1
    ).collect()
    assert_same_rows(
        [row[:6] for row in rows], reference_base_scores(make_edge_case_rows())
    )
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_handles_empty_training_split(spark, texts):
    rows = score_documents(
        documents(spark, enumerate(texts)), SMALL_MODEL, lit(True)
    ).collect()
    assert [row[:6] for row in rows] == [(0, True, 3, 0, 0, pytest.approx(0))][
        : len(texts)
    ]
