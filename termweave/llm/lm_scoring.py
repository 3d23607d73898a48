"""Score documents with a unigram subword language model, marginalizing over all segmentations.

A text is a sequence of space-prefixed words followed by an end token. Pieces never cross word boundaries,
so a document's lattice is the concatenation of its words' lattices. Each distinct word in the corpus is
therefore scored once, and a document's score is the sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    log10,
    log2,
    octet_length,
    when,
)
from sentencepiece import SentencePieceProcessor

from termweave.llm.batches import slice_batches
from termweave.llm.columns import (
    ascii_lower,
    row_key,
    whitespace_tokens,
    repartition_if_small,
    text_or_empty,
)
from termweave.llm.lattice import Lattice, PieceTrie
from termweave.sources.scratch import materialize, materialize_measured

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = ""
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash", "held_out")
WORD_BYTES_PER_BATCH = 1 << 17
WORDS_PER_TASK = 300_000
MAX_BROADCAST_BYTES = 24 << 20


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces as UTF-8 bytes, with their natural-log probabilities."""

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece vocabulary and its scores, adding byte fallback so that any text can be segmented.

        Unigram scores are log probabilities. BPE scores are merge ranks, and are mapped to a Zipf distribution.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        are_ranks = np.array_equal(scores, np.round(scores))
        weights = (
            1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10)
            if are_ranks
            else np.exp(scores)
        )
        weight_by_piece = dict.fromkeys(
            (bytes([value]) for value in range(256)), weights.min()
        )
        for piece, weight in zip(processor.id_to_piece(ids), weights):
            if "▁" not in piece[1:]:
                weight_by_piece[piece.replace("▁", " ").encode()] = weight
        weights = np.array(list(weight_by_piece.values()))
        return cls(list(weight_by_piece), np.log(weights / weights.sum()))


def _explode_tokens(docs: DataFrame, held_out: Column) -> DataFrame:
    keyed = repartition_if_small(docs).select(
        row_key().alias("key"), coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    tokens = explode(
        array_append(whitespace_tokens(ascii_lower(text_or_empty())), END_TOKEN)
    ).alias("word")
    return keyed.select("key.*", "held_out", "text").select(
        *DOCUMENT_KEY_COLUMNS, tokens
    )


def _adapt_model(
    model: PieceModel,
    trie: PieceTrie,
    counts: DataFrame,
    passes: int,
    prior_weight: float,
) -> tuple[np.ndarray, float]:
    """Run expectation-maximization on word counts; return log probabilities and the total expected piece count."""
    prior, log_probabilities = (
        prior_weight * np.exp(model.log_probabilities),
        model.log_probabilities,
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(prior))
        for batch in slice_batches(batches, "word", WORD_BYTES_PER_BATCH):
            piece_counts += Lattice(batch["word"], trie).expected_counts(
                log_probabilities, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "used": piece_counts[piece_counts > 0],
            }
        )

    training = counts.filter((col("count") > 0) & (col("word") != END_TOKEN)).select(
        "word", "count"
    )
    expected_counts = np.zeros(len(prior))
    for _ in range(passes):
        totals = (
            training.mapInArrow(run_e_step, "piece long, used double")
            .groupBy("piece")
            .sum("used")
            .toArrow()
        )
        expected_counts = np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), len(prior)
        )
        log_probabilities = np.log(
            (prior + expected_counts) / (prior + expected_counts).sum()
        )
    return log_probabilities, float(expected_counts.sum())


def _score_words(
    counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray, end_prob: float
) -> DataFrame:
    """Add each word's log10 ``score``. ``end_prob`` is the probability that the text ends before any given piece."""
    continuation_log_probs = log_probabilities + math.log1p(-end_prob)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", WORD_BYTES_PER_BATCH):
            scores = Lattice(batch["word"], trie).log_likelihoods(
                continuation_log_probs
            ) / math.log(10)
            yield batch.append_column("score", pa.array(scores))

    scored = counts.mapInArrow(score_batches, f"{counts.schema.toDDL()}, score double")
    return scored.withColumn(
        "score",
        when(col("word") == END_TOKEN, math.log10(end_prob)).otherwise(col("score")),
    )


def _frequent_words(words: DataFrame) -> DataFrame:
    """Return the most frequent words that fit the broadcast limit, selecting whole log2 frequency buckets."""
    bucket = floor(log2("n_seen"))
    sizes = words.groupBy(bucket).agg(F.sum(octet_length("word") + 56)).collect()
    cutoffs = [
        low
        for low, _ in sizes
        if sum(size for other, size in sizes if other >= low) <= MAX_BROADCAST_BYTES
    ]
    return words.filter(bucket >= min(cutoffs, default=64)).select(
        "word", "count", "score"
    )


def _aggregate_by_document(
    tokens: DataFrame, words: DataFrame, smoothing: float
) -> DataFrame:
    """Sum word-level metrics per document.

    Frequent words are broadcast-joined and aggregated map-side. Only rare words are shuffled, so there
    are no hot keys. Each document's partial sums go through the same shuffle under a synthetic join key
    that matches no word, so the texts are scanned only once.
    """
    metrics = {
        "n_known": (col("count") > 0).cast("long"),
        "log_counts": log10(col("count") + smoothing),
        "total": col("score"),
    }
    enriched = tokens.join(broadcast(_frequent_words(words)), "word", "left")
    partial = enriched.groupBy(
        *DOCUMENT_KEY_COLUMNS, when(isnull("score"), col("word")).alias("word")
    ).agg(
        count("*").alias("n_tokens"),
        count_if(col("word") == END_TOKEN).alias("n_copies"),
        *(F.sum(metric).alias(name) for name, metric in metrics.items()),
    )
    dummy_key = concat_ws(" ", lit(""), "doc_id", "text_hash")
    joined = partial.withColumn("word", coalesce("word", dummy_key)).join(
        words.hint("shuffle_hash"), "word", "left"
    )
    return joined.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_copies")),
        *(
            F.sum(coalesce(name, col("n_tokens") * metric)).alias(name)
            for name, metric in metrics.items()
        ),
    )


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    passes: int = 2,
    prior_weight: float = 1000.0,
    smoothing: float = 0.1,
) -> DataFrame:
    """Compute each document's log10 probability ``score``, training on all documents that are not ``held_out``.

    The vocabulary is fixed. Its scores are the initialization and prior for ``passes`` iterations of
    expectation-maximization over all training words; with 0 passes they are used unchanged. ``base_score``
    is a word-unigram baseline with additive ``smoothing``. ``n_tokens`` counts words and the end token,
    ``n_known`` those seen in training, and ``train_tokens`` all training tokens. ASCII letters are lowercased.

    Null or empty text has only the end token. A null ``held_out`` is treated as false, and ids may be null.
    Duplicate rows each count in training but yield one result row. Without training documents, the
    vocabulary's own scores are used. Long texts and words are scored without truncation or underflow.
    Other columns are ignored, and empty input returns no rows.
    """
    tokens = _explode_tokens(docs, held_out)
    counts, metrics = materialize_measured(
        tokens.groupBy("word").agg(
            count_if(~col("held_out")).alias("count"), count("*").alias("n_seen")
        ),
        n_tokens=coalesce(F.sum("count"), lit(0)),
        n_distinct=count_if(col("count") > 0),
        n_ends=coalesce(F.sum(when(col("word") == END_TOKEN, col("count"))), lit(0)),
    )
    n_tasks = max(
        math.ceil(metrics["n_rows"] / WORDS_PER_TASK),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    counts = counts.repartition(n_tasks)
    trie = PieceTrie(model.pieces)
    log_probabilities, n_pieces = _adapt_model(
        model, trie, counts, passes, prior_weight
    )
    end_prob = (metrics["n_ends"] + 1) / (
        max(n_pieces + metrics["n_ends"], metrics["n_tokens"]) + 2
    )
    words = materialize(_score_words(counts, trie, log_probabilities, end_prob))

    normalizer = math.log10(
        metrics["n_tokens"] + smoothing * (metrics["n_distinct"] + 1)
    )
    n_copies = col("n_copies")
    return _aggregate_by_document(tokens, words, smoothing).select(
        "doc_id",
        "held_out",
        *(
            (col(name) / n_copies).cast("long").alias(name)
            for name in ("n_tokens", "n_known")
        ),
        lit(metrics["n_tokens"]).cast("long").alias("train_tokens"),
        ((col("log_counts") - col("n_tokens") * normalizer) / n_copies).alias(
            "base_score"
        ),
        (col("total") / n_copies).alias("score"),
    )
