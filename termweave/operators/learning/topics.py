"""Latent Dirichlet allocation via expectation-maximization (Asuncion et al., 2009), with one scan per pass.

Documents are never shuffled. Each pass fits every document's mixture to the current topics and sums
the expected term-topic counts. The broadcast and aggregated matrices have one row per feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.operators.learning.matrix_sums import (
    CHUNK_SCHEMA,
    sum_chunks,
    split_into_chunks,
)
from termweave.operators.sparse_rows import (
    SparseRows,
    matrix_to_list_array,
    serialize_columns,
    iter_batch_bounds,
    unpacked,
)
from termweave.sources.scratch import materialize

# Concentration of the Dirichlet priors on the document-topic and topic-term distributions.
CONCENTRATION = 1.1
STEPS_IN_A_PASS = 8
STEPS_FOR_A_RESULT = 60


def persist_batches(counts: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``indices`` and ``values`` as serialized batches to avoid converting on every scan."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"documents": serialize_columns(batch, batch.column_names)})
            for batch in batches
        )

    return materialize(counts.mapInArrow(serialize_batches, "documents binary"))


def _iter_batches(
    serialized: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, SparseRows]]:
    for rows in serialized:
        for batch in map(unpacked, rows["documents"]):
            yield batch["doc_id"].combine_chunks(), SparseRows.of(
                batch["indices"], batch["values"]
            )


def _bucket_by_length(
    documents: SparseRows,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket non-empty documents by length, yielding row indices with features and counts padded to equal length."""
    bucket_ids = np.ceil(4 * np.log2(documents.lengths + 1))
    for bucket_id in np.unique(bucket_ids[bucket_ids > 0]):
        bucket_rows = np.flatnonzero(bucket_ids == bucket_id)
        for start, stop in iter_batch_bounds(documents.lengths[bucket_rows]):
            rows = bucket_rows[start:stop]
            offsets = np.arange(documents.lengths[rows].max())
            term_mask = offsets < documents.lengths[rows, None]
            indices = documents.starts[rows, None] + offsets * term_mask
            yield rows, documents.columns[indices], documents.weights[
                indices
            ] * term_mask


def _term_probabilities(term_counts: np.ndarray) -> np.ndarray:
    smoothed = term_counts + (CONCENTRATION - 1)
    return smoothed / smoothed.sum(axis=0)


def _posterior_mode(expected: np.ndarray) -> np.ndarray:
    return expected + (CONCENTRATION - 1)


def _geometric_mean(expected: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(posterior))`` with an asymptotic series, shifting the argument by two for accuracy."""
    posterior = expected + CONCENTRATION
    shifted = posterior + 1.5
    return (shifted + 1 / (24 * shifted) - 37 / (5760 * shifted**3)) * np.exp(
        -1 / posterior - 1 / (posterior + 1)
    )


def _fit_documents(
    term_probs: np.ndarray,
    counts: np.ndarray,
    n_steps: int,
    weight_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run the E-step, returning the expected count for each document, term and topic."""
    topic_weights = np.ones((len(term_probs), 1, term_probs.shape[2]), term_probs.dtype)
    for _ in range(n_steps):
        topic_weights = weight_fn(
            topic_weights
            * ((counts[:, :, None] / (term_probs @ topic_weights.mT)).mT @ term_probs)
        )
    return (
        term_probs
        * topic_weights
        * (counts[:, :, None] / (term_probs @ topic_weights.mT))
    )


def _expected_counts(batches: DataFrame, term_counts: np.ndarray) -> np.ndarray:
    term_probs_bc = batches.sparkSession.sparkContext.broadcast(
        _term_probabilities(term_counts).astype(np.float32)
    )

    def accumulate_counts(
        serialized: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(term_probs_bc.value.shape[::-1])
        for _, documents in _iter_batches(serialized):
            for _, features, counts in _bucket_by_length(documents):
                expected = _fit_documents(
                    term_probs_bc.value.take(features, axis=0),
                    counts,
                    STEPS_IN_A_PASS,
                    _posterior_mode,
                )
                for topic, total in enumerate(totals):
                    np.add.at(
                        total,
                        features.ravel(),
                        expected[:, :, topic].astype(np.float64).ravel(),
                    )
        yield split_into_chunks(totals.T)

    summed = sum_chunks(
        batches.mapInArrow(accumulate_counts, CHUNK_SCHEMA), term_counts.shape
    )
    term_probs_bc.destroy()
    return summed


def fit_topics(
    batches: DataFrame, n_features: int, n_topics: int, passes: int, seed: int
) -> np.ndarray:
    """Fit the topic model and return the expected term counts as a feature-by-topic matrix."""
    term_counts = np.random.default_rng(seed).gamma(100, size=(n_features, n_topics))
    for _ in range(passes):
        term_counts = _expected_counts(batches, term_counts)
    return term_counts


def topic_mixtures(
    batches: DataFrame, term_counts: np.ndarray, id_type: str
) -> DataFrame:
    """Estimate the expected topic ``mixture`` per ``doc_id`` by variational inference; null if it has no terms."""
    term_probs_bc = batches.sparkSession.sparkContext.broadcast(
        _term_probabilities(term_counts)
    )

    def infer_mixtures(
        serialized: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, documents in _iter_batches(serialized):
            posterior = np.full(
                (len(documents), term_probs_bc.value.shape[1]), CONCENTRATION
            )
            for rows, features, counts in _bucket_by_length(documents):
                term_probs = term_probs_bc.value.take(features, axis=0)
                posterior[rows] += _fit_documents(
                    term_probs, counts, STEPS_FOR_A_RESULT, _geometric_mean
                ).sum(axis=1)
            mixtures = matrix_to_list_array(
                posterior / posterior.sum(axis=1, keepdims=True)
            )
            masked_indices = pa.array(
                np.arange(len(documents)), mask=documents.lengths == 0
            )
            yield pa.record_batch(
                {"doc_id": ids, "mixture": mixtures.take(masked_indices)}
            )

    return batches.mapInArrow(
        infer_mixtures, f"doc_id {id_type}, mixture array<double>"
    )
