"""Vectorized subword segmentation lattices, with the forward-backward algorithm in log space."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termweave.llm.batches import lengths_to_offsets, positions_in_runs


class PieceTrie:
    """Trie that matches subword pieces at every position of a byte string."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes = {b"": -1}
        edges = []
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    nodes[piece[:length]] = len(edges)
                    edges.append(512 * nodes[piece[: length - 1]] + piece[length - 1])
        # A node's id is the index of its incoming edge.
        self._edges = pd.Index(edges)
        self._piece_at = np.full(len(edges), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start, end and piece id. ``symbols`` are bytes, with the sentinel 256 after each word."""
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = np.full(len(symbols), -1)
        results = []
        for length in count(1):
            nodes = self._edges.get_indexer(
                512 * nodes + symbols[starts + (length - 1)]
            )
            is_prefix = nodes >= 0
            starts = starts[is_prefix]
            nodes = nodes[is_prefix]
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            results.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            if not len(starts):
                return tuple(map(np.concatenate, zip(*results)))


def _log_path_sums(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each node's log total weight over all paths from a rank-0 node. Edges must point to a higher rank."""
    order = np.argsort(ranks[targets] * len(ranks) + targets, kind="stable")
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
    nodes = targets[edge_offsets[:-1]]
    log_sums = np.zeros(len(ranks))
    for low, high in pairwise(
        np.flatnonzero(np.diff(ranks[nodes], prepend=-1, append=-1)).tolist()
    ):
        edges = slice(edge_offsets[low], edge_offsets[high])
        incoming_scores = log_sums[sources[edges]] + weights[edges]
        log_sums[nodes[low:high]] = np.logaddexp.reduceat(
            incoming_scores, edge_offsets[low:high] - edges.start
        )
    return log_sums


class Lattice:
    """Segmentation lattice for a batch of space-prefixed words. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        self._n_nodes = pc.binary_length(words).to_numpy() + 2
        offsets = lengths_to_offsets(self._n_nodes)
        self._last_nodes, self._places = offsets[1:] - 1, positions_in_runs(
            self._n_nodes
        )
        padded = b" " + b"  ".join(words.cast(pa.binary()).to_pylist()) + b" "
        symbols = np.frombuffer(padded, np.uint8).astype(np.int16)
        symbols[self._last_nodes] = 256
        self._starts, self._ends, self._pieces = trie.matches(symbols)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over its segmentations with the forward algorithm."""
        return _log_path_sums(
            self._starts, self._ends, log_probabilities[self._pieces], self._places
        )[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability and word count."""
        weights = log_probabilities[self._pieces]
        word_index = np.repeat(np.arange(len(self._n_nodes)), self._n_nodes)
        forward = _log_path_sums(self._starts, self._ends, weights, self._places)
        backward = _log_path_sums(
            self._ends,
            self._starts,
            weights,
            self._n_nodes[word_index] - 1 - self._places,
        )
        log_scale = (np.log(word_counts) - forward[self._last_nodes])[
            word_index[self._starts]
        ]
        edge_counts = np.exp(
            forward[self._starts] + weights + backward[self._ends] + log_scale
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))
