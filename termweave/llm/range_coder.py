"""An adaptive, context-mixing range coder for one block of token ids.

The block is split into lanes of consecutive ids. Lanes advance in lockstep, one id per step, so each step
is a few vectorized operations. Each lane has its own coder state and context; all share and update one model.
Integer-only arithmetic keeps encoding and decoding deterministic across machines.
"""

from __future__ import annotations

import numpy as np

from termweave.llm.batches import lengths_to_offsets

TOKENS_PER_LANE = 384
FREQUENCY_BITS, WEIGHT_BITS = 20, 10
TOTAL_BITS = FREQUENCY_BITS + WEIGHT_BITS
MAX_VOCABULARY_SIZE = 1 << FREQUENCY_BITS - 1
PAIR_SLOT_BITS = 17
WORD_BITS = 32
# Joint states of the two predictors: 4 x 4 confidence levels, and whether they agree. Each counts three outcomes.
N_STATES = 32
# A state's outcome counts decay above this total, so its weights adapt as the predictors improve.
OUTCOME_MEMORY = 2048


class Predictions:
    """A majority-vote predictor that packs each context's leading id and its confidence (0 to 3) into one integer."""

    def __init__(self, n_contexts: int) -> None:
        self._entries = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.ids, self.leads = self._found >> 2, self._found & 3

    def vote(self, ids: np.ndarray, hits: np.ndarray) -> None:
        leads = np.minimum(self.leads + (2 * hits.view(np.int8) - 1), 3)
        self._entries[self._contexts] = np.where(
            leads < 0, ids << 2, self._found - self.leads + leads
        )


class Mixture:
    """Models the next id as a weighted mixture of the block's id frequencies and order-1 and order-2 predictions.

    Weights are learned separately for each predictor state from the observed hit rates.
    """

    def __init__(self, vocab_size: int, n_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._n_steps = 0
        self._order1 = Predictions(vocab_size)
        self._order2 = Predictions(1 << PAIR_SLOT_BITS)
        self._last = self._pair = np.zeros(n_lanes, np.intp)
        self._outcomes = np.tile([8, 1, 1], (N_STATES, 1))
        self._rescale()

    def _rescale(self) -> None:
        """Recompute the order-0 frequencies so that each is at least 1 and they sum to at most 2 ** FREQUENCY_BITS."""
        smoothed = 32 * self._counts + 1
        self._frequencies = (
            1 + smoothed * ((1 << FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._below, self._id_at = (
            lengths_to_offsets(self._frequencies).astype(np.int32),
            None,
        )

    def predict(self) -> None:
        order1, order2 = self._order1, self._order2
        order1.look_up(self._last)
        order2.look_up(self._pair)
        self._states = (
            order1.leads
            + 4 * order2.leads
            + 16 * (order1.ids == order2.ids).view(np.int8)
        ).astype(np.intp)
        weights = (
            (self._outcomes[:, 1:] << WEIGHT_BITS)
            // self._outcomes.sum(axis=1, keepdims=True)
        ).astype(np.int32)
        self._mass1, self._mass2 = (
            (weight << FREQUENCY_BITS).take(self._states) for weight in weights.T
        )
        self._weight0 = (1 << TOTAL_BITS) - self._mass1 - self._mass2 >> FREQUENCY_BITS

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets, via an order-0 lookup after removing the predicted mass."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        ids1, ids2 = self._order1.ids, self._order2.ids
        offset1 = (
            targets
            - self._weight0 * self._below.take(ids1)
            - self._mass2 * (ids2 < ids1)
        )
        offset2 = (
            targets
            - self._weight0 * self._below.take(ids2)
            - self._mass1 * (ids1 <= ids2)
        )
        predicted_mass = np.minimum(np.maximum(offset1, 0), self._mass1) + np.minimum(
            np.maximum(offset2, 0), self._mass2
        )
        return self._id_at.take(
            (targets - predicted_mass).view(np.uint32) // self._weight0.view(np.uint32),
            mode="clip",
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each id's interval out of 2 ** TOTAL_BITS, then update the model."""
        order1 = self._order1
        order2 = self._order2
        indexes = ids.astype(np.intp)
        hits1 = ids == order1.ids
        hits2 = ids == order2.ids
        predicted_mass_below = self._mass1 * (ids > order1.ids) + self._mass2 * (
            ids > order2.ids
        )
        starts = self._weight0 * self._below.take(indexes) + predicted_mass_below
        sizes = (
            self._weight0 * self._frequencies.take(indexes)
            + self._mass1 * hits1
            + self._mass2 * hits2
        )

        outcome = np.maximum(hits1.view(np.int8), 2 * hits2.view(np.int8))
        self._outcomes += np.bincount(
            3 * self._states + outcome, minlength=3 * N_STATES
        ).reshape(-1, 3)
        self._outcomes -= (self._outcomes >> 2) * (
            self._outcomes.sum(axis=1, keepdims=True) > OUTCOME_MEMORY
        )
        order1.vote(ids, hits1)
        order2.vote(ids, hits2)
        self._pair, self._last = (40503 * self._last + indexes) & (
            (1 << PAIR_SLOT_BITS) - 1
        ), indexes
        self._uncounted.append(indexes)
        self._n_steps += 1
        # Rescaling is far more expensive than a step, so only do it when the step count doubles.
        if self._n_steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._rescale()
        return starts.astype(np.uint64), sizes.astype(np.uint64)


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = max(-(-n_tokens // TOKENS_PER_LANE), 1)
    return n_lanes, -(-n_tokens // n_lanes)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode token ids as a header of 16-bit word counts, one per lane, followed by each lane's 32-bit words."""
    if (
        vocab_size > MAX_VOCABULARY_SIZE
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(
            f"ids must be from 0 to below the vocabulary size, which may be {MAX_VOCABULARY_SIZE} at most"
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    lanes = np.pad(
        ids.astype(np.int32, copy=False), (0, n_lanes * n_steps - len(ids))
    ).reshape(n_lanes, n_steps)
    model = Mixture(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, np.iinfo(np.uint64).max)
    # A word shifted out of ``low`` may still receive a carry, which is stored in the upper half of the next word.
    carries = np.zeros(n_lanes, np.uint64)
    words = np.zeros(n_lanes * (n_steps + 2), np.uint64)
    cursors = np.arange(n_lanes)
    for step_ids in lanes.T.copy():
        model.predict()
        starts, sizes = model.observe(step_ids)
        width >>= TOTAL_BITS
        starts *= width
        low += starts
        carries += low < starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < 1 << WORD_BITS)
        prev_low = low[renorm_lanes]
        positions = cursors[renorm_lanes]
        words[positions] = carries[renorm_lanes] << WORD_BITS | prev_low >> WORD_BITS
        cursors[renorm_lanes], carries[renorm_lanes], low[renorm_lanes] = (
            positions + n_lanes,
            0,
            prev_low << WORD_BITS,
        )
        width[renorm_lanes] <<= WORD_BITS
    words[cursors], words[cursors + n_lanes] = (
        carries << WORD_BITS | low >> WORD_BITS,
        low.astype(np.uint32),
    )
    lengths = cursors // n_lanes + 2
    words = words.reshape(-1, n_lanes)[: lengths.max()]
    for positions in range(len(words) - 1, 0, -1):
        words[positions - 1] += words[positions] >> WORD_BITS
    return (
        lengths.astype("<u2").tobytes()
        + words.astype("<u4").T[np.arange(len(words)) < lengths[:, None]].tobytes()
    )


def decode(data: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    n_lanes, n_steps = _lane_shape(n_tokens)
    words = np.frombuffer(data, "<u4", offset=2 * n_lanes).astype(np.uint32)
    cursors = lengths_to_offsets(np.frombuffer(data, "<u2", n_lanes))[:-1] + 2
    model = Mixture(vocab_size, n_lanes)
    code_offset = words[cursors - 2].astype(np.uint64) << WORD_BITS | words[cursors - 1]
    width = np.full(n_lanes, np.iinfo(np.uint64).max)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in decoded:
        model.predict()
        width >>= TOTAL_BITS
        step_ids[:] = model.find((code_offset // width).astype(np.int32))
        starts, sizes = model.observe(step_ids)
        code_offset -= starts * width
        width *= sizes
        renorm_lanes = np.flatnonzero(width < 1 << WORD_BITS)
        positions = cursors[renorm_lanes]
        cursors[renorm_lanes], code_offset[renorm_lanes] = (
            positions + 1,
            code_offset[renorm_lanes] << WORD_BITS | words[positions],
        )
        width[renorm_lanes] <<= WORD_BITS
    return decoded.T.ravel()[:n_tokens]
