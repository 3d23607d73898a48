"""Kernels that compute the top-k matches of each point within a tile."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termweave.functions.vectors import SCORE_SCALE
from termweave.operators.sparse_rows import (
    BATCH_SIZE,
    SparseProduct,
    SparseRows,
    iter_batch_bounds,
)

# Target number of scores per batch (band) of rows.
BAND_SCORES = 1 << 19
MIN_BATCH_ROWS = 192
# A block can hold very many short dense vectors, so its score columns are prefiltered in batches of this size.
DENSE_COLUMNS = 2048
# A feature shared by more than this fraction of a tile's pairs is cheaper as a dense matrix column.
DENSE_PAIR_SHARE = 0.015
MAX_DENSE_ELEMENTS = 1 << 24
COSINE_SENTINEL = -2.0
# The prefilter upper-bounds common features until they add this fraction of the threshold to a typical pair's bound.
BOUNDED_SHARE = 0.33
PREFILTER_BATCH_SCORES = 1 << 18
# If more than this fraction of pairs pass the prefilter, a matrix product is cheaper than per-pair dot products.
MAX_CANDIDATE_FRACTION = 0.05

# Row indices in the left block, row indices in the right block, and their scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]
EMPTY_PAIRS = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def get_rows_per_batch(n_columns: int) -> int:
    return max(MIN_BATCH_ROWS, BAND_SCORES // n_columns)


def _to_normalized_matrix(values: pa.ChunkedArray) -> np.ndarray:
    """Convert dense non-zero vectors of equal dimension to a matrix with L2-normalized rows."""
    rows = np.asarray(pc.list_flatten(values), np.float64).reshape(
        len(values), len(values[0])
    )
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _split_dense_sparse(
    rows: SparseRows, common: np.ndarray, width: int, dtype: type
) -> tuple[np.ndarray, SparseRows]:
    """Split the rows into a dense matrix of the ``common`` features and sparse rows of the remaining features."""
    column_map = np.full(width, -1, np.int32)
    column_map[common] = np.arange(len(common))
    is_rare = (column_map < 0).take(rows.columns)
    positions = np.flatnonzero(~is_rare)
    dense = np.zeros((len(rows), len(common)), dtype)
    dense[rows.owners[positions], column_map[rows.columns[positions]]] = rows.weights[
        positions
    ]
    return dense, rows.only(is_rare)


def _rowwise_dot(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[rows[i]]`` and ``right[columns[i]]`` for each ``i``."""
    dots = np.empty(len(rows), left.dtype)
    step = BATCH_SIZE // (left.shape[1] + 1) + 1
    for start in range(0, len(rows), step):
        batch = slice(start, start + step)
        dots[batch] = np.einsum(
            "ij,ij->i",
            left.take(rows[batch], axis=0),
            right.take(columns[batch], axis=0),
        )
    return dots


class SparseCosineScorer:
    """Scores sparse unit vectors using a matrix product for common features and an inverted index for the rest."""

    error = 0.0

    def __init__(self, left: pa.Table, right: pa.Table) -> None:
        queries, corpus = (
            SparseRows.of(side["indices"], side["values"]) for side in (left, right)
        )
        width = max(queries.width, corpus.width)
        pair_counts = np.bincount(queries.columns, minlength=width) * np.bincount(
            corpus.columns, minlength=width
        )
        common = np.flatnonzero(
            pair_counts > DENSE_PAIR_SHARE * len(queries) * len(corpus)
        )
        common = common[
            np.argsort(-pair_counts[common])[
                : MAX_DENSE_ELEMENTS // (len(queries) + len(corpus))
            ]
        ]
        self.dense_queries, rare_queries = _split_dense_sparse(
            queries, common, width, np.float64
        )
        self.dense_corpus, rare_corpus = _split_dense_sparse(
            corpus, common, width, np.float64
        )
        self.rare = SparseProduct(rare_queries, rare_corpus)

    def band(self, first: int, last: int) -> np.ndarray:
        scores = self.dense_queries[first:last] @ self.dense_corpus.T
        for start, stop in iter_batch_bounds(self.rare.costs[first:last]):
            self.rare.add_to(scores[start:stop].ravel(), first + start, first + stop)
        return scores

    def exact(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        return scores


class DenseCosineScorer:
    """Scores dense vectors by prefiltering in single precision and rescoring in double precision."""

    def __init__(self, left: pa.Table, right: pa.Table) -> None:
        self.queries = _to_normalized_matrix(left["values"])
        self.corpus = _to_normalized_matrix(right["values"])
        self.rough_queries, self.rough_corpus = self.queries.astype(
            np.float32
        ), self.corpus.astype(np.float32)
        self.error = (self.corpus.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def band(self, first: int, last: int) -> np.ndarray:
        return self.rough_queries[first:last] @ self.rough_corpus.T

    def above(self, thresholds: np.ndarray) -> Iterator[ScoredPairs]:
        """Yield pairs whose approximate score meets their row's threshold, which callers may raise between batches."""
        step = get_rows_per_batch(DENSE_COLUMNS)
        for start in range(0, len(self.corpus), DENSE_COLUMNS):
            corpus_batch = np.ascontiguousarray(
                self.rough_corpus[start : start + DENSE_COLUMNS].T
            )
            for first in range(0, len(self.queries), step):
                scores = self.rough_queries[first : first + step] @ corpus_batch
                cutoffs = thresholds[first : first + step].astype(np.float32)
                hit_rows = np.flatnonzero(scores.max(axis=1) >= cutoffs)
                rows, columns = (
                    _fast_nonzero(scores[hit_rows] >= cutoffs[hit_rows, None])
                    if len(hit_rows)
                    else EMPTY_PAIRS[:2]
                )
                yield hit_rows[rows] + first, columns + start, scores[
                    hit_rows[rows], columns
                ]

    def exact(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        return _rowwise_dot(self.queries, rows, self.corpus, columns)


def _fast_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.nonzero`` for a mostly false matrix, using bit packing to skip eight false entries at a time."""
    layout = "F" if mask.flags.f_contiguous else "C"
    packed = np.packbits(mask.ravel(layout))
    nonzero_bytes = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return np.unravel_index(
        nonzero_bytes[bits >> 3] << 3 | bits & 7, mask.shape, layout
    )


class SparseThresholdScorer:
    """Scores pairs of sparse unit vectors that can reach a known threshold, prefiltering in single precision.

    Common features dominate the cost, but their contribution is bounded by the product of the two vectors'
    norms over those features. It is therefore computed only for pairs whose upper bound meets the threshold.
    """

    def __init__(
        self, left: pa.Table, right: pa.Table, typical_threshold: float
    ) -> None:
        self.queries, self.corpus = sides = [
            SparseRows.of(side["indices"], side["values"]) for side in (left, right)
        ]
        width = max(side.width for side in sides)
        pair_counts = np.multiply(
            *(np.bincount(side.columns, minlength=width) for side in sides)
        )
        shared = np.flatnonzero(pair_counts)
        shared = shared[
            np.argsort(-pair_counts[shared])[
                : MAX_DENSE_ELEMENTS // (len(left) + len(right))
            ]
        ]
        mass = np.cumsum(
            np.bincount(self.corpus.columns, self.corpus.weights**2, width)[shared]
        ) / len(right)
        is_dense = pair_counts[shared] > DENSE_PAIR_SHARE * len(left) * len(right)
        common = shared[is_dense | (mass < BOUNDED_SHARE * typical_threshold)]
        self.dense, rare = zip(
            *(_split_dense_sparse(side, common, width, np.float32) for side in sides)
        )
        self.norms = [
            np.sqrt(np.einsum("ij,ij->i", dense, dense)) for dense in self.dense
        ]
        self.rare = SparseProduct(*rare, np.float32)
        self.error = (max(side.lengths.max() for side in sides) + 4) * float(
            np.finfo(np.float32).eps
        )

    def above(self, thresholds: np.ndarray) -> Iterator[ScoredPairs]:
        """Yield pairs whose approximate score meets their row's threshold, which callers may raise between batches."""
        queries, corpus = self.dense
        for start, stop in iter_batch_bounds(
            np.maximum(self.rare.costs, len(corpus)), PREFILTER_BATCH_SCORES
        ):
            cutoffs = (thresholds[start:stop, None] - self.error).astype(np.float32)
            bounds = self.norms[0][start:stop, None] * self.norms[1]
            self.rare.add_to_rows(bounds, start)
            rows, columns = _fast_nonzero(bounds >= cutoffs)
            if len(rows) > MAX_CANDIDATE_FRACTION * bounds.size:
                common_scores = (queries[start:stop] @ corpus.T)[rows, columns]
            else:
                common_scores = _rowwise_dot(queries, rows + start, corpus, columns)
            scores = (
                bounds[rows, columns]
                - self.norms[0][rows + start] * self.norms[1][columns]
                + common_scores
            )
            passed = scores >= cutoffs[rows, 0]
            yield rows[passed] + start, columns[passed], scores[passed]

    def exact(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        return self.queries.dots(rows, self.corpus, columns)


class TopKAccumulator:
    """Tracks the top ``wanted[i]`` columns of each row ``i`` across blocks of scores.

    Each row has a threshold (``bar``) below which scores are skipped. The threshold stays ``margin``
    below the row's k-th best score, so that scores that could tie with it after rounding are retained.
    """

    def __init__(
        self, wanted: np.ndarray, lowest: float, error: float, rescore: Callable
    ) -> None:
        self.wanted = wanted
        self.lowest = lowest
        self.exact = rescore
        self.margin = 2 / SCORE_SCALE + 2 * error
        self.bar = np.where(wanted > 0, lowest - error, np.inf)
        self.best = EMPTY_PAIRS
        self.waiting: list[ScoredPairs] = []
        self.room = self.capacity = min(2 * int(wanted.sum()) + 1024, 1 << 22)

    def offer(self, scores: np.ndarray, row_offset: int, column_offset: int) -> None:
        """Add the candidates from a block of scores that starts at the given row and column offsets."""
        batch = slice(row_offset, row_offset + len(scores))
        if column_offset == 0:
            self.bar[batch] = np.maximum(
                self.bar[batch],
                self._sure_score(scores, self.wanted[batch]) - self.margin,
            )
        passing = scores >= self.bar[batch, None].astype(scores.dtype)
        # Near-duplicates tie, so all their scores pass. In that case, process a few rows at a time.
        step = (
            len(scores)
            if np.count_nonzero(passing) <= BATCH_SIZE
            else BATCH_SIZE // scores.shape[1] + 1
        )
        for start in range(0, len(scores), step):
            rows, columns = _fast_nonzero(passing[start : start + step])
            self.add(
                (
                    rows + start + row_offset,
                    columns + column_offset,
                    scores[rows + start, columns],
                )
            )

    def add(self, pairs: ScoredPairs) -> None:
        """Buffer pairs that have met their row's threshold, merging them when the buffer overflows."""
        self.waiting.append(pairs)
        self.room -= len(pairs[0])
        if self.room < 0:
            self.settle()

    @staticmethod
    def _sure_score(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Return a lower bound on each row's ``wanted``-th best score, using the maxima of column groups."""
        n_groups = max(128, 4 * int(wanted.max()))
        size = scores.shape[1] // n_groups
        maxima = (
            scores[:, : size * n_groups]
            .reshape(len(scores), size, n_groups)
            .max(axis=1)
            if size > 1
            else scores
        )
        kth = maxima.shape[1] - np.maximum(wanted, 1)
        return np.where(
            kth >= 0,
            np.sort(maxima, axis=1)[np.arange(len(scores)), np.maximum(kth, 0)],
            -np.inf,
        )

    def _take_all(self) -> ScoredPairs:
        """Return the top-k and buffered pairs with exact scores, clearing both to avoid holding a second copy."""
        rows, columns, scores = map(np.concatenate, zip(*self.waiting))
        best, self.best, self.waiting = self.best, EMPTY_PAIRS, []
        rescored = (rows, columns, np.clip(self.exact(rows, columns, scores), -1, 1))
        return tuple(map(np.concatenate, zip(best, rescored)))

    def settle(self) -> ScoredPairs:
        """Merge the buffered pairs into the top k, raise the thresholds, and return the top-k pairs."""
        if self.waiting:
            rows, columns, scores = self._take_all()
            # One integer key sorts by row, then rounded score descending, then column.
            distances = SCORE_SCALE - np.floor(scores * SCORE_SCALE + 0.5).astype(
                np.int64
            )
            order = np.argsort(
                (rows * (2 * SCORE_SCALE + 1) + distances)
                * (columns.max(initial=0) + 1)
                + columns
            )
            rows = rows[order]
            columns = columns[order]
            scores = scores[order]
            counts = np.bincount(rows)
            remaining = (
                self.wanted[rows]
                - np.arange(1, len(rows) + 1)
                + (np.cumsum(counts) - counts)[rows]
            )
            np.maximum.at(
                self.bar, rows[remaining == 0], scores[remaining == 0] - self.margin
            )
            keep_mask = (remaining >= 0) & (scores >= self.lowest)
            self.best, self.room = (
                rows[keep_mask],
                columns[keep_mask],
                scores[keep_mask],
            ), self.capacity
        return self.best


def factorize_cells(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Encode the cells of both tables as shared integer codes, all zero if there is only one cell."""
    if "cell" not in left.column_names:
        return np.zeros(len(left), np.int32), np.zeros(len(right), np.int32)
    cells = pa.chunked_array(
        left["cell"].chunks + right["cell"].chunks
    ).combine_chunks()
    codes = cells.dictionary_encode().indices.to_numpy()
    return codes[: len(left)], codes[len(left) :]


def _build_match_table(
    queries: pa.Table, others: pa.Table, pairs: ScoredPairs
) -> pa.Table:
    rows, columns, scores = pairs
    matches = [queries["key"].take(rows), others["id"].take(columns), scores]
    return pa.table(matches, ["key", "neighbor_id", "cosine_similarity"])


def _find_top_matches(
    left: pa.Table, right: pa.Table, scorer_type: type, lowest: float, both_ways: bool
) -> pa.Table:
    # Sort so that column order breaks ties by id.
    left = left.sort_by("id") if both_ways else left
    right = right.sort_by("id")
    scorer = scorer_type(left, right)
    forward = TopKAccumulator(
        np.asarray(left["wanted"]), lowest, scorer.error, scorer.exact
    )
    directions = [(left, right, forward)]
    if both_ways:
        backward = TopKAccumulator(
            np.asarray(right["wanted"]),
            lowest,
            scorer.error,
            lambda j, i, s: scorer.exact(i, j, s),
        )
        directions.append((right, left, backward))
    left_cells, right_cells = factorize_cells(left, right)
    has_multiple_cells = left_cells.any() or right_cells.any()
    step = get_rows_per_batch(len(right))
    for first in range(0, len(left), step):
        scores = scorer.band(first, first + step)
        if has_multiple_cells:
            np.putmask(
                scores, left_cells[first : first + step, None] != right_cells, -np.inf
            )
        forward.offer(scores, first, 0)
        if both_ways:
            backward.offer(scores.T, 0, first)
        del scores
    return pa.concat_tables(
        _build_match_table(queries, corpus, top_k.settle())
        for queries, corpus, top_k in directions
    )


def best_matches(
    left: pa.Table, right: pa.Table, lowest: float, both_ways: bool = False
) -> pa.Table:
    """Return the top ``wanted`` right points scoring at least ``lowest`` for each left point's ``key``.

    With ``both_ways``, the scores are reused to also return the top left points for each right point.
    """
    both_ways = both_ways and left is not right
    if "indices" in left.column_names:
        return _find_top_matches(left, right, SparseCosineScorer, lowest, both_ways)
    # Dense vectors in different cells may differ in dimension, so process each cell separately.
    left_cells, right_cells = factorize_cells(left, right)
    cell_matches = [
        _find_top_matches(
            left.filter(left_cells == cell),
            right.filter(right_cells == cell),
            DenseCosineScorer,
            lowest,
            both_ways,
        )
        for cell in np.intersect1d(left_cells, right_cells)
    ]
    return (
        pa.concat_tables(cell_matches)
        if cell_matches
        else _build_match_table(left, right, EMPTY_PAIRS)
    )


class BlockTopKAccumulator:
    """Tracks the top matches of one block's points across all blocks of its cell processed so far."""

    def __init__(self, queries: pa.Table) -> None:
        self.rows = np.arange(len(queries))
        self.keys = queries["key"].take(self.rows)
        self.wanted = np.array(queries["wanted"])
        self.score_to_reach = np.full(len(queries), -np.inf)
        self.best: list[pa.Table] = []

    def _contenders(
        self, queries: pa.Table, others: pa.Table, lowest: float
    ) -> pa.Table:
        """Return the matches from a new tile that could enter the current top k."""
        if not self.best:
            return best_matches(queries, others, lowest)
        others = others.sort_by("id")
        if "indices" in queries.column_names:
            scorer = SparseThresholdScorer(
                queries, others, np.median(self.score_to_reach)
            )
        else:
            scorer = DenseCosineScorer(queries, others)
        top_k = TopKAccumulator(self.wanted, lowest, scorer.error, scorer.exact)
        top_k.bar = np.maximum(top_k.bar, self.score_to_reach - top_k.margin)
        for pairs in scorer.above(top_k.bar):
            top_k.add(pairs)
        return _build_match_table(queries, others, top_k.settle())

    def meet(self, queries: pa.Table, others: pa.Table, lowest: float) -> None:
        queries = queries.drop_columns("key").append_column("key", [self.rows])
        merged = pa.concat_tables(
            [*self.best, self._contenders(queries, others, lowest)]
        )
        rows = np.asarray(merged["key"])
        scores = np.asarray(merged["cosine_similarity"])
        ranking = pa.table(
            {
                "row": rows,
                "score": -np.floor(scores * SCORE_SCALE + 0.5),
                "id": merged["neighbor_id"],
            }
        )
        order = pc.sort_indices(
            ranking.combine_chunks(),
            [(name, "ascending") for name in ranking.column_names],
        )
        rows, scores = rows[order], scores[order]
        remaining = (
            self.wanted[rows]
            - np.arange(1, len(rows) + 1)
            + np.searchsorted(rows, self.rows)[rows]
        )
        self.score_to_reach[rows[remaining == 0]] = scores[remaining == 0]
        self.best = [merged.take(order.filter(remaining >= 0))]

    def matches(self) -> pa.Table:
        return self.best[0].set_column(0, "key", self.keys.take(self.best[0]["key"]))


def best_over_tiles(
    tiles: Iterator[tuple[Hashable, pa.Table, pa.Table]], lowest: float
) -> Iterator[pa.Table]:
    """Like :func:`best_matches`, but merges results across tiles into a single top-k list per left point."""
    accumulators: dict[Hashable, BlockTopKAccumulator] = {}
    for block_key, left, right in tiles:
        if block_key not in accumulators:
            accumulators[block_key] = BlockTopKAccumulator(left)
        accumulators[block_key].meet(left, right, lowest)
    return (accumulator.matches() for accumulator in accumulators.values())
