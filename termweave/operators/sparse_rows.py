"""Task-local batches of sparse vectors, stored as numpy arrays in compressed sparse row (CSR) format."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Temporary arrays of about this length fit in the CPU cache.
BATCH_SIZE = 1 << 16


def iter_batch_bounds(
    costs: np.ndarray, budget: int = BATCH_SIZE
) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` batches, each with a total cost of about ``budget``."""
    batch_ids = (np.cumsum(costs) - costs) // budget
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(costs)]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def serialize_columns(table: pa.Table | pa.RecordBatch, columns: list[str]) -> pa.Array:
    """Serialize ``columns`` to a single Arrow IPC value, which Spark stores and transfers as opaque bytes."""
    selected = table.select(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, selected.schema) as writer:
        writer.write(selected)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


class SparseRows:
    """A CSR matrix in which row ``i`` has ``lengths[i]`` consecutive entries of ``columns`` and ``weights``."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> None:
        self.lengths = lengths
        self.columns = columns
        self.weights = weights
        self.starts = np.append(0, np.cumsum(lengths))
        self.width = int(columns.max(initial=0)) + 1

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array) -> SparseRows:
        lengths = np.asarray(pc.list_value_length(indices).fill_null(0), dtype=np.int64)
        return cls(
            lengths,
            np.asarray(pc.list_flatten(indices)),
            np.asarray(pc.list_flatten(values)),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry. Not cached, because it uses as much memory as the weights."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, entry_values, len(self))

    def only(self, mask: np.ndarray) -> SparseRows:
        """Return the same rows with only the entries selected by ``mask``."""
        return SparseRows(
            np.bincount(self.owners[mask], minlength=len(self)),
            self.columns[mask],
            self.weights[mask],
        )

    def transposed(self, width: int) -> SparseRows:
        """Return the transpose, in which row ``f`` lists the rows that have feature ``f``."""
        order = (
            np.sort(self.columns.astype(np.int64) << 32 | np.arange(len(self.columns)))
            & 0xFFFFFFFF
        )
        return SparseRows(
            np.bincount(self.columns, minlength=width),
            self.owners[order],
            self.weights[order],
        )

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lengths of the given rows and their concatenated columns and weights."""
        lengths = self.lengths[rows]
        positions = concat_ranges(self.starts[rows], lengths)
        return lengths, self.columns.take(positions), self.weights.take(positions)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply these rows by a dense matrix."""
        product = np.zeros((len(self), matrix.shape[1]))
        length_order = np.argsort(self.lengths)
        for same_length_rows in np.split(
            length_order, np.flatnonzero(np.diff(self.lengths[length_order])) + 1
        ):
            for start, stop in iter_batch_bounds(
                self.lengths[same_length_rows] * matrix.shape[1], 4 * BATCH_SIZE
            ):
                rows = same_length_rows[start:stop]
                positions = self.starts[rows, None] + np.arange(self.lengths[rows[0]])
                product[rows] = (
                    self.weights[positions][:, None, :]
                    @ matrix[self.columns[positions]]
                )[:, 0]
        return product

    def dots(
        self, rows: np.ndarray, other: SparseRows, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each row in ``rows`` with the corresponding row in ``other_rows``."""
        width = max(self.width, other.width)
        result = np.zeros(len(rows))
        for start, stop in iter_batch_bounds(
            self.lengths[rows] + other.lengths[other_rows] + 32
        ):
            pairs = np.arange(stop - start)
            lengths, columns, weights = self.gather(rows[start:stop])
            other_lengths, other_columns, other_weights = other.gather(
                other_rows[start:stop]
            )
            pair_indices = np.repeat(pairs, lengths)
            keys = pair_indices * width + columns
            other_keys = np.append(
                np.repeat(pairs, other_lengths) * width + other_columns,
                len(pairs) * width,
            )
            positions = np.searchsorted(other_keys, keys)
            matched = np.flatnonzero(other_keys[positions] == keys)
            result[start:stop] = np.bincount(
                pair_indices[matched],
                weights[matched] * other_weights[positions[matched]],
                len(pairs),
            )
        return result

    def rare_part(self, frequency: np.ndarray, max_residual_norm: float) -> SparseRows:
        """Prefix-filter unit rows: keep the rarest features until the remaining norm is below ``max_residual_norm``."""
        frequency_rank = np.argsort(np.argsort(frequency, kind="stable"))
        order = np.argsort(self.owners * len(frequency) + frequency_rank[self.columns])
        squared_cumsum = np.append(0, np.cumsum(self.weights[order] ** 2))
        mask = np.empty(len(order), dtype=bool)
        mask[order] = (
            squared_cumsum[self.starts[1:]][self.owners] - squared_cumsum[:-1]
            >= max_residual_norm**2 - 1e-9
        )
        return self.only(mask)


class SparseProduct:
    """Compute dot products between all query rows and all corpus rows using an inverted index of the corpus.

    Posting lists are padded to whole chunks, because numpy copies a chunk almost as fast as a single value.
    """

    def __init__(
        self, queries: SparseRows, corpus: SparseRows, dtype: type = np.float64
    ) -> None:
        posting_lengths = np.bincount(
            corpus.columns, minlength=max(queries.width, corpus.width)
        )
        mean_length = posting_lengths[queries.columns].sum() / max(
            len(queries.columns), 1
        )
        chunk_size = int(np.clip(2 * mean_length**0.5, 1, 64))
        self.n_chunks = -(-posting_lengths // chunk_size)
        self.first_chunk = np.cumsum(self.n_chunks) - self.n_chunks
        self.costs = (
            queries.row_sums(self.n_chunks[queries.columns]).astype(np.int64)
            * chunk_size
        )
        inverted_index = corpus.transposed(len(posting_lengths))
        shape = (self.n_chunks.sum(), chunk_size)
        positions = concat_ranges(self.first_chunk * chunk_size, inverted_index.lengths)
        self.rows = np.zeros(shape, np.min_scalar_type(len(corpus)))
        self.weights = np.zeros(shape, dtype)
        self.rows.ravel()[positions], self.weights.ravel()[positions] = (
            inverted_index.columns,
            inverted_index.weights,
        )
        self.queries = queries
        self.n_columns = len(corpus)

    def _products(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the corpus row indices and partial products for query rows ``start`` to ``stop``, in query order."""
        entry_slice = slice(self.queries.starts[start], self.queries.starts[stop])
        features = self.queries.columns[entry_slice]
        n_chunks = self.n_chunks[features]
        chunk_indices = concat_ranges(self.first_chunk[features], n_chunks)
        products = self.weights.take(chunk_indices, axis=0)
        products *= np.repeat(
            self.queries.weights[entry_slice].astype(products.dtype), n_chunks
        )[:, None]
        return self.rows.take(chunk_indices, axis=0).ravel(), products.ravel()

    def add_to(self, totals: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Add the products of query rows ``start`` to ``stop`` to a flattened matrix; return the updated indices."""
        columns, products = self._products(start, stop)
        flat_indices = np.repeat(
            np.arange(stop - start) * self.n_columns, self.costs[start:stop]
        )
        flat_indices += columns
        np.add.at(totals, flat_indices, products)
        return flat_indices

    def add_to_rows(self, totals: np.ndarray, start: int) -> None:
        """Add the products of query rows from ``start`` onward to a matrix, row by row. Best suited to long rows."""
        columns, products = self._products(start, start + len(totals))
        row_ends = np.cumsum(self.costs[start : start + len(totals)]).tolist()
        for row, (row_start, row_end) in zip(totals, pairwise([0, *row_ends])):
            np.add.at(
                row,
                columns[row_start:row_end].astype(np.intp),
                products[row_start:row_end],
            )
