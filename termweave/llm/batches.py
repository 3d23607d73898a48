"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` has at most ``max_size`` bytes or list elements per slice, plus one row.

    This bounds a task's memory usage. Unused memory is released at the end because the worker outlives the task.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_fn(batch[column]).to_numpy())[:-1]
        slice_starts = np.flatnonzero(np.diff(row_offsets // max_size, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def serialize_token_ids(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each run of token IDs as a binary value of little-endian unsigned 32-bit integers."""
    offsets = pa.array(4 * lengths_to_offsets(lengths), pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(token_ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
