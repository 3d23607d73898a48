"""Distributed summation of model-sized matrices, one per task.

Each task splits its matrix into chunks of rows, which are shuffled by chunk id and summed on the
executors. Only the total is collected to the driver, regardless of how many tasks contributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_SCHEMA = "slab int, numbers binary"
CHUNK_BYTES = 1 << 15


def split_into_chunks(matrix: np.ndarray) -> pa.RecordBatch:
    chunks = np.array_split(matrix, max(matrix.nbytes // CHUNK_BYTES, 1))
    payloads = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return pa.record_batch(
        {"slab": np.arange(len(chunks), dtype=np.int32), "numbers": payloads}
    )


def sum_chunks(
    chunks: DataFrame, shape: tuple[int, int], dtype: type = np.float64
) -> np.ndarray:
    """Return the element-wise sum of the matrices that were split into ``chunks``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk_id, payload in zip(batch["slab"].to_pylist(), batch["numbers"]):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(
                    payload.as_buffer(), dtype
                )
        for chunk_id, total in totals.items():
            yield pa.record_batch(
                {"slab": pa.array([chunk_id], pa.int32()), "numbers": [total.tobytes()]}
            )

    summed = (
        chunks.select("slab", "numbers")
        .repartition("slab")
        .mapInArrow(sum_partition, CHUNK_SCHEMA)
        .toArrow()
    )
    if not len(summed):
        return np.zeros(shape, dtype)
    return np.frombuffer(
        b"".join(summed.sort_by("slab")["numbers"].to_pylist()), dtype
    ).reshape(shape)
