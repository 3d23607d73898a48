"""Arithmetic on MLlib vector columns and numeric arrays, without densifying sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    floor,
    lit,
    lpad,
    size,
    sqrt,
    transform,
    try_divide,
    unhex,
    unwrap_udt,
    when,
    xxhash64,
)

SCORE_SCALE = 1_000_000


def _is_sparse(vector: Column | str) -> Column:
    return unwrap_udt(vector)["type"] == 0


def stored_values(vector: Column | str) -> Column:
    """Return a vector's stored values. A sparse vector may contain explicit zeros."""
    return unwrap_udt(vector)["values"]


def stored_indices(vector: Column | str) -> Column:
    """Return a sparse vector's indices in ascending order, or null for a dense vector."""
    return unwrap_udt(vector)["indices"]


def dimensions(vector: Column | str) -> Column:
    return coalesce(unwrap_udt(vector)["size"], size(stored_values(vector))).cast(
        "long"
    )


def storage_kind(vector: Column | str) -> Column:
    """Return the vector's storage format, ``'sparse'`` or ``'dense'``."""
    return when(_is_sparse(vector), "sparse").when(~_is_sparse(vector), "dense")


def array_nonzeros(values: Column | str) -> Column:
    return size(array_remove(values, 0.0)).cast("long")


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_norm(values: Column | str) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, value: acc + value * value))


def normalize_values(values_col: str, norm_col: str) -> Column:
    """Divide each value by the norm in ``norm_col``. Zero vectors are unchanged."""
    return transform(
        values_col, lambda value: coalesce(try_divide(value, norm_col), lit(0.0))
    )


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def nonzeros(vector: Column | str) -> Column:
    return array_nonzeros(stored_values(vector))


def l2_norm(vector: Column | str) -> Column:
    return array_norm(stored_values(vector))


def sparsity(vector: Column | str) -> Column:
    """Return the fraction of entries that are zero, or null for a vector of size 0."""
    return 1 - try_divide(nonzeros(vector), dimensions(vector))


def zip_sparse_entries(**vectors: Column | str) -> Column:
    """Zip sparse vectors with identical indices into an array of ``(feature_index, <name>...)``."""
    indices = stored_indices(next(iter(vectors.values()))).cast("array<bigint>")
    values = [stored_values(vector).alias(name) for name, vector in vectors.items()]
    return arrays_zip(indices.alias("feature_index"), *values)


def quantize_score(score: Column | str) -> Column:
    """Convert a score to a fixed-point integer with six decimal places of precision.

    Rankings and thresholds use this value so that floating-point summation error does not affect them.
    """
    score = col(score) if isinstance(score, str) else score
    return floor(score * SCORE_SCALE + 0.5)


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit digest to use as a grouping or join key in place of large values."""
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)
    ]
    # Make the key non-nullable: Spark adds a null filter for nullable join keys, which would recompute the inputs.
    return coalesce(unhex(concat(*hex_hashes)), lit(b""))
