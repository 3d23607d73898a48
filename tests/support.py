"""Helpers for comparing results with independent reference implementations."""

from __future__ import annotations

import math
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from termweave.sources import scratch


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(value) -> str:
    if isinstance(value, list | tuple):
        return ",".join(map(_sort_key, value))
    return "" if isinstance(value, float) else repr(value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, such as {str(mismatches[0])[:800]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def load_dense_weights(
    weights_sql: str, data_dir: str
) -> tuple[list[int], np.ndarray, list[int]]:
    """Return all page IDs, a dense matrix with their unit vectors as rows, and the feature index of each column."""
    all_doc_ids = [
        doc_id
        for doc_id, in run_sql("SELECT doc_id FROM web_docs ORDER BY doc_id", data_dir)[
            1
        ]
    ]
    _, entries = run_sql(
        f"SELECT doc_id, feature_index, weight FROM ({weights_sql})", data_dir
    )
    doc_ids, features, weights = zip(*entries)
    unique_features, column_indices = np.unique(features, return_inverse=True)
    matrix = np.zeros((len(all_doc_ids), len(unique_features)))
    matrix[np.searchsorted(all_doc_ids, doc_ids), column_indices] = weights
    return all_doc_ids, matrix, unique_features.tolist()


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def list_scratch_entries(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate results currently in the checkpoint directory."""
    return {
        entry.name
        for entry in Path(urlparse(scratch.get_checkpoint_folder(spark)).path).iterdir()
    }
