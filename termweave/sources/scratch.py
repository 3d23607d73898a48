"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from termweave.sources.files import (
    estimate_input_bytes,
    get_filesystem_and_path,
    qualify_path,
)

COLUMNAR_THRESHOLD_BYTES = 1 << 30
_FOLDER_SETUP_LOCK = threading.Lock()
_SCOPED_PATHS: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("made_in_scope")


def _get_warehouse_path(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Where that is unset, a checkpoint folder set on the context serves, or else one in the SQL
    warehouse, unless that is on a disk which the executors may not share.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _FOLDER_SETUP_LOCK:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            f"{qualify_path(spark, configured_dir).rstrip('/')}/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            fallback_dir = _get_warehouse_path(spark, "termweave-scratch")
            if fallback_dir.startswith("file:") and not sc._jsc.isLocal():
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(fallback_dir)
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """The path of an unused folder for lasting results, below ``spark.termweave.output.dir`` or in the warehouse."""
    parent = spark.conf.get("spark.termweave.output.dir", None) or _get_warehouse_path(
        spark, "termweave-output"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


def _register_for_cleanup(spark: SparkSession, path: str) -> str:
    _SCOPED_PATHS.get([]).append((spark, path))
    return path


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for an intermediate result and register it for cleanup."""
    return _register_for_cleanup(
        spark, f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables and checkpoints that the library created inside the block.

    Write or collect results before the block exits. Output folders are never deleted. Can also be
    used as a decorator on any job that publishes its results.
    """
    scratch_paths: list[tuple[SparkSession, str]] = []
    token = _SCOPED_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        _delete_scratch_paths(scratch_paths)


def _delete_scratch_paths(scratch_paths: list[tuple[SparkSession, str]]) -> None:
    for spark, path in scratch_paths:
        fs, hadoop_path = get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


class IterationCheckpointer:
    """Manage intermediate results for a loop in which each iteration reads only the previous one's output."""

    def __init__(self) -> None:
        self._previous: list[tuple[SparkSession, str]] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's results.

        The enclosing scratch scope cleans up the final iteration's results.
        """
        scratch_paths: list[tuple[SparkSession, str]] = []
        token = _SCOPED_PATHS.set(scratch_paths)
        try:
            yield
        finally:
            _SCOPED_PATHS.reset(token)
            _SCOPED_PATHS.get([]).extend(scratch_paths)
        _delete_scratch_paths(self._previous)
        self._previous = scratch_paths


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _register_for_cleanup(
        rows.sparkSession,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpointed


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the shuffle files without waiting for garbage collection."""
    checkpointed = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def _build_metric_columns(measures: dict[str, Column]) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        *(expr.alias(name) for name, expr in measures.items()),
    ]


def materialize_measured(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``rows``, collecting ``n_rows`` and the named aggregates as JSON values in the same pass."""
    observed = rows.observe("measures", *_build_metric_columns(measures))
    checkpointed = materialize(observed)
    # Read the metrics from the completed query. An ``Observation`` would block on a listener event that a busy
    # application may drop, and would leave the session unable to serialize MLlib models for tasks.
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("measures").json()
    )


def write_measured(
    rows: DataFrame, path: str | None = None, **measures: Column
) -> tuple[DataFrame, dict]:
    """Write ``rows`` as Parquet to a new path (scratch storage by default) and compute metrics on the output.

    The result has accurate size statistics, whereas a checkpoint inherits Spark's size estimate.
    This matters for iterative self-joins, where the estimate would be squared on every iteration.
    """
    path = path or create_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written, written.agg(*_build_metric_columns(measures)).first().asDict()


def materialize_table(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute metrics, for consumers that read only a subset of the columns or rows.

    Large tables are written as Parquet to enable column pruning and predicate pushdown. Small tables
    are faster to checkpoint.
    """
    return (
        write_measured
        if estimate_input_bytes(rows) > COLUMNAR_THRESHOLD_BYTES
        else materialize_measured
    )(rows, **measures)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
