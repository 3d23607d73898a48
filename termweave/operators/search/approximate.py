"""Cell assignment for approximate search over sparse points. Only candidate generation is approximate; scores are exact.

For nearest-neighbour search, a point is assigned to the cells of its top-weighted features, which contribute
most of any high cosine similarity. The number of features used, the *depth*, is calibrated on the input corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from termweave.functions.vectors import array_sum
from termweave.operators.joins import HotKeys, broadcast_if_small
from termweave.operators.search.neighbors import nearest_across
from termweave.operators.search.pair_kernel import lowest_passing
from termweave.operators.sparse_rows import SparseRows, matrix_to_list_array
from termweave.operators.vectorizers import MAX_NUM_FEATURES
from termweave.sources.scratch import materialize, materialize_measured

ALL_FEATURES = MAX_NUM_FEATURES
DEPTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 128, 256)
# Trial queries fetch this multiple of k exact neighbours, so lower-ranked ones can replace any that are missed.
STAND_INS = 5
# Number of feature groups in a norm sketch, which stores one byte per group.
SKETCH_GROUPS = 160
SKETCH_SCALE = 255
SKETCHES_PER_TASK = 500_000
SKETCH_BATCH_SIZE = 128


@dataclass(frozen=True)
class Calibration:
    """Settings for choosing the smallest depth that recovers a ``quality`` fraction of the exact top-k cosine sum.

    Quality is estimated by an exact search of the full corpus for ``trial_queries`` sampled points, and must
    exceed the target by ``standard_errors`` standard errors. If no depth qualifies, calibration raises an
    error unless ``exact_if_unreached`` enables a fallback to exact search, which has quadratic cost.
    """

    quality: float = 0.93
    trial_queries: int = 256
    standard_errors: float = 2.0
    exact_if_unreached: bool = False


def top_weighted_features(depth: int) -> Column:
    """Return up to ``depth`` of a point's positively weighted features, in descending order of weight."""
    # Pack the negated weight (high bits) and the feature index (low bits) into a long to allow a primitive sort.
    packed = zip_with(
        "values",
        "indices",
        lambda weight, index: shiftleft(floor(weight * -(2**30)), 32) + index,
    )
    ordered = sort_array(F.filter(packed, lambda entry: entry < 0))
    return transform(
        F.slice(ordered, 1, depth),
        lambda entry: entry.bitwiseAND(2**31 - 1).cast("int"),
    )


def in_heavy_cells(points: DataFrame, depth: int) -> DataFrame:
    """Assign each point to one cell for each of its ``depth`` top-weighted features."""
    if depth >= ALL_FEATURES:
        # A single cell for all non-empty points gives the same results without replicating rows per feature.
        return points.withColumn("cell", least(size("indices"), lit(1)))
    return points.withColumn("cell", explode(top_weighted_features(depth)))


def _sample_trial_points(points: DataFrame, sample_size: int) -> DataFrame:
    """Sample points deterministically by taking those with the smallest id hashes."""
    normalized_hash = xxhash64("id") / 2.0**64 + 0.5
    oversampled = points.where(
        normalized_hash <= 4 * sample_size / max(points.count(), 1)
    )
    return materialize(oversampled.orderBy(normalized_hash, "id").limit(sample_size))


def quality_by_depth(
    points: DataFrame,
    k: int = 10,
    probe_factor: int = 1,
    trial_queries: int = Calibration.trial_queries,
) -> dict[int, tuple[float, float]]:
    """Estimate the fraction of the exact top-``k`` cosine sum recovered at each depth, with its standard error.

    Queries probe ``probe_factor`` times the depth used for corpus points.
    """
    points = points.select("id", "indices", "values")
    trial_points = _sample_trial_points(points, trial_queries)
    exact_neighbors = nearest_across(
        trial_points, points, STAND_INS * k, own_id=col("id")
    )
    probes = trial_points.select(
        "id", top_weighted_features(DEPTHS[-1] * probe_factor).alias("probes")
    )
    neighbor_pairs = (
        points.withColumnRenamed("id", "neighbor_id")
        .join(
            broadcast_if_small(exact_neighbors, 64 * trial_queries * STAND_INS * k),
            "neighbor_id",
        )
        .select(
            "id",
            "rank",
            "cosine_similarity",
            top_weighted_features(DEPTHS[-1]).alias("cells"),
        )
        .join(
            broadcast_if_small(probes, 4 * trial_queries * DEPTHS[-1] * probe_factor),
            "id",
        )
    )

    def get_required_depth(cell: Column) -> Column:
        return greatest(
            ceil(array_position("probes", cell) / probe_factor),
            array_position("cells", cell),
        )

    min_depth = array_min(
        transform(array_intersect("probes", "cells"), get_required_depth)
    )
    neighbor = struct(
        "rank",
        coalesce(min_depth, lit(ALL_FEATURES)).alias("needed"),
        "cosine_similarity",
    )
    neighbor_lists = neighbor_pairs.groupBy("id").agg(
        sort_array(collect_list(neighbor)).alias("neighbors")
    )
    retrieved = F.slice(
        F.filter("neighbors", lambda x: x["needed"] <= col("depth")), 1, k
    )["cosine_similarity"]
    by_depth = neighbor_lists.withColumn("depth", explode(lit(list(DEPTHS))))
    ideal = F.slice("neighbors", 1, k)["cosine_similarity"]
    sums = by_depth.select(
        "depth", array_sum(retrieved).alias("found"), array_sum(ideal).alias("best")
    ).toPandas()
    estimates = dict.fromkeys(DEPTHS, (1.0, 0.0))
    for depth, trial in sums.groupby("depth"):
        quality = trial["found"].sum() / trial["best"].sum()
        estimates[depth] = (
            quality,
            np.linalg.norm(trial["found"] - quality * trial["best"])
            / trial["best"].sum(),
        )
    return estimates


def calibrate_depth(
    points: DataFrame, k: int, calibration: Calibration, probe_factor: int = 1
) -> int:
    """Return the smallest depth meeting the quality target. Larger corpora need less, as neighbours are closer."""
    for depth, (quality, std_error) in quality_by_depth(
        points, k, probe_factor, calibration.trial_queries
    ).items():
        if quality - calibration.standard_errors * std_error >= calibration.quality:
            return depth
    if not calibration.exact_if_unreached:
        raise ValueError(
            f"no depth reaches a quality of {calibration.quality}; ask for less or allow the exact search"
        )
    return ALL_FEATURES


def by_heavy_features(
    points: DataFrame, k: int = 10, calibration: Calibration = Calibration()
) -> DataFrame:
    """Assign points to the cells of their top-weighted features, using the calibrated depth."""
    return in_heavy_cells(points, calibrate_depth(points, k, calibration))


def _norm_sketch() -> Column:
    """Sketch a unit vector as its feature-group norms, rounded up. Sketch dot products upper-bound the cosine."""

    @arrow_udf("binary")
    def quantize_group_norms(indices: pa.Array, values: pa.Array) -> pa.Array:
        rows = SparseRows.of(indices, values)
        groups = rows.owners * SKETCH_GROUPS + rows.columns % SKETCH_GROUPS
        norms = np.sqrt(
            np.bincount(groups, rows.weights**2, len(rows) * SKETCH_GROUPS)
        ).reshape(-1, SKETCH_GROUPS)
        sketches = np.ceil(np.minimum(norms, 1) * SKETCH_SCALE).astype(np.uint8)
        return pa.array([sketch.tobytes() for sketch in sketches], pa.binary())

    return quantize_group_norms("indices", "values")


def _find_candidate_bands(
    banded: DataFrame, n_members: int, lowest: float
) -> DataFrame:
    """Return each ``id`` with its ``promising`` bands: those where sketches cannot rule out a cosine of ``lowest``."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = batch["cell"].to_numpy()
            sketches = np.frombuffer(
                b"".join(batch["outline"].to_numpy(False)), np.uint8
            ).reshape(len(batch), -1)
            sketches = sketches.astype(np.float32)
            # Always keep the first and last cells, which may have members in other batches.
            is_candidate = (cells == cells[0]) | (cells == cells[-1])
            starts = np.searchsorted(cells, cells)
            stops = np.searchsorted(cells, cells, "right")
            for first in range(stops[0], starts[-1], SKETCH_BATCH_SIZE):
                last = min(first + SKETCH_BATCH_SIZE, starts[-1])
                cell_rows = slice(starts[first], stops[last - 1])
                may_match = (
                    sketches[first:last] @ sketches[cell_rows].T
                    >= lowest * SKETCH_SCALE**2 - 1
                )
                np.fill_diagonal(may_match[:, first - cell_rows.start :], False)
                is_candidate[first:last] = (
                    may_match & (cells[first:last, None] == cells[cell_rows])
                ).any(axis=1)
            yield batch.select(["id", "band"]).filter(is_candidate)

    members = banded.select("id", "outline", posexplode("bands").alias("band", "cell"))
    hot_members = members.select("id", "band").limit(0)
    # Cells too large for one task bypass the prefilter and are handled by the tiled search.
    if (hot_keys := HotKeys.of(members, "cell", n_rows=n_members).salts) is not None:
        is_hot = xxhash64("cell") == col("hot_hash")
        hot_members = members.join(broadcast(hot_keys), is_hot, "semi").select(
            "id", "band"
        )
        members = members.join(broadcast(hot_keys), is_hot, "anti")
    n_tasks = max(
        banded.sparkSession.sparkContext.defaultParallelism,
        n_members // SKETCHES_PER_TASK,
    )
    passed = (
        members.repartition(n_tasks, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(prefilter, hot_members.schema)
    )
    return (
        passed.union(hot_members)
        .groupBy("id")
        .agg(collect_list("band").alias("promising"))
    )


def by_minhash_bands(
    points: DataFrame,
    bands: int = 12,
    band_size: int = 2,
    seed: int = 0,
    threshold: float | None = None,
) -> DataFrame:
    """Assign each non-zero point to one cell per band of its weighted MinHash (Moulton and Jiang, 2018).

    Each hash samples a feature with probability equal to its squared weight, so similar vectors tend to
    collide: typically 55% of the time or more at a cosine of 0.8. With the defaults, 98% of such pairs
    become candidates, and recall is higher for more similar pairs.

    If the search ``threshold`` is given, a point is pruned from cells where no other point can reach that
    similarity to it. This finds the same pairs while dropping most vectors before they are shuffled to cells.
    """

    @arrow_udf("array<int>")
    def compute_signatures(indices: pa.Array, values: pa.Array) -> pa.Array:
        rows = SparseRows.of(indices, values)
        inverse_rates = (1 / np.maximum(rows.weights**2, 1e-30)).astype(np.float32)
        signatures = np.empty((len(rows), bands * band_size), np.int32)
        for hash_index in range(signatures.shape[1]):
            samples = np.random.default_rng([seed, hash_index]).standard_exponential(
                rows.width, np.float32
            )
            # Positive floats sort like their bits, so one minimum finds the smallest scaled sample and its feature.
            packed = (samples[rows.columns] * inverse_rates).view(np.int32).astype(
                np.int64
            ) << 32 | rows.columns
            signatures[:, hash_index] = (
                np.minimum.reduceat(packed, rows.starts[:-1]) & 0xFFFFFFFF
            )
        return matrix_to_list_array(signatures)

    cells = [
        xxhash64(lit(band), F.slice("picks", band * band_size + 1, band_size))
        for band in range(bands)
    ]
    hashed = points.withColumn("picks", compute_signatures("indices", "values"))
    exploded_bands = posexplode("bands").alias("band", "cell")
    if threshold is None:
        return (
            materialize(hashed)
            .withColumn("bands", array(*cells))
            .select(*points.columns, "bands", exploded_bands)
        )
    hashed, metrics = materialize_measured(
        hashed.select("id", "picks", _norm_sketch().alias("outline"))
    )
    banded = hashed.withColumn("bands", array(*cells))
    candidates = _find_candidate_bands(
        banded, bands * metrics["n_rows"], lowest_passing(threshold)
    )
    filtered = materialize(
        points.join(
            banded.select("id", "bands").join(candidates, "id").hint("shuffle_hash"),
            "id",
        )
    )
    assignments = filtered.select(*points.columns, "bands", "promising", exploded_bands)
    return assignments.where(array_contains("promising", col("band"))).drop("promising")
