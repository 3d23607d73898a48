"""Hamming-distance self-join of 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Partition the bits into a ring of m segments. If two fingerprints differ in at most t bits, there is a starting
segment from which every chain of l consecutive segments differs in at most ``l * t / m`` bits. Chains with an
error budget of 0 form the join key. Longer chains prune the candidate pairs before the full distance check.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, pairwise
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from termweave.operators.joins import lookup_join
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize, materialize_measured

BITS = 64


def _to_signed(mask: int) -> int:
    return (mask + (1 << BITS - 1)) % (1 << BITS) - (1 << BITS - 1)


def chain_masks(fixed_mask: int, max_distance: int, n_segments: int) -> list[list[int]]:
    """Return the bitmask of the longest chain for each starting segment and error budget.

    If the longest chain is within its budget, so is any shorter one with the same budget. ``fixed_mask`` marks
    bits on which the fingerprints are known to match; these are excluded from the ring and set in every mask.
    """
    free_bits = [1 << bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    boundaries = [len(free_bits) * i // n_segments for i in range(n_segments + 1)]
    segments = [sum(free_bits[first:end]) for first, end in pairwise(boundaries)]
    masks = []
    for start in range(n_segments):
        chains = accumulate(
            segments[start:] + segments[:start], or_, initial=fixed_mask
        )
        longest_by_budget = {
            length * max_distance // n_segments: chain
            for length, chain in enumerate(chains)
        }
        masks.append(
            [_to_signed(longest_by_budget[budget]) for budget in range(max_distance)]
        )
    return masks


def _assign_buckets(
    points: DataFrame, fixed_masks: list[int], max_distance: int, n_segments: int
) -> DataFrame:
    """Explode each point into one row per starting segment, with its ``masks`` and the first mask's hash ``bucket``."""
    chains = [
        chain_masks(fixed_mask, max_distance, n_segments) for fixed_mask in fixed_masks
    ]
    if len(fixed_masks) == 1:
        points = points.withColumn("chains", lit(chains[0]).cast("array<array<long>>"))
    else:
        lookup = create_dataframe(
            points.sparkSession,
            "agreed long, chains array<array<long>>",
            fixed_masks,
            chains,
        )
        points = lookup_join(
            points,
            lookup,
            8 * len(fixed_masks) * n_segments * (max_distance + 4),
            "agreed",
            "fingerprint",
        )
    exploded = points.withColumn("masks", explode("chains"))
    bucket = xxhash64("masks", col("fingerprint").bitwiseAND(col("masks")[0]))
    return exploded.select(bucket.alias("bucket"), "fingerprint", "masks")


def _find_pairs_in_buckets(bucketed: DataFrame, max_distance: int) -> DataFrame:
    left = bucketed.withColumnRenamed("fingerprint", "left_id")
    right = bucketed.select("bucket", col("fingerprint").alias("right_id"))
    diff_bits = col("left_id").bitwiseXOR(col("right_id"))
    chain_checks = [
        bit_count(diff_bits.bitwiseAND(col("masks")[budget])) <= budget
        for budget in range(1, max_distance)
    ]
    conditions = [
        col("left_id") < col("right_id"),
        *chain_checks,
        bit_count(diff_bits) <= max_distance,
    ]
    return (
        left.join(right, "bucket")
        .filter(reduce(and_, conditions))
        .select("left_id", "right_id")
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 512
) -> DataFrame:
    """Return all pairs ``left_id < right_id`` of ``fingerprint`` values within ``max_distance``; pairs may repeat.

    Buckets larger than ``max_bucket_size`` are split before comparison. Their members match on the bucket's
    bits, so the pigeonring principle applies recursively to the remaining bits without losing any pairs.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"the distance must be from 0 to {BITS // 2 - 1} bits")
    pairs = create_dataframe(
        fingerprints.sparkSession, "left_id long, right_id long", [], []
    )
    # The minimum segment count for which two consecutive segments have an error budget of 0.
    n_segments = 2 * max_distance + 1
    points = fingerprints.select("fingerprint", lit(0).cast("long").alias("agreed"))
    fixed_masks = [0]
    while max_distance:
        bucketed = _assign_buckets(points, fixed_masks, max_distance, n_segments)
        # A bucket with fewer free bits than segments cannot be split, but having few free bits also bounds its size.
        sizes = (
            bucketed.filter(BITS - bit_count(col("masks")[0]) >= n_segments)
            .groupBy("bucket")
            .count()
        )
        oversized, metrics = materialize_measured(
            sizes.filter(col("count") > max_bucket_size)
        )
        if not metrics["n_rows"]:
            return pairs.union(_find_pairs_in_buckets(bucketed, max_distance))
        bucketed = materialize(
            lookup_join(
                bucketed,
                oversized,
                32 * metrics["n_rows"],
                "bucket",
                "fingerprint",
                "left",
            )
        )
        pairs = pairs.union(
            _find_pairs_in_buckets(bucketed.filter(isnull("count")), max_distance)
        )
        to_split = bucketed.filter(isnotnull("count")).select(
            "fingerprint", col("masks")[0].alias("agreed")
        )
        points, metrics = materialize_measured(
            to_split.distinct(), rings=collect_set("agreed")
        )
        fixed_masks = metrics["rings"]
    return pairs
