"""Partition pairwise vector comparisons into tiles of bounded size.

Similarity operators work on *points*: rows with an ``id``, an array of ``values`` and, if sparse,
their ``indices``. The optional ``cell`` column is a blocking key, such as a site, a MinHash band or
a shared rare feature. Only points in the same cell are compared.

Cell sizes are computed first. Large cells are split into blocks, and each *tile* (a pair of blocks) runs
as its own task; small cells are grouped into bins. This bounds task size regardless of skew.
A numpy kernel reduces each tile to its top matches, so candidate pairs are never materialized as rows.

Shuffling a block to each of its tiles uses disk space quadratic in the cell size, so this is only done for
cells with few blocks. Blocks of larger cells are materialized once and read directly by the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from termweave.functions.vectors import fingerprint, stored_indices, stored_values
from termweave.operators.joins import lookup_join
from termweave.operators.sparse_rows import (
    BATCH_SIZE,
    to_list_array,
    serialize_columns,
    iter_batch_bounds,
)
from termweave.sources.scratch import materialize_and_release, materialize_measured

# Load is the number of stored values plus a fixed overhead per point. A block takes about 12 MB.
BLOCK_LOAD = 1_000_000
# In a self-join with more blocks than this, blocks grow to up to twice the load to amortize per-tile setup.
MANY_BLOCKS = 64
BROADCAST_LOAD = 500_000
POINT_OVERHEAD = 16
# Scores and match lists use memory per point, so short vectors get a minimum load at which this many fill a block.
POINTS_PER_BLOCK = 16_000
# Above this many points, split into blocks just to use all cores. Cells already provide some parallelism.
MIN_BLOCK_POINTS = 1024
MIN_CELL_BLOCK_POINTS = 4096
POINTS_PER_BIN = 384
# Above this many tiles, a task processes several sequentially.
MAX_TASKS = 100_000
# Cells that fill more blocks than this are materialized.
MAX_SHUFFLED_BLOCKS = 6
TASKS_PER_CORE = 3
# Materialized blocks are streamed in rows of this size, so a 10,000-row Spark batch holds 5 MB, not several tiles.
CHUNK_BYTES = 512

_LEFT, _RIGHT, _BOTH = 0, 1, 2
_BLOCK_SCHEMA = "group bigint, block bigint, points array<binary>"

# Compares a tile's two blocks. Both arguments are the same object when a block is compared with itself.
Kernel = Callable[[pa.Table, pa.Table], pa.Table]
# Consumes a task's tiles as (left block key, left block, right block) and may merge their results.
TileStreamKernel = Callable[
    [Iterator[tuple[Hashable, pa.Table, pa.Table]]], Iterator[pa.Table]
]
# Adds precomputed data shared by all of a block's tiles before the block is materialized.
BlockPreprocessor = Callable[[pa.Table], pa.Table]
# Assigns each point a ``cell``, replicating points that belong to several.
Router = Callable[[DataFrame], DataFrame]


def to_sparse_points(
    features: DataFrame, id_column: str = "doc_id", *keep: Column | str
) -> DataFrame:
    """Convert the ``vector`` column of a feature table to sparse points."""
    vector_columns = [
        stored_indices("vector").alias("indices"),
        stored_values("vector").alias("values"),
    ]
    return features.select(col(id_column).alias("id"), *vector_columns, *keep)


def get_vector_columns(points: DataFrame) -> list[str]:
    return ["indices", "values"] if "indices" in points.columns else ["values"]


def load() -> Column:
    return size("values").cast("long") + POINT_OVERHEAD


def _block_load(points: DataFrame) -> Column:
    """Return a point's effective load: the largest of its load, the minimum load and its capped ``wanted`` matches."""
    point_load = greatest(load(), lit(BLOCK_LOAD // POINTS_PER_BLOCK))
    if "wanted" not in points.columns:
        return point_load
    return greatest(point_load, least(zeroifnull("wanted"), lit(BLOCK_LOAD)))


def total_load() -> Column:
    return coalesce(F.sum(load()), lit(0))


def with_dedup_key(points: DataFrame) -> DataFrame:
    """Add ``key``, which is equal for points with the same vector in the same cell."""
    return points.withColumn(
        "key",
        fingerprint(*(c for c in ("cell", "indices", "values") if c in points.columns)),
    )


def limit_duplicates(
    keyed_points: DataFrame, max_copies: int, order_by: Column | str = "id"
) -> DataFrame:
    """Keep the first ``max_copies`` points per ``key``, with their 1-based row number in ``copy``.

    Each task drops excess rows before the shuffle, so a heavily duplicated page does not cause a hot partition.
    """
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    return keyed_points.withColumn("copy", row_number).filter(col("copy") <= max_copies)


def limit_duplicates_by_id(keyed_points: DataFrame, max_copies: int) -> DataFrame:
    """Keep points with one of the lowest ``max_copies`` IDs per ``key``, flagging the lowest with ``is_first``.

    Only IDs and keys are ranked. Vectors are not shuffled as long as the duplicated keys fit in a broadcast.
    """
    ranked = limit_duplicates(keyed_points.select("id", "key"), max_copies).groupBy(
        "key"
    )
    id_bounds = ranked.agg(min_by("id", "copy"), F.max("id"), F.max("copy")).toDF(
        "key", "first_id", "last_id", "n"
    )
    estimated_bytes = F.sum(
        2 * zeroifnull(octet_length(col("last_id").cast("string"))) + 48
    )
    duplicate_keys, metrics = materialize_measured(
        id_bounds.filter(col("n") >= min(max_copies, 2)), size_in_bytes=estimated_bytes
    )
    joined = lookup_join(
        keyed_points, duplicate_keys, metrics["size_in_bytes"] or 0, "key", "id", "left"
    )
    is_within_limit = isnull("n") | isnull("id") | (col("id") <= col("last_id"))
    is_first = isnull("n") | col("id").eqNullSafe(col("first_id"))
    return joined.filter(is_within_limit).select(
        *keyed_points.columns, is_first.alias("is_first")
    )


def _block_count(
    points: DataFrame, condition: Column, block_pairs_per_core: int, max_growth: int = 1
) -> Column:
    """Return the number of blocks needed for a cell's points that satisfy ``condition``."""
    blocks_for_all_cores = lit(
        math.isqrt(
            block_pairs_per_core * points.sparkSession.sparkContext.defaultParallelism
        )
    )
    min_points = MIN_CELL_BLOCK_POINTS if "cell" in points.columns else MIN_BLOCK_POINTS
    count_by_parallelism = least(
        ceil(count_if(condition) / min_points), blocks_for_all_cores
    )
    count_by_load = ceil(
        F.sum(when(condition, _block_load(points)).otherwise(0)) / BLOCK_LOAD
    )
    reduced_count = greatest(lit(MANY_BLOCKS), ceil(count_by_load / max_growth))
    return greatest(
        when(count_by_load > MANY_BLOCKS, reduced_count).otherwise(count_by_load),
        count_by_parallelism,
    )


def _compute_cell_stats(points: DataFrame, **block_counts: Column) -> DataFrame:
    counts = [count.alias(name) for name, count in block_counts.items()]
    cells = points.groupBy("cell") if "cell" in points.columns else points.groupBy()
    stats = cells.agg(
        F.count("*").alias("n_points"),
        F.sum(_block_load(points)).alias("load"),
        *counts,
    )
    is_materialized = col("load") > MAX_SHUFFLED_BLOCKS * BLOCK_LOAD
    return stats.withColumn(
        "stored_blocks", when(is_materialized, sum(map(col, block_counts))).otherwise(0)
    )


def _assign_tasks_globally(
    points: DataFrame, cells: DataFrame
) -> tuple[DataFrame, int, int]:
    """Add global stats to points without cells; return (points, shuffle task count, materialized block count)."""
    global_stats = cells.first()
    constants = (
        global_stats.asDict() if global_stats else dict.fromkeys(cells.columns, 1)
    ) | {"group": 0, "task": 0}
    assigned = points.withColumns(
        {name: lit(value).cast("long") for name, value in constants.items()}
    )
    if not global_stats:
        return assigned.limit(0), 1, 0
    return (
        assigned,
        0 if global_stats.stored_blocks else global_stats.n_tiles,
        global_stats.stored_blocks,
    )


def _assign_tasks_by_cell(
    points: DataFrame, cells: DataFrame
) -> tuple[DataFrame, int, int]:
    """Like :func:`_assign_tasks_globally`, but add each cell's stats, ``group`` (cell or bin) and first ``task``."""
    is_split = col("n_tiles") > 1
    cells, totals = materialize_measured(
        cells.withColumn("cell_no", monotonically_increasing_id()),
        size_in_bytes=F.sum(octet_length(col("cell").cast("string")) + 64),
        split_tiles=F.sum(when(is_split & (col("stored_blocks") == 0), col("n_tiles"))),
        stored_blocks=F.sum("stored_blocks"),
        packed_points=F.sum(when(~is_split, col("n_points"))),
        packed_load=F.sum(when(~is_split, col("load"))),
    )
    totals = {name: total or 0 for name, total in totals.items()}
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    full_blocks = math.ceil(totals["packed_load"] / BLOCK_LOAD)
    n_bins = max(totals["packed_points"] // POINTS_PER_BIN, full_blocks)
    n_tasks = max(totals["split_tiles"] + min(n_bins, max(n_cores, full_blocks)), 1)
    bin_id = pmod(xxhash64("cell"), max(n_bins, 1))
    assignments = {
        "group": when(is_split, col("cell_no")).otherwise(-1 - bin_id),
        "task": when(is_split, pmod(xxhash64("cell"), n_tasks)).otherwise(bin_id),
    }
    assigned = lookup_join(
        points, cells, totals["size_in_bytes"], "cell", spread_by="id"
    ).withColumns(assignments)
    return assigned, n_tasks, totals["stored_blocks"]


def _run_tiles(
    points: DataFrame,
    cells: DataFrame,
    tile_assignments: Column,
    kernel: Kernel,
    schema: str,
    compare_materialized: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Shuffle the tiles of small cells; pass the points and block count of large ones to ``compare_materialized``."""
    assigned, n_tasks, n_materialized = (
        _assign_tasks_by_cell if "cell" in points.columns else _assign_tasks_globally
    )(points, cells)
    is_materialized = col("stored_blocks") > 0
    columns = [name for name in points.columns if name != "side"]
    if not n_materialized:
        return _shuffle_tiles(
            assigned, n_tasks, columns, tile_assignments, kernel, schema
        )
    matches = compare_materialized(
        assigned.filter(is_materialized), min(n_materialized, MAX_TASKS)
    )
    if not n_tasks:
        return matches
    return matches.union(
        _shuffle_tiles(
            assigned.filter(~is_materialized),
            n_tasks,
            columns,
            tile_assignments,
            kernel,
            schema,
        )
    )


def _shuffle_tiles(
    assigned: DataFrame,
    n_tasks: int,
    columns: list[str],
    tile_assignments: Column,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Replicate each point to every ``(tile, side)`` in ``tile_assignments`` and run the kernel on each tile."""
    n_tasks = min(n_tasks, MAX_TASKS)
    replicated = assigned.select("group", "task", inline(tile_assignments), *columns)
    replicated = replicated.withColumn(
        "task", ((col("task") + col("tile")) % n_tasks).cast("int")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["side"][0].as_py() == _BOTH:
            return kernel(tile, tile)
        return kernel(
            *(tile.filter(pc.equal(tile["side"], side)) for side in (_LEFT, _RIGHT))
        )

    # Tiles are small but compute-intensive, so partition them by task ID instead of by size.
    return (
        replicated.repartitionById(n_tasks, "task")
        .groupBy("task", "group", "tile")
        .applyInArrow(compare_tile, schema)
    )


def _serialize_block(block: pa.Table) -> pa.ListArray:
    """Serialize a block to a single list of small binary chunks, terminated by an empty chunk."""
    payload = serialize_columns(block, block.column_names)[0].as_buffer()
    offsets = np.minimum(
        np.arange(0, len(payload) + 2 * CHUNK_BYTES, CHUNK_BYTES), len(payload)
    ).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), payload]
    )
    return to_list_array(chunks, [len(chunks)])


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Table]]:
    """Reassemble blocks from the chunks in the ``piece`` column, yielding (last row, block) for each."""
    buffers = []

    def concat_chunks(chunks: pa.Array) -> pa.Buffer:
        return pc.binary_join(
            to_list_array(chunks, [len(chunks)]), pa.scalar(b"", chunks.type)
        )[0].as_buffer()

    for batch in batches:
        chunks, start = batch["piece"], 0
        for end in np.flatnonzero(np.asarray(pc.binary_length(chunks)) == 0).tolist():
            block = pa.ipc.open_stream(
                b"".join([*buffers, concat_chunks(chunks[start:end])])
            ).read_all()
            buffers, start = [], end
            yield batch[end : end + 1].to_pylist()[0], block
        buffers.append(concat_chunks(chunks[start:]))


def _materialize_blocks(
    assigned: DataFrame,
    block: Column,
    columns: list[str],
    n_tasks: int,
    preprocess: BlockPreprocessor | None = None,
) -> DataFrame:
    """Materialize one row per ``group`` and ``block``, with its ``points`` serialized as a list of chunks."""

    def serialize_group(points: pa.Table) -> pa.Table:
        block_data = (
            preprocess(points.select(columns)) if preprocess else points.select(columns)
        )
        return points.select(["group", "block"])[:1].append_column(
            "points", _serialize_block(block_data)
        )

    block_points = assigned.select("group", "task", block.alias("block"), *columns)
    block_points = block_points.withColumn(
        "task", ((col("task") + col("block")) % n_tasks).cast("int")
    )
    blocks = block_points.repartitionById(n_tasks, "task").groupBy(
        "task", "group", "block"
    )
    return materialize_and_release(blocks.applyInArrow(serialize_group, _BLOCK_SCHEMA))


def _materialize_blocks_without_shuffle(points: DataFrame) -> DataFrame:
    """Like :func:`_materialize_blocks` for right-side points without cells. Any split works, so skip the shuffle."""
    block_load = BLOCK_LOAD
    min_point_load = BLOCK_LOAD // POINTS_PER_BLOCK

    def build_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        block_data = pa.Table.from_batches(buffered).combine_chunks()
        return pa.record_batch(
            {"group": [0], "block": [0], "points": _serialize_block(block_data)}
        )

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, buffered_load = [], 0
        for batch in batches:
            loads = (
                np.asarray(pc.list_value_length(batch["values"]).fill_null(0), np.int64)
                + POINT_OVERHEAD
            )
            loads = np.maximum(loads, min_point_load)
            for start, stop in iter_batch_bounds(loads, math.ceil(block_load / 16)):
                buffered.append(batch[start:stop])
                buffered_load += loads[start:stop].sum()
                if buffered_load >= block_load:
                    yield build_block(buffered)
                    buffered, buffered_load = [], 0
        if buffered:
            yield build_block(buffered)

    return materialize_and_release(points.mapInArrow(iter_blocks, _BLOCK_SCHEMA))


def _block_nested_loop_join(
    left: DataFrame,
    right: DataFrame,
    stream_kernel: TileStreamKernel,
    schema: str,
    each_pair_once: bool,
) -> DataFrame:
    """Compare blocks without a shuffle: each task buffers a left block and streams a partition of right blocks."""
    n_tasks = TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    n_right_partitions = max(math.ceil(n_tasks / left.rdd.getNumPartitions()), 2)
    buffered = left.toDF("group", "block", "left")
    streamed = right.coalesce(n_right_partitions).toDF(
        "other_group", "other_block", "right"
    )
    join_condition = col("group") == col("other_group")
    if each_pair_once:
        # Alternate which block of a pair is on the left to balance the number of tiles across tasks.
        block_offset = col("other_block") - col("block")
        join_condition &= (block_offset >= 0) == (block_offset % 2 == 0)

    def iter_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Hashable, pa.Table, pa.Table]]:
        blocks = _deserialize_blocks(batches)
        for (tile, left_block), (_, right_block) in zip(blocks, blocks):
            is_same_block = each_pair_once and tile["block"] == tile["other_block"]
            yield (tile["group"], tile["block"]), left_block, (
                left_block if is_same_block else right_block
            )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in stream_kernel(iter_tiles(batches)):
            yield from matches.to_batches(BATCH_SIZE)

    # This join buffers a partition of its second table and streams the first.
    block_pairs = streamed.join(buffered.hint("shuffle_replicate_nl"), join_condition)
    chunks = block_pairs.select(
        "group", "block", "other_block", explode(concat("left", "right")).alias("piece")
    )
    return chunks.mapInArrow(compare_tiles, schema)


def _to_stream_kernel(kernel: Kernel) -> TileStreamKernel:
    return lambda tiles: (kernel(left, right) for _, left, right in tiles)


def _map_block_indices(
    n_blocks: Column | str, func: Callable[[Column], Column]
) -> Column:
    return transform(sequence(lit(1).cast("long"), n_blocks), lambda i: func(i - 1))


def compare_within(
    points: DataFrame,
    kernel: Kernel,
    schema: str,
    stream_kernel: TileStreamKernel | None = None,
    preprocess: BlockPreprocessor | None = None,
) -> DataFrame:
    """Run the kernel so that each pair of points in a cell is compared in exactly one tile.

    If given, ``stream_kernel`` replaces the kernel for materialized cells and receives every ordered pair of blocks.
    """
    n_blocks = _block_count(points, lit(True), 4, max_growth=2)
    cells = _compute_cell_stats(points, blocks=n_blocks).filter(col("n_points") > 1)
    block_id = pmod(xxhash64("id"), col("blocks"))

    def assign_tile(other_block_id: Column) -> Column:
        low = least(block_id, other_block_id)
        high = greatest(block_id, other_block_id)
        side = (
            when(block_id == other_block_id, _BOTH)
            .when(block_id < other_block_id, _LEFT)
            .otherwise(_RIGHT)
        )
        return struct(
            (shiftright(high * (high + 1), 1) + low).alias("tile"), side.alias("side")
        )

    def compare_materialized(assigned: DataFrame, n_blocks: int) -> DataFrame:
        blocks = _materialize_blocks(
            assigned, block_id, points.columns, n_blocks, preprocess
        )
        return _block_nested_loop_join(
            blocks,
            blocks,
            stream_kernel or _to_stream_kernel(kernel),
            schema,
            each_pair_once=not stream_kernel,
        )

    cells = cells.withColumn(
        "n_tiles", shiftright(col("blocks") * (col("blocks") + 1), 1)
    )
    return _run_tiles(
        points,
        cells,
        _map_block_indices("blocks", assign_tile),
        kernel,
        schema,
        compare_materialized,
    )


def compare_across(
    left: DataFrame,
    right: DataFrame,
    kernel: Kernel,
    schema: str,
    stream_kernel: TileStreamKernel | None = None,
) -> DataFrame:
    """Run the kernel so that each left-right pair of points in a cell is compared in exactly one tile.

    Columns present on both sides must have the same type.
    """
    sides = [
        side.withColumn("side", lit(tag))
        for side, tag in ((left, _LEFT), (right, _RIGHT))
    ]
    points = sides[0].unionByName(sides[1], allowMissingColumns=True)
    is_left = col("side") == _LEFT
    n_left_blocks = col("left_blocks")
    n_right_blocks = col("right_blocks")
    cells = _compute_cell_stats(
        points,
        left_blocks=_block_count(points, is_left, 2),
        right_blocks=_block_count(points, ~is_left, 2),
    )
    block_id = pmod(
        xxhash64("id"), when(is_left, n_left_blocks).otherwise(n_right_blocks)
    )

    def assign_tile(other_block_id: Column) -> Column:
        tile = when(is_left, block_id * n_right_blocks + other_block_id).otherwise(
            other_block_id * n_right_blocks + block_id
        )
        return struct(tile.alias("tile"), col("side"))

    def compare_materialized(assigned: DataFrame, n_blocks: int) -> DataFrame:
        n_left_tasks = min(
            cells.filter(col("stored_blocks") > 0).agg(F.sum(n_left_blocks)).first()[0],
            MAX_TASKS // 2,
        )
        buffered = _materialize_blocks(
            assigned.filter(is_left), block_id, left.columns, n_left_tasks
        )
        if "cell" in points.columns:
            streamed = _materialize_blocks(
                assigned.filter(~is_left),
                block_id,
                right.columns,
                n_blocks - n_left_tasks,
            )
        else:
            streamed = _materialize_blocks_without_shuffle(right)
        return _block_nested_loop_join(
            buffered,
            streamed,
            stream_kernel or _to_stream_kernel(kernel),
            schema,
            each_pair_once=False,
        )

    cells = cells.withColumn("n_tiles", n_left_blocks * n_right_blocks).filter(
        col("n_tiles") > 0
    )
    tile_assignments = _map_block_indices(
        when(is_left, n_right_blocks).otherwise(n_left_blocks), assign_tile
    )
    return _run_tiles(
        points, cells, tile_assignments, kernel, schema, compare_materialized
    )


def can_broadcast(measured_load: int) -> bool:
    return measured_load <= BROADCAST_LOAD


def compare_with_broadcast(
    small_df: DataFrame, large_df: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Broadcast ``small_df`` and run the kernel against each batch of ``large_df``, avoiding a shuffle.

    The caller must first check the load of ``small_df`` with :func:`can_broadcast`.
    """
    broadcast_points = large_df.sparkSession.sparkContext.broadcast(
        small_df.toArrow().combine_chunks()
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(broadcast_points.value):
                yield from kernel(broadcast_points.value, pa.table(batch)).to_batches()

    return large_df.mapInArrow(compare_batches, schema)
