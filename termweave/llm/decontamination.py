"""Find benchmark items inside training documents, with built-in expressions only.

Item-sized windows of every document get a SimHash. A multi-index over the items' own windows (Norouzi
et al., 2012) returns every fingerprint within a Hamming radius. The passage around each such hit is
then compared with the item exactly, by weighted word shingles. The corpus is never shuffled for this.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    min_by,
    octet_length,
    pmod,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from termweave.llm.columns import (
    append_fields,
    normalized_words,
    index_range,
    row_key,
    shingles,
    repartition_if_small,
    text_or_empty,
)
from termweave.llm.window_hashes import (
    BLOCK_BITS,
    MIN_CHUNKS,
    N_BLOCKS,
    block_keys,
    explode_windows,
    simhash,
    window_shape,
)
from termweave.operators.joins import (
    broadcast_if_small,
    unique_column_name,
    lookup_join,
    salted_join,
)
from termweave.sources.scratch import materialize, materialize_measured


@dataclass(frozen=True)
class ContaminationConfig:
    """How closely a passage must match an item.

    ``max_index_rows`` bounds what is broadcast. A benchmark with a larger index is searched in parts,
    with one pass over the corpus each. At radius 7 an item of 40 words takes 641 rows; at 3, 65.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    max_index_rows: int = 2_000_000

    def block_flips(self) -> list[int]:
        """The ways in which the closest block can differ: within the radius, one differs in at most its share."""
        choices = (
            combinations(range(BLOCK_BITS), n_bits)
            for n_bits in range(self.radius // N_BLOCKS + 1)
        )
        return [sum(1 << bit for bit in bits) for choice in choices for bits in choice]


def _prepare_items(benchmark: DataFrame, search: ContaminationConfig) -> DataFrame:
    """One row per distinct word sequence that is long enough to be told from chance."""
    texts = benchmark.select(
        "item_id", normalized_words(text_or_empty()).alias("words")
    )
    items = texts.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = items.filter(size("words") >= max(search.shingle_words, MIN_CHUNKS))
    return items.select(
        "*", xxhash64("words").alias("item"), size("words").alias("item_words")
    )


def _window_specs(items: DataFrame, search: ContaminationConfig) -> DataFrame:
    """Each item with the shape, ``radius`` and ``n_windows`` of its item-sized windows, and again of its anchors.

    An edit can move an item-sized window beyond the radius by chance. Anchors are so short that one
    survives untouched in every similar passage, so they need no radius.
    """
    n_shingles = col("item_words") - search.shingle_words + 1
    may_lose = floor((1 - search.min_similarity) * n_shingles + 1e-9)
    n_runs = floor(may_lose / max(search.shingle_words - 1, 1)) + 1
    intact_words = greatest(
        ceil((n_shingles - may_lose) / n_runs) + search.shingle_words - 1,
        lit(MIN_CHUNKS),
    )
    sizes = [(col("item_words"), search.radius), (intact_words, 0)]
    kinds = array(
        *(
            struct(n_words.alias("span"), lit(radius).alias("radius"))
            for n_words, radius in sizes
        )
    )
    shaped = append_fields(items.select("*", inline(kinds)), window_shape(col("span")))
    return shaped.withColumn(
        "n_windows", col("item_words") - col("chunk_size") * col("n_chunks") + 1
    )


def _blocks_needed() -> Column:
    """Within a radius of r, one of any r + 1 blocks is equal."""
    return least(col("radius") + 1, lit(N_BLOCKS))


def _flip_masks(search: ContaminationConfig) -> Column:
    return when(col("radius") > 0, lit(search.block_flips())).otherwise(lit([0]))


def _build_index(
    kinds: DataFrame, search: ContaminationConfig, part: int, n_parts: int
) -> DataFrame:
    """One part of the items' windows, under every key that the closest block of a near fingerprint can have."""
    windows = kinds.select(
        "*", explode(index_range(col("n_windows"))).alias("item_position")
    )
    windows = windows.filter(
        pmod(xxhash64("item", "item_position"), lit(n_parts)) == part
    )
    window = F.slice(
        "words", col("item_position") + 1, col("chunk_size") * col("n_chunks")
    )
    columns = ["item", "item_words", "item_position", "item_fingerprint", "radius"]
    hashed = windows.withColumn("item_fingerprint", simhash(window))
    keys = F.slice(block_keys(col("item_fingerprint")), lit(1), _blocks_needed())
    blocks = hashed.select(*columns, explode(keys).alias("block"))
    flipped = blocks.select("*", explode(_flip_masks(search)).alias("flip"))
    return flipped.select(*columns, col("block").bitwiseXOR(col("flip")).alias("block"))


def _find_candidates(windows: DataFrame, index: DataFrame) -> DataFrame:
    """The ``passage`` at each ``start`` where an item may begin, with a margin for inserted words."""
    probes = windows.select("*", explode_outer("blocks").alias("block"))
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    hits = probes.join(broadcast(index), "block").filter(distance <= col("radius"))
    start = col("position") - col("item_position")
    margin = shiftright("item_words", 3) + 1
    first = greatest(start - margin, lit(0))
    end = start + col("item_words") + margin
    passage = array_join(F.slice("words", first - col("skipped") + 1, end - first), " ")
    return hits.select(
        "key", "item", start.alias("start"), passage.alias("passage")
    ).distinct()


def _shingle_weights(items: DataFrame, n_items: int, shingle_words: int) -> DataFrame:
    """Each item's shingles, weighted by count and rarity, so that wording common to many items counts little.

    Weights are whole millionths, which makes their sums exact.
    """
    each = items.select(
        "item",
        "item_id",
        explode(shingles(col("words"), shingle_words)).alias("shingle"),
    )
    counted = materialize(each.groupBy("item", "item_id", "shingle").count())
    sharing = counted.groupBy("shingle").agg(count("*").alias("n_sharing"))
    weight = ceil(1e6 * col("count") * log1p(n_items / col("n_sharing")))
    return salted_join(counted, sharing, "shingle", spread_by="item").select(
        struct("item", "shingle").alias("feature"),
        "item_id",
        weight.alias("weight"),
        F.sum(weight).over(Window.partitionBy("item")).alias("item_weight"),
    )


def _verify_candidates(
    candidates: DataFrame, weights: DataFrame, search: ContaminationConfig
) -> DataFrame:
    weights, measured = materialize_measured(
        weights, size=F.sum(octet_length("feature.shingle") + 80)
    )
    passages = candidates.withColumn("words", split("passage", " "))
    found = explode(array_distinct(shingles(col("words"), search.shingle_words))).alias(
        "shingle"
    )
    features = passages.select("key", "item", "start", found).withColumn(
        "feature", struct("item", "shingle")
    )
    shared = lookup_join(
        features, weights, measured["size"] or 0, "feature", spread_by="key"
    )
    similarity = (F.sum("weight") / F.max("item_weight")).alias("similarity")
    scored = shared.groupBy("key", "item", "item_id", "start").agg(similarity)
    close = scored.filter(col("similarity") >= search.min_similarity).groupBy(
        "key", "item", "item_id"
    )
    best_start = greatest(
        min_by("start", struct(-col("similarity"), "start")), lit(0)
    ).cast("long")
    return close.agg(
        best_start.alias("start"), F.max("similarity").alias("similarity")
    ).drop("item")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    items, counted = materialize_measured(_prepare_items(benchmark, search))
    kinds, measured = materialize_measured(
        _window_specs(items, search),
        index_rows=F.sum(
            _blocks_needed() * col("n_windows").cast("long") * size(_flip_masks(search))
        ),
        longest=F.max("item_words"),
        shapes=collect_set(array("chunk_size", "n_chunks")),
    )
    shapes: dict[int, list[int]] = {}
    for chunk_size, n_chunks in sorted(measured["shapes"]):
        shapes.setdefault(chunk_size, []).append(n_chunks)
    texts = repartition_if_small(docs).select(
        row_key().alias("key"), normalized_words(text_or_empty()).alias("words")
    )
    windows = explode_windows(
        texts.filter(lit(bool(shapes))),
        shapes or {1: [MIN_CHUNKS]},
        2 * (measured["longest"] or 0),
    )
    n_parts = math.ceil((measured["index_rows"] or 1) / search.max_index_rows)
    indexes = (_build_index(kinds, search, part, n_parts) for part in range(n_parts))
    # Storing each part's candidates lets its index go before the next is broadcast.
    parts = (materialize(_find_candidates(windows, index)) for index in indexes)
    candidates = reduce(lambda some, more: some.union(more).distinct(), parts)
    return _verify_candidates(
        candidates,
        _shingle_weights(items, counted["n_rows"], search.shingle_words),
        search,
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) found in it.

    ``similarity`` is the share of the item's weighted shingles that the best passage holds, and ``start``
    is about where that begins, in words; the earliest wins a tie. Case and punctuation are ignored. A
    word-for-word copy is always found. An edited one is always compared if it keeps ``min_similarity`` of
    the shingles and has grown by no more than an eighth.

    Items with the same words count as one, under their smallest id. Null items and those shorter than
    a shingle match nothing, and neither do null or empty documents. Ids may be null. Repeated documents
    are reported once. A very long one is searched whole, in overlapping sections. Other columns are
    ignored, and either table may be empty.
    """
    return _match_benchmark(docs, benchmark, search).select(
        "key.doc_id", "item_id", "start", "similarity"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add to every row what :func:`find_leaks` finds in it.

    That is ``contaminated``, ``n_items``, and the ``item_id`` and ``similarity`` of the closest item: null
    and 0 for a clean document, and the smallest id in a tie. All rows stay, and so do other columns
    unless they have the name of a result.
    """
    key = unique_column_name("key", docs)
    leak = unique_column_name("leak", docs)
    closest = min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id")
    summary = struct(
        count("*").alias("n_items"), closest, F.max("similarity").alias("similarity")
    )
    found, measured = materialize_measured(
        _match_benchmark(docs, benchmark, search)
        .groupBy("key")
        .agg(summary)
        .toDF(key, leak)
    )
    joined = docs.withColumn(key, row_key()).join(
        broadcast_if_small(found, 100 * measured["n_rows"]), key, "left"
    )
    flags = struct(
        isnotnull(leak).alias("contaminated"),
        coalesce(col(leak)["n_items"], lit(0)).alias("n_items"),
        col(leak)["item_id"].alias("item_id"),
        coalesce(col(leak)["similarity"], lit(0.0)).alias("similarity"),
    )
    return append_fields(joined, flags).drop(key, leak)
