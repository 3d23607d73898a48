"""SimHash fingerprints of word windows, using built-in expressions.

A fingerprint needs 64 counters. They are stored as eight *packed counters*: longs in which each byte
counts one bit position, so a single addition updates eight counters. Words are summed into chunks of
1, 2, 4, 8 or 16, each size built from the previous one, and a window spans three to five chunks. The
cost is a few additions per word, regardless of how many window sizes are requested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from termweave.llm.columns import bind, index_range, total

N_BLOCKS, BLOCK_BITS = 4, 16
N_PACKED_COUNTERS = 8
LOW_BITS = 0x0101010101010101
MIN_CHUNKS, MAX_CHUNKS = 3, 5
# Limits windows to 80 words, so no counter overflows into the high bit of its byte.
CHUNK_SIZES = (1, 2, 4, 8, 16)
LONGEST_WINDOW = MAX_CHUNKS * CHUNK_SIZES[-1]
# Compute counters for this many words at a time to bound memory use on very long texts.
SECTION_WORDS = 1 << 14


def window_shape(n_words: Column) -> Column:
    """Return the window's ``chunk_size`` and ``n_chunks`` for a passage of at least three words.

    Windows start at multiples of the chunk size. This is the longest shape guaranteed to have a window
    fully inside the passage, regardless of the passage's offset in the text.
    """
    size = greatest(
        *(when(n_words + 1 >= (MIN_CHUNKS + 1) * size, size) for size in CHUNK_SIZES)
    )
    n_chunks = least(floor((n_words + 1) / size) - 1, lit(MAX_CHUNKS)).cast("int")
    return struct(size.alias("chunk_size"), n_chunks.alias("n_chunks"))


def _packed_counter(hashed: Column, shift: int) -> Column:
    return shiftrightunsigned(hashed, shift).bitwiseAND(LOW_BITS)


def _word_counters(words: Column) -> Column:
    """Return eight arrays, each with one packed counter per word."""

    def build_counters(hashes: Column, shift: int) -> Column:
        return transform(hashes, lambda hashed: _packed_counter(hashed, shift))

    word_hashes = transform(words, lambda word: xxhash64(word))
    return bind(
        word_hashes,
        lambda hashes: array(
            *(build_counters(hashes, shift) for shift in range(N_PACKED_COUNTERS))
        ),
    )


def _word_pair_counters(words: Column) -> Column:
    """Return packed counters per word pair, avoiding the larger per-word arrays when they are not needed."""

    def hash_alternate_words(offset: int) -> Column:
        return transform(
            index_range(F.size(words) - 1, 2), lambda i: xxhash64(words[i + offset])
        )

    def build_counters(hashes: Column, shift: int) -> Column:
        return zip_with(
            hashes[0],
            hashes[1],
            lambda left, right: _packed_counter(left, shift)
            + _packed_counter(right, shift),
        )

    even_odd_hashes = array(hash_alternate_words(0), hash_alternate_words(1))
    return bind(
        even_odd_hashes,
        lambda hashes: array(
            *(build_counters(hashes, shift) for shift in range(N_PACKED_COUNTERS))
        ),
    )


def _majority_bits(sums: Sequence[Column], n_words: Column) -> Column:
    """Return the bits set in more than half of the word hashes. The bias makes exactly those counters reach 64."""
    bias = (63 - shiftright(n_words, 1)) * lit(LOW_BITS)
    bits = (
        shiftleft(shiftright(counter + bias, 6).bitwiseAND(LOW_BITS), i)
        for i, counter in enumerate(sums)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def _as_non_nullable(fingerprint: Column) -> Column:
    """Make a fingerprint non-nullable so Spark does not recompute it for a join's null check."""
    return coalesce(fingerprint, lit(0))


def simhash(words: Column) -> Column:
    """Compute the fingerprint of a single window."""
    sums = transform(_word_counters(words), lambda counters: total(counters))
    return _as_non_nullable(
        bind(
            sums,
            lambda sums: _majority_bits(
                [sums[i] for i in range(N_PACKED_COUNTERS)], F.size(words)
            ),
        )
    )


def block_keys(fingerprint: Column) -> Column:
    """Return one index key per fingerprint block, encoding the window shape, block index and block bits."""
    shape = ((MAX_CHUNKS + 1) * col("chunk_size") + col("n_chunks")) * N_BLOCKS
    blocks = (
        shiftright(fingerprint, BLOCK_BITS * i).bitwiseAND((1 << BLOCK_BITS) - 1)
        for i in range(N_BLOCKS)
    )
    return array(
        *(shiftleft(shape + i, BLOCK_BITS) + bits for i, bits in enumerate(blocks))
    )


def _chunk_levels(
    counters: Column, size: int, shapes: Mapping[int, Sequence[int]]
) -> Column:
    """Roll up the counters for chunks of ``size`` into each requested chunk size of at least ``size``."""

    def sum_pairs(values: Column) -> Column:
        return transform(
            index_range(F.size(values) - 1, 2), lambda i: values[i] + values[i + 1]
        )

    def build_levels(counters: Column) -> Column:
        levels = []
        if size in shapes:
            shape = lit(size).alias("chunk_size"), lit(list(shapes[size])).alias(
                "chunk_counts"
            )
            levels.append(
                array(
                    struct(
                        *shape,
                        *(
                            counters[i].alias(f"tally{i}")
                            for i in range(N_PACKED_COUNTERS)
                        ),
                    )
                )
            )
        if size < max(shapes):
            levels.append(
                _chunk_levels(transform(counters, sum_pairs), 2 * size, shapes)
            )
        return concat(*levels)

    return bind(counters, build_levels)


def _split_sections(texts: DataFrame, context_words: int) -> DataFrame:
    """Return one row per section, with its start offset ``origin`` and its ``words``.

    ``words`` includes ``context_words`` extra words on each side and begins at offset ``skipped``.
    """

    def build_section(origin: Column) -> Column:
        slice_start = greatest(origin - context_words, lit(0))
        words = F.slice(
            "words",
            slice_start + 1,
            origin - slice_start + SECTION_WORDS + LONGEST_WINDOW + context_words,
        )
        return struct(
            origin.alias("origin"), slice_start.alias("skipped"), words.alias("words")
        )

    return texts.select(
        "key",
        inline(transform(index_range(F.size("words"), SECTION_WORDS), build_section)),
    )


def explode_windows(
    texts: DataFrame, shapes: Mapping[int, Sequence[int]], context_words: int = 0
) -> DataFrame:
    """Return one row per ``key`` and word window, with ``position``, ``n_words``, ``fingerprint`` and ``blocks``.

    ``shapes`` maps each chunk size to the requested chunk counts. Each row keeps the ``words`` from offset
    ``skipped``, with at least ``context_words`` on either side of its window. Rows are produced by nested
    loops in a single generated function, so the arrays they share are not copied.
    """
    section = F.slice(
        "words", col("origin") - col("skipped") + 1, SECTION_WORDS + LONGEST_WINDOW
    )
    base_level = (
        (_word_counters(section), 1)
        if 1 in shapes
        else (bind(section, _word_pair_counters), 2)
    )
    levels = _split_sections(texts, context_words).withColumn(
        "levels", _chunk_levels(*base_level, shapes)
    )
    # Use outer generators so Spark does not infer a filter that recomputes the levels.
    with_shapes = levels.select("*", inline_outer("levels")).select(
        "*", explode_outer("chunk_counts").alias("n_chunks")
    )
    chunk = col("chunk")
    size = col("chunk_size")
    n_chunks = col("n_chunks")
    n_windows = least(
        F.size("tally0") - n_chunks + 1, (SECTION_WORDS / size).cast("int")
    )
    windows = with_shapes.select("*", explode(index_range(n_windows)).alias("chunk"))
    # Past the end of a window the index is -1, for which F.get returns null.
    indexes = {
        f"at{step}": when(step < n_chunks, chunk + step).otherwise(-1)
        for step in range(MAX_CHUNKS)
    }
    windows = windows.withColumns(indexes)

    def sum_window(counter_col: str) -> Column:
        return reduce(
            add, (coalesce(get(counter_col, col(index)), lit(0)) for index in indexes)
        )

    # Using the fingerprint twice in one projection makes codegen extract it into its own method. This keeps
    # every method under the JVM's 8,000-byte JIT limit, above which code is interpreted and runs 20x slower.
    sums = [sum_window(f"tally{i}") for i in range(N_PACKED_COUNTERS)]
    fingerprint = _as_non_nullable(_majority_bits(sums, size * n_chunks))
    return windows.select(
        "key",
        "words",
        "skipped",
        (col("origin") + chunk * size).alias("position"),
        (size * n_chunks).alias("n_words"),
        fingerprint.alias("fingerprint"),
        block_keys(fingerprint).alias("blocks"),
    )
