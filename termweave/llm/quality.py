"""Quality rules: reject documents whose characters or common words are distributed unlike their language's.

Everything is built-in expressions. Fitting aggregates the corpus; judging is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    grouping,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from termweave.llm.columns import (
    WHITE_SPACE,
    append_fields,
    bind,
    shingle_at,
    whitespace_tokens,
    repartition_if_small,
    total,
    text_or_empty,
)
from termweave.operators.joins import unique_column_name, lookup_join
from termweave.sources.scratch import materialize, materialize_measured

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8
# Most of any prose. Scripts without case count as small letters.
LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
# The further character classes: capitals, digits, ordinary punctuation, emphatic marks. All else is a symbol.
SPECIAL_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，""",
    "!?¡¿",
)
# Common words are short in every language. Leaving out the long tail of others keeps their count cheap.
MAX_COMMON_WORD_CHARS = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits of a kept document.

    Distances are Jensen-Shannon distances in bits, from 0 to 1. Either may reach its limit if the other
    is no more than chance; together, their squares may use up one limit between them.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.24
    max_word_distance: float = 0.35
    # The histograms of shorter texts say too little to be held against them.
    min_chars_compared: int = 100
    min_words_compared: int = 50


@dataclass(frozen=True)
class LanguageProfiles:
    """Per ``lang``, a ``reference`` of ``char_shares``, ``common_words`` and ``word_shares``.

    ``char_shares`` is the character histogram of all languages together, or None if there was too little text.
    """

    by_language: DataFrame
    size_in_bytes: int
    char_shares: list[float] | None


def _count_matching(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _extract_special_chars(text: Column) -> Column:
    """What is neither a small letter nor a space: a twentieth of prose, and so cheap to count again and again."""
    return regexp_replace(text, f"[ {LOWERCASE_LETTERS}]+", "")


def char_histogram(text: Column, marked: Column) -> Column:
    """The counts of white space, small letters, each marked class and symbols."""

    def histogram(counts: Column) -> Column:
        spaces = counts[0]
        in_classes = F.slice(counts, 3, len(SPECIAL_CHAR_CLASSES))
        plain = array(spaces + counts[1], length(text) - spaces - length(marked))
        return concat(
            plain,
            in_classes,
            array(length(marked) - counts[1] - total(in_classes, "int")),
        )

    spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return bind(
        array(
            spaces,
            *(
                _count_matching(marked, kind)
                for kind in (WHITE_SPACE, *SPECIAL_CHAR_CLASSES)
            ),
        ),
        histogram,
    )


def word_histogram(words: Column, common_words: Column) -> Column:
    """The count of each common word, then that of all other words."""
    counts = transform(
        common_words, lambda word: size(words) - size(array_remove(words, word))
    )
    return bind(
        counts, lambda counts: concat(counts, array(size(words) - total(counts, "int")))
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """The root of the Jensen-Shannon divergence in bits. Null if nothing was counted or there are no shares."""

    def toward_mean(own: Column, other: Column) -> Column:
        return when(own > 0, own * log2(2 * own / (own + other))).otherwise(0.0)

    def distance(counts: Column, n_counted: Column) -> Column:
        own_shares = transform(counts, lambda count: count / n_counted)
        terms = zip_with(
            own_shares, shares, lambda p, q: (toward_mean(p, q) + toward_mean(q, p)) / 2
        )
        return when(
            (n_counted > 0) & shares.isNotNull(),
            sqrt(greatest(total(terms, "double"), lit(0.0))),
        )

    return bind(
        counts,
        lambda counts: bind(
            total(counts), lambda n_counted: distance(counts, n_counted)
        ),
    )


def _excess_divergence_ratio(
    distance: Column, limit: float, n_counted: Column, min_counted: int, shares: Column
) -> Column:
    """The divergence that chance does not explain, as a share of what the limit allows.

    A sample of n from k classes has a divergence of about (k - 1) / (8 n ln 2) from its own source.
    """
    by_chance = try_divide(size(shares) - 1, 8 * math.log(2) * n_counted)
    unexplained = when(n_counted >= min_counted, distance * distance - 2 * by_chance)
    return greatest(unexplained, lit(0.0)) / limit**2


def count_duplicate_lines(text: Column) -> Column:
    """The number of lines with a word that equal an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return bind(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _find_duplicate_entries(
    entries: Column, same: Callable[[Column, Column], Column]
) -> Column:
    """The entries that are the same as a neighbour once sorted. Sorting keeps long texts from taking n² steps."""

    def kept(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, at: same(one, get(ordered, at - 1))
            | same(one, get(ordered, at + 1)),
        )

    return bind(sort_array(entries), kept)


def _window_hashes(words: Column) -> Column:
    """A hash of every window, made by joining the hashes of 1, 2 and 4 words with those that follow them."""

    def doubled(hashes: Column, span: int) -> Column:
        later = F.slice(hashes, span + 1, size(hashes))
        return zip_with(
            hashes,
            later,
            lambda first, second: first.bitwiseXOR(shiftleft(second, span)),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for span in (1, 2, 4):
        hashes = bind(hashes, partial(doubled, span=span))
    return F.slice(hashes, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))


def count_repeated_words(words: Column) -> Column:
    """The number of words inside windows that occur more than once. Hashes find suspects, and their words decide."""

    def covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return total(gaps)

    def spelled_out(suspect: Column) -> Column:
        start = suspect.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            shingle_at(words, start, REPEAT_WINDOW).alias("words"), start.alias("start")
        )

    def count(hashes: Column) -> Column:
        # Longs that cannot be null sort as primitives, several times faster than structs.
        numbered = transform(
            hashes, lambda value, start: shiftleft(coalesce(value, lit(0)), 32) + start
        )
        suspects = _find_duplicate_entries(
            numbered, lambda one, other: shiftright(one.bitwiseXOR(other), 32) == 0
        )
        repeated = _find_duplicate_entries(
            transform(suspects, spelled_out),
            lambda one, other: one["words"] == other["words"],
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(
            bind(sort_array(repeated["start"]), covered)
        )

    return bind(_window_hashes(words), count)


def _fit_char_distributions(
    docs: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """``char_shares`` per ``lang`` and, with a null ``lang``, overall: the median share of each class.

    Junk cannot move a median. Shares are rounded to thousandths, so that its state is a small table of counts.
    """
    text = col("text")
    counts = bind(
        _extract_special_chars(text), lambda marked: char_histogram(text, marked)
    )

    def thousandths(counts: Column) -> Column:
        rounded = transform(counts, lambda count: rint(1000.0 * count / total(counts)))
        return when(total(counts) >= min_chars, rounded)

    measured = docs.select("lang", bind(counts, thousandths).alias("shares"))
    medians = [
        F.median(col("shares")[at]) for at in range(len(SPECIAL_CHAR_CLASSES) + 3)
    ]
    typical = measured.rollup("lang").agg(
        array(*medians).alias("medians"),
        F.count("shares").alias("n_docs"),
        (grouping("lang") == 1).alias("overall"),
    )
    shares = transform(
        "medians", lambda median: try_divide(median, total(col("medians"), "double"))
    )
    usable = (col("overall") | isnotnull("lang")) & (col("n_docs") >= min_docs)
    return typical.filter(usable).select("lang", shares.alias("char_shares"))


def _fit_word_distributions(docs: DataFrame, n_common: int) -> DataFrame:
    """Per ``lang``, its ``common_words`` and the ``word_shares`` of these and of all others.

    Texts that only repeat a few words do not describe their language, and are left out.
    """
    texts = docs.filter(isnotnull("lang")).select(
        "lang", whitespace_tokens(col("text")).alias("words")
    )
    varied = when(5 * size(array_distinct("words")) >= size("words"), col("words"))
    short = when(length("word") <= MAX_COMMON_WORD_CHARS, col("word")).alias("word")
    counts = materialize(
        texts.select("lang", explode(varied).alias("word"))
        .groupBy("lang", short)
        .count()
    )
    ranked = counts.filter(col("word").rlike(r"^\p{L}+\z"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    common = ranked.withColumn("rank", rank).filter(col("rank") <= n_common)
    common = common.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    )
    common = common.join(
        counts.groupBy("lang").agg(F.sum("count").alias("n_words")), "lang"
    )
    histogram = concat("top.count", array(col("n_words") - total(col("top.count"))))
    shares = transform(histogram, lambda count: count / col("n_words"))
    return common.select(
        "lang", col("top.word").alias("common_words"), shares.alias("word_shares")
    )


def fit_language_profiles(
    docs: DataFrame, n_common: int = 16, min_docs: int = 10, min_chars: int = 100
) -> LanguageProfiles:
    """Learn what each ``lang`` looks like from all of ``docs``: a trusted corpus, or the one to be judged.

    A language needs ``min_docs`` documents of ``min_chars`` characters to get a reference. Documents
    with a null ``lang`` count only toward the overall one, and repeated rows count each time. Words
    are taken as written, and those of equal count in byte order.
    """
    docs = repartition_if_small(docs).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    overall = F.first(
        when(isnull("lang"), col("reference.char_shares")), ignorenulls=True
    )
    characters = _fit_char_distributions(docs, max(min_chars, 1), min_docs)
    references = characters.join(
        _fit_word_distributions(docs, n_common), "lang", "left"
    )
    references, measured = materialize_measured(
        references.select(
            "lang",
            struct("char_shares", "common_words", "word_shares").alias("reference"),
        ),
        overall=overall,
        name_bytes=F.sum(octet_length("lang")),
    )
    size_in_bytes = (measured["name_bytes"] or 0) + measured["n_rows"] * 150 * (
        n_common + 1
    )
    return LanguageProfiles(references, size_in_bytes, measured["overall"])


def _compute_metrics(
    text: Column, words: Column, char_shares: Column, reference: Column
) -> Column:
    def measure(marked: Column) -> Column:
        common = word_histogram(words, reference["common_words"])
        return struct(
            length(text).alias("n_chars"),
            size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            _count_matching(marked, "#*$%&|<>").alias("n_symbols"),
            count_duplicate_lines(text).alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
            jensen_shannon_distance(char_histogram(text, marked), char_shares).alias(
                "char_distance"
            ),
            jensen_shannon_distance(common, reference["word_shares"]).alias(
                "word_distance"
            ),
        )

    return bind(_extract_special_chars(text), measure)


def _apply_quality_rules(
    found: Column, char_shares: Column, word_shares: Column, rules: QualityRules
) -> Column:
    counts = {name: found[name].cast("long") for name in COUNT_COLUMNS}
    n_words = counts["n_words"]
    by_chars = found["char_distance"]
    by_words = found["word_distance"]
    base_failed = (n_words < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    used = _excess_divergence_ratio(
        by_chars,
        rules.max_char_distance,
        found["n_chars"],
        rules.min_chars_compared,
        char_shares,
    )
    used += _excess_divergence_ratio(
        by_words,
        rules.max_word_distance,
        n_words,
        rules.min_words_compared,
        word_shares,
    )
    return struct(
        *(count.alias(name) for name, count in counts.items()),
        base_failed.alias("base_failed"),
        (~base_failed & (used <= 1)).alias("kept"),
        by_chars.alias("char_distance"),
        by_words.alias("word_distance"),
    )


def evaluate_quality(
    docs: DataFrame, references: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's measures and verdict.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` marks short and repetitive texts. ``kept`` is false for those, and for texts whose
    ``char_distance`` or ``word_distance`` from their language's reference is too great.

    Null or empty text has counts of 0, null distances, and fails. A null or unknown ``lang`` is held
    against the overall character reference only; without any reference only the base rules apply.
    Rows are judged one by one, so repeated rows and null ids stay, and no rows give no rows. A value
    exactly at a limit passes. A very long text is measured whole, in n log n steps. Other columns stay
    unless they have the name of a result.
    """
    language = unique_column_name("language", docs)
    reference = unique_column_name("reference", docs)
    keyed = repartition_if_small(docs).withColumn(language, col("lang").cast("string"))
    by_language = references.by_language.toDF(language, reference)
    joined = lookup_join(
        keyed, by_language, references.size_in_bytes, language, "doc_id", "left"
    )
    own = col(reference)
    char_shares = coalesce(
        own["char_shares"], lit(references.char_shares).cast("array<double>")
    )
    measures = bind(
        whitespace_tokens(text_or_empty()),
        lambda words: _compute_metrics(text_or_empty(), words, char_shares, own),
    )
    verdict = bind(
        measures,
        lambda found: _apply_quality_rules(
            found, char_shares, own["word_shares"], rules
        ),
    )
    return append_fields(joined, verdict).drop(language, reference)
