"""Exact corpus and vocabulary statistics. Inputs are tokenized DataFrames with a ``terms`` column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from termweave.functions.text import is_long_term
from termweave.functions.vectors import stored_indices
from termweave.operators.analysis import (
    Analyzer,
    explode_long_terms,
    explode_terms,
    is_first_document_row,
)
from termweave.operators.vectorizers import (
    Hashing,
    VocabularyLimits,
    vocabulary_sort_order,
    compute_term_frequencies,
)
from termweave.sources.files import estimate_num_partitions
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize, materialize_measured

# Target input size per task. Each task holds the distinct (group, term) pairs for this much input.
INPUT_BYTES_PER_TASK = 8 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def density() -> Column:
    """Return vocabulary size divided by document count (not the mean number of distinct terms in a document)."""
    return try_divide("vocabulary_size", "n_docs").alias("density")


def compute_vocabulary_stats(tokenized: DataFrame, *group: str) -> DataFrame:
    """Compute ``n_docs``, ``n_words``, ``n_terms``, ``vocabulary_size`` and ``density``, overall or per group.

    Shuffling by group and term avoids skew from large groups. Most (group, term) pairs are distinct,
    so map-side aggregation is skipped by repartitioning first. The partition count scales with the input size.
    """
    doc_stats = tokenized.select(
        *group, "n_words", "terms", array_size(array_compact("terms")).alias("n_terms")
    )
    exploded_terms = posexplode_outer(
        array_distinct(F.filter("terms", lambda term: is_long_term(term)))
    )
    occurrences = doc_stats.select(
        *group, "n_words", "n_terms", exploded_terms.alias("position", "term")
    )
    first_row_cols = [
        when(is_first_document_row(), value)
        for value in (lit(True), col("n_words"), col("n_terms"))
    ]
    occurrences = occurrences.select(*group, "term", *first_row_cols).toDF(
        *group, "term", "opens", "n_words", "n_terms"
    )
    if group:
        occurrences = occurrences.repartition(
            estimate_num_partitions(tokenized, INPUT_BYTES_PER_TASK), *group, "term"
        )
    stats = occurrences.groupBy(*group).agg(
        count("opens").alias("n_docs"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_words", "n_terms")),
        count_distinct("term").alias("vocabulary_size"),
    )
    return stats.select("*", density())


def compare_tokenizers(docs: DataFrame, analyzers: Sequence[Analyzer]) -> DataFrame:
    """Tokenize raw documents and return ``vocabulary_size`` and those terms' ``n_occurrences`` per ``tokenizer``."""
    terms_by_analyzer = posexplode(
        array(*(analyzer.terms("text") for analyzer in analyzers))
    ).alias("number", "terms")
    per_tokenizer = explode_long_terms(
        docs.select(terms_by_analyzer), "number"
    ).groupBy("number")
    stats = per_tokenizer.agg(
        count_distinct("term").alias("vocabulary_size"),
        count("*").alias("n_occurrences"),
    )
    names = [analyzer.tokenizer for analyzer in analyzers]
    tokenizers = create_dataframe(
        docs.sparkSession, "number int, tokenizer string", range(len(names)), names
    )
    return tokenizers.join(stats, "number", "left").drop("number").fillna(0)


def compare_hash_widths(tokenized: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute the collision count and mean number of occupied buckets per document for each hash width."""
    tokenized, metrics = materialize_measured(tokenized.select("terms"))
    term_stats = explode_terms(tokenized).agg(
        count_distinct("term").alias("distinct_terms")
    )
    bucket_stats = [
        Hashing(width)
        .count(tokenized)
        .select(explode(stored_indices("counts")).alias("bucket"))
        .agg(
            lit(width).alias("width"),
            count_distinct("bucket").alias("occupied"),
            count("*").alias("filled"),
        )
        for width in widths
    ]
    return (
        union_by_name(
            [term_stats.withColumn("width", explode(lit(list(widths)))), *bucket_stats]
        )
        .groupBy(col("width").cast("long").alias("num_features"))
        .agg(
            F.max("distinct_terms").alias("distinct_terms"),
            F.max("occupied").alias("occupied_buckets"),
            (F.max("distinct_terms") - F.max("occupied")).alias("collisions"),
            try_divide(F.max("filled"), lit(metrics["n_rows"])).alias(
                "mean_doc_buckets"
            ),
        )
    )


def describe_buckets(tokenized: DataFrame, hashing: Hashing) -> DataFrame:
    """Return term counts, the most frequent term and its share of occurrences for each occupied bucket."""
    term_counts = hashing.with_bucket(
        explode_terms(tokenized).groupBy("term").agg(count("*").alias("occurrences"))
    )
    return term_counts.groupBy("feature_index").agg(
        count("*").alias("distinct_terms"),
        F.sum("occurrences").alias("term_count"),
        F.min(struct(-col("occurrences"), "term"))["term"].alias("top_term"),
        (F.max("occurrences") / F.sum("occurrences")).alias("top_share"),
    )


def _build_indexed_vocabulary(
    frequencies: DataFrame, n_docs: int, limits: VocabularyLimits
) -> DataFrame:
    # The unpartitioned window is safe because it only covers the selected terms.
    feature_index = (
        (row_number().over(Window.orderBy(*vocabulary_sort_order())) - 1)
        .cast("long")
        .alias("feature_index")
    )
    idf = log((n_docs + 1) / (col("doc_freq") + 1)).alias("idf")
    return limits.select(frequencies, n_docs).select(
        "term", feature_index, "term_count", "doc_freq", idf
    )


def list_vocabulary(tokenized: DataFrame, limits: VocabularyLimits) -> DataFrame:
    """Return the terms a fit would select, with ``feature_index``, ``term_count``, ``doc_freq`` and ``idf``."""
    return _build_indexed_vocabulary(
        compute_term_frequencies(tokenized), tokenized.count(), limits
    )


def compare_vocabularies(
    corpus: DataFrame, removed: DataFrame, added: DataFrame, limits: VocabularyLimits
) -> DataFrame:
    """Return each term's ``old_index`` and ``new_index``, before and after removing and adding documents.

    The new frequencies are computed by applying deltas to the old ones, so the corpus is read once.
    """
    sum_cols = ("term_count", "doc_freq")
    old_freqs = materialize(compute_term_frequencies(corpus))
    n_old_docs = corpus.count()
    removal_deltas = compute_term_frequencies(removed).withColumns(
        {name: -col(name) for name in sum_cols}
    )
    new_freqs = (
        union_by_name([old_freqs, removal_deltas, compute_term_frequencies(added)])
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    old_vocab = _build_indexed_vocabulary(old_freqs, n_old_docs, limits)
    new_vocab = _build_indexed_vocabulary(
        new_freqs.filter(col("doc_freq") > 0),
        n_old_docs - removed.count() + added.count(),
        limits,
    )
    return old_vocab.select("term", col("feature_index").alias("old_index")).join(
        new_vocab.select("term", col("feature_index").alias("new_index")),
        "term",
        "full",
    )


def measure_retention(
    tokenized: DataFrame, candidates: Sequence[VocabularyLimits]
) -> DataFrame:
    """Compute the share of distinct terms (``retention``) and occurrences (``coverage``) each vocabulary retains."""
    n_docs = tokenized.count()
    frequencies, metrics = materialize_measured(
        compute_term_frequencies(tokenized),
        long_terms=count(when(is_long_term("term"), 1)),
        occurrences=F.sum("term_count"),
    )
    return union_by_name(
        limits.select(frequencies, n_docs).agg(
            lit(limits.max_terms).cast("long").alias("max_terms"),
            count("*").alias("kept_terms"),
            lit(metrics["long_terms"]).cast("long").alias("vocabulary_size"),
            try_divide(count("*"), lit(metrics["long_terms"])).alias("retention"),
            try_divide(
                zeroifnull(F.sum("term_count")), lit(metrics["occurrences"] or 0)
            ).alias("coverage"),
        )
        for limits in candidates
    )


def explain_vocabulary(tokenized: DataFrame, limits: VocabularyLimits) -> DataFrame:
    """Return every term with its frequencies and a ``status`` explaining why it is kept or dropped."""
    n_docs = tokenized.count()
    frequencies = materialize(compute_term_frequencies(tokenized))
    sort_key = struct((-col("term_count")).alias("rarity"), "term")
    cutoff = limits.select(frequencies, n_docs).agg(F.max(sort_key)).first()[0]
    is_kept = (
        sort_key <= struct(lit(cutoff.rarity).cast("long"), lit(cutoff.term))
        if cutoff
        else lit(False)
    )
    status = (
        when(limits.too_rare(), "too_rare")
        .when(limits.too_common(n_docs), "too_common")
        .when(is_kept, "kept")
        .otherwise("over_cap")
    )
    return frequencies.withColumn("status", status)


def compute_vocabulary_growth(tokenized: DataFrame) -> DataFrame:
    """Count documents and first-seen terms per ``crawl_day``, with running totals of both."""
    dated_docs = tokenized.filter(col("crawled_at").isNotNull()).withColumn(
        "crawl_day", to_date("crawled_at")
    )
    first_seen = (
        explode_long_terms(dated_docs, "crawl_day")
        .groupBy("term")
        .agg(F.min("crawl_day").alias("crawl_day"))
    )
    daily_counts = (
        union_by_name([dated_docs.select("crawl_day", "doc_id"), first_seen])
        .groupBy("crawl_day")
        .agg(count("doc_id").alias("n_docs"), count("term").alias("new_terms"))
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    cumulative_window = Window.orderBy("crawl_day")
    totals = {
        "total_docs": F.sum("n_docs").over(cumulative_window),
        "vocabulary_size": F.sum("new_terms").over(cumulative_window),
    }
    return daily_counts.withColumns(totals).withColumn(
        "density", col("vocabulary_size") / col("total_docs")
    )
