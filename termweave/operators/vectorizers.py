"""Vectorizers that convert terms to sparse count vectors using feature hashing or a learned vocabulary."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    desc,
    explode,
    floor,
    log2,
    posexplode,
    when,
    zeroifnull,
)

from termweave.functions.vectors import stored_indices
from termweave.operators.joins import lookup_join
from termweave.sources.literals import create_dataframe

DEFAULT_NUM_FEATURES = 20_000
# The feature count is capped because a model holds one weight per feature and is sent to every task.
MAX_NUM_FEATURES = 1 << 22


def _validate_num_features(num_features: int) -> None:
    if not 0 < num_features <= MAX_NUM_FEATURES:
        raise ValueError(
            f"the number of features must be between 1 and {MAX_NUM_FEATURES}, not {num_features}"
        )


@dataclass(frozen=True)
class Hashing:
    """Maps terms to hash buckets (MurmurHash3, as in MLlib's ``HashingTF``), summing the counts of colliding terms."""

    width: int = DEFAULT_NUM_FEATURES

    def __post_init__(self) -> None:
        _validate_num_features(self.width)

    def stage(self) -> HashingTF:
        return HashingTF(numFeatures=self.width, inputCol="terms", outputCol="counts")

    def count(self, docs: DataFrame) -> DataFrame:
        """Add the ``counts`` vector of each row's ``terms``."""
        return self.stage().transform(docs)

    def with_bucket(
        self, df: DataFrame, output_col: str = "feature_index"
    ) -> DataFrame:
        """Add the hash bucket index of each row's ``term``."""
        count_vectors = self.count(df.withColumn("terms", array("term")))
        return count_vectors.select(
            *df.columns, stored_indices("counts")[0].cast("long").alias(output_col)
        )


@dataclass(frozen=True)
class Vocabulary:
    """Maps each term to its index in ``terms``, ignoring out-of-vocabulary terms."""

    terms: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.terms)

    def stage(self) -> CountVectorizerModel:
        # ``from_vocabulary`` rejects an empty list and makes one JVM call per term, so pass all terms in one call.
        jvm = SparkSession.active()._jvm
        string_array_class = jvm.java.lang.Class.forName("[Ljava.lang.String;")
        java_terms = jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(
            json.dumps(self.terms), string_array_class
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(
                "vocabulary", java_terms
            )
        )
        return vectorizer.setInputCol("terms").setOutputCol("counts")

    def count(self, docs: DataFrame) -> DataFrame:
        """Add the ``counts`` vector of each row's ``terms``."""
        # Clear the per-feature column metadata, which would bloat every downstream query plan.
        return self.stage().transform(docs).withMetadata("counts", {})

    def with_term(self, df: DataFrame) -> DataFrame:
        """Add the ``term`` for each row's ``feature_index``."""
        size_in_bytes = sum(len(term.encode()) + 32 for term in self.terms)
        return lookup_join(
            df,
            self.table(df.sparkSession),
            size_in_bytes,
            "feature_index",
            df.columns[0],
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return create_dataframe(
            spark, "feature_index bigint, term string", range(self.width), self.terms
        )


@dataclass(frozen=True)
class VocabularyLimits:
    """Limits a learned vocabulary to the most frequent terms within the document frequency bounds."""

    max_terms: int = DEFAULT_NUM_FEATURES
    min_docs: int = 2
    max_doc_share: float = 0.95

    def __post_init__(self) -> None:
        _validate_num_features(self.max_terms)

    def too_rare(self) -> Column:
        return col("doc_freq") < self.min_docs

    def too_common(self, n_docs: int) -> Column:
        return col("doc_freq") > math.floor(Fraction(str(self.max_doc_share)) * n_docs)

    def select(self, frequencies: DataFrame, n_docs: int) -> DataFrame:
        """Return the rows of :func:`compute_term_frequencies` that satisfy the limits, in feature order.

        Terms are prefiltered using a log2 histogram (at most 64 rows) that gives a lower bound on the last selected
        term's count. Otherwise, every partition would send its top ``max_terms`` rows to a single merge task.
        """
        eligible = frequencies.filter(~self.too_rare() & ~self.too_common(n_docs))
        log2_bin = floor(log2("term_count"))
        cumulative_count = F.sum("count").over(Window.orderBy(desc("level")))
        histogram = (
            eligible.groupBy(log2_bin.alias("level"))
            .count()
            .withColumn("from_top", cumulative_count)
        )
        cutoff_bin = histogram.agg(
            zeroifnull(F.max(when(col("from_top") >= self.max_terms, col("level"))))
        )
        return (
            eligible.filter(log2_bin >= cutoff_bin.scalar())
            .orderBy(*vocabulary_sort_order())
            .limit(self.max_terms)
        )


def vocabulary_sort_order() -> list[Column]:
    """Order by descending term count, breaking ties by byte order so the vocabulary is independent of partitioning."""
    return [desc("term_count"), asc("term")]


def compute_term_frequencies(docs: DataFrame) -> DataFrame:
    """Compute the total count (``term_count``) and document frequency (``doc_freq``) of each ``term``.

    A document's terms and its distinct terms are exploded in one pass, so both sums are partially
    aggregated before a single shuffle.
    """
    term_arrays = docs.select(
        posexplode(array("terms", array_distinct("terms"))).alias(
            "is_distinct", "terms"
        )
    )
    return (
        term_arrays.select("is_distinct", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.sum(1 - col("is_distinct")).alias("term_count"),
            F.sum("is_distinct").alias("doc_freq"),
        )
    )
