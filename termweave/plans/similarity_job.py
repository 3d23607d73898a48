"""Main pipeline: read JSON Lines shards, compute TF-IDF vectors, and report statistics and similar documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from termweave.operators.analysis import Analyzer
from termweave.operators.tfidf import fit_transform
from termweave.operators.vectorizers import Hashing, VocabularyLimits
from termweave.plans.reports import (
    build_sample_report,
    build_similarity_report,
    build_statistics_report,
)
from termweave.session import run_concurrently
from termweave.sources.scratch import scratch_scope
from termweave.sources.shards import read_shards
from termweave.sources.store import Store, publish


def _with_retention(
    statistics: DataFrame, space: Hashing | VocabularyLimits
) -> DataFrame:
    """For a learned vocabulary, add the number of retained terms and the retention ratio."""
    if isinstance(space, Hashing):
        return statistics
    retention = try_divide("dimensions", "vocabulary_size")
    return statistics.withColumns(
        {"kept_terms": col("dimensions"), "retention": retention}
    )


@scratch_scope()
def run_similarity_job(
    spark: SparkSession,
    shard_folder: str,
    output_folder: str,
    query_id: int = 0,
    k: int = 10,
    max_docs: int | None = None,
    analyzer: Analyzer | None = None,
    space: Hashing | VocabularyLimits = Hashing(),
) -> Store:
    """Fit the TF-IDF model once and publish ``statistics``, ``samples``, ``similar`` and ``quarantine``.

    Document ids start at 0 in shard and line order. For trial runs, ``max_docs`` limits the corpus
    before fitting, and shards beyond the limit are not read. An empty corpus, an empty vocabulary or
    an unknown ``query_id`` raises ``ValueError`` and leaves the output folder unchanged.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    shards = read_shards(spark, shard_folder, max_docs)
    docs = shards.documents
    model, features = fit_transform(
        docs, analyzer or Analyzer.english(), space, keep=("terms",)
    )
    if model.n_docs == 0:
        raise ValueError(f"the corpus in {shard_folder} is empty")
    if model.space.width == 0:
        raise ValueError(
            f"the vocabulary is empty: no term of the {model.n_docs} documents is within {space}"
        )

    report_builders = {
        "statistics": lambda: _with_retention(
            build_statistics_report(model, features), space
        ),
        "samples": lambda: build_sample_report(model, docs),
        "similar": lambda: build_similarity_report(docs, features, query_id, k),
    }
    reports = dict(
        zip(
            report_builders,
            run_concurrently(spark, lambda build: build(), report_builders.values()),
        )
    )
    return publish(spark, output_folder, **reports, quarantine=shards.quarantine)
