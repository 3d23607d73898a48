"""Tune document frequency bounds by cross-validating the full text classification pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import mean

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, collect_set, count, pmod

from termweave.functions.vectors import l2_norm
from termweave.operators.analysis import Analyzer
from termweave.operators.learning.classification import accuracy, known_topics
from termweave.operators.learning.stages import text_classifier
from termweave.operators.vectorizers import DEFAULT_NUM_FEATURES, VocabularyLimits
from termweave.session import run_concurrently
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize_measured, scratch_scope
from termweave.sources.store import Store, create_empty_draft
from termweave.sources.tables import read_stop_words, read_table

DocFreqBounds = tuple[int, float]
CANDIDATE_DOC_FREQ_BOUNDS = ((2, 0.95), (5, 0.5))
_REPORT_SCHEMA = "min_df long, max_df double, fold long, kept_terms long, n_test long, mean_raw_norm double, accuracy double"


def load_text_model(store: Store) -> PipelineModel:
    """Load the saved pipeline model, which predicts topics for any DataFrame with a ``text`` column."""
    return PipelineModel.load(store.paths("text_model")[0])


@scratch_scope()
def tune_text_model(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    max_terms: int = DEFAULT_NUM_FEATURES,
    bounds: Sequence[DocFreqBounds] = CANDIDATE_DOC_FREQ_BOUNDS,
    num_folds: int = 3,
) -> Store:
    """Publish the ``report``, the best ``text_model`` refitted on all examples, and its ``predictions`` for all pages.

    ``bounds`` holds (minimum document count, maximum document fraction) pairs for vocabulary terms.
    Each trial fits every stage on the training folds only, to avoid leakage from the validation fold.
    Folds are assigned by document id. The earliest bounds are chosen on an accuracy tie or if no trials run.
    """
    pages = read_table(spark, data_dir, "web_docs").select("doc_id", "text")
    labelled = pages.join(
        known_topics(read_table(spark, data_dir, "topic_labels")), "doc_id"
    )
    labelled = labelled.withColumn("fold", pmod("doc_id", num_folds))
    pipeline = text_classifier(
        Analyzer(read_stop_words(spark, data_dir)), VocabularyLimits(max_terms)
    )
    extractor, vectorizer, _ = pipeline.getStages()
    # The first stage needs no fitting, so its output can be reused across all fits.
    tokenized = extractor.transform(labelled).select("doc_id", "topic", "fold", "terms")
    examples, stats = materialize_measured(tokenized, folds=collect_set("fold"))

    def build_param_map(candidate: DocFreqBounds) -> dict:
        return dict(zip((vectorizer.min_docs, vectorizer.max_doc_share), candidate))

    def run_trial(trial: tuple[DocFreqBounds, int]) -> tuple:
        candidate, fold = trial
        pipeline_model = pipeline.fit(
            examples.filter(col("fold") != fold), build_param_map(candidate)
        )
        fold_predictions = pipeline_model.transform(
            examples.filter(col("fold") == fold)
        )
        metrics = fold_predictions.agg(
            count("*"), avg(l2_norm("weights")), accuracy("topic")
        ).first()
        return *candidate, fold, pipeline_model.stages[1].model.space.width, *metrics

    trials = run_concurrently(
        spark,
        run_trial,
        product(bounds, stats["folds"] if len(stats["folds"]) > 1 else []),
    )
    best_bounds = max(
        bounds,
        key=lambda candidate: mean(
            [trial[-1] for trial in trials if trial[:2] == tuple(candidate)] or [0]
        ),
    )
    report = create_dataframe(spark, _REPORT_SCHEMA, *zip(*trials))
    draft = create_empty_draft(spark, output_folder).replace(
        report=report, text_model=pipeline.fit(examples, build_param_map(best_bounds))
    )
    predictions = (
        load_text_model(draft)
        .transform(pages)
        .select("doc_id", "prediction", "confidence")
    )
    return (
        draft.replace(predictions=predictions)
        .note(best_bounds=list(best_bounds))
        .commit()
    )
