"""Training, evaluating and saving document classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    inline,
    lit,
    pmod,
    row_number,
    zeroifnull,
)

from termweave.functions.text import length_label
from termweave.operators.analysis import Analyzer
from termweave.operators.learning.classification import (
    Classifier,
    accuracy,
    known_topics,
    log_loss,
    split_by_id,
    train,
)
from termweave.operators.statistics import union_by_name
from termweave.operators.tfidf import TfIdfModel, fit_transform
from termweave.operators.vectorizers import Hashing, Vocabulary
from termweave.session import run_concurrently
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize, scratch_scope
from termweave.sources.store import Store, publish, create_empty_draft

LENGTH_FEATURES = Hashing(1000)
TOPIC_REG_PARAM = 0.0001
INTERCEPT = "(intercept)"


def build_accuracy_report(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute the count, majority class share, accuracy and log loss of labelled documents per ``split``."""
    label_metrics = (
        predictions.filter(col(label_col).isNotNull())
        .groupBy("split", label_col)
        .agg(
            count("*").alias("n"),
            accuracy(label_col),
            log_loss("label_probability", 1e-15),
        )
    )
    weighted_means = [
        (F.sum(col(name) * col("n")) / F.sum("n")).alias(name)
        for name in ("accuracy", "log_loss")
    ]
    return label_metrics.groupBy("split").agg(
        F.sum("n").alias("n_docs"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
        *weighted_means,
    )


@scratch_scope()
def run_classifier(
    model: TfIdfModel,
    features: DataFrame,
    label_col: str,
    folder: str,
    penalty: float = 0.0,
) -> Store:
    """Train on the rows whose ``split`` is ``'train'`` and score all rows.

    Publishes the classifier with its TF-IDF ``model``, the ``predictions``, and their ``accuracy``.
    """
    classifier = train(features.filter(col("split") == "train"), label_col, penalty)
    predictions = classifier.predict(features).select(
        "doc_id",
        "split",
        label_col,
        "raw_scores",
        "probabilities",
        "prediction",
        "probability",
        classifier.probability_of(col(label_col)).alias("label_probability"),
    )
    outputs = {
        "model": model.to_dict(),
        "predictions": predictions,
        **classifier.outputs(),
    }
    draft = create_empty_draft(features.sparkSession, folder).replace(**outputs)
    return draft.replace(
        accuracy=build_accuracy_report(draft.table("predictions"), label_col)
    ).commit()


@scratch_scope()
def run_length_classifier(
    docs: DataFrame,
    folder: str,
    analyzer: Analyzer,
    threshold: int = 500,
    hold_out: bool = False,
) -> Store:
    """Train a classifier to predict whether a text is longer than ``threshold``, with an optional 20% holdout."""
    model, features = fit_transform(
        docs,
        analyzer,
        LENGTH_FEATURES,
        (length_label("text", threshold).alias("label"),),
    )
    split = split_by_id("label") if hold_out else lit("train")
    return run_classifier(model, features.withColumn("split", split), "label", folder)


def with_topics(features: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Add ``topic`` (null if unlabelled) and a ``split`` column that holds out 20% of labelled documents."""
    return features.join(known_topics(topic_labels), "doc_id", "left").withColumn(
        "split", split_by_id("topic")
    )


@scratch_scope()
def run_topic_classifier(
    docs: DataFrame,
    topic_labels: DataFrame,
    folder: str,
    analyzer: Analyzer,
    penalty: float = TOPIC_REG_PARAM,
) -> Store:
    """Train on hashed vectors and reader-assigned topics with a 20% holdout, then predict every document's topic."""
    model, features = fit_transform(docs, analyzer)
    return run_classifier(
        model, with_topics(features, topic_labels), "topic", folder, penalty
    )


@scratch_scope()
def train_topic_classifier(
    docs: DataFrame,
    topic_labels: DataFrame,
    folder: str,
    analyzer: Analyzer,
    penalty: float = TOPIC_REG_PARAM,
) -> Store:
    """Train on all labelled documents and publish only the classifier and its TF-IDF model, for scoring new pages."""
    model, features = fit_transform(docs, analyzer)
    classifier = train(with_topics(features, topic_labels), "topic", penalty)
    return publish(
        docs.sparkSession, folder, model=model.to_dict(), **classifier.outputs()
    )


@scratch_scope()
def select_topic_classifier(
    docs: DataFrame,
    topic_labels: DataFrame,
    folder: str,
    analyzer: Analyzer,
    widths: Sequence[int] = (1000, 20_000),
    penalties: Sequence[float] = (0.0001, 0.001),
    folds: int = 3,
) -> Store:
    """Cross-validate a grid of hash widths and penalties, then refit the best pair by log loss on all examples.

    Publishes that classifier and the ``trials``. Folds are assigned by document id, so runs are reproducible.
    """
    spark = docs.sparkSession
    fold = pmod("doc_id", folds)

    def build_dataset(width: int) -> tuple[TfIdfModel, DataFrame]:
        model, features = fit_transform(docs, analyzer, Hashing(width))
        labelled = features.join(known_topics(topic_labels), "doc_id")
        return model, materialize(labelled.select("doc_id", "topic", "vector"))

    datasets_by_width = dict(
        zip(widths, run_concurrently(spark, build_dataset, widths))
    )

    def predict_fold(trial: tuple[int, float, int]) -> DataFrame:
        width, penalty, validation_fold = trial
        examples = datasets_by_width[width][1]
        classifier = train(examples.filter(fold != validation_fold), "topic", penalty)
        predictions = classifier.predict(
            examples.filter(fold == validation_fold)
        ).select(
            lit(width).cast("long").alias("num_features"),
            lit(penalty).alias("penalty"),
            "topic",
            "prediction",
            classifier.probability_of(col("topic")).alias("label_probability"),
        )
        return materialize(predictions)

    predictions = union_by_name(
        run_concurrently(spark, predict_fold, product(widths, penalties, range(folds)))
    )
    # The unpartitioned window is safe because there is only one row per hyperparameter combination.
    loss_window = Window.orderBy(asc_nulls_last("log_loss"), "num_features", "penalty")
    trials = materialize(
        create_dataframe(
            spark,
            "num_features bigint, penalty double",
            *zip(*product(widths, penalties)),
        )
        .join(
            predictions.groupBy("num_features", "penalty").agg(
                count("*").alias("n_examples"),
                accuracy("topic"),
                log_loss("label_probability", 0.001),
            ),
            ["num_features", "penalty"],
            "left",
        )
        .withColumns(
            {
                "n_examples": zeroifnull("n_examples"),
                "is_best": row_number().over(loss_window) == 1,
            }
        )
    )
    best_trial = trials.filter("is_best").first()
    model, examples = datasets_by_width[best_trial.num_features]
    classifier = train(examples, "topic", best_trial.penalty)
    return publish(
        spark, folder, model=model.to_dict(), trials=trials, **classifier.outputs()
    )


def get_term_coefficients(
    spark: SparkSession, classifier: Classifier, vocabulary: Vocabulary
) -> DataFrame:
    """Return the ``coefficient`` per class (``label``) and vocabulary ``term``, with intercepts as a pseudo-term."""
    matrix, intercepts = classifier.coefficients(vocabulary.width)
    term_coefficients = np.column_stack([matrix, intercepts]).T.tolist()
    df = create_dataframe(
        spark,
        "term string, coefficient array<double>",
        [*vocabulary.terms, INTERCEPT],
        term_coefficients,
    )
    return df.select(
        "term",
        inline(arrays_zip(classifier.class_list().alias("label"), "coefficient")),
    )
