"""Tests for the trained classifiers, using a reference gradient descent implementation and held-out documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.types import StructType

from termweave.cli import main
from termweave.operators.analysis import Analyzer
from termweave.operators.learning.stages import text_classifier
from termweave.plans.classifier_jobs import select_topic_classifier
from termweave.plans.text_model_tuning import load_text_model
from termweave.queries import learning, streams
from termweave.queries.features_sql import HASHED_WEIGHTS, VOCABULARY_WEIGHTS
from termweave.queries.sql_fragments import (
    PAGE_TOKENS,
    TOPICS,
    hashed_feature_ctes,
    build_query,
    weights,
)
from termweave.queries.streams_sql import FEED_WEIGHTS
from termweave.queries.text_sql import TERM_LISTS
from termweave.queries.vocabulary_sql import LEARNED_VOCABULARY
from termweave.sources.literals import create_dataframe
from termweave.sources.store import open_store
from termweave.sources.tables import read_table
from tests.crawls import write_crawl
from tests.support import assert_same_rows, load_dense_weights, run_sql, normalize_rows

NARROW_WEIGHTS_SQL = build_query(
    PAGE_TOKENS,
    hashed_feature_ctes("page", "page", 1000),
    weights("page", "page"),
    "SELECT id AS doc_id, feature AS feature_index, weight FROM page_weights",
)


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def regularized_log_loss(vectors, labels, coefficients, intercepts, penalty):
    probs = softmax(vectors @ coefficients + intercepts)[np.arange(len(labels)), labels]
    return -np.log(probs).mean() + penalty / 2 * (coefficients**2).sum()


def run_gradient_descent(vectors, labels, penalty, steps=2000):
    """Run accelerated gradient descent, representing the coefficients as a linear combination of the examples."""
    targets = np.eye(labels.max() + 1)[labels]
    gram = vectors @ vectors.T
    current = lookahead = np.zeros((len(vectors) + 1, targets.shape[1]))
    for step in range(steps):
        errors = (softmax(gram @ lookahead[:-1] + lookahead[-1]) - targets) / len(
            vectors
        )
        previous = current
        current = lookahead - 1.5 * np.vstack(
            [errors + penalty * lookahead[:-1], errors.sum(axis=0)]
        )
        lookahead = current + step / (step + 3) * (current - previous)
    return vectors.T @ current[:-1], current[-1]


def load_labelled_examples(weights_sql, data_dir):
    ids, vectors, _ = load_dense_weights(weights_sql, data_dir)
    topic_by_doc = dict(run_sql(TOPICS, data_dir)[1])
    labelled_indices = [i for i, doc_id in enumerate(ids) if doc_id in topic_by_doc]
    topics, labels = np.unique(
        [topic_by_doc[ids[i]] for i in labelled_indices], return_inverse=True
    )
    return np.array(ids)[labelled_indices], vectors[labelled_indices], topics, labels


def min_binary_log_loss(vectors, labels):
    """Return the lowest unregularized log loss once Newton's method has converged or separated the classes."""
    design = np.column_stack([vectors, np.ones(len(vectors))])
    margins, min_loss = np.zeros(len(design)), np.inf
    for _ in range(12):
        probs = 0.5 + 0.5 * np.tanh(margins / 2)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-8 * np.eye(
            design.shape[1]
        )
        margins += design @ np.linalg.solve(hessian, design.T @ (labels - probs))
        min_loss = min(
            min_loss, np.logaddexp(0, np.where(labels, -margins, margins)).mean()
        )
    return min_loss


def load_length_examples(data_dir):
    ids, vectors, _ = load_dense_weights(NARROW_WEIGHTS_SQL, data_dir)
    labels = run_sql(
        "SELECT coalesce(length(text), 0) > 500 FROM web_docs ORDER BY doc_id", data_dir
    )[1]
    return np.array(ids), vectors, np.array(labels, dtype=int).ravel()


def test_length_classifier_minimizes_log_loss(spark, sample_crawl):
    ids, vectors, labels = load_length_examples(sample_crawl)
    rows = sorted(learning.length_classifier_job(spark, sample_crawl).collect())
    assert [(row.doc_id, row.label) for row in rows] == list(zip(ids, labels))
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    loss = -np.log(
        [row.probability if row.label else 1 - row.probability for row in rows]
    ).mean()
    assert loss <= min_binary_log_loss(vectors, labels) + 0.01


def test_length_classifier_reports_train_and_test_metrics(spark, sample_crawl):
    ids, vectors, labels = load_length_examples(sample_crawl)
    report = {
        row.split: row
        for row in learning.length_classifier_accuracy(spark, sample_crawl).collect()
    }
    split_masks = {"test": ids % 5 == 0, "train": ids % 5 != 0}
    for split, mask in split_masks.items():
        positive_rate = labels[mask].mean()
        assert report[split][1:4] == (
            mask.sum(),
            labels[mask].sum(),
            pytest.approx(max(positive_rate, 1 - positive_rate)),
        )
        assert report[split].accuracy > report[split].majority_share
    assert (
        report["train"].log_loss
        <= min_binary_log_loss(
            vectors[split_masks["train"]], labels[split_masks["train"]]
        )
        + 0.01
    )


def test_topic_classifier_beats_majority_baseline_on_held_out_pages(
    spark, sample_crawl
):
    rows = learning.topic_classifier(spark, sample_crawl).collect()
    assert_same_rows(
        [row[:1] for row in rows],
        run_sql("SELECT doc_id FROM web_docs", sample_crawl)[1],
    )
    majority_topic = Counter(
        row.topic for row in rows if row.split == "train"
    ).most_common(1)[0][0]
    held_out = [row for row in rows if row.split == "test"]
    assert all(row.doc_id % 5 == 0 and row.topic for row in held_out)
    assert (
        np.mean(
            [
                (row.prediction == row.topic) - (majority_topic == row.topic)
                for row in held_out
            ]
        )
        >= 0.2
    )


def test_confusion_matrix_covers_held_out_pages(spark, awkward_crawl):
    held_out_sql = (
        f"SELECT topic FROM ({TOPICS}) JOIN web_docs ON doc_id = id WHERE id % 5 = 0"
    )
    expected = Counter(topic for topic, in run_sql(held_out_sql, awkward_crawl)[1])
    rows = learning.topic_confusion(spark, awkward_crawl).collect()
    assert sum(row.n_docs for row in rows) == expected.total()
    for row in rows:
        assert row.share_of_topic == row.n_docs / expected[row.topic]
        assert row.share_of_prediction == row.n_docs / sum(
            r.n_docs for r in rows if r.prediction == row.prediction
        )


def test_term_weights_minimize_regularized_loss(spark, sample_crawl):
    _, vectors, topics, labels = load_labelled_examples(
        VOCABULARY_WEIGHTS, sample_crawl
    )
    terms = [
        row[0]
        for row in run_sql(
            f"{LEARNED_VOCABULARY} ORDER BY feature_index", sample_crawl
        )[1]
    ]
    coefficients = {
        row[:2]: row.coefficient
        for row in learning.classifier_term_weights(spark, sample_crawl).collect()
    }
    weight_matrix = np.array(
        [
            [coefficients[topic, term] for topic in topics]
            for term in [*terms, "(intercept)"]
        ]
    )
    assert len(coefficients) == weight_matrix.size
    min_loss = regularized_log_loss(
        vectors, labels, *run_gradient_descent(vectors, labels, 0.0001), 0.0001
    )
    assert (
        regularized_log_loss(
            vectors, labels, weight_matrix[:-1], weight_matrix[-1], 0.0001
        )
        <= min_loss + 0.002
    )


def test_cross_validation_matches_reference(spark, sample_crawl):
    trials = learning.classifier_model_selection(spark, sample_crawl).collect()
    assert len(trials) == 4
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda trial: trial.log_loss)
    ]
    examples = {1000: NARROW_WEIGHTS_SQL, 20_000: HASHED_WEIGHTS}
    examples = {
        num_features: load_labelled_examples(sql, sample_crawl)
        for num_features, sql in examples.items()
    }
    for trial in trials:
        ids, vectors, topics, labels = examples[trial.num_features]
        probs = np.zeros((len(ids), len(topics)))
        for test_mask in (ids % 3 == fold for fold in range(3)):
            coefficients, intercepts = run_gradient_descent(
                vectors[~test_mask], labels[~test_mask], trial.penalty, steps=800
            )
            probs[test_mask] = softmax(vectors[test_mask] @ coefficients + intercepts)
        loss = -np.log(np.maximum(probs[np.arange(len(ids)), labels], 0.001)).mean()
        assert trial.n_examples == len(ids)
        assert trial.accuracy == pytest.approx(
            (probs.argmax(axis=1) == labels).mean(), abs=0.015
        )
        assert trial.log_loss == pytest.approx(loss, abs=0.015)


def test_streaming_topic_predictions_mostly_match_nearest_centroid(spark, sample_crawl):
    _, vectors, topics, labels = load_labelled_examples(HASHED_WEIGHTS, sample_crawl)
    centroids = normalize_rows(
        np.array([vectors[labels == label].sum(axis=0) for label in range(len(topics))])
    )
    weights_by_feature = dict(
        zip(load_dense_weights(HASHED_WEIGHTS, sample_crawl)[2], centroids.T)
    )
    pages = run_sql(
        "SELECT DISTINCT change_id, doc_id FROM doc_feed WHERE NOT is_deleted",
        sample_crawl,
    )[1]
    scores = {change_id: np.zeros(len(topics)) for change_id, _ in pages}
    for change_id, _, feature, weight in run_sql(FEED_WEIGHTS, sample_crawl)[1]:
        scores[change_id] += weight * weights_by_feature.get(feature, 0)
    rows = streams.stream_topic_scoring(spark, sample_crawl).collect()
    assert_same_rows([row[:2] for row in rows], pages)
    assert (
        np.mean(
            [row.prediction == topics[scores[row.change_id].argmax()] for row in rows]
        )
        >= 0.5
    )


def make_examples_df(spark, *rows):
    schema = StructType().add("label", "string").add("vector", VectorUDT())
    return spark.createDataFrame(
        [(label, Vectors.sparse(3, weights)) for label, weights in rows], schema
    )


def test_tuning_refits_vocabulary_weights_and_classifier_in_every_fold(
    spark, sample_crawl
):
    term_counts_by_doc = {
        doc_id: Counter(terms)
        for doc_id, terms, *_ in run_sql(TERM_LISTS, sample_crawl)[1]
    }
    ids, _, _, labels = load_labelled_examples(NARROW_WEIGHTS_SQL, sample_crawl)
    trials = learning.text_model_tuning_job(spark, sample_crawl).collect()
    expected_params = [
        (*bounds, fold) for bounds in ((2, 0.95), (5, 0.5)) for fold in range(3)
    ]
    assert sorted(trial[:3] for trial in trials) == expected_params
    for trial in trials:
        test_mask = ids % 3 == trial.fold
        doc_freq = Counter(
            term for doc_id in ids[~test_mask] for term in term_counts_by_doc[doc_id]
        )
        vocabulary = [
            term
            for term, count in doc_freq.items()
            if trial.min_df <= count <= trial.max_df * (~test_mask).sum()
        ]
        idf = np.log(
            ((~test_mask).sum() + 1)
            / np.array([doc_freq[term] + 1 for term in vocabulary])
        )
        tfidf = (
            np.array(
                [
                    [term_counts_by_doc[doc_id][term] for term in vocabulary]
                    for doc_id in ids
                ]
            )
            * idf
        )
        coefficients, intercepts = run_gradient_descent(
            normalize_rows(tfidf[~test_mask]), labels[~test_mask], 0.0001, steps=800
        )
        is_correct = (
            normalize_rows(tfidf[test_mask]) @ coefficients + intercepts
        ).argmax(axis=1) == labels[test_mask]
        assert trial[3:6] == (
            len(vocabulary),
            test_mask.sum(),
            pytest.approx(np.linalg.norm(tfidf[test_mask], axis=1).mean()),
        )
        assert trial.accuracy == pytest.approx(is_correct.mean(), abs=0.015)


def test_tuned_pipeline_is_saved_as_single_model_accepting_raw_text(spark, tmp_path):
    topics = dict(enumerate(["music", "sports", None, "sports"] * 9))
    pages = [
        (doc_id, None, None, None, topic and f"the {topic} page")
        for doc_id, topic in topics.items()
    ]
    crawl = write_crawl(
        tmp_path / "crawl", web_docs=pages, topic_labels=list(topics.items())
    )
    assert (
        main(
            [
                "tune",
                crawl,
                f"{tmp_path}/out",
                "--bounds",
                "500",
                "1",
                "--bounds",
                "2",
                "0.9",
            ]
        )
        == 0
    )
    store = open_store(spark, f"{tmp_path}/out")
    texts = create_dataframe(spark, "text string", ["The MUSIC", "sports", None])
    predictions = [
        row.prediction for row in load_text_model(store).transform(texts).collect()
    ]
    assert (
        store.notes["best_bounds"] == [2, 0.9]
        and store.table("predictions").dropna().count() == 36
    )
    assert predictions[:2] == ["music", "sports"] and predictions[2] is not None


def test_unfitted_pipeline_works_with_cross_validator(spark):
    examples = create_dataframe(
        spark,
        "text string, label double",
        ["sweet jam", "salt fish"] * 10,
        [0.0, 1.0] * 10,
    )
    pipeline = text_classifier(Analyzer(), label="label", penalty=0.01)
    param_grid = [{pipeline.getStages()[1].min_docs: min_docs} for min_docs in (1, 100)]
    evaluator = MulticlassClassificationEvaluator()
    cross_validator = CrossValidator(
        estimator=pipeline, estimatorParamMaps=param_grid, evaluator=evaluator, seed=1
    )
    scores = cross_validator.setNumFolds(2).fit(examples).avgMetrics
    assert scores[0] == 1 > scores[1]
