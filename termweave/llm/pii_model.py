"""Gradient-boosted trees that score candidate spans, with calibrated probabilities and a threshold per kind."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    desc,
    get,
    lead,
    size,
    struct,
)

from termweave.llm.columns import bounded_sample, text_or_empty
from termweave.llm.pii_candidates import Span, candidate_spans, span_features
from termweave.sources.scratch import (
    cached,
    materialize,
    create_scratch_path,
    scratch_scope,
)

TRAINING_TASKS = 2


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as arrays indexed by node id. Leaves have a ``feature`` of -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(features), np.int64)
        while len(active_rows := np.flatnonzero(self.feature[nodes] >= 0)):
            active_nodes = nodes[active_rows]
            goes_left = (
                features[active_rows, self.feature[active_nodes]]
                <= self.threshold[active_nodes]
            )
            nodes[active_rows] = np.where(
                goes_left, self.left[active_nodes], self.right[active_nodes]
            )
        return self.value[nodes]


@dataclass(frozen=True)
class SpanModel:
    """A span classifier small enough for a task closure, so documents are scanned, scored and redacted in one pass."""

    trees: list[Tree]
    margins: np.ndarray
    calibrated: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.interp(
            sum(tree.predict(features) for tree in self.trees),
            self.margins,
            self.calibrated,
        )

    def threshold(self, kind: str) -> float:
        """Return the redaction threshold, defaulting to 0.5 for kinds missing from the examples."""
        return self.thresholds.get(kind, 0.5)


def export_trees(spark: SparkSession, gbt_model: GBTClassificationModel) -> list[Tree]:
    """Extract an MLlib model's weighted trees by saving it and reading back the node data."""
    model_path = create_scratch_path(spark, "trees")
    gbt_model.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    threshold = get("split.leftCategoriesOrThreshold", 0).alias("threshold")
    nodes = nodes.select(
        "treeID",
        "id",
        "split.featureIndex",
        threshold,
        "leftChild",
        "rightChild",
        "prediction",
    )
    trees = (tree for _, tree in nodes.toPandas().sort_values("id").groupby("treeID"))
    split_columns = ("featureIndex", "threshold", "leftChild", "rightChild")
    return [
        Tree(
            *(tree[name].to_numpy() for name in split_columns),
            weight * tree["prediction"].to_numpy(),
        )
        for tree, weight in zip(trees, gbt_model.treeWeights)
    ]


def labelled_candidates(examples: DataFrame) -> DataFrame:
    """Return each candidate's ``kind``, ``features`` and ``label`` (1 for an exact match in its example's ``spans``).

    A third of the examples are marked ``held_out``. All candidates from one example stay in the same split.
    """

    def featurize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans, held_out in batch.itertuples(index=False):
                pii_spans = {
                    Span(span["kind"], span["start"], span["end"]) for span in spans
                }
                for span in candidate_spans(text):
                    rows.append(
                        (
                            span.kind,
                            span_features(text, span),
                            float(span in pii_spans),
                            held_out,
                        )
                    )
            yield pd.DataFrame(rows, columns=["kind", "features", "label", "held_out"])

    spans = coalesce(array_compact("spans"), array())
    texts = examples.select(
        text_or_empty(), spans, crc32(text_or_empty()) % 3 == 0
    ).toDF("text", "spans", "held_out")
    candidates = texts.mapInPandas(
        featurize_batches,
        "kind string, features array<double>, label double, held_out boolean",
    )
    return candidates.withColumn("features", array_to_vector("features"))


def _best_thresholds(scored: DataFrame, recall_weight: float) -> dict[str, float]:
    """Return the ``calibrated`` probability threshold that maximizes the F-beta score for each kind."""
    score_counts = scored.groupBy("kind", "calibrated").agg(
        F.sum("label").alias("hits"), count("*").alias("taken")
    )
    window = Window.partitionBy("kind").orderBy(desc("calibrated"))
    weighted_positives = recall_weight**2 * F.sum("hits").over(
        Window.partitionBy("kind")
    )
    f_score = (
        (1 + recall_weight**2)
        * F.sum("hits").over(window)
        / (weighted_positives + F.sum("taken").over(window))
    )
    midpoint = (col("calibrated") + lead("calibrated", default=0.0).over(window)) / 2
    choices = score_counts.select(
        "kind",
        struct(f_score.alias("f_score"), midpoint.alias("threshold")).alias("choice"),
    )
    return dict(
        choices.where(col("choice.f_score") > 0)
        .groupBy("kind")
        .agg(F.max("choice")["threshold"])
        .collect()
    )


@scratch_scope()
def train_span_model(
    examples: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 16,
    depth: int = 6,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Fit the trees on at most ``max_examples`` rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    A third is held out to calibrate scores with isotonic regression and tune the thresholds, with recall
    ``recall_weight`` times as important as precision. Null ``spans`` are treated as empty. The training
    and held-out splits must each contain both PII and non-PII candidates.
    """
    sample = bounded_sample(materialize(examples), max_examples, "text")
    # Use a fixed partitioning so that training is reproducible on any cluster.
    with cached(labelled_candidates(sample).repartition(TRAINING_TASKS)) as candidates:
        if (
            candidates.agg(size(collect_set(struct("held_out", "label")))).first()[0]
            < 4
        ):
            raise ValueError(
                "the examples hold too few personal or harmless candidates to learn from"
            )
        gbt = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=5, seed=1
        )
        gbt_model = gbt.setCheckpointInterval(-1).fit(
            candidates.where(~col("held_out"))
        )
        held_out = gbt_model.transform(candidates.where("held_out"))
        calibrator = IsotonicRegression(
            featuresCol="rawPrediction", featureIndex=1, predictionCol="calibrated"
        )
        isotonic_model = calibrator.fit(held_out)
        thresholds = _best_thresholds(isotonic_model.transform(held_out), recall_weight)
    trees = export_trees(examples.sparkSession, gbt_model)
    return SpanModel(
        trees,
        isotonic_model.boundaries.toArray(),
        isotonic_model.predictions.toArray(),
        thresholds,
    )
