"""MLlib pipeline stages for classifying raw text.

They can be combined with any other stage in ``Pipeline`` and ``CrossValidator``, and the fitted pipeline
is saved and loaded as a single ``PipelineModel``. They use this library's standard columns: ``text``,
``terms``, ``weights``, ``vector`` and ``prediction``.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from termweave.operators.analysis import Analyzer
from termweave.operators.learning.classification import Classifier, train
from termweave.operators.tfidf import TfIdfModel, fit_vocabulary
from termweave.operators.vectorizers import VocabularyLimits
from termweave.sources.scratch import scratch_scope


def _param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept params as keyword arguments and store all their state in them."""

    def __init__(self, **values: object) -> None:
        super().__init__()
        self._set(**values)


class TermExtractor(_Stage, Transformer):
    """Tokenizes nullable ``text`` into ``terms``. Input with ``terms`` but no ``text`` is returned unchanged."""

    analyzer = _param("analyzer", "the fields of an Analyzer")

    def _transform(self, docs: DataFrame) -> DataFrame:
        if "terms" in docs.columns and "text" not in map(str.lower, docs.columns):
            return docs
        return Analyzer(**self.getOrDefault(self.analyzer)).apply(docs)


class VocabularyWeights(_Stage, Model):
    """Computes ``counts``, TF-IDF ``weights`` and the unit-length ``vector`` from ``terms``."""

    fitted = _param("fitted", "a TfIdfModel as a dictionary")

    @property
    def model(self) -> TfIdfModel:
        return TfIdfModel.from_dict(self.getOrDefault(self.fitted))

    def _transform(self, tokenized: DataFrame) -> DataFrame:
        model = self.model
        return model.weigh(model.space.count(tokenized))


class VocabularyLearner(_Stage, Estimator):
    """Fits a vocabulary and its weights on ``terms``. Unlike ``CountVectorizer``, it breaks ties deterministically."""

    max_terms = _param("max_terms", "the largest vocabulary", TypeConverters.toInt)
    min_docs = _param(
        "min_docs", "the fewest documents with a kept term", TypeConverters.toInt
    )
    max_doc_share = _param(
        "max_doc_share",
        "the largest share of documents with a kept term",
        TypeConverters.toFloat,
    )

    def _fit(self, tokenized: DataFrame) -> VocabularyWeights:
        limits = VocabularyLimits(
            **{param.name: value for param, value in self.extractParamMap().items()}
        )
        return VocabularyWeights(
            fitted=fit_vocabulary(
                tokenized, tokenized.count(), Analyzer(), limits
            ).to_dict()
        )


class NamedPrediction(_Stage, Model):
    """Adds the class label as ``prediction``, its ``confidence``, and the vector columns used by MLlib evaluators."""

    classes = _param("classes", "the classes, their shares and the type of their names")
    has_scores = _param("has_scores", "whether a regression comes before this stage")

    def _transform(self, df: DataFrame) -> DataFrame:
        classifier = Classifier(**self.getOrDefault(self.classes), regression=None)
        predictions = (
            classifier.decide(df)
            if self.getOrDefault(self.has_scores)
            else classifier.predict(df)
        )
        vector_cols = {
            "rawPrediction": array_to_vector("raw_scores"),
            "probability": array_to_vector("probabilities"),
        }
        return predictions.withColumnRenamed("probability", "confidence").withColumns(
            vector_cols
        )


class ClassifierLearner(_Stage, Estimator):
    """Fits a logistic regression that predicts a label of any type from ``vector``."""

    label = _param("label", "the column to predict", TypeConverters.toString)
    penalty = _param(
        "penalty",
        "the weight of half the summed squared coefficients",
        TypeConverters.toFloat,
    )

    @scratch_scope()
    def _fit(self, examples: DataFrame) -> PipelineModel:
        classifier = train(
            examples, self.getOrDefault(self.label), self.getOrDefault(self.penalty)
        )
        scoring_stages = [classifier.regression] if classifier.regression else []
        prediction_stage = NamedPrediction(
            classes=classifier.outputs()["classes"], has_scores=bool(scoring_stages)
        )
        return PipelineModel([*scoring_stages, prediction_stage])


def text_classifier(
    analyzer: Analyzer,
    limits: VocabularyLimits = VocabularyLimits(),
    label: str = "topic",
    penalty: float = 0.0001,
) -> Pipeline:
    """Build an unfitted pipeline of :class:`TermExtractor`, :class:`VocabularyLearner` and :class:`ClassifierLearner`."""
    estimators = VocabularyLearner(**asdict(limits)), ClassifierLearner(
        label=label, penalty=penalty
    )
    return Pipeline(stages=[TermExtractor(analyzer=asdict(analyzer)), *estimators])
