"""Fitting and applying TF-IDF.

A feature table has three sparse vectors per document, all with the same indices: ``counts``,
``weights`` (counts times IDF) and ``vector`` (L2-normalized weights). The last two are cheap
projections of the first, and Spark prunes them when they are unused.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, inline, lit

from termweave.functions.vectors import zip_sparse_entries, stored_indices
from termweave.operators.analysis import Analyzer
from termweave.operators.vectorizers import (
    Hashing,
    Vocabulary,
    VocabularyLimits,
    compute_term_frequencies,
)
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import materialize_table

# Sentinel feature index added to every document, so one aggregation counts both documents and features.
_DOC_COUNT_INDEX = -1


def scale_features(
    df: DataFrame, input_col: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``, the element-wise product of the vector column ``input_col`` and ``factors``."""
    if not len(factors):
        return df.withColumn(output_col, col(input_col))
    return ElementwiseProduct(
        scalingVec=Vectors.dense(factors), inputCol=input_col, outputCol=output_col
    ).transform(df)


def normalize(
    df: DataFrame, input_col: str, output_col: str, p: float = 2.0
) -> DataFrame:
    """Add ``output_col``, the vector column ``input_col`` scaled to unit p-norm. Zero vectors are unchanged."""
    return Normalizer(p=p, inputCol=input_col, outputCol=output_col).transform(df)


def explode_vectors(df: DataFrame, *keep: str, **vector_cols: str) -> DataFrame:
    """Return one row per stored index, with the ``keep`` columns, ``feature_index`` and each named vector's value."""
    return df.select(*keep, inline(zip_sparse_entries(**vector_cols)))


def compute_document_frequencies(
    count_vectors: DataFrame, num_features: int, sign: Column | None = None
) -> tuple[int, np.ndarray]:
    """Return the document count and per-feature document frequencies of ``counts``, weighting rows by ``sign``."""
    feature_index = explode(
        array_append(stored_indices("counts"), _DOC_COUNT_INDEX)
    ).alias("feature")
    signed_features = count_vectors.select(
        feature_index, (lit(1) if sign is None else sign).alias("sign")
    )
    frequencies = (
        signed_features.groupBy("feature").agg(F.sum("sign").alias("n_docs")).toArrow()
    )
    totals = np.zeros(num_features + 1, dtype=np.int64)
    totals[frequencies["feature"].to_numpy()] = frequencies["n_docs"].to_numpy()
    return int(totals[_DOC_COUNT_INDEX]), totals[:num_features]


@dataclass(frozen=True, eq=False)
class TfIdfModel:
    """A fitted TF-IDF model. Its size depends on the number of features, not the corpus size."""

    analyzer: Analyzer
    space: Hashing | Vocabulary
    n_docs: int
    doc_freq: np.ndarray
    min_doc_freq: int = 0

    @property
    def idf(self) -> np.ndarray:
        """``ln((N + 1) / (df + 1))`` per feature, or 0 below ``min_doc_freq``."""
        return np.where(
            self.doc_freq >= self.min_doc_freq,
            np.log((self.n_docs + 1) / (self.doc_freq + 1)),
            0.0,
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add the analyzer's columns and ``counts`` to a batch or stream with a ``text`` column."""
        return self.space.count(self.analyzer.apply(docs))

    def weigh(self, count_vectors: DataFrame) -> DataFrame:
        """Add the TF-IDF ``weights`` and normalized ``vector`` computed from ``counts``."""
        return normalize(
            scale_features(count_vectors, "counts", self.idf, "weights"),
            "weights",
            "vector",
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add every stage's output column, from ``words`` to ``vector``, without a shuffle."""
        return self.weigh(self.count(docs))

    def adjusted(self, added: DataFrame, removed: DataFrame) -> TfIdfModel:
        """Return a model incrementally updated from the ``counts`` of added and removed documents."""
        deltas = added.select("counts", lit(1).alias("sign")).union(
            removed.select("counts", lit(-1))
        )
        n_docs_delta, doc_freq_delta = compute_document_frequencies(
            deltas, self.space.width, col("sign")
        )
        return replace(
            self,
            n_docs=self.n_docs + n_docs_delta,
            doc_freq=self.doc_freq + doc_freq_delta,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with ``feature_index``, ``doc_freq`` and ``idf``."""
        schema = "feature_index bigint, doc_freq bigint, idf double"
        return create_dataframe(
            spark, schema, np.arange(self.space.width), self.doc_freq, self.idf
        )

    def to_mllib(self) -> PipelineModel:
        """Export an equivalent MLlib pipeline for use without this library. The pipeline rejects null text."""
        analyzer = self.analyzer
        stop_words = self.analyzer.stop_words
        tokenizer = (
            RegexTokenizer(pattern=analyzer.separator)
            if analyzer.tokenizer == "regex"
            else Tokenizer()
        )
        return PipelineModel(
            [
                tokenizer.setInputCol("text").setOutputCol("words"),
                StopWordsRemover(
                    inputCol="words",
                    outputCol="terms",
                    stopWords=stop_words,
                    caseSensitive=True,
                ),
                self.space.stage(),
                ElementwiseProduct(
                    scalingVec=Vectors.dense(self.idf),
                    inputCol="counts",
                    outputCol="weights",
                ),
                Normalizer(inputCol="weights", outputCol="vector"),
            ]
        )

    def to_dict(self) -> dict:
        return {
            "analyzer": asdict(self.analyzer),
            "width": self.space.width,
            "vocabulary": (
                self.space.terms if isinstance(self.space, Vocabulary) else None
            ),
            "n_docs": self.n_docs,
            "doc_freq": self.doc_freq.tolist(),
            "min_doc_freq": self.min_doc_freq,
        }

    @classmethod
    def from_dict(cls, data: dict) -> TfIdfModel:
        space = (
            Hashing(data["width"])
            if data["vocabulary"] is None
            else Vocabulary(tuple(data["vocabulary"]))
        )
        doc_freq = np.array(data["doc_freq"], dtype=np.int64)
        return cls(
            Analyzer(**data["analyzer"]),
            space,
            data["n_docs"],
            doc_freq,
            data["min_doc_freq"],
        )


def fit_from_counts(
    count_vectors: DataFrame,
    analyzer: Analyzer,
    hashing: Hashing,
    min_doc_freq: int = 0,
) -> TfIdfModel:
    """Fit IDF weights on ``counts`` produced by the given ``analyzer`` and ``hashing``."""
    return TfIdfModel(
        analyzer,
        hashing,
        *compute_document_frequencies(count_vectors, hashing.width),
        min_doc_freq,
    )


def fit_vocabulary(
    tokenized: DataFrame, n_docs: int, analyzer: Analyzer, limits: VocabularyLimits
) -> TfIdfModel:
    """Fit a vocabulary and its IDF weights from a single aggregation over ``terms``."""
    selected_terms = limits.select(
        compute_term_frequencies(tokenized), n_docs
    ).toArrow()
    return TfIdfModel(
        analyzer,
        Vocabulary(tuple(selected_terms["term"].to_pylist())),
        n_docs,
        selected_terms["doc_freq"].to_numpy(),
    )


def fit(
    docs: DataFrame,
    analyzer: Analyzer,
    space: Hashing | VocabularyLimits = Hashing(),
    min_doc_freq: int = 0,
) -> TfIdfModel:
    """Fit a model in one pass over the texts, without materializing intermediate results."""
    tokenized = analyzer.apply(docs)
    if isinstance(space, VocabularyLimits):
        return replace(
            fit_vocabulary(tokenized, docs.count(), analyzer, space),
            min_doc_freq=min_doc_freq,
        )
    return fit_from_counts(space.count(tokenized), analyzer, space, min_doc_freq)


def fit_transform(
    docs: DataFrame,
    analyzer: Analyzer,
    space: Hashing | VocabularyLimits = Hashing(),
    keep: tuple[Column | str, ...] = (),
    min_doc_freq: int = 0,
) -> tuple[TfIdfModel, DataFrame]:
    """Fit a model and vectorize the same documents, tokenizing each text once.

    The feature table has ``doc_id``, the vectors and the columns in ``keep``, which may come from
    ``docs`` or the analyzer. It is materialized, so multiple consumers can reuse it.
    """
    tokenized = analyzer.apply(docs)
    if isinstance(space, VocabularyLimits):
        passthrough_cols = tokenized.select("doc_id", *keep).columns
        with_terms = tokenized.select(
            "doc_id", *keep, *({"terms"} - set(passthrough_cols))
        )
        tokenized, metrics = materialize_table(with_terms)
        model = replace(
            fit_vocabulary(tokenized, metrics["n_rows"], analyzer, space),
            min_doc_freq=min_doc_freq,
        )
        count_vectors = model.space.count(tokenized).select(*passthrough_cols, "counts")
    else:
        count_vectors, _ = materialize_table(
            space.count(tokenized).select("doc_id", *keep, "counts")
        )
        model = fit_from_counts(count_vectors, analyzer, space, min_doc_freq)
    return model, model.weigh(count_vectors)
