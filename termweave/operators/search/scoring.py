"""Cosine similarity scoring against a single query document and for given document pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from termweave.functions.vectors import array_sum, stored_values
from termweave.operators.joins import HotKeys
from termweave.operators.ranking import top_rows
from termweave.operators.sparse_rows import SparseRows
from termweave.operators.tfidf import scale_features
from termweave.sources.scratch import materialize


def lookup_document(features: DataFrame, doc_id: int | None) -> DataFrame:
    return features.filter(col("doc_id") == doc_id)


def exclude_document(features: DataFrame, doc_id: int | None) -> DataFrame:
    """Filter out the given document. Other documents with the same text are retained."""
    return features.filter(col("doc_id") != doc_id)


def get_document_vector(features: DataFrame, doc_id: int) -> Vector:
    rows = lookup_document(features, doc_id).select("vector").collect()
    if not rows:
        raise ValueError(f"the corpus has no document {doc_id}")
    return rows[0].vector


def score_against(features: DataFrame, query: Vector) -> DataFrame:
    """Add each row's ``cosine_similarity`` to a unit vector, and the per-feature ``contributions`` to that score.

    Only the query is converted to a dense array, once; the cost per row is proportional to its non-zero count.
    """
    scaled = scale_features(features, "vector", query.toArray(), "contributions")
    return scaled.withColumn(
        "cosine_similarity", least(array_sum(stored_values("contributions")), lit(1.0))
    )


def score_other_documents(features: DataFrame, doc_id: int | None) -> DataFrame:
    """Score all other documents against the given one. Return no rows if ``doc_id`` is None."""
    if doc_id is None:
        return features.limit(0).withColumns(
            {"contributions": col("vector"), "cosine_similarity": lit(0.0)}
        )
    return score_against(
        exclude_document(features, doc_id), get_document_vector(features, doc_id)
    )


def find_most_similar(
    features: DataFrame, doc_id: int | None, k: int = 10
) -> DataFrame:
    """Return the ``k`` other documents most similar to the given one, with their ``rank``. May include zero scores."""
    return top_rows(
        score_other_documents(features, doc_id), "cosine_similarity", "doc_id", k
    )


def sparse_cosine(
    left_indices: str, left_values: str, right_indices: str, right_values: str
) -> Column:
    """Compute the cosine of two sparse unit vectors in the same row, each given as ascending indices and values."""

    @arrow_udf("double")
    def dot(
        indices: pa.Array,
        values: pa.Array,
        other_indices: pa.Array,
        other_values: pa.Array,
    ) -> pa.Array:
        left = SparseRows.of(indices, values)
        right = SparseRows.of(other_indices, other_values)
        return pa.array(left.dots(np.arange(len(left)), right, np.arange(len(right))))

    return least(dot(left_indices, left_values, right_indices, right_values), lit(1.0))


def join_pair_documents(
    pairs: DataFrame, documents: DataFrame, left: str, right: str
) -> DataFrame:
    """Join ``documents`` by ``id`` to the ``left`` and ``right`` keys of each pair, prefixing columns with the key.

    The added columns are null for unknown documents. Hot keys are salted by a hash of the pair's columns.
    """
    joined = pairs.withColumn("pair_hash", xxhash64(*pairs.columns))
    for hot in [HotKeys.of(pairs, join_key) for join_key in (left, right)]:
        prefixed = documents.toDF(
            *(
                hot.key if name == "id" else f"{hot.key}_{name}"
                for name in documents.columns
            )
        )
        joined = hot.join(joined, prefixed, "pair_hash", "left")
    return joined


def score_pairs(
    pairs: DataFrame, points: DataFrame, left: str = "left_id", right: str = "right_id"
) -> DataFrame:
    """Add the ``cosine_similarity`` of the two unit vectors each row references, or null if either is unknown."""
    joined = join_pair_documents(
        pairs, points.select("id", "indices", "values"), left, right
    )
    vector_columns = [
        f"{join_key}_{field}"
        for join_key in (left, right)
        for field in ("indices", "values")
    ]
    both_matched = isnotnull(vector_columns[0]) & isnotnull(vector_columns[2])
    cosine = when(both_matched, sparse_cosine(*vector_columns))
    return joined.select(*pairs.columns, cosine.alias("cosine_similarity"))


def build_similarity_edges(doc_pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Build one edge per distinct pair of known documents, with ``left_id < right_id`` and ``cosine_similarity``."""
    id_columns = ("left_doc_id", "right_doc_id")
    distinct_pairs = (
        doc_pairs.filter(col(id_columns[0]) != col(id_columns[1]))
        .select(
            least(*id_columns).alias("left_id"), greatest(*id_columns).alias("right_id")
        )
        .distinct()
    )
    return materialize(score_pairs(materialize(distinct_pairs), points)).filter(
        col("cosine_similarity").isNotNull()
    )
