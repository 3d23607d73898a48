"""Reports for a feature extraction run: corpus statistics, sample documents and similar documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from termweave.functions.text import text_preview, token_preview
from termweave.functions.vectors import dimensions, l2_norm, nonzeros, sparsity
from termweave.operators.analysis import explode_long_terms
from termweave.operators.joins import broadcast_if_small
from termweave.operators.numbering import id_at_position, limit_corpus
from termweave.operators.ranking import first_rows
from termweave.operators.search.scoring import lookup_document, find_most_similar
from termweave.operators.statistics import density, union_by_name
from termweave.operators.tfidf import TfIdfModel

SAMPLE_DOCUMENTS = 20
QUERY_PREVIEW_CHARS = 200
NEIGHBOR_PREVIEW_CHARS = 300


def norms() -> list[Column]:
    """Return the L2 norm columns before and after normalization. The latter is 1, or 0 for a zero vector."""
    return [l2_norm("weights").alias("raw_norm"), l2_norm("vector").alias("unit_norm")]


def vector_summary_columns() -> list[Column]:
    """Return columns for the ``dimensions``, ``nonzeros``, ``sparsity`` and norms of a feature table's vectors."""
    metric_fns = {"dimensions": dimensions, "nonzeros": nonzeros, "sparsity": sparsity}
    return [
        *(metric_fn("weights").alias(name) for name, metric_fn in metric_fns.items()),
        *norms(),
    ]


def build_statistics_report(model: TfIdfModel, features: DataFrame) -> DataFrame:
    """Return one row with the document count, vocabulary size, density, dimensions and first document's norms.

    ``features`` must include the ``terms`` column.
    """
    vocabulary_stats = explode_long_terms(features).agg(
        count_distinct("term").alias("vocabulary_size")
    )
    first_doc_norms = lookup_document(features, id_at_position(features, 0)).select(
        *norms()
    )
    return (
        union_by_name([vocabulary_stats, first_doc_norms])
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("vocabulary_size", "raw_norm", "unit_norm")
            )
        )
        .withColumns(
            {
                "n_docs": lit(model.n_docs).cast("long"),
                "dimensions": lit(model.space.width).cast("long"),
            }
        )
        .select(
            "n_docs",
            "vocabulary_size",
            density(),
            "dimensions",
            "raw_norm",
            "unit_norm",
        )
    )


def build_sample_report(
    model: TfIdfModel, docs: DataFrame, n_docs: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Summarize each pipeline stage's output for the ``n_docs`` documents with the smallest ids."""
    sample = first_rows(
        limit_corpus(docs, n_docs).select("doc_id", "text"),
        ["doc_id"],
        n_docs,
        "record_no",
    )
    return model.transform(sample).select(
        "doc_id",
        "record_no",
        text_preview("text").alias("preview"),
        "n_words",
        "n_terms",
        token_preview("words").alias("words_preview"),
        token_preview("terms").alias("terms_preview"),
        *vector_summary_columns(),
    )


def build_similarity_report(
    docs: DataFrame, features: DataFrame, query_id: int | None, k: int = 10
) -> DataFrame:
    """Return the ``k`` documents most similar to the query document, with previews of the query and each match."""
    neighbors = find_most_similar(features, query_id, k).select(
        lit(query_id).cast("long").alias("query_id"),
        "rank",
        "doc_id",
        "cosine_similarity",
    )
    query_rows = (
        docs.filter(col("doc_id") == query_id)
        .select(text_preview("text", QUERY_PREVIEW_CHARS))
        .collect()
    )
    return docs.join(broadcast_if_small(neighbors, 64 * k), "doc_id").select(
        "query_id",
        lit(query_rows[0][0] if query_rows else "").alias("query_preview"),
        "rank",
        "doc_id",
        "cosine_similarity",
        text_preview("text", NEIGHBOR_PREVIEW_CHARS).alias("preview"),
    )
