"""Compute the cosine similarity of given document pairs in several feature spaces at once.

Each document is joined to its pairs once, as a list of term IDs, and TF-IDF weights are computed after the join.
Term metadata (the ``facts`` column) holds a term's document frequency and its feature index in each space.
Metadata is broadcast for frequent terms and stored inline with each document for long-tail terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
)

from termweave.operators import joins
from termweave.operators.analysis import explode_non_null
from termweave.operators.search.scoring import join_pair_documents
from termweave.operators.sparse_rows import (
    SparseRows,
    to_list_array,
    matrix_to_list_array,
    iter_batch_bounds,
)
from termweave.operators.tfidf import TfIdfModel
from termweave.sources.scratch import materialize


def _compute_term_metadata(
    tokenized: DataFrame, models: Sequence[TfIdfModel]
) -> DataFrame:
    terms = (
        explode_non_null(tokenized, array_distinct("terms"), "term")
        .groupBy("term")
        .count()
    )
    for model_index, model in enumerate(models):
        terms = model.space.with_bucket(terms, f"bucket_{model_index}")
    metadata = array("count", monotonically_increasing_id(), *terms.columns[2:])
    return materialize(
        terms.select(
            "term", floor(log2("count")).alias("level"), metadata.alias("facts")
        )
    )


def _find_broadcast_cutoff_level(terms: DataFrame) -> int:
    """Return the lowest document frequency ``level`` above which all terms fit in a broadcast."""
    level_sizes = terms.groupBy("level").agg(
        F.sum(octet_length("term") + 8 * size("facts") + 16)
    )
    remaining_bytes = joins.BROADCAST_BYTES
    for level, size_in_bytes in sorted(level_sizes.collect(), reverse=True):
        remaining_bytes -= size_in_bytes
        if remaining_bytes < 0:
            return level
    return -1


def _encode_terms(
    tokenized: DataFrame, frequent_terms: pa.Array, tail_terms: DataFrame
) -> DataFrame:
    """Encode each document as its ``id``, frequent term IDs (``numbers``) and flattened ``tail`` term metadata."""
    broadcast_terms = tokenized.sparkSession.sparkContext.broadcast(frequent_terms)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"].flatten()
            n_terms = np.asarray(batch["terms"].value_lengths().fill_null(0))
            term_ids = (
                pc.index_in(terms, broadcast_terms.value).fill_null(-1).to_numpy()
            )
            matched = SparseRows(n_terms, term_ids, term_ids).only(term_ids >= 0)
            unmatched_terms = to_list_array(
                terms.filter(term_ids < 0), n_terms - matched.lengths
            )
            matched_ids = to_list_array(matched.columns, matched.lengths)
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "numbers": matched_ids,
                    "others": unmatched_terms,
                }
            )

    schema = f"id {tokenized.schema['doc_id'].dataType.simpleString()}, numbers array<int>, others array<string>"
    documents = materialize(
        tokenized.mapInArrow(encode_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    tail_matches = joins.salted_join(
        explode_non_null(documents, "others", "term", "row"),
        tail_terms,
        "term",
        spread_by="row",
    )
    tail_metadata = tail_matches.groupBy("row").agg(
        flatten(collect_list("facts")).alias("tail")
    )
    joined = documents.join(tail_metadata, "row", "left")
    return materialize(
        joined.select("id", "numbers", coalesce("tail", array()).alias("tail"))
    )


def _compute_tfidf_weights(
    term_ids: pa.Array,
    tail: pa.Array,
    frequent_metadata: np.ndarray,
    n_docs: int,
    idfs: list[np.ndarray],
) -> Iterator[SparseRows]:
    """Yield the documents' TF-IDF weights in the unhashed space, then in each hashed space."""
    n_fields = frequent_metadata.shape[1]
    metadata = np.vstack(
        [
            frequent_metadata.take(term_ids.flatten(), axis=0),
            np.asarray(tail.flatten()).reshape(-1, n_fields),
        ]
    )
    lengths = (
        np.asarray(term_ids.value_lengths()),
        np.asarray(tail.value_lengths()) // n_fields,
    )
    row_indices = np.concatenate(
        [np.repeat(np.arange(len(term_ids)), length) for length in lengths]
    )
    for features, idf in zip(metadata.T[1:], [None, *idfs]):
        width = features.max(initial=0) + 1
        if idf is None:
            keys, first_indices, counts = np.unique(
                row_indices * width + features, return_index=True, return_counts=True
            )
            idf_weights = np.log((n_docs + 1) / (metadata[first_indices, 0] + 1))
        else:
            keys, counts = np.unique(row_indices * width + features, return_counts=True)
            idf_weights = idf[keys % width]
        yield SparseRows(
            np.bincount(keys // width, minlength=len(term_ids)),
            keys % width,
            counts * idf_weights,
        )


def _rowwise_cosine(left: SparseRows, right: SparseRows) -> np.ndarray:
    rows = np.arange(len(left))
    norms = np.sqrt(left.row_sums(left.weights**2) * right.row_sums(right.weights**2))
    return np.minimum(left.dots(rows, right, rows) / np.where(norms > 0, norms, 1), 1)


def score_pairs_per_feature_space(
    pairs: DataFrame, tokenized: DataFrame, n_docs: int, models: Sequence[TfIdfModel]
) -> DataFrame:
    """Add ``cosines`` (unhashed, then one per hashed model) to ``pairs``, dropping pairs with an unknown document."""
    terms = _compute_term_metadata(tokenized, models)
    is_frequent = col("level") > _find_broadcast_cutoff_level(terms)
    frequent_terms = terms.filter(is_frequent).select("term", "facts").toArrow()
    documents = _encode_terms(
        tokenized, frequent_terms["term"].combine_chunks(), terms.filter(~is_frequent)
    )
    frequent_metadata = np.asarray(
        pc.list_flatten(frequent_terms["facts"]), np.int64
    ).reshape(-1, len(models) + 2)
    broadcast_stats = pairs.sparkSession.sparkContext.broadcast(
        (frequent_metadata, n_docs, [model.idf for model in models])
    )

    @arrow_udf("array<double>")
    def compute_cosines(
        left_term_ids: pa.Array,
        left_tail: pa.Array,
        right_term_ids: pa.Array,
        right_tail: pa.Array,
    ) -> pa.Array:
        list_columns = left_term_ids, left_tail, right_term_ids, right_tail
        scores = []
        for start, stop in iter_batch_bounds(
            sum(np.asarray(column.value_lengths()) for column in list_columns) + 64
        ):
            left = _compute_tfidf_weights(
                left_term_ids[start:stop], left_tail[start:stop], *broadcast_stats.value
            )
            right = _compute_tfidf_weights(
                right_term_ids[start:stop],
                right_tail[start:stop],
                *broadcast_stats.value,
            )
            scores.append(np.column_stack(list(map(_rowwise_cosine, left, right))))
        return matrix_to_list_array(np.vstack(scores))

    id_columns = "left_doc_id", "right_doc_id"
    term_columns = [
        f"{id_column}_{suffix}"
        for id_column in id_columns
        for suffix in ("numbers", "tail")
    ]
    matched_pairs = join_pair_documents(pairs, documents, *id_columns).dropna(
        subset=term_columns[::2]
    )
    return matched_pairs.select(
        *pairs.columns, compute_cosines(*term_columns).alias("cosines")
    )
