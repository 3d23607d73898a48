"""Test TF-IDF vectors and weights against hand-computed values and the equivalent MLlib stages."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, posexplode

from termweave.functions import vectors
from termweave.operators.analysis import Analyzer
from termweave.operators.search.scoring import find_most_similar
from termweave.operators.statistics import measure_retention
from termweave.operators.tfidf import TfIdfModel, fit, fit_transform, normalize
from termweave.operators.vectorizers import Hashing, VocabularyLimits
from termweave.plans.reports import build_statistics_report, vector_summary_columns
from termweave.sources.store import publish
from termweave.sources.tables import read_table
from tests.crawls import SAMPLE_TEXTS


def corpus(spark, texts):
    return spark.range(1).select(posexplode(lit(texts)).alias("doc_id", "text"))


@pytest.fixture(scope="module")
def hashed(spark):
    return fit_transform(
        corpus(spark, SAMPLE_TEXTS), Analyzer.english(), keep=("terms",)
    )


def test_hash_buckets_are_correct_for_all_tail_lengths(spark):
    expected = {
        "a": 6467,
        "ab": 6919,
        "abc": 7976,
        "abcd": 17100,
        "abcde": 6384,
        "café": 18061,
    }
    terms_df = corpus(spark, list(expected)).select(col("text").alias("term"))
    assert dict(Hashing().with_bucket(terms_df).collect()) == expected


def test_norms_and_nonzeros(hashed):
    rows = hashed[1].orderBy("doc_id").select(*vector_summary_columns()).collect()
    assert [row.nonzeros for row in rows] == [3, 2, 3, 2, 0, 0, 6, 2]
    assert [round(row.raw_norm, 6) for row in rows] == [
        1.752571,
        2.21194,
        1.752571,
        2.127087,
        0,
        0,
        3.684222,
        2.127087,
    ]
    assert [row.unit_norm for row in rows] == pytest.approx([1, 1, 1, 1, 0, 0, 1, 1])


def test_statistics_exclude_single_character_terms(hashed):
    assert build_statistics_report(*hashed).first()[:4] == (8, 12, 1.5, 20_000)
    assert measure_retention(hashed[1], [VocabularyLimits()]).first().retention == 0.25


@pytest.mark.parametrize(
    ("space", "second_score"), [(Hashing(), 0.339272), (VocabularyLimits(), 0.462709)]
)
def test_ranks_duplicates_first_and_pads_with_zero_scores_by_id(
    spark, space, second_score
):
    _, features_df = fit_transform(
        corpus(spark, SAMPLE_TEXTS), Analyzer.english(), space
    )
    rows = find_most_similar(features_df, 0).orderBy("rank").collect()
    actual = [(row.doc_id, round(row.cosine_similarity, 6)) for row in rows]
    assert actual == [(2, 1), (1, second_score), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0)]


def test_rejects_unknown_query_document(hashed):
    with pytest.raises(ValueError, match="no document 8"):
        find_most_similar(hashed[1], 8)


def test_term_in_all_documents_is_stored_with_zero_weight(spark):
    _, features_df = fit_transform(
        corpus(spark, ["all cat cat", "all bird", "all"]), Analyzer()
    )
    rows = (
        features_df.orderBy("doc_id")
        .select("weights", "vector", vectors.nonzeros("weights"))
        .collect()
    )
    assert sorted(rows[0].weights.values) == [0, pytest.approx(2 * math.log(2))]
    assert (list(rows[2].vector.values), rows[2][2]) == ([0], 0)


@pytest.mark.parametrize("min_doc_freq", [0, 3])
def test_idf_matches_mllib(spark, awkward_crawl, min_doc_freq):
    docs_df = read_table(spark, awkward_crawl, "web_docs")
    model, features_df = fit_transform(
        docs_df, Analyzer(), Hashing(500), min_doc_freq=min_doc_freq
    )
    mllib_model = IDF(
        inputCol="counts", outputCol="theirs", minDocFreq=min_doc_freq
    ).fit(features_df)
    assert model.n_docs == mllib_model.numDocs
    assert np.allclose(model.idf, mllib_model.idf.toArray())


def test_vocabulary_matches_mllib_below_size_limit(spark, awkward_crawl):
    docs_df = read_table(spark, awkward_crawl, "web_docs")
    mllib_model = CountVectorizer(inputCol="terms", minDF=2.0, maxDF=0.9).fit(
        Analyzer().apply(docs_df)
    )
    assert set(
        fit(docs_df, Analyzer(), VocabularyLimits(max_doc_share=0.9)).space.terms
    ) == set(mllib_model.vocabulary)


@pytest.mark.parametrize("partitions", [1, 5])
def test_vocabulary_is_sorted_by_term_count_then_byte_order(spark, partitions):
    docs_df = corpus(spark, ["x x x x x y d", "y c b", "y a"]).repartition(partitions)
    assert fit(docs_df, Analyzer(), VocabularyLimits(4, 1, 1.0)).space.terms == (
        "x",
        "y",
        "a",
        "b",
    )


def test_max_doc_share_is_inclusive_without_rounding_error(spark):
    docs_df = corpus(spark, ["kept dropped"] * 29 + ["dropped"] + [""] * 70)
    assert fit(
        docs_df, Analyzer(), VocabularyLimits(max_doc_share=0.29)
    ).space.terms == ("kept",)


@pytest.mark.parametrize("space", [Hashing(64), VocabularyLimits()])
def test_model_serialization_round_trip(spark, space):
    docs_df = corpus(spark, SAMPLE_TEXTS)
    model = fit(docs_df, Analyzer(("the",), "whitespace"), space, min_doc_freq=2)
    assert (
        TfIdfModel.from_dict(model.to_dict()).transform(docs_df).collect()
        == model.transform(docs_df).collect()
    )


@pytest.mark.parametrize("width", [0, 2**30])
def test_rejects_out_of_range_feature_count(width):
    with pytest.raises(ValueError, match="number of features"):
        Hashing(width)


def test_vector_functions_accept_sparse_and_dense_vectors(spark):
    inputs = [
        Vectors.sparse(10, {1: 3.0, 4: 0.0, 7: -4.0}),
        Vectors.dense([0.0, 3.0, -4.0, 0.0]),
        Vectors.sparse(0, {}),
    ]
    normalized_df = normalize(
        spark.createDataFrame([(vector,) for vector in inputs], ["v"]),
        "v",
        "by_sum",
        p=1.0,
    )
    metrics = (
        vectors.dimensions,
        vectors.storage_kind,
        vectors.nonzeros,
        vectors.sparsity,
        vectors.l2_norm,
    )
    assert normalized_df.select(*(metric("v") for metric in metrics)).collect() == [
        (10, "sparse", 2, 0.8, 5),
        (4, "dense", 2, 0.5, 5),
        (0, "sparse", 0, None, 0),
    ]
    assert list(normalized_df.first().by_sum.values) == pytest.approx(
        [3 / 7, 0, -4 / 7]
    )


@pytest.mark.parametrize(
    ("tokenizer", "space"), [("regex", Hashing()), ("whitespace", VocabularyLimits())]
)
def test_exported_mllib_pipeline_produces_same_vectors(
    spark, tmp_path, tokenizer, space
):
    docs_df = corpus(spark, SAMPLE_TEXTS)
    model = fit(docs_df, Analyzer.english(tokenizer=tokenizer), space)
    model.to_mllib().save(f"{tmp_path}/model")
    exported = PipelineModel.load(f"{tmp_path}/model")
    assert (
        exported.transform(docs_df).select("vector").collect()
        == model.transform(docs_df).select("vector").collect()
    )


def test_builtin_mllib_models_work_after_job_runs_in_same_session(
    spark, hashed, tmp_path
):
    df = publish(
        spark, str(tmp_path), rows=hashed[1].withColumn("label", col("doc_id") % 2)
    ).table("rows")
    assert (
        len(
            LogisticRegression(featuresCol="vector", maxIter=1)
            .fit(df)
            .transform(df)
            .collect()
        )
        == 8
    )
