"""Tests for training overhead: network I/O, disk usage and recomputation."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sequence, transform
from termweave.operators.analysis import Analyzer
from termweave.plans.text_model_tuning import tune_text_model


def make_synthetic_documents(spark, n_docs):
    terms = transform(
        sequence(lit(1), lit(50)),
        lambda pos: pmod(F.hash("id", pos), 40).cast("string"),
    )
    return spark.range(n_docs).select(col("id").alias("doc_id"), terms.alias("terms"))


def test_tuning_tokenizes_once_for_fit_and_once_for_predict(
    spark, sample_crawl, tmp_path, monkeypatch
):
    analyzed_dfs, original_apply = [], Analyzer.apply

    def spy_apply(analyzer, docs):
        analyzed_dfs.append(docs)
        return original_apply(analyzer, docs)

    monkeypatch.setattr(Analyzer, "apply", spy_apply)
    assert (
        tune_text_model(spark, sample_crawl, str(tmp_path), bounds=[(2, 0.95)])
        .table("report")
        .count()
    )
    assert len(analyzed_dfs) == 2
