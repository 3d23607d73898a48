"""Tests for batch job outputs, error handling and reruns."""

import re
from pathlib import Path

import numpy as np
import pytest

from termweave.cli import main
from termweave.operators.tfidf import fit
from termweave.operators.vectorizers import VocabularyLimits
from termweave.plans.ingest import ingest_shards
from termweave.plans.similarity_job import run_similarity_job
from termweave.sources.store import open_store
from termweave.sources.tables import read_table
from tests.crawls import SAMPLE_TEXTS, to_json_lines, write_shard
from tests.support import assert_same_rows


@pytest.fixture
def shards(tmp_path):
    lines = to_json_lines(*SAMPLE_TEXTS)
    write_shard(tmp_path / "shards" / "a.json.gz", [*lines[:3], "", "made-up junk"])
    write_shard(tmp_path / "shards" / "b [1] {2}*.json.gz", lines[3:6])
    write_shard(tmp_path / "shards" / "c.json.gz", lines[6:])
    return f"{tmp_path}/shards"


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def assert_same_weights(model, expected):
    assert model.n_docs == expected.n_docs
    assert np.array_equal(model.doc_freq, expected.doc_freq)


def test_similarity_job_writes_reports_and_overwrites_them_on_rerun(
    spark, shards, output
):
    initial_store = run_similarity_job(spark, shards, output)
    assert initial_store.table("statistics").first() == pytest.approx(
        (8, 12, 1.5, 20_000, 1.752571, 1)
    )
    assert (
        initial_store.table("samples").filter("record_no = 2").first().terms_preview
        == "cat, cat, dog..."
    )
    assert (
        initial_store.table("similar").filter("rank = 2").first().preview
        == "A cat, a CAT and a dog!..."
    )
    assert_same_rows(
        initial_store.table("quarantine"), [("a.json.gz", 4, "made-up junk")]
    )

    run_similarity_job(
        spark, shards, output, query_id=2, k=1, max_docs=4, space=VocabularyLimits()
    )
    rerun_store = open_store(spark, output)
    assert rerun_store.table("statistics").select(
        "n_docs", "kept_terms", "retention"
    ).collect() == [(4, 3, 0.5)]
    assert rerun_store.row_count("samples") == 4
    assert rerun_store.table("similar").select("query_id", "doc_id").collect() == [
        (2, 0)
    ]


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"max_docs": 0}, "corpus .* is empty"),
        ({"query_id": 8}, "no document 8"),
        ({"max_docs": 2, "space": VocabularyLimits()}, "vocabulary is empty"),
        ({"k": 0}, "at least 1"),
    ],
)
def test_similarity_job_rejects_invalid_settings_without_publishing(
    spark, shards, output, settings, message
):
    with pytest.raises(ValueError, match=message):
        run_similarity_job(spark, shards, output, **settings)
    assert open_store(spark, output).version == 0


def test_ingest_accounts_for_every_line(spark, shards, output):
    ingest_shards(spark, shards, output)
    store = ingest_shards(spark, shards, output)
    assert (store.table("documents").count(), store.row_count("quarantine")) == (8, 1)
    assert store.notes == {"n_lines": 10, "n_blank": 1}


def test_cli_runs_job_and_shows_outputs(spark, shards, output, capsys):
    assert main(["similar", shards, output, "-k", "2", "--features", "1000"]) == 0
    assert main(["show", output, "quarantine"]) == 0
    stdout = capsys.readouterr().out
    assert "A cat, a CAT and a dog!..." in stdout and "made-up junk" in stdout
    assert main(["similar", shards, output, "--query-id", "99"]) == 1
    assert "no document 99" in capsys.readouterr().err


def test_cli_accepts_vocabulary_limits(spark, shards, output):
    assert (
        main(
            [
                "similar",
                shards,
                output,
                "--vocabulary",
                "--min-docs",
                "1",
                "--max-doc-share",
                "0.125",
            ]
        )
        == 0
    )
    assert open_store(spark, output).table("statistics").first().kept_terms == 11


def test_cli_lists_and_runs_queries(spark, awkward_crawl, output, capsys):
    assert main(["queries"]) == 0
    assert "document_count" in capsys.readouterr().out
    assert main(["query", "document_count", awkward_crawl, "--output", output]) == 0
    assert open_store(spark, output).table("result").collect() == [(150,)]
    assert main(["query", "nonesuch", awkward_crawl]) == 1


def test_readme_example_runs(spark, awkward_crawl):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example.replace("crawl/", f"{awkward_crawl}/"), {"spark": spark})
