"""End-to-end pipeline tests on a corpus with injected defects. The email address and low-quality text are synthetic."""

import re
from pathlib import Path

import pytest

import corpus_pipeline
from termweave.llm.queries import SCHEMAS
from termweave.session import run_concurrently
from termweave.sources.literals import create_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_passthrough_columns,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import list_scratch_entries

BENCHMARK_ITEM = generate_text(900, 30)


@pytest.fixture
def folder(spark, tmp_path, span_model, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "train_span_model", lambda examples: span_model
    )
    create_dataframe(spark, SCHEMAS["benchmark"], [0], [BENCHMARK_ITEM]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_cleans_up_intermediates(spark, folder, ids_of):
    clean_rows = [(seed, generate_text(seed, 200)) for seed in range(30)] + [
        (30, generate_text(30, 9000))
    ]
    bad_rows = [
        (40, "too short"),
        (41, " ".join(f"{word}$$$" for word in generate_text(41).split())),
        (42, clean_rows[0][1]),
        (43, f"{clean_rows[30][1]} Postscript"),
        (44, f"{generate_text(44)} {BENCHMARK_ITEM} {generate_text(45)}"),
    ]
    pii_row = (50, f"{generate_text(50)} jo@example.org")
    documents(spark, [*clean_rows, *bad_rows, pii_row]).write.parquet(
        f"{folder}/documents.parquet"
    )
    scratch_before = list_scratch_entries(spark)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert_valid_packing(
        pieces, [*clean_rows, (50, f"{generate_text(50)} [EMAIL]")], ids_of, 4096
    )
    assert [
        name.split("-")[0] for name in list_scratch_entries(spark) - scratch_before
    ] == ["packing"]


@pytest.mark.parametrize(
    ("rows", "counts"),
    [([], [0] * 5), (make_edge_case_rows(), [6, 13, 17, 17, 17])],
    ids=["empty", "odd"],
)
def test_each_stage_handles_empty_and_edge_case_input(spark, folder, rows, counts):
    docs = with_passthrough_columns(
        documents(spark, rows),
        "kept",
        "key",
        "contaminated",
        "spans",
        "redacted",
        "length",
    )

    def run_stage(stage):
        result = stage(spark, docs, folder)
        if stage is corpus_pipeline.pack_sequences:
            return result.filter("piece = 0").count()
        assert result.dtypes == documents(spark, []).dtypes
        return result.count()

    assert (
        run_concurrently(
            spark, run_stage, [stage for _, stage in corpus_pipeline.STAGES]
        )
        == counts
    )


def test_readme_example_runs(spark, data_root):
    readme = (Path(corpus_pipeline.__file__).parent / "README.md").read_text()
    example = next(
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if ".llm." in code
    )
    exec(example.replace("crawl/", f"{data_root}/sf0.001/"), {"spark": spark})
