"""Tests that per-group vocabulary statistics keep task sizes bounded."""

import re

from termweave.operators import statistics
from termweave.queries.vocabulary import host_vocabulary_stats
from termweave.sources.files import estimate_input_bytes
from termweave.sources.tables import read_table
from tests.test_scale import get_physical_plan


def test_host_terms_are_repartitioned_by_input_size_before_aggregation(
    spark, sample_crawl, monkeypatch
):
    input_bytes = estimate_input_bytes(read_table(spark, sample_crawl, "web_docs"))
    monkeypatch.setattr(statistics, "INPUT_BYTES_PER_TASK", input_bytes // 300 + 1)
    plan = get_physical_plan(host_vocabulary_stats(spark, sample_crawl))
    _, pre_shuffle_plan = re.split(r"hashpartitioning\(host#\d+, term#\d+, 300\)", plan)
    assert "Aggregate" not in pre_shuffle_plan and plan.count("lower(") == 1
