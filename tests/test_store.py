"""Tests for atomic output commits and order-independent merges into keyed tables."""

import random
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from termweave.plans.corpus_table import (
    get_corpus_table,
    merge_into_corpus,
    store_corpus,
)
from termweave.session import run_concurrently
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import (
    IterationCheckpointer,
    cached,
    materialize,
    new_output_folder,
    create_scratch_path,
    scratch_scope,
    get_checkpoint_folder,
    write_measured,
)
from termweave.sources.store import open_store, publish
from tests.crawls import START
from tests.support import assert_same_rows, list_scratch_entries

CHANGE_SCHEMA = "change_id long, doc_id long, is_deleted boolean, crawled_at timestamp_ntz, text string"


def make_page_store(spark, path, n_pages):
    return store_corpus(
        spark.range(n_pages).select(
            col("id").alias("doc_id"), lit("stored").alias("text")
        ),
        path,
    )


def test_publish_replaces_all_outputs_and_retains_previous_version(spark, tmp_path):
    publish(spark, str(tmp_path), numbers=spark.range(3), extra={"a": 1})
    publish(spark, str(tmp_path), numbers=spark.range(0))
    current = open_store(spark, str(tmp_path))
    previous = open_store(spark, str(tmp_path), version=1)
    assert (
        current.table("numbers").count(),
        current.row_count("numbers"),
        "extra" in current,
    ) == (0, 0, False)
    assert (previous.table("numbers").count(), previous.document("extra")) == (
        3,
        {"a": 1},
    )
    with pytest.raises(FileNotFoundError, match="no output named 'extra'"):
        current.document("extra")


def test_staged_changes_are_invisible_until_committed(spark, tmp_path):
    staged = publish(spark, str(tmp_path), numbers=spark.range(3)).append(
        numbers=spark.range(2)
    )
    assert (
        staged.table("numbers").count(),
        open_store(spark, str(tmp_path)).table("numbers").count(),
    ) == (5, 3)
    staged.commit()
    assert open_store(spark, str(tmp_path)).row_count("numbers") == 5


def test_open_store_resolves_latest_version(spark, tmp_path):
    for version in range(1, 20):
        assert (
            open_store(spark, str(tmp_path)).note(last=version).commit().version
            == version
        )


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.note(writer="first").commit()
    with pytest.raises(FileExistsError):
        store.note(writer="second").commit()
    assert open_store(spark, str(tmp_path)).notes == {"writer": "first"}


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    make_page_store(spark, str(tmp_path), 2)
    changes = create_dataframe(
        spark, CHANGE_SCHEMA, [1], [0], [False], [START], ["new"]
    )
    with pytest.raises(Exception, match="executor lost"):
        merge_into_corpus(
            changes.withColumn("text", raise_error("executor lost").cast("string")),
            str(tmp_path),
        )
    corpus_df = get_corpus_table(open_store(spark, str(tmp_path))).rows()
    assert_same_rows(corpus_df.select("doc_id", "text"), [(0, "stored"), (1, "stored")])


@pytest.mark.parametrize(
    "n_pages", [6, 500], ids=["folded into the base", "folded into one part"]
)
def test_merge_is_order_independent(spark, tmp_path, monkeypatch, n_pages):
    monkeypatch.setattr("termweave.sources.store.MAX_PARTS", 2)
    rng = random.Random(n_pages)
    changes = [
        (
            n,
            rng.randrange(-3, 8),
            rng.random() < 0.3,
            START + timedelta(hours=rng.randrange(4)),
            str(n),
        )
        for n in range(32)
    ]
    expected = dict.fromkeys(range(n_pages), "stored")
    for _, doc_id, is_deleted, _, text in sorted(
        changes, key=lambda change: (change[3], change[0])
    ):
        expected[doc_id] = None if is_deleted else text
    rng.shuffle(changes)
    make_page_store(spark, str(tmp_path), n_pages)
    for batch in (changes[:8], changes[4:16], changes[16:24], changes[24:], changes):
        store = merge_into_corpus(
            create_dataframe(spark, CHANGE_SCHEMA, *zip(*batch)), str(tmp_path)
        )
    assert_same_rows(
        get_corpus_table(store).rows().select("doc_id", "text"),
        [row for row in expected.items() if row[1]],
    )
    assert (
        get_corpus_table(store)
        .winning(create_dataframe(spark, CHANGE_SCHEMA, *zip(*changes)))
        .isEmpty()
    )
    assert len(store.paths("corpus_changes")) <= 2


def test_scratch_paths_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert create_scratch_path(session, "trial").startswith(f"file:{tmp_path}/")
    assert get_checkpoint_folder(session) == get_checkpoint_folder(session)


def test_cluster_without_shared_warehouse_requires_checkpoint_dir():
    stub_context = SimpleNamespace(
        _jsc=SimpleNamespace(isLocal=lambda: False), getCheckpointDir=lambda: None
    )
    stub_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=stub_context
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(stub_session)


def test_persistent_outputs_use_warehouse_or_configured_output_dir(spark, tmp_path):
    assert new_output_folder(spark, "trial").startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    session = spark.newSession()
    session.conf.set("spark.termweave.output.dir", str(tmp_path))
    assert new_output_folder(session, "trial").startswith(f"{tmp_path}/trial-")


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark, tmp_path):
    source_df, _ = write_measured(spark.range(3))
    initial_entries = list_scratch_entries(spark)
    with scratch_scope():
        scratch_dfs = run_concurrently(
            spark, lambda df: write_measured(materialize(df))[0], [source_df, source_df]
        )
        output_df, _ = write_measured(
            scratch_dfs[0].union(scratch_dfs[1]), str(tmp_path / "kept")
        )
        assert len(list_scratch_entries(spark) - initial_entries) >= 2
    assert not list_scratch_entries(spark) - initial_entries
    assert (source_df.count(), output_df.count()) == (3, 6)


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    initial_entries = list_scratch_entries(spark)
    checkpointer = IterationCheckpointer()
    df = spark.range(3)
    for _ in range(3):
        with checkpointer.next():
            df, _ = write_measured(df.union(df))
    assert len(list_scratch_entries(spark) - initial_entries) == 1 and df.count() == 24


def test_cached_dataframe_is_unpersisted_on_exit(spark):
    with cached(spark.range(7)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
