"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from termweave.operators.analysis import Analyzer
from termweave.queries import streams
from termweave.sources.store import Store, open_store
from termweave.sources.tables import stream_table
from termweave.streaming import batches, monitoring, scoring, tracking
from termweave.streaming.ingest import ingest_arriving_shards
from tests.crawls import make_skewed_tables, to_json_lines, write_shard, write_table
from tests.support import assert_same_rows


@pytest.fixture
def crashes(monkeypatch):
    """Inject two failures into every stream: just before committing batch 1 and just after committing batch 2."""
    original_commit = Store.commit
    injected_failures = set()

    def flaky_commit(store):
        batch_key = store.folder, store.notes.get("last_batch")
        if batch_key in injected_failures or batch_key[1] not in (1, 2):
            return original_commit(store)
        injected_failures.add(batch_key)
        if batch_key[1] == 2:
            original_commit(store)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Store, "commit", flaky_commit)
    return injected_failures


def run_after_two_crashes(start_query):
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query().awaitTermination()
    return start_query()


@pytest.fixture
def shuffled_crawl(spark, tmp_path, monkeypatch, crashes):
    """A crawl with an out-of-order change feed in four micro-batches, read by streams that fail and restart."""
    tables = make_skewed_tables()
    feed = tables.pop("doc_feed")
    random.Random(1).shuffle(feed)
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    for file_index in range(4):
        write_table(
            tmp_path / "doc_feed.parquet" / f"{file_index}.parquet",
            "doc_feed",
            feed[file_index::4],
        )
    monkeypatch.setattr(
        streams, "stream_table", lambda *args: stream_table(*args, files_per_batch=1)
    )
    for module in (monitoring, scoring, tracking):
        monkeypatch.setattr(
            module,
            "start_batches",
            lambda *args: run_after_two_crashes(lambda: batches.start_batches(*args)),
        )
    return str(tmp_path)


def test_each_page_is_classified_exactly_once(spark, shuffled_crawl):
    expected = {
        change[:2] for change in make_skewed_tables()["doc_feed"] if not change[2]
    }
    assert_same_rows(
        streams.stream_topic_scoring(spark, shuffled_crawl)
        .dropna()
        .select("change_id", "doc_id"),
        expected,
    )


def test_incoming_shards_are_appended_exactly_once(spark, tmp_path, crashes):
    def start_query():
        return ingest_arriving_shards(
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            Analyzer(("the",)),
            files_per_batch=1,
        )

    write_shard(tmp_path / "in" / "d.json.gz", to_json_lines("The d", "The d"))
    start_query().awaitTermination()
    for name in "cab":
        write_shard(
            tmp_path / "in" / f"{name}.json.gz",
            ["", "made-up junk", *to_json_lines(f"The {name}")],
        )
    run_after_two_crashes(start_query).awaitTermination()
    store = open_store(spark, f"{tmp_path}/out")
    lines = [("a", 2), ("b", 2), ("c", 2), ("d", 0), ("d", 1)]
    assert_same_rows(
        store.table("documents"),
        [(f"{name}.json.gz", line, None, 2, [name]) for name, line in lines],
    )
    assert_same_rows(
        store.table("quarantine"),
        [(f"{name}.json.gz", 1, "made-up junk") for name in "abc"],
    )


def test_running_stream_ingests_new_shards(spark, tmp_path):
    write_shard(tmp_path / "in" / "a.json.gz", to_json_lines("early"))
    query = ingest_arriving_shards(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", Analyzer(), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_shard(tmp_path / "b.json.gz", to_json_lines("late"))
        (tmp_path / "b.json.gz").rename(tmp_path / "in" / "b.json.gz")
        # The first call may return based on a directory listing that started before the shard arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    documents_df = open_store(spark, f"{tmp_path}/out").table("documents")
    assert_same_rows(documents_df.select("terms"), [(["early"],), (["late"],)])
