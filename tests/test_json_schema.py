"""Tests for shard schema inference against the standard library's JSON parser. Malformed lines are synthetic."""

import json

import pytest

from termweave.operators.json_schema import infer_schema, explode_leaf_values
from termweave.plans.ingest import ingest_all_fields
from termweave.sources.literals import create_dataframe
from tests.crawls import write_shard
from tests.support import assert_same_rows


def load(spark, base_dir, **shards):
    for name, lines in shards.items():
        write_shard(base_dir / "shards" / f"{name}.gz", lines)
    return ingest_all_fields(spark, f"{base_dir}/shards", f"{base_dir}/out")


def test_infers_types_across_all_documents(spark, tmp_path):
    first = '{"n": 1, "big": 1, "x": 1, "huge": 1, "flag": true, "mixed": {"a": [1.50, "]"]}, "tags": ["a", null, "b"]}'
    second = f'{{"tags": [], "mixed": 1e2, "flag": null, "huge": {10**38}, "x": 0.5, "big": {1 - 10**38}, "n": -0}}'
    store = load(
        spark,
        tmp_path,
        a=[first, "", '{"cut": 1'],
        b=[f" {second}\t", '[{"listed": 1}]'],
    )
    expected = [
        ("a.gz", "/n", "integer", "1", None),
        ("a.gz", "/big", "integer", "1", None),
        ("a.gz", "/x", "double", None, 1.0),
        ("a.gz", "/huge", "double", None, 1.0),
        ("a.gz", "/flag", "boolean", "true", None),
        ("a.gz", "/mixed", "string", '{"a": [1.50, "]"]}', None),
        ("a.gz", "/tags/0", "string", "a", None),
        ("a.gz", "/tags/2", "string", "b", None),
        ("b.gz", "/n", "integer", "0", None),
        ("b.gz", "/big", "integer", str(1 - 10**38), None),
        ("b.gz", "/x", "double", None, 0.5),
        ("b.gz", "/huge", "double", None, 1e38),
        ("b.gz", "/mixed", "string", "1e2", None),
    ]
    assert_same_rows(
        explode_leaf_values(store.table("documents")).drop("line_no"), expected
    )
    assert store.row_count("quarantine") == 2
    assert dict(store.table("documents").dtypes)["tags"] == "array<string>"


def test_preserves_arbitrary_field_names_and_nesting(spark, tmp_path):
    names = [
        "Text",
        "text",
        "text_",
        "",
        "shard",
        "LINE_NO",
        "raw_line",
        "record",
        "row",
        "a.b",
        "`c d`",
        "é/~",
    ]
    nested = {
        "deep": [[{"A": "x", "a": None}], None, [{}]],
        "empty": {},
        "nothing": None,
    }
    lines = [
        json.dumps({name: name for name in names} | nested),
        r'{"text": 5, "text": "last\né\ud800"}',
        "{}",
    ]
    store = load(spark, tmp_path, a=lines)
    expected = [
        (0, "/" + name.replace("~", "~0").replace("/", "~1"), name) for name in names
    ]
    expected += [(0, "/deep/0/0/A", "x"), (1, "/text", "last\né?")]
    assert_same_rows(
        explode_leaf_values(store.table("documents")).select(
            "line_no", "field_path", "text_value"
        ),
        expected,
    )
    assert store.row_count("documents") == 3


@pytest.mark.parametrize("lines", [[], ["{}"]])
def test_shards_without_fields(spark, tmp_path, lines):
    documents = load(spark, tmp_path, a=lines).table("documents")
    assert (documents.columns, documents.count()) == (["shard", "line_no"], len(lines))
    assert explode_leaf_values(documents).isEmpty()


def test_rejects_dynamic_keys_exceeding_max_fields(spark):
    lines = create_dataframe(
        spark,
        "raw_line string",
        [json.dumps({f"user{user_id}": 1}) for user_id in range(20)],
    )
    with pytest.raises(ValueError, match="more than 10"):
        infer_schema(lines, max_fields=10)
