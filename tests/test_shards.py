"""Tests for reading and writing JSON Lines shards. All malformed lines are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import explode, lit

from termweave.functions.json_lines import (
    field_types,
    classify_line,
    parse_object,
    parse_utc_timestamp,
)
from termweave.sources.shards import (
    list_files,
    read_json_lines,
    read_shards,
    scan_lines,
    write_json_lines,
    write_shards,
)
from termweave.sources.tables import SCHEMAS, read_table
from tests.crawls import to_json_lines, write_shard
from tests.support import assert_same_rows


def evaluate(spark, expression, lines):
    return dict(
        spark.range(1)
        .select(explode(lit(list(lines))).alias("line"))
        .select("line", expression)
        .collect()
    )


def test_only_single_valid_json_objects_are_classified_as_documents(spark):
    documents = [
        "{}",
        ' {"text": null}\t',
        '{"text":"a"}\r',
        '{"a":{"b":[1,{}]},"a":2}',
    ]
    malformed = [
        '{"text":"cut',
        '{"text":"a"',
        '{"text":"a"} trailing',
        '{"text":"a"}}',
        '{"text":"a"}]',
        '{"text":"a"},"url":"b"}',
        '{"text":"a"},{"text":"b"}',
        '{"text":"a",}',
        "{'text':'a'}",
        '{"n":NaN}',
        '{"n":01}',
        '{"other":"raw\ttab"}',
        '[{"text":"a"}]',
        "null",
        '"text"',
        "\r",
    ]
    lines_by_kind = {
        "document": documents,
        "malformed": malformed,
        "blank": ["", " \t"],
    }
    expected = {line: kind for kind, lines in lines_by_kind.items() for line in lines}
    assert (
        evaluate(spark, classify_line("line", parse_object("line")), expected)
        == expected
    )


def test_extracts_top_level_text_field_as_string(spark):
    expected = {
        json.dumps({"text": "a\né🙂"}, ensure_ascii=True): "a\né🙂",
        '{"text":{"a":[1,true]}}': '{"a":[1,true]}',
        **{
            f'{{"text":{number}}}': number
            for number in ("17", "1.50", "1e2", "-1e999", "12345678901234567890.123")
        },
        r' {"a":[{"text":1},",}\""], "te\u0078t" : [1.50, {"b": "\u00e9]"}] ,"url":2} ': r'[1.50, {"b": "\u00e9]"}]',
        '{"text":"1.50 \\"is\\" text","url":1.0}': '1.50 "is" text',
        '{"text":1.0,"text":2.50}': "2.50",
        '{"inner":{"text":"a"},"Text":"b"}': None,
    }
    assert evaluate(spark, parse_object("line")["text"], expected) == expected


def test_parses_only_valid_timestamps_in_exact_format(spark):
    out_of_range = ["2023-02-29T00:00:00Z", "2024-03-05T24:00:00Z"]
    invalid = [
        *out_of_range,
        "2024-03-05T17:00:09",
        "2024-03-05T17:00:09Z\n",
        "2024",
        "",
    ]
    expected = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59)
    } | dict.fromkeys(invalid)
    assert evaluate(spark, parse_utc_timestamp("line"), expected) == expected


def test_field_types_treats_quoted_values_as_strings_and_uses_last_duplicate_key(spark):
    line = r'{"a":"1","A":-1.5e3,"b":"{\"x\"\\","c":{"a":1,"a":2},"":[],"d":"","e":true,"f":"x","f":null}'
    assert dict(evaluate(spark, field_types("line"), [line])[line]) == {
        "a": "string",
        "A": "number",
        "b": "string",
        "c": "object",
        "": "array",
        "d": "string",
        "e": "boolean",
        "f": "null",
    }


def test_documents_are_numbered_by_shard_name_then_line(spark, tmp_path):
    write_shard(
        tmp_path / "b.json.gz",
        [*to_json_lines("third"), "", "not json", *to_json_lines("third", None)],
    )
    write_shard(tmp_path / "B 1+%.json.gz", to_json_lines("first"))
    write_shard(tmp_path / "a" / "b.json.gz", ["[", *to_json_lines("second")])
    write_shard(tmp_path / "empty.json.gz", [])
    shards = read_shards(spark, str(tmp_path))
    assert_same_rows(
        shards.documents.select("doc_id", "shard", "line_no", "text"),
        [
            (0, "B 1+%.json.gz", 0, "first"),
            (1, "a/b.json.gz", 1, "second"),
            (2, "b.json.gz", 0, "third"),
            (3, "b.json.gz", 3, "third"),
            (4, "b.json.gz", 4, None),
        ],
    )
    assert_same_rows(
        shards.quarantine, [("a/b.json.gz", 0, "["), ("b.json.gz", 2, "not json")]
    )
    assert (shards.n_lines, shards.n_blank) == (8, 1)


def test_read_shards_accepts_file_path_or_glob(spark, tmp_path):
    for day in ("day1", "day2"):
        write_shard(tmp_path / day / "part.gz", to_json_lines(day))
    for path, names in {
        "day1/part.gz": ["part.gz"],
        "day*/": ["day1/part.gz", "day2/part.gz"],
    }.items():
        assert (
            sorted(
                row.shard
                for row in read_shards(spark, f"{tmp_path}/{path}").documents.collect()
            )
            == names
        )


def test_skips_remaining_shards_after_reaching_max_docs(spark, tmp_path):
    write_shard(tmp_path / "a.gz", ["", *to_json_lines("one")])
    write_shard(tmp_path / "b.gz", to_json_lines("two", "three"))
    (tmp_path / "c.gz").write_bytes(b"made up to fail any reader")
    assert_same_rows(
        read_shards(spark, str(tmp_path), max_docs=2).documents.select("text"),
        [("one",), ("two",)],
    )


def test_line_numbers_continue_across_uncompressed_file_splits(spark, tmp_path):
    write_shard(
        tmp_path / "long.json",
        [line for number in range(300) for line in (*to_json_lines(str(number)), "")],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    documents = read_shards(session, str(tmp_path)).documents
    assert (
        scan_lines(session, str(tmp_path)).select("split_start").distinct().count() > 5
    )
    assert_same_rows(
        documents.select("doc_id", "line_no", "text"),
        [(n, 2 * n, str(n)) for n in range(300)],
    )


def test_write_shards_preserves_names_and_line_numbers(spark, tmp_path):
    names = ["plain.json.gz", "a/b c+d%20=é", "007", ""]
    lines = [
        (name, line_no, f"line\r{line_no}")
        for name in names
        for line_no in (0, 1, 2, 5, 7, 8, 10**12)
    ]
    write_shards(
        spark.createDataFrame(lines, SCHEMAS["crawl_lines"]),
        f"{tmp_path}/out",
        lines_per_piece=4,
    )
    assert_same_rows(read_shards(spark, f"{tmp_path}/out").quarantine, lines)
    assert_same_rows(
        list_files(spark, f"{tmp_path}/out").groupBy("shard").count(),
        [(name, 4) for name in names],
    )


@pytest.mark.parametrize(
    "schema", [SCHEMAS["documents"], None], ids=["declared", "inferred"]
)
def test_json_lines_round_trip(spark, awkward_crawl, tmp_path, schema):
    documents = read_table(spark, awkward_crawl, "documents")
    write_json_lines(documents, f"{tmp_path}/out")
    assert_same_rows(
        read_json_lines(spark, f"{tmp_path}/out", schema).select(documents.columns),
        documents,
    )
