"""Tests for trie-based URL filtering, compared with a linear scan of the rules."""

import random

import pytest

from termweave.llm.queries import url_verdicts
from termweave.llm.queries_sql import URL_VERDICTS
from termweave.llm.url_filter import apply_url_rules
from termweave.sources.literals import create_dataframe
from tests.llm.corpora import (
    assert_columns_preserved,
    get_physical_plan,
    with_passthrough_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


def make_rules_df(spark, rules):
    return create_dataframe(
        spark, "host string, path string, verdict string", *zip(*rules)
    )


def judged(spark, urls, rules, **options):
    return apply_url_rules(
        create_dataframe(spark, "url string", urls),
        make_rules_df(spark, rules),
        **options,
    )


def test_sample_matches_reference_sql_without_shuffle(spark, sample_crawl):
    verdicts = url_verdicts(spark, sample_crawl)
    assert "Exchange" not in get_physical_plan(verdicts)
    assert_matches_sql(verdicts, URL_VERDICTS, sample_crawl)


@pytest.mark.parametrize(
    "max_trie_bytes", [1 << 20, 30_000], ids=["one trie", "in parts"]
)
def test_longest_matching_rule_takes_precedence(spark, max_trie_bytes):
    rng = random.Random(0)

    def random_host_and_path(n_chars):
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))
        return ".".join(labels), "/" + "".join(rng.choices("ab/", k=n_chars))

    rules = [
        (*random_host_and_path(rng.randrange(4)), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    url_parts = [random_host_and_path(rng.randrange(7)) for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "block",
            )
        )
    urls = [f"x://{host}{path}" for host, path in url_parts]
    actual = judged(spark, urls, rules, default="block", max_trie_bytes=max_trie_bytes)
    assert_same_rows(actual.drop("url"), expected)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("ORG", "/", "block"), ("ORG", "/", "allow"), ("net", None, "block")]
    rules += [(None, "/", "block"), ("", "", "block")]
    long_path = "/a" * 50_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/x", "", "", None, "allow"),
        ("HTTP://É.Example.ORG/A?b#c", "É.example.org", "/A", "org/", "block"),
        ("http://example.org?to=http://x.net/", "example.org", "", None, "allow"),
        ("http://example.org:80/", "example.org:80", "/", None, "allow"),
        ("http://borg/a\nb", "borg", "/a\nb", None, "allow"),
        ("://net#/", "net", "", "net", "block"),
        (f"x://org{long_path}", "org", long_path, "org/", "block"),
    ]
    assert_same_rows(judged(spark, [row[0] for row in expected], rules), expected)


def test_handles_empty_tables_and_column_name_collisions(spark):
    assert judged(spark, [], [("org", "/", "block")]).collect() == []
    pages = with_passthrough_columns(
        create_dataframe(spark, "url string", ["x://a.org/"]),
        "best",
        "fields",
        "HOST",
        "verdict",
    )
    rows = apply_url_rules(pages, make_rules_df(spark, [])).collect()
    assert_columns_preserved(rows, "best", "fields")
    assert (rows[0].host, rows[0].rule, rows[0].verdict) == ("a.org", None, "allow")


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rejects_unknown_verdict(spark, verdict):
    with pytest.raises(ValueError, match="allow or block"):
        judged(spark, [], [("org", "/", verdict)])
