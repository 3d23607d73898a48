"""Test tokenizers, stop word removal and previews against known examples and the equivalent MLlib stages."""

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql.functions import explode, lit, size

from termweave.functions.text import (
    UNICODE_SEPARATOR,
    length_label,
    split_on_whitespace,
    split_words,
    text_preview,
    token_preview,
    remove_words,
)
from termweave.operators.analysis import Analyzer
from termweave.sources import tables
from termweave.sources.tables import read_stop_words, read_table


def evaluate(spark, expression, *texts):
    df = spark.range(1).select(
        explode(lit(list(texts)).cast("array<string>")).alias("text")
    )
    return [value for value, in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("I've a_b 10.7 Café  x", ["i", "ve", "a_b", "10", "7", "caf", "x"]),
        ("Größe niño &amp;", ["gr", "e", "ni", "o", "amp"]),
        ("\N{KELVIN SIGN}elvin İzmir", ["kelvin", "i", "zmir"]),
        ("!!!", []),
        ("", []),
        (None, []),
    ],
)
def test_regex_tokenizer(spark, text, words):
    assert evaluate(spark, split_words("text"), text) == [words]


def test_unicode_tokenizer_preserves_accents_marks_and_joiners(spark):
    accented = "e\N{COMBINING ACUTE ACCENT}"
    joined = "a\N{ZERO WIDTH JOINER}b"
    actual = evaluate(
        spark,
        split_words("text", UNICODE_SEPARATOR),
        "Größe d'été",
        f"{accented} ΟΔΟΣ {joined} ½",
    )
    assert actual == [["größe", "d", "été"], [accented, "οδος", joined]]


@pytest.mark.parametrize(
    ("text", "words"),
    [
        (" A  b,\nC  ", ["", "a", "", "b,", "c"]),
        ("a\N{NO-BREAK SPACE}b\x0bc\f\r\n", ["a\N{NO-BREAK SPACE}b", "c"]),
        (" \t", []),
        ("", [""]),
        (None, [""]),
    ],
)
def test_whitespace_tokenizer(spark, text, words):
    assert evaluate(spark, split_on_whitespace("text"), text) == [words]


def test_lowercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert evaluate(spark, split_words("text"), "TITLE é") == [["title"]]
    finally:
        locale.setDefault(original_locale)


@pytest.mark.parametrize("tokenizer", ["regex", "whitespace"])
def test_terms_match_mllib(spark, sample_crawl, tokenizer):
    docs_df = Analyzer.english(tokenizer=tokenizer).apply(
        read_table(spark, sample_crawl, "web_docs").fillna("")
    )
    mllib_tokenizer = (
        RegexTokenizer(pattern=r"\W") if tokenizer == "regex" else Tokenizer()
    )
    docs_df = mllib_tokenizer.setParams(
        inputCol="text", outputCol="their_words"
    ).transform(docs_df)
    docs_df = StopWordsRemover(
        inputCol="their_words", outputCol="their_terms"
    ).transform(docs_df)
    assert docs_df.filter("words != their_words OR terms != their_terms").isEmpty()


def test_stop_word_removal_preserves_order_duplicates_and_nulls(spark):
    words = lit(["the", "cat", "", "it's", "cat", None, "a\\b", "${x}"])
    assert evaluate(
        spark, remove_words(words, ["the", "it's", "a\\b", "${x}"]), ""
    ) == [["cat", "", "cat", None]]
    assert evaluate(spark, size(remove_words(words, [])), "") == [8]


def test_previews_always_end_with_ellipsis(spark):
    assert evaluate(spark, text_preview("text", 3), "🙂a\nbc", "a", None) == [
        "🙂a\n...",
        "a...",
        "...",
    ]
    preview = token_preview(Analyzer.english().terms("text"), 4)
    actual = evaluate(spark, preview, "You'll find OS X (10.7) on the shelf", "the")
    assert actual == ["ll, find, os, x...", "..."]


def test_length_label_counts_code_points(spark):
    assert evaluate(spark, length_label("text"), "🙂" * 500, "a" * 501, None) == [
        0,
        1,
        0,
    ]


def test_rejects_unknown_tokenizer():
    with pytest.raises(ValueError, match="unknown tokenizer"):
        Analyzer(tokenizer="sentences")


def test_rejects_oversized_stop_word_list(spark, sample_crawl, monkeypatch):
    assert set(read_stop_words(spark, sample_crawl)) == set(
        Analyzer.english().stop_words
    )
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 100)
    with pytest.raises(ValueError, match="more than 100"):
        read_stop_words(spark, sample_crawl)
