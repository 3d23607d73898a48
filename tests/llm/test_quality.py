"""Tests for the quality rules, using a pure Python reference implementation and synthetic low-quality text."""

import math
import random
import re
from collections import Counter

import pytest

from termweave.llm.quality import QualityRules, fit_language_profiles, evaluate_quality
from termweave.llm.queries import quality_verdicts
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support import assert_same_rows, run_sql

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LOW_QUALITY_TEXTS = {
    "symbols": " ".join(f"{word}###" for word in generate_text(1).split()),
    "shouting": " ".join(f"{word}!!" for word in generate_text(2).upper().split()),
    "menu": " | ".join(word for word in generate_text(3).split() if len(word) > 4),
    "figures": " ".join(str(7919 * i) for i in range(200)),
    "stuffed": " ".join(f"the {word} the the" for word in generate_text(4).split()),
}


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        len(words),
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit profiles for two languages. A third of the rows are repetitive text, and a few more are otherwise low quality."""
    clean_rows = [
        (generate_text(seed, 300, lang), lang)
        for lang in ("en", "de")
        for seed in range(100, 160)
    ]
    noisy_rows = [
        (text, "en") for text in [*LOW_QUALITY_TEXTS.values(), *["the " * 300] * 30]
    ] + [("der " * 300, "de")] * 30
    return fit_language_profiles(
        documents(
            spark,
            [(doc_id, *row) for doc_id, row in enumerate(clean_rows + noisy_rows)],
        )
    )


def test_sample_metrics_match_reference_and_verdicts_agree_with_labels(
    spark, sample_crawl
):
    rows = quality_verdicts(spark, sample_crawl).collect()
    texts = load_sample_texts(sample_crawl)
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in rows],
        [reference_base_metrics(*row) for row in texts],
    )
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", sample_crawl)[1])
    confusion = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.25 * confusion[0, False]
    )


def test_drops_divergent_texts_and_keeps_clean_texts_for_any_language(
    spark, references
):
    clean_rows = [
        (generate_text(seed, n_words), lang)
        for seed in range(20)
        for n_words in (25, 900)
        for lang in ("en", None, "xx")
    ]
    rows = [
        *clean_rows,
        *((text, "en") for text in LOW_QUALITY_TEXTS.values()),
        (generate_text(5, 900, "de"), "en"),
        (LOW_QUALITY_TEXTS["symbols"], None),
    ]
    verdicts = evaluate_quality(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]),
        references,
    ).collect()
    assert not any(row.base_failed for row in verdicts)
    assert sorted(row.doc_id for row in verdicts if row.kept) == list(
        range(len(clean_rows))
    )


def test_distances_match_jensen_shannon_reference(spark, references):
    def jensen_shannon_distance(counts, probabilities):
        pairs = [
            (count / sum(counts), p)
            for count, p in zip(counts, probabilities, strict=True)
        ]
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    profile = references.by_language.filter("lang = 'en'").first().reference
    row = evaluate_quality(
        documents(spark, [(0, "the Élan of\nthe 42, no?! #")]), references
    ).first()
    word_counts = [{"the": 2, "of": 1}.get(word, 0) for word in profile.common_words]
    assert profile.common_words[:3] == ["the", "of", "and"]
    assert row.char_distance == pytest.approx(
        jensen_shannon_distance([6, 13, 1, 2, 1, 2, 1], profile.char_shares)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([*word_counts, 4], profile.word_shares)
    )


def test_short_texts_skip_histogram_checks(spark, references):
    rules = QualityRules(min_chars_compared=10**4, min_words_compared=10**4)
    assert (
        evaluate_quality(
            documents(spark, enumerate(LOW_QUALITY_TEXTS.values())), references, rules
        )
        .filter("NOT kept")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None, None), (1, LOW_QUALITY_TEXTS["symbols"], "en")]],
    ids=["empty", "too few"],
)
def test_only_base_rules_apply_without_language_profiles(spark, rows):
    docs = documents(spark, rows)
    verdicts = evaluate_quality(docs, fit_language_profiles(docs)).select(
        "doc_id", "kept"
    )
    assert_same_rows(verdicts, [(0, False), (1, True)][: len(rows)])


def test_evaluation_runs_in_jvm_and_splits_each_text_once(spark, references):
    plan = get_physical_plan(
        evaluate_quality(documents(spark, [(0, "a")]).checkpoint(), references)
    )
    assert (
        not re.search("Python|Arrow|SortMerge", plan)
        and plan.count("array_remove(split(") == 1
    )
