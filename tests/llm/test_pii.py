"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from termweave.llm import queries
from termweave.llm.pii import detect_pii, redact
from termweave.llm.pii_candidates import (
    BASE_KINDS,
    KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    candidate_spans,
    span_features,
)
from termweave.llm.pii_examples import generate_synthetic_examples, make_example
from termweave.llm.pii_model import export_trees, labelled_candidates, train_span_model
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    load_sample_texts,
    make_invalid_utf8_df,
    with_passthrough_columns,
)
from tests.support import assert_same_rows


def reference_base_spans(text):
    """Find strict-format PII spans with naive regexes, as a reference for ``base_spans``."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def luhn_checksum(value):
        reversed_digits = enumerate(reversed(extract_digits(value)))
        return (
            sum(
                2 * digit - 9 * (digit > 4) if i % 2 else digit
                for i, digit in reversed_digits
            )
            % 10
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and luhn_checksum(value) == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference():
    rng, kind_counts = random.Random(0), Counter()
    parts = [*"01. -+()@aé_:", "25", "256", "0001", "4111", "1.", "+1 ", "b.c", "[at]"]
    for _ in range(30_000):
        text = "".join(rng.choices(rng.sample(parts, 6), k=rng.randrange(20)))
        assert base_spans(text) == reference_base_spans(text)
        assert re.search(PREFILTER_PATTERN, text) or not [
            *base_spans(text),
            *candidate_spans(text),
        ]
        kind_counts.update(span.kind for span in base_spans(text))
    assert min(kind_counts[kind] for kind in BASE_KINDS) > 50


@pytest.mark.parametrize("run", ["a", "7", "a.", "a@", "1.", "+1", "f:", "a-", "+1("])
def test_scans_repetitive_input_in_linear_time(run):
    text = f"{run * 100_000} @ 0.0.0.{'0' * 5000}1"
    start = time.process_time()
    assert base_spans(text)[-1].kind == "ip"
    sum(1 for _ in candidate_spans(text[:20_000] if run == "1." else text))
    assert time.process_time() - start < 5


def test_sample_base_spans_match_reference_and_clean_texts_have_no_spans(
    spark, sample_crawl, span_model, monkeypatch
):
    monkeypatch.setattr(queries, "train_span_model", lambda examples: span_model)
    texts = dict(load_sample_texts(sample_crawl))
    rows = queries.personal_data(spark, sample_crawl).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected_spans = sorted(
            reference_base_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not row.spans or re.search(r"@|\d.?\d.?\d", texts[row.doc_id])


def test_high_precision_and_recall_on_held_out_examples(spark, span_model):
    examples = dict(enumerate(map(make_example, range(10**6, 10**6 + 1500))))
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in examples.items()])
    rows = detect_pii(docs, span_model).collect()
    predicted = {(row.doc_id, *span) for row in rows for span in row.spans}
    model_only = predicted - {
        (row.doc_id, *span) for row in rows for span in row.base_spans
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in examples.items() for span in spans
    }
    assert len(model_only & expected) >= 0.95 * len(model_only)
    for kind in KINDS:
        assert (
            np.mean([span in predicted for span in expected if span[1] == kind]) >= 0.95
        ), kind


def test_probabilities_are_calibrated(span_model):
    examples = map(make_example, range(10**6, 10**6 + 1500))
    candidates = [
        (text, span, span in true_spans)
        for text, true_spans in examples
        for span in candidate_spans(text)
    ]
    features, labels = zip(
        *((span_features(text, span), label) for text, span, label in candidates)
    )
    probabilities = span_model.probabilities(np.array(features))
    bin_errors = np.bincount((10 * probabilities).astype(int), probabilities - labels)
    assert np.abs(bin_errors).sum() / len(labels) < 0.01


def test_redaction_depends_on_context_and_format(spark, span_model):
    expected = {
        "Call 212-555-0147 today": "Call [PHONE] today",
        "Your order 212-555-0147 has shipped": "Your order 212-555-0147 has shipped",
        "On 2031-04-17 at 12:30:45 we paid 1.234.567": "On 2031-04-17 at 12:30:45 we paid 1.234.567",
        "🙂 write to josé.doe@example.org or jo [at] example [dot] org": "🙂 write to [EMAIL] or [EMAIL]",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567"': 'token = "[SECRET]"',
        "in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001234567": "in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001234567",
        "version 192.0.2.1": "version [IP]",
    }
    actual = detect_pii(documents(spark, enumerate(expected)), span_model)
    assert dict(actual.select("text", "redacted").collect()) == expected


def test_overlapping_spans_merge_into_one_placeholder():
    spans = [
        Span("phone", 1, 5),
        Span("card", 2, 7),
        Span("ip", 3, 4),
        Span("ip", 7, 8),
    ]
    assert redact("0123456789", spans) == "0[PHONE][IP]89"


def test_handles_edge_case_rows(spark, span_model):
    pii_rows = [
        (70, "a@b.c " * 30_000, "[EMAIL] " * 30_000),
        *[(None, "a@b.c", "[EMAIL]")] * 2,
    ]
    rows = [
        *((doc_id, text, text) for doc_id, text in make_edge_case_rows()),
        *pii_rows,
    ]
    docs = with_passthrough_columns(
        documents(spark, [row[:2] for row in rows]), "fields", "spans", "Redacted"
    )
    actual = detect_pii(docs, span_model).collect()
    assert_same_rows([(row.doc_id, row.text, row.redacted) for row in actual], rows)
    assert all(bool(row.spans) == (row.text != row.redacted) for row in actual)
    assert_columns_preserved(actual, "fields")
    assert detect_pii(documents(spark, []), span_model).collect() == []
    assert (
        detect_pii(make_invalid_utf8_df(spark), span_model).first().redacted
        == "[EMAIL] \N{REPLACEMENT CHARACTER}"
    )


def test_exported_tree_scores_match_mllib(spark):
    candidates = (
        labelled_candidates(generate_synthetic_examples(spark, 100)).coalesce(1).cache()
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=4).fit(candidates)
    scored = gbt_model.transform(candidates).collect()
    features, margins = zip(
        *((row.features.toArray(), row.rawPrediction[1]) for row in scored)
    )
    assert sum(
        tree.predict(np.array(features)) for tree in export_trees(spark, gbt_model)
    ) == pytest.approx(margins)


def test_training_raises_without_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        train_span_model(generate_synthetic_examples(spark, 0))
