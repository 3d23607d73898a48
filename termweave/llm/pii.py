"""Detect and redact PII: all strict pattern matches, plus candidates that meet a model's confidence threshold."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from termweave.llm.columns import append_fields, repartition_if_small, text_or_empty
from termweave.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    candidate_spans,
    span_features,
)
from termweave.llm.pii_examples import SPANS_TYPE
from termweave.llm.pii_model import SpanModel

CANDIDATE_BATCH_SIZE = 20_000


def _predict_spans(texts: list[str], model: SpanModel) -> Iterator[list[Span]]:
    """Return each text's candidate spans that meet their threshold, sorted by descending probability, then length."""
    accepted: list[list[tuple[float, int, Span]]] = [[] for _ in texts]
    candidates = (
        (i, span) for i, text in enumerate(texts) for span in candidate_spans(text)
    )
    for batch in batched(candidates, CANDIDATE_BATCH_SIZE):
        probabilities = model.probabilities(
            np.array([span_features(texts[i], span) for i, span in batch])
        )
        for (i, span), probability in zip(batch, probabilities):
            if probability >= model.threshold(span.kind):
                accepted[i].append((-probability, span.start - span.end, span))
    return ([span for *_, span in sorted(scored_spans)] for scored_spans in accepted)


def _select_additional_spans(
    n_chars: int, base: list[Span], predicted: list[Span]
) -> Iterator[Span]:
    """Greedily select non-overlapping predicted spans in rank order; yield those not fully covered by base spans."""
    in_base, in_selected = np.zeros((2, n_chars), bool)
    for _, start, end in base:
        in_base[start:end] = True
    for span in predicted:
        if not in_selected[span.start : span.end].any():
            in_selected[span.start : span.end] = True
            if not in_base[span.start : span.end].all():
                yield span


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def redact(text: str, spans: list[Span]) -> str:
    """Replace spans, which must be sorted, with tags such as ``[EMAIL]``. Overlapping spans use the first one's tag."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base_spans``, ``spans`` (all detections) and ``redacted`` text columns in one pass, without a shuffle.

    Base spans are strict email, IP, card and phone matches, and are always kept. Each span has a ``kind``
    and ``start`` and ``end`` offsets in code points; spans are sorted by start, then kind. Overlaps between
    candidates are resolved by highest probability, then longest span.

    Null and empty texts have no spans, and texts without spans are returned unchanged. Rows are processed
    independently, so duplicates and null ids are preserved, and empty input returns no rows. Long texts
    are scanned in full, in linear time. Other columns are preserved unless they share an output column's name.
    """
    schema = StructType.fromDDL(
        f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}, redacted string"
    )
    arrow_type = to_arrow_type(schema)

    def scan_batch(batch: pa.Array) -> pa.Array:
        texts = batch.drop_null().to_pylist()
        results = [([], [], None)] * len(batch)
        for row, text, predicted in zip(
            np.flatnonzero(pc.is_valid(batch)), texts, _predict_spans(texts, model)
        ):
            base = _sort_spans(base_spans(text))
            spans = _sort_spans(
                [*base, *_select_additional_spans(len(text), base, predicted)]
            )
            results[row] = base, spans, redact(text, spans) if spans else None
        return pa.array(results, arrow_type)

    # Prefilter in the JVM so only texts that may match are sent to Python. The UDF returns only modified texts.
    candidate_text = when(
        text_or_empty().rlike(PREFILTER_PATTERN), make_valid_utf8("text")
    )
    scanned = append_fields(
        repartition_if_small(docs), arrow_udf(scan_batch, schema)(candidate_text)
    )
    return scanned.withColumn("redacted", coalesce("redacted", "text"))
