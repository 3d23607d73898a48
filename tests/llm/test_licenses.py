"""Tests for license detection, using synthetic notices and hard negatives held out from training."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from termweave.llm import licenses
from termweave.llm.queries import license_families
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    load_sample_texts,
    with_passthrough_columns,
)
from tests.support import assert_same_rows

HELD_OUT_NOTICES = {
    "This little library is released under the MIT license; see the file COPYING.": "MIT",
    "Copyright 2031 Example Corp. LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (the 'License').": "Apache",
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General"
    " Public License as published by the Free Software Foundation.": "GPL",
    "The plugin is distributed under the terms of the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is available under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions.": "BSD",
    "Photo by A. Nonymous, licensed under CC BY 4.0": "CC-BY",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "These notes are licensed under CC BY-NC 4.0 by their author.": "CC-BY-NC",
    "© 2031 Beispiel GmbH. Alle Rechte vorbehalten.": "proprietary",
    f"{' '.join(generate_text(0, 3000).split())} All rights reserved.": "proprietary",
    "He lost his license after the race at MIT.": "unknown",
    "The Apache helicopter was released under guard.": "unknown",
    "Licensed under the Example Community Source Agreement.": "unknown",
    "We compare the GPL with other choices in a later chapter.": "unknown",
    "All tables are reserved, and the rights of guests are protected.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    templates = licenses.standard_templates(spark)
    background = documents(
        spark, [(seed, generate_text(seed, 60)) for seed in range(1500)]
    )
    return licenses.train_license_model(
        licenses.bootstrap_examples(templates, background), templates
    )


def test_classifies_held_out_notices_and_rejects_hard_negatives(spark, model):
    scanned = licenses.scan_documents(
        documents(spark, enumerate(HELD_OUT_NOTICES)), model
    )
    assert not re.search("Python|Arrow", get_physical_plan(scanned))
    assert [row.family for row in sorted(scanned.collect())] == list(
        HELD_OUT_NOTICES.values()
    )


def test_predicted_notice_requires_template_match(spark, model):
    scrambled_docs = documents(
        spark, [(0, "License MIT the under released, the MIT License")]
    )
    row = licenses.scan_paragraphs(scrambled_docs, model).first()
    assert row.probability > 0.5 and row.similarity < 0.7 and row.family == "unknown"


def test_probabilities_are_calibrated_on_held_out_examples(spark, model):
    background = documents(
        spark, [(seed, generate_text(seed, 60)) for seed in range(5000, 6500)]
    )
    templates = licenses.standard_templates(spark).withColumn(
        "text", concat("text", lit("."))
    )
    held_out = licenses.bootstrap_examples(templates, background)
    labelled = held_out.select(
        (col("family") != "unknown").cast("long").alias("doc_id"), "text"
    )
    scanned = licenses.scan_paragraphs(labelled, model)
    labels, probabilities = np.array(
        scanned.select("doc_id", "probability").collect()
    ).T
    assert (
        np.abs(
            np.bincount((10 * probabilities).astype(int), probabilities - labels)
        ).sum()
        / len(labels)
        < 0.03
    )


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{generate_text(2, 40_000)}\nReleased under the MIT License.\n\nAll rights reserved.\r\nAll rights reserved."
    docs = documents(
        spark, [*make_edge_case_rows(), (70, mixed_text), (70, mixed_text)]
    )
    docs = with_passthrough_columns(
        docs, "family", "terms", "counts", "key", "paragraph"
    )
    expected = [(doc_id, 0, []) for doc_id, _ in set(make_edge_case_rows())] + [
        (70, 3, ["MIT", "proprietary"])
    ]
    assert_same_rows(
        licenses.scan_documents(docs, model).select("doc_id", "n_notices", "families"),
        expected,
    )


def test_empty_input_trains_model_and_returns_no_rows(spark, empty_crawl):
    assert license_families(spark, empty_crawl).collect() == []


def test_sample_license_families_match_notices(spark, sample_crawl, model):
    phrases = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    texts = load_sample_texts(sample_crawl)
    expected = [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in texts
    ]
    assert_same_rows(
        licenses.scan_documents(documents(spark, texts), model).select(
            "doc_id", "families"
        ),
        expected,
    )


def test_training_raises_without_labelled_notices(spark):
    templates = licenses.standard_templates(spark)
    with pytest.raises(ValueError, match="too few"):
        licenses.train_license_model(
            templates.withColumn("family", lit(None).cast("string")), templates
        )
