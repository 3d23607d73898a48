"""Tests for window fingerprints, multi-index lookup and match verification against Python reference implementations."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from termweave.llm import decontamination, window_hashes
from termweave.llm.decontamination import (
    ContaminationConfig,
    find_leaks,
    flag_contaminated,
)
from termweave.llm.queries import SCHEMAS, benchmark_contamination
from termweave.operators import joins
from termweave.sources.literals import create_dataframe
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, run_sql

ALL_WINDOW_SHAPES = {size: [3, 4, 5] for size in window_hashes.CHUNK_SIZES}


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower().replace("ß", "ss"))


def ngrams(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def simhash(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
    )
    bit_counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int(np.packbits(2 * bit_counts > len(words)).view(np.int64)[0])


def items(spark, rows):
    return create_dataframe(spark, SCHEMAS["benchmark"], *zip(*rows))


def simhash_distance(words, other_words):
    return ((simhash(words) ^ simhash(other_words)) % 2**64).bit_count()


def compute_window_hashes(spark, texts, shapes=ALL_WINDOW_SHAPES):
    df = create_dataframe(
        spark, "key int, words array<string>", range(len(texts)), texts
    )
    return window_hashes.explode_windows(df, shapes)


@pytest.mark.parametrize(
    "shapes", [ALL_WINDOW_SHAPES, {2: [5], 8: [3, 4]}], ids=["all", "some"]
)
def test_window_fingerprints_match_reference_simhash_across_sections(
    spark, monkeypatch, shapes
):
    monkeypatch.setattr(window_hashes, "SECTION_WORDS", 64)
    texts = [
        tokenize(generate_text(seed, n_words))
        for seed, n_words in enumerate([0, 2, 3, 64, 203])
    ]
    windows = compute_window_hashes(spark, texts, shapes)
    expected = [
        (key, start, size * count, simhash(words[start : start + size * count]))
        for key, words in enumerate(texts)
        for size, counts in shapes.items()
        for count in counts
        for start in range(0, len(words) - size * count + 1, size)
    ]
    assert_same_rows(
        windows.select("key", "position", "n_words", "fingerprint"), expected
    )


def test_index_returns_exactly_the_fingerprints_within_hamming_radius(spark, capsys):
    rng = random.Random(0)
    config = ContaminationConfig()
    item = tokenize(generate_text(0, 40))
    texts = [
        [f"other{rng.random()}" if rng.random() < 0.04 else word for word in item]
        for _ in range(300)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    windows = compute_window_hashes(session, texts)
    specs = decontamination._window_specs(
        decontamination._prepare_items(items(session, [(0, " ".join(item))]), config),
        config,
    )
    candidates = decontamination._find_candidates(
        windows, decontamination._build_index(specs.filter("radius > 0"), config, 0, 1)
    )
    distances = {
        (key, position, offset): simhash_distance(
            words[position : position + 32], item[offset : offset + 32]
        )
        for key, words in enumerate(texts)
        for position in (0, 8)
        for offset in range(9)
    }
    assert {7, 8} <= set(distances.values())
    expected = {
        (key, position - offset)
        for (key, position, offset), distance in distances.items()
        if distance <= 7
    }
    assert_same_rows(candidates.select("key", "start"), expected)

    candidates.explain("codegen")
    codegen = capsys.readouterr().out
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8000
        and "Python" not in codegen
    )


def test_finds_exact_copies_at_any_length_and_offset(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(window_hashes, "SECTION_WORDS", 32)
    lengths = [*range(5, 20), 30, 31, 32, 62, 63, 64, 95, 400]
    benchmark = [(length, generate_text(length, length)) for length in lengths]
    rows = [
        (100 * n + start, f"{generate_text(start + 999, start)} {text}")
        for n, text in benchmark
        for start in range(17)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        items(spark, benchmark),
        ContaminationConfig(max_index_rows=20_000),
    ).collect()
    expected = [(doc_id, doc_id // 100, 1.0) for doc_id, _ in rows]
    assert_same_rows(
        [(row.doc_id, row.item_id, row.similarity) for row in leaks], expected
    )
    assert all(
        abs(row.start - row.doc_id % 100) <= row.item_id // 8 + 1 for row in leaks
    )


def test_verification_weights_shingles_by_idf_and_rejects_reordered_words(spark):
    preamble, first, second = (
        tokenize(generate_text(seed, n_words))
        for seed, n_words in ((1, 50), (2, 30), (3, 30))
    )
    benchmark = [
        preamble + first,
        preamble + second,
        preamble + tokenize(generate_text(4, 30)),
    ]
    edited = [*benchmark[0][:70], "changed", *benchmark[0][71:]]
    swapped = [benchmark[0][i ^ 1] for i in range(80)]
    only_preamble = preamble + tokenize(generate_text(5, 30))
    texts = [
        " ".join(edited),
        "!! ".join(benchmark[1]).upper(),
        " ".join(swapped),
        " ".join(only_preamble),
    ]
    doc_freq = Counter(gram for words in benchmark for gram in set(ngrams(words)))
    weights = [(gram, math.log1p(3 / doc_freq[gram])) for gram in ngrams(benchmark[0])]
    similarity = sum(
        weight for gram, weight in weights if gram in ngrams(edited)
    ) / sum(weight for _, weight in weights)
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        items(spark, list(enumerate(map(" ".join, benchmark)))),
    )
    assert sorted(leaks.drop("start").collect()) == [
        (0, 0, pytest.approx(similarity)),
        (1, 1, 1.0),
    ]


def test_near_duplicate_detection_matches_brute_force(spark):
    rng = random.Random(0)
    benchmark = {
        n_words: tokenize(generate_text(n_words, n_words))
        for n_words in range(10, 130, 3)
    }
    rows, expected = [], []
    for doc_id in range(1500):
        item = benchmark[rng.choice(list(benchmark))]
        words = list(item)
        for i in rng.choices(range(len(item)), k=rng.randint(1, 4)):
            words[i : i + rng.randrange(2)] = ["edited"] * rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{generate_text(-doc_id - 999, rng.randrange(20))} {' '.join(words)}",
            )
        )
        if (
            similarity := len(set(ngrams(item)) & set(ngrams(words)))
            / len(ngrams(item))
        ) >= 0.8:
            expected.append((doc_id, len(item), similarity))
    leaks = find_leaks(
        documents(spark, rows),
        items(spark, [(n, " ".join(words)) for n, words in benchmark.items()]),
    )
    assert (
        300 < sum(similarity < 1 for *_, similarity in expected)
        and len(expected) < 1400
    )
    assert_same_rows(leaks.drop("start"), expected)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_crawl
):
    benchmark = [
        f" {' '.join(tokenize(text))} "
        for text, in run_sql("SELECT text FROM benchmark", sample_crawl)[1]
    ]
    texts = [
        (doc_id, f" {' '.join(tokenize(text))} ")
        for doc_id, text in load_sample_texts(sample_crawl)
    ]
    expected = [
        (doc_id, any(item in text for item in benchmark)) for doc_id, text in texts
    ]
    assert any(flag for _, flag in expected)
    assert_same_rows(
        benchmark_contamination(spark, sample_crawl).select("doc_id", "contaminated"),
        expected,
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    item = generate_text(77, 30)
    null_id_item = generate_text(78, 30)
    extra_columns = ["key", "leak", "words", "fingerprint", "start"]
    invalid_items = [(1, None), (2, ""), (3, "Two words")]
    benchmark = items(
        spark,
        [(9, item), (4, item.upper()), (4, item), (None, null_id_item), *invalid_items],
    )
    long_leaks = [(70, f"{generate_text(2, 40_000)} {item}"), (72, f"{item} " * 500)]
    leaks = [*long_leaks, (71, item), (71, item), (None, item), (50, null_id_item)]
    docs = with_passthrough_columns(
        documents(spark, make_edge_case_rows() + leaks), *extra_columns, "contaminated"
    )
    rows = flag_contaminated(
        docs, with_passthrough_columns(benchmark, *extra_columns)
    ).collect()
    expected = [(*row, False, 0, None) for row in make_edge_case_rows()]
    expected += [(*row, True, 1, None if row[0] == 50 else 4) for row in leaks]
    assert_same_rows(
        [
            (row.doc_id, row.text, row.contaminated, row.n_items, row.item_id)
            for row in rows
        ],
        expected,
    )
    assert_columns_preserved(rows, *extra_columns)


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), items(spark, [(0, generate_text(0, 20))])
        ).collect()
        == []
    )
    assert (
        flag_contaminated(documents(spark, [(0, generate_text(0))]), items(spark, []))
        .first()
        .contaminated
        is False
    )
