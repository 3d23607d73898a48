"""Small synthetic crawl datasets that cover common edge cases."""

from __future__ import annotations

import gzip
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termweave.sources.tables import SCHEMAS

START = datetime(2024, 3, 1)
TOPICS = ("cooking", "music", "sports")
SAMPLE_TEXTS = [
    "The cat sat on the mat.",
    "A cat, a CAT and a dog!",
    "The cat sat on the mat.",
    "Quartz is a mineral",
    "the and of",
    "",
    "I've got OS X 10.7",
    "Café dog_house",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "the and of",
    "?! -- ...",
    "  Größe  d'été\N{NO-BREAK SPACE}niño 10.7 a_b\r\nIT'S  ",
    "\N{KELVIN SIGN}elvin 🙂 丠亁 привет",
    "echo " * 300,
    "x" * 3000,
    "solitary",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_crawl(folder: Path, **tables: list[tuple]) -> str:
    """Write all crawl tables as Parquet. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _generate_text(rng: random.Random, topic: str) -> str:
    def sample_word() -> str:
        stem = rng.choice([topic, topic, "word", "the"])
        return stem if stem == "the" else f"{stem}{int(rng.expovariate(1 / 25))}"

    return (
        " ".join(sample_word() for _ in range(rng.choice([5, 20, 40, 90])))
        + " Copyright"
    )


def make_skewed_tables(n_pages: int = 150) -> dict[str, list[tuple]]:
    """Build crawl tables with duplicate texts and skewed keys.

    A third of the pages share one text. Hot keys account for a third each of the hosts, link targets and requests.
    """
    rng = random.Random(7)
    ids = [(i - 3) * (2**33 + 1) for i in range(n_pages)]
    topic_by_id = {doc_id: rng.choice(TOPICS) for doc_id in ids}
    texts = [_generate_text(rng, topic_by_id[doc_id]) for doc_id in ids]
    for i in range(3, n_pages, 3):
        texts[i], topic_by_id[ids[i]] = texts[0], topic_by_id[ids[0]]
    for i in range(5, n_pages, 9):
        texts[i] = f"{texts[i - rng.choice([1, 2])].upper()} revised{i}"
    texts[-len(EDGE_CASE_TEXTS) :] = EDGE_CASE_TEXTS

    def sample_skewed(hot_value, *other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def sample_id(hot_id: int) -> int | None:
        return sample_skewed(hot_id, None, 5, 6, *ids)

    def sample_text() -> str | None:
        return rng.choice(
            [
                rng.choice(texts),
                rng.choice(EDGE_CASE_TEXTS),
                _generate_text(rng, "fresh"),
            ]
        )

    def sample_time(days: int) -> datetime:
        return START + timedelta(minutes=30 * rng.randrange(48 * days))

    hosts = [
        None,
        "",
        "Big.example",
        "é.example",
        *(f"site{i}.example" for i in range(12)),
    ]
    pages = [
        (
            doc_id,
            sample_skewed("big.example", *hosts),
            f"/{doc_id}",
            None if doc_id % 11 == 0 else sample_time(4),
            text,
        )
        for doc_id, text in zip(ids, texts)
    ]
    changes = [
        (
            i,
            sample_skewed(ids[1], 5, 6, 7, *ids),
            i % 6 == 0,
            None,
            f"/v{i}",
            sample_time(1),
            START,
            sample_text(),
        )
        for i in range(90)
    ]
    timestamps = [
        "2024-03-05T17:00:09Z",
        "2024-02-30T00:00:00Z",
        "2024-03-05 17:00:09",
        "",
        17,
        None,
    ]
    lines = [
        json.dumps(
            {
                "text": text,
                "timestamp": rng.choice(timestamps),
                "url": rng.choice(["/a", "", None, 404]),
            }
        )
        for text in texts
    ]
    lines[4:4] = [
        "",
        " \t",
        "{}",
        "[]",
        "null",
        '{"text":"cut',
        '{"text":"inner"},"url":"/b"}',
        ' {"Tags":[{}]} ',
    ]
    labels = [
        (doc_id, None if doc_id % 13 == 0 else topic_by_id[doc_id], START)
        for doc_id in rng.sample(ids, 80)
    ]
    vectors = [
        sample_skewed(
            [1.0, -2.0, 0.5], [rng.gauss(0, 1) for _ in range(rng.choice([3, 5]))]
        )
        for _ in range(90)
    ]
    vectors += [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 2.0],
        [float("nan"), 1.0, 1.0],
        [float("-inf"), 1.0, 1.0],
        [-0.0, 4.0],
    ]
    return {
        "web_docs": rng.sample(pages, len(pages)),
        "documents": [
            (doc_id, text, "en", "made up", len(text or ""))
            for doc_id, text in zip(ids, texts)
        ],
        "doc_feed": changes + changes[::7],
        "crawl_lines": [
            (sample_skewed("b.gz", "a 1+%.gz", "B.gz"), i, line)
            for i, line in enumerate(lines)
        ],
        "topic_labels": [*labels, *labels[:5], (5, "travel", START)],
        "doc_pairs": [
            (i, sample_id(ids[i % 9]), sample_id(ids[2])) for i in range(400)
        ],
        "similar_requests": [
            (
                i,
                sample_id(ids[i % 2 - 1]),
                rng.choice([None, -1, 0, 1, 5, 60, 2**31 - 1]),
                START,
            )
            for i in range(60)
        ],
        "saved_searches": list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    "COOKING1 cooking2",
                    "music3 music3 unheard",
                    texts[0],
                ]
            )
        ),
        "stop_words": [(word,) for word in ("the", "and", "of", "it's", "s")],
        "embeddings": list(enumerate(vectors)),
    }


def make_tables_without_terms() -> dict[str, list[tuple]]:
    """Build pages, links, labels and requests for a corpus with an empty vocabulary."""
    texts = [None, "", "the", "?!"]
    return {
        "web_docs": [
            (doc_id, "a.example", None, START, text)
            for doc_id, text in enumerate(texts)
        ],
        "documents": [
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
        "doc_feed": [
            (0, 1, True, None, None, START, START, None),
            (1, 9, False, None, None, START, START, ""),
        ],
        "crawl_lines": [("a.gz", 0, "{}"), ("a.gz", 1, "")],
        "topic_labels": [(1, "music", START), (2, "sports", START)],
        "doc_pairs": [(0, 0, 1), (1, 2, 2)],
        "similar_requests": [(0, 1, None, START)],
        "saved_searches": [(0, "anything")],
        "stop_words": [("the",)],
        "embeddings": [(0, [0.0]), (1, None)],
    }


def write_shard(path: Path, lines: list[str]) -> None:
    """Write lines to a shard file, gzip-compressed if the path ends in ``.gz``."""
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def to_json_lines(*texts: str | None) -> list[str]:
    return [json.dumps({"text": text}) for text in texts]
