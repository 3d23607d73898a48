"""URL allowlist and blocklist filtering by longest match in a broadcast trie."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from termweave.llm.columns import append_fields, ascii_lower
from termweave.operators.joins import unique_column_name
from termweave.sources.scratch import IterationCheckpointer, materialize

# Approximate memory footprint of a trie node in a Python worker.
BYTES_PER_NODE = 300


class Match(NamedTuple):
    """A rule match. Greater matches take precedence: longer rule, then longer host, then block over allow."""

    length: int = -1
    host_length: int = 0
    blocks: bool = False
    rule: str = ""


@dataclass(slots=True)
class Trie:
    """A rule trie whose edges are host labels in reverse order, followed by complete path segments.

    Segments keep their trailing slash to distinguish them from labels. The text after a rule's last
    slash only has to be a prefix of a segment, so each node keys its rules by that text in ``endings``.
    """

    children: dict[str, Trie] = field(default_factory=dict)
    endings: dict[str, Match] = field(default_factory=dict)
    longest_ending: int = -1

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, bool]]) -> Trie:
        root = cls()
        for host, path, is_block_rule in rules:
            *segments, ending = path.split("/")
            node = root
            for edge in [
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ]:
                node = node.children.setdefault(edge, cls())
            match = Match(len(host + path), len(host), is_block_rule, host + path)
            node.endings[ending] = max(match, node.endings.get(ending, match))
            node.longest_ending = max(node.longest_ending, len(ending))
        return root

    def matches(self, host: str, path: str) -> Iterator[Match]:
        """Yield the rules for ``host`` or its parent domains whose path is a prefix of ``path``."""
        node = self
        for label in reversed(host.split(".")):
            if (node := node.children.get(label)) is None:
                return
            yield from node._path_matches(path)

    def _path_matches(self, path: str) -> Iterator[Match]:
        node = self
        for segment in path.split("/"):
            for length in range(min(len(segment), node.longest_ending) + 1):
                if match := node.endings.get(segment[:length]):
                    yield match
            if (node := node.children.get(f"{segment}/")) is None:
                return


def parse_host_and_path(url: Column) -> Column:
    """Extract the lowercased host after the first ``://`` and the path without query or fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _best_match(rules: DataFrame, current_best: Column) -> Column:
    """Broadcast ``rules`` as a trie and return the best of their matches and ``current_best``."""
    broadcast_trie = rules.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(Trie.of(rules.collect()))
    )

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        root = cloudpickle.loads(broadcast_trie.value)
        for batch in batches:
            hosts, paths, prev_matches = batch.flatten()
            rows = zip(hosts.to_pylist(), paths.to_pylist(), prev_matches.to_pylist())
            yield pa.array(
                [
                    max([Match(**best), *root.matches(host, path)])
                    for host, path, best in rows
                ],
                prev_matches.type,
            )

    schema = "length int, host_length int, blocks boolean, rule string"
    return arrow_udf(match_batches, schema)(struct("host", "path", current_best))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_trie_bytes: int = 256 << 20,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``, without a shuffle.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then the
    longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A rule set whose trie would exceed ``max_trie_bytes`` is applied in partitions, with the same result.

    A null URL, or one without ``://``, has an empty host and path. A rule without a host matches nothing,
    and one without a path matches every path. An invalid verdict raises ``ValueError``. Duplicate rows
    are preserved, duplicate rules have no effect, and either table may be empty. Long URLs are not
    truncated. Other columns are preserved unless they share a name with an output column.
    """
    usable_rules = rules.filter(col("host") != "").withColumn(
        "path", coalesce("path", lit(""))
    )
    rule = concat("host", "path")
    trie_bytes, is_valid = usable_rules.agg(
        F.sum(2 * octet_length(rule) + BYTES_PER_NODE * size(split(rule, "[./]"))),
        bool_and(coalesce(col("verdict").isin("allow", "block"), lit(False))),
    ).first()
    if is_valid is False or default not in ("allow", "block"):
        raise ValueError("a verdict must be allow or block")
    entries = usable_rules.select(
        ascii_lower(col("host")).alias("host"), "path", col("verdict") == "block"
    )

    match_col = unique_column_name("best", pages)
    checkpointer = IterationCheckpointer()
    no_match = struct(
        *(lit(value).alias(name) for name, value in Match()._asdict().items())
    )
    with_match = append_fields(pages, parse_host_and_path(col("url"))).withColumn(
        match_col, no_match
    )
    n_partitions = math.ceil((trie_bytes or 0) / max_trie_bytes)
    for partition in range(n_partitions):
        if partition:
            with checkpointer.next():
                with_match = materialize(with_match)
        in_partition = pmod(xxhash64("host", "path"), lit(n_partitions)) == partition
        with_match = with_match.withColumn(
            match_col, _best_match(entries.filter(in_partition), col(match_col))
        )
    match = col(match_col)
    verdict = (
        when(match["length"] < 0, default)
        .when(match["blocks"], "block")
        .otherwise("allow")
    )
    return with_match.withColumns(
        {"rule": when(match["length"] >= 0, match["rule"]), "verdict": verdict}
    ).drop(match_col)
