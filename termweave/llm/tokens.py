"""Encode documents as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from termweave.llm.batches import slice_batches, lengths_to_offsets
from termweave.llm.columns import text_or_empty

TEXT_BYTES_AT_ONCE = 3 << 20
MAX_REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 256
# Delimits the words in a batched tokenizer call, so the resulting ids can be split per word.
WORD_SEPARATOR = "~"
# A tokenizer is assumed to drop whitespace if encoding this text whole and word by word gives the same ids.
_SPACING_PROBE = " It's  a\ttest:\n\n12 34\r\n'll - - \x0b\x0cÉté e \N{COMBINING ACUTE ACCENT} ΟΔΟΣ  end. "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def select_tokenizer_input(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, substituting the replacement character for invalid UTF-8."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


class EncodedBatch(NamedTuple):
    """A batch of document ids, their concatenated token ids, and the token count of each document."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Encoding:
    """A tokenizer and its end-of-document id. Shipped with the job, so executors need no vocabulary file."""

    tokenizer: Tokenizer
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int) -> Encoding:
        """Load a tokenizer file, disabling any configured truncation or padding."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, end_id)

    @property
    def n_ids(self) -> int:
        return max(self.tokenizer.get_vocab_size(), self.end_id + 1)

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
        """Return a function that encodes a task's batches of ``doc_id`` and ``text``."""
        # Broadcast the tokenizer so it is built once per worker. Each extra instance would leak its cache.
        broadcast_tokenizer = spark.sparkContext.broadcast(self.tokenizer)
        end_id = self.end_id
        return lambda batches: encode_documents(
            batches, broadcast_tokenizer.value, end_id
        )


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    return _encode(tokenizer, [_SPACING_PROBE]).values.equals(
        _encode(tokenizer, _SPACING_PROBE.split()).values
    )


def encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[EncodedBatch]:
    """Tokenize documents in small batches, appending ``end_id`` to each document."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    cache = _WordTokenCache(tokenizer) if drops_whitespace(tokenizer) else None
    for batch in slice_batches(batches, "text", TEXT_BYTES_AT_ONCE):
        encoded = (
            cache.encode(batch["text"])
            if cache
            else _encode(tokenizer, batch["text"].to_pylist())
        )
        offsets = encoded.offsets.to_numpy()
        yield EncodedBatch(
            batch["doc_id"],
            np.insert(encoded.values.to_numpy(), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )
    del cache
    pa.default_memory_pool().release_unused()


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    ids_per_text = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    return pa.array(ids_per_text, pa.list_(pa.int32()), size=len(texts))


class _WordTokenCache:
    """Per-task cache of token ids by word. Several times faster than tokenizing the full text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.divider = _encode(tokenizer, [WORD_SEPARATOR]).values.to_numpy()
        self.known = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table from the batch's words rather than the cached words to keep it small.
        positions = pc.index_in(self.known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_entries = pa.table(
            {
                "word": words.filter(is_miss),
                "ids": self._encode_words(words.filter(is_miss)),
            }
        )
        ids = pa.concat_arrays(
            [
                *self.known["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self.known.nbytes + new_entries.nbytes <= MAX_REMEMBERED_BYTES:
            self.known = pa.concat_tables([self.known, new_entries])
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encode_words(self, new_words: pa.Array) -> pa.ListArray:
        if len(self.divider) != 1:
            return _encode(self.tokenizer, new_words.to_pylist())
        has_separator = pc.match_substring(new_words, WORD_SEPARATOR).to_numpy(
            zero_copy_only=False
        )
        words = new_words.to_numpy(zero_copy_only=False)
        parts = [
            self._encode_together(words[~has_separator].tolist()),
            _encode(self.tokenizer, words[has_separator].tolist()),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(has_separator, kind="stable"), kind="stable")
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Batch words to amortize call overhead, falling back to per-word calls on a separator count mismatch."""
        starts = range(0, len(words), WORDS_PER_CALL)
        lines = (
            f" {WORD_SEPARATOR} ".join([*words[start : start + WORDS_PER_CALL], ""])
            for start in starts
        )
        encoded = (
            self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        word_ends = np.flatnonzero(ids == self.divider[0])
        if len(word_ends) != len(words):
            return _encode(self.tokenizer, words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
            np.delete(ids, word_ends),
        )
