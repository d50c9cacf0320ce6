"""Tokenization in Spark tasks, with tokenizers loaded once per worker and a cache of previously encoded words."""

from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendmill.llm.texts import (
    Texts,
    iter_chunk_slices,
    lengths_to_offsets,
    concat_ranges,
)

MAX_CACHE_BYTES = 64 * 2**20

_BYTES_PER_CALL = 2**17
Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, vocabulary_file: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter that calls ``build`` on the file's contents once per Python worker per job and caches the result.

    The vocabulary is broadcast, so the file does not need to exist on the executors.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary_file).read_text(encoding="utf-8")}
    )

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes texts with any tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty strings."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for chunk in iter_chunk_slices(texts, _BYTES_PER_CALL):
            chunk_ids = [
                self.tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts[chunk].to_pylist()
            ]
            ids.append(np.fromiter(chain.from_iterable(chunk_ids), np.uint32))
            lengths += map(len, chunk_ids)
        return np.concatenate(ids), lengths_to_offsets(lengths)


class WordEncoder(TextEncoder):
    """Encodes texts word by word. Requires a tokenizer that splits on and discards whitespace.

    Each distinct word is encoded once and cached. The cache is cleared when it exceeds ``max_memo_bytes``.
    """

    def __init__(self, tokenizer: Tokenizer, max_memo_bytes: int = MAX_CACHE_BYTES):
        super().__init__(tokenizer)
        whole_text_ids, per_word_ids = (
            super(WordEncoder, self).encode(pa.array(probe))[0]
            for probe in ([" a\n\tb "], ["a", "b"])
        )
        if not np.array_equal(whole_text_ids, per_word_ids):
            raise ValueError(
                "this tokenizer encodes white space, so texts cannot be encoded word by word"
            )
        self._max_memo_bytes = max_memo_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._max_memo_bytes
        ):
            self._forget()
        batch = Texts(texts)
        words = batch.words()
        dict_encoded = words.spelled(batch.data).dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any that are missing."""
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        # Arrow's allocator would otherwise retain the memory of the hash tables and every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        ids, offsets = super().encode(distinct_words.take(misses))
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)
