"""Batches of texts as flat arrays, so that tasks handle words and bytes without a Python object for each."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmill.llm.columns import WHITESPACE_WORD_PATTERN, SPANS_TYPE

CHUNK_BYTES = 2**20


class Words(NamedTuple):
    """The words of a batch of texts. Those of text ``i`` are numbered from ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    is_word_byte: np.ndarray

    def spelled(self, data: np.ndarray) -> pa.Array:
        """The words as strings, given the bytes in which they were found."""
        buffers = pa.py_buffer(
            lengths_to_offsets(self.stops - self.starts)
        ), pa.py_buffer(data[self.is_word_byte])
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)


class Texts:
    """The UTF-8 bytes of some texts, end to end, and the offsets at which they begin. Null is empty."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        packed = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        raw = (
            data[offsets[0] : offsets[-1]].to_pybytes()
            if offsets[-1] > offsets[0]
            else b""
        )
        self._raw = raw.lower() if lower_ascii else raw
        self.data = np.frombuffer(self._raw, np.uint8)
        self.offsets = offsets - offsets[0]

    def matching(self, pattern: str) -> np.ndarray:
        """For each byte, whether it matches a character class that treats everything beyond ASCII alike."""
        table = np.zeros(256, np.uint8)
        table[list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))] = 1
        return np.frombuffer(self._raw.translate(table.tobytes()), bool)

    def words(self, pattern: str = WHITESPACE_WORD_PATTERN) -> Words:
        """The longest runs of bytes that match ``pattern``; none crosses from one text into the next."""
        inside = self.matching(pattern)
        continued = np.zeros(len(inside) + 1, bool)
        continued[1:-1] = inside[:-1] & inside[1:]
        continued[self.offsets] = False
        starts = np.flatnonzero(inside > continued[:-1])
        stops = np.flatnonzero(inside > continued[1:]) + 1
        return Words(starts, stops, np.searchsorted(starts, self.offsets), inside)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the runs between ``offsets``, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray | pa.Array) -> np.ndarray:
    """For each row, whether it is the first or differs from the one before in one of the keys."""
    differs = np.arange(len(keys[0])) == 0
    for key in keys:
        differs[1:] |= (
            np.asarray(pc.not_equal(key[1:], key[:-1]))
            if isinstance(key, pa.Array)
            else key[1:] != key[:-1]
        )
    return differs


def count_flags_per_run(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each of the runs between ``offsets``: population counts of the packed bits."""
    packed = np.packbits(flags, bitorder="little")
    words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
    word, bit = np.divmod(offsets, 64)
    lower_bits = words[word] & ((np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1))
    return np.diff(
        lengths_to_offsets(np.bitwise_count(words))[word] + np.bitwise_count(lower_bits)
    )


def lists_from_parent_indices(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.Array:
    """``count`` lists that hold the values, given the number of each value's list in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def span_array(starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return struct_array(start=starts.astype(np.int32), stop=stops.astype(np.int32))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slices of a batch that each hold at most ``chunk_bytes`` besides their first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = [*np.flatnonzero(run_start_mask(ends // chunk_bytes)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def text_udf(
    function: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF of a text and any further columns, which hands ``function`` a bounded chunk at a time."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        parts = iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    in_chunks.__name__ = function.__name__
    # The mark keeps the optimizer from running the function a second time for a filter on its result.
    return arrow_udf(in_chunks, result_type).asNondeterministic()


def map_chunks(
    rows: DataFrame,
    function: Callable[..., tuple],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each bounded chunk of rows, whose first column is a text, into any number of rows, column by column."""
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_chunk_slices(batch.column(0), chunk_bytes):
                yield pa.record_batch(
                    list(function(*batch[part].columns)), arrow_schema.names
                ).cast(arrow_schema)

    in_chunks.__name__ = function.__name__
    return rows.mapInArrow(in_chunks, declared)


def word_count(text: Column) -> Column:
    """The number of words between white space."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(Texts(texts).words().offsets))

    return text_udf(count_words, "bigint")(text)


def locate_words(text: Column, word_spans: Column) -> Column:
    """A struct of the text's ``n_words`` and the ``spans`` of bytes that some non-empty spans of words take up."""

    def locate(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batch = Texts(texts)
        words = batch.words()
        owners = offsets_to_parent_indices(
            lengths_to_offsets(pc.list_value_length(spans).to_numpy())
        )
        first, stop = (
            field.to_numpy() + words.offsets[owners]
            for field in spans.flatten().flatten()
        )
        found = span_array(
            words.starts[first] - batch.offsets[owners],
            words.stops[stop - 1] - batch.offsets[owners],
        )
        return struct_array(
            n_words=np.diff(words.offsets),
            spans=lists_from_parent_indices(found, owners, len(texts)),
        )

    return text_udf(locate, f"n_words bigint, spans {SPANS_TYPE}")(text, word_spans)
