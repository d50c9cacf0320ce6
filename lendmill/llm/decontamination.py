"""Detect and remove benchmark contamination from training documents.

Benchmark items are compiled into a broadcast suffix automaton, so documents are matched without a shuffle.
A benchmark too large for one automaton is sharded by word count, with one pass over the documents per shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lendmill.functions.sqltext import unique_column_name
from lendmill.llm import columns
from lendmill.llm.columns import ALNUM_WORD_PATTERN
from lendmill.llm.suffix_automaton import SuffixAutomaton
from lendmill.llm.texts import (
    Texts,
    offsets_to_parent_indices,
    run_start_mask,
    text_udf,
)
from lendmill.operators.ordering import with_exclusive_prefix_sum
from lendmill.sources.workspace import Scratch, pin

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
# An automaton takes about 600 bytes per word in each Python worker.
SHARD_WORDS = 400_000
CHUNK_WORDS = 1_000

_MATCHES_SCHEMA = f"n_words bigint, words {columns.SPANS_TYPE}, bytes {columns.SPANS_TYPE}, items array<string>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": _SPANS_ARROW_TYPE,
        "bytes": _SPANS_ARROW_TYPE,
        "items": pa.list_(pa.string()),
    }
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Match each document's ``text`` against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Words are runs of letters, digits and non-ASCII characters, compared ignoring ASCII case. A word is a hit if it
    is part of a ``window``-word n-gram shared with an item, or of a full match of a shorter item. Adds:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: true if there are hits and they make up at least ``max_hit_percent`` of the words;
    - ``clean_text``: the text with matched spans removed; null if the document is contaminated.

    Null text has no words and stays null. Items without words match nothing; items with a null id produce hits but
    are omitted from ``item_ids``. Rows are evaluated independently, including duplicates and rows with null ids.
    """
    match_col = unique_column_name("_matches", documents.columns)
    with Scratch() as scratch:
        df, previous_df = documents, None
        shards = _shard_benchmark(benchmark, window, shard_words)
        for shard_index, shard in enumerate(shards):
            matches = _matches(SuffixAutomaton(shard.collect(), window))
            if shard_index:
                # Materialize the previous pass so workers hold only one automaton at a time.
                df = (
                    scratch.keep(df)
                    if shard_index == len(shards) - 1
                    else scratch.pin(df)
                )
                scratch.release(previous_df)
                previous_df = df
                df = columns.add_struct_fields(
                    df,
                    matches,
                    lambda new: {match_col: _merge_matches(col(match_col), new)},
                )
            else:
                df = df.withColumn(match_col, matches)
    matches = col(match_col)
    n_hit = columns.total_span_length(columns.merged(matches["words"]))
    contaminated = (n_hit > 0) & (100 * n_hit >= max_hit_percent * matches["n_words"])
    clean_text = columns.remove_byte_spans(
        col("text"), columns.merged(matches["bytes"])
    ).cast("string")
    return df.withColumns(
        {
            "n_words": matches["n_words"],
            "n_hit": n_hit,
            "item_ids": sort_array(array_distinct(array_compact(matches["items"]))),
            "contaminated": contaminated,
            "clean_text": when(col("text").isNotNull() & ~contaminated, clean_text),
        }
    ).drop(match_col)


def _shard_benchmark(
    benchmark: DataFrame, window: int, shard_words: int
) -> list[DataFrame]:
    """Split item ids and words into one or more shards, each with at most ``shard_words`` words plus one chunk.

    Long items are split into overlapping chunks so that every window is fully contained in a chunk.
    """
    words = columns.extract_words(
        columns.lower_ascii(columns.text_or_empty()), ALNUM_WORD_PATTERN
    )
    items = benchmark.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    starts = sequence(
        lit(1), greatest(size("words") - window + 1, lit(1)), lit(CHUNK_WORDS)
    )
    word_slices = transform(
        starts, lambda start: F.slice("words", start, CHUNK_WORDS + window - 1)
    )
    chunks = items.select("item_id", explode(word_slices).alias("words")).withColumn(
        "size", size("words")
    )
    total_words = chunks.agg(F.sum("size")).first()[0] or 0
    if total_words <= shard_words:
        return [chunks.select("item_id", "words")]
    chunks_with_offsets = pin(
        with_exclusive_prefix_sum(
            chunks, "before", "size", [xxhash64("item_id", "words")]
        )
    )
    return [
        chunks_with_offsets.filter(
            col("before").between(offset, offset + shard_words - 1)
        ).select("item_id", "words")
        for offset in range(0, total_words, shard_words)
    ]


def _matches(automaton: SuffixAutomaton) -> Column:
    """Return a struct column with each text's word count, matched word and byte spans, and matched item ids."""
    vocabulary = pa.array(automaton.vocabulary, pa.large_string())

    def match_items(texts: pa.Array) -> pa.Array:
        batch = Texts(texts, lower_ascii=True)
        words = batch.words(ALNUM_WORD_PATTERN)
        tokens = (
            pc.index_in(words.spelled(batch.data), vocabulary).fill_null(-1).to_numpy()
        )
        results = [(count, [], [], []) for count in np.diff(words.offsets).tolist()]
        for text_index, first, stop in _find_candidate_runs(
            tokens, words.offsets, automaton.shortest_window
        ):
            spans, states = _find_matches(automaton, tokens[first:stop].tolist())
            _, word_spans, byte_spans, item_ids = results[text_index]
            word_base = first - words.offsets[text_index]
            byte_base = batch.offsets[text_index]
            for start, end in spans:
                word_spans.append((word_base + start, word_base + end))
                byte_spans.append(
                    (
                        words.starts[first + start] - byte_base,
                        words.stops[first + end - 1] - byte_base,
                    )
                )
            if states:
                item_ids[:] = set(item_ids).union(
                    *(automaton.items[state] for state in states)
                )
        return pa.array(results, _MATCHES_ARROW_TYPE)

    return text_udf(match_items, _MATCHES_SCHEMA)(col("text"))


def _find_candidate_runs(
    tokens: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, stop) for each in-vocabulary run that fits a window. Unknown words end any match."""
    text_indices = offsets_to_parent_indices(offsets)
    starts = np.flatnonzero(run_start_mask(text_indices, tokens >= 0))
    lengths = np.diff(starts, append=len(tokens))
    eligible = (tokens[starts] >= 0) & (lengths >= min_length)
    return zip(
        *(
            values[eligible].tolist()
            for values in (text_indices[starts], starts, starts + lengths)
        ),
        strict=True,
    )


def _find_matches(
    automaton: SuffixAutomaton, tokens: list[int]
) -> tuple[list[tuple[int, int]], set[int]]:
    """Return the merged token spans and the automaton states of all matching windows."""
    spans, states = [], set()
    for start, stop, state in automaton.windows(tokens):
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append((start, stop))
        states.add(state)
    return spans, states


def _merge_matches(matches: Column, new_matches: Column) -> Column:
    array_fields = [
        concat(matches[name], new_matches[name]).alias(name)
        for name in ("words", "bytes", "items")
    ]
    return struct(matches["n_words"].alias("n_words"), *array_fields)
