"""Exact substring deduplication using a suffix array built in Spark by prefix doubling.

A window is ``min_bytes`` consecutive bytes of a text. Suffixes that start with the same window are adjacent in the
suffix array, and all but the first occurrence are duplicates. One row per byte would multiply the size of the corpus,
so two pruning steps limit prefix doubling to the segments that are still unresolved:

1. Split texts into overlapping segments, each covering the windows that select one minimizer. Equal windows select
   equal minimizers, so a segment with a unique minimizer has no window that occurs elsewhere.
2. Deduplicate identical segments: keep the first occurrence and flag the others as duplicates in full.

Both steps are exact and are repeated with shorter segments. Whole-text duplicates are detected by digest.
Otherwise, hashes only determine segment boundaries, and equality is checked by comparing bytes.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    transform,
    when,
)

from lendmill.llm import columns, repeats
from lendmill.llm.buckets import bucket_count, map_buckets, salt_hashes, to_buckets
from lendmill.llm.hashing import Minimizers, span_hashes, winnow
from lendmill.llm.repeats import in_shared_fingerprints
from lendmill.llm.texts import Texts, lengths_to_offsets, run_start_mask
from lendmill.sources.workspace import Scratch

MIN_BYTES = 100
# Maximum number of windows per segment in each segmentation pass.
SEGMENT_WINDOWS = (64, 16, 4)
# Prefixes up to this length are sorted by their bytes; longer ones by the ranks of their halves.
PLAIN_PREFIX_BYTES = 32

_PIECE_SCHEMA = "content binary, place bigint, start int, stop int"
_SEGMENT_SCHEMA = f"{_PIECE_SCHEMA}, mark bigint, shared boolean"
_SEGMENT_FIELD_BYTES = 29
# Shorter segments overlap more, so the chunk size scales with the number of windows per segment.
_CHUNK_BYTES_PER_WINDOW = 2**15
# Maximum distinct segments that a chunk sends to one fingerprint's bucket; the rest are bucketed by content hash.
_MAX_UNSALTED_SEGMENTS = 4
_SEGMENT_BATCH_SIZE = 2**14


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segment_windows: Sequence[int] = SEGMENT_WINDOWS,
    plain_prefix_bytes: int = PLAIN_PREFIX_BYTES,
) -> DataFrame:
    """Remove from ``text`` every byte covered by a window of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches never cross documents and are evaluated
    against the original input. Adds ``removed_spans`` (maximal ranges of removed bytes), ``kept_bytes``, and
    ``clean_text``, which also drops any partially removed character.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are ordered by SHA-256.
    Rows with the same id and text count as one document and all receive the same result.
    """
    if min_bytes < 1 or min(segment_windows, default=0) < 1:
        raise ValueError(
            "min_bytes and at least one segment size must be given, and positive"
        )
    kmer_sizes = [max(1, min_bytes - n_windows + 1) for n_windows in segment_windows]
    with Scratch() as scratch:
        catalog = scratch.pin(repeats.build_text_catalog(documents))
        estimated_count = _estimate_segment_count(
            documents.select("text"), kmer_sizes[0], min_bytes
        )
        fingerprints = repeats.find_shared_fingerprints(
            documents,
            lambda texts: _compute_minimizers(Texts(texts), kmer_sizes[0], min_bytes),
            within_text=True,
            expected_marks=estimated_count,
        )
        candidates = repeats.get_candidate_texts(
            documents, catalog, scratch.pin(fingerprints)
        )
        unresolved, pass_results = (
            candidates.select("text", "place", lit(0), "marks"),
            [],
        )
        for k in kmer_sizes:
            if pass_results:
                estimated_count = _estimate_segment_count(unresolved, k, min_bytes)
            segments = _split_into_segments(unresolved, k, min_bytes, estimated_count)
            pass_results.append(
                scratch.pin(
                    map_buckets(segments, _combine_bucket, _PIECE_SCHEMA), "snappy"
                )
            )
            unresolved = (
                pass_results[-1]
                .filter(col("content").isNotNull())
                .select("content", "place", "start")
            )
        span_dfs = [
            df.filter(col("content").isNull()).select("place", "start", "stop")
            for df in pass_results
        ]
        span_dfs.append(
            _find_repeated_windows(unresolved, min_bytes, plain_prefix_bytes, scratch)
        )
        by_text = reduce(DataFrame.unionByName, span_dfs).groupBy("place")
        span_lists = by_text.agg(
            collect_list(columns.span(col("start"), col("stop"))).alias("spans")
        )
        merged_spans = span_lists.select(
            "place", columns.merged(col("spans")).alias("found")
        )
        lookup = scratch.keep(repeats.findings_by_digest(catalog, merged_spans))

    text = columns.text_or_empty()

    def build_output_columns(entry: Column) -> dict[str, Column]:
        full_span = array(columns.span(lit(0), octet_length(text)))
        is_duplicate = repeats.is_exact_duplicate(entry) & (
            octet_length(text) >= min_bytes
        )
        removed_spans = when(is_duplicate, full_span).otherwise(
            coalesce(entry["found"], columns.empty_spans())
        )
        return {
            "removed_spans": removed_spans,
            "kept_bytes": columns.remove_byte_spans(text, removed_spans),
            "clean_text": columns.remove_byte_spans(
                text, _expand_to_char_boundaries(text, removed_spans)
            ).cast("string"),
        }

    return columns.add_lookup_fields(
        documents, repeats.text_digest(), lookup, build_output_columns
    )


def rank_suffixes(
    segments: DataFrame, depth: int, plain_prefix_bytes: int = PLAIN_PREFIX_BYTES
) -> DataFrame:
    """Rank the suffixes of numbered segments (``segment``, ``content``) by their first ``depth`` bytes.

    Returns ``segment``, ``offset``, ``rank`` (in byte order, with ties for equal prefixes) and ``later`` (true for all
    but the first suffix of a rank). Each step sorts by a position's rank paired with the rank at a later offset,
    which doubles the ranked prefix length. Suffixes are pruned once their rank is known to be unique or they have no
    position left to pair with, so the result omits most unique suffixes and all those shorter than ``depth``.
    """
    lengths = [depth]
    while lengths[0] > max(plain_prefix_bytes, 1):
        lengths.insert(0, (lengths[0] + 1) // 2)
    steps = [longer - shorter for shorter, longer in pairwise(lengths)]
    shifts = reduce(lambda acc, step: acc | {shift + step for shift in acc}, steps, {0})
    content = col("content")
    offset = col("offset")
    half = lengths[0] // 2
    offset_ranges = [
        sequence(lit(shift), length(content) - depth + shift)
        for shift in sorted(shifts)
    ]
    eligible_segments = segments.filter(length(content) >= depth)
    pairs = eligible_segments.withColumn(
        "offset", explode(array_distinct(concat(*offset_ranges)))
    ).select(
        # Spark also sorts strings bytewise and, unlike binary values, compares them without copying.
        content.substr(offset + 1, lit(half)).cast("string").alias("head"),
        content.substr(offset + 1 + half, lit(lengths[0] - half))
        .cast("string")
        .alias("tail"),
        "segment",
        "offset",
    )
    with Scratch() as scratch:
        ranked = _rerank(pairs, scratch)
        for step, next_step in zip_longest(steps, steps[1:]):
            pairs = ranked.select(
                col("rank").alias("head"),
                _value_at_offset("rank", step).alias("tail"),
                "segment",
                "offset",
            )
            pairs = pairs.dropna()
            if next_step:
                partner_rank = coalesce(
                    _value_at_offset("head", next_step),
                    _value_at_offset("head", -next_step),
                )
                pairs = (
                    pairs.withColumn("partner", partner_rank).dropna().drop("partner")
                )
            # Materialize the input because a sort reads it twice, the first time for sampling.
            ranked = _rerank(scratch.pin(pairs), scratch)
        return scratch.keep(ranked)


def _value_at_offset(column: str, distance: int) -> Column:
    """Return the value of ``column`` at ``offset + distance`` in the same segment, or null if that row was pruned."""
    return F.max(column).over(
        Window.partitionBy("segment").orderBy("offset").rangeBetween(distance, distance)
    )


def _rerank(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Sort positions by ``head`` and ``tail``, and set ``rank`` to the first row number with the same pair.

    The sort key includes the position, so a hot pair is spread across many tasks. Each batch is ranked independently.
    Only the runs at batch boundaries keep their pair, which is then used to reconcile ranks across batches.
    """
    sorted_df = repeats.with_ordered_id(
        pairs, "rank", "head", "tail", "segment", "offset"
    ).withColumn("later", lit(False))
    sorted_df = sorted_df.withColumns(
        {
            name: col(name).cast("binary")
            for name, dtype in pairs.dtypes
            if dtype == "string"
        }
    )

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_run_start = run_start_mask(batch["head"], batch["tail"])
            run_ids = np.cumsum(is_run_start) - 1
            at_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
            keys = batch.select(["head", "tail"]).take(
                pa.array(np.arange(len(run_ids)), mask=~(is_run_start & at_boundary))
            )
            ranks = batch["rank"].to_numpy()[is_run_start][run_ids]
            ranked_batch = pa.record_batch(
                [
                    *keys.columns,
                    batch["segment"],
                    batch["offset"],
                    ranks,
                    ~is_run_start,
                ],
                batch.schema.names,
            )
            yield ranked_batch.filter(at_boundary | (np.bincount(run_ids)[run_ids] > 1))

    ranked = scratch.pin(
        sorted_df.mapInArrow(rank_batches, sorted_df.schema.toNullable())
    )
    first_rank = F.min("rank").over(Window.partitionBy("head", "tail")).alias("first")
    boundary_ranks = ranked.filter(col("head").isNotNull()).select("rank", first_rank)
    return columns.add_lookup_fields(
        ranked.drop("head", "tail"),
        col("rank"),
        scratch.pin(boundary_ranks.filter(col("first") < col("rank"))),
        lambda entry: {
            "rank": coalesce(entry["first"], "rank"),
            "later": col("later") | entry.isNotNull(),
        },
    )


def _find_repeated_windows(
    df: DataFrame, min_bytes: int, plain_prefix_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return ``place``, ``start`` and ``stop`` for each window in the given segments that duplicates an earlier one."""
    segments = scratch.pin(repeats.with_ordered_id(df, "segment", "place", "start"))
    duplicates = rank_suffixes(
        segments.select("segment", "content"), min_bytes, plain_prefix_bytes
    ).filter("later")
    start = col("start") + col("offset")
    return duplicates.join(segments, "segment").select(
        "place", start.alias("start"), (start + min_bytes).alias("stop")
    )


def _compute_minimizers(batch: Texts, k: int, min_bytes: int) -> Minimizers:
    return winnow(batch.data, batch.offsets, k, min_bytes)


def _estimate_segment_count(df: DataFrame, k: int, min_bytes: int) -> int:
    """Estimate the first column's segment count, using minimizer density ``2 / (w + 1)`` for ``w`` k-mers per window."""
    lengths = df.select(octet_length(df[0]).alias("length")).filter(
        col("length") >= min_bytes
    )
    n_texts, n_extra_windows = lengths.agg(
        count("*"), F.sum(col("length") - min_bytes)
    ).first()
    return n_texts + 2 * (n_extra_windows or 0) // (min_bytes - k + 2)


def _split_into_segments(
    df: DataFrame, k: int, min_bytes: int, estimated_count: int
) -> DataFrame:
    """Split rows of (content, place, start, optional fingerprints to keep) into segments and bucket them.

    Null content flags a duplicate. Periodic text produces long runs of identical segments, which are collapsed.
    Segments are bucketed by fingerprint. To avoid skew from hot fingerprints, each chunk deduplicates locally and sends
    only a few segments to that bucket. The rest are known to share a fingerprint, so bucketing by content is enough.
    """

    def segment_chunk(
        texts: pa.Array,
        places: pa.Array,
        base_offsets: pa.Array,
        marks: pa.Array | None = None,
    ) -> tuple:
        batch = Texts(texts)
        minimizers = _compute_minimizers(batch, k, min_bytes)
        if marks is not None:
            is_shared = in_shared_fingerprints(minimizers.marks, marks)
            minimizers = Minimizers(*(values[is_shared] for values in minimizers))
        contents = _gather_byte_slices(
            batch.data, minimizers.starts, minimizers.stops - minimizers.starts
        )
        is_run_start = run_start_mask(minimizers.owners, contents)
        is_run_start[1:] |= (
            minimizers.starts[1:] != minimizers.stops[:-1] - min_bytes + 1
        )
        first_indices = np.flatnonzero(is_run_start | run_start_mask(is_run_start))
        last_indices = (
            first_indices + np.diff(first_indices, append=len(is_run_start)) - 1
        )
        text_indices = minimizers.owners[first_indices]
        shift = base_offsets.to_numpy()[text_indices] - batch.offsets[text_indices]
        run_contents = contents.take(
            pa.array(first_indices, mask=~is_run_start[first_indices])
        )
        starts = minimizers.starts[first_indices] + shift
        stops = minimizers.stops[last_indices] + shift
        return _deduplicate_chunk(
            run_contents,
            places.to_numpy()[text_indices],
            starts,
            stops,
            minimizers.marks[first_indices],
        )

    n_buckets = bucket_count(
        df.sparkSession, estimated_count * (2 * min_bytes - k + _SEGMENT_FIELD_BYTES)
    )
    return to_buckets(
        df,
        segment_chunk,
        _SEGMENT_SCHEMA,
        n_buckets,
        _CHUNK_BYTES_PER_WINDOW * (min_bytes - k + 1),
    )


def _gather_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = lengths.max(initial=1)
    windows = sliding_window_view(np.pad(data, (0, max_length)), max_length)
    masks = sliding_window_view(np.arange(2 * max_length) < max_length, max_length)
    chunks = (
        slice(i, i + _SEGMENT_BATCH_SIZE)
        for i in range(0, len(starts), _SEGMENT_BATCH_SIZE)
    )
    gathered = b"".join(
        windows[starts[chunk]][masks[max_length - lengths[chunk]]] for chunk in chunks
    )
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(gathered)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _deduplicate_segments(
    contents: pa.Array, places: np.ndarray, starts: np.ndarray, marks: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Null out the content of segments that duplicate an earlier one.

    Also returns each remaining segment's rank within its fingerprint (-1 for duplicates) and whether it shares it.
    """
    content_ids = contents.dictionary_encode().indices.fill_null(-1).to_numpy()
    first_indices = np.flatnonzero(content_ids >= 0)
    for sort_key in places, starts:
        min_keys = np.full(
            len(content_ids), np.iinfo(sort_key.dtype).max, sort_key.dtype
        )
        np.minimum.at(min_keys, content_ids[first_indices], sort_key[first_indices])
        first_indices = first_indices[
            sort_key[first_indices] == min_keys[content_ids[first_indices]]
        ]
    first_indices = first_indices[np.argsort(marks[first_indices], kind="stable")]
    is_group_start = run_start_mask(marks[first_indices])
    group_ids = np.cumsum(is_group_start) - 1
    ranks = np.full(len(content_ids), -1)
    is_shared = np.zeros(len(content_ids), bool)
    ranks[first_indices] = (
        np.arange(len(first_indices)) - np.flatnonzero(is_group_start)[group_ids]
    )
    is_shared[first_indices] = np.bincount(group_ids)[group_ids] > 1
    return (
        contents.take(pa.array(np.arange(len(content_ids)), mask=ranks < 0)),
        ranks,
        is_shared,
    )


def _deduplicate_chunk(
    contents: pa.Array,
    places: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    marks: np.ndarray,
) -> tuple:
    """Deduplicate the segments within a chunk and compute the bucketing hash for each."""
    contents, ranks, is_shared = _deduplicate_segments(contents, places, starts, marks)
    hashes = salt_hashes(marks, ranks < 0)
    is_overflow = ranks >= _MAX_UNSALTED_SEGMENTS
    overflow = Texts(contents.filter(is_overflow))
    hashes[is_overflow] = span_hashes(
        overflow.data, overflow.offsets[:-1], overflow.offsets[1:]
    ).view(np.int64)
    return hashes, contents, places, starts, stops, marks, is_shared


def _combine_bucket(
    contents: pa.Array,
    places: pa.Array,
    starts: pa.Array,
    stops: pa.Array,
    marks: pa.Array,
    known_shared: pa.Array,
) -> tuple:
    """Deduplicate a bucket's segments and drop first occurrences whose fingerprint no other content shares."""
    contents, ranks, is_shared = _deduplicate_segments(
        contents, places.to_numpy(), starts.to_numpy(), marks.to_numpy()
    )
    keep_mask = pa.array((ranks < 0) | is_shared | np.asarray(known_shared))
    return tuple(field.filter(keep_mask) for field in (contents, places, starts, stops))


def _expand_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Expand byte spans outward to the nearest UTF-8 character boundaries."""

    def expand_spans(data: Column) -> Column:
        def find_boundary(position: Column, direction: int) -> Column:
            candidates = [position + direction * distance for distance in range(4)]
            is_continuation = [
                data.substr(pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))
                for pos in candidates
            ]
            return coalesce(
                *[
                    when(~flag, pos)
                    for pos, flag in zip(candidates, is_continuation, strict=True)
                ],
                position,
            )

        return transform(
            spans,
            lambda span: columns.span(
                find_boundary(span["start"], -1), find_boundary(span["stop"], 1)
            ),
        )

    return columns.bind(columns.bind(text.cast("binary"), expand_spans), columns.merged)
