import hashlib
import random
import tracemalloc
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from lendmill.llm import jobs
from lendmill.llm.hashing import winnow
from lendmill.llm.suffix_dedup import (
    _split_into_segments,
    rank_suffixes,
    remove_repeated_bytes,
)
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_documents_df,
    random_words,
    assert_same_multiset,
    join_word_runs,
)
from tests.support import new_session


def flag_duplicate_bytes(rows, width):
    """Map each (doc_id, encoded text) to a mask of the bytes covered by a previously seen window."""
    distinct_docs = {(row["doc_id"], (row["text"] or "").encode()) for row in rows}
    seen_windows, masks = set(), {}
    for doc_id, data in sorted(
        distinct_docs,
        key=lambda doc: (doc[0] is None, doc[0] or 0, hashlib.sha256(doc[1]).digest()),
    ):
        mask = masks[doc_id, data] = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen_windows:
                mask[start : start + width] = b"\1" * width
            seen_windows.add(data[start : start + width])
    return masks


def brute_force_dedup(rows, width):
    masks = flag_duplicate_bytes(rows, width)
    for row in rows:
        data = (row["text"] or "").encode()
        mask = masks[row["doc_id"], data]
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        yield row["doc_id"], tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), kept_bytes


def outcome(rows):
    return [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    ]


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(kept_bytes) + (n_removed := sum(stop - start for start, stop in spans)),
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_dedup(
            corpus.read_rows(sample_dir, "documents"), 100
        )
    ]
    assert_same_multiset(jobs.repeated_bytes(spark, sample_dir).collect(), expected)


def test_dedup_handles_edge_cases_boundaries_and_long_text(spark):
    shared_text = join_word_runs(random_words("shared", 40)).replace("é", "e")
    long_text = join_word_runs(random_words("long", 60_000))
    rows = [
        *corpus.make_edge_case_documents(),
        document(1, f"<{shared_text}>"),
        document(2, f"[{shared_text[:99]}]"),
        document(3, f"[{shared_text[5:105]}]"),
        document(4, shared_text[:60]),
        document(5, shared_text[60:120]),
        document(6, shared_text[:60]),
        document(7, f"é{long_text[:200]}é"),
        document(8, f"x©{long_text[:200]}èy"),
        document(9, f"{long_text} {long_text[1_000:3_000]}"),
    ]
    result = remove_repeated_bytes(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_same_multiset(outcome(result), brute_force_dedup(rows, 100))
    corpus.assert_conflicting_columns_preserved(result)
    results_by_id = {row.doc_id: row for row in result}
    assert [results_by_id[doc_id].clean_text for doc_id in (2, 3, 8)] == [
        f"[{shared_text[:99]}]",
        "[]",
        "xy",
    ]
    assert bytes(results_by_id[8].kept_bytes) == b"x\xc2\xa8y"


@pytest.mark.parametrize(("width", "segment_windows"), [(11, (6, 2)), (7, (7,))])
def test_dedup_handles_dense_repeats_across_small_arrow_batches(
    spark, width, segment_windows
):
    rng = random.Random(width)
    rows = [
        document(doc_id, "".join(rng.choices("aab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    session = new_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    result = remove_repeated_bytes(
        make_documents_df(session, rows), width, segment_windows, plain_prefix_bytes=3
    )
    assert_same_multiset(outcome(result.collect()), brute_force_dedup(rows, width))


def test_suffix_ranks_follow_lexicographic_order(spark):
    rng = random.Random(0)
    segments = [
        (segment_id, bytes(rng.choices(b"a\xff", k=40))) for segment_id in range(10)
    ]
    ranked = rank_suffixes(
        spark.createDataFrame(segments, "segment bigint, content binary"), 6, 2
    ).collect()
    windows = [
        (row.rank, segments[row.segment][1][row.offset : row.offset + 6])
        for row in ranked
    ]
    distinct_windows = sorted(set(windows))
    assert len(distinct_windows) > 50
    assert [window for _, window in distinct_windows] == sorted(
        {window for _, window in windows}
    )
    assert (
        len({rank for rank, _ in distinct_windows})
        == len(distinct_windows)
        == sum(not row.later for row in ranked)
    )


def test_winnow_peak_memory_is_bounded_relative_to_input():
    data = np.random.default_rng(0).integers(256, size=2**21, dtype=np.uint8)
    tracemalloc.start()
    try:
        winnow(data, np.array([0, len(data)]), 37, 100)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * len(data)


@pytest.mark.parametrize(
    ("k", "window"), [(1, 7), (3, 3), (6, 11), (37, 100), (97, 100), (9, 40_000)]
)
def test_winnow_selection_is_position_independent(k, window):
    text = np.random.default_rng(k).integers(3, size=70_001, dtype=np.uint8)
    offsets = np.array([0, len(text), len(text), len(text) + 2, 2 * len(text) + 2])
    segments = winnow(np.concatenate([text, text[:2], text]), offsets, k, window)
    relative_segments = np.column_stack(
        [
            *(indices - offsets[segments.owners] for indices in segments[1:4]),
            segments.marks,
        ]
    )
    assert set(segments.owners) == {0, 3}
    assert np.array_equal(
        relative_segments[segments.owners == 0], relative_segments[segments.owners == 3]
    )
    starts, stops, positions, _ = relative_segments[segments.owners == 0].T
    assert [0, *(stops - window + 1)] == [*starts, len(text) - window + 1]
    assert np.all((stops - window <= positions) & (positions + k <= starts + window))


def test_segments_are_batched_and_common_line_does_not_skew_buckets(spark):
    rng = random.Random(1)
    common_line = rng.randbytes(45).hex()
    texts = [
        rng.randbytes(20).hex() + common_line + rng.randbytes(20).hex()
        for _ in range(1_500)
    ]
    chunks_df = spark.createDataFrame(
        enumerate(texts), "place bigint, text string"
    ).coalesce(2)
    buckets = _split_into_segments(
        chunks_df.select("text", "place", lit(0)), 37, 100, 5_000
    ).groupBy("bucket")
    batch_counts, record_counts = zip(
        *buckets.agg(count("*"), F.sum(size("records"))).drop("bucket").collect(),
        strict=True,
    )
    assert 50 * sum(batch_counts) < sum(record_counts)
    assert 8 * max(record_counts) < sum(record_counts)

    rows = [
        document(doc_id, text)
        for doc_id, text in enumerate([*texts, *(text[9:-9] for text in texts[::7])])
    ]
    assert_same_multiset(
        outcome(remove_repeated_bytes(make_documents_df(spark, rows)).collect()),
        brute_force_dedup(rows, 100),
    )


def test_preserves_text_between_duplicate_segments(spark):
    rows = [document(1, "abcd12abcd34abcd")]
    [result] = remove_repeated_bytes(make_documents_df(spark, rows), 4, (1,)).collect()
    assert result.clean_text == "abcd1234"
