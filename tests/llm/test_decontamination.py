import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendmill.llm import jobs
from lendmill.llm.decontamination import decontaminate
from lendmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpus
from tests.llm.corpus import (
    find_benchmark_hits,
    document,
    make_documents_df,
    random_words,
    assert_same_multiset,
    join_word_runs,
)
from tests.support import physical_plan


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=5),
    st.text("abc", max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_longest_matches_and_every_window(items, text, window):
    automaton = SuffixAutomaton(enumerate(items), window)
    text = "".join(letter for letter in text if letter in automaton.vocabulary)
    tokens = [automaton.vocabulary.index(letter) for letter in text]
    spans = [(start, stop) for stop in range(1, len(text) + 1) for start in range(stop)]
    matches = [
        (start, stop, item_id)
        for start, stop in spans
        for item_id, item in enumerate(items)
        if text[start:stop] in item
    ]
    longest = [
        max(stop - start for start, stop, _ in matches if stop == end)
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(tokens)] == longest
    expected = {
        (start, stop, item_id)
        for start, stop, item_id in matches
        if stop - start == min(window, len(items[item_id]))
    }
    actual = {
        (start, stop, item)
        for start, stop, state in automaton.windows(tokens)
        for item in automaton.items[state]
    }
    assert actual == expected
    assert len(automaton.edges) <= 1 + 2 * sum(map(len, items))


def test_job_matches_brute_force_on_sample(spark, small_sample_dir):
    items = [
        (row["item_id"], row["text"])
        for row in corpus.read_rows(small_sample_dir, "benchmark")
    ]
    expected = []
    for row in corpus.read_rows(small_sample_dir, "documents"):
        n_words, hits, item_ids = find_benchmark_hits(row["text"], items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hits),
                len(item_ids),
                digest,
                bool(hits) and 20 * len(hits) >= n_words,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_multiset(
        jobs.benchmark_contamination(spark, small_sample_dir).collect(), expected
    )


@pytest.mark.parametrize("shard_words", [1_000_000, 1_000])
def test_edge_cases_match_brute_force_with_one_or_multiple_shards(spark, shard_words):
    long_item = random_words("item", 2_500)
    rng = random.Random(1)
    items = [
        (10, join_word_runs(long_item)),
        (9, join_word_runs(long_item[990:1_010])),
        (2, "A, b"),
        (2, "la " * 20),
        (3, None),
        (4, "..."),
        (None, "the last"),
        *[
            (20 + i, " ".join(rng.choices("pq", k=rng.randint(5, 16))))
            for i in range(8)
        ],
    ]
    rows = [
        *corpus.make_edge_case_documents(),
        document(
            1,
            join_word_runs(
                random_words(1, 150_000),
                long_item[985:1_030],
                random_words(2, 5),
                long_item[-13:],
            ).upper(),
        ),
        document(2, join_word_runs(long_item[:12])),
        document(3, join_word_runs(long_item[12:20])),
        document(4, join_word_runs(long_item)),
        *[document(10 + i, "-".join(rng.choices("pqQ", k=60))) for i in range(20)],
    ]
    documents = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    result = decontaminate(
        documents, make_benchmark_df(spark, items), shard_words=shard_words
    ).collect()
    expected = [find_benchmark_hits(row["text"], items) for row in rows]
    assert_same_multiset(
        [(row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in result],
        [
            (row["doc_id"], n_words, len(hits), *item_ids)
            for row, (n_words, hits, item_ids) in zip(rows, expected, strict=True)
        ],
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_removes_spans_below_coverage_threshold_and_drops_documents_at_threshold(spark):
    item = random_words("item", 13)
    prefix = join_word_runs(random_words(1, 124))
    suffix = join_word_runs(random_words(2, 123))
    rows = [
        document(1, f"{prefix} ({join_word_runs(item)}) {suffix} é"),
        document(2, f"{prefix} {join_word_runs(item)} {suffix}"),
    ]
    result = decontaminate(
        make_documents_df(spark, [*rows, document(3, None)]),
        make_benchmark_df(spark, [(1, join_word_runs(item))]),
    )
    assert_same_multiset(
        result.select("doc_id", "contaminated", "clean_text").collect(),
        [(1, False, f"{prefix} () {suffix} é"), (2, True, None), (3, False, None)],
    )


def test_empty_benchmark_matches_nothing(spark):
    result = decontaminate(
        make_documents_df(spark, corpus.make_edge_case_documents()),
        make_benchmark_df(spark, []),
    ).collect()
    assert all(
        row.n_hit == 0 and row.item_ids == [] and row.clean_text == row.text
        for row in result
    )


def test_plan_has_one_udf_evaluation_and_no_shuffle(spark, sample_dir):
    plan = physical_plan(
        jobs.benchmark_contamination(spark, sample_dir).filter("contaminated"), "simple"
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
