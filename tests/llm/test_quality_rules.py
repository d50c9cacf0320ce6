import random
import re
from collections import Counter

import pytest

from lendmill.llm import jobs
from lendmill.llm.quality_rules import QualityRule, apply_rules
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_documents_df,
    random_words,
    assert_same_multiset,
    split_on_whitespace,
    join_word_runs,
)
from tests.support import physical_plan

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_sentences(seed, n_lines=6):
    return [
        f"The {join_word_runs(random_words(seed + str(i), 8))} and so."
        for i in range(n_lines)
    ]


def test_job_matches_brute_force_and_agrees_with_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row
        for row in jobs.quality_rule_verdicts(spark, sample_dir).collect()
    }
    for row in corpus.read_rows(sample_dir, "documents"):
        expected_counts, actual = base_counts(row["text"]), results_by_id[row["doc_id"]]
        assert tuple(actual[name] for name in BASE_COUNTS) == expected_counts
        assert actual.base_failed == (
            expected_counts[0] < 20
            or 100 * expected_counts[4] > 30 * expected_counts[0]
        )
        assert not (actual.base_failed and actual.kept)
    labels = [
        label
        for label in corpus.read_rows(sample_dir, "labels")
        if not results_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        results_by_id[label["doc_id"]].kept == label["quality"] for label in labels
    ) >= 0.98 * len(labels)


def test_base_counts_handle_edge_cases_overlapping_repeats_and_long_text(spark):
    rng = random.Random(2)
    rows = [
        *corpus.make_edge_case_documents(),
        document(
            1,
            join_word_runs(
                random_words(1, 100_000), random_words(1, 8), ["x"], random_words(1, 7)
            ),
        ),
        *[
            document(
                2 + n_words,
                " ".join(rng.choices(["a", "b", "ab"], [6, 3, 1], k=n_words)),
            )
            for n_words in range(70)
        ],
    ]
    result = apply_rules(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_same_multiset(
        [(row.doc_id, *(row[name] for name in BASE_COUNTS)) for row in result],
        [(row["doc_id"], *base_counts(row["text"])) for row in rows],
    )
    assert all(row.kept is False for row in result if not row.text)
    corpus.assert_conflicting_columns_preserved(result)


def test_each_rule_rejects_only_text_that_violates_it(spark):
    valid_lines = make_sentences("good")
    text_by_rule = {
        None: "\n".join(valid_lines),
        "n_words": valid_lines[0],
        "mean_word_chars": "\n".join(valid_lines) + " " + "y" * 600,
        "symbols_per_word": "\n".join(line + "##" for line in valid_lines),
        "stop_word_share": join_word_runs(word + "xx" for word in random_words(1, 60)),
        "shouted_word_share": "\n".join(valid_lines).upper(),
        "dup_line_share": "\n".join(line + "\ntop\ntop" for line in valid_lines),
        "list_line_share": "\n".join(f"• {line}" for line in valid_lines),
        "cut_off_line_share": "\n".join(f"{line}.. " for line in valid_lines),
        "repeat_word_share": " ".join(valid_lines + valid_lines[:2]),
    }
    result = apply_rules(
        make_documents_df(
            spark, [document(0, text, lang=rule) for rule, text in text_by_rule.items()]
        )
    ).collect()
    assert {row.lang: (row.failed_rules, row.kept) for row in result} == {
        rule: ([rule], False) if rule else ([], True) for rule in text_by_rule
    }


def test_rules_are_configurable_with_inclusive_bounds(spark):
    documents = make_documents_df(
        spark, [document(n_words, "w " * n_words) for n_words in range(1, 6)]
    )
    assert_same_multiset(
        apply_rules(documents, [QualityRule("n_words", 2, 4)])
        .filter("kept")
        .select("doc_id")
        .collect(),
        [[2], [3], [4]],
    )
    assert apply_rules(documents, []).filter("kept").count() == 5
    with pytest.raises(ValueError, match="unknown measures"):
        apply_rules(documents, [QualityRule("beauty", 1)])


def test_plan_has_only_scan_and_projections_and_splits_text_once(spark, sample_dir):
    plan = physical_plan(jobs.quality_rule_verdicts(spark, sample_dir))
    assert set(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
