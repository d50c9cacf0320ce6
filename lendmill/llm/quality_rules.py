"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from lendmill.llm import columns
from lendmill.llm.columns import bind, share


class QualityRule(NamedTuple):
    """Inclusive bounds that a text's ``measure`` must satisfy; None means unbounded."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


RULES = (
    QualityRule("n_words", lowest=20),
    QualityRule("mean_word_chars", lowest=3, highest=10),
    QualityRule("symbols_per_word", highest=0.1),
    QualityRule("stop_word_share", lowest=0.04),
    QualityRule("shouted_word_share", highest=0.5),
    QualityRule("dup_line_share", highest=0.4),
    QualityRule("list_line_share", highest=0.9),
    QualityRule("cut_off_line_share", highest=0.3),
    QualityRule("repeat_word_share", highest=0.3),
)

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it of on or that the this to was with
    au dans de des du en est et la le les ne par pas pour que qui se sur un une
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las los no para por que se su un una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_shouted_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_list_lines",
    "n_cut_off_lines",
)

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•·▪]"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each ``text`` and check them against the rules, without a shuffle or a UDF.

    Words are split on ASCII whitespace, and blank lines are ignored. Adds these counts:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_lines``;
    - ``n_stop_words`` (case-insensitive) and ``n_shouted_words`` (all-caps words);
    - ``n_dup_lines`` (equal to an earlier line), ``n_list_lines`` and ``n_cut_off_lines`` (ending in an ellipsis);
    - ``n_repeat_words``: words covered by 8-grams that occur more than once, including the first occurrence.

    Also adds ``failed_rules``, the metrics that are out of bounds, and ``kept``. A rule refers to a count or one of
    the ratios in ``RULES``. A ratio with a zero denominator is 0, so all metrics are 0 for null or empty text. Each
    row is evaluated independently, regardless of its other columns.
    """

    def evaluate_rules(counts: Column) -> dict[str, Column]:
        measures = {name: counts[name] for name in COUNT_COLUMNS} | _compute_ratios(
            counts
        )
        if unknown := sorted({rule.measure for rule in rules} - set(measures)):
            raise ValueError(
                f"unknown measures {unknown}; choose from {sorted(measures)}"
            )
        violations = [
            when(_violates_rule(rule, measures[rule.measure]), lit(rule.measure))
            for rule in rules
        ]
        failed = array_compact(array(*violations).cast("array<string>"))
        return {name: counts[name] for name in COUNT_COLUMNS} | {
            "failed_rules": failed,
            "kept": size(failed) == 0,
        }

    text = columns.text_or_empty()
    words_and_lines = array(columns.extract_words(text), columns.non_blank_lines(text))
    return columns.add_struct_fields(
        documents,
        bind(
            words_and_lines,
            lambda pair: _compute_counts(text, pair[0], pair[1], stop_words),
        ),
        evaluate_rules,
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_shouted_words": size(
            F.filter(words, lambda word: (word == upper(word)) & (word != lower(word)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_list_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_cut_off_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    return struct(*[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS])


def _compute_ratios(counts: Column) -> dict[str, Column]:
    n_words = counts["n_words"]
    n_lines = counts["n_lines"]
    return {
        "mean_word_chars": share(counts["word_chars"], n_words),
        "symbols_per_word": share(counts["n_symbols"], n_words),
        "stop_word_share": share(counts["n_stop_words"], n_words),
        "shouted_word_share": share(counts["n_shouted_words"], n_words),
        "repeat_word_share": share(counts["n_repeat_words"], n_words),
        "dup_line_share": share(counts["n_dup_lines"], n_lines),
        "list_line_share": share(counts["n_list_lines"], n_lines),
        "cut_off_line_share": share(counts["n_cut_off_lines"], n_lines),
    }


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    """Return true if the value is out of bounds. A missing bound yields null, which is treated as false."""
    return (value < lit(rule.lowest)) | (value > lit(rule.highest))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts with no repeated n-gram."""

    def get_ngram(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        n_repeated = bind(
            bind(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    return bind(
        transform(columns.index_range(size(words) - REPEAT_WINDOW + 1), get_ngram),
        count_from_ngrams,
    )
