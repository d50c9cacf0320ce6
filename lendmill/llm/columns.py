"""Column expressions for words and spans, and helpers that add derived columns to DataFrames of any schema.

A span is a struct of zero-based offsets: ``start`` (inclusive) and ``stop`` (exclusive).
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from lendmill.functions.sqltext import unique_column_name
from lendmill.operators.joins import join_lookup

SPANS_TYPE = "array<struct<start:int,stop:int>>"

# A word is either delimited by ASCII whitespace, or a run of lowercase ASCII letters, digits and non-ASCII characters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` or its lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WHITESPACE_WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN))


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def span(start: Column, stop: Column) -> Column:
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a minimal sorted array.

    With starts and stops sorted separately, a gap occurs exactly where a start is greater than the previous stop.
    """

    def merge_sorted(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
        )
        return zip_with(merged_starts, merged_stops, span)

    sorted_bounds = array(sort_array(spans["start"]), sort_array(spans["stop"]))
    return bind(sorted_bounds, lambda bounds: merge_sorted(bounds[0], bounds[1]))


def total_span_length(spans: Column) -> Column:
    """Sum the span lengths, assuming that the spans do not overlap."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, x: acc + x["stop"] - x["start"]
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with the given byte spans removed. The spans must already be merged."""

    def concat_remaining(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans["stop"])
        stops = concat(spans["start"], array(length(text_bytes)))
        segments = zip_with(
            starts,
            stops,
            lambda start, stop: text_bytes.substr(start + 1, stop - start).cast(
                "string"
            ),
        )
        return array_join(segments, "").cast("binary")

    return bind(text.cast("binary"), concat_remaining)


def add_struct_fields(
    df: DataFrame,
    struct_col: Column,
    derive_columns: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """Evaluate a struct once and add the columns ``derive_columns`` builds from it, by default the struct's fields."""
    temp_name = unique_column_name("_value", df.columns)
    df = df.withColumn(temp_name, struct_col)
    struct_fields = {
        field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(
        derive_columns(col(temp_name)) if derive_columns else struct_fields
    ).drop(temp_name)


def add_lookup_fields(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Match ``join_key`` to the first column of ``lookup_df`` and add the columns returned by ``derive_columns``.

    ``derive_columns`` receives the matching row as a struct, or null if there is no match. The join handles key skew.
    """
    key_name = unique_column_name("_key", df.columns)
    entry_name = unique_column_name("_entry", df.columns)
    entries_df = lookup_df.select(
        lookup_df[0].alias(key_name), struct(*lookup_df.columns[1:]).alias(entry_name)
    )
    joined_df = join_lookup(df.withColumn(key_name, join_key), entries_df, key_name)
    return joined_df.withColumns(derive_columns(col(entry_name))).drop(
        key_name, entry_name
    )
