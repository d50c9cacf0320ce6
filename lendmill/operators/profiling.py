"""Per-column statistics of wide tables, without a job per column."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    approx_count_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from lendmill.functions.numeric import finite_or_null, sum_or_zero
from lendmill.functions.parsing import has_fraction, parse_number, all_plain_or_null
from lendmill.functions.sqltext import (
    array_of,
    quoted,
    string_array_literal,
    text_literal,
)
from lendmill.operators.ordering import with_row_number
from lendmill.schema import single_row_df

# Beyond about this many columns, the code that Spark generates is too long for the JVM to compile.
COLUMNS_PER_SCAN = 26


def summarise_columns(
    df: DataFrame, columns: Sequence[str], agg_template: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one summary row per group and column (``column_name``), using a single aggregation.

    ``agg_template`` is a comma-separated list of aliased SQL aggregates, with ``{0}`` as the column placeholder.
    """
    structs = ", ".join(
        f"struct({text_literal(column)} AS column_name, {agg_template.format(quoted(column))})"
        for column in columns
    )
    summaries = df.groupBy(*by).agg(expr(f"array({structs})").alias("_summaries"))
    return summaries.select(*by, inline("_summaries"))


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, retaining the ``keep`` columns."""
    return df.unpivot(
        list(keep), [quoted(column) for column in columns], "column_name", "value"
    )


def _union_column_batches(
    columns: Sequence[str], query: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Run ``query`` on batches of columns and union the results. A columnar source still reads each column once."""
    starts = range(0, len(columns), COLUMNS_PER_SCAN)
    return reduce(
        DataFrame.union,
        [query(columns[start : start + COLUMNS_PER_SCAN]) for start in starts],
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``null_count`` and ``null_ratio`` per group and column."""
    agg_template = "count(*) AS n_rows, count(*) - count({0}) AS null_count"
    profile = _union_column_batches(
        columns, lambda batch: summarise_columns(df, batch, agg_template, by)
    )
    return profile.withColumn("null_ratio", try_divide("null_count", "n_rows"))


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per column; only count, min and max for strings.

    Spark uses sort-based aggregation for string min and max, so equal strings are pre-aggregated first. In that
    step all values of a numeric column form one group, since their ``text`` is null.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    numeric_cols = [name for name in df.columns if name not in string_cols]
    packed = df.select(
        array_of(string_cols, "string").alias("texts"),
        array_of(numeric_cols, "double").alias("numbers"),
    )
    unpivoted = packed.select(
        "*",
        posexplode(string_array_literal(string_cols + numeric_cols)).alias(
            "place", "column_name"
        ),
    ).select(
        "column_name",
        get("texts", "place").alias("text"),
        get("numbers", col("place") - len(string_cols)).alias("number"),
    )
    numeric_aggs = {
        "mean": avg,
        "stddev": stddev_samp,
        "min_number": F.min,
        "max_number": F.max,
    }
    summary = (
        unpivoted.groupBy("column_name", "text")
        .agg(
            (count("text") + count("number")).alias("n_values"),
            *[
                agg_func("number").alias(name)
                for name, agg_func in numeric_aggs.items()
            ],
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            *[any_value(name).alias(name) for name in numeric_aggs],
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )
    return fill_missing_column_summaries(summary, df.columns)


def select_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, plus ``columns`` cast to double with non-finite values replaced by null."""
    return df.select(
        *keep,
        *[finite_or_null(col(name).cast("double")).alias(name) for name in columns],
    )


def describe_finite(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute summary statistics of the finite values per group and column, counting all others as missing."""
    agg_template = (
        "count({0}) AS n_values, count(*) - count({0}) AS n_missing, "
        "avg({0}) AS mean, stddev_samp({0}) AS stddev, min({0}) AS min_value, max({0}) AS max_value"
    )
    return summarise_columns(
        select_finite_values(df, columns, by), columns, agg_template, by
    )


def approx_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], accuracy: int = 20_000
) -> DataFrame:
    """Estimate the median of finite values per group and column, with rank error at most ``n_values / accuracy``."""
    agg_template = f"count({{0}}) AS n_values, approx_percentile({{0}}, 0.5, {accuracy:d}) AS approx_median"
    return summarise_columns(
        select_finite_values(df, columns, by), columns, agg_template, by
    )


def fill_missing_column_summaries(
    summary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Ensure ``summary`` has a row for each column even if the table is empty, filling missing counts with 0."""
    names = explode(string_array_literal(columns)).alias("column_name")
    count_cols = [name for name, dtype in summary.dtypes if dtype == "bigint"]
    return (
        single_row_df(summary.sparkSession)
        .select(names)
        .join(summary, "column_name", "left")
        .fillna(0, count_cols)
    )


def compute_cardinality(df: DataFrame) -> DataFrame:
    """Return each string column's exact distinct count, with null counted as a value, and whether it has nulls."""
    distinct_values = _union_column_batches(
        df.columns, lambda batch: melt(df, batch)
    ).distinct()
    counts = distinct_values.groupBy("column_name").agg(
        count("*").alias("n_distinct"), count("value").alias("n_texts")
    )
    return fill_missing_column_summaries(counts, df.columns).select(
        "column_name",
        "n_distinct",
        (col("n_distinct") > col("n_texts")).alias("has_null"),
    )


def approx_cardinality(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Return each string column's non-null count and approximate distinct count.

    Tasks shuffle one HyperLogLog sketch per column, which is unaffected by row order and duplicates.
    """
    unpivoted = _union_column_batches(df.columns, lambda batch: melt(df, batch))
    estimates = unpivoted.groupBy("column_name").agg(
        count("value").alias("n_values"),
        approx_count_distinct("value", relative_error).alias("approx_distinct"),
    )
    return fill_missing_column_summaries(estimates, df.columns)


def count_conversion_losses(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Count the null, valid, invalid and truncated values when parsing string ``columns`` as ``data_type``.

    Most rows contain only plainly formatted numbers. These all parse cleanly and are counted under one
    placeholder value, so only the distinct strings of the remaining rows are shuffled and parsed.
    """
    text, number = col("text"), col("number")
    unpivoted = melt(
        df.withColumn("_plain", all_plain_or_null(columns, data_type)),
        columns,
        keep=["_plain"],
    )
    representative = when(col("_plain") & col("value").isNotNull(), "0").otherwise(
        col("value")
    )
    value_counts = unpivoted.groupBy(
        "column_name", representative.alias("text")
    ).count()
    is_invalid = text.isNotNull() & number.isNull()
    is_truncated = (
        number.isNotNull() & has_fraction(text) if data_type == "int" else lit(False)
    )
    conditions = {
        "n_null": text.isNull(),
        "n_valid": number.isNotNull(),
        "n_invalid": is_invalid,
        "n_truncated": is_truncated,
    }
    losses = (
        value_counts.withColumn("number", parse_number(text, data_type))
        .groupBy("column_name")
        .agg(
            *[
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            ],
            min_by(text, when(is_invalid, struct(-col("count"), text))).alias(
                "commonest_invalid"
            ),
        )
    )
    return fill_missing_column_summaries(losses, columns).select(
        "column_name", lit(data_type).alias("target_type"), *losses.columns[1:]
    )


def rank_by_count(
    counts: DataFrame, count_col: str, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``count_rank``, 1 for a group's most frequent value. Ties are broken by ascending value, nulls last."""
    ranked = with_row_number(
        counts, "count_rank", [desc(count_col), asc_nulls_last(value_col)], within
    )
    return ranked.withColumn("count_rank", col("count_rank").cast("int"))
