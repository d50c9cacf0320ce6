"""Null imputation with per-group medians and modes. Rows with a null group key are never imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from lendmill.functions.sqltext import quoted
from lendmill.operators.joins import join_dimension


def low_cardinality_median(column: str) -> Column:
    """Build an aggregate for the exact lower median of a low-cardinality integer column, such as years employed.

    Each task shuffles one count per distinct value. Use ``ordering.lower_medians`` for high-cardinality columns.
    """
    return expr(f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {quoted(column)}))")


def group_medians(df: DataFrame, group: str, column: str) -> DataFrame:
    """Compute the ``low_cardinality_median`` of ``column`` per group, keeping the column name."""
    return df.groupBy(group).agg(low_cardinality_median(column).alias(column))


def group_modes(
    df: DataFrame, group: str, column: str, ignore_nulls: bool = False
) -> DataFrame:
    """Compute the mode of ``column`` per group, breaking ties by the smallest value with nulls last.

    Null counts as a value unless ``ignore_nulls`` is set, so a group where null is most frequent has a null mode.
    """
    counts_df = (
        (df.dropna(subset=[column]) if ignore_nulls else df)
        .groupBy(group, column)
        .count()
    )
    return counts_df.groupBy(group).agg(_mode_from_counts(column))


def group_medians_and_modes(
    df: DataFrame, group: str, median_col: str, domain: range, mode_col: str
) -> DataFrame:
    """Compute ``group_medians`` and ``group_modes`` in one scan. Values of ``median_col`` must be in ``domain``."""
    count_exprs = [
        count_if(col(median_col) <= value).alias(f"_at_most_{i}")
        for i, value in enumerate(domain)
    ]
    counts_df = df.groupBy(group, mode_col).agg(
        F.count("*").alias("count"), *count_exprs
    )
    cum_counts = [F.sum(name) for name in counts_df.columns[-len(domain) :]]
    midpoint = greatest(cum_counts[-1], lit(1)) / 2
    median = coalesce(
        *[
            when(count >= midpoint, value)
            for count, value in zip(cum_counts, domain, strict=True)
        ]
    )
    return counts_df.groupBy(group).agg(
        median.alias(median_col), _mode_from_counts(mode_col)
    )


def _mode_from_counts(column: str) -> Column:
    return min_by(column, struct(-col("count"), col(column).isNull(), column)).alias(
        column
    )


def fill_nulls_by_group(
    df: DataFrame, group: str, fill_values_df: DataFrame
) -> DataFrame:
    """Fill nulls from the matching columns of ``fill_values_df``, which must have one row per ``group``."""
    fill_cols = {
        column: f"_typical_{column}"
        for column in fill_values_df.columns
        if column != group
    }
    joined_df = join_dimension(df, fill_values_df.withColumnsRenamed(fill_cols), group)
    filled_df = joined_df.withColumns(
        {column: coalesce(column, fill_col) for column, fill_col in fill_cols.items()}
    )
    return filled_df.drop(*fill_cols.values())
