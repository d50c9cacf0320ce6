"""Categorical feature encoding.

An encoding is a lookup table with one row per ``column_name`` and ``category``. It is fitted on one dataset,
can be stored like any table, and is applied to other datasets with joins, so there is no limit on a column's
cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
)

from lendmill.functions.mapping import map_lookup
from lendmill.operators.joins import join_dimension
from lendmill.operators.profiling import melt, rank_by_count
from lendmill.sources.workspace import pin

# Pseudo-count that shrinks each category's rate toward the global rate.
SMOOTHING = 0.2


def category_counts(
    df: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count all rows (``n_loans``) and the rows matching each named condition, per column and non-null ``category``."""
    return (
        melt(df.withColumns(conditions), columns, keep=list(conditions))
        .dropna(subset=["value"])
        .groupBy("column_name", col("value").alias("category"))
        .agg(
            count("*").alias("n_loans"),
            *[count_if(name).alias(name) for name in conditions],
        )
    )


def categories_per_column(counts_df: DataFrame) -> dict[str, int]:
    """Return the cardinality of each column in a ``category_counts`` result."""
    return dict(counts_df.groupBy("column_name").count().collect())


def binary_codes(counts_df: DataFrame) -> DataFrame:
    """Filter to binary columns and add ``code``: 0 for the more frequent category (the smaller on ties), else 1."""
    entry = struct(-col("n_loans"), *counts_df.columns)
    return (
        counts_df.groupBy("column_name")
        .agg(
            count("*").alias("size"), array(F.min(entry), F.max(entry)).alias("entries")
        )
        .filter(col("size") == 2)
        .select(posexplode("entries").alias("code", "entry"))
        .select(
            *[f"entry.{name}" for name in counts_df.columns], col("code").cast("double")
        )
    )


def smoothed_rate(
    positives: Column, total: Column, prior: float | None, smoothing: float = SMOOTHING
) -> Column:
    """Return ``positives / total``, shrunk toward the ``prior`` rate to avoid overfitting rare categories."""
    return (positives + smoothing * lit(prior).cast("double")) / (total + smoothing)


def apply_encoding(
    df: DataFrame,
    encoding_df: DataFrame,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Look up ``value_col`` for each column in ``output_cols`` and add it under the mapped name; null if unmatched."""
    for column, name in output_cols.items():
        lookup_df = encoding_df.filter(col("column_name") == column)
        df = join_dimension(
            df,
            lookup_df.select(col("category").alias(column), col(value_col).alias(name)),
            column,
        )
    return df


def apply_binary_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Replace each column found by ``binary_codes`` with an encoded ``<column>_binary`` column."""
    codes_by_column: dict[str, dict[str, float]] = {}
    for row in codes_df.collect():
        codes_by_column.setdefault(row.column_name, {})[row.category] = row.code
    encoded = {
        f"{name}_binary": map_lookup(col(name), codes_by_column[name])
        for name in sorted(codes_by_column)
    }
    return df.withColumns(encoded).drop(*codes_by_column)


def index_by_frequency(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` per column: 0 for the most frequent of k training categories, k for null or unseen."""
    ranked_df = rank_by_count(
        category_counts(train_df, columns),
        "n_loans",
        "category",
        within=["column_name"],
    )
    encoding_df = pin(ranked_df.withColumn("index", col("count_rank") - 1))
    cardinalities = categories_per_column(encoding_df)
    output_cols = {column: f"{column}_index" for column in columns}
    indexed_df = apply_encoding(df, encoding_df, "index", output_cols)
    return indexed_df.fillna(
        {name: cardinalities.get(column, 0) for column, name in output_cols.items()}
    )


def target_encode(
    df: DataFrame,
    train_df: DataFrame,
    column: str,
    target: Column,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Add ``<column>_encoded``, the smoothed fraction of the category's training rows where ``target`` is true.

    Null and unseen categories fall back to the global training rate and have ``seen`` set to false.
    """
    name = f"{column}_encoded"
    counts_df = pin(
        train_df.groupBy(column).agg(
            count_if(target).alias("hits"), count("*").alias("total")
        )
    )
    prior = counts_df.agg(try_divide(F.sum("hits"), F.sum("total"))).first()[0]
    rates_df = counts_df.select(
        column, smoothed_rate(col("hits"), col("total"), prior, smoothing).alias(name)
    )
    return join_dimension(df, rates_df, column).withColumns(
        {"seen": col(name).isNotNull(), name: coalesce(name, lit(prior).cast("double"))}
    )
