"""Single-pass Pearson correlations over many columns, and correlation-based feature selection.

Input columns must not contain nulls. Correlation is undefined for a constant column and is reported as null.
"""

from collections.abc import Sequence
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    explode,
    expr,
    get,
    inline,
    posexplode,
    posexplode_outer,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from lendmill.functions.sqltext import array_of, quoted, string_array_literal
from lendmill.schema import single_row_df


def pearson(x: str, y: str) -> Column:
    """Build a Pearson correlation aggregate. The two columns must be null in the same rows.

    The built-in ``corr`` fails on constant columns in ANSI mode. These are detected by comparing min and max,
    because merging partial aggregates can leave a tiny non-zero variance.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str, in_sample: Column | None = None
) -> DataFrame:
    """Compute each feature's ``correlation`` with ``target`` over the rows matching ``in_sample`` (all by default).

    ``n_sampled`` and ``n_rows`` hold the sampled and total row counts. One aggregate over unpivoted values is
    several times faster than hundreds of per-column aggregates, and each task still shuffles only one row per feature.
    """
    values = array_of(features, "double")
    # An unsampled row explodes to a single row with a null position, so it is counted in the same pass.
    exploded = posexplode_outer(
        values if in_sample is None else when(in_sample, values)
    ).alias("place", "value")
    stats_df = (
        df.select(target, exploded)
        .groupBy("place")
        .agg(
            count("*").alias("n_sampled"), pearson("value", target).alias("correlation")
        )
    )
    names = single_row_df(df.sparkSession).select(
        posexplode(string_array_literal(features)).alias("place", "feature")
    )
    row_count = when(col("place") > 0, 0).otherwise(col("n_sampled"))
    return (
        names.join(stats_df, "place", "full")
        .fillna({"n_sampled": 0})
        .select(
            "feature",
            F.sum(row_count).over(Window.partitionBy()).alias("n_rows"),
            "n_sampled",
            "correlation",
        )
        .dropna(subset=["feature"])
    )


def label_correlations(histogram_df: DataFrame) -> DataFrame:
    """Compute the ``correlation`` of each ``column_name`` with the label from pre-aggregated counts.

    Each row of ``histogram_df`` holds the ``n_loans`` and ``bad_loans`` counts for one ``value``.
    Values should be close to zero relative to their spread, since variances are computed from sums of squares.
    """
    value = col("value")
    n_loans = col("n_loans")
    n_good = col("n_loans") - col("bad_loans")

    def mean(total: Column) -> Column:
        return F.sum(total) / F.sum(n_loans)

    covariance = mean(value * n_good) - mean(value * n_loans) * mean(n_good)
    var_product = (
        (mean(value * value * n_loans) - mean(value * n_loans) ** 2)
        * mean(n_good)
        * (1 - mean(n_good))
    )
    correlation = when(
        (F.min(value) < F.max(value)) & (var_product > 0),
        covariance / sqrt(var_product),
    )
    return histogram_df.groupBy("column_name").agg(correlation.alias("correlation"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``correlation`` for each (``column_a``, ``column_b``) entry of the symmetric matrix.

    Means and co-moments are updated incrementally in one pass, avoiding catastrophic cancellation from outliers or
    row order. Values are centred on the median of the first few rows, so a large common offset loses no precision.
    """
    indices = range(len(columns))
    first_rows = df.select(*map(quoted, columns)).take(9) or [[0] * len(columns)]
    offsets = [float(median_low(values)) for values in zip(*first_rows, strict=True)]
    centred_sql = ", ".join(
        f"double({quoted(columns[i])}) - {offsets[i]!r}D" for i in indices
    )
    values_df = df.select(
        expr(f"array({centred_sql})").cast("array<double>").alias("values")
    )
    # Add a null placeholder row so every pair appears even for empty input. The aggregates ignore it.
    values_df = values_df.unionByName(
        single_row_df(df.sparkSession), allowMissingColumns=True
    )
    dim = max(len(columns), 1)
    pairs = expr(
        f"array({', '.join(str(i * dim + j) for i in indices for j in indices[i:])})"
    ).cast("array<int>")
    a = (col("pair") / dim).cast("int")
    b = col("pair") % dim
    upper_df = (
        values_df.withColumn("pair", explode(pairs))
        .select("pair", get("values", a).alias("x"), get("values", b).alias("y"))
        .groupBy("pair")
        .agg(count("x").alias("n_rows"), pearson("x", "y").alias("correlation"))
    )
    names = string_array_literal(columns)
    entries = [
        struct(names[i].alias("column_a"), names[j].alias("column_b"))
        for i, j in ((a, b), (b, a))
    ]
    correlation = when(a == b, F.round("correlation")).otherwise(col("correlation"))
    return upper_df.select(
        inline(array_distinct(array(*entries))),
        "n_rows",
        correlation.alias("correlation"),
    )


def select_top_features(
    correlations_df: DataFrame, top_n: int, excluded: Sequence[str] = ()
) -> DataFrame:
    """Rank features (one row each) by absolute correlation and flag the ``top_n`` as ``selected``.

    ``excluded`` features keep their rank but are not selected. Correlations are compared to nine decimal places
    so that floating-point noise does not break ties.
    """
    abs_correlation = F.round(F.abs("correlation"), 9)
    rank = row_number().over(
        Window.orderBy(abs_correlation.desc_nulls_last(), "feature")
    )
    is_eligible = col("correlation").isNotNull() & ~col("feature").isin(list(excluded))
    ranked_df = correlations_df.select(
        "feature", "correlation", rank.alias("strength_rank")
    )
    return ranked_df.withColumn(
        "selected", is_eligible & (col("strength_rank") <= top_n)
    )
