"""Order-dependent operators that scale to groups of any size.

A window function processes a whole group in one task. These operators instead range-partition the rows into
blocks of similar size, process each block, and then combine one summary row per block across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from lendmill.operators.joins import broadcast_if_small
from lendmill.sources.workspace import pin

BLOCK, PLACE = "_block", "_place"


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add ``BLOCK``, a non-decreasing partition id. Tied rows share a block.

    Range boundaries are sampled and may differ between evaluations, so pin the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())


def assign_block_positions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Apply ``assign_range_blocks`` and add ``PLACE``, the zero-based row index within each sorted block."""
    return (
        assign_range_blocks(df, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(PLACE, row_index_in_partition())
    )


def sum_of_preceding_blocks(column: str, group_cols: Sequence[str]) -> Column:
    """Sum ``column`` over the group's preceding blocks. Expects one row per group and block."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add ``output_col``, a bigint row number within each group, ordered by ``order_by`` and beginning at ``start``.

    If all rows fit in one block, they are numbered by position without a join. ``group_cols`` must not contain nulls.
    """
    indexed = pin(assign_block_positions(df, *group_cols, *order_by))
    if indexed.rdd.getNumPartitions() <= 1:
        first_index = (
            F.min(PLACE).over(Window.partitionBy(BLOCK, *group_cols))
            if group_cols
            else 0
        )
        return indexed.select(
            *df.columns, (col(PLACE) - first_index + start).alias(output_col)
        )
    block_stats = indexed.groupBy(BLOCK, *group_cols).agg(
        count("*").alias("_size"), F.min(PLACE).alias("_first")
    )
    offset = sum_of_preceding_blocks("_size", group_cols) - col("_first")
    block_offsets = block_stats.select(BLOCK, *group_cols, offset.alias("_shift"))
    row_number = col(PLACE) + col("_shift") + start
    return _join_block_stats(indexed, block_offsets, group_cols).select(
        *df.columns, row_number.alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the bigint sum of ``value_col`` over the group's preceding rows, ordered by ``order_by``.

    Tied rows are accumulated one at a time. ``value_col`` and ``group_cols`` must not contain nulls.
    """
    indexed = pin(assign_block_positions(df, *group_cols, *order_by))
    block_stats = indexed.groupBy(BLOCK, *group_cols).agg(
        F.sum(value_col).alias("_size")
    )
    block_offsets = block_stats.select(
        BLOCK, *group_cols, sum_of_preceding_blocks("_size", group_cols).alias("_shift")
    )
    running_window = (
        Window.partitionBy(BLOCK, *group_cols)
        .orderBy(PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_shift") + F.sum(value_col).over(running_window) - col(value_col)
    return _join_block_stats(indexed, block_offsets, group_cols).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the exact ``k / n_bins`` quantiles of ``value_col`` per group, for ``k`` from 1 to ``n_bins - 1``.

    Each quantile is the smallest value whose cumulative fraction is at least ``k / n_bins``. ``n_at_most`` counts
    the values less than or equal to it, out of ``n_values``. ``value_col`` and ``group_cols`` must not contain nulls.
    """
    counts = pin(df.groupBy(*group_cols, value_col).count())
    totals = broadcast_if_small(
        pin(counts.groupBy(*group_cols).agg(F.sum("count").alias("n_values")))
    )
    cum_counts = with_exclusive_prefix_sum(
        counts, "_below", "count", [value_col], group_cols
    ).join(totals, list(group_cols))
    n_at_most = col("_below") + col("count")
    first_k = expr(f"{n_bins} * _below DIV n_values + 1")
    last_k = expr(f"least({n_bins} * (_below + count) DIV n_values, {n_bins - 1})")
    quantile_index = explode(sequence(first_k, last_k)).alias("k")
    return cum_counts.filter(first_k <= last_k).select(
        *group_cols, quantile_index, value_col, n_at_most.alias("n_at_most"), "n_values"
    )


def lower_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact lower ``median`` of each group's non-null values, omitting groups that have none.

    Only the block containing a group's median is sorted. ``group_cols`` must not contain nulls.
    """
    counts = df.dropna(subset=[value_col]).groupBy(*group_cols, value_col).count()
    blocks = pin(assign_range_blocks(counts, *group_cols, value_col))
    block_stats = blocks.groupBy(BLOCK, *group_cols).agg(F.sum("count").alias("_size"))
    median_rank = shiftright(
        F.sum("_size").over(Window.partitionBy(*group_cols)) + 1, 1
    )
    median_blocks = block_stats.withColumn(
        "_wanted", median_rank - sum_of_preceding_blocks("_size", group_cols)
    ).filter(col("_wanted").between(1, col("_size")))
    return (
        _join_block_stats(blocks, median_blocks, group_cols)
        .withColumn(
            "_reached",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy(value_col)),
        )
        .filter(col("_reached") >= col("_wanted"))
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias("median"))
    )


def _join_block_stats(
    df: DataFrame, block_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return df.join(broadcast_if_small(pin(block_stats)), [BLOCK, *group_cols])
