"""Distributed connected components using hooking and contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from lendmill.llm.columns import add_lookup_fields
from lendmill.sources.workspace import Scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` is an edge list with two integer columns. Edges with a null endpoint are ignored.

    Each iteration hooks every node to its smallest lower-numbered neighbour, flattens the resulting trees by pointer
    jumping, and contracts each tree into one node. The number of connected nodes at least halves every two
    iterations. High-degree nodes are aggregated map-side before the shuffle and looked up with a broadcast join.
    """
    with Scratch() as scratch:
        edges_df = scratch.pin(_normalize_edges(edges_df.toDF("low", "high")))
        roots_df = edges_df.limit(0).toDF("node", "root")
        while not edges_df.isEmpty():
            new_roots_df = _compress_paths(
                edges_df.groupBy(col("high").alias("node")).agg(
                    F.min("low").alias("root")
                ),
                scratch,
            )
            stale_dfs = edges_df, roots_df, new_roots_df
            edges_df = scratch.pin(
                _normalize_edges(
                    _replace_with_roots(
                        _replace_with_roots(edges_df, "low", new_roots_df),
                        "high",
                        new_roots_df,
                    )
                )
            )
            roots_df = scratch.pin(
                _replace_with_roots(roots_df, "root", new_roots_df).unionByName(
                    new_roots_df
                )
            )
            scratch.release(*stale_dfs)
        return scratch.keep(roots_df)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Put the smaller endpoint of each edge first, then drop self-loops and duplicates."""
    ordered_df = edges_df.select(
        least("low", "high").alias("low"), greatest("low", "high").alias("high")
    )
    return ordered_df.filter(col("low") < col("high")).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    return add_lookup_fields(
        df,
        col(column),
        roots_df,
        lambda entry: {column: coalesce(entry["root"], column)},
    )


def _compress_paths(parents_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Point each node in a forest at its root using pointer jumping. Each pass halves the path length."""
    parents_df = scratch.pin(parents_df)
    while True:
        compressed_df = scratch.pin(
            _replace_with_roots(
                parents_df.withColumn("before", col("root")), "root", parents_df
            )
        )
        scratch.release(parents_df)
        if compressed_df.filter(col("root") != col("before")).isEmpty():
            return compressed_df.drop("before")
        parents_df = compressed_df
