"""Join helpers that check the smaller side's size before broadcasting, and handle skew when it is too large."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lendmill.functions.mapping import map_lookup
from lendmill.functions.sqltext import quoted, unique_column_name
from lendmill.sources.workspace import pin, pin_columnar

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_INLINED_ROWS = 64
MAX_LISTED_IDS = 1_000
HOT_KEYS = 20_000


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per row and per value (including nested), plus string and binary lengths."""
    row_size_sql = " + ".join(
        [
            "8L",
            *(
                _value_bytes(quoted(field.name), field.dataType)
                for field in rows.schema
            ),
        ]
    )
    return rows.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def _value_bytes(expr: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, ArrayType):
        item_size_sql = _value_bytes("item", kind.elementType)
        return f"8L + coalesce(aggregate({expr}, 16L, (total, item) -> total + {item_size_sql}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    return "8L"


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``MAX_BROADCAST_BYTES``; otherwise return ``rows`` as is."""
    return broadcast(rows) if size_in_bytes(rows) <= MAX_BROADCAST_BYTES else rows


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Left-join a lookup table that has one row per ``key``, handling join key skew in ``rows``.

    A small lookup is broadcast in full. For a larger one, only the entries for the ``hot_keys`` most frequent
    keys are broadcast. The remaining rows use a shuffle join, where no key accounts for more than ``1 / hot_keys``
    of all rows. The lookup is evaluated more than once, so materialise it with ``pin`` if it is expensive.
    """
    if size_in_bytes(lookup_df) <= max_broadcast_bytes:
        return rows.join(broadcast(lookup_df), key, "left")
    hot_key_col = unique_column_name("_hot", [*rows.columns, *lookup_df.columns])
    top_counts_df = (
        rows.groupBy(col(key).alias(hot_key_col))
        .count()
        .orderBy(desc("count"))
        .limit(hot_keys)
    )
    hot_keys_df = broadcast_if_small(pin(top_counts_df.select(hot_key_col)))
    is_hot = col(key).eqNullSafe(col(hot_key_col))
    hot_lookup_df = broadcast_if_small(
        pin(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    )
    hot_joined_df = rows.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, key, "left"
    )
    return hot_joined_df.unionByName(
        rows.join(hot_keys_df, is_hot, "left_anti").join(lookup_df, key, "left")
    )


def join_dimension(
    rows: DataFrame,
    dim_df: DataFrame,
    key: str,
    max_inlined: int = MAX_INLINED_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a dimension table on a string key that usually has low cardinality, such as a state or category.

    Tables of up to ``max_inlined`` rows are inlined as literals to avoid the join. Larger ones use ``join_lookup``.
    """
    dim_rows = dim_df.take(max_inlined + 1)
    if len(dim_rows) > max_inlined:
        dim_df = pin(dim_df)
        if size_in_bytes(dim_df) > max_broadcast_bytes:
            # The skew join scans its input three times, which would compound across chained lookups.
            rows = pin_columnar(rows)
        return join_lookup(rows, dim_df, key, max_broadcast_bytes)
    dim_by_key = {row[key]: row for row in dim_rows if row[key] is not None}
    return rows.withColumns(
        {
            name: map_lookup(
                col(key),
                {key_value: row[name] for key_value, row in dim_by_key.items()},
            ).cast(dtype)
            for name, dtype in dim_df.drop(key).dtypes
        }
    )


def add_mapped_column(
    rows: DataFrame, key: str, output_col: str, mapping: Mapping[str, float], kind: str
) -> DataFrame:
    """Add ``output_col`` of type ``kind`` by looking up the string column ``key`` in ``mapping``; null if unmatched.

    A small mapping is inlined as literals. A large one is joined, so the per-row cost does not grow with its size.
    """
    if len(mapping) <= MAX_INLINED_ROWS:
        return rows.withColumn(output_col, map_lookup(col(key), mapping).cast(kind))
    lookup_df = rows.sparkSession.createDataFrame(
        pa.table({key: list(mapping), output_col: list(mapping.values())})
    )
    return join_lookup(rows, lookup_df, key).select(
        *map(quoted, rows.columns), col(output_col).cast(kind)
    )


def id_filter(
    ids: DataFrame,
    max_listed: int = MAX_LISTED_IDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that keeps rows whose ``id`` appears in the single integer column of ``ids``.

    A small ID set becomes an IN predicate, which can be pushed down to use database indexes or Parquet statistics.
    Larger sets use a range filter and a semi-join, with a broadcast if they fit within ``max_broadcast_bytes``.
    """
    unique_ids_df = pin(ids.toDF("id").dropna().distinct())
    count, min_id, max_id = unique_ids_df.agg(
        F.count("*"), F.min("id"), F.max("id")
    ).first()
    if count <= max_listed:
        in_list = ", ".join(f"{row.id:d}" for row in unique_ids_df.collect())
        return lambda df: df.filter(f"id IN ({in_list or 'NULL'})")
    if 16 * count <= max_broadcast_bytes:
        unique_ids_df = broadcast(unique_ids_df)
    return lambda df: df.filter(col("id").between(min_id, max_id)).join(
        unique_ids_df, "id", "left_semi"
    )
