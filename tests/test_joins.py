"""Test that each join returns the same rows regardless of the strategy chosen for the size of its smaller side."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lendmill.operators.imputation import group_modes
from lendmill.operators.joins import (
    id_filter,
    join_dimension,
    join_lookup,
    size_in_bytes,
)
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import physical_plan, collect_sorted_rows, new_session


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, so only explicit hints broadcast."""
    return new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_join_lookup_matches_left_join_and_avoids_skew(session, max_broadcast_bytes):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = session.range(6000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = session.range(3000).selectExpr("id AS key", "string(id) AS value")
    joined_df = join_lookup(
        skewed_df, lookup_df, "key", max_broadcast_bytes, hot_keys=5
    )
    assert ("SortMergeJoin" in physical_plan(joined_df)) == (max_broadcast_bytes == 0)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


@pytest.mark.parametrize("max_inlined", [100, 2])
@pytest.mark.parametrize(
    "keys", [[*EDGE_CASE_TEXTS[2:], None], []], ids=["odd", "none"]
)
def test_join_dimension_matches_left_join(session, keys, max_inlined):
    df = session.createDataFrame(
        [(text,) for text in [*EDGE_CASE_TEXTS, None] * 2], "key string"
    )
    dim_rows = [(key, i / 3 if i else None, None) for i, key in enumerate(keys)]
    dim_df = session.createDataFrame(dim_rows, "key string, rate double, note string")
    joined_df = join_dimension(df, dim_df, "key", max_inlined)
    expected_df = df.join(dim_df, "key", "left")
    assert ("Join" in physical_plan(joined_df)) == (len(keys) > max_inlined)
    assert (joined_df.dtypes, collect_sorted_rows(joined_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_chained_large_dimension_joins_keep_scan_count_constant(session):
    df = session.range(20).selectExpr("string(id) AS key")
    scan_counts = set()
    for column in ("first", "second", "third"):
        dim_df = session.range(10).selectExpr("string(id) AS key", f"id AS {column}")
        df = join_dimension(df, dim_df, "key", max_inlined=2, max_broadcast_bytes=0)
        scan_counts.add(physical_plan(df).count("Scan"))
    assert len(scan_counts) == 1
    assert set(collect_sorted_rows(df)) == {
        (str(i), *[i if i < 10 else None] * 3) for i in range(20)
    }


@pytest.mark.parametrize(
    ("limits", "operator"),
    [
        ({}, " IN ("),
        ({"max_listed": 1}, "BroadcastHashJoin"),
        ({"max_listed": 1, "max_broadcast_bytes": 0}, "SortMergeJoin"),
    ],
)
def test_id_filter_returns_each_matching_row_once(session, limits, operator):
    ids_df = session.createDataFrame(
        [(3,), (3,), (None,), (-(2**63),), (9,), (2**63 - 1,)], "loan_id bigint"
    )
    filtered_df = session.range(20).transform(id_filter(ids_df, **limits))
    assert operator in physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [(3,), (9,)]


def test_id_filter_returns_no_rows_for_empty_ids(spark):
    assert spark.range(5).transform(id_filter(spark.range(0))).isEmpty()


def test_size_in_bytes_counts_utf8_bytes_of_strings(spark):
    df = spark.createDataFrame([(1, "é" * 500), (2, None)], "id bigint, text string")
    assert size_in_bytes(df) == 2 * 24 + 1000
    assert size_in_bytes(df.limit(0)) == 0


@pytest.mark.parametrize(("ignore_nulls", "mode"), [(False, None), (True, "x")])
def test_group_modes_counts_nulls_unless_ignored(spark, ignore_nulls, mode):
    rows = [
        ("gaps", None),
        ("gaps", None),
        ("gaps", "x"),
        ("tie", None),
        ("tie", "b"),
        ("tie", "a"),
    ]
    modes_df = group_modes(
        spark.createDataFrame(rows, "region string, value string"),
        "region",
        "value",
        ignore_nulls,
    )
    assert collect_sorted_rows(modes_df) == [("gaps", mode), ("tie", "a")]
