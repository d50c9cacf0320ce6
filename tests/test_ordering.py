"""Test that blockwise computations match the same computations over whole groups."""

import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number

from lendmill.operators.ordering import (
    BLOCK,
    assign_range_blocks,
    lower_medians,
    with_row_number,
)
from lendmill.operators.predictions import find_unserved_requests
from tests.support import at, make_table_df, log_row, collect_sorted_rows, new_session

SCHEMA = "id bigint, name string, value int"


@pytest.fixture(scope="module")
def values():
    """Return skewed rows that include a dominant group, a single-row group and an all-null group."""
    rng = random.Random(3)
    pairs = [
        (rng.choice("aaaaaabcd"), rng.choice([None, 5, 5, rng.randint(-300, 300)]))
        for _ in range(3000)
    ]
    return [
        (row_id, *pair)
        for row_id, pair in enumerate([*pairs, ("single", 1), ("nulls", None)])
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(values, SCHEMA)


def test_splits_large_group_into_multiple_blocks(rows):
    blocks_df = (
        assign_range_blocks(rows, "name", "id")
        .filter(col("name") == "a")
        .select(BLOCK)
        .distinct()
    )
    assert blocks_df.count() > 1


@pytest.mark.parametrize("blocks", [1, 7])
@pytest.mark.parametrize("within", [[], ["name"]])
def test_with_row_number_matches_window_function(spark, values, within, blocks):
    df = new_session(spark, {"spark.sql.shuffle.partitions": blocks}).createDataFrame(
        values, SCHEMA
    )
    order_by = [desc("value"), "id"]
    expected_df = df.withColumn(
        "place",
        row_number().over(Window.partitionBy(*within).orderBy(*order_by)) + 2**40,
    )
    assert collect_sorted_rows(
        with_row_number(df, "place", order_by, within, start=2**40 + 1)
    ) == collect_sorted_rows(expected_df)


def test_lower_medians_match_statistics_median_low(rows, values):
    values_by_group = {}
    for _, name, value in values:
        if value is not None:
            values_by_group.setdefault(name, []).append(value)
    expected = {
        name: statistics.median_low(group) for name, group in values_by_group.items()
    }
    assert dict(lower_medians(rows, "value", ["name"]).collect()) == expected


TIMESTAMPS = st.builds(
    at, st.sampled_from([0, 3, 5, 10, 13, 15, 20]), microseconds=st.integers(-1, 1)
)
EVENTS = st.lists(st.tuples(TIMESTAMPS, st.integers(1, 12)), min_size=20, max_size=40)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(polled=EVENTS, logged=EVENTS)
def test_find_unserved_requests_matches_brute_force(spark, polled, logged):
    requests_df = make_table_df(
        spark,
        "polled_ids",
        [{"run_at": ts, "loan_id": loan_id} for ts, loan_id in polled],
    )
    log_df = make_table_df(
        spark,
        "pred_loan_data",
        [log_row(0, loan_id, created_at=ts) for ts, loan_id in logged],
    )
    expected = {
        (run_at, loan_id)
        for run_at, loan_id in polled
        if not any(
            logged_id == loan_id and 0 <= (ts - run_at).total_seconds() < 600
            for ts, logged_id in logged
        )
    }
    assert sorted(
        collect_sorted_rows(find_unserved_requests(requests_df, log_df))
    ) == sorted(expected)
