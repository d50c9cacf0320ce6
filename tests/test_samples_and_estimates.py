"""Test that sampling is unbiased and deterministic, and that estimates stay within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lendmill.operators.sampling import sample_by_id, sample_fixed_size, split_by_id
from lendmill.plans import evaluation, exploration, profiling
from lendmill.plans.common_sql import LABELLED, number
from lendmill.plans.evaluation_sql import EXACT_SEGMENT_AUC
from lendmill.schema import FEATURES, LABEL
from tests.support import (
    assert_same_rows,
    is_training_period,
    is_evaluable,
    read_pandas,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sample_and_split_depend_only_on_id_and_seed(spark):
    ids_df = spark.range(20_000)
    shuffled_subset_df = ids_df.where("id % 2 = 0").repartition(7)
    for sampler in (split_by_id, sample_by_id):
        assert collect_sorted_rows(sampler(shuffled_subset_df)) == collect_sorted_rows(
            sampler(ids_df).where("id % 2 = 0")
        )
        assert collect_sorted_rows(sampler(ids_df, seed=1)) != collect_sorted_rows(
            sampler(ids_df)
        )


def test_sample_preserves_train_test_ratio(spark):
    split_counts = Counter(
        row.data_split
        for row in split_by_id(sample_by_id(spark.range(400_000))).collect()
    )
    assert split_counts == pytest.approx({"train": 3200, "test": 800}, rel=0.12)


def test_split_holds_out_20_percent_of_training_period(spark, data_dir):
    loans = read_pandas(data_dir, "loan_data")
    splits = dict(exploration.split_train_test(spark, data_dir).collect())
    eligible = loans[is_training_period(loans)]
    assert sorted(splits) == sorted(eligible.id)
    for _, group in [
        *eligible.groupby(LABEL),
        *eligible.groupby("region"),
        *eligible.groupby(eligible.id > eligible.id.median()),
    ]:
        n_test = sum(splits[loan_id] == "test" for loan_id in group.id)
        assert abs(n_test - 0.2 * len(group)) <= 2 * math.sqrt(len(group)) + 1


def test_sample_loans_returns_one_percent_of_rows_unchanged(spark, data_dir):
    sample = exploration.sample_loans(spark, data_dir).toArrow()
    n_loans = len(read_pandas(data_dir, "loan_data"))
    assert abs(len(sample) - 0.01 * n_loans) <= 0.5 * math.sqrt(n_loans) + 2
    assert_same_rows(
        sample,
        run_sql(
            data_dir, f"SELECT * FROM loan_data WHERE id IN {sample['id'].to_pylist()}"
        ),
    )


def test_sampled_correlations_match_pandas_on_same_sample(spark, data_dir):
    loans = read_pandas(data_dir, "loan_data")
    evaluable = loans[is_evaluable(loans)]
    sample = evaluable[
        evaluable.id.isin(
            exploration.sample_loans(spark, data_dir).toArrow()["id"].to_pylist()
        )
    ]
    correlations = sample[[*FEATURES, LABEL]].corr()[LABEL].replace({np.nan: None})
    expected = [
        (name, len(evaluable), len(sample), pytest.approx(correlations[name]))
        for name in sorted(FEATURES)
    ]
    assert (
        collect_sorted_rows(exploration.sampled_target_correlations(spark, data_dir))
        == expected
    )


def test_leakage_plot_sample_is_fixed_size_subset(spark, data_dir):
    columns = f"id, {number('total_rec_prncp')} AS repaid, {number('loan_amnt')} AS lent, loan_describe"
    population = Counter(
        collect_sorted_rows(run_sql(data_dir, f"SELECT {columns} FROM {LABELLED}"))
    )
    sample = Counter(
        collect_sorted_rows(exploration.leakage_plot_sample(spark, data_dir))
    )
    assert sample.total() == min(1000, population.total())
    assert sample <= population


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark):
    df = spark.range(30_000).select(when(col("id") % 3 > 0, col("id")).alias("value"))
    sample = collect_sorted_rows(sample_fixed_size(df, 1000))
    assert sample == collect_sorted_rows(sample_fixed_size(df.repartition(5), 1000))
    assert sample.count((None,)) == pytest.approx(333, abs=60)
    assert len(set(sample)) == 1000 - sample.count((None,)) + 1


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    raw_loans = read_pandas(data_dir, "accepted_loans")
    estimates = profiling.approx_column_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(raw_loans.columns)
    for column, n_values, estimate in estimates:
        assert n_values == raw_loans[column].count()
        assert estimate == pytest.approx(
            raw_loans[column].nunique(), rel=0.05, abs=2 if n_values else 0
        )


def test_approx_medians_are_within_rank_error(spark, data_dir):
    loans = read_pandas(data_dir, "loan_data")
    medians = exploration.approx_region_medians(spark, data_dir).collect()
    assert len(medians) == loans.region.nunique(dropna=False) * len(FEATURES)
    for region, feature, n_values, median in medians:
        values = loans[
            loans.region.isna() if region is None else loans.region == region
        ][feature]
        sorted_values = sorted(values[np.isfinite(values)])
        assert n_values == len(sorted_values)
        candidates = [
            x
            for rank, x in enumerate(sorted_values, 1)
            if abs(rank - n_values / 2) <= 1 + n_values / 1e4
        ]
        assert median in (candidates or [None])


def test_approx_segment_auc_is_within_tolerance(spark, data_dir):
    assert_same_rows(
        evaluation.approx_segment_auc(spark, data_dir),
        run_sql(data_dir, EXACT_SEGMENT_AUC),
        0.001,
    )
