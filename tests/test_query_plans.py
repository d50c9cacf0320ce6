"""Test physical plan properties that only affect performance on large tables."""

import re

import pytest

from lendmill.plans import (
    cleaning,
    evaluation,
    exploration,
    features,
    monitoring,
    reporting,
    scoring,
    training,
)
from lendmill.schema import CLEANED_COLUMNS
from lendmill.sources.tables import read_table
from tests.support import physical_plan, new_session

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so all tables are planned as large."""
    return new_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (cleaning.map_employment_and_region, 0),
        (cleaning.fill_last_payment_mode, 0),
        (features.target_encode_out_of_time, 0),
        (exploration.split_train_test, 0),
        (scoring.score_portfolio, 0),
        (scoring.lookup_polled_loans, 0),
        (exploration.portfolio_risk_by_region, 1),
        (exploration.feature_correlation_matrix, 1),
        (evaluation.compare_model_versions, 1),
        (exploration.leakage_plot_sample, 1),
        (training.train_scoring_model, 0),
        (monitoring.explain_declined_loans, 0),
        (reporting.prediction_flips, 2),
    ],
)
def test_job_has_expected_shuffle_count(session, sample_dir, job, expected):
    assert count_shuffles(job(session, sample_dir)) == expected


def test_cleaning_is_single_jit_compilable_pass_without_shuffle(session, sample_dir):
    cleaned_df = (
        cleaning.build_export_cleaning(session, sample_dir)
        .cleaned()
        .select(*CLEANED_COLUMNS)
    )
    assert count_shuffles(cleaned_df) == 0
    (read_schema,) = re.findall(r"ReadSchema: .*", physical_plan(cleaned_df))
    assert "borrower_note" not in read_schema and "recoveries" not in read_schema
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", physical_plan(cleaned_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_regional_report_prunes_columns_and_pushes_down_status_filter(
    session, sample_dir
):
    plan = physical_plan(exploration.portfolio_risk_by_region(session, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    assert set(re.findall(r"(\w+):string", read_schema)) == {
        "loan_status",
        "addr_state",
        "emp_length",
        "loan_amnt",
    }
    assert "Not(In(loan_status, [Current,Oct-2015]))" in plan


@pytest.mark.parametrize(
    "job", [training.compare_classifiers, training.train_scoring_model]
)
def test_training_jobs_scan_loans_once(spark, sample_dir, monkeypatch, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    loans_df = read_table(spark, sample_dir, "loan_data")
    monkeypatch.setattr(
        training,
        "read_table",
        lambda *_: loans_df.mapInArrow(count_rows, loans_df.schema),
    )
    job(spark, sample_dir).collect()
    assert rows_read.value == loans_df.count()


def test_prediction_log_is_partially_aggregated_before_shuffle(session, sample_dir):
    plan = physical_plan(reporting.logged_prediction_quality(session, sample_dir))
    assert "partial_max" in plan and "Window" not in plan
