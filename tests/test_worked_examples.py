"""Test jobs on small synthetic tables against hand-calculated results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, corr, when

from lendmill.operators.correlation import correlation_matrix
from lendmill.operators.predictions import summarise_decision_changes
from lendmill.plans import (
    cleaning,
    evaluation,
    exploration,
    features,
    loading,
    monitoring,
    reporting,
)
from lendmill.schema import LABEL
from lendmill.sources.tables import read_table
from tests.support import (
    LONG_TERM,
    SHORT_TERM,
    assert_same_rows,
    at,
    export_row,
    loan,
    log_row,
    collect_sorted_rows,
    saved_model_row,
    write_tables,
)

STATES = [{"addr_state": "CA", "region": "west"}]


def make_poll_rows(minutes, *loan_ids):
    return [{"run_at": at(minutes), "loan_id": loan_id} for loan_id in loan_ids]


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def service_dir(tmp_path_factory):
    """Scoring service tables: model 2 approves ``dti`` up to about 20, model 1 up to about 10. Minute 60 is midnight."""
    return write_tables(
        tmp_path_factory.mktemp("service"),
        loan_data=[
            loan(1, dti=5, loan_amnt=100),
            loan(2, dti=15, loan_amnt=200, term=LONG_TERM, **{LABEL: 0}),
            loan(3, dti=40, loan_amnt=400, term=LONG_TERM, region=None),
            loan(4, dti=None, loan_amnt=math.nan, term="odd"),
        ],
        saved_models=[saved_model_row(1, intercept=1.0), saved_model_row(2)],
        pred_loan_data=[
            log_row(1, 1, "0.0", at(0)),
            log_row(2, 1, "1.0", at(0)),
            log_row(3, 1, "1.0", None),
            log_row(4, 2, "1.0", at(59)),
            log_row(5, 2, "NaN", at(60)),
            log_row(6, 3, "0.0", at(61)),
            log_row(7, 4, "1.0", at(62)),
            log_row(8, None, "1.0", at(63)),
        ],
        polled_ids=[
            *make_poll_rows(0, 1, 2, 2, 9),
            *make_poll_rows(5, 1, 2, 3),
            *make_poll_rows(10, 1, 4),
            *make_poll_rows(15, 9),
        ],
    )


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    def make_settled_loan(status, repaid, **overrides):
        return export_row(
            loan_status=status, total_rec_prncp=repaid, total_pymnt=repaid, **overrides
        )

    active_loan = export_row(
        id="7", loan_status="Current", dti="21.25", out_prncp="100"
    )
    rows = [
        make_settled_loan("Fully Paid", "10", id="1", purpose="car"),
        make_settled_loan("Fully Paid", "14", id="2", purpose="car", dti="30"),
        make_settled_loan("Fully Paid", "10", id="3", term=LONG_TERM),
        make_settled_loan("Charged Off", "2", id="4", term=LONG_TERM),
        make_settled_loan("Charged Off", "n/a", id="5", open_acc="51"),
        make_settled_loan("Charged Off", "7", id="6", tax_liens="none", dti="30"),
        *[active_loan] * 2,
        export_row(id="8", loan_status="Current", dti=None, out_prncp="30"),
        export_row(id="1", loan_status="Current"),
    ]
    data_dir = tmp_path_factory.mktemp("export")
    return write_tables(
        data_dir,
        accepted_loans=rows,
        state_regions=STATES,
        saved_models=[saved_model_row(1)],
    )


def test_prediction_flips(spark, service_dir):
    assert collect_sorted_rows(reporting.prediction_flips(spark, service_dir)) == [
        (1, 3, 2, "1.0", "1.0", at(0))
    ]


def test_prediction_flips_are_independent_of_block_size(spark, odd_dir):
    log_df = read_table(spark, odd_dir, "pred_loan_data")
    assert_same_rows(
        summarise_decision_changes(log_df, block_decisions=3),
        summarise_decision_changes(log_df),
    )


def test_daily_scoring_stats(spark, service_dir):
    assert collect_sorted_rows(
        reporting.daily_scoring_stats(spark, service_dir)
    ) == approx_rows(
        (date(2025, 11, 1), 3, 2, 2, 2, 1, 2 / 3),
        (date(2025, 11, 2), 4, 3, 2, 2, 1, 2 / 3),
        (None, 1, 1, 0, 1, 0, 1.0),
    )


def test_approval_dashboard(spark, service_dir):
    dashboard = reporting.approval_dashboard(spark, service_dir).filter(
        "dimension IN ('all', 'region')"
    )
    assert collect_sorted_rows(dashboard) == approx_rows(
        ("all", None, 4, 2, 1, 1, 2 / 3, 100.0),
        ("region", "west", 3, 2, 0, 1, 1.0, 100.0),
        ("region", None, 1, 0, 1, 0, 0.0, 0.0),
    )


def test_term_refit_audit(spark, service_dir):
    assert collect_sorted_rows(reporting.term_refit_audit(spark, service_dir)) == [
        (at(0), 2, SHORT_TERM, LONG_TERM, "same"),
        (at(5), 2, LONG_TERM, SHORT_TERM, "swapped"),
        (at(10), 2, SHORT_TERM, "odd", "other_terms"),
        (at(15), 0, None, None, "wrong_width"),
    ]


def test_scoring_run_report(spark, service_dir):
    expected = [
        (at(0), 4, 1, 1, 0, 2),
        (at(5), 3, 0, 0, 0, 3),
        (at(10), 2, 0, 0, 1, 1),
        (at(15), 1, 0, 1, 0, 0),
    ]
    assert (
        collect_sorted_rows(reporting.scoring_run_report(spark, service_dir))
        == expected
    )


def test_compare_model_versions(spark, service_dir):
    expected = [
        (1, 0, 0, 1, 0, 1, 400),
        (1, 0, 1, 1, 1, 0, 200),
        (1, 1, 1, 1, 0, 1, 100),
    ]
    assert (
        collect_sorted_rows(evaluation.compare_model_versions(spark, service_dir))
        == expected
    )


def test_decline_reasons(spark, service_dir):
    assert collect_sorted_rows(
        monitoring.explain_declined_loans(spark, service_dir)
    ) == approx_rows((3, "dti", 1, 40.0, 20.0, -2.0))


def test_table_definitions(spark, service_dir, tmp_path):
    column_definitions = loading.define_database_tables(
        spark, service_dir, str(tmp_path)
    ).filter("table_name = 'pred_loan_data'")
    assert [row[1:] for row in collect_sorted_rows(column_definitions)] == [
        ("created_at", "TIMESTAMP", False, True, "now", None, 7, None, None),
        ("id", "BIGINT", True, False, "generated", 9, 8, None, None),
        ("loan_data_id", "BIGINT", False, True, None, None, 7, None, None),
        ("prediction", "VARCHAR(255)", False, True, None, None, 8, 3, 0),
    ]
    (ddl_file,) = (tmp_path / "create_tables").glob("*.txt")
    assert (
        "id BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH 5) PRIMARY KEY"
        in ddl_file.read_text()
    )


def test_cleaning_funnel(spark, export_dir):
    steps = [
        step[1:]
        for step in collect_sorted_rows(cleaning.cleaning_funnel(spark, export_dir))
    ]
    assert steps[:3] == [("raw", 10, 0), ("status", 6, 4), ("complete", 5, 1)]
    assert steps[3:7] == [
        ("annual_inc", 5, 0),
        ("dti", 5, 0),
        ("open_acc", 4, 1),
        ("total_acc", 4, 0),
    ]


def test_outcome_leakage_report(spark, export_dir):
    report = exploration.outcome_leakage_report(spark, export_dir).filter(
        "measure IN ('principal_repaid', 'recoveries')"
    )
    assert collect_sorted_rows(report) == approx_rows(
        ("principal_repaid", 5, 2 / 3, 0.0, 2 / 3), ("recoveries", 6, 10.0, 10.0, None)
    )


def test_encoded_feature_selection(spark, export_dir):
    ranking = features.select_encoded_features(spark, export_dir)
    assert collect_sorted_rows(
        ranking.select("strength_rank", "feature", "correlation", "selected")
    ) == approx_rows(
        (1, "loan_describe_binary", -1.0, False),
        (2, "loan_status_binary", -1.0, True),
        (3, "purpose_binary", -(3**-0.5), True),
        (4, "purpose_encoded", -(3**-0.5), True),
        (5, "term_binary", -(3**-0.5), True),
    )


def test_decision_costs(spark, export_dir):
    assert collect_sorted_rows(monitoring.decision_cost_report(spark, export_dir)) == [
        (2015, 5, 2, 0, 4, 8, 3)
    ]


def test_principal_at_risk(spark, export_dir, tmp_path):
    report = monitoring.running_loans_at_risk(spark, export_dir, str(tmp_path))
    assert collect_sorted_rows(report) == approx_rows(
        ("west", "x", 2, 1, 1, 130.0, 30.0, 50.0)
    )
    output_df = spark.read.parquet(str(tmp_path / "running_loans")).select(
        "id", "probability", "prediction"
    )
    assert collect_sorted_rows(output_df) == [("7", 0.5, 0), ("8", None, None)]


def test_population_stability_index(spark, tmp_path):
    loans = [
        *(loan(i, dti=i) for i in range(1, 11)),
        loan(11, dti=1, issue_d=date(2018, 2, 9)),
    ]
    data_dir = write_tables(
        tmp_path, loan_data=loans, saved_models=[saved_model_row(1)]
    )
    psi = (1 / 4 - 0.1) * math.log(10 / 4) + 9 * (1 / 12 - 0.1) * math.log(10 / 12)
    report = monitoring.population_stability(spark, data_dir)
    assert collect_sorted_rows(report.filter("variable = 'dti'")) == approx_rows(
        ("dti", date(2018, 2, 1), 1, psi)
    )


def test_day_without_runs_and_failed_run_trigger_alerts(spark, tmp_path):
    poll_rows = [
        row for day in (*range(8), 9) for row in make_poll_rows(day * 1440, 1, 2)
    ]
    log_rows = [log_row(day, 1, created_at=at(9, days=day)) for day in range(8)]
    data_dir = write_tables(
        tmp_path,
        polled_ids=poll_rows,
        pred_loan_data=[*log_rows, log_row(9, 1, created_at=at(10, days=9))],
    )
    assert (
        monitoring.scoring_health_alerts(spark, data_dir, str(tmp_path)).count() == 40
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "alerts")).drop("alert")
    ) == [
        (date(2025, 11, 9), "predictions", 0, 1),
        (date(2025, 11, 9), "runs", 0, 1),
        (date(2025, 11, 10), "failed_runs", 1, 0),
    ]


@pytest.mark.parametrize("outlier_at", [0, 999_999])
def test_correlation_matrix_is_numerically_stable_with_outlier(spark, outlier_at):
    is_outlier = col("id") == outlier_at
    x = col("id") % 1000 / 7
    df = spark.range(1_000_000, numPartitions=4).select(
        when(is_outlier, 1e12).otherwise(x).alias("x"),
        when(is_outlier, 1e12).otherwise(x * 1e7 + col("id") % 13).alias("y"),
    )
    xy_row = correlation_matrix(df, ["x", "y"]).filter("column_a < column_b").first()
    assert xy_row.correlation == pytest.approx(
        df.agg(corr("x", "y")).first()[0], abs=1e-12
    )
