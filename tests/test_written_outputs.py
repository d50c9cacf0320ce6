"""Tests for job side effects: written outputs and log messages."""

import logging
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lendmill.operators.cleaning import plan_cleaning
from lendmill.plans import cleaning, features, loading, reporting, scoring, training
from lendmill.schema import CLEANED_COLUMNS, LABEL
from lendmill.sources.stores import FolderStore
from lendmill.sources.workspace import unique_folder_path, get_shared_folder
from tests.support import (
    ARROW_SCHEMAS,
    EXPORT_COLUMNS,
    assert_same_rows,
    export_row,
    make_table_df,
    read_pandas,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

STATES = [{"addr_state": "CA", "region": "west"}]


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    """Write one current and ten completed 2015 loans (two with nulls, one outlier, seven valid including two defaults)."""
    rows = [
        export_row(
            id=str(i),
            loan_status="Default" if i >= 8 else "Fully Paid",
            tax_liens=None if i < 2 else "0",
            member_id=None if i >= 7 else "m",
            annual_inc="270001" if i == 2 else "270000",
            int_rate=str(i),
            dti=str(10 - i),
            grade="ABC"[i % 3],
        )
        for i in range(10)
    ]
    rows.append(export_row(loan_status="Current", tax_liens=None))
    return write_tables(
        tmp_path_factory.mktemp("export"), accepted_loans=rows, state_regions=STATES
    )


@pytest.fixture
def reported(caplog):
    caplog.set_level(logging.INFO, "lendmill")
    return caplog


def test_cleaning_writes_tables_and_logs_dropped_data(
    spark, export_dir, tmp_path, reported
):
    cleaned_df = cleaning.clean_accepted_loans(spark, export_dir, str(tmp_path))
    assert cleaned_df.columns == list(CLEANED_COLUMNS)
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "cleaned_loans")
    ) == collect_sorted_rows(cleaned_df)
    assert pq.read_table(tmp_path / "outliers")["int_rate"].to_pylist() == [2]
    assert reported.messages == [
        "columns dropped as sparse: member_id",
        "8 rows before the outlier limits, 7 after",
    ]


def test_cleaning_error_lists_missing_columns(spark):
    export_df = make_table_df(spark, "accepted_loans", []).drop("dti", "term")
    with pytest.raises(ValueError, match="lacks the columns dti, term"):
        plan_cleaning(export_df, make_table_df(spark, "state_regions", STATES))


def test_cleaning_thresholds_are_configurable(spark):
    export_df = make_table_df(
        spark,
        "accepted_loans",
        [export_row(dti="70"), export_row(dti="90"), export_row(member_id=None)],
    )
    plan = plan_cleaning(
        export_df,
        make_table_df(spark, "state_regions", STATES),
        max_null_ratio=0.5,
        limits={"dti": 80},
    )
    assert (plan.sparse_columns, collect_sorted_rows(plan.cleaned().select("dti"))) == (
        [],
        [(70,)],
    )


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (cleaning.clean_accepted_loans, "cleaned_loans"),
        (cleaning.publish_period_tables, "after_2018"),
        (training.build_model_from_raw, "model"),
        (training.build_model_from_raw, "before_2018"),
        (loading.merge_loan_corrections, "loan_data.parquet"),
    ],
)
def test_job_fails_before_writing_if_output_exists(
    spark, odd_dir, tmp_path, job, output
):
    (tmp_path / output).mkdir()
    with pytest.raises(FileExistsError):
        job(spark, odd_dir, str(tmp_path))
    assert list(tmp_path.rglob("*")) == [tmp_path / output]


def test_writes_empty_table_for_period_without_loans(
    spark, export_dir, tmp_path, reported
):
    cleaning.publish_period_tables(spark, export_dir, str(tmp_path))
    assert reported.messages[-2:] == ["before_2018: 7 rows", "after_2018: 0 rows"]
    for period in cleaning.PERIODS:
        assert pq.read_table(tmp_path / period).schema.field("issue_d").type == "date32"


def test_outlier_filter_logs_row_counts(spark, export_dir, reported):
    cleaning.filter_outliers(spark, export_dir)
    assert reported.messages == ["11 rows before the outlier limits, 10 after"]


def test_keeps_column_at_null_threshold_and_preserves_column_order(
    spark, export_dir, tmp_path
):
    cleaning.drop_sparse_columns(spark, export_dir, str(tmp_path))
    dense_table = pq.read_table(tmp_path / "dense_loans")
    assert (dense_table.column_names, len(dense_table)) == (
        [name for name in EXPORT_COLUMNS if name != "member_id"],
        10,
    )


def test_binary_columns_are_written_encoded(spark, export_dir, tmp_path):
    features.encode_binary_columns(spark, export_dir, str(tmp_path))
    loans = pq.read_table(tmp_path / "binary_encoded_loans").to_pandas()
    assert {"loan_status", "loan_describe", "grade_binary"}.isdisjoint(loans.columns)
    assert Counter(zip(loans[LABEL], loans.loan_describe_binary, strict=True)) == {
        (1, 0): 5,
        (0, 1): 2,
    }


def test_categorical_columns_are_written_target_encoded(spark, export_dir, tmp_path):
    rates = features.target_encode_categories(
        spark, export_dir, str(tmp_path)
    ).collect()
    loans = pq.read_table(tmp_path / "target_encoded_loans").to_pandas()
    assert "grade" not in loans.columns
    assert Counter(loans.grade_encoded) == {row.encoded: row.n_loans for row in rates}


def test_correlations_are_saved_in_descending_order(spark, export_dir, tmp_path):
    features.select_numeric_features(spark, export_dir, str(tmp_path))
    (csv_path,) = (tmp_path / "feature_correlations").glob("*.csv")
    assert [line.split(",")[0] for line in csv_path.read_text().splitlines()[:3]] == [
        "feature",
        "dti",
        "int_rate",
    ]


def test_load_inserts_valid_records_and_quarantines_rejects(spark, odd_dir, tmp_path):
    outcomes = collect_sorted_rows(
        loading.load_loan_data(spark, odd_dir, str(tmp_path))
    )
    existing_ids = read_pandas(odd_dir, "loan_data").id.tolist()
    table = pq.read_table(tmp_path / "loan_data.parquet")
    assert table.schema.types == ARROW_SCHEMAS["loan_data"].types
    assert sorted(table["id"].to_pylist()) == sorted(
        {*existing_ids, *[row[1] for row in outcomes if row[2] == "inserted"]}
    )
    assert_same_rows(
        run_sql(tmp_path, f"FROM loan_data WHERE id IN {existing_ids}"),
        run_sql(odd_dir, "FROM loan_data"),
    )
    assert not len(
        run_sql(
            tmp_path,
            f"FROM loan_data WHERE id NOT IN {existing_ids} AND isnan(dti + avg_cur_bal)",
        )
    )
    rejected = pq.read_table(tmp_path / "rejected", columns=["row_no", "id", "outcome"])
    assert collect_sorted_rows(rejected) == [
        row for row in outcomes if row[2] != "inserted"
    ]


def test_merge_loan_corrections_is_idempotent(spark, odd_dir, tmp_path):
    merged_df = loading.merge_loan_corrections(spark, odd_dir, str(tmp_path))
    assert set(pq.read_table(tmp_path / "rejected")["outcome"].to_pylist()) == {
        "no_id",
        "too_long",
        "bad_integer",
    }
    (tmp_path / "loan_inserts.parquet").symlink_to(f"{odd_dir}/loan_inserts.parquet")
    rerun_df = loading.merge_loan_corrections(spark, str(tmp_path))
    assert_same_rows(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_append_predictions_is_idempotent_and_preserves_existing_files(
    spark, odd_dir, tmp_path
):
    predictions = collect_sorted_rows(
        scoring.append_predictions(spark, odd_dir, str(tmp_path))
    )
    file_contents = {
        path: path.read_bytes()
        for path in (tmp_path / "pred_loan_data.parquet").glob("*.parquet")
    }
    assert (
        collect_sorted_rows(scoring.append_predictions(spark, odd_dir, str(tmp_path)))
        == predictions
    )
    assert all(path.read_bytes() == content for path, content in file_contents.items())


def test_refresh_prediction_view_overwrites_previous_output(spark, odd_dir, tmp_path):
    expected = reporting.refresh_prediction_view(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    for _ in range(3):
        assert_same_rows(
            reporting.refresh_prediction_view(spark, odd_dir, str(tmp_path)), expected
        )
    assert_same_rows(pq.read_table(tmp_path / "loans_with_predictions"), expected)


@pytest.mark.parametrize("job", [loading.load_loan_data, loading.load_cleaned_loans])
def test_load_retry_after_partial_write_matches_clean_run(
    spark, sample_dir, tmp_path, monkeypatch, job
):
    def append_half_and_crash(store, loans):
        original_append(store, loans.where("id % 2 = 0"))
        raise OSError("crashed")

    expected = job(spark, sample_dir, str(tmp_path / "clean")).toArrow()
    original_append = FolderStore.append_loans
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(FolderStore, "append_loans", append_half_and_crash)
        job(spark, sample_dir, str(tmp_path / "retried"))
    for _ in range(2):
        assert_same_rows(job(spark, sample_dir, str(tmp_path / "retried")), expected)
        assert_same_rows(
            *(
                pq.read_table(tmp_path / run / "loan_data.parquet")
                for run in ("retried", "clean")
            )
        )


def test_loading_different_batch_is_not_treated_as_retry(
    spark, odd_dir, sample_dir, tmp_path
):
    loading.load_loan_data(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileExistsError, match="another delivery"):
        loading.load_loan_data(spark, sample_dir, str(tmp_path))


def test_load_cleaned_loans_preserves_decimal_precision(spark, tmp_path):
    export_rows = [export_row(issue_d="Mar-2018", int_rate="15.44")]
    data_dir = write_tables(
        tmp_path, accepted_loans=export_rows, state_regions=STATES, loan_data=[]
    )
    assert collect_sorted_rows(
        loading.load_cleaned_loans(spark, data_dir).select("id", "int_rate")
    ) == [(1, 15.44)]


def make_session_stub(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert unique_folder_path(cluster_session, "report").startswith(
        "hdfs:///shared/lendmill/report-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn", {}))
