"""End-to-end CLI tests, from an empty store to logged predictions."""

import pyarrow.parquet as pq
import pytest

from lendmill import cli
from lendmill.models.inputs import ModelInputs
from lendmill.models.training import fit
from lendmill.plans.catalog import discover_jobs
from lendmill.schema import LABEL
from lendmill.sources.stores import FolderStore
from tests.support import (
    SHORT_TERM,
    append_parquet_file,
    at,
    make_table_df,
    loan,
    collect_sorted_rows,
    saved_model_row,
)


@pytest.fixture
def lendmill(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_list_prints_all_jobs(lendmill):
    assert lendmill("list").splitlines()[::2] == list(discover_jobs())


def test_run_prints_or_writes_result(lendmill, odd_dir, tmp_path):
    assert "north east" in lendmill(
        "run", "portfolio_risk_by_region", "--data", odd_dir
    )
    path_args = [
        "--data",
        odd_dir,
        "--output",
        tmp_path,
        "--result",
        tmp_path / "result",
    ]
    lendmill("run", "append_predictions", *path_args, "--run-at", "2025-11-08T23:00")
    prediction_log = pq.read_table(tmp_path / "pred_loan_data.parquet")
    assert at(days=7) in prediction_log["created_at"].to_pylist()
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "result")
    ) == collect_sorted_rows(prediction_log)


def test_run_rejects_unsupported_output_option(lendmill, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="--result"):
        lendmill("run", "score_portfolio", "--data", odd_dir, "--output", tmp_path)


@pytest.fixture(scope="module")
def model_options(spark, tmp_path_factory):
    """Return CLI arguments for three ways to specify a model that declines loans with a high debt-to-income ratio."""
    models_dir = tmp_path_factory.mktemp("models")
    train_rows = [
        loan(dti, dti=dti, **{LABEL: int(dti + dti % 2 * 9 < 30)}) for dti in range(60)
    ]
    fit(
        make_table_df(spark, "loan_data", train_rows),
        ModelInputs.of_terms([SHORT_TERM]),
    ).save(spark, str(models_dir / "model"))
    return {
        "registry": [
            "--registry",
            append_parquet_file(models_dir, "saved_models", [saved_model_row(1)]),
        ],
        "folder": ["--model", models_dir / "model"],
        "bare": ["--model", models_dir / "model" / "classifier", "--terms", SHORT_TERM],
    }


@pytest.mark.parametrize("model", ["registry", "folder", "bare"])
def test_load_publish_and_serve_scores_requested_loans(
    spark, lendmill, tmp_path, model_options, model
):
    new_loans = [
        loan(None, row_no=row_no, dti=dti) for row_no, dti in enumerate([5, 50, 5])
    ]
    store_args = ["--store", tmp_path / "store"]
    topic_args = ["--topic-folder", tmp_path / "topic"]
    records_path = append_parquet_file(tmp_path, "loan_inserts", new_loans)
    assert "inserted" in lendmill(
        "load", *store_args, "--records", records_path, "--output", tmp_path / "load"
    )
    lendmill("publish", *store_args, *topic_args, "--where", "id < 3")
    lendmill(
        "serve",
        *store_args,
        *topic_args,
        *model_options[model],
        "--progress",
        tmp_path / "progress",
        "--once"
    )
    report_df = FolderStore.open(spark, str(tmp_path / "store")).report()
    assert collect_sorted_rows(report_df.select("id", "prediction")) == [
        (1, "1.0"),
        (2, "0.0"),
        (3, None),
    ]
