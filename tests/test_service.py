"""Test the scoring service with folder and JDBC stores. JDBC tests use in-memory Derby embedded in Spark's JVM."""

import json
import logging
import uuid
from contextlib import closing
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from lendmill import cli
from lendmill.models.scorecard import get_latest_scorecard
from lendmill.operators.predictions import with_latest_prediction
from lendmill.operators.scoring import filter_requested_loans
from lendmill.plans import scoring, streams
from lendmill.plans.loading import load_loan_batch
from lendmill.plans.scoring_sql import SCORE_REQUEST_BATCH
from lendmill.plans.working_copy import open_working_store
from lendmill.sources import snapshots, stores
from lendmill.sources.definitions import TABLES, create_table_statement
from lendmill.sources.stores import DatabaseStore, FolderStore, refresh_view_statement
from lendmill.sources.topics import FolderTopic, KafkaTopic
from lendmill.sources.workspace import get_shared_folder
from lendmill.streaming.service import start_service
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    make_table_df,
    loan,
    message_row,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    saved_model_row,
)

LOANS = [loan(1, dti=5), loan(2, dti=50), loan(3, dti=None)]
DERBY_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}

# Derby has no materialized views, so emulate a refresh by clearing and repopulating a table.
REBUILD_REPORT_SQL = [
    "DELETE FROM report",
    "INSERT INTO report SELECT DISTINCT loan_data_id FROM pred_loan_data",
]


@pytest.fixture
def database(spark, tmp_path):
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with closing(java.sql.DriverManager.getConnection(url)) as connection:
        for statement in [
            *map(create_table_statement, TABLES),
            "CREATE TABLE report (id INTEGER)",
        ]:
            # Spark binds null strings as CLOB for Derby, which only accepts them in CLOB columns.
            is_loan_table = statement.startswith("CREATE TABLE loan_data")
            connection.createStatement().execute(
                statement.replace("VARCHAR(255)", "CLOB")
                if is_loan_table
                else statement
            )
    return url


@pytest.fixture(params=["folders", "database"])
def store(request, spark, tmp_path):
    if request.param == "folders":
        store = FolderStore.open(spark, str(tmp_path / "store"))
    else:
        store = DatabaseStore(
            spark,
            request.getfixturevalue("database"),
            DERBY_PROPERTIES,
            REBUILD_REPORT_SQL,
        )
    store.append_loans(make_table_df(spark, "loan_data", LOANS))
    return store


def publish_loan_requests(folder, *loan_ids):
    messages = [
        message_row(offset, json.dumps({"id": loan_id}))
        for offset, loan_id in enumerate(loan_ids)
    ]
    return FolderTopic(append_parquet_file(folder, "loan_requests", messages))


def model(spark, **overrides):
    return get_latest_scorecard(
        make_table_df(spark, "saved_models", [saved_model_row(1, **overrides)])
    )


def collect_predictions(store):
    return collect_sorted_rows(store.predictions().select("loan_data_id", "prediction"))


def test_retried_batch_does_not_log_duplicate_predictions(
    spark, store, tmp_path, monkeypatch
):
    def run_service():
        start_service(
            topic.stream(spark), store, lambda: model(spark), str(tmp_path), every=None
        ).awaitTermination()

    def simulate_crash():
        raise OSError("crashed")

    topic = publish_loan_requests(tmp_path, 1, 1, 2, 3, 99, None)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(store, "refresh_report", simulate_crash)
        run_service()
    assert collect_predictions(store) == [(1, "1.0"), (2, "0.0")]
    publish_loan_requests(tmp_path, 2)
    run_service()
    assert collect_predictions(store) == [(1, "1.0"), (2, "0.0"), (2, "0.0")]
    assert store.predictions().select("id").distinct().count() == 3


def test_running_service_picks_up_new_loans_and_models(spark, store, tmp_path):
    models = [model(spark)]
    stream_df = publish_loan_requests(tmp_path, 2, 4).stream(spark)
    query = start_service(
        stream_df, store, lambda: models[-1], str(tmp_path), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        load_loan_batch(
            make_table_df(spark, "loan_inserts", [loan(None, row_no=1)]),
            store,
            str(tmp_path),
        )
        models.append(model(spark, intercept=100.0))
        publish_loan_requests(tmp_path, 2, 4)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_predictions(store) == [(2, "0.0"), (2, "1.0"), (4, "1.0")]


def test_requested_loan_filter_is_pushed_down_to_database(spark, database):
    store = DatabaseStore(spark, database)
    store.append_loans(make_table_df(spark, "loan_data", LOANS))
    matched_df = filter_requested_loans(
        spark.range(2, 6).toDF("loan_id"), store.loans()
    )
    assert "*In(ID, [" in physical_plan(matched_df)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        make_table_df(spark, "loan_data", LOANS[1:])
    )


def test_large_sparse_id_set_is_fetched_from_database_in_batches(spark, database):
    store = DatabaseStore(spark, database)
    store.append_loans(
        make_table_df(spark, "loan_data", [loan(i * 25) for i in range(400)])
    )
    matched_df = store.loans_with_ids(spark.range(0, 250_000, 100))
    assert "numPartitions=3" in physical_plan(
        matched_df
    ) and "Join" not in physical_plan(matched_df)
    assert collect_sorted_rows(matched_df.select("id")) == [
        (loan_id,) for loan_id in range(0, 10_000, 100)
    ]


def test_small_batch_rewrites_only_affected_report_files_and_leaves_no_temp_files(
    spark, tmp_path, monkeypatch
):
    def run_service(*loan_ids):
        store = FolderStore.open(spark, str(tmp_path / "store"))
        stream_df = publish_loan_requests(tmp_path, *loan_ids).stream(spark)
        start_service(
            stream_df, store, lambda: model(spark), str(tmp_path), every=None
        ).awaitTermination()
        assert_same_rows(
            spark.read.parquet(str(report_dir)),
            with_latest_prediction(store.loans(), store.predictions()),
        )
        return {path.stat().st_ino for path in report_dir.glob("*.parquet")}

    def load_loans(loan_ids):
        FolderStore.open(spark, str(tmp_path / "store")).append_loans(
            make_table_df(spark, "loan_data", list(map(loan, loan_ids)))
        )

    monkeypatch.setattr(snapshots, "ROWS_PER_FILE", 10)
    report_dir = tmp_path / "store" / "loans_with_predictions"
    temp_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    load_loans(range(200))
    inodes_before = run_service(1, 2, 150)
    temp_files_before = set(temp_dir.rglob("part-*"))
    with monkeypatch.context() as patch:
        patch.delattr(stores, "with_latest_prediction")
        assert len(inodes_before - run_service(150)) == 1 < len(inodes_before) / 10
    assert set(temp_dir.rglob("part-*")) <= temp_files_before
    load_loans([500])
    run_service(500, 1)


def test_kafka_options_support_consumer_group_and_default_to_latest_offsets():
    def get_options(*args):
        command = [
            "serve",
            "--kafka",
            "broker:9092",
            "--store",
            "s",
            "--registry",
            "r",
            "--progress",
            "p",
            *args,
        ]
        return cli._create_topic(cli._build_parser().parse_args(command)).read_options()

    defaults = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "loan_requests",
        "maxOffsetsPerTrigger": 10**8,
    }
    assert get_options() == defaults | {"startingOffsets": "latest"}
    assert get_options(
        "--group",
        "scoring",
        "--start",
        "earliest",
        "--kafka-option",
        "maxOffsetsPerTrigger=5",
    ) == defaults | {
        "startingOffsets": "earliest",
        "kafka.group.id": "scoring",
        "maxOffsetsPerTrigger": "5",
    }
    assert get_options("--start", "1970-01-02") == defaults | {
        "startingTimestamp": 86_400_000,
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert KafkaTopic("broker:9092", "asks").write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "asks",
    }


def test_failed_refresh_is_rolled_back(spark, database):
    DatabaseStore(
        spark, database, refresh_statements=["INSERT INTO report VALUES 7"]
    ).refresh_report()
    with pytest.raises(Py4JJavaError):
        DatabaseStore(
            spark, database, refresh_statements=["DELETE FROM report", "no statement"]
        ).refresh_report()
    assert collect_sorted_rows(spark.read.jdbc(database, "report")) == [(7,)]


def test_refresh_view_statement_rejects_sql_injection():
    assert (
        refresh_view_statement("risk.report") == "REFRESH MATERIALIZED VIEW risk.report"
    )
    with pytest.raises(ValueError, match="not a view name"):
        refresh_view_statement("report; DELETE FROM loan_data")


def test_batch_scoring_logs_predictions_and_refreshes_report(
    spark, odd_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "lendmill")
    scores_df = scoring.score_request_batch(
        spark, odd_dir, str(tmp_path), run_at=at(days=7)
    )
    expected = collect_sorted_rows(
        scores_df.selectExpr("loan_data_id", "string(prediction)")
    )
    report_df = open_working_store(spark, odd_dir, str(tmp_path)).report()
    assert (
        collect_sorted_rows(
            report_df.filter(report_df.created_at == at(days=7)).select(
                "id", "prediction"
            )
        )
        == expected
    )
    assert f"ids read, {len(expected)} loans scored" in caplog.text


def test_streaming_archived_requests_matches_batch_scoring(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        f"SELECT loan_data_id, prediction::varchar FROM ({SCORE_REQUEST_BATCH})",
    )
    assert_same_rows(
        streams.serve_live_requests(spark, odd_dir).select(
            "loan_data_id", "prediction"
        ),
        expected,
    )
