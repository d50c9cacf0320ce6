"""Streaming jobs match a single uninterrupted run, regardless of micro-batch boundaries or failure points."""

import json
import os
from dataclasses import dataclass, replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from lendmill.operators.predictions import get_latest_predictions
from lendmill.plans import streams, streams_sql
from lendmill.plans.scoring import current_model
from lendmill.schema import conform_to_schema
from lendmill.sources.tables import SCHEMAS, read_table
from lendmill.sources.topics import FolderTopic, stream_parquet
from lendmill.streaming import replay
from lendmill.streaming.groups import group_job
from lendmill.streaming.job import Sink
from lendmill.streaming.report import report_job
from lendmill.streaming.requests import (
    demand_job,
    parsing_job,
    progress_job,
    requested_loans_job,
)
from lendmill.streaming.scoring import approvals_job, outcomes_job, scoring_job
from tests.odd_tables import HOT_LOAN_ID, make_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    loan,
    message_row,
    collect_sorted_rows,
    run_sql,
    saved_model_row,
    write_tables,
)

REQUEST = json.dumps({"id": HOT_LOAN_ID, "loan_amnt": 10, "purpose": "car"})


@dataclass
class FailingSink:
    """A sink that fails either before the table write or between the write and the checkpoint commit."""

    table: Sink
    after_writing: bool

    def holds(self, batch):
        return self.table.holds(batch)

    def write(self, df, batch):
        if self.after_writing:
            self.table.write(df, batch)
        raise OSError("crashed")


def run_until_failure(job):
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.catch_up()


@pytest.fixture(scope="module")
def builders(spark, odd_dir):
    """Map each reference SQL query name to a function that builds its job from a stream and a folder."""
    loans = read_table(spark, odd_dir, "loan_data")
    scorecard = current_model(spark, odd_dir)
    return {
        "PARSE_REQUEST_STREAM": parsing_job,
        "STREAM_REQUEST_DEMAND": demand_job,
        "STREAM_REQUESTED_LOANS": requested_loans_job,
        "STREAM_CONSUMER_PROGRESS": progress_job,
        "STREAM_APPROVALS_BY_REGION": partial(
            approvals_job, loans=loans, scorecard=scorecard
        ),
        "SCORE_REQUEST_STREAM": partial(scoring_job, loans=loans, scorecard=scorecard),
        "RESUME_SCORING_STREAM": partial(
            outcomes_job, loans=loans, scorecard=scorecard
        ),
        "UPSERT_PREDICTION_VIEW": partial(report_job, loans=loans),
        "SCORE_AS_CONSUMER_GROUP": partial(
            group_job,
            loans=loans,
            scorecard=scorecard,
            group="ours",
            start=streams.DEFAULT_START,
        ),
    }


@pytest.mark.parametrize(
    ("result", "table"),
    [
        ("PARSE_REQUEST_STREAM", "loan_requests"),
        ("STREAM_REQUEST_DEMAND", "loan_requests"),
        ("STREAM_REQUESTED_LOANS", "loan_requests"),
        ("STREAM_CONSUMER_PROGRESS", "loan_requests"),
        ("STREAM_APPROVALS_BY_REGION", "loan_requests"),
        ("SCORE_REQUEST_STREAM", "loan_requests"),
        ("RESUME_SCORING_STREAM", "loan_requests"),
        ("UPSERT_PREDICTION_VIEW", "pred_loan_data"),
        ("SCORE_AS_CONSUMER_GROUP", "loan_requests"),
    ],
)
def test_output_is_unaffected_by_restarts_crashes_and_late_data(
    spark, odd_dir, tmp_path, builders, result, table
):
    rows = make_edge_case_tables()[table]

    def rebuild_job(new_rows=None):
        if new_rows is not None:
            append_parquet_file(tmp_path, table, new_rows)
        stream = stream_parquet(spark, f"{tmp_path}/{table}.parquet", SCHEMAS[table])
        return builders[result](stream, folder=str(tmp_path / "job"))

    rebuild_job(rows[0::3]).catch_up()
    job = rebuild_job(rows[1::3])
    run_until_failure(replace(job, table=FailingSink(job.table, after_writing=True)))
    rebuild_job(rows[2::3]).catch_up()
    expected = run_sql(odd_dir, getattr(streams_sql, result))
    assert_same_rows(
        conform_to_schema(rebuild_job().catch_up(), from_arrow_schema(expected.schema)),
        expected,
    )


def test_report_stays_in_sync_with_log_after_crash_and_batch_without_predictions(
    spark, tmp_path, builders
):
    rows = make_edge_case_tables()["loan_requests"]

    def rebuild_job(new_rows):
        topic = FolderTopic(append_parquet_file(tmp_path, "loan_requests", new_rows))
        return builders["SCORE_REQUEST_STREAM"](
            topic.stream(spark), folder=str(tmp_path / "job")
        )

    job = rebuild_job(rows[0::2])
    job.table.report = FailingSink(job.table.report, after_writing=False)
    run_until_failure(job)
    logged_rows = collect_sorted_rows(job.result())
    assert (
        collect_sorted_rows(
            rebuild_job([message_row(1000, "{}"), message_row(1001, None)]).catch_up()
        )
        == logged_rows
        != []
    )
    job = rebuild_job(rows[1::2])
    log_df = job.catch_up()
    assert collect_sorted_rows(log_df.select("id")) == [
        (i + 1,) for i in range(log_df.count())
    ]
    assert log_df.where(col("created_at").isNull()).isEmpty()
    latest_df = get_latest_predictions(log_df)
    assert collect_sorted_rows(
        job.table.report.read().select(latest_df.columns)
    ) == collect_sorted_rows(latest_df)


def test_replay_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        streams.resume_scoring_stream(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            streams.resume_scoring_stream(spark, odd_dir, str(tmp_path))
        )
        == first_run_rows
    )
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        "batch=0",
        "batch=1",
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.resume_scoring_stream, "loan_requests"),
        (streams.upsert_prediction_view, "pred_loan_data"),
    ],
)
def test_resumed_job_ingests_new_source_files_after_staging_failure(
    spark, odd_dir, tmp_path, monkeypatch, job, table
):
    def stage_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("crashed")

    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "job")
    original_write = replay.write_atomically
    data_dir = write_tables(tmp_path / "data", **tables | {table: tables[table][0::2]})
    job(spark, data_dir, output_dir)
    append_parquet_file(data_dir, table, tables[table][1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(replay, "write_atomically", stage_and_crash)
        job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir),
        run_sql(odd_dir, getattr(streams_sql, job.__name__.upper())),
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_consumer_progress_recovers_from_crash_without_copying_topic(
    spark, odd_dir, tmp_path, monkeypatch, after_writing
):
    def build_failing_job(messages, folder):
        job = progress_job(messages, folder)
        return replace(job, table=FailingSink(job.table, after_writing))

    rows = make_edge_case_tables()["loan_requests"]
    output_dir = tmp_path / "job"
    data_dir = write_tables(tmp_path / "data", loan_requests=rows[0::2])
    streams.stream_consumer_progress(spark, data_dir, str(output_dir))
    append_parquet_file(data_dir, "loan_requests", rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(streams, "progress_job", build_failing_job)
        streams.stream_consumer_progress(spark, data_dir, str(output_dir))
    resumed_df = streams.stream_consumer_progress(spark, data_dir, str(output_dir))
    assert_same_rows(resumed_df, run_sql(odd_dir, streams_sql.STREAM_CONSUMER_PROGRESS))
    assert sorted(path.name for path in output_dir.iterdir()) == ["progress", "table"]


def test_consumer_groups_track_offsets_independently_and_never_rewind(spark, tmp_path):
    def consume(group, start):
        return collect_sorted_rows(
            streams.score_as_consumer_group(
                spark, data_dir, str(tmp_path / "groups"), group, start
            )
        )

    messages = [
        message_row(0, REQUEST, at(0)),
        message_row(2, REQUEST, at(10)),
        message_row(3, "{}", at(-5)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        loan_requests=messages,
        loan_data=[loan(HOT_LOAN_ID)],
        saved_models=[saved_model_row(1)],
    )
    with pytest.raises(LookupError, match="no committed positions"):
        consume("early", None)
    assert consume("early", at(10)) == [(0, 2, 4, 2, 1, 1)]
    assert consume("late", at(60)) == [(0, 4, 4, 0, 0, 0)]
    append_parquet_file(
        data_dir,
        "loan_requests",
        [message_row(2, REQUEST, at(10)), message_row(7, REQUEST, at(70))],
    )
    assert consume("early", at(-100)) == consume("early", None) == [(0, 2, 8, 3, 2, 2)]
    assert consume("late", None) == [(0, 7, 8, 1, 1, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/groups/groups/early/predictions").select(
            "msg_offset"
        )
    ) == [(2,), (7,)]


def test_restored_file_is_ingested_regardless_of_modification_time(spark, tmp_path):
    topic = FolderTopic(
        append_parquet_file(tmp_path, "loan_requests", [message_row(0, REQUEST)])
    )
    progress_job(topic.stream(spark), str(tmp_path / "job")).catch_up()
    append_parquet_file(tmp_path, "loan_requests", [message_row(1, REQUEST)])
    os.utime(f"{topic.path}/{max(os.listdir(topic.path))}", (1, 1))
    assert (
        progress_job(topic.stream(spark), str(tmp_path / "job"))
        .catch_up()
        .first()
        .n_messages
        == 2
    )


def test_redelivered_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    topic = FolderTopic(
        append_parquet_file(
            tmp_path,
            "loan_requests",
            [message_row(0, REQUEST), message_row(1, None)] * 15_000,
        )
    )
    job = parsing_job(topic.stream(spark), str(tmp_path / "job"))
    query = job.start()
    query.awaitTermination()
    assert job.result().count() == 2
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


@pytest.mark.parametrize("result", ["STREAM_REQUEST_DEMAND", "SCORE_REQUEST_STREAM"])
def test_watermark_drops_only_rows_beyond_max_lateness(
    spark, tmp_path, builders, result
):
    now = at(days=10)
    late = at(days=9, hours=12)
    too_late = at()
    batches = [[(0, now)], [(0, now)], [(0, now), (1, late), (2, too_late)]]
    for batch in batches:
        path = append_parquet_file(
            tmp_path,
            "loan_requests",
            [message_row(offset, REQUEST, sent_at) for offset, sent_at in batch],
        )
        job = builders[result](
            FolderTopic(path).stream(spark),
            folder=str(tmp_path / "job"),
            max_lateness="1 day",
        )
        job.catch_up()
    assert collect_sorted_rows(job.result().select("run_start")) == [(late,), (now,)]
