"""Streaming jobs that process all archived messages and logged predictions in a data folder, then stop.

To run a job against a live topic, build it from ``lendmill.streaming`` and start it with a trigger interval.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmill.plans.scoring import current_model
from lendmill.plans.working_copy import open_working_store
from lendmill.schema import PREDICTION_LOG
from lendmill.sources.tables import read_table, table_path
from lendmill.sources.topics import FolderTopic, stream_parquet
from lendmill.sources.workspace import unique_folder_path
from lendmill.streaming.groups import group_job
from lendmill.streaming.replay import replay
from lendmill.streaming.report import report_job
from lendmill.streaming.requests import (
    demand_job,
    parsing_job,
    progress_job,
    requested_loans_job,
)
from lendmill.streaming.scoring import approvals_job, outcomes_job, scoring_job
from lendmill.streaming.service import start_service

# Default consumer group and starting timestamp for ``score_as_consumer_group``.
DEFAULT_GROUP = "scoring"
DEFAULT_START = datetime(2025, 11, 2, tzinfo=UTC)


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_path(data_dir, "loan_requests")).stream(spark)


def parse_request_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the request stream into one typed row per message, with a failure reason for each invalid message."""
    return parsing_job(
        _read_request_stream(spark, data_dir),
        output_dir or unique_folder_path(spark, "parsed-requests"),
    ).catch_up()


def stream_request_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate request counts and requested amounts by five-minute window and loan purpose."""
    return demand_job(
        _read_request_stream(spark, data_dir),
        output_dir or unique_folder_path(spark, "demand"),
    ).catch_up()


def stream_requested_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the request count, first and last request time, and latest purpose for each requested loan."""
    return requested_loans_job(
        _read_request_stream(spark, data_dir),
        output_dir or unique_folder_path(spark, "requested"),
    ).catch_up()


def stream_consumer_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track consumed offsets and counts of redelivered and missing messages per topic partition, across restarts."""
    return progress_job(
        _read_request_stream(spark, data_dir),
        output_dir or unique_folder_path(spark, "consumer-progress"),
    ).catch_up()


def stream_approvals_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests and maintain hourly approval rates by region for the live dashboard."""
    loans = read_table(spark, data_dir, "loan_data")
    job_dir = output_dir or unique_folder_path(spark, "approvals")
    return approvals_job(
        _read_request_stream(spark, data_dir),
        loans,
        current_model(spark, data_dir),
        job_dir,
    ).catch_up()


def score_request_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each requested loan once per five-minute event-time window, writing to ``predictions`` and ``report``."""
    loans = read_table(spark, data_dir, "loan_data")
    job_dir = output_dir or unique_folder_path(spark, "scoring-stream")
    predictions = scoring_job(
        _read_request_stream(spark, data_dir),
        loans,
        current_model(spark, data_dir),
        job_dir,
    ).catch_up()
    return predictions.select(
        "run_start", "loan_data_id", col("prediction").cast("double")
    )


def resume_scoring_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process every message exactly once, stopping and restarting the stream halfway through."""
    loans = read_table(spark, data_dir, "loan_data")
    job_dir = output_dir or unique_folder_path(spark, "resumed-scoring")
    build_job = partial(
        outcomes_job,
        loans=loans,
        scorecard=current_model(spark, data_dir),
        folder=job_dir,
    )
    return replay(_read_request_stream(spark, data_dir), build_job, job_dir)


def score_as_consumer_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = DEFAULT_GROUP,
    start: datetime | None = DEFAULT_START,
) -> DataFrame:
    """Score the requests as a named group, from its committed positions or else from ``start``; return them."""
    loans = read_table(spark, data_dir, "loan_data")
    job_dir = output_dir or unique_folder_path(spark, "consumer-groups")
    return group_job(
        _read_request_stream(spark, data_dir),
        loans,
        current_model(spark, data_dir),
        job_dir,
        group,
        start,
    ).catch_up()


def upsert_prediction_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the loan prediction ``report`` by upserting the prediction log in micro-batches, across a restart."""
    job_dir = output_dir or unique_folder_path(spark, "running-report")
    build_job = partial(
        report_job, loans=read_table(spark, data_dir, "loan_data"), folder=job_dir
    )
    return replay(
        stream_parquet(spark, table_path(data_dir, "pred_loan_data"), PREDICTION_LOG),
        build_job,
        job_dir,
    )


def serve_live_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scoring service until all pending requests are processed, and return the predictions it logged.

    The topic and the database are backed by folders. ``lendmill serve`` runs the same service against Kafka
    and JDBC with a five-minute processing-time trigger.
    """
    job_dir = output_dir or unique_folder_path(spark, "service")
    store = open_working_store(spark, data_dir, job_dir, changing="pred_loan_data")
    first_id = store.next_prediction_id()
    load_model = partial(current_model, spark, data_dir)
    start_service(
        _read_request_stream(spark, data_dir), store, load_model, job_dir, every=None
    ).awaitTermination()
    return store.predictions().filter(col("id") >= first_id).drop("created_at")
