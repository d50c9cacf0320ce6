"""Batch jobs that score stored loans with the current saved model: request scoring, bulk scoring and backfills."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendmill.functions.loans import is_scorable
from lendmill.models.inputs import ModelInputs
from lendmill.models.scorecard import Scorecard, get_latest_scorecard
from lendmill.models.training import predict
from lendmill.operators.messages import (
    decode_requests,
    encode_requests,
    requests_with_id,
)
from lendmill.operators.predictions import format_prediction, find_unserved_requests
from lendmill.operators.scoring import (
    score_requests,
    filter_requested_loans,
    with_loan_columns,
)
from lendmill.plans.training import train_and_save_model
from lendmill.plans.working_copy import open_working_store
from lendmill.schema import FEATURES, LABEL
from lendmill.sources.folders import write_table
from lendmill.sources.tables import read_table
from lendmill.sources.topics import FolderTopic
from lendmill.sources.workspace import unique_folder_path
from lendmill.streaming.service import run_scoring

# Default ``created_at`` timestamp for rows written by ``append_predictions``.
DEFAULT_RUN_TIME = datetime(2025, 11, 15, tzinfo=UTC)


def current_model(spark: SparkSession, data_dir: str) -> Scorecard:
    """Load the latest model from the registry in ``data_dir`` and validate that every feature has a weight."""
    return get_latest_scorecard(read_table(spark, data_dir, "saved_models"))


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, good-loan probability and prediction for every stored loan, or nulls if it is unscorable."""
    scored = current_model(spark, data_dir).score(
        read_table(spark, data_dir, "loan_data")
    )
    return scored.select("id", "margin", "probability", "prediction")


def lookup_polled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored record for each distinct loan requested by any run."""
    return filter_requested_loans(
        read_table(spark, data_dir, "polled_ids"),
        read_table(spark, data_dir, "loan_data"),
    )


def serving_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for each run's scorable loans.

    The vector layout comes from the saved model, regardless of which loan terms appear in the run.
    """
    inputs = ModelInputs.of_terms(current_model(spark, data_dir).terms)
    requests = read_table(spark, data_dir, "polled_ids").distinct()
    loans = read_table(spark, data_dir, "loan_data").select(
        "id", *FEATURES, "term", LABEL
    )
    scorable = with_loan_columns(requests, loans).filter(is_scorable())
    return inputs.with_array(scorable).select(
        "run_at", col("loan_id").alias("id"), "features", LABEL
    )


def publish_loan_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a scoring request for every stored loan to the ``topic`` folder, then read back and decode them."""
    topic = FolderTopic(f"{output_dir or unique_folder_path(spark, 'requests')}/topic")
    topic.publish(encode_requests(read_table(spark, data_dir, "loan_data")))
    return decode_requests(topic.read(spark)).select(
        col("loan_id").alias("id"), "loan_amnt", "purpose", "payload"
    )


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Score all requested loans in a single run, log the predictions and refresh the report.

    Predictions are timestamped with ``run_at`` (default: now). To resume a failed run, pass the same ``run_at``.
    """
    store = open_working_store(
        spark,
        data_dir,
        output_dir or unique_folder_path(spark, "scoring-run"),
        changing="pred_loan_data",
    )
    requests = requests_with_id(read_table(spark, data_dir, "loan_requests"))
    return run_scoring(
        requests, store, current_model(spark, data_dir), run_at or datetime.now(UTC)
    ).scores


def shadow_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a candidate model, then score the requested loans with both it and the current model."""
    requests = requests_with_id(read_table(spark, data_dir, "loan_requests"))
    loans = filter_requested_loans(
        requests, read_table(spark, data_dir, "loan_data").filter(is_scorable())
    )
    column_renames = {
        "probability": "current_probability",
        "prediction": "current_prediction",
    }
    current_scores = (
        current_model(spark, data_dir).score(loans).withColumnsRenamed(column_renames)
    )
    combined_scores = predict(
        train_and_save_model(spark, data_dir, output_dir), current_scores
    )
    return combined_scores.select(
        col("id").alias("loan_data_id"), *column_renames, *column_renames.values()
    )


def append_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score loans that have no prediction yet, append them to a copy of the prediction log and return the full log."""
    store = open_working_store(
        spark,
        data_dir,
        output_dir or unique_folder_path(spark, "predictions"),
        changing="pred_loan_data",
    )
    logged_ids = store.predictions().select(col("loan_data_id").alias("id")).distinct()
    scored = current_model(spark, data_dir).score(store.loans().filter(is_scorable()))
    new_predictions = scored.join(logged_ids, "id", "left_anti").select(
        col("id").alias("loan_data_id"),
        format_prediction().alias("prediction"),
        lit(run_at).alias("created_at"),
    )
    store.append_predictions(new_predictions)
    return store.predictions()


def backfill_lost_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score stored loans that a run polled from the topic but never logged, and write the results to ``recovered``."""
    unserved = find_unserved_requests(
        read_table(spark, data_dir, "polled_ids"),
        read_table(spark, data_dir, "pred_loan_data"),
    )
    scored = score_requests(
        unserved,
        read_table(spark, data_dir, "loan_data"),
        current_model(spark, data_dir),
    )
    recovered = scored.filter(col("outcome") != "unknown_loan").select(
        "run_at", "loan_id", "prediction"
    )
    return write_table(
        recovered, f"{output_dir or unique_folder_path(spark, 'backfill')}/recovered"
    )
