"""The scoring service: every five minutes, score the newly requested loans and record the decisions."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from lendmill.functions.loans import is_scorable
from lendmill.functions.numeric import sum_or_zero
from lendmill.models.scorecard import Scorecard
from lendmill.operators.messages import requests_with_id
from lendmill.operators.predictions import format_prediction
from lendmill.sources.stores import LoanStore
from lendmill.sources.workspace import Scratch, pin
from lendmill.streaming.job import start_writer
from lendmill.streaming.requests import RUN_INTERVAL

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """Result of a scoring run. ``scores`` has columns ``loan_data_id``, ``probability`` and ``prediction``."""

    scores: DataFrame
    ids_read: int
    loans_scored: int


def run_scoring(
    requests: DataFrame, store: LoanStore, scorecard: Scorecard, run_at: datetime
) -> ScoringRun:
    """Score each loan whose ``loan_id`` is in ``requests``, log the decisions, and refresh the report.

    ``run_at`` is the idempotency key: retrying a failed run appends only the missing predictions.
    """
    per_loan = pin(requests.groupBy("loan_id").count())
    scored = scorecard.score(
        store.loans_with_ids(per_loan.select("loan_id")).filter(is_scorable())
    )
    scores = pin(
        scored.select(col("id").alias("loan_data_id"), "probability", "prediction")
    )
    run = ScoringRun(
        scores, per_loan.agg(sum_or_zero("count")).first()[0], scores.count()
    )
    if run.loans_scored:
        logged_ids = (
            store.predictions()
            .filter(col("created_at") == run_at)
            .select("loan_data_id")
            .distinct()
        )
        missing = scores.join(pin(logged_ids), "loan_data_id", "left_anti")
        store.append_predictions(
            missing.select(
                "loan_data_id",
                format_prediction().alias("prediction"),
                lit(run_at).alias("created_at"),
            )
        )
    store.refresh_report()
    log.info(
        "run of %s: %d ids read, %d loans scored",
        run_at.isoformat(),
        run.ids_read,
        run.loans_scored,
    )
    return run


def start_service(
    messages: DataFrame,
    store: LoanStore,
    load_scorecard: Callable[[], Scorecard],
    folder: str,
    every: str | None = RUN_INTERVAL,
) -> StreamingQuery:
    """Start a query that scores new messages on a processing-time trigger. Runs never overlap.

    Loans and the model are reloaded for each run, so data loads and model releases need no restart. With
    ``every=None`` the service processes the backlog and stops, for use under a scheduler.
    """

    def process_batch(requests: DataFrame, _batch_id: int) -> None:
        first_row = requests.select(unix_millis("run_at")).first()
        if first_row is not None:
            with Scratch():
                run_scoring(
                    requests,
                    store,
                    load_scorecard(),
                    datetime.fromtimestamp(first_row[0] / 1000, UTC),
                )

    # In a stream, current_timestamp() is the batch timestamp, which Spark checkpoints and reuses on replay.
    requests = requests_with_id(messages).select(
        "loan_id", current_timestamp().alias("run_at")
    )
    return start_writer(requests.writeStream.foreachBatch(process_batch), folder, every)
