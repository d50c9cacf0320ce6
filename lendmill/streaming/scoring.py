"""Streaming jobs that score loan requests.

Loans are looked up per micro-batch instead of through a stream-static join, so each batch reads only the loans
it references, and a hot key (such as a loan in a third of all requests) is looked up once. See ``requests``
for ``max_lateness``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, window
from pyspark.sql.types import StructField, StructType, TimestampType

from lendmill.models.scorecard import Scorecard
from lendmill.operators.loading import next_id
from lendmill.operators.messages import decode_requests, requests_with_id
from lendmill.operators.ordering import with_row_number
from lendmill.operators.predictions import format_prediction
from lendmill.operators.scoring import score_requests
from lendmill.schema import MESSAGE_KEY, PREDICTION_LOG
from lendmill.sources.batches import BatchTable
from lendmill.streaming.job import StreamJob
from lendmill.streaming.report import LOAN_COLUMNS, IncrementalReport
from lendmill.streaming.requests import RUN_INTERVAL, deduplicate_messages

_RUN_LOG_SCHEMA = StructType(
    [*PREDICTION_LOG, StructField("run_start", TimestampType())]
)
_OUTCOMES_SCHEMA = "msg_partition int, msg_offset bigint, loan_id bigint, outcome string, prediction double"
_APPROVALS_SCHEMA = "hour_start timestamp, region string, n_requests bigint, approved bigint, probability_total double"


def _deduplicate_requests_per_run(
    messages: DataFrame, max_lateness: str | None
) -> DataFrame:
    """Emit each (``run_start``, ``loan_id``) once in update mode, with the timestamp of its first batch.

    ``dropDuplicates`` would shuffle all requests for a hot loan to one task, whereas an aggregation combines
    them map-side. A replayed batch keeps its timestamp, so retries produce the same rows.
    """
    requests = requests_with_id(messages).withColumn("batch_time", current_timestamp())
    if max_lateness is not None:
        requests = requests.withWatermark("sent_at", max_lateness)
    return (
        requests.groupBy(window("sent_at", RUN_INTERVAL), "loan_id")
        .agg(
            F.min("batch_time").alias("created_at"),
            F.max("batch_time").alias("last_seen_at"),
        )
        .filter(col("created_at") == col("last_seen_at"))
        .select(col("window.start").alias("run_start"), "loan_id", "created_at")
    )


class RunLog:
    """Sink for the scoring stream: appends to the prediction table, then updates ``report``."""

    def __init__(self, loans: DataFrame, folder: str):
        self._log = BatchTable(
            loans.sparkSession, f"{folder}/predictions", _RUN_LOG_SCHEMA
        )
        self.report = IncrementalReport(loans, f"{folder}/report")

    def holds(self, batch_id: int) -> bool:
        return self.report.holds(batch_id)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch's predictions and merge them into the report."""
        if self._log.holds(batch_id):
            entries = self._log.read([batch_id])
        else:
            # Empty batches are not written, so the last batch contains the highest id.
            first_id = next_id(self._log.read(self._log.last_before(batch_id)))
            entries = with_row_number(
                batch_df, "id", ["run_start", "loan_data_id"], start=first_id
            )
            if entries.isEmpty():
                return
            self._log.write(entries, batch_id)
        self.report.write(entries, batch_id)

    def read(self) -> DataFrame:
        return self._log.read()


def scoring_job(
    messages: DataFrame,
    loans: DataFrame,
    scorecard: Scorecard,
    folder: str,
    max_lateness: str | None = None,
) -> StreamJob:
    """Log one prediction per requested loan and five-minute ``sent_at`` window, and update the report."""

    def score_batch(requests: DataFrame) -> DataFrame:
        scored = score_requests(requests, loans, scorecard, LOAN_COLUMNS).filter(
            col("outcome") == "scored"
        )
        log_columns = (
            col("loan_id").alias("loan_data_id"),
            format_prediction().alias("prediction"),
            "created_at",
        )
        return scored.select("run_start", *log_columns, *LOAN_COLUMNS)

    requests = _deduplicate_requests_per_run(messages, max_lateness)
    return StreamJob(
        requests, RunLog(loans, folder), folder, "update", per_batch=score_batch
    )


def outcomes_job(
    messages: DataFrame,
    loans: DataFrame,
    scorecard: Scorecard,
    folder: str,
    max_lateness: str | None = None,
) -> StreamJob:
    """Write one row per message, with its prediction or the reason it was not scored."""
    requests = deduplicate_messages(
        decode_requests(messages).select(*MESSAGE_KEY, "sent_at", "loan_id"),
        max_lateness,
    )
    table = BatchTable(
        loans.sparkSession, f"{folder}/table", StructType.fromDDL(_OUTCOMES_SCHEMA)
    )
    return StreamJob(
        requests,
        table,
        folder,
        per_batch=lambda batch_df: score_requests(batch_df, loans, scorecard),
    )


def approvals_job(
    messages: DataFrame,
    loans: DataFrame,
    scorecard: Scorecard,
    folder: str,
    max_lateness: str | None = None,
) -> StreamJob:
    """Compute approval rates per UTC hour and region. Each batch appends subtotals, which are summed on read."""

    def compute_subtotals(requests: DataFrame) -> DataFrame:
        per_loan = requests.groupBy(
            window("sent_at", "1 hour")["start"].alias("hour_start"), "loan_id"
        ).count()
        scored = score_requests(per_loan, loans, scorecard).filter(
            col("outcome") == "scored"
        )
        return scored.groupBy("hour_start", "region").agg(
            F.sum("count").alias("n_requests"),
            F.sum(col("count") * col("prediction").cast("bigint")).alias("approved"),
            F.sum(col("count") * col("probability")).alias("probability_total"),
        )

    requests = deduplicate_messages(
        requests_with_id(messages).select(*MESSAGE_KEY, "sent_at", "loan_id"),
        max_lateness,
    )
    table = BatchTable(
        loans.sparkSession, f"{folder}/table", StructType.fromDDL(_APPROVALS_SCHEMA)
    )
    return StreamJob(
        requests,
        table,
        folder,
        per_batch=compute_subtotals,
        summarise=_aggregate_approval_rates,
    )


def _aggregate_approval_rates(subtotals: DataFrame) -> DataFrame:
    n_requests = F.sum("n_requests")
    return subtotals.groupBy("hour_start", "region").agg(
        n_requests.alias("n_requests"),
        F.sum("approved").alias("approved"),
        (F.sum("approved") / n_requests).alias("approval_rate"),
        (F.sum("probability_total") / n_requests).alias("mean_probability"),
    )
