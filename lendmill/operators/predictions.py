"""Operators for writing and reading the append-only prediction log, which may be heavily skewed by loan."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from lendmill.functions.clock import time_bucket, utc_date
from lendmill.functions.loans import APPROVED, DECLINED
from lendmill.operators.joins import broadcast_if_small, join_lookup
from lendmill.operators.ordering import BLOCK
from lendmill.sources.workspace import pin

# Time allowed for a run to log its predictions: five minutes each for the first attempt and one retry.
RUN_TIMEOUT = timedelta(minutes=10)
# A loan's history is processed in blocks of about this many decisions.
DECISIONS_PER_BLOCK = 250_000


def format_prediction() -> Column:
    """Map a model's ``prediction`` (1 or 0) to the label used in the log."""
    return when(col("prediction") == 1, APPROVED).when(col("prediction") == 0, DECLINED)


def get_latest_predictions(log: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest log row per loan (``id``): ``prediction_id``, ``prediction``, ``created_at``, ``extra_cols``.

    Rows are ordered by ``created_at``, treating null as oldest. Ties are broken by the highest prediction id.
    """
    latest = F.max(
        struct(
            "created_at", col("id").alias("prediction_id"), "prediction", *extra_cols
        )
    ).alias("latest")
    per_loan = log.dropna(subset=["loan_data_id"]).groupBy("loan_data_id").agg(latest)
    output_cols = [
        f"latest.{name}"
        for name in ("prediction_id", "prediction", "created_at", *extra_cols)
    ]
    return per_loan.select(col("loan_data_id").alias("id"), *output_cols)


def with_latest_prediction(loans: DataFrame, log: DataFrame) -> DataFrame:
    """Build the reporting view: every loan joined to its latest log row, or nulls if it has none."""
    return loans.join(get_latest_predictions(log), "id", "left")


def merge_latest_predictions(report: DataFrame, log: DataFrame) -> DataFrame:
    """Update each loan in the reporting view with its latest prediction from ``log``, if that is newer."""
    entry = struct("created_at", "prediction_id", "prediction")
    candidates = broadcast_if_small(
        pin(get_latest_predictions(log).select("id", entry.alias("_candidate")))
    )
    latest = greatest(entry, "_candidate")
    updated_cols = {
        name: latest[name] for name in ("created_at", "prediction_id", "prediction")
    }
    return (
        report.join(candidates, "id", "left")
        .withColumns(updated_cols)
        .drop("_candidate")
    )


def aggregate_daily_activity(log: DataFrame) -> DataFrame:
    """Count predictions, distinct loans, loans scored for the first time, and decisions per UTC ``scoring_day``."""
    loan_days = log.groupBy(
        "loan_data_id", utc_date(col("created_at")).alias("scoring_day")
    ).agg(
        count("*").alias("n_predictions"),
        count_if(col("prediction") == APPROVED).alias("approved"),
        count_if(col("prediction") == DECLINED).alias("declined"),
    )
    is_first_day = col("scoring_day") == F.min("scoring_day").over(
        Window.partitionBy("loan_data_id")
    )
    return (
        loan_days.withColumn("new_loan", when(is_first_day, col("loan_data_id")))
        .groupBy("scoring_day")
        .agg(
            F.sum("n_predictions").alias("n_predictions"),
            count("loan_data_id").alias("n_loans"),
            count("new_loan").alias("first_time_loans"),
            F.sum("approved").alias("approved"),
            F.sum("declined").alias("declined"),
        )
        .withColumn(
            "approval_rate", try_divide("approved", col("approved") + col("declined"))
        )
    )


def summarise_decision_changes(
    log: DataFrame, block_decisions: int = DECISIONS_PER_BLOCK
) -> DataFrame:
    """Return each loan's decision count, flip count, first and last decision, and time of the last flip.

    Each decision starts as its own segment. To handle skew, segments are merged first within blocks of a loan's
    history and then across blocks, spreading a frequently scored loan over many tasks. Block boundaries are
    sampled by hash and decisions are assigned to blocks by binary search, so the log is shuffled only once.
    """
    decisions = log.filter(
        col("loan_data_id").isNotNull() & col("prediction").isin(APPROVED, DECLINED)
    )
    entry = struct("created_at", "id", "prediction")
    sampled = decisions.filter(pmod(xxhash64("id"), block_decisions) == 0)
    boundaries = pin(
        sampled.groupBy("loan_data_id").agg(
            sort_array(collect_list(entry)).alias("cuts")
        )
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(get("cuts", index + stride - 1) <= entry, index + stride).otherwise(
            index
        )

    strides = lit([2**bit for bit in reversed(range(30))])
    block = when(
        col("cuts").isNotNull(), aggregate(strides, lit(0), binary_search_step)
    )
    segments = join_lookup(decisions, boundaries, "loan_data_id").select(
        "loan_data_id",
        block.alias(BLOCK),
        lit(1).alias("n_decisions"),
        lit(0).alias("n_flips"),
        entry.alias("first"),
        entry.alias("last"),
        lit(None).cast("timestamp").alias("last_flip_at"),
    )
    histories = _merge_segments(
        _merge_segments(segments, "loan_data_id", BLOCK), "loan_data_id"
    )
    return histories.select(
        "loan_data_id",
        "n_decisions",
        "n_flips",
        col("first.prediction").alias("first_prediction"),
        col("last.prediction").alias("last_prediction"),
        "last_flip_at",
    )


def _merge_segments(segments: DataFrame, *group_cols: str) -> DataFrame:
    previous_prediction = lag("last.prediction").over(
        Window.partitionBy(*group_cols).orderBy("first")
    )
    flipped_at = coalesce(
        "last_flip_at", when(col("opens_with_flip"), col("first.created_at"))
    )
    return (
        segments.withColumn(
            "opens_with_flip", col("first.prediction") != previous_prediction
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n_decisions").alias("n_decisions"),
            (F.sum("n_flips") + count_if("opens_with_flip")).alias("n_flips"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(flipped_at).alias("last_flip_at"),
        )
    )


def find_unserved_requests(
    polled: DataFrame, log: DataFrame, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Return the distinct (``run_at``, ``loan_id``) pairs that were not served within ``timeout``."""
    return (
        flag_served_requests(polled, log, timeout).filter(~col("served")).drop("served")
    )


def flag_served_requests(
    polled: DataFrame, log: DataFrame, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Flag each distinct (``run_at``, ``loan_id``) as ``served`` if it has a log row in ``[run_at, run_at + timeout)``.

    A range join would pair every run of a loan with every one of its log rows. Instead, time is split into
    buckets of length ``timeout``, so only two timestamps are needed per request: the loan's last in the run's
    bucket and its first in the next bucket.
    """
    logged_at = unix_micros("created_at")
    bucket_stats = (
        log.dropna(subset=["loan_data_id", "created_at"])
        .withColumn("slots_back", explode(array(lit(0), lit(1))))
        .groupBy(
            col("loan_data_id").alias("loan_id"),
            (time_bucket(col("created_at"), timeout) - col("slots_back")).alias("slot"),
        )
        .agg(
            F.max(when(col("slots_back") == 0, logged_at)).alias("last_in_slot"),
            F.min(when(col("slots_back") == 1, logged_at)).alias("first_in_next_slot"),
        )
    )
    started_at = unix_micros("run_at")
    due_at = started_at + timeout // timedelta(microseconds=1)
    is_served = (col("last_in_slot") >= started_at) | (
        col("first_in_next_slot") < due_at
    )
    requests = (
        polled.select("run_at", "loan_id")
        .distinct()
        .withColumn("slot", time_bucket(col("run_at"), timeout))
    )
    joined = requests.join(bucket_stats, ["loan_id", "slot"], "left")
    return joined.select(
        "run_at", "loan_id", is_served.eqNullSafe(True).alias("served")
    )
