"""Monitoring jobs for the current model and scoring service: drift, alerts, decline reasons and financial exposure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    trunc,
    try_divide,
    unhex,
    when,
    year,
)

from lendmill.functions.clock import utc_date
from lendmill.functions.loans import (
    APPROVED,
    DECLINED,
    in_training_period,
    is_finished,
    is_scorable,
)
from lendmill.functions.parsing import parse_month, parse_number
from lendmill.models.scorecard import Scorecard
from lendmill.operators.cleaning import with_region
from lendmill.operators.joins import join_lookup
from lendmill.operators.monitoring import (
    adverse_reasons,
    population_stability_index,
    with_alerts,
)
from lendmill.operators.predictions import flag_served_requests
from lendmill.plans.scoring import current_model
from lendmill.schema import FEATURES, INT_COLUMNS
from lendmill.sources.folders import write_table
from lendmill.sources.tables import read_export, read_table
from lendmill.sources.workspace import unique_folder_path, pin

# Statuses of fully repaid or written-off loans. The status is prefixed for loans outside the credit policy.
_OUTSIDE_POLICY = "Does not meet the credit policy. Status:"
REPAID = ("Fully Paid", f"{_OUTSIDE_POLICY}Fully Paid")
WRITTEN_OFF = ("Charged Off", f"{_OUTSIDE_POLICY}Charged Off")


def _score_distinct_rows(
    export: DataFrame, scorecard: Scorecard, keep: Sequence[Column | str]
) -> DataFrame:
    """Return the ``keep`` columns, ``probability`` and ``prediction`` for each distinct export row.

    Rows are deduplicated by hash to avoid shuffling the export's hundred columns.
    """
    parsed_features = {
        name: parse_number(col(name), "int" if name in INT_COLUMNS else "double")
        for name in FEATURES
    }
    typed = export.withColumns(
        {"_digest": unhex(sha2(to_json(struct("*")), 256)), **parsed_features}
    )
    return (
        scorecard.score(typed)
        .select("_digest", *keep, "probability", "prediction")
        .distinct()
        .drop("_digest")
    )


def _sum_if(amount: Column, condition: Column | bool = True) -> Column:
    return coalesce(F.sum(when(lit(condition), amount)), lit(0.0))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each feature and the margin per out-of-time issue month, against the training period."""
    loans = current_model(spark, data_dir).score(
        read_table(spark, data_dir, "loan_data").filter(is_scorable())
    )
    out_of_time = loans.filter(~in_training_period()).withColumn(
        "issue_month", trunc("issue_d", "month")
    )
    return population_stability_index(
        loans.filter(in_training_period()),
        out_of_time,
        [*FEATURES, "margin"],
        "issue_month",
    )


def explain_declined_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the adverse features of each loan the current model declines, most negative contribution first."""
    model = current_model(spark, data_dir)
    loans = read_table(spark, data_dir, "loan_data").filter(is_scorable())
    training_means = (
        loans.filter(in_training_period())
        .agg(*[avg(name).alias(name) for name in FEATURES])
        .first()
    )
    return adverse_reasons(
        model.score(loans).filter(col("prediction") == 0),
        model.weights,
        training_means.asDict(),
    )


def scoring_health_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily runs, failed runs, predictions and approval rate, and write any anomalies to ``alerts``.

    A run counts as failed if it logged no prediction for any of its loans in time. Days with no activity are included.
    """
    prediction_log = read_table(spark, data_dir, "pred_loan_data")
    requests = flag_served_requests(
        read_table(spark, data_dir, "polled_ids"), prediction_log
    )
    runs = requests.groupBy("run_at").agg(F.max("served").alias("ok"))
    runs_by_day = runs.groupBy(utc_date(col("run_at")).alias("scoring_day"))
    daily_runs = pin(
        runs_by_day.agg(
            count("*").alias("runs"), count_if(~col("ok")).alias("failed_runs")
        )
    )
    date_range = daily_runs.agg(
        sequence(F.min("scoring_day"), F.max("scoring_day")).alias("days")
    )
    decision = col("prediction")
    approval_rate = try_divide(
        count_if(decision == APPROVED), count_if(decision.isin(APPROVED, DECLINED))
    )
    predictions_by_day = prediction_log.groupBy(
        utc_date(col("created_at")).alias("scoring_day")
    )
    daily_metrics = (
        date_range.select(explode("days").alias("scoring_day"))
        .join(daily_runs, "scoring_day", "left")
        .join(
            predictions_by_day.agg(
                count("*").alias("predictions"), approval_rate.alias("approval_rate")
            ),
            "scoring_day",
            "left",
        )
        .fillna(0, ["runs", "failed_runs", "predictions"])
    )
    metrics_with_alerts = pin(
        with_alerts(
            daily_metrics.unpivot("scoring_day", None, "metric", "metric_value")
        )
    )
    write_table(
        metrics_with_alerts.filter("alert"),
        f"{output_dir or unique_folder_path(spark, 'health')}/alerts",
    )
    return metrics_with_alerts


def running_loans_at_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the export's active loans, write them to ``running_loans`` and sum principal at risk by region and grade.

    Loans that also appear in the export with a finished status are excluded.
    """
    export = read_export(spark, data_dir)
    columns = (
        "id",
        "addr_state",
        "grade",
        parse_number(col("out_prncp")).alias("out_prncp"),
    )
    scored = _score_distinct_rows(
        export.filter(col("loan_status") == "Current"),
        current_model(spark, data_dir),
        columns,
    )
    finished_ids = pin(
        export.filter(is_finished())
        .select("id", lit(True).alias("finished"))
        .distinct()
    )
    active = (
        join_lookup(pin(scored), finished_ids, "id")
        .filter(isnull("finished"))
        .drop("finished")
    )
    active_with_region = with_region(
        active, read_table(spark, data_dir, "state_regions")
    )
    loans = write_table(
        active_with_region,
        f"{output_dir or unique_folder_path(spark, 'at-risk')}/running_loans",
    )
    outstanding_principal = col("out_prncp")
    return loans.groupBy("region", "grade").agg(
        count("*").alias("n_loans"),
        count("prediction").alias("n_scored"),
        count_if(col("prediction") == 0).alias("predicted_bad"),
        _sum_if(outstanding_principal).alias("outstanding"),
        _sum_if(outstanding_principal, isnull("prediction")).alias(
            "unscored_outstanding"
        ),
        _sum_if(outstanding_principal * (1 - col("probability"))).alias(
            "principal_at_risk"
        ),
    )


def decision_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the current model on settled loans: profit earned or forgone and loss incurred or avoided by issue year."""
    status = col("loan_status")
    columns = (
        year(parse_month(col("issue_d"))).alias("issue_year"),
        status.isin(*REPAID).alias("good"),
        (parse_number(col("total_pymnt")) - parse_number(col("funded_amnt"))).alias(
            "gain"
        ),
    )
    settled = read_export(spark, data_dir).filter(status.isin(*REPAID, *WRITTEN_OFF))
    loans = _score_distinct_rows(settled, current_model(spark, data_dir), columns)
    is_repaid = col("good")
    is_approved = col("prediction") == 1
    gain = col("gain")
    # Exclude unparseable loans inside the aggregates: a filter would be pushed down and parse every number again.
    by_year = loans.groupBy("issue_year").agg(
        count_if(gain.isNotNull() & is_approved.isNotNull()).alias("n_loans"),
        count_if(gain.isNotNull() & ~is_approved).alias("n_declined"),
        _sum_if(gain, is_repaid & is_approved).alias("profit_earned"),
        _sum_if(gain, is_repaid & ~is_approved).alias("profit_forgone"),
        _sum_if(-gain, ~is_repaid & is_approved).alias("loss_incurred"),
        _sum_if(-gain, ~is_repaid & ~is_approved).alias("loss_avoided"),
    )
    return by_year.filter(col("n_loans") > 0)
