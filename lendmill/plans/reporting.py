"""Reporting jobs for the scoring service: the reporting table, dashboard metrics and audits of past runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from lendmill.functions.loans import decision, is_labelled, is_scorable
from lendmill.functions.numeric import finite_or_null, sum_or_zero
from lendmill.operators.metrics import confusion_metrics
from lendmill.operators.predictions import (
    aggregate_daily_activity,
    summarise_decision_changes,
    with_latest_prediction,
)
from lendmill.operators.profiling import describe_finite, melt
from lendmill.operators.scoring import with_loan_columns
from lendmill.plans.scoring import current_model
from lendmill.plans.working_copy import open_working_store
from lendmill.schema import FEATURES, single_row_df
from lendmill.sources.tables import read_table
from lendmill.sources.workspace import unique_folder_path, pin

DASHBOARD_DIMENSIONS = ("region", "purpose", "term")


def _read_loans_with_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored loan with the ``decision`` from its latest logged prediction."""
    prediction_log = read_table(spark, data_dir, "pred_loan_data")
    return with_latest_prediction(
        read_table(spark, data_dir, "loan_data"), prediction_log
    ).withColumn("decision", decision())


def refresh_prediction_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``loans_with_predictions``, the dashboard table of all loans and their latest logged predictions."""
    store = open_working_store(
        spark, data_dir, output_dir or unique_folder_path(spark, "report")
    )
    store.refresh_report(whole=True)
    return store.report()


def approval_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latest-decision counts, approval rate and approved amount by region, purpose, term and overall."""
    loans = _read_loans_with_decisions(spark, data_dir).withColumn(
        "all", lit(None).cast("string")
    )
    unpivoted = melt(
        loans, [*DASHBOARD_DIMENSIONS, "all"], keep=["decision", "loan_amnt"]
    )
    # The placeholder guarantees a grand total row even with no loans. Its decision is null, so it is never counted.
    total_placeholder = single_row_df(spark).select(lit("all").alias("column_name"))
    counts = {
        name: count_if(col("decision") == name)
        for name in ("approved", "declined", "undecided")
    }
    approved_amount = when(
        col("decision") == "approved", finite_or_null(col("loan_amnt"))
    )
    return (
        unpivoted.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(col("column_name").alias("dimension"), col("value").alias("category"))
        .agg(
            F.count("decision").alias("n_loans"),
            *[count.alias(name) for name, count in counts.items()],
            try_divide(
                counts["approved"], counts["approved"] + counts["declined"]
            ).alias("approval_rate"),
            sum_or_zero(approved_amount).alias("approved_amount"),
        )
    )


def applicant_profile_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per feature for approved, declined and undecided applicants."""
    profile = describe_finite(
        _read_loans_with_decisions(spark, data_dir), FEATURES, ["decision"]
    )
    return profile.withColumnRenamed("column_name", "feature").drop("n_missing")


def logged_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion metrics per region, comparing the latest served decisions with known loan outcomes."""
    labelled_decisions = _read_loans_with_decisions(spark, data_dir).filter(
        is_labelled() & (col("decision") != "undecided")
    )
    return confusion_metrics(
        labelled_decisions, col("decision") == "approved", ["region"]
    )


def daily_scoring_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predictions logged, loans scored, loans scored for the first time and approval rate per UTC day."""
    return aggregate_daily_activity(read_table(spark, data_dir, "pred_loan_data"))


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans whose decision changed when they were rescored."""
    return summarise_decision_changes(
        read_table(spark, data_dir, "pred_loan_data")
    ).filter(col("n_flips") > 0)


def scoring_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids read by each past run, broken down into duplicate, unknown, unscorable and scorable."""
    requests = (
        read_table(spark, data_dir, "polled_ids").groupBy("run_at", "loan_id").count()
    )
    loans = read_table(spark, data_dir, "loan_data").select(
        "id", is_scorable().eqNullSafe(True).alias("scorable")
    )
    scorable = col("scorable")
    return (
        with_loan_columns(requests, loans)
        .groupBy("run_at")
        .agg(
            F.sum("count").alias("ids_read"),
            F.sum(col("count") - 1).alias("repeated_ids"),
            count_if(scorable.isNull()).alias("unknown_ids"),
            count_if(~scorable).alias("unscorable_loans"),
            count_if(scorable).alias("scorable_loans"),
        )
    )


def term_refit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether refitting the one-hot ``term`` encoding on each past run's loans would match the model's encoding.

    This shows the training-serving skew avoided by saving the encoding with the model: "swapped" indices silently
    produce wrong scores, and "wrong_width" makes the run fail.
    """
    term_a, term_b, *extra_terms = current_model(spark, data_dir).terms
    requests = read_table(spark, data_dir, "polled_ids").distinct()
    loans = read_table(spark, data_dir, "loan_data").select("id", "term")
    term_counts = pin(
        with_loan_columns(requests, loans).groupBy("run_at", "term").count()
    )
    frequency_rank = row_number().over(
        Window.partitionBy("run_at").orderBy(desc("count"), "term")
    )
    top_terms = (
        term_counts.dropna(subset=["term"])
        .withColumn("slot", frequency_rank)
        .filter(col("slot") <= 2)
        .groupBy("run_at")
        .agg(
            min_by("term", "slot").alias("first_term"),
            F.max(when(col("slot") == 2, col("term"))).alias("second_term"),
        )
    )
    refitted_terms = array("first_term", "second_term")
    verdict = (
        when(col("n_terms") != 2 + len(extra_terms), "wrong_width")
        .when(refitted_terms == lit([term_a, term_b]), "same")
        .when(refitted_terms == lit([term_b, term_a]), "swapped")
        .otherwise("other_terms")
    )
    term_cardinality = term_counts.groupBy("run_at").agg(
        F.count("term").cast("int").alias("n_terms")
    )
    return term_cardinality.join(top_terms, "run_at", "left").withColumn(
        "verdict", verdict
    )
