"""Exploratory analysis of the loans: risk by segment, distributions, correlations and samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when, year

from lendmill.functions.loans import (
    in_training_period,
    is_bad,
    is_good,
    is_labelled,
    is_scorable,
    period,
    whole_employment_years,
)
from lendmill.functions.parsing import parse_month, parse_number
from lendmill.operators.cleaning import label_finished, with_region
from lendmill.operators.correlation import (
    correlation_matrix,
    pearson,
    target_correlations,
)
from lendmill.operators.encoding import category_counts
from lendmill.operators.imputation import low_cardinality_median
from lendmill.operators.ordering import lower_medians
from lendmill.operators.profiling import (
    approx_medians,
    describe,
    describe_finite,
    select_finite_values,
    fill_missing_column_summaries,
    melt,
    rank_by_count,
)
from lendmill.operators.sampling import (
    is_sampled,
    sample_by_id,
    sample_fixed_size,
    split_by_id,
)
from lendmill.plans.cleaning import build_export_cleaning
from lendmill.schema import (
    CATEGORY_COLUMNS,
    FEATURES,
    LABEL,
    LABEL_TEXT,
    NUMBER_TYPES,
    OUTCOME_COLUMNS,
    existing_columns,
)
from lendmill.sources.tables import read_export, read_table
from lendmill.sources.workspace import pin


def _as_doubles(*names: str) -> list[Column]:
    return [parse_number(col(name)).alias(name) for name in names]


def _risk_aggregates() -> list[Column]:
    n_loans = count("*")
    n_bad = count_if(is_bad())
    return [
        n_loans.alias("n_loans"),
        n_bad.alias("bad_loans"),
        (n_bad / n_loans).alias("bad_rate"),
    ]


def portfolio_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, bad rate, mean amount and mean employment length of the export's finished loans by region.

    Missing employment lengths are imputed with the regional median. The imputed values are added to the
    regional total rather than filled in row by row, so the export is scanned only once.
    """
    finished = with_region(
        label_finished(read_export(spark, data_dir)),
        read_table(spark, data_dir, "state_regions"),
    )
    loans = finished.select(
        "region",
        LABEL,
        whole_employment_years().alias("years"),
        *_as_doubles("loan_amnt")
    )
    imputed_total = F.sum("years") + (
        count("*") - count("years")
    ) * low_cardinality_median("years")
    mean_years = when(col("region").isNull(), avg("years")).otherwise(
        imputed_total / count("*")
    )
    return loans.groupBy("region").agg(
        *_risk_aggregates(),
        avg("loan_amnt").alias("avg_loan_amnt"),
        mean_years.alias("avg_emp_length")
    )


def bad_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate, volume and mean interest rate of finished loans by issue year, grade and term."""
    issue_year = year(parse_month(col("issue_d"))).alias("issue_year")
    loans = label_finished(read_export(spark, data_dir)).select(
        issue_year, "grade", "term", LABEL, *_as_doubles("loan_amnt", "int_rate")
    )
    return loans.groupBy("issue_year", "grade", "term").agg(
        *_risk_aggregates(),
        F.sum("loan_amnt").alias("loan_amnt_total"),
        avg("int_rate").alias("avg_int_rate")
    )


def outcome_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target leakage that makes each post-origination amount unusable as a model input.

    ``principal_repaid`` is 1 when the repaid principal equals the loan amount.
    """
    amounts = label_finished(read_export(spark, data_dir)).select(
        LABEL, *_as_doubles("loan_amnt", *OUTCOME_COLUMNS)
    )
    principal_repaid = (col("total_rec_prncp") == col("loan_amnt")).cast("double")
    measures = [*OUTCOME_COLUMNS, "principal_repaid"]
    unpivoted = melt(
        amounts.withColumn("principal_repaid", principal_repaid), measures, keep=[LABEL]
    )
    leakage = (
        unpivoted.withColumn("paired_label", when(col("value").isNotNull(), col(LABEL)))
        .groupBy("column_name")
        .agg(
            count("value").alias("n_loans"),
            avg(when(is_good(), col("value"))).alias("mean_good"),
            avg(when(is_bad(), col("value"))).alias("mean_bad"),
            pearson("value", "paired_label").alias("correlation"),
        )
    )
    return fill_missing_column_summaries(leakage, measures).withColumnRenamed(
        "column_name", "measure"
    )


def leakage_plot_sample(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Return a fixed-size random sample of finished loans to plot repaid principal against amount by outcome."""
    loans = label_finished(read_export(spark, data_dir))
    return sample_fixed_size(
        loans.select("id", *_as_doubles("total_rec_prncp", "loan_amnt"), LABEL_TEXT),
        size,
    )


def describe_cleaned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for the columns of the wide cleaned table."""
    cleaned = build_export_cleaning(spark, data_dir).cleaned()
    return describe(
        cleaned.select(
            existing_columns(
                cleaned, [*NUMBER_TYPES, LABEL, "emp_length_int", *CATEGORY_COLUMNS]
            )
        )
    )


def cleaned_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned loans by status, outcome and every other categorical column, ranked by descending frequency."""
    cleaned = build_export_cleaning(spark, data_dir).cleaned()
    counts = pin(category_counts(cleaned, existing_columns(cleaned, CATEGORY_COLUMNS)))
    n_cleaned = (
        counts.filter(col("column_name") == LABEL_TEXT).agg(F.sum("n_loans")).first()[0]
    )
    shares = counts.withColumn("share", col("n_loans") / lit(n_cleaned))
    return rank_by_count(shares, "n_loans", "category", within=["column_name"])


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the model features and the label over labelled, scorable loans."""
    loans = read_table(spark, data_dir, "loan_data").filter(
        is_labelled() & is_scorable()
    )
    return correlation_matrix(loans, [*FEATURES, LABEL]).withColumnRenamed(
        "n_rows", "n_loans"
    )


def sampled_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the label on a 1% sample, for a quick initial ranking."""
    loans = read_table(spark, data_dir, "loan_data").filter(
        is_labelled() & is_scorable()
    )
    return target_correlations(loans, FEATURES, LABEL, is_sampled()).withColumnRenamed(
        "n_rows", "n_loans"
    )


def period_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics, including the exact median, for the training and later periods."""
    loans = (
        read_table(spark, data_dir, "loan_data")
        .filter(col("issue_d").isNotNull())
        .withColumn("period", period())
    )
    keys = ["period", "column_name"]
    medians = lower_medians(
        melt(select_finite_values(loans, FEATURES, ["period"]), FEATURES, ["period"]),
        "value",
        keys,
    )
    summary = describe_finite(loans, FEATURES, ["period"]).join(medians, keys, "left")
    return summary.withColumnRenamed("column_name", "feature").select(
        "period",
        "feature",
        "n_values",
        "n_missing",
        "mean",
        "stddev",
        "min_value",
        "median",
        "max_value",
    )


def approx_region_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median per region with mergeable sketches, for imputation on very large tables."""
    medians = approx_medians(
        read_table(spark, data_dir, "loan_data"), FEATURES, ["region"]
    )
    return medians.withColumnRenamed("column_name", "feature")


def sample_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the stored loans."""
    return sample_by_id(read_table(spark, data_dir, "loan_data"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training-period loan to train (80%) or test, using the split shared by all model jobs."""
    loans = read_table(spark, data_dir, "loan_data").filter(in_training_period())
    return split_by_id(loans).select("id", "data_split")
