"""Jobs that clean the raw export: individual steps for inspection, and the full pipeline to the published tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from lendmill.functions.loans import (
    LATER_PERIOD,
    TRAINING_PERIOD,
    employment_years,
    is_finished,
    period,
    whole_employment_years,
)
from lendmill.functions.parsing import parse_month
from lendmill.operators.cleaning import (
    UPPER_LIMITS,
    CleaningPlan,
    cast_numeric_columns,
    dropped_columns,
    label_finished,
    plan_cleaning,
    profile_nulls,
    with_region,
    within_limits,
)
from lendmill.operators.imputation import (
    fill_nulls_by_group,
    group_medians,
    group_modes,
)
from lendmill.schema import CLEANED_COLUMNS, LABEL, LABEL_TEXT, MONTH_COLUMNS
from lendmill.sources.folders import (
    require_paths_absent,
    write_split_tables,
    write_table,
)
from lendmill.sources.tables import read_export, read_table
from lendmill.sources.workspace import unique_folder_path, pin

log = logging.getLogger(__name__)

PERIODS = (TRAINING_PERIOD, LATER_PERIOD)


def build_export_cleaning(spark: SparkSession, data_dir: str) -> CleaningPlan:
    """Build the cleaning plan for the export in ``data_dir`` using the default rules."""
    return plan_cleaning(
        read_export(spark, data_dir), read_table(spark, data_dir, "state_regions")
    )


def write_period_tables(cleaned: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write cleaned loans to one table per period, dropping loans whose issue month cannot be parsed."""
    dated = cleaned.withColumn("issue_d", parse_month(col("issue_d"))).dropna(
        subset=["issue_d"]
    )
    tables = write_split_tables(
        dated, period(), {name: f"{output_dir}/{name}" for name in PERIODS}
    )
    for name, table in tables.items():
        log.info("%s: %d rows", name, table.count())
    return tables


def label_finished_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans with a known outcome, labelled good or bad."""
    return label_finished(read_export(spark, data_dir)).select(
        "id", "loan_status", LABEL, LABEL_TEXT
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the finished loans without columns that are more than 20% null, and return the null profile."""
    output_dir = output_dir or unique_folder_path(spark, "dense-loans")
    finished = read_export(spark, data_dir).filter(is_finished())
    profile = pin(profile_nulls(finished, finished.columns))
    write_table(finished.drop(*dropped_columns(profile)), f"{output_dir}/dense_loans")
    return profile


def map_employment_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export row's employment length to a number of years and its state to a region."""
    loans = with_region(
        read_export(spark, data_dir), read_table(spark, data_dir, "state_regions")
    )
    employment_columns = [
        employment_years().alias("emp_years"),
        whole_employment_years().alias("emp_length_int"),
    ]
    return loans.select("id", "emp_length", "addr_state", *employment_columns, "region")


def parse_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's four month columns as dates and assign each row to the training or later period."""
    months = [parse_month(col(name)).alias(name) for name in MONTH_COLUMNS]
    return (
        read_export(spark, data_dir)
        .select("id", *months)
        .withColumn("period", period())
    )


def _read_finished_loans_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    finished = read_export(spark, data_dir).filter(is_finished())
    return with_region(finished, read_table(spark, data_dir, "state_regions"))


def _fill_and_flag(loans: DataFrame, column: str, fill_values: DataFrame) -> DataFrame:
    flagged = loans.select(
        "id", "region", column, col(column).isNull().alias("was_missing")
    )
    was_filled = col("was_missing") & col(column).isNotNull()
    return fill_nulls_by_group(flagged, "region", fill_values).select(
        "id", "region", column, was_filled.alias("was_filled")
    )


def fill_employment_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing employment lengths of finished loans with the regional median."""
    loans = _read_finished_loans_with_region(spark, data_dir).withColumn(
        "emp_length_int", whole_employment_years()
    )
    return _fill_and_flag(
        loans, "emp_length_int", group_medians(loans, "region", "emp_length_int")
    )


def fill_last_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing last payment months of finished loans with the regional mode."""
    loans = _read_finished_loans_with_region(spark, data_dir)
    return _fill_and_flag(
        loans, "last_pymnt_d", group_modes(loans, "region", "last_pymnt_d")
    )


def drop_incomplete_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored loans that have no null or NaN in any column."""
    return read_table(spark, data_dir, "loan_data").dropna()


def _log_outlier_counts(rows_before: int, rows_after: int) -> None:
    log.info("%d rows before the outlier limits, %d after", rows_before, rows_after)


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep export rows within the outlier limits for income, debt ratio, account counts and revolving credit."""
    typed_loans = cast_numeric_columns(
        read_export(spark, data_dir).select("id", *UPPER_LIMITS)
    )
    _log_outlier_counts(*typed_loans.agg(count("*"), count_if(within_limits())).first())
    return typed_loans.filter(within_limits())


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each step between the raw export and the cleaned table."""
    return build_export_cleaning(spark, data_dir).funnel()


def clean_accepted_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw export into the typed 20-column table used for modelling.

    The result is written to ``cleaned_loans``. Loans rejected only by the outlier limits are written to
    ``outliers`` so that the limits can be reviewed.
    """
    output_dir = output_dir or unique_folder_path(spark, "cleaned-loans")
    paths = {name: f"{output_dir}/{name}" for name in ("cleaned_loans", "outliers")}
    require_paths_absent(spark, *paths.values())
    plan = build_export_cleaning(spark, data_dir)
    target_table = when(within_limits(plan.limits), "cleaned_loans").otherwise(
        "outliers"
    )
    cleaned, outliers = write_split_tables(
        plan.complete(), target_table, paths, CLEANED_COLUMNS
    ).values()
    n_cleaned = cleaned.count()
    _log_outlier_counts(n_cleaned + outliers.count(), n_cleaned)
    return cleaned


def publish_period_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the export and publish a training table (loans through 2017) and a holdout table (later loans)."""
    output_dir = output_dir or unique_folder_path(spark, "period-tables")
    require_paths_absent(spark, *[f"{output_dir}/{name}" for name in PERIODS])
    cleaned = build_export_cleaning(spark, data_dir).cleaned().select(*CLEANED_COLUMNS)
    tables = write_period_tables(cleaned, output_dir)
    training, holdout = (
        tables[name].select(lit(name).alias("period"), "*") for name in PERIODS
    )
    return training.union(holdout)
