"""Profiling jobs for the raw export: loan statuses, nulls, unparseable numbers and cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, year

from lendmill.functions.loans import is_finished, label_text
from lendmill.functions.parsing import parse_month
from lendmill.operators.profiling import (
    approx_cardinality,
    compute_cardinality,
    count_conversion_losses,
    null_profile,
    rank_by_count,
)
from lendmill.schema import FLOAT_COLUMNS, INT_COLUMNS
from lendmill.sources.tables import read_export


def loan_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan statuses by descending row count and show whether cleaning excludes each or labels it good or bad."""
    counts = (
        read_export(spark, data_dir)
        .groupBy("loan_status")
        .agg(count("*").alias("n_rows"))
    )
    classified = counts.withColumn(
        "treatment", when(is_finished(), label_text()).otherwise("excluded")
    )
    return rank_by_count(classified, "n_rows", "loan_status")


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and issue year to show when each field was first populated."""
    export = read_export(spark, data_dir)
    with_issue_year = export.withColumn("issue_year", year(parse_month(col("issue_d"))))
    return null_profile(with_issue_year, export.columns, by=["issue_year"])


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that casting would null or truncate per numeric column, with the most frequent invalid value."""
    export = read_export(spark, data_dir)
    return count_conversion_losses(export, FLOAT_COLUMNS, "float").union(
        count_conversion_losses(export, INT_COLUMNS, "int")
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact cardinality over finished loans; ``kind`` indicates which encoding to use."""
    kind = (
        when(col("n_distinct") < 2, "constant")
        .when(col("n_distinct") == 2, "binary")
        .otherwise("multi")
    )
    return compute_cardinality(
        read_export(spark, data_dir).filter(is_finished())
    ).withColumn("kind", kind)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality over the full export without shuffling the values."""
    return approx_cardinality(read_export(spark, data_dir))
