"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from lendmill import schema

SCHEMAS = {
    "loan_data": schema.LOAN_DATA,
    "loan_inserts": schema.LOAN_INSERTS,
    "loan_requests": schema.LOAN_REQUESTS,
    "polled_ids": schema.POLLED_IDS,
    "pred_loan_data": schema.PREDICTION_LOG,
    "saved_models": schema.SAVED_MODELS,
    "state_regions": schema.STATE_REGIONS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with the schema declared for it in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw all-string export. Columns vary between exports, so the schema is inferred from the files."""
    return spark.read.parquet(table_path(data_dir, "accepted_loans"))
