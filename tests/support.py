"""Test helpers for building small tables and comparing results."""

import math
import numbers
import uuid
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendmill import schema
from lendmill.sources.tables import SCHEMAS

EXPORT_COLUMNS = (
    *schema.DESCRIPTIVE_COLUMNS,
    *schema.NUMBER_TYPES,
    *schema.TEXT_COLUMNS,
    *schema.OUTCOME_COLUMNS,
    "member_id",
    "borrower's note.txt",
)
ARROW_SCHEMAS = {
    "accepted_loans": pa.schema([(name, pa.string()) for name in EXPORT_COLUMNS]),
    **{name: to_arrow_schema(spark_schema) for name, spark_schema in SCHEMAS.items()},
}
SHORT_TERM, LONG_TERM = " 36 months", " 60 months"


def at(minutes=0, **rest):
    """Return a timestamp at the given offset from a fixed base time, one hour before midnight UTC."""
    return datetime(2025, 11, 1, 23, 0, tzinfo=UTC) + timedelta(minutes=minutes, **rest)


def export_row(**changes):
    """Build an export row that passes the cleaning filters by default."""
    return (
        dict.fromkeys(EXPORT_COLUMNS, "x")
        | dict.fromkeys([*schema.NUMBER_TYPES, *schema.OUTCOME_COLUMNS], "10.0")
        | dict.fromkeys(schema.MONTH_COLUMNS, "Dec-2015")
        | {
            "loan_status": "Fully Paid",
            "addr_state": "CA",
            "emp_length": "3 years",
            "term": SHORT_TERM,
        }
        | changes
    )


def loan(loan_id, **changes):
    """Build a stored loan row that by default is labelled good, scorable and in the training period."""
    return (
        {"id": loan_id, "region": "west", "issue_d": date(2016, 5, 1), schema.LABEL: 1}
        | dict.fromkeys(schema.FEATURES, 1)
        | dict.fromkeys(schema.ATTRIBUTES, "N")
        | {"term": SHORT_TERM}
        | changes
    )


def saved_model_row(model_id, **changes):
    """Build a saved model row that by default approves a loan if and only if its ``dti`` is below about 20."""
    return (
        {"model_id": model_id, "saved_at": at(), "threshold": 0.5, "intercept": 2.0}
        | {f"w_{feature}": 0.0 for feature in schema.FEATURES}
        | {
            "w_dti": -0.1,
            "term_a": SHORT_TERM,
            "term_a_weight": 0.125,
            "term_b": LONG_TERM,
            "term_b_weight": -0.25,
        }
        | changes
    )


def message_row(offset, payload, sent_at=None, partition=0):
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "sent_at": sent_at or at(),
        "payload": payload,
    }


def log_row(row_id, loan_id, prediction="1.0", created_at=None):
    return {
        "id": row_id,
        "loan_data_id": loan_id,
        "prediction": prediction,
        "created_at": created_at,
    }


def append_parquet_file(folder, table, rows):
    """Append rows to a table in ``folder`` as one Parquet file and return the table path."""
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), path / ".draft")
    (path / ".draft").rename(path / f"{len(list(path.iterdir()))}.parquet")
    return str(path)


def write_tables(folder, **tables):
    """Write each table to ``folder`` as three Parquet files and return the folder path."""
    for table, rows in tables.items():
        for file_index in range(3):
            append_parquet_file(folder, table, rows[file_index::3])
    return str(folder)


def new_session(spark, conf_overrides):
    """Create a new session from ``spark`` with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def make_table_df(spark, table, rows):
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]))


def read_pandas(data_dir, table):
    """Read a table from ``data_dir`` into a pandas DataFrame."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pandas(
        date_as_object=False
    )


def is_scorable(loans):
    return np.isfinite(loans[list(schema.FEATURES)]).all(axis=1)


def is_evaluable(loans):
    return is_scorable(loans) & loans[schema.LABEL].isin([0, 1])


def is_training_period(loans):
    return loans.issue_d <= "2017-12-01"


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ARROW_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as deterministically sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = [tuple(map(_to_utc, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, numbers.Real) and math.isfinite(value):
        return (0, float(f"{value:.7g}") if isinstance(value, float) else value, "")
    return (1, 0, str(value)) if value is not None else (2, 0, "")


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert that both results contain the same multiset of rows, within floating-point tolerance."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected, strict=True)
        if not _is_close(*pair, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every good loan with every bad loan; return None if either class is missing."""
    positives = [
        score for score, label in zip(scores, labels, strict=True) if label == 1
    ]
    negatives = [
        score for score, label in zip(scores, labels, strict=True) if label == 0
    ]
    if not positives or not negatives:
        return None
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


@contextmanager
def count_jobs(spark):
    """Yield a function that returns the number of Spark jobs this thread has started within the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def physical_plan(df, mode="formatted"):
    """Return the physical plan of a DataFrame as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
