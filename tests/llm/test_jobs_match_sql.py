import duckdb
import pyarrow as pa
import pytest

from lendmill.llm import jobs, jobs_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.repeated_bytes])
def test_job_matches_reference_sql(spark, small_sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{small_sample_dir}/{table}.parquet')"
            )
        expected = pa.table(connection.sql(getattr(jobs_sql, job.__name__.upper())))
    actual = job(spark, small_sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
